"""Start checkpointed streaming queries with a processing-time or available-now trigger."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.clock import MINUTE, to_interval_string
from tickloom.session import get_shuffle_partitions, using_settings
from tickloom.sources.folders import Folder
from tickloom.workspace import materialize

# How often stores and the dashboard are refreshed.
DEFAULT_TRIGGER_INTERVAL = 5 * MINUTE
# Trigger that starts each micro-batch as soon as the previous one finishes.
TRIGGER_ASAP = timedelta(0)
# Trigger that processes all available data, then stops.
TRIGGER_ONCE = None

_REQUIRED_SETTINGS = {
    # When feeds are merged, the global watermark follows the slowest one.
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # Close windows as soon as the watermark passes them, without waiting for the next input file.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}
_DEFAULT_SETTINGS = {
    # State grows with the number of symbols, and with the backlog while catching up, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Session windows are shuffled by key alone. Merging them first leaves a few rows per task even for a hot symbol.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_LOCAL_CHECKPOINT_SETTINGS = {
    # Both managers rename atomically on a local disk, but Spark's default one spawns shell commands for every file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint if one exists, and return without blocking."""
    defaults = _DEFAULT_SETTINGS | (
        _LOCAL_CHECKPOINT_SETTINGS if Folder(spark, checkpoint).is_local() else {}
    )
    defaults["spark.sql.shuffle.partitions"] = str(get_shuffle_partitions(spark))
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    } | _REQUIRED_SETTINGS
    trigger = (
        {"availableNow": True}
        if trigger_interval is TRIGGER_ONCE
        else {"processingTime": to_interval_string(trigger_interval)}
    )
    with using_settings(spark, settings):
        return (
            writer.option("checkpointLocation", str(checkpoint))
            .trigger(**trigger)
            .start()
        )


def build_foreach_batch_writer(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    mode: str = "append",
    *,
    stateful: bool = True
) -> DataStreamWriter:
    """Build a writer that passes each non-empty micro-batch to ``batch_handler``, which must be idempotent.

    Batches of a stateful stream are materialized first, so the state is updated exactly once no matter how often the
    batch is read. Stateless batches are re-read from their source files.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        df = materialize(batch) if stateful else batch
        # Stateful streams disable adaptive query execution, but batch work needs it to split skewed joins and writes.
        with using_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            if not df.isEmpty():
                batch_handler(df, batch_id)

    return stream.writeStream.outputMode(mode).foreachBatch(process_batch)
