"""Print the quote stream to the console."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import DISPLAY_ZONE
from tickloom.schemas import QUOTES_SCHEMA, conform_to_schema
from tickloom.sources.versioned import VersionedTable
from tickloom.streaming.metrics import stream_window_metrics
from tickloom.streaming.runner import TRIGGER_ASAP, start
from tickloom.streaming.sinks import console_sink
from tickloom.workspace import create_scratch_folder

VIEWS = {
    "raw": lambda quotes: conform_to_schema(quotes, QUOTES_SCHEMA),
    "metrics": stream_window_metrics,
}


def watch(
    quotes: DataFrame,
    view: str,
    trigger_interval: timedelta | None = TRIGGER_ASAP,
    log_table: VersionedTable | None = None,
    rows: int | None = None,
    zone: str = DISPLAY_ZONE,
) -> StreamingQuery:
    """Print a quote stream as quotes (``raw``) or as closed windows (``metrics``), with timestamps in ``zone``.

    With a ``log_table``, every emitted row is also written to it and a restart resumes from its checkpoint. Without
    one, each run replays the stream from the beginning.
    """
    if view not in VIEWS:
        raise ValueError(f"Unknown view {view!r}; choose from {sorted(VIEWS)}.")
    spark = quotes.sparkSession
    checkpoint = (
        create_scratch_folder(spark, "watch")
        if log_table is None
        else log_table.checkpoint
    )
    return start(
        spark,
        console_sink(
            VIEWS[view](quotes), log_table, rows, zone, stateful=view != "raw"
        ),
        checkpoint,
        trigger_interval,
    )
