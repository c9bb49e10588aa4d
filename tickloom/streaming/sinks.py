"""Streaming sinks: console output, append-only Parquet logs and table upserts."""

import fcntl
import sys
from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.clock import DISPLAY_ZONE, to_display_zone
from tickloom.session import run_concurrently
from tickloom.sources.versioned import VersionedTable
from tickloom.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    build_foreach_batch_writer,
    start,
)
from tickloom.workspace import estimate_size_bytes

MAX_FETCH_BYTES = 16 * 2**20


def console_sink(
    stream: DataFrame,
    log: VersionedTable | None = None,
    max_rows: int | None = None,
    time_zone: str = DISPLAY_ZONE,
    *,
    stateful: bool = True,
) -> DataStreamWriter:
    """Print each batch, optionally limited to ``max_rows``, and append the full batch to ``log`` if provided."""

    def print_and_log_batch(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}, times in {time_zone}")
        run_concurrently(
            batch.sparkSession,
            lambda: print_rows(
                batch if max_rows is None else batch.limit(max_rows), time_zone
            ),
            lambda: log is None or log.append(batch, batch_id),
        )

    return build_foreach_batch_writer(stream, print_and_log_batch, stateful=stateful)


def print_rows(df: DataFrame, time_zone: str = DISPLAY_ZONE) -> None:
    """Print all rows without truncation, with timestamps in ``time_zone``. The DataFrame is evaluated twice.

    Spark's console sink collects the whole batch to the driver. This function only does so if the estimated size is at
    most `MAX_FETCH_BYTES`. Otherwise each task prints its partition to the executor's stderr, which on a single machine
    is the same terminal. A retried task prints its rows again.
    """

    def print_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_text = "\n".join(batch["line"].to_numpy(zero_copy_only=False))
            # Tasks on an executor share one pipe, so lock it to keep long writes from interleaving.
            fcntl.lockf(sys.__stderr__, fcntl.LOCK_EX)
            try:
                print(batch_text, file=sys.__stderr__, flush=True)
            finally:
                fcntl.lockf(sys.__stderr__, fcntl.LOCK_UN)
            yield pa.record_batch({"printed": [len(batch)]})

    display_cols = (
        to_display_zone(name, time_zone) if data_type == "timestamp" else df[name]
        for name, data_type in df.dtypes
    )
    line = concat_ws(
        " | ",
        *(coalesce(column.cast("string"), lit("NULL")) for column in display_cols),
    )
    lines = df.select(line.alias("line"))
    print(" | ".join(df.columns), flush=True)
    if estimate_size_bytes(df) <= MAX_FETCH_BYTES:
        for (text,) in lines.collect():
            print(text)
    else:
        count = (
            lines.mapInArrow(print_partition, "printed long")
            .agg(F.sum("printed"))
            .first()[0]
        )
        print(f"{count} rows were printed on the executors' standard error.")


def start_parquet_log(
    stream: DataFrame, path: str, every: timedelta | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start appending every row exactly once to a plain Parquet directory, which also holds the checkpoint."""
    writer = stream.writeStream.format("parquet").option("path", str(path))
    return start(stream.sparkSession, writer, f"{path}/_checkpoint", every)


def upsert_sink(
    stream: DataFrame, table: VersionedTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Keep a table in sync with a streaming aggregate by upserting the rows updated in each batch."""
    return build_foreach_batch_writer(
        stream, lambda updates, _: table.upsert(updates, keys), mode="update"
    )
