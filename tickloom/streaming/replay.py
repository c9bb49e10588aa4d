"""Replay archived quotes through a streaming job, to backfill its output or to see what it would have emitted.

Rows are fed to the job unmodified, in batches. The job stops after each batch and resumes from its checkpoint, so its
state never holds more than one batch.
"""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    map_from_arrays,
    percentile_approx,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.functions.arrays import array_literal
from tickloom.functions.clock import DAY, time_bucket_index
from tickloom.schemas import QUOTES_SCHEMA
from tickloom.sources.folders import Folder
from tickloom.sources.tables import stream_files
from tickloom.workspace import create_scratch_folder

ROWS_PER_BATCH = 1_000_000


def assign_equal_batches(
    quotes: DataFrame, time_col: str, num_batches: int = 2
) -> Column:
    """Assign batch numbers in timestamp order, for batches of roughly equal size. Null timestamps come first."""
    if num_batches < 2:
        raise ValueError("Cut the quotes into at least two deliveries.")
    quantiles = [index / num_batches for index in range(1, num_batches)]
    boundaries = (
        quotes.agg(
            percentile_approx(unix_micros(time_col), quantiles, 10 * num_batches)
        ).first()[0]
        or []
    )
    return sum(
        (
            when(unix_micros(time_col) > boundary, 1).otherwise(0)
            for boundary in boundaries
        ),
        lit(0),
    )


def assign_daily_batches(time_col: str) -> Column:
    """Assign batch numbers by the UTC date of a timestamp column. Null timestamps come first."""
    return coalesce(time_bucket_index(time_col, DAY), lit(-(2**31)))


def assign_bounded_batches(
    quotes: DataFrame, time_col: str, rows_per_batch: int = ROWS_PER_BATCH
) -> Column:
    """Assign at least two batches by UTC date, combining days until a batch reaches about ``rows_per_batch`` rows."""
    day_index = assign_daily_batches(time_col)
    daily_counts = sorted(quotes.groupBy(day_index).count().collect())
    if len(daily_counts) < 3:
        return assign_equal_batches(quotes, time_col)
    *row_offsets, total_rows = accumulate(
        (count for _, count in daily_counts), initial=0
    )
    batch_numbers = [
        int(offset // min(rows_per_batch, total_rows / 2)) for offset in row_offsets
    ]
    batch_numbers[-1] = max(batch_numbers[-1], 1)
    return map_from_arrays(
        array_literal((day for day, _ in daily_counts), "bigint"),
        array_literal(batch_numbers, "bigint"),
    )[day_index]


def replay(
    quotes: DataFrame,
    batch_col: Column,
    run_once: Callable[[DataFrame], StreamingQuery],
    schema: StructType = QUOTES_SCHEMA,
) -> None:
    """Stream quotes in batch-number order, calling ``run_once`` to process each batch to completion.

    The quotes are copied once, so drop any columns the job does not use. Dropped columns are null in the stream.
    """
    spark = quotes.sparkSession
    scratch_dir = Folder(spark, create_scratch_folder(spark, "replay"))
    staging_dir = scratch_dir / "waiting"
    input_dir = scratch_dir / "inbox"
    quotes.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
        staging_dir.path
    )
    input_dir.make()
    batch_numbers = [
        int(name.removeprefix("delivery="))
        for name in staging_dir.names()
        if name.startswith("delivery=")
    ]
    for batch_number in sorted(batch_numbers):
        (staging_dir / f"delivery={batch_number}").move_to(
            input_dir / str(batch_number)
        )
        run_once(stream_files(spark, input_dir.path, schema)).awaitTermination()
