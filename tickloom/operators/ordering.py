"""Skew-resistant row numbering, running aggregates, moving aggregates and consecutive-run detection.

A plain ``Window.partitionBy(key)`` sorts all of a key's rows in a single task. These operators split each key into
blocks, process the blocks in parallel, and exchange only one summary row per block or a small overlap at the boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    try_divide,
    unix_micros,
    when,
)

from tickloom.functions.arrays import array_literal
from tickloom.functions.clock import (
    DAY,
    floor_div,
    to_micros,
    micros_between,
    shift,
    time_bucket_index,
)
from tickloom.workspace import materialize_lookup_table, materialize

POSITION_COL = "_position"


class RunningAggregate(NamedTuple):
    """A cumulative aggregate. ``merge`` must be able to combine its own partial results, e.g. sum, product, min, max."""

    merge: Callable[[str], Column]
    value: Column


class MovingAggregate(NamedTuple):
    """An aggregate over a range frame. ``start`` and ``end`` are inclusive offsets from the row's time; negative is earlier."""

    aggregate: Column
    start: timedelta
    end: timedelta

    def over(self, micros_window: WindowSpec) -> Column:
        return self.aggregate.over(
            micros_window.rangeBetween(to_micros(self.start), to_micros(self.end))
        )


class MovingMean(NamedTuple):
    """A moving average over the same kind of frame as `MovingAggregate`, for values of bounded magnitude.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums costs the same for any frame
    length, but loses floating-point precision when earlier values are very large.
    """

    value: Column
    start: timedelta
    end: timedelta

    def over(self, micros_window: WindowSpec) -> Column:
        def frame_total(aggregate: Column) -> Column:
            total_through_end, total_before_start = (
                aggregate.over(
                    micros_window.rangeBetween(Window.unboundedPreceding, bound)
                )
                for bound in (to_micros(self.end), to_micros(self.start) - 1)
            )
            return total_through_end - coalesce(total_before_start, lit(0))

        return try_divide(
            frame_total(F.sum(self.value)), frame_total(count(self.value))
        )


def with_sort_position(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally and add a `POSITION_COL` that increases monotonically, but not consecutively, in sort order.

    Ties are broken by input partition, so large groups of equal rows are also distributed. The result is materialized
    because re-evaluating it could sample different range boundaries and produce different positions.
    """
    ordered = rows.withColumn("_source", spark_partition_id()).orderBy(
        *order, "_source"
    )
    return materialize(
        ordered.withColumn(POSITION_COL, monotonically_increasing_id()).drop("_source")
    )


def numbered(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers starting at 1, globally or within groups of any size. Group keys must not be null.

    A position holds the partition ID in its upper bits and a consecutive counter in the lower 33. Only per-partition
    statistics are collected to the driver, to close the gaps between partitions. Without groups, the output is sorted.
    """
    positioned = with_sort_position(rows, [*within, *order]).withColumn(
        "_slice", shiftright(POSITION_COL, 33).cast("int")
    )
    partition_stats = sorted(
        positioned.groupBy("_slice").agg(F.min(POSITION_COL), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_number = 1
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = next_number - first_position
        next_number += row_count
    offset = array_literal(offsets, "bigint")[col("_slice")]
    result = positioned.select(*rows.columns, (col(POSITION_COL) + offset).alias(name))
    if not within:
        return result
    group_starts = materialize_lookup_table(
        result.groupBy(*within).agg(F.min(name).alias("_start"))
    )
    return result.join(group_starts, list(within)).select(
        *rows.columns, (col(name) - col("_start") + 1).alias(name)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    aggregates: Mapping[str, RunningAggregate],
    *,
    block_size: Column | int = to_micros(DAY),
    strictly_before: bool = False,
) -> DataFrame:
    """Add cumulative aggregates per key up to each row's position, which by default is a time in microseconds.

    Each block of positions is seeded with one row that summarizes all earlier blocks. The block size may vary by key.
    An aggregate is null where there is no preceding value. The input is read twice, so materialize it if it is
    expensive to compute.
    """
    values = {name: agg.value for name, agg in aggregates.items()}
    with_block = rows.withColumns(
        {
            "_at": position,
            "_block": position - pmod(position, lit(block_size)),
            **values,
        }
    )
    block_totals = with_block.groupBy(*keys, "_block").agg(
        *[agg.merge(name).alias(name) for name, agg in aggregates.items()]
    )
    earlier_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = block_totals.select(
        *keys,
        "_block",
        (col("_block") - 1).alias("_at"),
        *[
            agg.merge(name).over(earlier_blocks).alias(name)
            for name, agg in aggregates.items()
        ],
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_at")
    running_window = block_window.rangeBetween(
        Window.unboundedPreceding, -1 if strictly_before else Window.currentRow
    )
    return (
        with_block.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg.merge(name).over(running_window)
                for name, agg in aggregates.items()
            }
        )
        .filter(col("_at") >= col("_block"))
        .drop("_at", "_block")
    )


def with_moving_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, MovingAggregate | MovingMean],
) -> DataFrame:
    """Add moving aggregates over short time frames around each row, using one shuffle by key and day.

    Rows near midnight are replicated to the adjacent day so that frames crossing the boundary are complete.
    """
    look_ahead = max(timedelta(0), *(agg.end for agg in aggregates.values()))
    look_back = max(timedelta(0), *(-agg.start for agg in aggregates.values()))
    target_days = sequence(
        time_bucket_index(shift(time_col, -look_ahead), DAY),
        time_bucket_index(shift(time_col, look_back), DAY),
    )
    day_window = Window.partitionBy(*keys, "_day").orderBy("_at")
    return (
        rows.select(
            "*", unix_micros(time_col).alias("_at"), explode(target_days).alias("_day")
        )
        .withColumns({name: agg.over(day_window) for name, agg in aggregates.items()})
        .filter(col("_day") == time_bucket_index(time_col, DAY))
        .drop("_at", "_day")
    )


def merge_consecutive_runs(
    rows: DataFrame, keys: Sequence[str], time_col: str, step: timedelta, value: Column
) -> DataFrame:
    """Merge each key's rows into maximal runs of timestamps one ``step`` apart (gaps and islands).

    Timestamps must be distinct multiples of the step. Returns the keys, ``run_start``, ``run_end``, ``run_length`` and
    ``run_peak`` (the maximum value). Runs are detected per day; only those that touch midnight, at most two a day, are
    then merged per key.
    """
    day_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    daily_runs = (
        rows.withColumn("_day", time_bucket_index(time_col, DAY))
        .withColumn(
            "_piece", time_bucket_index(time_col, step) - row_number().over(day_window)
        )
        .groupBy(*keys, "_day", "_piece")
        .agg(
            F.min(time_col).alias("run_start"),
            F.max(time_col).alias("run_end"),
            F.max(value).alias("run_peak"),
        )
    )
    is_interior_run = time_bucket_index(
        shift("run_start", -step), DAY
    ) == time_bucket_index(shift("run_end", step), DAY)
    run_length = floor_div(micros_between("run_start", "run_end"), to_micros(step)) + 1
    merge_window = Window.partitionBy(*keys, "_day").orderBy("run_start")
    return (
        daily_runs.withColumn("_day", when(is_interior_run, col("_day")))
        .withColumn(
            "_run",
            time_bucket_index("run_end", step) - F.sum(run_length).over(merge_window),
        )
        .groupBy(*keys, "_day", "_run")
        .agg(
            *[
                merge(c).alias(c)
                for merge, c in [
                    (F.min, "run_start"),
                    (F.max, "run_end"),
                    (F.max, "run_peak"),
                ]
            ]
        )
        .select(
            *keys, "run_start", "run_end", run_length.alias("run_length"), "run_peak"
        )
    )
