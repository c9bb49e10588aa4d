"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    log1p,
    percentile,
    rint,
    row_number,
    sequence,
    signum,
    struct,
)

from tickloom.functions.clock import floor_div
from tickloom.operators.ordering import POSITION_COL, numbered, with_sort_position
from tickloom.workspace import materialize_lookup_table

# Spark's exact percentile buffers a group's values in one task's memory, for up to 128 groups at a time.
MAX_IN_MEMORY_VALUES = 50_000


def exact_quantile(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    q: float,
    in_memory_values: int = MAX_IN_MEMORY_VALUES,
) -> DataFrame:
    """Return one row per group with ``value_count`` and the linearly interpolated ``quantile`` of its non-null values.

    Uses Spark's percentile if no group has more than ``in_memory_values`` values. Otherwise, builds a log-scale
    histogram, runs a distributed sort on the values in the bins around each group's quantile, and selects the two
    nearest by row number. The input is scanned more than once.
    """
    _validate_quantile(q)
    values = rows.select(*keys, value).filter(col(value).isNotNull())
    max_group_size = values.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if max_group_size <= in_memory_values:
        return values.groupBy(*keys).agg(
            count("*").alias("value_count"), percentile(value, q).alias("quantile")
        )

    binned = values.withColumn("_bin", _log_bucket(col(value).cast("double")))
    bin_size = col("_size")
    group_window = Window.partitionBy(*keys)
    histogram = binned.groupBy(*keys, "_bin").agg(count("*").alias("_size"))
    bin_offset = F.sum(bin_size).over(group_window.orderBy("_bin")) - bin_size
    bin_offsets = histogram.withColumns(
        {"_before": bin_offset, "value_count": F.sum(bin_size).over(group_window)}
    )
    rank = (col("value_count") - 1) * float(q)
    target_bins = bin_offsets.filter(
        (col("_before") <= ceil(rank)) & (floor(rank) < col("_before") + bin_size)
    )
    # Join on a struct for null safety: unlike plain key columns, structs match even when a field is null.
    join_key = struct(*keys, "_bin").alias("_cell")
    bin_lookup = materialize_lookup_table(
        target_bins.select(join_key, "_before", "value_count")
    )
    candidates = numbered(
        binned.select(*keys, value, join_key).join(bin_lookup, "_cell").drop("_cell"),
        [*keys, value],
        "_number",
    )
    group_offsets = candidates.groupBy(*keys, "value_count").agg(
        (F.min("_number") - F.min("_before")).alias("_first")
    )
    row_numbers = sequence(col("_first") + floor(rank), col("_first") + ceil(rank))
    target_rows = materialize_lookup_table(
        group_offsets.select(explode(row_numbers).alias("_number"))
    )
    interpolated = F.min(value) + (F.max(value) - F.min(value)) * (rank - floor(rank))
    return (
        candidates.join(target_rows, "_number")
        .groupBy(*keys, "value_count")
        .agg(interpolated.alias("quantile"))
    )


def exact_quantile_by_step(
    rows: DataFrame, steps: DataFrame, value: str, q: float, block_rows: int = 1024
) -> DataFrame:
    """Return the exact ``quantile`` of the values active at each ``stretch`` and ``step`` in ``steps``.

    A row is active within its ``stretch`` from step ``first`` to step ``last``, inclusive. Values are sorted once and
    counted per block and step; only the blocks containing a step's quantile are searched.
    """
    _validate_quantile(q)
    keys = ["stretch", "step"]
    is_active = col("step").between(col("first"), col("last"))
    values = rows.select("stretch", "first", "last", value).filter(
        col(value).isNotNull()
    )
    sorted_values = with_sort_position(values, ["stretch", value]).withColumn(
        "_block", floor_div(col(POSITION_COL), block_rows)
    )
    interval_counts = (
        sorted_values.groupBy("stretch", "_block", "first", "last")
        .count()
        .repartition("stretch", "_block")
    )
    exploded = interval_counts.withColumn("step", explode(sequence("first", "last")))
    block_counts = (
        exploded.groupBy(*keys, "_block")
        .agg(F.sum("count").alias("_size"))
        .join(steps, keys, "left_semi")
    )

    block_size = col("_size")
    rank = col("_rank")
    step_window = Window.partitionBy(keys)
    block_offset = F.sum(block_size).over(step_window.orderBy("_block")) - block_size
    ranked = block_counts.withColumns(
        {
            "_before": block_offset,
            "_rank": (F.sum(block_size).over(step_window) - 1) * float(q),
        }
    )
    target_blocks = materialize_lookup_table(
        ranked.filter(
            (col("_before") <= ceil(rank)) & (floor(rank) < col("_before") + block_size)
        )
    )
    row_index = (
        col("_before")
        + row_number().over(Window.partitionBy(*keys, "_block").orderBy(POSITION_COL))
        - 1
    )
    candidates = (
        sorted_values.join(target_blocks, ["stretch", "_block"])
        .filter(is_active)
        .withColumn("_number", row_index)
    )
    target_rows = candidates.filter(col("_number").between(floor(rank), ceil(rank)))
    interpolated = F.min(value) + (F.max(value) - F.min(value)) * (rank - floor(rank))
    return (
        target_rows.groupBy(*keys, rank)
        .agg(interpolated.alias("quantile"))
        .drop("_rank")
    )


def _log_bucket(value: Column) -> Column:
    """Return a log-scale bucket index that is non-decreasing in ``value``, with buckets about 13 percent wide."""
    return rint(signum(value) * log1p(F.abs(value) * 1e9) * 8)


def _validate_quantile(q: float) -> None:
    if not 0 <= q <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {q}.")
