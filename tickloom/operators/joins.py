"""Skew-resistant joins for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickloom.operators.ordering import (
    POSITION_COL,
    RunningAggregate,
    with_sort_position,
    with_running_aggregates,
)
from tickloom.session import get_shuffle_partitions
from tickloom.workspace import materialize_lookup_table


def join_group_values(
    df: DataFrame, group_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join per-group values onto each row. With no keys there is a single group, so scalar subqueries are used."""
    if keys:
        return df.join(materialize_lookup_table(group_values), list(keys))
    return df.withColumns(
        {name: group_values.select(name).scalar() for name in group_values.columns}
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_salt: int = 256
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to distribute the output evenly. Both sides are read twice.

    Spark's built-in skew handling looks at input sizes, so it misses keys with few rows but a large fan-out. Here hot
    keys are salted on both sides: each row is hashed to one of its side's salts and replicated across the other side's,
    so no salt pair joins much more than ``rows_per_salt`` rows from either side. Other keys are not replicated.
    """
    tagged_keys = left.select(*keys, lit(0).alias("_side")).union(
        right.select(*keys, lit(1))
    )
    salt_counts = [
        ceil(count_if(col("_side") == side) / rows_per_salt).alias(f"_salts{side}")
        for side in (0, 1)
    ]
    hot_keys = materialize_lookup_table(
        tagged_keys.groupBy(*keys)
        .agg(*salt_counts)
        .filter(col("_salts0") * col("_salts1") > 1)
    )
    salted_keys = [*keys, "_salt0", "_salt1"]

    def add_salts(df: DataFrame, side: int) -> DataFrame:
        own_salt_count, other_salt_count = (
            coalesce(f"_salts{index}", lit(1)) for index in (side, 1 - side)
        )
        return (
            df.join(hot_keys, list(keys), "left")
            .withColumn(
                f"_salt{side}",
                when(
                    own_salt_count > 1, pmod(xxhash64(*df.columns), own_salt_count)
                ).otherwise(0),
            )
            .withColumn(
                f"_salt{1 - side}", explode(sequence(lit(0), other_salt_count - 1))
            )
            .drop("_salts0", "_salts1")
            .repartition(get_shuffle_partitions(df.sparkSession), *salted_keys)
        )

    return (
        add_salts(left, 0)
        .join(add_salts(right, 1), salted_keys)
        .drop("_salt0", "_salt1")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    strictly_before: bool = False,
    last_by: Sequence[Column | str] = (),
    block_rows: int = 100_000,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time, or to nulls if none exists.

    Ties on time go to the last right row in ``last_by`` order. The inputs must share no column names other than the
    keys. They are unioned and sorted, and right rows are forward-filled, so a left row is never paired with more than
    one right row, however many rows its key has.
    """
    right_columns = [name for name in right.columns if name not in keys]
    unioned = left.withColumn("_is_probe", lit(True)).unionByName(
        right.withColumn("_is_probe", lit(False)), allowMissingColumns=True
    )
    tie_breaker = desc("_is_probe") if strictly_before else asc("_is_probe")
    ordered = with_sort_position(
        unioned, [*keys, coalesce(left_time, right_time), tie_breaker, *last_by]
    )
    latest_right_row = RunningAggregate(
        F.max, when(~col("_is_probe"), struct(POSITION_COL, *right_columns))
    )
    matched = with_running_aggregates(
        ordered,
        keys,
        col(POSITION_COL),
        {"_fact": latest_right_row},
        block_size=block_rows,
    )
    return matched.filter("_is_probe").select(
        *left.columns, *[col("_fact")[c].alias(c) for c in right_columns]
    )
