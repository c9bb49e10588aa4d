"""DataFrame helpers shared by the corpus operators: materialization, skew-resistant joins and interval merging."""

import itertools
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tickloom.session import get_shuffle_partitions, using_settings
from tickloom.sources.folders import Folder
from tickloom.workspace import (
    fits_broadcast_threshold,
    create_scratch_folder,
    get_shared_folder,
)

Materializer = Callable[[DataFrame], DataFrame]

#: Each salt of a skewed key gets roughly the average partition size divided by this number.
_SHARES_PER_PARTITION = 4


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder. The table survives executor loss, but not the application's exit."""
    return _write_and_reload(
        rows, f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like `stored` whose tables are deleted when the context exits."""
    table_ids = itertools.count()
    with (
        Folder(spark, get_shared_folder(spark)) / f"tickloom-steps-{uuid.uuid4().hex}"
    ).made_for_block() as folder:
        yield lambda rows: _write_and_reload(rows, f"{folder.path}/{next(table_ids)}")


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    # The upstream shuffle files are no longer needed once the table is written.
    with using_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


def text_or_empty(docs: DataFrame, name: str) -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return coalesce(docs[name], lit(""))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with a column of any of the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def num_blocks(size: Column, block_size: float) -> Column:
    """Return the number of blocks needed to hold ``size``, with a minimum of one."""
    return greatest(ceil(size / block_size), lit(1)).cast("int")


def surrogate_key(spark: SparkSession) -> Column:
    """Generate unique, fairly dense ids for the rows of an aggregation. Materialize the rows before using the ids.

    Evaluation fails if the rows span more partitions than the session uses for an aggregation, as ids could collide.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(initial_partitions or 0),
    )
    partition_limit_error = raise_error(
        f"Cannot number rows in more than {max_partitions} partitions"
    )
    partition_id = when(
        spark_partition_id() < max_partitions, spark_partition_id()
    ).otherwise(partition_limit_error)
    return (
        monotonically_increasing_id().bitwiseAND((1 << 33) - 1) * max_partitions
        + partition_id
    )


def hint_no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for the narrow side of a join whose size grows with the corpus.

    This side is never broadcast, so the join plan is the same at any scale. It becomes the build side and the other
    side is streamed, which avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def broadcast_or_salted_join(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size_col: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast ``groups`` if it fits the broadcast threshold; otherwise fall back to `salted_join`."""
    if fits_broadcast_threshold(groups):
        return _null_safe_join(rows, broadcast(groups), keys, how)
    return salted_join(rows, groups, keys, size_col, how)


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size_col: str,
    how: str = "inner",
    *,
    grows: bool = False,
) -> DataFrame:
    """Join ``rows`` to the per-group data in ``groups``, salting skewed keys. The join is null-safe.

    ``groups`` must be cheap to rescan, and its ``size_col`` column must hold the number of rows with each key. Rows of
    large groups are salted across several tasks. Only the keys of those groups are broadcast, and there are at most
    `_SHARES_PER_PARTITION` of them per shuffle partition. Set ``grows`` to apply `hint_no_broadcast` to ``groups``.
    """
    rows_per_salt = max(
        1,
        (groups.agg(F.sum(size_col)).first()[0] or 0)
        / _SHARES_PER_PARTITION
        / get_shuffle_partitions(rows.sparkSession),
    )
    salt_col = unique_column_name("salt", rows, groups)
    n_salts = num_blocks(col(size_col), rows_per_salt)
    skewed_keys = (
        groups.filter(n_salts > 1).select(*keys, n_salts.alias(salt_col)).distinct()
    )
    # Hashing the input partition id spreads even identical rows and, unlike a random salt, is stable across retries.
    integer_columns = [
        rows[index]
        for index, (_, dtype) in enumerate(rows.dtypes)
        if dtype in ("int", "bigint")
    ]
    salt_hash = xxhash64(spark_partition_id(), *integer_columns)
    with_salt_counts = _null_safe_join(rows, broadcast(skewed_keys), keys, "left")
    salted_rows = with_salt_counts.withColumn(
        salt_col, pmod(salt_hash, coalesce(salt_col, lit(1))).cast("int")
    )
    salted_groups = groups.withColumn(salt_col, explode(sequence(lit(0), n_salts - 1)))
    return _null_safe_join(
        salted_rows,
        hint_no_broadcast(salted_groups) if grows else salted_groups,
        [*keys, salt_col],
        how,
    ).drop(salt_col)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_aliases = {
        key: unique_column_name(f"{key}_twin", left, right) for key in keys
    }
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals per key. Each key is processed in a single task."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_boundaries = intervals.withColumn(
        "opens",
        when(prev_max_end.isNull() | (col("start") > prev_max_end), col("start")),
    )
    with_merged_start = with_boundaries.withColumn("start", F.max("opens").over(window))
    return with_merged_start.groupBy(*keys, "start").agg(
        F.max("end").alias("end"), *aggregations
    )
