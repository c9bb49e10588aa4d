"""Exact deduplication by tree-merging sorted runs of digests, using only DataFrame functions.

Each input partition starts as a run of compact hash entries, one per row; the text itself is never shuffled. Each round
of a binomial tree of radix ``fan_in`` shuffles that many adjacent runs and merges them into one, in digest order.
Entries with the same sort digest are combined only if their lengths and SHA-256 digests also match. The combined entry
holds the id to keep and the row count.

A merged run stays range-partitioned by digest across all of its input partitions, so the root of the tree has the same
parallelism as the leaves. This also bounds skew: after the first round, a task receives at most ``fan_in`` entries for
any one text, however frequent it is.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    lower,
    octet_length,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from tickloom.llm.steps import (
    hint_no_broadcast,
    broadcast_or_salted_join,
    stored,
    text_or_empty,
    unique_column_name,
)
from tickloom.session import get_shuffle_partitions

KeepStrategy = Literal["smallest", "largest"]


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: KeepStrategy = "smallest",
    fan_in: int = 8,
    digest_bits: int = 64,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of each row.

    Among rows with identical text, the smallest or largest id is kept, according to ``keep``. Null text is treated as
    an empty string. A null id is kept only if its group has no non-null id. Rows with the same id and text all count
    toward ``group_size`` and get the same result. Other columns are ignored, and empty input gives an empty result.
    ``digest_bits`` affects performance only, never the result.
    """
    entries = _build_hash_entries(docs, id_col, text_col, digest_bits)
    duplicate_groups = _find_duplicate_texts(entries, keep, fan_in)
    keep_id = coalesce("keep_id", "id")
    return broadcast_or_salted_join(
        entries.select("id", "sha256"),
        duplicate_groups,
        ["sha256"],
        "group_size",
        "left",
    ).select(
        col("id").alias(id_col),
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("id")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: KeepStrategy = "smallest",
    fan_in: int = 8,
) -> DataFrame:
    """Return one row per distinct text, with all of its columns.

    This is the row that `find_exact_duplicates` keeps. If several rows share its id and text, any one is returned.
    """
    entries = _build_hash_entries(docs, id_col, text_col, 64)
    duplicate_groups = _find_duplicate_texts(entries, keep, fan_in)
    members = broadcast_or_salted_join(
        entries.select("id", "sha256"), duplicate_groups, ["sha256"], "group_size"
    )
    key_counts = stored(
        members.groupBy(
            "id", "sha256", col("id").eqNullSafe(col("keep_id")).alias("wins")
        ).count()
    )
    digest_col = unique_column_name("sha256", docs)
    hashed_docs = docs.withColumn(digest_col, _sha256(text_or_empty(docs, text_col)))

    def join_on_keys(keys: DataFrame, how: str) -> DataFrame:
        join_condition = hashed_docs[id_col].eqNullSafe(keys["id"]) & (
            hashed_docs[digest_col] == keys["sha256"]
        )
        return hashed_docs.join(hint_no_broadcast(keys), join_condition, how)

    deduplicated = join_on_keys(key_counts.filter("not wins or count > 1"), "left_anti")
    repeated_keep_keys = key_counts.filter("wins and count > 1")
    if not repeated_keep_keys.isEmpty():
        deduplicated = deduplicated.union(
            join_on_keys(repeated_keep_keys, "left_semi").dropDuplicates([digest_col])
        )
    return deduplicated.drop(digest_col)


def merge_runs(entries: DataFrame, keep: KeepStrategy, fan_in: int) -> DataFrame:
    """Tree-merge all runs into one entry per distinct text, with the ``id`` to keep and the count ``n_rows``."""
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError('keep must be "smallest" or "largest", and fan_in at least 2.')
    # Aggregating a struct ranks null ids last and makes Spark use sort-based instead of hash aggregation.
    if keep == "smallest":
        keep_agg = F.min(struct(col("id").isNull(), "id"))
    else:
        keep_agg = F.max(struct(col("id").isNotNull(), "id"))
    n_partitions = get_shuffle_partitions(entries.sparkSession)
    runs = entries.withColumn("n_rows", lit(1))
    partitions_per_run = 1
    while partitions_per_run < max(n_partitions, 2):
        partitions_per_run *= fan_in
        first_partition = col("slot") - col("slot") % partitions_per_run
        n_ranges = least(lit(partitions_per_run), n_partitions - first_partition)
        range_index = shiftright(shiftrightunsigned("digest", 32) * n_ranges, 32)
        shuffled = runs.withColumn(
            "slot", (first_partition + range_index).cast("int")
        ).repartitionById(n_partitions, "slot")
        grouped_by_text = shuffled.groupBy("digest", "n_bytes", "sha256", "slot")
        runs = grouped_by_text.agg(
            keep_agg["id"].alias("id"), F.sum("n_rows").alias("n_rows")
        )
    return runs


def _find_duplicate_texts(
    entries: DataFrame, keep: KeepStrategy, fan_in: int
) -> DataFrame:
    duplicates = merge_runs(entries, keep, fan_in).filter(col("n_rows") > 1)
    return stored(
        duplicates.select(
            "sha256", col("id").alias("keep_id"), col("n_rows").alias("group_size")
        )
    )


def _build_hash_entries(
    docs: DataFrame, id_col: str, text_col: str, digest_bits: int
) -> DataFrame:
    text = text_or_empty(docs, text_col)
    return stored(
        docs.select(
            (spark_partition_id() % get_shuffle_partitions(docs.sparkSession)).alias(
                "slot"
            ),
            shiftleft(xxhash64(text), 64 - digest_bits).alias("digest"),
            octet_length(text).alias("n_bytes"),
            _sha256(text).alias("sha256"),
            docs[id_col].alias("id"),
        )
    )


def _sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))
