"""Near-deduplication with MinHash LSH.

1. Compute a signature for each text in one pass. Collapse texts with identical shingle sets to one representative.
2. Split the signatures into bands. Representatives that match on a band share a bucket.
3. Compare full signatures within each bucket. The connected components of those edges are the candidate clusters.
4. Fetch only the texts in candidate clusters and verify their edges against the full shingle sets.
5. The connected components of the verified edges are the near-duplicate clusters.

Steps 3 and 4 produce spanning forests instead of all pairs; see `linking`. Connected components are computed with
alternating large-star and small-star steps. Many texts that share a template without being near duplicates would make
steps 3 and 4 quadratic, so such a bucket is passed on whole as one candidate cluster, which `prefix_filter` splits
before any shingle sets are compared.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    lit,
    substring,
    xxhash64,
)

from tickloom.llm.batches import split_batches_by_bytes
from tickloom.llm.linking import LargeGroupLinker, find_spanning_edges
from tickloom.llm.minhash import MINHASH_VALUE_BYTES, SLICE_BYTES, MinHash
from tickloom.llm.prefix_filter import find_candidate_edges
from tickloom.llm.steps import (
    Materializer,
    hint_no_broadcast,
    broadcast_or_salted_join,
    salted_join,
    scratch_tables,
    stored,
    text_or_empty,
)
from tickloom.operators.components import connected_components

_BLOCK_BYTES = 2 << 20
_SIGNATURES_PER_TEXT = 4


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    minhash: MinHash = MinHash(),
    block_rows: int = 256,
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` of each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Each task compares about
    twice ``block_rows`` texts at a time; this setting does not affect the result.

    Null texts and texts with no words match nothing. Rows with a null id also match nothing; they are kept and have a
    null component. Rows that share an id are treated as one document with the edges of all their texts. Other columns
    are ignored, and empty input gives an empty result.
    """
    shingle_counts, duplicates = _find_sizes_and_duplicates(
        docs, id_col, text_col, minhash, block_rows
    )
    return shingle_counts.join(duplicates, "id", "left").select(
        col("id").alias(id_col),
        "n_shingles",
        coalesce("root", "id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    minhash: MinHash = MinHash(),
    block_rows: int = 256,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all of their columns."""
    _, duplicates = _find_sizes_and_duplicates(
        docs, id_col, text_col, minhash, block_rows
    )
    return docs.join(duplicates, docs[id_col] == duplicates["id"], "left_anti")


def _find_sizes_and_duplicates(
    docs: DataFrame, id_col: str, text_col: str, minhash: MinHash, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``n_shingles``, and the ``root`` of each id that is not the smallest in its component."""

    def compute_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", SLICE_BYTES):
            yield pa.record_batch({"id": batch["id"], **minhash.sketch(batch["text"])})

    texts = docs.select(
        docs[id_col].cast("long").alias("id"),
        text_or_empty(docs, text_col).alias("text"),
    )
    with scratch_tables(docs.sparkSession) as materialize:
        sketches = materialize(
            texts.mapInArrow(
                compute_sketches,
                "id long, n_shingles long, set_digest binary, signature binary",
            )
        )
        valid_sketches = sketches.filter(
            col("id").isNotNull() & (col("n_shingles") > 0)
        )
        representatives, identical_set_edges = _select_representatives(
            valid_sketches, materialize
        )

        bucket_members = materialize(
            _find_lsh_bucket_members(representatives, minhash, materialize)
        )
        signature_relation = partial(minhash.signatures_agree, minhash.min_agreement())
        candidate_edges = find_spanning_edges(
            bucket_members,
            signature_relation,
            _SIGNATURES_PER_TEXT * block_rows,
            _BLOCK_BYTES,
            materialize,
            _link_all_to_core,
        )
        verified_edges = _verify_candidate_edges(
            candidate_edges, texts, minhash, block_rows, materialize
        )

        duplicates = connected_components(
            verified_edges.union(identical_set_edges)
        ).withColumnRenamed("node", "id")
        return stored(sketches.select("id", "n_shingles")), hint_no_broadcast(
            stored(duplicates)
        )


def _select_representatives(
    sketches: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the smallest id and the signature of each distinct shingle set, and edges from its other ids to that id."""
    distinct_sets = sketches.groupBy("set_digest").agg(
        F.min("id").alias("least"),
        count("*").alias("size"),
        any_value("signature").alias("item"),
    )
    distinct_sets = materialize(distinct_sets)
    duplicate_sets = distinct_sets.filter(col("size") > 1).drop("item")
    identical_set_edges = broadcast_or_salted_join(
        sketches.select("id", "set_digest"), duplicate_sets, ["set_digest"], "size"
    ).select("id", "least")
    return distinct_sets.select(col("least").alias("id"), "item"), identical_set_edges


def _find_lsh_bucket_members(
    signatures: DataFrame, minhash: MinHash, materialize: Materializer
) -> DataFrame:
    """Return the signatures in each LSH bucket with multiple members, deduplicating buckets with identical members."""
    band_bytes = MINHASH_VALUE_BYTES * minhash.rows_per_band
    band_keys = [
        xxhash64(lit(band), substring("item", 1 + band * band_bytes, band_bytes))
        for band in range(minhash.bands)
    ]
    band_entries = signatures.select("id", explode(array(*band_keys)).alias("group"))
    buckets = band_entries.groupBy("group").agg(
        count("*").alias("size"),
        F.min("id").alias("least"),
        bit_xor(xxhash64("id")).alias("members"),
    )
    distinct_buckets = (
        buckets.filter(col("size") > 1)
        .groupBy("size", "least", "members")
        .agg(F.min("group").alias("group"))
    )
    members = salted_join(
        band_entries,
        materialize(distinct_buckets.select("group", "size")),
        ["group"],
        "size",
        grows=True,
    )
    return members.select("group", "id").join(signatures, "id")


def _link_all_to_core(crowds: DataFrame) -> DataFrame:
    return crowds.select("id", "core")


def _verify_candidate_edges(
    candidate_edges: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Return edges between texts that meet the exact Jaccard threshold, within each candidate cluster."""

    def verify_within_components(
        edges: DataFrame,
        member_texts: DataFrame,
        large_group_linker: LargeGroupLinker | None = None,
    ) -> DataFrame:
        members = materialize(
            _join_texts(connected_components(edges), member_texts, materialize)
        )
        return find_spanning_edges(
            members,
            minhash.sets_overlap,
            block_rows,
            _BLOCK_BYTES,
            materialize,
            large_group_linker,
        )

    def prefix_filter_and_verify(crowds: DataFrame) -> DataFrame:
        large_group_texts = crowds.select("id", col("item").alias("text"))
        return verify_within_components(
            find_candidate_edges(large_group_texts, minhash, materialize),
            large_group_texts,
        )

    return verify_within_components(candidate_edges, texts, prefix_filter_and_verify)


def _join_texts(
    components: DataFrame, texts: DataFrame, materialize: Materializer
) -> DataFrame:
    members = components.select(
        col("root").alias("group"), explode(array("node", "root")).alias("id")
    ).distinct()
    return texts.withColumnRenamed("text", "item").join(
        hint_no_broadcast(materialize(members)), "id"
    )
