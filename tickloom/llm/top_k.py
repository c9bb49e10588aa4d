"""Exact top-k search by inner product, using the threshold algorithm of Fagin, Lotem and Naor (2001).

Candidates are hash-partitioned into shards and queries into blocks. Each task takes one shard and one block, sorts the
shard once per dimension and scans the sorted lists until no unseen row can enter a query's top ``k``. It emits only
``k`` rows per query and shard, and merging these partial results gives the exact global top ``k``.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.steps import stored

_NO_SCORE = np.iinfo(np.int64).min + 1
_QUERY_BATCH_SIZE = 256


def quantize(vector: Column, scale: float = 256) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``. Non-finite components become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def top_k_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tile_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top candidates per query by inner product: ``query_id``, ``rank``, the id and ``score``.

    Ids and components must be integers; see `quantize`. Ties are broken by the smaller id, and candidates with the same
    id as the query are excluded. Each task holds about ``tile_rows`` vectors from each input.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are zero-padded.
    Duplicate candidates can occupy several ranks. Queries are deduplicated, and different queries with the same id
    share one ranking. Other columns are ignored, and the result is empty if either input is. An error is raised if the
    vectors are large enough that a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    valid_queries = stored(
        _select_valid_vectors(queries, id_col, vector_col).distinct()
    )
    valid_candidates = stored(_select_valid_vectors(candidates, id_col, vector_col))
    n_blocks, n_shards = (
        max(1, math.ceil(df.count() / tile_rows))
        for df in (valid_queries, valid_candidates)
    )

    def assign_bucket(n_buckets: int) -> Column:
        return pmod(
            xxhash64("id", "vector", spark_partition_id()), lit(n_buckets)
        ).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = np.concatenate(
            [np.zeros((3, 0), np.int64), *_search_tile(block, shard, k)], axis=1
        )
        return pa.table(list(results), names=["query_id", "id", "score"])

    blocks = (
        valid_queries.withColumn("block", assign_bucket(n_blocks))
        .withColumn("shard", explode_buckets(n_shards))
        .groupBy("block", "shard")
    )
    shards = (
        valid_candidates.withColumn("shard", assign_bucket(n_shards))
        .withColumn("block", explode_buckets(n_blocks))
        .groupBy("block", "shard")
    )
    shard_top_k = blocks.cogroup(shards).applyInArrow(
        search, "query_id long, id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = shard_top_k.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    )
    return ranked.filter(col("rank") <= k)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        df[id_col].cast("long").alias("id"), df[vector_col].alias("vector")
    )
    if not vectors.dtypes[1][1].endswith("int>"):
        raise TypeError(
            f"{vector_col} must hold arrays of integers; quantize it first."
        )
    return vectors.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> Iterator[np.ndarray]:
    """Yield stacked query ids, candidate ids and scores for each query's top ``k`` rows in the shard."""
    if not block.num_rows or not shard.num_rows:
        return
    n_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (block, shard)
        ),
    )
    index = SortedListIndex(shard["id"].to_numpy(), _matrix(shard, n_dims))
    query_ids = block["id"].to_numpy()
    vectors = _matrix(block, n_dims)
    for start in range(0, len(vectors), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        rows, scores, _ = index.search(query_ids[batch_slice], vectors[batch_slice], k)
        query_idx, rank_idx = np.nonzero(scores != _NO_SCORE)
        yield np.stack(
            [
                query_ids[batch_slice][query_idx],
                index.ids[rows[query_idx, rank_idx]],
                scores[query_idx, rank_idx],
            ]
        )


def _matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    matrix = np.zeros((table.num_rows, n_dims), np.int64)
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix[np.arange(n_dims) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix


class SortedListIndex:
    """A shard of vectors in id order, with one list of row indices per dimension, sorted by that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        id_order = np.argsort(ids)
        self.ids = ids[id_order]
        self.vectors = vectors[id_order]
        self.rising_rows = np.argsort(self.vectors, axis=0)
        self.rising_values = np.take_along_axis(self.vectors, self.rising_rows, axis=0)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top ``k`` row indices and scores, and the number of rows scored.

        Lists are scanned in descending order for non-negative query components and ascending order for negative ones.
        Queries advance in lockstep and share random accesses, so a row reached by any query is scored for all active
        queries at once.
        """
        n_rows = len(self.ids)
        dtype = self._exact_type(queries)
        best_rows = np.full((len(queries), k), n_rows)
        best_scores = np.full((len(queries), k), _NO_SCORE)
        unseen = np.ones(n_rows, bool)
        active = np.arange(len(queries))
        depth = 0
        while active.size and unseen.any():
            prev_depth = depth
            depth = min(n_rows, depth + 1 + depth // 2)
            weights = queries[active]
            top_rows = self.rising_rows[
                n_rows - depth : n_rows - prev_depth, (weights >= 0).any(axis=0)
            ]
            bottom_rows = self.rising_rows[prev_depth:depth, (weights < 0).any(axis=0)]
            new_rows = np.union1d(top_rows, bottom_rows)
            new_rows = new_rows[unseen[new_rows]]
            unseen[new_rows] = False

            scores = (
                weights.astype(dtype) @ self.vectors[new_rows].T.astype(dtype)
            ).astype(np.int64)
            scores[query_ids[active, None] == self.ids[new_rows]] = _NO_SCORE
            best_rows[active], best_scores[active] = _merge_top_k(
                best_rows[active], best_scores[active], new_rows, scores
            )

            upper_bounds = self.rising_values[-depth]
            lower_bounds = self.rising_values[depth - 1]
            threshold = (
                np.maximum(weights, 0) @ upper_bounds
                + np.minimum(weights, 0) @ lower_bounds
            )
            kth_score = best_scores[active, -1]
            kth_row = best_rows[active, -1]
            active = active[
                (threshold > kth_score)
                | ((threshold == kth_score) & (unseen.argmax() < kth_row))
            ]
        return best_rows, best_scores, int(n_rows - unseen.sum())

    def _exact_type(self, queries: np.ndarray) -> type:
        """Choose an exact dtype for scoring. float64 is much faster than int64, but needs partial sums below 2**53."""
        max_abs_score = (
            np.abs(queries.astype(float))
            @ np.abs(self.rising_values[[0, -1]].astype(float)).max(axis=0)
        ).max()
        if max_abs_score >= 2.0**63:
            raise OverflowError(
                "Inner products of these vectors may not fit into 64 bits; use a smaller scale."
            )
        return np.float64 if max_abs_score < 2.0**53 else np.int64


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new_rows: np.ndarray, new_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored rows into each query's current top ``k``, returning rows and scores in rank order."""
    n_queries, k = rows.shape
    query_idx, candidate_idx = np.nonzero(new_scores >= scores[:, -1:])
    all_queries = np.concatenate([np.repeat(np.arange(n_queries), k), query_idx])
    all_rows = np.concatenate([rows.ravel(), new_rows[candidate_idx]])
    all_scores = np.concatenate([scores.ravel(), new_scores[query_idx, candidate_idx]])
    order = np.lexsort((all_rows, -all_scores, all_queries))
    top_k_idx = order[
        np.searchsorted(all_queries[order], np.arange(n_queries))[:, None]
        + np.arange(k)
    ]
    return all_rows[top_k_idx], all_scores[top_k_idx]
