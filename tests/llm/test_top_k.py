import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows, collect_rows
from tests.llm.texts import assert_matches_corpus_sql, with_conflicting_columns
from tests.rows import table
from tickloom.llm import queries
from tickloom.llm.top_k import SortedListIndex, quantize, top_k_neighbours


def vectors(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<long>", rows)
    )


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    def filter_valid(rows):
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if vec_id is not None and vector is not None and None not in vector
        ]

    result = []
    for query_id, query in set(filter_valid(query_rows)):
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in filter_valid(candidate_rows)
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return result


def test_search_matches_brute_force_across_tiles_with_ties_and_edge_case_vectors(
    scattered,
):
    rng = random.Random(3)
    rows = [
        (n, [rng.randint(-2, 2) for _ in range(3)] if n % 3 else [2, 2, -1])
        for n in range(150)
    ]
    rows += [
        (200, None),
        (201, [1, None, 1]),
        (202, []),
        (203, [0, 0, 0]),
        (204, [9]),
        (205, [1, 1, 1, 50]),
    ]
    rows += [
        (None, [9, 9, 9]),
        (-1, [3, 3, 3]),
        (-1, [3, 3, 3]),
        (206, [2**30 + 1, 1, 0]),
        (207, [2**30 + 1, 2, 0]),
    ]
    actual_df = top_k_neighbours(
        vectors(scattered, rows), vectors(scattered, rows), k=5, tile_rows=40
    )
    assert_rows(actual_df, brute_force_top_k(rows, rows, 5))


@pytest.mark.parametrize(
    ("n_queries", "n_candidates"), [(2, 3), (1, 1), (0, 3), (2, 0)]
)
def test_returns_all_candidates_when_fewer_than_k(spark, n_queries, n_candidates):
    rows = [(0, [1, 0]), (1, [-1, 0]), (2, [0, 4])]
    query_rows = rows[:n_queries]
    candidate_rows = rows[:n_candidates]
    assert_rows(
        top_k_neighbours(
            vectors(spark, query_rows), vectors(spark, candidate_rows), k=5
        ),
        brute_force_top_k(query_rows, candidate_rows, 5),
    )


def test_sorted_list_search_terminates_early():
    rng = np.random.default_rng(0)
    points = rng.integers(-1000, 1000, (20_000, 2))
    query_vectors = np.array([[3, -2], [1, 1], [0, -5]])
    top_indices, _, n_scored = SortedListIndex(np.arange(len(points)), points).search(
        np.full(3, -1), query_vectors, k=5
    )
    assert (
        top_indices == np.argsort(-query_vectors @ points.T, kind="stable")[:, :5]
    ).all()
    assert n_scored < len(points) / 10


def test_rejects_scores_that_overflow_int64():
    with pytest.raises(OverflowError):
        SortedListIndex(np.array([0]), np.array([[2**40]])).search(
            np.array([1]), np.array([[2**40]]), k=1
        )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = table(
        spark,
        "x array<float>",
        [([0.5, -0.001, 0.0039, math.nan, -math.inf, None],), (None,)],
    )
    assert collect_rows(df.select(quantize(col("x")))) == [
        ([128, -1, 0, None, None, None],),
        (None,),
    ]


def test_query_matches_reference_sql(spark, medium_tables):
    actual_df = queries.nearest_embeddings(spark, medium_tables)
    assert_matches_corpus_sql(actual_df, queries.NEAREST_EMBEDDINGS_SQL, medium_tables)
