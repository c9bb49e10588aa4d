import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.compare import assert_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    apply_random_edits,
    make_random_text,
)
from tests.rows import table
from tickloom.llm import queries
from tickloom.llm.linking import find_spanning_edges
from tickloom.llm.minhash import MinHash
from tickloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tickloom.llm.prefix_filter import find_candidate_edges
from tickloom.llm.steps import stored
from tickloom.operators.components import connected_components


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    word_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for ((id_a, _), a), ((id_b, _), b) in combinations(zip(rows, shingle_sets), 2):
        if (
            None not in (id_a, id_b)
            and (overlap := len(a & b))
            and 100 * overlap >= 75 * (len(a) + len(b) - overlap)
        ):
            min_root, max_root = sorted([roots[id_a], roots[id_b]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)
    hot_text = make_random_text(rng, 150)
    borderline_text = make_random_text(rng, 100)
    long_text = make_random_text(rng, 60_000)
    passage = make_random_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Three SHORT words",
        "three\tshort\nwords ",
        "three short",
        "É",
        "é",
    ]
    texts += [make_numbered_words("at", 0, 104), make_numbered_words("at", 0, 79)]
    texts += [make_numbered_words("below", 0, 104), make_numbered_words("below", 0, 78)]
    texts += [make_numbered_words("chain", 10 * n, 10 * n + 100) for n in range(40)]
    texts += (
        [hot_text] * 20
        + [apply_random_edits(rng, hot_text, 1) for _ in range(60)]
        + [apply_random_edits(rng, hot_text, 5) for _ in range(10)]
    )
    texts += [apply_random_edits(rng, borderline_text, 2) for _ in range(60)]
    texts += [
        f"{passage} {make_random_text(rng, rng.randint(8, 25))}" for _ in range(50)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 500),
        long_text[:5000] + make_random_text(rng, 2000),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -3),
        (None, hot_text),
        (None, None),
        (700, "one id"),
        (700, "one id"),
        (701, "ONE ID"),
    ]


def test_components_match_brute_force_when_groups_span_many_blocks(scattered):
    rows = make_edge_case_corpus()
    assert_rows(
        find_near_duplicates(documents(scattered, rows), block_rows=4),
        brute_force_near_duplicates(rows),
    )


def test_drop_near_duplicates_keeps_smallest_id_per_component(spark):
    rows = make_edge_case_corpus()
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "root"),
        [
            (doc_id, "root")
            for doc_id, *_, is_kept in brute_force_near_duplicates(rows)
            if is_kept
        ],
    )


def test_large_group_of_similar_rows_needs_linear_comparisons(spark):
    rows = [(0, n, "alike") for n in range(3000)]
    comparison_count = spark.sparkContext.accumulator(0)

    def make_match_all_predicate(_):
        return lambda _row, candidates: comparison_count.add(
            len(candidates)
        ) or np.ones(len(candidates), bool)

    members_df = stored(table(spark, "group long, id long, item string", rows))
    edges = set(
        collect_rows(
            find_spanning_edges(
                members_df, make_match_all_predicate, 50, 1 << 20, stored
            )
        )
    )
    assert len(edges) == 2999 and len({root for _, root in edges}) == 1
    assert comparison_count.value < 2 * 3000


def test_texts_sharing_only_a_template_need_linear_comparisons(spark):
    rng = random.Random(4)
    compared_text_count = spark.sparkContext.accumulator(0)

    class CountingMinHash(MinHash):
        def sets_overlap(self, texts):
            compared_text_count.add(len(texts))
            return super().sets_overlap(texts)

    template = make_random_text(rng, 84)
    texts = [f"{template} {make_numbered_words(f'own{n}-', 0, 20)}" for n in range(600)]
    rows = list(
        enumerate(texts + [apply_random_edits(rng, text, 1) for text in texts[:100]])
    )
    assert_rows(
        find_near_duplicates(
            documents(spark, rows), minhash=CountingMinHash(), block_rows=16
        ),
        brute_force_near_duplicates(rows),
    )
    assert compared_text_count.value < 4 * len(rows)


def test_prefix_filter_has_no_false_negatives_and_separates_texts_just_below_threshold(
    spark,
):
    rows = [
        (doc_id, text or "")
        for doc_id, text in make_edge_case_corpus()
        if doc_id is not None
    ]
    # Each text has 60 shared and 10 or 11 unique shingles: Jaccard similarity 60/80 meets the threshold, 60/82 does not.
    for first_id, prefix, n_unique in [(1000, "near", 10), (2000, "far", 11)]:
        shared_text = make_numbered_words(prefix, 0, 64)
        rows += [
            (
                first_id + n,
                f"{shared_text} {make_numbered_words(f'{prefix}{n}-', 0, n_unique)}",
            )
            for n in range(5)
        ]
    edges_df = find_candidate_edges(
        table(spark, "id long, text string", rows), MinHash(), stored
    )
    component_by_id = {doc_id: doc_id for doc_id, _ in rows} | dict(
        collect_rows(connected_components(edges_df))
    )
    assert all(
        component_by_id[doc_id] == component_by_id[root]
        for doc_id, _, root, _ in brute_force_near_duplicates(rows)
    )
    assert [component_by_id[1000 + n] for n in range(5)] == [1000] * 5
    assert [component_by_id[2000 + n] for n in range(5)] == list(range(2000, 2005))


def test_signature_agreement_at_threshold_matches_expected_distribution():
    minhash = MinHash()
    texts = [
        make_numbered_words(f"w{pair}-", 0, end)
        for pair in range(500)
        for end in (104, 79)
    ]
    signatures = np.frombuffer(
        b"".join(minhash.sketch(pa.array(texts))["signature"].to_pylist()), np.uint16
    )
    matches = np.equal(*signatures.reshape(500, 2, minhash.bands, -1).swapaxes(0, 1))
    agreement = matches.sum(axis=(1, 2))
    assert abs(agreement.mean() - 180) < 1 and abs(agreement.std() - 6.7) < 0.7
    assert (
        agreement.min() >= minhash.min_agreement()
        and matches.all(axis=2).any(axis=1).all()
    )


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_tables):
    result_df = queries.near_duplicate_groups(spark, medium_tables)
    assert_matches_corpus_sql(
        result_df, queries.NEAR_DUPLICATE_GROUPS_SQL, medium_tables
    )
