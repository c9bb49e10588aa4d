import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import cycle

from tests.compare import assert_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_document_rows,
)
from tickloom.llm import queries
from tickloom.llm.corpus import RECIPE
from tickloom.llm.mixing import MixRecipe, build_mix_report, mix_sources


def corpus() -> list[tuple]:
    rng = random.Random(8)
    sources = ["hot"] * 600 + ["B", "a", "Ｗ", "𝒜", None] * 60 + ["tiny"]
    rows = [
        (n, make_random_text(rng, rng.randint(1, 40)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(-n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS, 1)]
    return [
        *rows,
        (None, "no id", "B"),
        (5000, None, "wordless"),
        *[(5001, "said twice", "hot")] * 2,
    ]


def assert_matches_recipe(report_df, rows: list[tuple]) -> None:
    sizes = [len((text or "").encode().split()) for _, text, _ in rows]
    totals = Counter()
    for (_, _, source), size in zip(rows, sizes):
        totals[source] += size
    weights = dict(
        zip(
            sorted(totals, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets, remaining_budget = {}, 1.5 * totals.total()
    while weights:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        allocated = {
            source: 2 * totals[source]
            for source in shares
            if shares[source] > 2 * totals[source]
        } or shares
        targets, remaining_budget = targets | allocated, remaining_budget - sum(
            allocated.values()
        )
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in allocated
        }

    actual = report_df.collect()
    expected = [
        (doc_id, size, totals[source], targets[source])
        for (doc_id, _, source), size in zip(rows, sizes)
    ]
    assert_rows([row[:4] for row in actual], expected)
    rows_by_source = defaultdict(list)
    for row in actual:
        assert row.copies in (0, 1, 2) and row.taken == row.copies * row.size
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )


def test_each_source_is_within_half_a_document_of_target_after_many_refinements(
    scattered,
):
    assert_matches_recipe(
        build_mix_report(
            documents(scattered, corpus()), replace(RECIPE, bucket_bits=4)
        ),
        corpus(),
    )


def test_mix_matches_report_across_partitionings_and_smaller_budget_yields_subset(
    spark,
):
    docs = documents(spark, corpus())
    mixed_df = mix_sources(documents(spark, corpus(), partitions=7), RECIPE)
    assert mixed_df.columns == docs.columns
    reported_copies = collect_rows(
        build_mix_report(docs, RECIPE).select("doc_id", "copies")
    )
    row_counts = Counter(collect_rows(mixed_df.select("doc_id", "threshold")))
    assert row_counts == Counter(
        (doc_id, "threshold")
        for doc_id, copies in reported_copies
        for _ in range(copies)
    )
    assert (
        Counter(
            collect_rows(
                mix_sources(docs, replace(RECIPE, budget=0.4)).select(
                    "doc_id", "threshold"
                )
            )
        )
        < row_counts
    )


def test_explicit_weights_exclude_unlisted_sources_and_respect_max_repeats(spark):
    rows = [
        (1, "word " * 300_000, "long"),
        (2, "two words", None),
        (3, "left out", "other"),
    ]
    report_df = build_mix_report(
        documents(spark, rows),
        MixRecipe({"long": 1, None: 1, "absent": 9}, budget=10, max_repeats=3),
    )
    assert_rows(
        report_df.select("doc_id", "target", "taken"),
        [(1, 9e5, 900_000), (2, 6.0, 6), (3, 0.0, 0)],
    )


def test_empty_input_returns_empty_result(spark):
    assert build_mix_report(documents(spark, []), RECIPE).isEmpty()


def test_query_matches_recipe(spark, medium_tables):
    assert_matches_recipe(
        queries.source_mix(spark, medium_tables), read_document_rows(medium_tables)
    )
