"""Tests for the quality classifier. The low-quality texts are corrupted on purpose."""

import random

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_random_text
from tests.rows import table
from tickloom.llm import quality, queries
from tickloom.llm.corpus import DOCUMENT_FIELDS, read_corpus
from tickloom.llm.quality import classify_quality, drop_low_quality, parse_url_site


def make_labels_df(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


def test_classifies_held_out_documents_accurately_with_capped_training_sample(
    spark, medium_tables, monkeypatch
):
    docs, labels_df = (
        read_corpus(spark, medium_tables, name) for name in ("documents", "labels")
    )
    original_fit = quality.fit_evidence
    sample_sizes = []
    monkeypatch.setattr(
        quality,
        "fit_evidence",
        lambda rows, labels: sample_sizes.append(len(rows))
        or original_fit(rows, labels),
    )
    result_df = classify_quality(
        docs, labels_df.filter("doc_id % 2 = 0"), DOCUMENT_FIELDS, max_training_rows=150
    )
    predictions = dict(collect_rows(result_df.select("doc_id", "kept")))
    held_out = collect_rows(
        labels_df.filter("doc_id % 2 = 1").select("doc_id", "quality")
    )
    good_doc_preds, bad_doc_preds = (
        [predictions[doc_id] for doc_id, label in held_out if label == target_label]
        for target_label in (1, 0)
    )
    assert sample_sizes == [150]
    assert (
        sum(good_doc_preds) / len(good_doc_preds) >= 0.99
        and sum(bad_doc_preds) / len(bad_doc_preds) <= 0.1
    )


def test_site_priors_decide_ambiguous_texts_and_sparse_sites_shrink_to_parent_prior(
    scattered,
):
    rng = random.Random(13)
    sites = {(f"host{n}", path): (30, n / 19) for n in range(20) for path in ("a", "b")}
    sites |= {
        ("mixed", "articles"): (100, 0.95),
        ("mixed", "spam"): (100, 0.05),
        ("sparse", "a"): (1, 0.0),
    }
    labeled_sites = [
        (site, int(rng.random() < rate))
        for site, (size, rate) in sites.items()
        for _ in range(size)
    ]
    test_sites = [
        ("host0", "a"),
        ("host19", "new"),
        ("mixed", "articles"),
        ("mixed", "spam"),
    ]
    test_sites += [("sparse", "a"), ("new", "a")]
    rows = [
        (n, "the same doubtful text", *site)
        for n, site in enumerate([*test_sites, *(site for site, _ in labeled_sites)])
    ]
    labels_df = make_labels_df(
        scattered,
        [(n, label) for n, (_, label) in enumerate(labeled_sites, len(test_sites))],
    )
    results = (
        classify_quality(documents(scattered, rows), labels_df, DOCUMENT_FIELDS)
        .orderBy("doc_id")
        .head(len(test_sites))
    )
    bad_host, good_host_new_path, articles, spam, sparse, unseen = results
    assert all(abs(row.evidence) < 0.01 for row in results)
    assert [row.kept for row in (bad_host, good_host_new_path, articles, spam)] == [
        False,
        True,
        True,
        False,
    ]
    assert unseen.path_prior == pytest.approx(
        sum(label for _, label in labeled_sites) / len(labeled_sites), abs=0.01
    )
    assert good_host_new_path.path_prior == pytest.approx(good_host_new_path.host_prior)
    assert bad_host.path_prior < 0.05 < 0.2 < sparse.path_prior < unseen.path_prior


def test_handles_edge_case_rows_and_labels_and_drops_rejected_rows(scattered):
    rng = random.Random(14)
    clean_rows = [
        (n, make_random_text(rng, 80), rng.choice(["a", None]), None) for n in range(60)
    ]
    low_quality_rows = [
        (
            n,
            make_random_text(rng, 80).upper().replace(" ", "!! "),
            rng.choice(["a", None]),
            "en",
        )
        for n in range(60, 90)
    ]
    labels = [(n, int(n < 60)) for n in range(0, 90, 2)] + [
        (0, 1),
        (2, 0),
        (1, None),
        (None, 0),
        (999, 1),
    ]
    clean_rows += [
        (None, *clean_rows[0][1:]),
        clean_rows[1],
        (61, *clean_rows[2][1:]),
        (100, make_random_text(rng, 300_000), "b", "en"),
    ]
    low_quality_rows += [
        (None, *low_quality_rows[0][1:]),
        *((200 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS[:3])),
    ]
    args = (
        documents(scattered, clean_rows + low_quality_rows),
        make_labels_df(scattered, labels),
        DOCUMENT_FIELDS,
    )
    expected = [(row[0], True) for row in clean_rows] + [
        (row[0], False) for row in low_quality_rows
    ]
    assert_rows(classify_quality(*args).select("doc_id", "kept"), expected)
    filtered_df = drop_low_quality(*args)
    assert filtered_df.columns == args[0].columns
    assert_rows(filtered_df.select("doc_id", "text", "source", "lang"), clean_rows)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS[3:]])
def test_keeps_all_texts_with_zero_evidence_when_labels_are_empty(spark, texts):
    result_df = classify_quality(
        documents(spark, enumerate(texts)), make_labels_df(spark, []), DOCUMENT_FIELDS
    )
    assert_rows(result_df.select("evidence", "kept"), [(0.0, True)] * len(texts))


def test_parse_url_site_extracts_host_and_top_level_directory(spark):
    urls = [
        ("https://WWW.Example.com/news/1?x=/y/",),
        ("http://example.org/page",),
        ("a b",),
    ]
    sites_df = (
        table(spark, "url string", urls)
        .withColumns(parse_url_site(col("url")))
        .drop("url")
    )
    assert collect_rows(sites_df) == [
        ("example.com", "news"),
        ("example.org", ""),
        (None, None),
    ]


def test_query_scores_every_document(spark, small_tables):
    result_df = queries.document_quality(spark, small_tables).filter(
        "quality between 0 and 1"
    )
    assert_rows(
        result_df.select("doc_id"),
        read_corpus(spark, small_tables, "documents").select("doc_id"),
    )
