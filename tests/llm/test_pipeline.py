import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import (
    documents,
    apply_random_edits,
    load_reference_tokenizer,
    make_random_text,
)
from tests.rows import table
from tickloom.llm.corpus import TOKENIZER_FILE, read_corpus
from tickloom.llm.steps import stored


def write_corpus(spark, corpus_dir, rows, labels) -> str:
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a test corpus and return its directory.

    Ids below 100 are clean, 1xx are deliberately low quality, 2xx are exact duplicates and 3xx are near duplicates.
    """
    rng = random.Random(15)
    texts = {n: make_random_text(rng, 20_000 if n == 59 else 120) for n in range(60)}
    texts |= {
        n: make_random_text(rng, 120).replace(" ", "### ") for n in range(100, 120)
    } | {120: None, 121: ""}
    texts |= {200 + n: texts[n] for n in range(5)} | {
        300 + n: apply_random_edits(rng, texts[n], 1) for n in range(3, 8)
    }
    texts[None] = make_random_text(rng, 120)
    rows = [
        (n, text, rng.choice(["a", "b", "c", None]), rng.choice(["en", None]))
        for n, text in texts.items()
    ]
    labels = [(n, int(n < 100)) for n in [*range(0, 60, 2), *range(100, 120, 2)]]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[20]], labels
    )


def test_each_stage_returns_expected_rows_and_end_to_end_run_matches(spark, folder):
    docs = input_docs = read_corpus(spark, folder, "documents")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
        assert docs.schema == input_docs.schema
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))
        )
    assert ids_by_stage["quality"] == Counter(
        [None, 20, *range(60), *range(200, 205), *range(303, 308)]
    )
    assert ids_by_stage["exact_dedup"] == Counter(
        [None, *range(5, 60), *range(200, 205), *range(303, 308)]
    )
    assert ids_by_stage["near_dedup"] == Counter(
        [None, *range(5, 60), *range(200, 205)]
    )
    assert set(ids_by_stage["mixing"]) <= set(ids_by_stage["near_dedup"]) and set(
        ids_by_stage["mixing"].values()
    ) == {1, 2}
    assert set(collect_rows(docs)) <= set(collect_rows(input_docs))

    tokenizer = load_reference_tokenizer(TOKENIZER_FILE)
    expected = [
        (
            doc_id,
            np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
            ).tobytes(),
        )
        for doc_id, text in collect_rows(docs.select("doc_id", "text"))
    ]
    assert_rows(
        corpus_pipeline.run(spark, folder).select("doc_id", "token_ids"), expected
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
