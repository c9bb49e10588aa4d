import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_random_text,
    read_document_rows,
)
from tickloom.llm import minimizers, queries
from tickloom.llm.suffix_dedup import remove_repeated_substrings


def brute_force_remove_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[n : n + length] for text in texts for n in range(len(text) - length + 1)
    )
    result = []
    for row, text in zip(rows, texts):
        mask = bytearray(len(text))
        for start in (
            n
            for n in range(len(text) - length + 1)
            if window_counts[text[n : n + length]] > 1
        ):
            mask[start : start + length] = b"x" * length
        spans = [list(match.span()) for match in re.finditer(b"x+", mask)]
        result.append(
            (
                row[0],
                len(text),
                spans,
                bytes(byte for byte, is_masked in zip(text, mask) if not is_masked),
            )
        )
    return result


def run_remove_repeats(docs, *args, **kwargs) -> list[tuple]:
    rows = collect_rows(remove_repeated_substrings(docs, *args, **kwargs))
    return [
        (doc_id, size, [[s["start"], s["end"]] for s in spans], deduped_bytes)
        for doc_id, size, spans, deduped_bytes in rows
    ]


def test_matches_brute_force_byte_for_byte(scattered):
    rng = random.Random(2)
    at_threshold, below_threshold, split_text, passage = (
        rng.randbytes(200).hex()[:size] for size in (200, 199, 300, 333)
    )
    base_text = make_random_text(rng, 400)
    long_text = rng.randbytes(300_000).hex()
    texts = [
        *EDGE_CASE_TEXTS,
        "short",
        "short",
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        at_threshold,
        f"<{below_threshold}>",
        f"[{below_threshold}]",
    ]
    texts += [
        split_text[:150],
        split_text[150:],
        split_text,
        f"é{passage}è",
        f"ĩ{passage}ê",
        "z" * 200,
        "y" * 201,
        "漢字" * 35,
    ]
    texts += [
        f"{make_random_text(rng, 30)} {passage} {make_random_text(rng, 30)}"
        for _ in range(40)
    ]
    texts += [
        base_text,
        base_text,
        *(apply_random_edits(rng, base_text, rng.randint(1, 12)) for _ in range(30)),
    ]
    texts += [
        long_text + long_text[1000:1250],
        long_text[262_000:262_400],
        long_text[524_287:524_487],
    ]
    duplicate_text = make_random_text(rng, 80)
    rows = [
        *enumerate(texts),
        (None, make_random_text(rng, 80)),
        (None, passage),
        (5, make_random_text(rng, 80)),
        (-1, duplicate_text),
        (-1, duplicate_text),
    ]
    assert_rows(
        run_remove_repeats(documents(scattered, rows), bucket_windows=300),
        brute_force_remove_repeats(rows, 200),
    )


@pytest.mark.parametrize(
    ("length", "first_bytes", "bucket_windows"), [(17, 3, 40), (12, 50, 1000)]
)
def test_matches_brute_force_on_low_entropy_texts_for_varying_prefix_doubling_rounds(
    spark, length, first_bytes, bucket_windows
):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("ab", [3, 1], k=rng.randint(0, 120))))
        for n in range(40)
    ]
    actual = run_remove_repeats(
        documents(spark, rows),
        length,
        first_bytes=first_bytes,
        bucket_windows=bucket_windows,
    )
    assert_rows(actual, brute_force_remove_repeats(rows, length))


def test_matches_brute_force_with_higher_aqe_initial_partition_count(spark):
    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    rows = [(n, "".join(rng.choices("ab", [3, 1], k=100))) for n in range(60)]
    assert_rows(
        run_remove_repeats(documents(session, rows), 17, first_bytes=9),
        brute_force_remove_repeats(rows, 17),
    )


def test_hash_collisions_do_not_merge_distinct_windows(monkeypatch):
    monkeypatch.setattr(
        minimizers, "substring_hashes", lambda data, _: np.zeros(len(data), np.uint64)
    )
    classes = minimizers.window_equivalence_classes(
        np.frombuffer(b"abcabdab", np.uint8), np.array([0, 6, 8]), 2
    )
    assert classes[0] == classes[3] == classes[5] and len(set(classes)) == 4


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_tables):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force_remove_repeats(
            read_document_rows(small_tables), 200
        )
    ]
    assert_rows(queries.repeated_passages(spark, small_tables), expected)
