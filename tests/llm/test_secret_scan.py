"""Tests for secret scanning. All keys and passwords here are fake."""

import math
import random
import re
from hashlib import sha256
from string import digits

import numpy as np
from pyspark.sql.functions import col

from tests.compare import collect_rows
from tests.llm.texts import documents
from tests.rows import table
from tickloom.llm import queries
from tickloom.llm.randomness import ENCODINGS, score_randomness

PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def find_spans_by_regex(text: str | None) -> list[list]:
    spans = [
        [kind, *match.span()]
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def run_randomness_tests(spark, tokens: list[str | None]) -> list[dict | None]:
    tokens_df = table(spark, "token string", [(token,) for token in tokens])
    return [
        result
        for (result,) in collect_rows(tokens_df.select(score_randomness(col("token"))))
    ]


def test_random_strings_of_every_encoding_have_approximately_uniform_p_values(spark):
    rng = random.Random(12)
    samples = [
        (name, "".join(rng.choices(alphabet, k=300)))
        for name, alphabet, _ in ENCODINGS
        for _ in range(60)
    ]
    results = run_randomness_tests(spark, [token for _, token in samples])
    assert [result["encoding"] for result in results] == [name for name, _ in samples]
    p_values = np.array([math.exp(-result["surprise"]) for result in results])
    assert 0.44 < p_values.mean() < 0.58 and (p_values < 0.01).mean() < 0.03


def test_patterned_tokens_fail_randomness_tests_and_unscorable_tokens_return_null(
    spark,
):
    skewed = "0008" * 4 + "8880" * 4 + "0880" * 4
    alternating = "08192a3b4c5d6e7f" * 4
    ascending = "0123456789abcdef" * 4
    *patterned, no_encoding, too_short, null = run_randomness_tests(
        spark, [skewed, alternating, ascending, "ünknown", "a", None]
    )
    assert all(result["surprise"] > 15 for result in patterned)
    assert no_encoding is too_short is null is None
