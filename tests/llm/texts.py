"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.compare import assert_rows, collect_rows
from tests.rows import table

_SYLLABLES = "ba de ki lo mu ran sel tor vin é ñu sch".split()

#: Column names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "id ID_ sha256 digest slot keep_id group_size salt size n_rows passes threshold copy draw root item group content "
    "data start end spans quality label both payload rank score source_twin a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's THEY'RE 12345 ...!!! <|endoftext|>a<|startoftext|> <|ENDOFTEXT|>",
    "İstanbul ΟΔΟΣ Straße é ́ ǅ 漢字かな 😀👩‍👩‍👧 ½²",
    "no break em\u0085next\x1cfile\x00nul​zero﻿",
    "a" * 5000,
    "ab" * 1500 + " " + "!" * 700,
]


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source[, lang]]) rows and add all `CONFLICTING_COLUMNS`."""
    df = table(spark, "doc_id long, text string, source string, lang string", rows)
    return with_conflicting_columns(df.repartition(partitions))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def read_document_rows(tables_dir: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(
            f"{tables_dir}/documents.parquet", columns=["doc_id", "text", "source"]
        )
    )


def load_reference_tokenizer(filename: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def assert_matches_corpus_sql(actual_df: DataFrame, sql: str, tables_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = actual_df.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows(collect_rows(actual), collect_rows(expected))
