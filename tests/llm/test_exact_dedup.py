import random
import re
from collections import defaultdict
from hashlib import sha256

from pyspark.sql.functions import coalesce, lit, sha2, spark_partition_id

from tests.compare import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, assert_matches_corpus_sql, documents
from tests.sessions import create_shuffle_session
from tickloom.llm import queries
from tickloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)

LONG_TEXT = "long " * 400_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[3:],
    "X",
    "x ",
    "é",
    "é",
    LONG_TEXT,
    LONG_TEXT + "!",
    LONG_TEXT,
]
TEXTS += random.Random(0).choices(
    ["flood"] * 30 + [f"text {n}" for n in range(60)], k=300
)
ROWS = [
    *enumerate(TEXTS, -5),
    (None, "flood"),
    (None, "no id"),
    (None, "no id"),
    (900, "twice"),
    (900, "twice"),
]


def build_expected_report(select_id) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    keep_ids = {
        text: select_id((n for n in ids if n is not None), default=None)
        for text, ids in ids_by_text.items()
    }
    return [
        (
            doc_id,
            keep_ids[text],
            len(ids),
            doc_id == keep_ids[text],
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def test_keeps_smallest_id_by_default(spark):
    assert_rows(
        find_exact_duplicates(documents(spark, ROWS)), build_expected_report(min)
    )


def test_digest_collisions_do_not_merge_distinct_texts_in_deep_unbalanced_tree(spark):
    session = create_shuffle_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "7")
    result_df = find_exact_duplicates(
        documents(session, ROWS, partitions=9), keep="largest", fan_in=2, digest_bits=2
    )
    assert_rows(result_df, build_expected_report(max))


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_schema(scattered):
    docs = documents(scattered, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.schema.simpleString() == docs.schema.simpleString()
    expected = {
        (doc_id, digest, "sha256")
        for doc_id, _, _, is_kept, digest in build_expected_report(min)
        if is_kept
    }
    assert_rows(
        deduped_df.select("doc_id", sha2(coalesce("text", lit("")), 256), "sha256"),
        expected,
    )


def test_merge_runs_uses_one_shuffle_per_round_with_sort_aggregate_and_balanced_output(
    spark, capsys
):
    session = create_shuffle_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "8")
    entries_df = session.range(4000).selectExpr(
        "id", "int(id % 8) slot", "xxhash64(id) digest", "id n_bytes", "id sha256"
    )
    merged_df = merge_runs(entries_df, "smallest", fan_in=2)
    merged_df.explain()
    plan = capsys.readouterr().out
    assert (
        len(re.findall("Exchange", plan)) == 3
        and "SortAggregate" in plan
        and "HashAggregate" not in plan
    )
    assert all(
        400 < size < 600
        for _, size in merged_df.groupBy(spark_partition_id()).count().collect()
    )


def test_empty_input_returns_empty_result(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )


def test_query_matches_reference_sql(spark, medium_tables):
    result_df = queries.exact_copy_groups(spark, medium_tables)
    assert_matches_corpus_sql(result_df, queries.EXACT_COPY_GROUPS_SQL, medium_tables)
