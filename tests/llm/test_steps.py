import os
import pickle
import random
import subprocess
import sys
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tests.compare import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_text
from tests.rows import table
from tests.sessions import create_shuffle_session
from tickloom.llm.batches import Words, split_batches_by_bytes, rebatch_by_group
from tickloom.llm.minhash import MinHash
from tickloom.llm.steps import (
    broadcast_or_salted_join,
    merge_intervals,
    scratch_tables,
    surrogate_key,
    stored,
)
from tickloom.workspace import get_shared_folder


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_spreads_hot_key_across_partitions(scattered, hot_key):
    join_key = (
        when(col("id") % 3 > 0, lit(hot_key)).otherwise(col("id") + 100).alias("key")
    )
    skewed_df = scattered.range(0, 6000, numPartitions=32).select(join_key)
    joined_df = broadcast_or_salted_join(
        skewed_df, stored(skewed_df.groupBy("key").count()), ["key"], "count"
    )
    assert_rows(joined_df.groupBy("count").agg(count("*")), [(4000, 4000), (1, 2000)])
    partition_sizes = joined_df.groupBy(spark_partition_id()).agg(count("*")).collect()
    assert max(size for _, size in partition_sizes) < 3000


def test_surrogate_keys_are_unique_when_shuffle_partitions_is_unset(spark):
    session = create_shuffle_session(spark)
    session.conf.unset("spark.sql.shuffle.partitions")
    keys_df = (
        session.range(2000)
        .groupBy(col("id") % 1000)
        .count()
        .select(surrogate_key(session))
    )
    assert len(set(keys_df.collect())) == 1000


def test_surrogate_key_raises_when_keys_could_collide(spark):
    with pytest.raises(SparkRuntimeException, match="Cannot number rows"):
        spark.range(0, 100, numPartitions=20).select(surrogate_key(spark)).collect()


def test_merges_overlapping_and_adjacent_intervals(spark):
    rows = [(1, 0, 10), (1, 2, 3), (1, 10, 12), (1, 13, 14), (1, 13, 14), (2, 11, 13)]
    merged_df = merge_intervals(
        table(spark, "key int, start int, end int", rows), ["key"]
    )
    assert_rows(merged_df, [(1, 0, 12), (1, 13, 14), (2, 11, 13)])


def test_scratch_tables_are_written_to_shared_folder_and_deleted_on_exit(spark):
    with scratch_tables(spark) as materialize:
        path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert path.exists() and path.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert not path.exists()


def test_words_split_on_ascii_whitespace_and_text_boundaries():
    texts = [
        text or ""
        for text in [
            *EDGE_CASE_TEXTS,
            "ab",
            "cd",
            "a\0",
            "a",
            make_random_text(random.Random(0), 500),
        ]
    ]
    words = Words.of(pa.array(["skipped", *texts])[1:], fold_case=True)
    expected = [text.encode().lower().split() for text in texts]
    assert words.column().to_pylist() == [
        word for word_list in expected for word in word_list
    ]
    assert list(np.diff(words.offsets)) == list(map(len, expected))
    word_hashes = set(zip(words.column().to_pylist(), words.hashes()))
    assert (
        len(word_hashes)
        == len({word for word, _ in word_hashes})
        == len({value for _, value in word_hashes})
    )


def test_rebatching_preserves_rows_and_does_not_split_groups():
    input_batch = pa.record_batch(
        {
            "key": [1, 1, 2, 2, 2, 2, 3],
            "text": ["aaaa", "", "b" * 9, "c", "c", "c", "cc"],
        }
    )
    assert [
        len(batch) for batch in split_batches_by_bytes([input_batch], "text", 4)
    ] == [2, 1, 3, 1]
    rebatched = rebatch_by_group(
        [input_batch[:3], input_batch[3:3], input_batch[3:5], input_batch[5:]], ["key"]
    )
    assert [batch["key"].to_pylist() for batch in rebatched] == [
        [1, 1],
        [2, 2, 2, 2],
        [3],
    ]


def test_pickled_task_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; f, x = pickle.load(sys.stdin.buffer); pickle.dump(f(x), sys.stdout.buffer)"
    func_and_arg = MinHash().sketch, pa.array(["some words"])
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", script]
    output = subprocess.check_output(
        command, input=cloudpickle.dumps(func_and_arg), cwd=tmp_path, env=env
    )
    assert pickle.loads(output) == MinHash().sketch(func_and_arg[1])
