"""Test the skew-resistant ordering, quantile, join and graph operators against naive reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
)

from tests.compare import assert_rows, collect_rows
from tests.rows import at, table
from tickloom.functions.clock import MINUTE
from tickloom.operators.components import connected_components
from tickloom.operators.joins import as_of_join, salted_join
from tickloom.operators.ordering import (
    MovingAggregate,
    MovingMean,
    RunningAggregate,
    with_moving_aggregates,
    numbered,
    with_sort_position,
    with_running_aggregates,
    merge_consecutive_runs,
)
from tickloom.operators.quantiles import exact_quantile
from tickloom.session import run_concurrently
from tickloom.workspace import fits_broadcast_threshold

SCHEMA = "key string, place long, value double"


def make_skewed_rows(n_rows: int, seed: int = 0) -> list[tuple]:
    """Generate rows where about half share a hot key, `place` and `value` have duplicates, and some values are null."""
    rng = random.Random(seed)
    keys = ["hot"] * 4 + list("abcd")
    return [
        (
            rng.choice(keys),
            rng.randrange(-99, 99),
            rng.choice([None, 0.0, rng.random()]),
        )
        for _ in range(n_rows)
    ]


@pytest.mark.parametrize("within", [[], ["key"]])
def test_numbering_matches_row_number(scattered, within):
    df = table(scattered, SCHEMA, make_skewed_rows(500))
    order_by = [desc_nulls_last("value"), "place", "key"]
    expected_df = df.withColumn(
        "n", row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert_rows(numbered(df, order_by, "n", within), expected_df)


def test_duplicate_sort_keys_are_spread_across_partitions(scattered):
    duplicates_df = scattered.range(0, 4000, numPartitions=8).select(
        lit("same").alias("key")
    )
    partition_sizes_df = (
        with_sort_position(duplicates_df, ["key"]).groupBy(spark_partition_id()).count()
    )
    assert max(size for _, size in collect_rows(partition_sizes_df)) <= 1500


@pytest.mark.parametrize("strictly_before", [False, True])
def test_running_aggregates_match_unbounded_window(scattered, strictly_before):
    df = table(scattered, SCHEMA, make_skewed_rows(500))
    window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rangeBetween(Window.unboundedPreceding, -int(strictly_before))
    )
    agg_funcs = {"total": F.sum, "peak": F.max}
    aggregates = {
        name: RunningAggregate(agg_func, col("value"))
        for name, agg_func in agg_funcs.items()
    }
    actual_df = with_running_aggregates(
        df,
        ["key"],
        col("place"),
        aggregates,
        block_size=7,
        strictly_before=strictly_before,
    )
    assert_rows(
        actual_df,
        df.withColumns(
            {
                name: agg_func("value").over(window)
                for name, agg_func in agg_funcs.items()
            }
        ),
    )


def test_moving_window_frames_span_midnight(scattered):
    points = [
        (key, at("00:00") + offset * MINUTE, value)
        for key, offset, value in make_skewed_rows(300)
    ]
    value_count = count("value")
    frames = {
        "past": MovingAggregate(value_count, -30 * MINUTE, -5 * MINUTE),
        "next": MovingAggregate(value_count, MINUTE, MINUTE),
    }

    def count_in_frame(key, time, frame):
        return sum(
            k == key and v is not None and frame.start <= t - time <= frame.end
            for k, t, v in points
        )

    actual_df = with_moving_aggregates(
        table(scattered, "key string, time timestamp, value double", points),
        ["key"],
        "time",
        frames,
    )
    assert_rows(
        actual_df,
        [
            (*point, *(count_in_frame(*point[:2], frame) for frame in frames.values()))
            for point in points
        ],
    )


def test_moving_mean_matches_sliding_window_average(scattered):
    points = [
        (key, at("00:00") + offset * MINUTE, value)
        for key, offset, value in make_skewed_rows(300)
    ]
    df = table(scattered, "key string, time timestamp, value double", points)
    bounds = (-20 * MINUTE, -MINUTE)
    frames = [MovingMean(col("value"), *bounds), MovingAggregate(avg("value"), *bounds)]
    assert_rows(
        *(
            with_moving_aggregates(df, ["key"], "time", {"mean": frame})
            for frame in frames
        )
    )


def test_consecutive_runs_are_merged_across_multiple_days(scattered):
    spans = [
        (-9, -7),
        (-5, -1),
        (1, 1),
        (1430, 4400),
        (4402, 5759),
        (5761, 5762),
        (7200, 7201),
    ]
    midnight = at("00:00")
    points = [
        ("a", midnight + n * MINUTE, float(n))
        for first, last in spans
        for n in range(first, last + 1)
    ]
    df = table(
        scattered,
        "key string, time timestamp, value double",
        [*points, ("b", midnight, 1.0)],
    )
    expected = [
        ("a", midnight + a * MINUTE, midnight + b * MINUTE, b - a + 1, float(b))
        for a, b in spans
    ]
    expected.append(("b", midnight, midnight, 1, 1.0))
    assert_rows(
        merge_consecutive_runs(df, ["key"], "time", MINUTE, col("value")), expected
    )


@pytest.mark.parametrize("in_memory_values", [1, 10_000])
@pytest.mark.parametrize(
    ("keys", "q"), [(["key"], 0.9), (["key"], 0.5), (["key"], 1.0), ([], 0.9)]
)
def test_quantiles_are_exact_for_small_and_large_groups(
    scattered, keys, q, in_memory_values
):
    rows = [*make_skewed_rows(400), ("single", 0, 3.0), ("nothing", 0, None)]
    groups = {}
    for key, _, value in rows:
        if value is not None:
            groups.setdefault((key,) if keys else (), []).append(value)
    actual_df = exact_quantile(
        table(scattered, SCHEMA, rows), keys, "value", q, in_memory_values
    )
    assert_rows(
        actual_df,
        [
            (*key, len(values), float(np.quantile(values, q)))
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize(("left_rows", "right_rows"), [(200, 60), (200, 8), (2, 400)])
def test_salted_join_matches_inner_join_and_spreads_hot_key(
    scattered, left_rows, right_rows
):
    left_df = table(
        scattered,
        "key string, id long",
        [("hot", n) for n in range(left_rows)] + [("a", 1), (None, 3)],
    )
    right_df = table(scattered, SCHEMA, make_skewed_rows(right_rows))
    joined_df = salted_join(left_df, right_df, ["key"], rows_per_salt=5)
    assert_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join_matches_brute_force(scattered, strictly_before):
    facts = [row for row in make_skewed_rows(200) if row[2] is not None]
    probes = [row[:2] for row in make_skewed_rows(200, seed=1)] + [("unknown", 5)]

    def get_latest_fact(key, time):
        candidates = [
            fact[1:]
            for fact in facts
            if fact[0] == key and fact[1] <= time - strictly_before
        ]
        return max(candidates, default=(None, None))

    actual_df = as_of_join(
        table(scattered, "key string, time long", probes),
        table(scattered, SCHEMA, facts),
        ["key"],
        "time",
        "place",
        strictly_before=strictly_before,
        last_by=["value"],
        block_rows=9,
    )
    assert_rows(actual_df, [(*probe, *get_latest_fact(*probe)) for probe in probes])


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_connected_components_of_long_chain_star_and_cycle(request, session):
    spark = request.getfixturevalue(session)
    chain = random.Random(0).sample(range(100, 250), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(10, 40)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    expected = [(node, 100) for node in range(101, 250)] + [
        (node, 10) for node in [*range(11, 40), 50]
    ]
    assert_rows(
        connected_components(table(spark, "a long, b long", edges)),
        [*expected, (2, 1), (3, 1)],
    )


def test_broadcast_threshold_is_checked_against_measured_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1kb")
    assert fits_broadcast_threshold(table(session, "text string", [("short",)]))
    assert not fits_broadcast_threshold(
        table(session, "text string", [("long" * 300,)])
    )
    assert not fits_broadcast_threshold(session.range(100))
    assert fits_broadcast_threshold(
        table(session, "texts array<string>", [(["short", None],), (None,)])
    )
    assert not fits_broadcast_threshold(
        table(session, "texts array<string>", [(["long" * 150] * 2,)])
    )


def test_run_concurrently_preserves_order_and_waits_for_all_steps_before_raising(spark):
    assert run_concurrently(spark, spark.range(5000).count, lambda: 2) == [5000, 2]
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
