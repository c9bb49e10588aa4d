"""Tests for physical plans: what is scanned, what is shuffled and whether the generated code can be JIT-compiled."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds

from tests.rows import make_metric, table
from tests.sessions import create_shuffle_session
from tickloom.functions.clock import DAY, shift
from tickloom.operators.metrics import window_metrics
from tickloom.plans import alerts, bars, charts, feed, ingest, metrics, summary
from tickloom.schemas import METRICS_SCHEMA
from tickloom.sources.stores import MetricsStore

# Methods with more bytecode than this are interpreted by the JVM instead of JIT-compiled.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    """Return a function that captures a query's explain output as it would be planned for large tables."""
    session = create_shuffle_session(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def explain(query, mode: str = "formatted") -> str:
        query(session, small_tables).explain(mode)
        return capsys.readouterr().out

    return explain


def test_window_metrics_scans_three_columns_once_and_shuffles_only_panes(plan_of):
    plan = plan_of(metrics.window_metrics)
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<symbol:string,polled_at:timestamp,close_price:double>"
    ]
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(polled_at)]" in plan
    operators = re.findall(
        r"^\(\d+\) (HashAggregate|Exchange|Expand|Generate|Window|\w*Join)\b",
        plan,
        re.MULTILINE,
    )
    assert operators[:3] == ["HashAggregate", "Exchange", "HashAggregate"]
    assert [op for op in operators[3:] if op != "Generate"] == ["Exchange", "Window"]


def test_lookback_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(bar_time", plan_of(ingest.watched_bar_history)
    )


def test_latest_window_scans_prices_once_with_time_range_pushdown(plan_of):
    [pushed_filters] = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*close_price",
        plan_of(summary.latest_window),
    )
    assert (
        "GreaterThanOrEqual(polled_at" in pushed_filters
        and "LessThan(polled_at" in pushed_filters
    )


def test_read_newest_date_prunes_to_one_date_partition(plan_of, spark, tmp_path):
    metrics_df = table(
        spark, METRICS_SCHEMA, [make_metric("A", "10:00", 1.0, 0.0, 0.0)]
    ).crossJoin(spark.range(3))
    MetricsStore(spark, tmp_path).append(
        metrics_df.withColumn("window_start", shift("window_start", DAY, col("id")))
    )
    plan = plan_of(
        lambda session, _: MetricsStore(session, tmp_path).read_newest_date()
    )
    [partition_filters] = re.findall(r"PartitionFilters: (.*)", plan)
    assert re.findall(r"\d{4}-\d\d-\d\d", partition_filters) == ["2024-01-04"]


def test_top_movers_applies_partial_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        plan_of(summary.top_movers_per_window, "simple"),
    )


@pytest.mark.parametrize(
    "query",
    [
        metrics.window_metrics,
        metrics.window_metrics_by_horizon,
        summary.top_movers_per_window,
        summary.exchange_metrics_rollup,
        alerts.volatility_spikes,
        charts.direction_streaks,
        charts.change_heatmap,
        charts.pct_change_matrix,
        feed.reconcile_quotes_with_bars,
        feed.stale_quote_report,
        ingest.watched_bar_history,
        bars.daily_candles,
        bars.watchlist_correlations,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_are_jit_compilable_and_use_only_equi_joins(plan_of, query):
    plan = plan_of(query, "codegen")
    assert not re.search(r"CartesianProduct|NestedLoopJoin|EvalPython", plan)
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", plan)
    ]
    assert 0 < min(method_sizes) and max(method_sizes) < MAX_JIT_METHOD_BYTES


def test_long_single_symbol_history_does_not_cause_partition_skew(scattered):
    hourly_time_col = timestamp_seconds(col("id") * 3600).alias("polled_at")
    quotes_df = scattered.range(24 * 200).select(
        lit("A").alias("symbol"), hourly_time_col, lit(1.0).alias("close_price")
    )
    partition_sizes = [
        size
        for _, size in window_metrics(quotes_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
