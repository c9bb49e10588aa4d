"""Tests for the packed state of streaming window aggregations. All symbols and prices are synthetic."""

import random

import pytest
from pyspark.sql.functions import count

from tests.compare import assert_rows
from tests.rows import at, write_stream_file, make_quote, quotes
from tickloom.functions.clock import MINUTE, SECOND
from tickloom.operators.metrics import Windows, filter_closed_windows, window_metrics
from tickloom.schemas import LANDED_QUOTES_SCHEMA
from tickloom.sources.alert_log import AlertLog
from tickloom.sources.stores import MetricsStore
from tickloom.sources.tables import stream_files
from tickloom.streaming import metrics, open_windows
from tickloom.streaming.runner import TRIGGER_ONCE

JOBS = {
    "metrics": (MetricsStore, metrics.start_metrics_writer),
    "alerts": (AlertLog, metrics.start_volatility_alerts),
    "provisional": (metrics.provisional_table, metrics.start_provisional_windows),
}


@pytest.mark.parametrize("job", JOBS)
def test_backlog_updates_fewer_state_rows_than_symbols(spark, tmp_path, job):
    open_sink, start_query = JOBS[job]
    write_stream_file(
        tmp_path / "inbox",
        *(
            make_quote(f"S{n}", poll_time, 1.0)
            for n in range(500)
            for poll_time in ("10:00", "11:00")
        ),
    )
    query = start_query(
        stream_files(spark, tmp_path / "inbox", LANDED_QUOTES_SCHEMA),
        open_sink(spark, tmp_path / "out"),
        TRIGGER_ONCE,
    )
    query.awaitTermination()
    assert (
        0
        < sum(
            state.numRowsUpdated
            for progress in query.recentProgress
            for state in progress.stateOperators
        )
        < 500
    )


@pytest.mark.parametrize(
    "windows", [Windows(2 * MINUTE, 2 * MINUTE), Windows(4 * MINUTE, 30 * SECOND)]
)
def test_custom_windows_match_batch_across_midnight_and_restart(
    spark, tmp_path, windows
):
    rng = random.Random(2)
    symbols = ["A", "A\0b", "A\0c", ""]
    close_prices = [None, 0.0, 20_000.01, 20_000.02]
    times = sorted(at("23:30") + rng.randrange(5400) * SECOND for _ in range(200))
    rows = [
        make_quote(rng.choice(symbols), time, rng.choice(close_prices))
        for time in times
    ]
    store = MetricsStore(spark, tmp_path / "out")
    quotes_df = quotes(spark, *rows)
    for batch_rows in (rows[:100], rows[100:]):
        write_stream_file(tmp_path / "inbox", *batch_rows)
        stream_df = stream_files(spark, tmp_path / "inbox", LANDED_QUOTES_SCHEMA)
        metrics.start_metrics_writer(
            stream_df, store, TRIGGER_ONCE, windows
        ).awaitTermination()
    assert_rows(
        store.read(),
        filter_closed_windows(window_metrics(quotes_df, windows), quotes_df),
    )


def test_backlog_shuffles_at_most_one_row_per_shard(spark, tmp_path, monkeypatch):
    rows = [
        make_quote(f"S{n}", at("10:00") + m * MINUTE, 1.0 + n * m % 7)
        for n in range(200)
        for m in range(150)
    ]
    write_stream_file(tmp_path / "inbox", *rows)
    store = MetricsStore(spark, tmp_path / "out")
    quotes_df = quotes(spark, *rows)
    stream_df = stream_files(spark, tmp_path / "inbox", LANDED_QUOTES_SCHEMA)
    original_group_by = type(stream_df).groupBy
    with monkeypatch.context() as patch:
        patch.setattr(
            type(stream_df),
            "groupBy",
            lambda self, *keys: original_group_by(
                self.observe("dealt", count("*")), *keys
            ),
        )
        query = metrics.start_metrics_writer(stream_df, store, TRIGGER_ONCE)
    query.awaitTermination()
    assert (
        0
        < query.recentProgress[0].observedMetrics["dealt"][0]
        <= open_windows.NUM_SHARDS
    )
    assert_rows(
        store.read(), filter_closed_windows(window_metrics(quotes_df), quotes_df)
    )


def test_pane_split_across_partial_aggregates_matches_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(open_windows, "_GATHERED_BYTES", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows = [
        make_quote("AB"[n % 2], at("23:50") + n * 7 * SECOND, n % 5 or None)
        for n in range(400)
    ]
    write_stream_file(tmp_path / "inbox", *rows)
    store = MetricsStore(session, tmp_path / "out")
    quotes_df = quotes(spark, *rows)
    stream_df = stream_files(session, tmp_path / "inbox", LANDED_QUOTES_SCHEMA)
    metrics.start_metrics_writer(stream_df, store, TRIGGER_ONCE).awaitTermination()
    assert_rows(
        store.read(), filter_closed_windows(window_metrics(quotes_df), quotes_df)
    )
