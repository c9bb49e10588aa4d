"""Tests for the read cost of the end-of-day job. All symbols and prices are synthetic."""

from tests.rows import at, make_quote, quotes
from tickloom.functions.clock import DAY, MINUTE
from tickloom.jobs.dashboard import Dashboard
from tickloom.jobs.nightly import run_end_of_day
from tickloom.operators.metrics import filter_closed_windows, window_metrics
from tickloom.operators.repairs import is_late_arrival
from tickloom.sources.alert_log import AlertLog
from tickloom.sources.stores import MetricsStore


def test_completed_date_partitions_are_compacted_before_dashboard_refresh(
    spark, tmp_path, monkeypatch
):
    on_time_rows = [make_quote("A", at("23:50") + n * MINUTE, 1.0) for n in range(40)]
    late_row = make_quote("A", "23:52", 2.0, landed_at=at("10:00") + DAY)
    on_time_df = quotes(spark, *on_time_rows)
    all_quotes_df = quotes(spark, *on_time_rows, late_row)
    store = MetricsStore(spark, tmp_path / "metrics")
    dashboard = Dashboard(spark, tmp_path / "dashboard")
    store.append(filter_closed_windows(window_metrics(on_time_df), on_time_df))
    superseded_paths = []
    monkeypatch.setattr(
        dashboard, "refresh", lambda *_: superseded_paths.extend(store.superseded())
    )
    run_end_of_day(
        all_quotes_df,
        all_quotes_df.filter(is_late_arrival()),
        store,
        dashboard,
        AlertLog(spark, tmp_path / "alerts"),
    )
    assert f"{tmp_path}/metrics/date=2024-01-02" in superseded_paths
