"""Tests that sketch-based approximate queries stay within their error bounds of the exact results."""

import math

import pytest

from tests.compare import collect_rows, run_sql
from tickloom.plans import alerts, feed
from tickloom.plans.common import METRIC_TABLES_SQL


@pytest.fixture(params=["medium_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(
    estimate: float, sorted_values: list[float], q: float, rank_error: float
) -> None:
    count = len(sorted_values)
    min_rank = max(1, math.floor((q - rank_error) * count))
    max_rank = math.ceil((q + rank_error) * count)
    assert (
        sorted_values[min_rank - 1] - 1e-8
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-8
    )


def test_volatility_thresholds_are_within_one_percent_rank_error(spark, tables):
    sql = f"WITH {METRIC_TABLES_SQL} SELECT window_start, list_sort(list(price_volatility)) FROM metrics GROUP BY ALL"
    volatilities_by_window = dict(collect_rows(run_sql(sql, tables)))
    actual = collect_rows(alerts.approx_volatility_thresholds(spark, tables))
    assert sorted(row[:2] for row in actual) == sorted(
        (start, len(values)) for start, values in volatilities_by_window.items()
    )
    for start, _, threshold in actual:
        assert_within_rank_error(threshold, volatilities_by_window[start], 0.9, 0.01)


def test_landing_delays_are_within_half_percent_rank_error(spark, tables):
    sql = """
        SELECT date_trunc('hour', polled_at), list_sort(list((epoch_us(landed_at) - epoch_us(polled_at)) / 1e6))
        FROM quotes WHERE polled_at IS NOT NULL GROUP BY ALL"""
    delays_by_hour = dict(collect_rows(run_sql(sql, tables)))
    actual = collect_rows(feed.approx_landing_delays(spark, tables))
    assert sorted(row[0] for row in actual) == sorted(delays_by_hour)
    for hour, count, *estimates, max_delay in actual:
        assert (count, max_delay) == (
            len(delays_by_hour[hour]),
            delays_by_hour[hour][-1],
        )
        assert estimates == sorted(estimates)
        for estimate, q in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_within_rank_error(estimate, delays_by_hour[hour], q, 0.005)


def test_feed_coverage_is_within_five_percent_relative_error(spark, tables):
    sql = "SELECT polled_at::DATE, symbol, bar_text FROM quotes WHERE symbol IS NOT NULL AND polled_at IS NOT NULL"
    polls = collect_rows(run_sql(sql, tables))
    actual = collect_rows(feed.approx_feed_coverage(spark, tables))
    assert sorted(row[0] for row in actual) == sorted({poll[0] for poll in polls})
    for day, count, *estimates in actual:
        daily_polls = [poll[1:] for poll in polls if poll[0] == day]
        symbols = {symbol for symbol, _ in daily_polls}
        bars = {bar for bar in daily_polls if bar[1] is not None}
        cumulative_bars = {
            poll[1:] for poll in polls if poll[0] <= day and poll[2] is not None
        }
        assert count == len(daily_polls)
        assert estimates == pytest.approx(
            [len(symbols), len(bars), len(cumulative_bars)], rel=0.05, abs=2
        )
