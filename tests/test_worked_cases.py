"""Hand-computed results for small synthetic datasets, as an independent check on the queries and their SQL definitions."""

import math
from datetime import date
from itertools import accumulate

import pytest

from tests import odd_market
from tests.compare import assert_rows
from tests.rows import at, make_bar, make_quote
from tickloom.functions.clock import DAY, MINUTE
from tickloom.plans import alerts, bars, feed, summary, upkeep

NEW_YORK_TABLES = {
    "instruments": [("A", "NY")],
    "exchanges": [("NY", "America/New_York", 570, 960)],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, odd_market.write(tmp_path, tables))


def make_bars_from_returns(
    ticker: str, log_returns: list[float], day: int = 0
) -> list[dict]:
    cumulative_returns = enumerate(accumulate(log_returns, initial=0))
    return [
        make_bar(
            ticker, at("10:00") + day * DAY + n * MINUTE, 100 * math.exp(cum_return)
        )
        for n, cum_return in cumulative_returns
    ]


def test_daily_candles_use_exchange_local_date_and_skip_invalid_bars(run):
    bar_rows = [
        make_bar(
            "^A",
            "15:00",
            10.0,
            open_price=math.nan,
            high_price=11.0,
            low_price=9.0,
            volume=100,
        ),
        *[
            make_bar(
                "^A",
                at("03:00") + DAY,
                20.0,
                open_price=12.0,
                high_price=21.0,
                low_price=12.0,
                volume=300,
            )
        ]
        * 2,
        make_bar(
            "^A", "16:00", 0.0, open_price=1.0, high_price=99.0, low_price=0.5, volume=5
        ),
        make_bar("^A", at("15:00") + 3 * DAY, 25.0, volume=-1),
    ]
    expected = [
        ("^A", date(2024, 1, 2), 12.0, 21.0, 9.0, 20.0, 400, 17.5, 2, None),
        ("^A", date(2024, 1, 5), None, None, None, 25.0, 0, None, 1, 25.0),
    ]
    assert_rows(run(bars.daily_candles, bars=bar_rows, **NEW_YORK_TABLES), expected)


def test_closes_are_adjusted_for_strictly_later_splits_and_dividends(run):
    bar_rows = [
        make_bar("A", "10:00", 100.0, dividends=7.0),
        make_bar("A", "10:01", 50.0, stock_splits=2.0),
        make_bar("A", "10:02", None, dividends=5.0),
        make_bar("A", "10:03", 45.0, dividends=50.0),
    ]
    adjustments = [
        (2.0, 0.9, 45.0),
        (1.0, 0.9, 45.0),
        (1.0, 1.0, None),
        (1.0, 1.0, 45.0),
    ]
    expected = [("A", at(f"10:0{n}"), *row) for n, row in enumerate(adjustments)]
    assert_rows(run(bars.adjusted_close_series, bars=bar_rows), expected)


def test_late_quotes_are_dropped_from_windows_closed_by_earlier_batches(run):
    late_rows = [
        make_quote("B", poll_time, 1.0, landed_at=at("11:05"))
        for poll_time in ("10:40:59", "10:41", "10:44:59", "10:45")
    ]
    actual_df = run(
        feed.late_quote_audit, quotes=[make_quote("A", "11:00", 1.0), *late_rows]
    ).filter("symbol = 'B'")
    assert_rows(actual_df, [(5, "B", 4, 0, 4), (15, "B", 4, 2, 1), (60, "B", 4, 0, 0)])


def test_stale_quotes_are_classified_by_trading_hours(run):
    bar_text = "2024-01-02 09:25:00-05:00"
    quote_rows = [
        make_quote("A", poll_time, 1.0, bar_text=bar_text)
        for poll_time in ("14:29", "14:30", "14:30:01", "21:00")
    ]
    quote_rows += [
        make_quote("A", "15:00", 1.0, bar_text="NaT"),
        make_quote("A", at("15:00", "2024-01-06"), 1.0, bar_text=bar_text),
    ]
    actual_df = run(
        feed.stale_quote_report,
        quotes=[*quote_rows, make_quote("UNLISTED", "15:00", 1.0)],
        **NEW_YORK_TABLES,
    )
    assert_rows(
        actual_df,
        [("A", date(2024, 1, 2), 5, 3, 2, 1), ("A", date(2024, 1, 6), 1, 0, 1, 0)],
    )


def test_reconciliation_assigns_first_matching_status(run):
    first_bar_text, second_bar_text, missing_bar_text = (
        f"2024-01-02 11:0{minute}:00+01:00" for minute in range(3)
    )
    quote_rows = [
        make_quote("A", "10:05", 1.0, bar_text="2024-01-02 10:00"),
        make_quote("A", "10:05", 1.0, bar_text=missing_bar_text),
        make_quote("A", "10:00:59", 1.0, bar_text=first_bar_text),
        make_quote("A", "10:01", 2.0, bar_text=first_bar_text),
        make_quote("A", "10:05", None, bar_text=second_bar_text),
        *[make_quote("A", "10:05", 3.0, bar_text=first_bar_text)] * 3,
    ]
    bar_rows = [
        make_bar("A", "10:00", 1.0),
        make_bar("^A", "10:00", 2.0),
        make_bar("A", "10:01", math.nan),
    ]
    expected_counts = {
        "unreadable": 1,
        "no_bar": 1,
        "unfinished": 1,
        "equal": 2,
        "different": 3,
    }
    actual_df = run(feed.reconcile_quotes_with_bars, quotes=quote_rows, bars=bar_rows)
    assert_rows(
        actual_df, [("A", status, count) for status, count in expected_counts.items()]
    )


def test_missed_poll_is_backfilled_from_latest_preceding_bar(run):
    quote_rows = [make_quote("A", "10:00:30", 1.0), make_quote("A", "10:04:30", 1.0)]
    quote_rows += [
        make_quote("B", f"10:0{minute}:10", 1.0) for minute in (0, 1, 3, 4, 5)
    ]
    bar_rows = [
        make_bar("A", "10:00", 5.0),
        make_bar("A", "10:01", math.nan),
        make_bar("^A", "10:01", 7.0),
        make_bar("A", "10:03", 8.0),
    ]
    actual_df = run(upkeep.backfill_missed_polls, quotes=quote_rows, bars=bar_rows)
    expected = [
        ("A", at("10:01"), at("10:00"), 5.0),
        ("A", at("10:03"), at("10:01"), None),
    ]
    assert_rows(
        actual_df.select("symbol", "polled_at", "bar_time", "close_price"), expected
    )


def test_beta_equals_multiple_of_benchmark_returns(run):
    benchmark_returns = [0.01, -0.02, 0.005] * 10
    betas = {"^ALLMKT": 1, "DOUBLE": 2, "HEDGE": -0.5, "FLAT": 0}
    bar_rows = [
        row
        for ticker, beta in betas.items()
        for row in make_bars_from_returns(ticker, [beta * r for r in benchmark_returns])
    ]
    actual_df = run(
        bars.benchmark_beta,
        bars=bar_rows + make_bars_from_returns("SHORT", benchmark_returns[:29]),
    ).drop("bar_date")
    assert_rows(
        actual_df,
        [("DOUBLE", 30, 2.0, 1.0), ("HEDGE", 30, -0.5, -1.0), ("FLAT", 30, 0.0, None)],
    )


def test_alert_follow_through_is_measured_at_exact_horizon(run):
    closes = {
        ("A", "10:00"): (9, 11),
        ("A", "10:15"): (12,),
        ("B", "10:00"): (20,),
        ("B", "10:15"): (9, 11),
    }
    quote_rows = [
        make_quote(symbol, poll_time, close)
        for (symbol, poll_time), prices in closes.items()
        for close in prices
    ]
    assert_rows(
        run(alerts.alert_follow_through, quotes=quote_rows),
        [(15, 1, 4, 0.0, 20.0), (15, 0, 4, 1.0, 50.0)],
    )


def test_refresh_history_is_point_in_time_correct(run):
    quote_rows = [
        make_quote("A", "10:00", 10.0),
        make_quote("B", "10:31", 1.0),
        make_quote("A", "10:00:30", 20.0, landed_at=at("10:35")),
    ]
    actual_df = run(summary.dashboard_refresh_history, quotes=quote_rows)
    expected = [
        (at("10:35"), "A", at("10:00"), 10.0),
        (at("10:40"), "A", at("10:00"), 15.0),
    ]
    assert_rows(
        actual_df.select("refreshed_at", "symbol", "window_start", "avg_price"),
        expected,
    )


def test_value_at_risk_counts_members_without_returns_and_backtests_on_next_day(run):
    bar_rows = make_bars_from_returns(
        "A", [-0.001 * n for n in range(41)]
    ) + make_bars_from_returns("B", [0.0], day=1)
    bar_rows += make_bars_from_returns(
        "A", [0.0] * 27 + [-0.038, -0.039, -0.041], day=2
    )
    actual_df = run(
        bars.watchlist_value_at_risk,
        bars=bar_rows,
        watchlists=[(1, "A"), (1, "A"), (1, "B"), (1, "UNKNOWN")],
    )
    expected = [
        (1, date(2024, 1, 2), 41, 0.019, 0.0195, None),
        (1, date(2024, 1, 4), 30, 0.019275, 0.02, 2),
    ]
    assert_rows(actual_df, expected)
