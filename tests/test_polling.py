import math
import time
from datetime import UTC, datetime

import pytest

from tests import odd_market
from tests.compare import assert_rows, collect_rows
from tests.rows import at, make_bar, make_quote, quotes, table
from tickloom.functions.clock import DAY, MINUTE, SECOND
from tickloom.jobs.polling import Provider, poll_and_land
from tickloom.jobs.service import Service
from tickloom.operators.ingest import listings, filter_watched_bars
from tickloom.schemas import (
    BARS_SCHEMA,
    EXCHANGES_SCHEMA,
    INSTRUMENTS_SCHEMA,
    QUOTES_SCHEMA,
)
from tickloom.sources.stores import QuoteStore
from tickloom.sources.tables import read_table


@pytest.fixture
def provider(spark):
    bar_rows = [
        make_bar("^ONE", "10:00", 100.0),
        make_bar("^ONE", "10:01", 101.0),
        make_bar("^ONE", "10:01", 101.0),
        make_bar("^ONE", "10:03", math.nan),
        make_bar("000001.SS", "07:00", 30.0),
        make_bar("^OLD", at("10:00") - 8 * DAY, 1.0),
        make_bar("^UNWATCHED", "10:01", 1.0),
    ]
    instruments_df = table(spark, INSTRUMENTS_SCHEMA, [("000001.SS", "SH")])
    exchanges_df = table(spark, EXCHANGES_SCHEMA, [("SH", "Asia/Shanghai", 570, 900)])
    return Provider(
        table(spark, BARS_SCHEMA, bar_rows), listings(instruments_df, exchanges_df)
    )


def make_watchlist(spark, *tickers):
    return table(spark, "ticker string", [(ticker,) for ticker in tickers])


def test_poll_appends_latest_bars_idempotently_and_reports_missing_tickers(
    spark, provider, tmp_path, caplog
):
    store = QuoteStore(spark, tmp_path, buckets=None)
    watchlist_df = make_watchlist(spark, "^ONE", "^ONE", "^OLD", "000001.SS", None)
    missing_df = poll_and_land(provider, watchlist_df, at("10:02"), store)
    for _ in range(2):
        poll_and_land(provider, watchlist_df, None, store)

    assert collect_rows(missing_df) == [("^OLD",)]
    assert "^OLD" in caplog.text
    assert store.read().schema == QUOTES_SCHEMA
    assert sorted(
        partition_dir.name for partition_dir in tmp_path.glob("date=*/*")
    ) == ["symbol_key=000001.SS", "symbol_key=ONE"]
    assert_rows(
        store.read().select("symbol", "polled_at", "bar_text", "close_price"),
        [
            ("ONE", at("10:02"), "2024-01-02 10:01:00+00:00", 101.0),
            ("ONE", at("10:04"), "2024-01-02 10:03:00+00:00", None),
            ("000001.SS", at("10:02"), "2024-01-02 15:00:00+08:00", 30.0),
            ("000001.SS", at("10:04"), "2024-01-02 15:00:00+08:00", 30.0),
        ],
    )


def test_poll_without_data_writes_no_rows(spark, provider, tmp_path):
    store = QuoteStore(spark, tmp_path)
    assert (
        poll_and_land(
            provider, make_watchlist(spark, "^OLD", "^one"), at("10:02"), store
        ).count()
        == 2
    )
    assert store.read().isEmpty()


def test_poll_rejects_naive_datetime(spark, provider, tmp_path):
    with pytest.raises(ValueError, match="time zone"):
        poll_and_land(
            provider,
            make_watchlist(spark, "^ONE"),
            datetime(2024, 1, 2, 10),
            QuoteStore(spark, tmp_path),
        )


def test_filter_watched_bars_accepts_list_of_tickers(provider):
    assert collect_rows(
        filter_watched_bars(provider.bars, ["^OLD", "OLD"]).select("ticker")
    ) == [("^OLD",)]


def test_service_resumes_without_duplicating_metrics(spark, small_tables, tmp_path):
    initial_service = Service(spark, small_tables, tmp_path)
    initial_service.quotes.append(read_table(spark, small_tables, "quotes"))
    initial_service.run_once()
    rows_before = set(collect_rows(initial_service.metrics.read()))
    latest_window_start = max(row[0] for row in rows_before)

    resumed_service = Service(spark, small_tables, tmp_path)
    resumed_service.run_once(latest_window_start + 25 * MINUTE)
    rows_after = collect_rows(resumed_service.metrics.read())
    assert rows_before < set(rows_after)
    assert (
        len({(row[0], row[2]) for row in rows_after})
        == len(rows_after)
        == resumed_service.dashboard.price_series().count()
    )
    assert {row[1] for row in collect_rows(resumed_service.dashboard.summary())} == {
        latest_window_start + 5 * MINUTE
    }


def test_running_service_polls_and_refreshes_dashboard(spark, tmp_path):
    now = datetime.now(UTC)
    tables_dir = odd_market.write(
        tmp_path,
        {"bars": [make_bar("^A", now - MINUTE, 2.0)], "watchlists": [(1, "^A")]},
    )
    service = Service(spark, tables_dir, tmp_path / "home")
    service.quotes.append(quotes(spark, make_quote("A", now - 30 * MINUTE, 1.0)))
    queries = service.start(poll_every=2 * SECOND, refresh_every=SECOND)
    try:
        deadline = time.monotonic() + 120
        while service.dashboard.summary().isEmpty():
            assert time.monotonic() < deadline and all(
                query.isActive for query in queries
            )
            time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()
    assert collect_rows(service.dashboard.summary().select("symbol", "avg_price")) == [
        ("A", 1.0)
    ]
