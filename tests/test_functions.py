import math
from datetime import datetime
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows, collect_rows
from tests.odd_market import EXCHANGES, EDGE_CASE_BAR_TEXTS, TICKERS
from tests.rows import at, table
from tickloom.functions import arrays, clock, prices, symbols
from tickloom.functions.clock import DAY, HOUR, MICROSECOND, MINUTE


def evaluate(spark, schema: str, rows: list[tuple], column) -> list:
    return [
        value for (value,) in collect_rows(table(spark, schema, rows).select(column))
    ]


def test_bar_text_uses_local_time_and_round_trips_across_dst_transitions(spark):
    start_times = [
        at("04:00", "2024-03-10"),
        at("03:00", "2024-11-03"),
        at("13:00", "2024-04-06"),
    ]
    rows = [
        (start + n * 30 * MINUTE, zone)
        for start in start_times
        for n in range(10)
        for _, zone, _, _ in EXCHANGES
    ]
    formatted_df = table(spark, "time timestamp, zone string", rows).withColumn(
        "text", clock.format_bar_text("time", col("zone"))
    )
    expected = [
        (time.astimezone(ZoneInfo(zone)).isoformat(" "), time) for time, zone in rows
    ]
    assert (
        collect_rows(formatted_df.select("text", clock.parse_bar_text("text")))
        == expected
    )


def test_bar_text_parsing_requires_exact_format(spark):
    rows = [(text,) for text in EDGE_CASE_BAR_TEXTS]
    assert set(evaluate(spark, "text string", rows, clock.parse_bar_text("text"))) == {
        None
    }
    assert set(evaluate(spark, "text string", rows, clock.is_bar_text("text"))) == {
        False
    }


def test_local_date_minute_of_day_and_utc_hour_key_match_python_datetime(spark):
    start_times = [at("04:10", "2024-03-10"), at("18:40", "1969-12-31")]
    rows = [
        (start + n * HOUR, zone)
        for start in start_times
        for n in range(8)
        for _, zone, _, _ in EXCHANGES
    ]
    actual = table(spark, "time timestamp, zone string", rows).select(
        clock.local_date("time", col("zone")),
        clock.local_minute_of_day("time", col("zone")),
        clock.utc_hour_key("time"),
    )
    expected_times = [
        (time.astimezone(ZoneInfo(zone)), int(f"{time:%Y%m%d%H}"))
        for time, zone in rows
    ]
    assert collect_rows(actual) == [
        (local.date(), local.hour * 60 + local.minute, hour_key)
        for local, hour_key in expected_times
    ]


def test_nonexistent_and_ambiguous_local_times_use_pre_transition_offset(spark):
    rows = [
        (datetime(2024, 3, 10, 2, 30), "America/New_York"),
        (datetime(2024, 11, 3, 1, 30), "America/New_York"),
        (datetime(2024, 3, 10, 2, 30, 0, 1), "local time"),
        (datetime(2024, 3, 10, 2, 30), None),
        (None, "UTC"),
    ]
    utc_time_col = clock.local_to_utc("wall", clock.zone_or_utc(spark, "zone"))
    assert evaluate(spark, "wall timestamp_ntz, zone string", rows, utc_time_col) == [
        at("07:30", "2024-03-10"),
        at("05:30", "2024-11-03"),
        at("02:30", "2024-03-10") + MICROSECOND,
        at("02:30", "2024-03-10"),
        None,
    ]


@pytest.mark.parametrize(
    ("style", "label"),
    [
        ("minute", "2024-03-10 02:30"),
        ("second", "2024-03-10 02:30:07"),
        ("stamp", "20240310_023007"),
    ],
)
def test_format_time_label_handles_session_time_zone_dst_gap(spark, style, label):
    rows = [(at("23:30:07.25", "2024-03-09"),), (None,)]
    assert evaluate(
        spark, "time timestamp", rows, clock.format_time_label("time", style)
    ) == [label, None]


def test_time_helpers_use_24_hour_days_and_handle_pre_epoch_timestamps(spark):
    rows = [(at("12:10", "2024-03-09"),), (at("23:59:59.5", "1969-12-31"),)]
    df = table(spark, "t timestamp", rows)
    actual = df.select(
        clock.shift("t", DAY), clock.floor_time("t", HOUR), clock.utc_date("t")
    )
    assert collect_rows(actual) == [
        (t + DAY, t.replace(minute=0, second=0, microsecond=0), t.date())
        for (t,) in rows
    ]


def test_price_helpers_handle_null_and_nan(spark):
    rows = [(12.5,), (0.5,), (0.0,), (-11.0,), (None,), (math.nan,)]
    assert evaluate(spark, "c double", rows, prices.clamp_change("c")) == [
        10,
        0.5,
        0,
        -10,
        None,
        None,
    ]
    assert evaluate(spark, "c double", rows, prices.price_direction("c")) == [
        "up",
        "up",
        "flat",
        "down",
        None,
        None,
    ]
    assert evaluate(spark, "c double", rows, prices.fill_volatility("c")) == [
        12.5,
        0.5,
        0,
        -11,
        0,
        0,
    ]


def test_pct_change_from_zero_or_null_is_null(spark):
    rows = [(110.0, 100.0), (5.0, 0.0), (5.0, None), (None, 5.0)]
    assert evaluate(spark, "a double, b double", rows, prices.pct_change("a", "b")) == [
        10,
        None,
        None,
        None,
    ]


def test_clean_symbol_removes_only_carets(spark):
    rows = [("^A^B.c ",), ("^",), (None,)]
    assert evaluate(spark, "t string", rows, symbols.clean_symbol("t")) == [
        "AB.c ",
        "",
        None,
    ]


def test_symbol_folder_names_are_path_safe_short_and_unique(spark):
    names = evaluate(
        spark,
        "s string",
        [(ticker,) for ticker in [*TICKERS, ""]],
        symbols.symbol_folder("s"),
    )
    assert len(set(names)) == len(names)
    assert all(
        0 < len(name) <= 200 and name.isascii() and not set(name) & set("/%*:?= ")
        for name in names
    )


def test_sorted_quantile_interpolates(spark):
    samples = [[0.0, 1.0, 2.0, 3.0, 10.0], [4.0], [1.0, 2.0]]
    df = table(spark, "a array<double>", [(values,) for values in [*samples, []]])
    expected = [(float(np.quantile(values, 0.9)),) for values in samples]
    assert_rows(df.select(arrays.sorted_quantile(col("a"), 0.9)), [*expected, (None,)])
