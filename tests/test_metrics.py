import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.compare import assert_rows
from tests.rows import at, make_quote, quotes
from tickloom.functions.clock import DAY, MINUTE, SECOND
from tickloom.functions.prices import pct_change, suppress_noise
from tickloom.operators.metrics import (
    Windows,
    filter_closed_windows,
    window_metrics_with_counts,
    flatten_window,
    metrics_by_horizon,
    join_previous_window,
    window_metrics,
    window_prices,
)
from tickloom.operators.summary import (
    latest_closed_metrics_per_symbol,
    latest_metrics_per_symbol,
)
from tickloom.sources.tables import read_table

# Each case holds close prices by poll time, then the expected (first window start, last window start, average,
# volatility, percent change) for each range of consecutive windows with the same metrics.
CASES = {
    "ramp": (
        {"10:00:10": 100.0, "10:01:10": 102.0, "10:02:10": 104.0},
        [
            ("09:57", "09:57", 101.0, 1.414214, 1.0),
            ("09:58", "09:58", 102.0, 2.0, 0.990099),
            ("09:59", "10:00", 102.0, 2.0, 0.0),
            ("10:01", "10:01", 103.0, 1.414214, 0.980392),
            ("10:02", "10:02", 104.0, 0.0, 0.970874),
        ],
    ),
    "no change across a gap": (
        {"10:00": 50.0, "10:06": 60.0},
        [("09:57", "10:00", 50.0, 0.0, 0.0), ("10:03", "10:06", 60.0, 0.0, 0.0)],
    ),
    "the end is excluded": (
        {"10:00": 50.0, "10:05": 60.0},
        [
            ("09:57", "10:00", 50.0, 0.0, 0.0),
            ("10:01", "10:01", 60.0, 0.0, 20.0),
            ("10:02", "10:05", 60.0, 0.0, 0.0),
        ],
    ),
    "change from zero": (
        {"10:00": 0.0, "10:01": 10.0},
        [
            ("09:57", "09:57", 5.0, 7.071068, None),
            ("09:58", "10:00", 5.0, 7.071068, 0.0),
            ("10:01", "10:01", 10.0, 0.0, 100.0),
        ],
    ),
    "no finite price": (
        {"10:00": None, "10:00:01": math.nan, "10:00:02": math.inf},
        [("09:57", "10:00", None, 0.0, None)],
    ),
}
WINDOW_CONFIGS = {
    "standard": Windows(),
    "tumbling": Windows(3 * MINUTE, 3 * MINUTE),
    "two slides": Windows(14 * MINUTE, 7 * MINUTE),
    "seconds": Windows(MINUTE, 10 * SECOND),
    "many slides": Windows(30 * MINUTE, MINUTE),
    "longer than a day": Windows(3 * DAY, DAY),
}


@pytest.mark.parametrize("case", CASES)
def test_window_metrics_match_expected_values(spark, case):
    close_prices, expected_ranges = CASES[case]
    expected = [
        (at(first_start) + n * MINUTE, at(first_start) + (n + 5) * MINUTE, "A", *values)
        for first_start, last_start, *values in expected_ranges
        for n in range((at(last_start) - at(first_start)) // MINUTE + 1)
    ]
    actual = window_metrics(
        quotes(
            spark,
            *[make_quote("A", time, close) for time, close in close_prices.items()],
        )
    )
    assert_rows(actual, expected, tolerance=1e-6)


def make_irregular_quotes(session):
    """Build quotes around several midnights, including pre-epoch times, from a few per symbol to several per minute."""
    rng = random.Random(0)
    midnights = [
        at("00:00", "1970-01-01"),
        *(at("00:00") + days * DAY for days in (0, 1, 2, 7)),
    ]
    rows = [
        make_quote(
            f"S{count}",
            rng.choice(midnights) + rng.randrange(-1500, 1500) * SECOND,
            close,
        )
        for count in (1, 2, 5, 20, 21, 22, 60, 61, 400)
        for close in rng.choices([None, math.nan, 0.0, 2.5, 3.0, 100.0], k=count)
    ]
    return quotes(session, *rows)


@pytest.mark.parametrize("setting", WINDOW_CONFIGS)
def test_pane_aggregation_matches_native_windows_with_self_join(scattered, setting):
    quotes_df = make_irregular_quotes(scattered)
    window_spec = WINDOW_CONFIGS[setting]
    actual = window_metrics_with_counts(quotes_df, window_spec)
    joined_df = join_previous_window(
        flatten_window(window_prices(quotes_df, window_spec)), window_spec.slide
    )
    expected = joined_df.withColumn(
        "price_pct_change", suppress_noise(pct_change("avg_price", "previous_price"))
    )
    assert_rows(actual, expected.select(actual.columns))


@pytest.mark.parametrize("setting", WINDOW_CONFIGS)
@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_latest_metrics_from_recent_quotes_match_full_history(
    request, session, setting
):
    quotes_df = make_irregular_quotes(request.getfixturevalue(session))
    window_spec = WINDOW_CONFIGS[setting]
    expected = latest_metrics_per_symbol(
        filter_closed_windows(window_metrics(quotes_df, window_spec), quotes_df)
    )
    assert_rows(latest_closed_metrics_per_symbol(quotes_df, window_spec), expected)


def test_constant_price_has_exactly_zero_volatility_on_large_input(scattered):
    time_col = timestamp_seconds(col("id") % 600).alias("polled_at")
    close_col = lit(19_179.7).alias("close_price")
    quotes_df = scattered.range(0, 500_000, numPartitions=7).select(
        lit("A").alias("symbol"), time_col, close_col
    )
    for actual in (window_metrics(quotes_df), window_prices(quotes_df)):
        assert_rows(actual.select("price_volatility").distinct(), [(0.0,)], tolerance=0)


def test_doubling_prices_doubles_average_and_volatility_but_not_pct_change(
    spark, small_tables
):
    quotes_df = read_table(spark, small_tables, "quotes")
    actual = window_metrics(quotes_df.withColumn("close_price", col("close_price") * 2))
    doubled_cols = {name: col(name) * 2 for name in ("avg_price", "price_volatility")}
    assert_rows(actual, window_metrics(quotes_df).withColumns(doubled_cols))


def test_constant_price_has_exactly_zero_volatility_and_pct_change(scattered):
    quotes_df = quotes(
        scattered,
        *[make_quote("A", at("10:00") + n * 7 * SECOND, 0.1) for n in range(300)],
    ).repartition(7)
    for actual in (window_metrics(quotes_df), metrics_by_horizon(quotes_df)):
        assert_rows(
            actual.select("price_volatility", "price_pct_change").distinct(),
            [(0.0, 0.0)],
            tolerance=0,
        )


def test_pane_aggregation_is_numerically_stable_for_high_price_with_low_variance(spark):
    rng = random.Random(0)
    times = [at("10:00") + int(3600 * rng.random() ** 4) * SECOND for _ in range(2000)]
    quotes_df = quotes(
        spark, *[make_quote("A", time, 2e6 + rng.randrange(3) / 100) for time in times]
    )
    window_spec = Windows(20 * MINUTE, 4 * MINUTE)
    actual = metrics_by_horizon(
        quotes_df, [window_spec, Windows(6 * MINUTE, 6 * MINUTE)]
    ).filter("length_minutes = 20")
    assert_rows(
        actual.drop("length_minutes", "slide_minutes"),
        window_metrics(quotes_df, window_spec),
        tolerance=1e-8,
    )


@pytest.mark.parametrize(
    ("newest", "last_end"), [("10:19", "10:04"), ("10:18:59.999999", "10:03")]
)
def test_window_closes_exactly_fifteen_minutes_after_window_end(
    spark, newest, last_end
):
    quotes_df = quotes(
        spark,
        make_quote("A", "10:00", 1.0),
        make_quote("B", newest, None),
        make_quote(None, "12:00", 1.0),
    )
    assert_rows(
        filter_closed_windows(window_metrics(quotes_df), quotes_df).agg(
            F.max("window_end")
        ),
        [(at(last_end),)],
    )


@pytest.mark.parametrize(("length", "slide"), [(5, 2), (1, 5), (5, 0)])
def test_window_spec_rejects_length_not_multiple_of_slide(length, slide):
    with pytest.raises(ValueError, match="whole number of slides"):
        Windows(length * MINUTE, slide * MINUTE)
