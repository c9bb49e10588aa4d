"""Feed health metrics: volume, staleness and ingestion latency."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    weekday,
    when,
    xxhash64,
)

from tickloom.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    local_date,
    local_minute_of_day,
    to_micros,
    micros_between,
    parse_bar_text,
    shift,
    utc_date,
)
from tickloom.functions.prices import finite_or_null
from tickloom.operators.metrics import (
    ALLOWED_LATENESS,
    STANDARD_WINDOWS,
    Windows,
    filter_keyed_quotes,
)
from tickloom.operators.ordering import RunningAggregate, with_running_aggregates
from tickloom.workspace import materialize_lookup_table, materialize


def distinct_symbols(quotes: DataFrame) -> DataFrame:
    """Return the distinct non-null symbols in the quotes."""
    return quotes.select("symbol").dropna().distinct()


def symbol_catalog(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each quoted symbol's quote count, poll time range, distinct UTC day count and instrument metadata."""
    symbol_stats = (
        quotes.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("quote_count"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
            count_distinct(utc_date("polled_at")).alias("day_count"),
        )
    )
    return symbol_stats.join(
        instruments.select("symbol", "exchange_code", "title"), "symbol", "left"
    )


def daily_quote_stats(quotes: DataFrame) -> DataFrame:
    """Compute counts and ranges per symbol and UTC date. Null keys form their own groups, so every row is counted."""
    price = finite_or_null("close_price")
    return quotes.groupBy("symbol", utc_date("polled_at").alias("poll_date")).agg(
        count("*").alias("quote_count"),
        count(price).alias("priced_count"),
        F.min(price).alias("min_close"),
        F.max(price).alias("max_close"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )


def stale_quotes(
    quotes: DataFrame, listings: DataFrame, max_age: timedelta = 5 * MINUTE
) -> DataFrame:
    """Count polls that returned a stale bar per listed symbol and local date, in total and during trading hours.

    A stale bar is normal while the market is closed; during trading hours it indicates a frozen feed. Polls are
    pre-aggregated per minute before the join to listings, so high-volume symbols do not skew the join.
    """
    is_stale = micros_between(parse_bar_text("bar_text"), "polled_at") > to_micros(
        max_age
    )
    minute_counts = (
        filter_keyed_quotes(quotes)
        .groupBy("symbol", floor_time("polled_at", MINUTE).alias("minute_start"))
        .agg(count("*").alias("polls"), count_if(is_stale).alias("stale_polls"))
    )
    zone, minute = col("zone_name"), col("minute")
    in_hours = (
        (weekday("local_date") < 5)
        & (minute >= col("opens_minute"))
        & (minute < col("closes_minute"))
    )
    return (
        minute_counts.join(listings, "symbol")
        .withColumns(
            {
                "local_date": local_date("minute_start", zone),
                "minute": local_minute_of_day("minute_start", zone),
            }
        )
        .withColumn("in_hours", in_hours.cast("long"))
        .groupBy("symbol", "local_date")
        .agg(
            F.sum("polls").alias("quote_count"),
            F.sum(col("polls") * col("in_hours")).alias("in_hours_count"),
            F.sum("stale_polls").alias("stale_count"),
            F.sum(col("stale_polls") * col("in_hours")).alias("stale_in_hours_count"),
        )
    )


def count_late_drops(
    quotes: DataFrame,
    watermark_delays: Sequence[timedelta] = (5 * MINUTE, ALLOWED_LATENESS, HOUR),
    batch_interval: timedelta = 5 * MINUTE,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Count the late quotes a stream would drop from some or all of their windows, per watermark delay and symbol.

    Each quote arrives in a micro-batch whose watermark is the maximum poll time of all earlier batches minus the delay.
    """
    batched = filter_keyed_quotes(quotes).withColumn(
        "batch_start", floor_time("landed_at", batch_interval)
    )
    batches = materialize(
        batched.groupBy("batch_start").agg(F.max("polled_at").alias("newest"))
    )
    running_max = {"newest_before": RunningAggregate(F.max, col("newest"))}
    progress = with_running_aggregates(
        batches, [], unix_micros("batch_start"), running_max, strictly_before=True
    )
    first_window_end = shift(floor_time("polled_at", windows.slide), windows.slide)
    quote_lateness = batched.join(
        materialize_lookup_table(progress), "batch_start"
    ).select(
        "symbol", micros_between(first_window_end, "newest_before").alias("overdue")
    )

    def count_drops(delay: timedelta) -> Column:
        misses_first_window = col("overdue") >= to_micros(delay)
        misses_last_window = col("overdue") >= to_micros(
            delay + windows.length - windows.slide
        )
        return struct(
            lit(delay // MINUTE).alias("delay_minutes"),
            count_if(misses_first_window & ~misses_last_window).alias(
                "partly_late_count"
            ),
            count_if(misses_last_window).alias("dropped_count"),
        )

    return (
        quote_lateness.groupBy("symbol")
        .agg(
            count("*").alias("quote_count"),
            array(*map(count_drops, watermark_delays)).alias("losses"),
        )
        .select("*", inline("losses"))
        .select(
            "delay_minutes",
            "symbol",
            "quote_count",
            "partly_late_count",
            "dropped_count",
        )
    )


def landing_delays(quotes: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Estimate hourly percentiles of poll-to-landing latency in seconds, within ``relative_error`` in rank."""
    delay = micros_between("polled_at", "landed_at") / to_micros(SECOND)
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        delay, [percentile / 100 for percentile in percentiles], int(1 / relative_error)
    )
    return (
        quotes.filter(col("polled_at").isNotNull())
        .groupBy(floor_time("polled_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("quote_count"),
            *[
                estimates[index].alias(f"p{percentile}_delay")
                for index, percentile in enumerate(percentiles)
            ],
            F.max(delay).alias("max_delay"),
        )
    )


def feed_coverage(quotes: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct symbols, distinct bars and cumulative distinct bars for each UTC date.

    Each day is aggregated into HyperLogLog sketches of ``2 ** precision`` buckets (about 1% error by default). The
    cumulative count merges those sketches, one row per day, so the quotes are scanned only once.
    """
    bar_hash = when(col("bar_text").isNotNull(), xxhash64("symbol", "bar_text"))
    daily_sketches = (
        filter_keyed_quotes(quotes)
        .groupBy(utc_date("polled_at").alias("poll_date"))
        .agg(
            count("*").alias("quote_count"),
            hll_sketch_estimate(hll_sketch_agg(xxhash64("symbol"), precision)).alias(
                "symbol_estimate"
            ),
            hll_sketch_agg(bar_hash, precision).alias("bars"),
        )
    )
    cumulative_sketch = hll_union_agg("bars").over(Window.orderBy("poll_date"))
    estimates = {
        "bar_estimate": hll_sketch_estimate("bars"),
        "bars_to_date_estimate": hll_sketch_estimate(cumulative_sketch),
    }
    return daily_sketches.withColumns(estimates).drop("bars")
