"""Per-symbol time series of metrics, prepared for line charts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct, unix_micros

from tickloom.functions.clock import DISPLAY_ZONE, MINUTE, floor_time, format_time_label
from tickloom.functions.prices import price_direction
from tickloom.operators.ordering import (
    RunningAggregate,
    with_running_aggregates,
    merge_consecutive_runs,
)
from tickloom.workspace import materialize


def sort_series(metrics: DataFrame) -> DataFrame:
    """Sort by symbol, then time. Range partitioning on both columns spreads a long series across several tasks."""
    return metrics.orderBy("symbol", "window_start")


def price_series(metrics: DataFrame) -> DataFrame:
    """Return each symbol's average price in time order."""
    return sort_series(metrics.select("symbol", "window_start", "avg_price"))


def volatility_series(metrics: DataFrame) -> DataFrame:
    """Return each symbol's volatility in time order."""
    return sort_series(metrics.select("symbol", "window_start", "price_volatility"))


def display_series(metrics: DataFrame, time_zone: str = DISPLAY_ZONE) -> DataFrame:
    """Return the sorted price and volatility series with a per-symbol row number and a time label in ``time_zone``."""
    points = materialize(
        metrics.select("symbol", "window_start", "avg_price", "price_volatility")
    )
    numbered_points = with_running_aggregates(
        points,
        ["symbol"],
        unix_micros("window_start"),
        {"point_no": RunningAggregate(F.sum, lit(1))},
    )
    return sort_series(numbered_points).select(
        "symbol",
        "window_start",
        col("point_no").cast("int"),
        format_time_label("window_start", "second", time_zone).alias("time_label"),
        "avg_price",
        "price_volatility",
    )


def rebased_prices(metrics: DataFrame) -> DataFrame:
    """Express each positive average price as a percentage of the symbol's first such price and of its running peak."""
    points = materialize(
        metrics.filter(col("avg_price") > 0).select(
            "symbol", "window_start", "avg_price"
        )
    )
    aggregates = {
        "first": RunningAggregate(F.min, struct("window_start", "avg_price")),
        "peak_price": RunningAggregate(F.max, col("avg_price")),
    }
    return with_running_aggregates(
        points, ["symbol"], unix_micros("window_start"), aggregates
    ).select(
        *points.columns,
        (col("avg_price") / col("first.avg_price") * 100).alias("rebased_price"),
        "peak_price",
        (col("avg_price") / col("peak_price") * 100).alias("pct_of_peak"),
    )


def downsample(
    metrics: DataFrame, bucket_duration: timedelta = 30 * MINUTE
) -> DataFrame:
    """Downsample to one row per symbol and time bucket, with first, last, min and max prices and max volatility.

    Windows with a null price are ignored.
    """
    return (
        metrics.filter(col("avg_price").isNotNull())
        .groupBy(
            "symbol", floor_time("window_start", bucket_duration).alias("bucket_start")
        )
        .agg(
            count("*").alias("point_count"),
            min_by("avg_price", "window_start").alias("first_price"),
            max_by("avg_price", "window_start").alias("last_price"),
            F.min("avg_price").alias("min_price"),
            F.max("avg_price").alias("max_price"),
            F.max("price_volatility").alias("max_volatility"),
        )
    )


def find_direction_streaks(metrics: DataFrame, slide: timedelta = MINUTE) -> DataFrame:
    """Find each symbol's maximal runs of rising or falling windows. A flat, unknown or missing window ends a run."""
    moves = metrics.withColumn("direction", price_direction("price_pct_change")).filter(
        col("direction") != "flat"
    )
    return merge_consecutive_runs(
        moves, ["symbol", "direction"], "window_start", slide, F.abs("price_pct_change")
    ).select(
        "symbol",
        col("run_start").alias("first_window_start"),
        col("run_end").alias("last_window_start"),
        "direction",
        col("run_length").alias("window_count"),
        col("run_peak").alias("largest_change"),
    )
