"""Rebuild bars from quotes, resample them to days, adjust them for corporate actions and compute window metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    min_by,
    product,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tickloom import schemas
from tickloom.functions.clock import (
    MINUTE,
    local_date,
    parse_bar_text,
    time_bucket_index,
    time_bucket_start,
)
from tickloom.functions.prices import (
    finite_or_null,
    is_finite,
    is_valid_price,
    pct_change,
    valid_price_or_null,
)
from tickloom.operators.ingest import deduplicate_bars, with_symbol_and_zone
from tickloom.operators.metrics import (
    STANDARD_WINDOWS,
    Windows,
    filter_keyed_quotes,
    window_metrics,
)
from tickloom.operators.ordering import RunningAggregate, with_running_aggregates
from tickloom.session import ROWS_PER_TASK, compute_num_tasks
from tickloom.workspace import materialize_lookup_table, materialize


def bars_from_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes into one bar per symbol and bar time, keeping the values of the latest quote."""
    value_cols = [*schemas.PRICE_FIELDS, "volume"]
    return (
        filter_keyed_quotes(quotes)
        .groupBy("symbol", parse_bar_text("bar_text").alias("bar_time"))
        .agg(
            F.max(struct("polled_at", "landed_at", *value_cols)).alias("last"),
            count("*").alias("sightings"),
            F.min("polled_at").alias("first_polled_at"),
        )
        .filter(col("bar_time").isNotNull())
        .select(
            "symbol",
            "bar_time",
            *[f"last.{name}" for name in value_cols],
            "sightings",
            "first_polled_at",
            col("last.polled_at").alias("last_polled_at"),
        )
    )


def bar_time_metrics(
    bars: DataFrame, windows: Windows = STANDARD_WINDOWS, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute window metrics per ticker on bar time. A closed market has no bars and therefore no windows.

    Nearly every bar is its own group, so the bars are counted first to size partitions at about ``task_rows`` rows.
    """
    num_partitions = compute_num_tasks(bars.sparkSession, bars.count(), task_rows)
    closes = deduplicate_bars(
        bars.select("ticker", "bar_time", "close_price").repartition(
            num_partitions, "ticker", "bar_time"
        )
    )
    metrics = window_metrics(
        closes.toDF("symbol", "polled_at", "close_price"), windows, num_partitions
    )
    return metrics.withColumnRenamed("symbol", "ticker")


def daily_candles(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate bars with a valid close into one candle per ticker and local trading date, with the daily change."""
    bars_with_zone = with_symbol_and_zone(
        deduplicate_bars(bars.filter(is_valid_price("close_price"))), listings
    )
    trade_date = local_date("bar_time", col("zone_name")).alias("trade_date")
    positive_volume = when(col("volume") > 0, col("volume"))
    candles = bars_with_zone.groupBy("ticker", trade_date).agg(
        min_by("open_price", when(is_finite("open_price"), col("bar_time"))).alias(
            "open_price"
        ),
        F.max(finite_or_null("high_price")).alias("high_price"),
        F.min(finite_or_null("low_price")).alias("low_price"),
        max_by("close_price", "bar_time").alias("close_price"),
        coalesce(F.sum(positive_volume), lit(0)).alias("volume"),
        try_divide(
            F.sum(col("close_price") * positive_volume), F.sum(positive_volume)
        ).alias("vwap"),
        count("*").alias("bar_count"),
    )
    previous_close = lag("close_price").over(
        Window.partitionBy("ticker").orderBy("trade_date")
    )
    return candles.withColumn(
        "day_change_pct", pct_change("close_price", previous_close)
    )


def find_history_gaps(
    bars: DataFrame,
    listings: DataFrame,
    min_minutes: int = 3,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Find the ranges of missing minutes (end exclusive) to backfill.

    A thinly traded ticker has no bar for most minutes, so a gap is only reported on local dates where the ticker's
    bars cover at least ``min_coverage`` of the minutes between its first and last bar.
    """
    bar_minutes = bars.select(
        "ticker", time_bucket_index("bar_time", MINUTE).alias("minute")
    ).distinct()
    minute = col("minute")
    day_window = Window.partitionBy("ticker", "trade_date")
    span_minutes = F.max(minute).over(day_window) - F.min(minute).over(day_window) + 1
    gap_metrics = {
        "missing_minutes": minute - lag(minute).over(day_window.orderBy(minute)) - 1,
        "day_coverage": count("*").over(day_window) / span_minutes,
    }
    return (
        with_symbol_and_zone(bar_minutes, listings)
        .select(
            "ticker",
            local_date(time_bucket_start(minute, MINUTE), col("zone_name")).alias(
                "trade_date"
            ),
            minute,
        )
        .withColumns(gap_metrics)
        .filter(
            (col("missing_minutes") >= min_minutes)
            & (col("day_coverage") >= min_coverage)
        )
        .select(
            "ticker",
            "trade_date",
            time_bucket_start(minute - col("missing_minutes"), MINUTE).alias(
                "gap_start"
            ),
            time_bucket_start(minute, MINUTE).alias("gap_end"),
            *gap_metrics,
        )
    )


def adjusted_closes(bars: DataFrame) -> DataFrame:
    """Back-adjust each bar's close for the ticker's subsequent splits and dividends.

    A dividend scales earlier prices by ``1 - dividend / P``, where ``P`` is the last valid close before it. The
    dividend is skipped if ``P`` is missing or ``dividend >= P``. Only the bars of tickers with a split or dividend
    are sorted.
    """
    cleaned_cols = [
        valid_price_or_null(name).alias(name)
        for name in ("close_price", "dividends", "stock_splits")
    ]
    history = bars.select("ticker", "bar_time", *cleaned_cols)
    affected_tickers = materialize_lookup_table(
        history.dropna(how="all", subset=["dividends", "stock_splits"])
        .select("ticker")
        .distinct()
    )
    unaffected_bars, affected_bars = (
        deduplicate_bars(history).join(affected_tickers, "ticker", how)
        for how in ("left_anti", "left_semi")
    )
    factor_cols = ["split_factor", "dividend_factor"]
    with_factors = (
        _with_adjustment_factors(materialize(affected_bars))
        .unionByName(unaffected_bars, allowMissingColumns=True)
        .fillna(1.0, factor_cols)
    )
    adjusted_close = try_divide(
        col("close_price") * col("dividend_factor"), "split_factor"
    )
    return with_factors.select(
        "ticker", "bar_time", *factor_cols, adjusted_close.alias("adjusted_close")
    )


def _with_adjustment_factors(history: DataFrame) -> DataFrame:
    """Add the cumulative factors of each bar's subsequent splits and dividends, or null where there are none."""
    bar_micros = unix_micros("bar_time")
    timestamped_close = when(
        col("close_price").isNotNull(), struct("bar_time", "close_price")
    )
    with_previous_close = with_running_aggregates(
        history,
        ["ticker"],
        bar_micros,
        {"before": RunningAggregate(F.max, timestamped_close)},
        strictly_before=True,
    )
    previous_close = col("before.close_price")
    dividend_multiplier = when(
        col("dividends") < previous_close, 1 - col("dividends") / previous_close
    ).alias("kept_share")
    bars_with_actions = materialize(
        with_previous_close.select(
            "ticker", "bar_time", "close_price", "stock_splits", dividend_multiplier
        )
    )
    factor_aggs = {
        "split_factor": RunningAggregate(product, col("stock_splits")),
        "dividend_factor": RunningAggregate(product, col("kept_share")),
    }
    return with_running_aggregates(
        bars_with_actions, ["ticker"], -bar_micros, factor_aggs, strictly_before=True
    )
