"""Leaderboards and other cross-symbol summaries of windowed metrics."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    max_by,
    row_number,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tickloom import schemas
from tickloom.functions.clock import (
    MINUTE,
    floor_div,
    floor_time,
    to_micros,
    micros_between,
    shift,
    time_bucket_index,
    utc_date,
)
from tickloom.functions.prices import nan_to_null, price_direction, relative_volatility
from tickloom.functions.symbols import clean_symbol
from tickloom.operators.alerts import ALERT_QUANTILE, flag_alerts
from tickloom.operators.ingest import with_exchange_code
from tickloom.operators.joins import join_group_values
from tickloom.operators.metrics import (
    ALLOWED_LATENESS,
    STANDARD_WINDOWS,
    Windows,
    filter_closed_windows,
    final_watermark,
    filter_keyed_quotes,
    window_metrics,
)
from tickloom.operators.ordering import numbered
from tickloom.operators.quantiles import exact_quantile
from tickloom.workspace import (
    fits_broadcast_threshold,
    materialize_lookup_table,
    materialize,
)


def latest_window_start(metrics: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the maximum window start as ``latest_start``, overall or per group."""
    return metrics.groupBy(*within).agg(F.max("window_start").alias("latest_start"))


def latest_window(metrics: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the rows of the latest window, omitting symbols with no row in it. Scans the metrics twice."""
    with_latest_start = join_group_values(
        metrics, latest_window_start(metrics, within), within
    )
    return with_latest_start.filter(col("window_start") == col("latest_start")).select(
        metrics.columns
    )


def rank_movers(latest_metrics: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``board_rank`` by descending change, with null or NaN changes last and ties broken by symbol."""
    sort_keys = [nan_to_null("price_pct_change").desc_nulls_last(), "symbol"]
    return numbered(latest_metrics, sort_keys, "board_rank", within).withColumn(
        "board_rank", col("board_rank").cast("int")
    )


def market_summary(
    metrics: DataFrame, quantile: float = ALERT_QUANTILE, within: Sequence[str] = ()
) -> DataFrame:
    """Build the leaderboard for the latest window. See `build_leaderboard`."""
    return build_leaderboard(latest_window(metrics, within), quantile, within)


def build_leaderboard(
    latest_metrics: DataFrame,
    quantile: float = ALERT_QUANTILE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one window's metrics in rank order, with price directions and volatility alerts."""
    flagged = flag_alerts(rank_movers(latest_metrics, within), quantile, within)
    leaderboard = flagged.withColumn("direction", price_direction("price_pct_change"))
    ordered = leaderboard.orderBy(*within, "board_rank") if within else leaderboard
    return ordered.select(*within, *schemas.SUMMARY_SCHEMA.names)


def get_watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Return the distinct symbols of each watchlist."""
    return (
        watchlists.select("list_id", clean_symbol("ticker").alias("symbol"))
        .dropna()
        .distinct()
    )


def latest_metrics_per_symbol(metrics: DataFrame) -> DataFrame:
    """Return the latest metrics row for each symbol."""
    agg_exprs = [
        max_by(name, "window_start").alias(name)
        for name in metrics.columns
        if name != "symbol"
    ]
    return metrics.groupBy("symbol").agg(*agg_exprs).select(metrics.columns)


def latest_closed_window(
    quotes: DataFrame,
    window_spec: Windows = STANDARD_WINDOWS,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return the metrics of the latest closed window that has metrics rows, regardless of its age.

    With overlapping windows, any quote that falls in two closed windows produces a metrics row. One scan of the poll
    times therefore locates the window, and prices are read only for that time range, which allows Parquet file skipping.
    """
    if window_spec.overlap == 1:
        return latest_window(
            materialize(latest_closed_metrics_per_symbol(quotes, window_spec, lateness))
        )
    slide_micros = to_micros(window_spec.slide)
    polled_at = col("polled_at")
    buckets = (
        filter_keyed_quotes(quotes)
        .groupBy(time_bucket_index(polled_at, window_spec.slide).alias("slot"))
        .agg(F.max(unix_micros(polled_at)))
    )
    max_time_by_bucket = dict(
        buckets.orderBy(desc("slot")).head(lateness // window_spec.slide + 4)
    )
    watermark_bucket = (
        max(max_time_by_bucket.values(), default=0) - to_micros(lateness)
    ) // slide_micros
    last_eligible_bucket = max(
        (bucket for bucket in max_time_by_bucket if bucket <= watermark_bucket - 2),
        default=None,
    )
    if last_eligible_bucket is None:
        return schemas.empty_table(quotes.sparkSession, schemas.METRICS_SCHEMA)
    last_closed_window = watermark_bucket - window_spec.overlap
    nonempty_window = min(last_eligible_bucket, last_closed_window)
    scan_start, start, end = (
        timestamp_micros(lit(bucket * slide_micros))
        for bucket in (nonempty_window - 1, nonempty_window, watermark_bucket)
    )
    range_metrics = window_metrics(
        quotes.filter((polled_at >= scan_start) & (polled_at < end)), window_spec
    )
    candidates = range_metrics.filter(
        (col("window_start") >= start) & (col("window_end") <= end)
    )
    # The window after `nonempty_window` can also have a row, if a symbol has quotes just before it and at its end.
    return (
        latest_window(materialize(candidates))
        if nonempty_window + 1 == last_closed_window
        else candidates
    )


def latest_closed_metrics_per_symbol(
    quotes: DataFrame,
    window_spec: Windows = STANDARD_WINDOWS,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return the latest closed metrics row for each symbol.

    With overlapping windows, any quote that falls in two closed windows produces a metrics row, so quotes polled more
    than a window length before the symbol's last such quote cannot affect the result. They are pruned only if the
    per-symbol cutoffs are small enough to broadcast; a shuffle join would cost more than it saves.
    """
    relevant_quotes = filter_keyed_quotes(quotes)
    if window_spec.overlap > 1:
        bucket_start = floor_time("polled_at", window_spec.slide)
        eligible_quotes = relevant_quotes.filter(
            shift(bucket_start, 2 * window_spec.slide)
            <= final_watermark(quotes, lateness)
        )
        cutoffs = materialize(
            eligible_quotes.groupBy("symbol").agg(
                shift(F.max(bucket_start), -window_spec.length).alias("since")
            )
        )
        if fits_broadcast_threshold(cutoffs):
            relevant_quotes = relevant_quotes.join(broadcast(cutoffs), "symbol").filter(
                col("polled_at") >= col("since")
            )
    return latest_metrics_per_symbol(
        filter_closed_windows(
            window_metrics(relevant_quotes, window_spec), quotes, lateness
        )
    )


def watchlist_summaries(
    metrics: DataFrame, watchlists: DataFrame, quantile: float = ALERT_QUANTILE
) -> DataFrame:
    """Build a leaderboard for each watchlist, using the latest window among its own symbols.

    Only a symbol's latest row can appear on a leaderboard, so even a symbol on most lists contributes just one
    metrics row to the join.
    """
    candidates = materialize(
        get_watchlist_members(watchlists).join(
            materialize_lookup_table(latest_metrics_per_symbol(metrics)), "symbol"
        )
    )
    return market_summary(candidates, quantile, within=["list_id"])


def metrics_lag(metrics: DataFrame) -> DataFrame:
    """Return each symbol's latest metrics, with ``minutes_behind``: whole minutes behind the latest window overall."""
    latest_metrics = materialize(latest_metrics_per_symbol(metrics))
    lag_micros = micros_between(
        "window_start", latest_window_start(latest_metrics).scalar()
    )
    return latest_metrics.withColumn(
        "minutes_behind", floor_div(lag_micros, to_micros(MINUTE))
    )


def top_movers(metrics: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top gainers and losers of each window. Each task keeps only its local top N before the shuffle."""
    change = nan_to_null("price_pct_change")
    rank_window = Window.partitionBy("window_start", "side").orderBy(
        F.abs(change).desc(), "symbol"
    )
    return (
        metrics.filter(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
        .withColumn("mover_rank", row_number().over(rank_window))
        .filter(col("mover_rank") <= top_n)
        .select("window_start", "side", "mover_rank", "symbol", "price_pct_change")
    )


def market_breadth(metrics: DataFrame) -> DataFrame:
    """Count the symbols with a positive, negative, zero or missing change per window, and add the exact median change."""
    changes = materialize(
        metrics.select("window_start", nan_to_null("price_pct_change").alias("change"))
    )
    change = col("change")
    counts = changes.groupBy("window_start").agg(
        count_if(change > 0).alias("up_count"),
        count_if(change < 0).alias("down_count"),
        count_if(change == 0).alias("flat_count"),
        count_if(change.isNull()).alias("unknown_count"),
    )
    medians = exact_quantile(changes, ["window_start"], "change", 0.5)
    return counts.join(
        medians.select("window_start", col("quantile").alias("median_change")),
        "window_start",
        "left",
    )


def leading_indices(metrics: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the ``symbol`` of each exchange's index with the most metrics rows, breaking ties alphabetically."""
    indices = instruments.filter(
        (col("kind") == "index") & col("exchange_code").isNotNull()
    )
    row_counts = metrics.groupBy("symbol").count().join(indices, "symbol")
    return row_counts.groupBy("exchange_code").agg(
        F.min(struct(-col("count"), "symbol"))["symbol"].alias("symbol")
    )


def exchange_rollup(metrics: DataFrame, instruments: DataFrame) -> DataFrame:
    """Aggregate metrics by exchange and UTC date. A null exchange or date marks a subtotal over that dimension."""
    volatility_pct = relative_volatility("price_volatility", "avg_price")
    daily_symbol_stats = metrics.groupBy(
        "symbol", utc_date("window_start").alias("window_date")
    ).agg(
        count("*").alias("window_count"),
        count_if(col("price_pct_change") > 0).alias("up_count"),
        count_if(col("price_pct_change") < 0).alias("down_count"),
        F.sum(volatility_pct).alias("relative_total"),
        count(volatility_pct).alias("relative_count"),
    )
    return (
        with_exchange_code(daily_symbol_stats, instruments)
        .cube("exchange_code", "window_date")
        .agg(
            count_distinct("symbol").alias("symbol_count"),
            *[
                F.sum(name).alias(name)
                for name in ("window_count", "up_count", "down_count")
            ],
            try_divide(F.sum("relative_total"), F.sum("relative_count")).alias(
                "mean_volatility_pct"
            ),
        )
    )
