"""Checks for watchlist errors that cause missing quotes or incorrect metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickloom.functions.symbols import clean_symbol, normalize_ticker
from tickloom.operators.ingest import (
    get_latest_bars,
    filter_watched_bars,
    replace_nan_with_null,
)
from tickloom.workspace import materialize


def corrections(watchlists: DataFrame, recent_bars: DataFrame) -> DataFrame:
    """Suggest corrections for watchlist entries that have no bars.

    The ``suggestion`` is the alphabetically first ticker that has bars and the same normalized spelling.
    A ``candidate_count`` above 1 means the match is ambiguous and needs manual review.
    """
    active_tickers = materialize(recent_bars.select("ticker").distinct())
    suggestions = active_tickers.groupBy(
        normalize_ticker("ticker").alias("spelling")
    ).agg(F.min("ticker").alias("suggestion"), count("*").alias("candidate_count"))
    entries_without_bars = (
        watchlists.select("list_id", "ticker")
        .distinct()
        .join(active_tickers, "ticker", "left_anti")
    )
    matched = entries_without_bars.withColumn(
        "spelling", normalize_ticker("ticker")
    ).join(suggestions, "spelling")
    return matched.select("list_id", "ticker", "suggestion", "candidate_count")


def find_symbol_collisions(watchlists: DataFrame, recent_bars: DataFrame) -> DataFrame:
    """Return watched tickers that map to the same symbol, with the symbol's ticker count and each one's latest close."""
    latest_bars = filter_watched_bars(
        get_latest_bars(recent_bars.select("ticker", "bar_time", "close_price")),
        watchlists,
    )
    bars_with_symbol = materialize(
        replace_nan_with_null(latest_bars).withColumn("symbol", clean_symbol("ticker"))
    )
    collisions = (
        bars_with_symbol.groupBy("symbol")
        .agg(count("*").alias("ticker_count"))
        .filter(col("ticker_count") > 1)
    )
    return bars_with_symbol.join(collisions, "symbol").select(
        "symbol", "ticker", "ticker_count", "bar_time", "close_price"
    )
