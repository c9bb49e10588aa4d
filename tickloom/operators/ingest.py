"""Convert provider bars to quotes and union multiple feeds."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
)

from tickloom import schemas
from tickloom.functions.clock import (
    DAY,
    EPOCH,
    MICROSECOND,
    MINUTE,
    format_bar_text,
    local_to_utc,
    shift,
    zone_or_utc,
)
from tickloom.functions.prices import nan_to_null
from tickloom.functions.symbols import clean_symbol
from tickloom.workspace import materialize_lookup_table

# How far back a poll looks for bars.
LOOKBACK = 7 * DAY


def next_poll_time(bars: DataFrame) -> datetime | None:
    """Return the end time of the latest bar, or None if there are no bars."""
    latest_micros = bars.agg(unix_micros(F.max("bar_time"))).first()[0]
    return (
        None if latest_micros is None else EPOCH + latest_micros * MICROSECOND + MINUTE
    )


def watched_tickers(watchlists: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers across all watchlists, without normalizing them."""
    return watchlists.select("ticker").dropna().distinct()


def filter_watched_bars(
    bars: DataFrame, tickers: DataFrame | Sequence[str]
) -> DataFrame:
    """Filter bars to the watched tickers, given as a short list or a DataFrame with a ``ticker`` column."""
    if isinstance(tickers, DataFrame):
        return bars.join(
            materialize_lookup_table(watched_tickers(tickers)), "ticker", "left_semi"
        )
    return bars.filter(col("ticker").isin(list(tickers)))


def filter_lookback(
    bars: DataFrame, as_of: datetime | None, period: timedelta = LOOKBACK
) -> DataFrame:
    """Filter bars to a poll's lookback period: ``as_of - period < bar_time <= as_of``."""
    return bars.filter(
        (col("bar_time") > shift(_timestamp_literal(as_of), -period))
        & (col("bar_time") <= _timestamp_literal(as_of))
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by ticker and time. Bars with the same key are identical, so any one can be kept."""
    return bars.dropDuplicates(["ticker", "bar_time"])


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar for each ticker, even if it has no prices."""
    latest_values = [
        max_by(name, "bar_time").alias(name)
        for name in bars.columns
        if name not in ("ticker", "bar_time")
    ]
    return bars.groupBy("ticker").agg(
        F.max("bar_time").alias("bar_time"), *latest_values
    )


def find_missing_symbols(
    bars: DataFrame,
    watchlists: DataFrame,
    as_of: datetime | None,
    period: timedelta = LOOKBACK,
) -> DataFrame:
    """Return watched tickers with no bar in the lookback period, with their watchlist count and last bar time."""
    list_counts = (
        watchlists.dropna(subset="ticker")
        .groupBy("ticker")
        .agg(count_distinct("list_id").alias("list_count"))
    )
    bars_as_of = bars.filter(col("bar_time") <= _timestamp_literal(as_of))
    last_bars = bars_as_of.groupBy("ticker").agg(
        F.max("bar_time").alias("last_bar_time")
    )
    is_recent = col("last_bar_time") > shift(_timestamp_literal(as_of), -period)
    return list_counts.join(last_bars, "ticker", "left").filter(
        ~coalesce(is_recent, lit(False))
    )


def listings(instruments: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Return the exchange, time zone and trading hours of every symbol with a known exchange."""
    return instruments.select("symbol", "exchange_code").join(
        exchanges, "exchange_code"
    )


def with_exchange_code(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add each symbol's ``exchange_code``, defaulting to ``unknown``. Supports batch and streaming input."""
    joined = df.join(instruments.select("symbol", "exchange_code"), "symbol", "left")
    return joined.withColumn("exchange_code", coalesce("exchange_code", lit("unknown")))


def with_symbol_and_zone(bars: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Add each ticker's ``symbol`` and its exchange's ``zone_name``, defaulting to UTC if the exchange is unknown."""
    with_symbol = bars.withColumn("symbol", clean_symbol("ticker"))
    with_zone = with_symbol.join(
        listings_df.select("symbol", "zone_name"), "symbol", "left"
    )
    return with_zone.withColumn("zone_name", coalesce("zone_name", lit("UTC")))


def with_symbol_and_bar_text(bars: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Add each bar's ``symbol`` and its exchange-local time as ``bar_text``, and replace NaN with null."""
    bar_text = format_bar_text("bar_time", col("zone_name")).alias("bar_text")
    with_zone = with_symbol_and_zone(
        schemas.conform_to_schema(bars, schemas.BARS_SCHEMA), listings_df
    )
    return replace_nan_with_null(
        with_zone.select(
            "ticker", "bar_time", "symbol", bar_text, *schemas.BAR_VALUE_FIELDS
        )
    )


def bars_to_quotes(
    bars: DataFrame, listings_df: DataFrame, polled_at: datetime | None
) -> DataFrame:
    """Convert bars to quotes with the given poll time."""
    return schemas.conform_to_schema(
        with_symbol_and_bar_text(bars, listings_df).withColumn(
            "polled_at", _timestamp_literal(polled_at)
        ),
        schemas.QUOTES_SCHEMA,
    )


def standby_to_quotes(standby: DataFrame) -> DataFrame:
    """Convert the standby feed's local time and host zone to a UTC ``polled_at``. Supports batch and streaming input."""
    polled_at = local_to_utc(
        "polled_local", zone_or_utc(standby.sparkSession, "host_zone")
    )
    return standby.withColumn("polled_at", polled_at).drop("polled_local", "host_zone")


def union_quotes(*feeds: DataFrame) -> DataFrame:
    """Union feeds by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, feed: acc.unionByName(feed, allowMissingColumns=True), feeds
    )


def union_labelled_feeds(**feeds: DataFrame) -> DataFrame:
    """Union feeds by column name, adding a leading ``feed`` column with each row's source feed."""
    return union_quotes(
        *[df.select(lit(name).alias("feed"), "*") for name, df in feeds.items()]
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def _timestamp_literal(timestamp: datetime | None) -> Column:
    if timestamp is None:
        return lit(None).cast("timestamp")
    if timestamp.tzinfo is None:
        raise ValueError("A poll time needs a time zone.")
    return timestamp_micros(lit((timestamp - EPOCH) // MICROSECOND))
