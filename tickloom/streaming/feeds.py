"""Streaming deduplication, merging and monitoring of quote feeds."""

import math
from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    lit,
    nanvl,
    session_window,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import MINUTE, to_interval_string
from tickloom.functions.prices import is_finite, valid_price_or_null
from tickloom.operators.ingest import union_labelled_feeds, with_exchange_code
from tickloom.operators.metrics import ALLOWED_LATENESS, filter_keyed_quotes
from tickloom.schemas import (
    DOUBLE,
    INSTANT,
    LONG,
    QUOTES_SCHEMA,
    TEXT,
    conform_to_schema,
    build_schema,
)
from tickloom.sources.stores import QuoteStore
from tickloom.sources.versioned import VersionedTable
from tickloom.streaming.runner import DEFAULT_TRIGGER_INTERVAL, start
from tickloom.streaming.watermarks import (
    SCALED_TIME_COLUMN,
    to_scaled_gap,
    watermark_late_data,
    with_microsecond_watermark,
)

# Column order matters: the columns after the symbol form the sort key that determines the latest quote.
LATEST_QUOTES_SCHEMA = build_schema(
    symbol=TEXT,
    polled_at=INSTANT,
    landed_at=INSTANT,
    close_price=DOUBLE,
    volume=LONG,
    bar_text=TEXT,
)


def deduplicate_quotes(
    quotes: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Deduplicate a quote stream on all ten fields. State is retained for the allowed lateness."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    # Deduplicate map-side first. Spark deduplicates streams only after the shuffle, which sends all copies to one task.
    prededuplicated_df = conform_to_schema(quotes, QUOTES_SCHEMA).mapInArrow(
        deduplicate_batches, QUOTES_SCHEMA
    )
    # State keys are compared as bytes, so normalize the different encodings of NaN and zero.
    normalized_keys = {
        f"{field.name}_key": nanvl(col(field.name) + 0.0, lit(math.nan))
        for field in QUOTES_SCHEMA
        if field.dataType == DOUBLE
    }
    non_double_columns = [
        field.name for field in QUOTES_SCHEMA if field.dataType != DOUBLE
    ]
    keyed_df = watermark_late_data(
        prededuplicated_df.withColumns(normalized_keys), lateness
    )
    return keyed_df.dropDuplicates([*non_double_columns, *normalized_keys]).select(
        QUOTES_SCHEMA.names
    )


def start_clean_store(
    quotes: DataFrame,
    store: QuoteStore,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a query that appends `deduplicate_quotes` output to a second store, which can feed the metrics stream."""
    return start(
        store.spark, store.sink(deduplicate_quotes(quotes)), store.checkpoint, every
    )


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each symbol's latest quote, ranked by the `LATEST_QUOTES_SCHEMA` columns, even if it has no price."""
    sort_key = struct(*LATEST_QUOTES_SCHEMA.names[1:])
    return (
        filter_keyed_quotes(quotes)
        .groupBy("symbol")
        .agg(F.max(sort_key).alias("newest"))
        .select("symbol", "newest.*")
    )


def latest_quotes_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table that holds the latest quote for each symbol."""
    return VersionedTable(spark, path, LATEST_QUOTES_SCHEMA)


def start_latest_quotes(
    quotes: DataFrame,
    table: VersionedTable,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a query that keeps a `latest_quotes_table` up to date, regardless of quote arrival order.

    The table doubles as the state: the later of the stored and incoming quotes is kept, so late or replayed batches are
    safe. Nearly every symbol is polled between batches, so the upsert overwrites the whole table.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.replace(get_latest_quotes(table.read().unionByName(batch_df)))

    return start(
        table.spark,
        conform_to_schema(quotes, LATEST_QUOTES_SCHEMA).writeStream.foreachBatch(
            upsert_batch
        ),
        table.checkpoint,
        every,
    )


def detect_feed_gaps(
    quotes: DataFrame,
    gap: timedelta = 5 * MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Emit a symbol's session window once it has had no polls for more than ``gap``, even if polling never resumes.

    Start the query with `tickloom.streaming.runner.start`, which configures Spark to merge sessions before the shuffle
    by symbol. Without that setting, all polls of the hottest symbol go to a single task.
    """
    polls = with_microsecond_watermark(quotes.select("symbol", "polled_at"), lateness)
    sessions = polls.groupBy(
        "symbol", session_window(SCALED_TIME_COLUMN, to_scaled_gap(gap))
    ).agg(
        F.min("polled_at").alias("run_start"),
        F.max("polled_at").alias("silent_since"),
        count("*").alias("quote_count"),
    )
    return sessions.select("symbol", "run_start", "silent_since", "quote_count")


def merge_prices_with_failover(
    primary: DataFrame, standby: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return the average price per symbol and minute, falling back to the standby feed where the primary has none.

    Each feed has its own watermark, and a minute is emitted once both watermarks have passed it.
    """

    def prepare_feed(quotes: DataFrame) -> DataFrame:
        finite_prices = quotes.filter(is_finite("close_price")).select(
            "symbol", "polled_at", "close_price"
        )
        return watermark_late_data(finite_prices, lateness)

    def aggregate_feed(feed_name: str) -> Column:
        price = when(col("feed") == feed_name, col("close_price"))
        return struct(
            lit(feed_name).alias("feed"),
            count(price).alias("quote_count"),
            avg(price).alias("avg_price"),
        )

    selected_stats = when(
        bool_or(col("feed") == "primary"), aggregate_feed("primary")
    ).otherwise(aggregate_feed("standby"))
    return (
        union_labelled_feeds(
            primary=prepare_feed(primary), standby=prepare_feed(standby)
        )
        .groupBy("symbol", window("polled_at", to_interval_string(MINUTE)))
        .agg(selected_stats.alias("chosen"))
        .select("symbol", col("window.start").alias("minute_start"), "chosen.*")
    )


def aggregate_exchange_activity(
    quotes: DataFrame,
    instruments: DataFrame,
    window_duration: timedelta = 5 * MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Count quotes, distinct symbols and unpriced quotes per exchange and tumbling window of poll time.

    Pre-aggregating by symbol gives an exact distinct count without keeping a set in state, and prevents hot symbols
    from skewing the join with the instruments.
    """
    symbol_counts = (
        watermark_late_data(quotes, lateness)
        .groupBy("symbol", window("polled_at", to_interval_string(window_duration)))
        .agg(
            count("*").alias("quotes"),
            count_if(valid_price_or_null("close_price").isNull()).alias("unpriced"),
        )
    )
    return (
        with_exchange_code(symbol_counts, instruments)
        .groupBy("exchange_code", "window")
        .agg(
            F.sum("quotes").alias("quote_count"),
            count("*").alias("symbol_count"),
            F.sum("unpriced").alias("unpriced_count"),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )
