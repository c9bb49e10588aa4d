"""Streaming detection of new intraday highs and lows.

Quotes arrive out of order, so each is buffered until the watermark (latest poll time minus allowed lateness) passes it.
Released quotes are then newer than all earlier releases, so only each symbol's running high and low must be retained.

State is kept in a small table. With Spark's keyed state, either all quotes of a hot symbol would go through a single
task, or every quote would have to be written to the state store and read back.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import DAY, to_micros, utc_date
from tickloom.functions.prices import is_valid_price
from tickloom.operators.metrics import (
    ALLOWED_LATENESS,
    final_watermark,
    filter_keyed_quotes,
)
from tickloom.operators.ordering import RunningAggregate, with_running_aggregates
from tickloom.schemas import DOUBLE, INSTANT, TEXT, build_schema
from tickloom.sources.versioned import VersionedTable
from tickloom.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    build_foreach_batch_writer,
    start,
)
from tickloom.workspace import materialize_lookup_table, materialize

EXTREME_EVENTS_SCHEMA = build_schema(
    symbol=TEXT,
    polled_at=INSTANT,
    close_price=DOUBLE,
    extreme=TEXT,
    previous_extreme=DOUBLE,
)
_STATE_SCHEMA = build_schema(
    symbol=TEXT, polled_at=INSTANT, close_price=DOUBLE, low=DOUBLE, high=DOUBLE
)

# To limit skew, a symbol with more quotes than this in a batch is split into time blocks of about this many rows.
ROWS_PER_BLOCK = 10_000


def extremes_log(spark: SparkSession, path: str) -> VersionedTable:
    """Return the append-only log of new highs and lows."""
    return VersionedTable(spark, path, EXTREME_EVENTS_SCHEMA)


def get_extremes_state_table(log: VersionedTable) -> VersionedTable:
    """Return the state table: buffered quotes, plus one null-close row per symbol with the day's running range."""
    return VersionedTable(log.spark, f"{log.folder.path}/_memory", _STATE_SCHEMA)


def start_day_highs_lows(
    quotes: DataFrame,
    log: VersionedTable,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
    lateness: timedelta = ALLOWED_LATENESS,
    block_rows: int = ROWS_PER_BLOCK,
) -> StreamingQuery:
    """Start a query that appends to an `extremes_log` whenever a close sets a new high or low for a symbol's UTC day.

    Late quotes that arrive behind the watermark are dropped.
    """
    state_table = get_extremes_state_table(log)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = state_table.read()
        event_time = col("polled_at")
        on_time_df = batch_df.filter(
            coalesce(event_time >= final_watermark(state_df, lateness), lit(True))
        )
        combined_df = on_time_df.unionByName(state_df)
        flagged_df = materialize(
            combined_df.distinct().withColumn(
                "is_released", event_time < final_watermark(combined_df, lateness)
            )
        )
        released_df = flagged_df.filter("is_released")
        buffered_df = flagged_df.filter(~col("is_released"))
        # Write events before state, so a replayed batch sees either the old state or its events already in the log.
        log.append(_detect_new_extremes(released_df, block_rows), batch_id)
        state_table.replace(
            buffered_df.unionByName(
                _get_latest_day_ranges(released_df), allowMissingColumns=True
            )
        )

    close = col("close_price")
    valid_quotes = (
        filter_keyed_quotes(quotes)
        .filter(is_valid_price(close))
        .withColumns({"low": close, "high": close})
    )
    return start(
        log.spark,
        build_foreach_batch_writer(
            valid_quotes.select(_STATE_SCHEMA.names), process_batch, stateful=False
        ),
        log.checkpoint,
        every,
    )


def _detect_new_extremes(released_df: DataFrame, block_rows: int) -> DataFrame:
    event_micros = unix_micros("polled_at")
    num_blocks = count("*") / block_rows
    block_size = when(
        num_blocks > 1,
        ceil((F.max(event_micros) - F.min(event_micros) + 1) / num_blocks),
    ).alias("block_size")
    hot_symbols = materialize_lookup_table(
        released_df.groupBy("symbol").agg(block_size).dropna()
    )
    running_extremes_df = with_running_aggregates(
        released_df.join(hot_symbols, "symbol", "left").withColumn(
            "day", utc_date("polled_at")
        ),
        ["symbol", "day"],
        event_micros,
        {
            "low": RunningAggregate(F.min, col("low")),
            "high": RunningAggregate(F.max, col("high")),
        },
        block_size=coalesce("block_size", lit(to_micros(DAY))),
        strictly_before=True,
    )
    is_new_high = col("close_price") > col("high")
    is_new_low = col("close_price") < col("low")
    return running_extremes_df.filter(is_new_high | is_new_low).withColumns(
        {
            "extreme": when(is_new_high, "high").otherwise("low"),
            "previous_extreme": when(is_new_high, col("high")).otherwise(col("low")),
        }
    )


def _get_latest_day_ranges(released_df: DataFrame) -> DataFrame:
    """Return each symbol's low and high on the latest day. Quotes from earlier days can no longer be released."""
    daily_ranges = materialize(
        released_df.groupBy("symbol", utc_date("polled_at").alias("day")).agg(
            F.max("polled_at").alias("polled_at"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    return daily_ranges.filter(col("day") == daily_ranges.agg(F.max("day")).scalar())
