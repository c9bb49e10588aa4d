"""Data quality checks for landed quotes: bar validation, reconciliation with provider history and feed comparison."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tickloom import schemas
from tickloom.functions.clock import (
    HOUR,
    MINUTE,
    is_bar_text,
    to_micros,
    micros_between,
    parse_bar_text,
    shift,
    time_bucket_index,
)
from tickloom.functions.prices import (
    is_valid_price,
    nan_to_null,
    pct_change,
    valid_price_or_null,
)
from tickloom.functions.symbols import clean_symbol
from tickloom.operators.joins import as_of_join
from tickloom.operators.metrics import filter_keyed_quotes
from tickloom.session import ROWS_PER_TASK, compute_num_tasks, using_settings
from tickloom.workspace import materialize_lookup_table, materialize


def rejection_reason() -> Column:
    """Return the first validation rule a quote fails, or null. Late, stale and duplicate quotes are not rejected."""
    has_invalid_price = array_contains(
        array(*[valid_price_or_null(name).isNull() for name in schemas.PRICE_FIELDS]),
        True,
    )
    below_low = least("open_price", "close_price") < col("low_price")
    above_high = greatest("open_price", "close_price") > col("high_price")
    return (
        when(
            (coalesce("symbol", lit("")) == "") | col("polled_at").isNull(),
            "missing_key",
        )
        .when(~is_bar_text("bar_text"), "bad_bar_time")
        .when(has_invalid_price, "bad_price")
        .when(below_low | above_high, "bad_range")
        .when(col("volume") < 0, "bad_volume")
    )


def split_by_validity(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid quotes conformed to the quote schema, and the rejected quotes as is with a ``reason`` column."""
    validated = quotes.withColumn("reason", rejection_reason())
    is_valid = col("reason").isNull()
    return schemas.conform_to_schema(
        validated.filter(is_valid), schemas.QUOTES_SCHEMA
    ), validated.filter(~is_valid)


def reconcile_with_bars(
    quotes: DataFrame, bars: DataFrame, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Count each symbol's quotes by verdict: ``unreadable``, ``no_bar``, ``unfinished``, ``equal`` or ``different``.

    Quotes and bars are unioned and aggregated by close price, then by bar. Avoiding a join prevents skew from bars
    that repeat for hours while a market is closed and from symbols with many tickers. Nearly every row is its own
    group, so the counts are materialized eagerly, with parallelism set to about ``task_rows`` rows per task.
    """
    keys = ["symbol", "bar_time"]
    close = nan_to_null("close_price").alias("close_price")
    is_finished = coalesce(
        micros_between("bar_time", "polled_at") >= to_micros(MINUTE), lit(False)
    )
    parsed_quotes = quotes.filter(col("symbol").isNotNull()).withColumn(
        "bar_time", parse_bar_text("bar_text")
    )
    quote_rows = parsed_quotes.select(
        *keys, close, is_finished.alias("is_finished"), lit(False).alias("is_bar")
    )
    bar_rows = bars.withColumn("symbol", clean_symbol("ticker")).select(
        *keys, close, lit(True).alias("is_bar")
    )
    per_close = (
        quote_rows.unionByName(bar_rows, allowMissingColumns=True)
        .groupBy(*keys, "close_price")
        .agg(
            count_if("is_finished").alias("finished"),
            count_if(~col("is_finished")).alias("unfinished"),
            bool_or("is_bar").alias("is_bar"),
        )
    )
    per_bar = per_close.groupBy(keys).agg(
        F.sum(when(col("is_bar"), col("finished"))).alias("equal"),
        F.sum(when(~col("is_bar"), col("finished"))).alias("different"),
        F.sum("unfinished").alias("unfinished"),
        F.sum(col("finished") + col("unfinished")).alias("total"),
        bool_or("is_bar").alias("has_bar"),
    )
    count_exprs = {
        "unreadable": when(col("bar_time").isNull(), col("total")),
        "no_bar": when(col("bar_time").isNotNull() & ~col("has_bar"), col("total")),
        **{
            verdict: when(col("has_bar"), col(verdict))
            for verdict in ("unfinished", "equal", "different")
        },
    }
    per_symbol = per_bar.groupBy("symbol").agg(
        *[F.sum(count).alias(verdict) for verdict, count in count_exprs.items()]
    )
    spark = quotes.sparkSession
    num_tasks = str(compute_num_tasks(spark, quotes.count() + bars.count(), task_rows))
    partition_conf = dict.fromkeys(
        ["spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions"], num_tasks
    )
    with using_settings(
        spark,
        partition_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        verdict_counts = materialize(per_symbol)
    return verdict_counts.unpivot(
        "symbol", list(count_exprs), "verdict", "quote_count"
    ).filter(col("quote_count") > 0)


def feed_divergence(
    standby: DataFrame, primary: DataFrame, max_age: timedelta = 2 * MINUTE
) -> DataFrame:
    """Compare each valid standby price with the primary feed's as-of price, if that is no older than ``max_age``.

    The standby feed covers few symbols and hours, so the primary quotes are filtered to those before sorting.
    """

    def select_valid_prices(quotes: DataFrame) -> DataFrame:
        return (
            filter_keyed_quotes(quotes)
            .filter(is_valid_price("close_price"))
            .select("symbol", "polled_at", "close_price")
        )

    standby_prices = select_valid_prices(standby).toDF(
        "symbol", "polled_at", "standby_close"
    )
    hours = sequence(
        time_bucket_index(shift("polled_at", -max_age), HOUR),
        time_bucket_index("polled_at", HOUR),
    )
    required_hours = materialize_lookup_table(
        standby_prices.select("symbol", explode(hours).alias("hour")).distinct()
    )
    bucketed_primary = select_valid_prices(primary).withColumn(
        "hour", time_bucket_index("polled_at", HOUR)
    )
    filtered_primary = bucketed_primary.join(
        required_hours, ["symbol", "hour"], "left_semi"
    ).drop("hour")
    primary_prices = filtered_primary.toDF(
        "symbol", "primary_polled_at", "primary_close"
    )
    joined = as_of_join(
        standby_prices,
        primary_prices,
        ["symbol"],
        "polled_at",
        "primary_polled_at",
        last_by=["primary_close"],
    )
    is_fresh = micros_between("primary_polled_at", "polled_at") <= to_micros(max_age)
    stale_masked = joined.withColumns(
        {
            name: when(is_fresh, col(name))
            for name in ("primary_polled_at", "primary_close")
        }
    )
    return stale_masked.withColumn(
        "gap_pct", pct_change("standby_close", "primary_close")
    )
