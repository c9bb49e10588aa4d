"""One-minute log returns and the volatility measures derived from them.

Unlike the standard deviation of prices, these are comparable across tickers with different price levels.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    inline,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    sort_array,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tickloom.functions.arrays import scan_array
from tickloom.functions.clock import (
    DAY,
    MINUTE,
    local_minute_of_day,
    shift,
    time_bucket_index,
    utc_date,
)
from tickloom.functions.prices import is_valid_price
from tickloom.functions.symbols import clean_symbol
from tickloom.session import get_shuffle_partitions
from tickloom.workspace import materialize

# Larger one-minute moves are treated as bad ticks or stock splits.
RETURN_LIMIT = 0.05

# Minimum sample size for a meaningful per-ticker or per-pair statistic.
MIN_RETURNS = 30

# Order-dependent computations are partitioned by period, each with at most 40,320 one-minute returns per ticker.
PERIOD = 28 * DAY


def minute_returns(
    bars: DataFrame, max_abs_return: float = RETURN_LIMIT, lags: int = 0
) -> DataFrame:
    """Compute each valid bar's ``log_return`` relative to the ticker's valid bar exactly one minute earlier.

    Returns exceeding ``max_abs_return`` in magnitude are dropped. ``lags`` adds the returns of that many preceding
    minutes as ``log_return_1`` and so on, and drops rows missing any of them. Each close is replicated to the minutes
    that depend on it, so a single aggregation aligns and deduplicates the bars without a sort or skew by ticker.
    """
    offsets = range(lags + 2)
    exploded = bars.filter(is_valid_price("close_price")).withColumn(
        "age", explode(lit(list(offsets)))
    )
    closes = exploded.groupBy(
        "ticker", shift("bar_time", MINUTE, col("age")).alias("bar_time")
    ).agg(
        *[
            F.max(when(col("age") == offset, col("close_price"))).alias(
                f"close_{offset}"
            )
            for offset in offsets
        ]
    )
    return_cols = ["log_return", *(f"log_return_{lag}" for lag in range(1, lags + 1))]
    ratios = [
        col(f"close_{offset}") / col(f"close_{offset + 1}") for offset in offsets[:-1]
    ]
    returns = closes.select(
        "ticker",
        "bar_time",
        *[log(ratio).alias(name) for name, ratio in zip(return_cols, ratios)],
    )
    for name in return_cols:
        returns = returns.filter(F.abs(name) <= max_abs_return)
    return returns


def pack_return_periods(returns: DataFrame) -> DataFrame:
    """Pack returns into one row per ticker and `PERIOD`, with time-ordered ``times`` (microseconds) and ``returns``.

    Periods are expensive to process relative to their size, so they are spread across all shuffle partitions.
    """
    points = sort_array(
        collect_list(struct(unix_micros("bar_time").alias("time"), "log_return"))
    )
    return (
        returns.withColumn("period", time_bucket_index("bar_time", PERIOD))
        .repartition(get_shuffle_partitions(returns.sparkSession), "ticker", "period")
        .groupBy("ticker", "period")
        .agg(
            points.alias("points"),
            count("*").alias("return_count"),
            F.sum(_squared_return()).alias("square_sum"),
        )
        .withColumns({"times": col("points.time"), "returns": col("points.log_return")})
        .drop("points")
    )


def unpack_return_periods(periods: DataFrame) -> DataFrame:
    """Explode the output of `pack_return_periods` into one row per return, preserving any added columns.

    Stored periods are much faster to read than returns stored as individual rows.
    """
    exploded = periods.select(
        "*", inline(arrays_zip("times", "returns")).alias("time", "log_return")
    )
    with_bar_time = exploded.withColumn("bar_time", timestamp_micros("time"))
    return with_bar_time.drop(
        "period", "return_count", "square_sum", "times", "returns", "time"
    )


def compute_return_norms(
    periods: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each ticker's ``return_count`` and L2 norm (``length``) from the output of `pack_return_periods`.

    Tickers with fewer than ``min_returns`` returns or a zero norm are dropped.
    """
    l2_norm = sqrt(F.sum("square_sum"))
    norms = periods.groupBy("ticker").agg(
        F.sum("return_count").alias("return_count"), l2_norm.alias("length")
    )
    return norms.filter((col("return_count") >= min_returns) & (col("length") > 0))


def realized_volatility(returns: DataFrame) -> DataFrame:
    """Compute the root sum of squares of all returns (realized) and negative ones (downside) per ticker and UTC date."""
    return returns.groupBy("ticker", utc_date("bar_time").alias("bar_date")).agg(
        count("*").alias("return_count"),
        sqrt(F.sum(_squared_return())).alias("realized_volatility"),
        sqrt(
            F.sum(when(col("log_return") < 0, _squared_return()).otherwise(0.0))
        ).alias("downside_volatility"),
        F.max(F.abs("log_return")).alias("largest_move"),
    )


def intraday_profile(
    returns: DataFrame, listings: DataFrame, slot_minutes: int = 15
) -> DataFrame:
    """Compute the RMS return per exchange and local time-of-day slot, and its ratio to the exchange's overall RMS."""
    enriched = returns.withColumn("symbol", clean_symbol("ticker")).join(
        listings, "symbol"
    )
    slot_start = (
        floor(local_minute_of_day("bar_time", col("zone_name")) / slot_minutes)
        * slot_minutes
    )
    slot_stats = enriched.groupBy(
        "exchange_code", slot_start.cast("int").alias("slot_minute")
    ).agg(
        count("*").alias("return_count"),
        count_distinct("ticker").alias("ticker_count"),
        F.sum(_squared_return()).alias("square_sum"),
    )
    exchange_window = Window.partitionBy("exchange_code")
    slot_rms = sqrt(col("square_sum") / col("return_count"))
    exchange_rms = sqrt(
        F.sum("square_sum").over(exchange_window)
        / F.sum("return_count").over(exchange_window)
    )
    measures = {
        "rms_return": slot_rms,
        "relative_volatility": try_divide(slot_rms, exchange_rms),
    }
    return slot_stats.withColumns(measures).drop("square_sum")


def ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute the exponentially weighted volatility after each return, over each ticker's full history.

    The variance starts as the first squared return and then follows ``decay * variance + (1 - decay) * return ** 2``.
    The recurrence is linear, so chunks of the history are scanned in parallel from a variance of 0. Each chunk's
    initial variance is then computed from one summary row per chunk, and its decayed contribution is added.
    """
    if not 0 < decay < 1:
        raise ValueError(f"The decay lies strictly between 0 and 1, not at {decay}.")
    # Within a chunk the scan is a running sum weighted by decay ** -step. This size keeps the weights below 1e100.
    chunk_size = max(1, int(-100 / math.log10(decay)))
    row_index = (
        row_number().over(Window.partitionBy("ticker", "period").orderBy("bar_time"))
        - 1
    )
    chunk_keys = ["ticker", "period", "piece"]
    running_window = (
        Window.partitionBy(*chunk_keys)
        .orderBy("bar_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_variances = materialize(
        returns.select(
            "ticker",
            "bar_time",
            _squared_return().alias("square"),
            time_bucket_index("bar_time", PERIOD).alias("period"),
        )
        .withColumn("index", row_index)
        .withColumn("piece", floor(col("index") / chunk_size))
        .withColumn("fade", F.pow(lit(decay), col("index") % chunk_size + 1))
        .withColumn(
            "own",
            (1 - decay)
            * col("fade")
            * F.sum(col("square") / col("fade")).over(running_window),
        )
        .drop("index")
    )
    chunk_summaries = partial_variances.groupBy(*chunk_keys).agg(
        min_by("square", "bar_time").alias("first_square"),
        max_by("fade", "bar_time").alias("fade"),
        max_by("own", "bar_time").alias("own"),
    )
    sorted_chunks = sort_array(
        collect_list(struct("period", "piece", "first_square", "fade", "own"))
    )
    seed_variance = col("ends")[0]["first_square"]
    initial_variances = scan_array(
        "ends", seed_variance, lambda acc, chunk: acc * chunk["fade"] + chunk["own"]
    )
    per_ticker = (
        chunk_summaries.groupBy("ticker")
        .agg(sorted_chunks.alias("ends"))
        .withColumn("inherited", initial_variances)
    )
    initial_states = per_ticker.select(
        "ticker", inline(arrays_zip("ends.period", "ends.piece", "inherited"))
    )
    variance = col("inherited") * col("fade") + col("own")
    joined = partial_variances.join(initial_states, chunk_keys)
    return joined.select("ticker", "bar_time", sqrt(variance).alias("ewma_volatility"))


def _squared_return() -> Column:
    return col("log_return") * col("log_return")
