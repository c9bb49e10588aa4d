"""Risk metrics for watchlists treated as equal-weighted baskets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    inline,
    lag,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.arrays import sorted_quantile
from tickloom.functions.clock import utc_date
from tickloom.functions.prices import NOISE_THRESHOLD
from tickloom.operators.joins import salted_join
from tickloom.operators.returns import MIN_RETURNS
from tickloom.workspace import materialize_lookup_table, materialize

_MEMBERS_PER_TASK = 256


def basket_losses(returns: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute each watchlist's ``loss`` per bar time: the negated mean member return, counting missing returns as 0.

    Members are the watchlist's distinct tickers with at least one return. Returns are shuffled as daily arrays and
    co-located in salted groups of bounded size, so they are partially aggregated before the per-minute shuffle.
    """
    points = collect_list(struct("bar_time", "log_return")).alias("points")
    daily_returns = materialize(
        returns.groupBy("ticker", utc_date("bar_time").alias("bar_date")).agg(points)
    )
    traded_tickers = materialize_lookup_table(daily_returns.select("ticker").distinct())
    members = materialize(
        watchlists.join(traded_tickers, "ticker", "left_semi")
        .select("list_id", "ticker")
        .distinct()
    )
    members_with_size = members.join(
        materialize_lookup_table(
            members.groupBy("list_id").agg(count("*").alias("size"))
        ),
        "list_id",
    )
    salt = pmod(xxhash64("ticker"), ceil(col("size") / _MEMBERS_PER_TASK))
    member_returns = salted_join(
        members_with_size, daily_returns, ["ticker"]
    ).repartition("list_id", "bar_date", salt)
    by_minute = member_returns.select("list_id", "size", inline("points")).groupBy(
        "list_id", "size", "bar_time"
    )
    return by_minute.agg((-F.sum("log_return") / col("size")).alias("loss")).drop(
        "size"
    )


def value_at_risk(
    losses: DataFrame, one_in_n: int = 20, min_minutes: int = MIN_RETURNS
) -> DataFrame:
    """Compute historical value at risk (VaR) per watchlist and UTC date from the output of `basket_losses`.

    VaR is the ``1 - 1 / one_in_n`` quantile of the day's losses, and ``expected_shortfall`` is the mean of the worst
    ``1 / one_in_n`` of them. ``breach_count`` backtests VaR by counting the day's losses that exceed the
    ``value_at_risk`` of the watchlist's previous row. Days with fewer than ``min_minutes`` losses are dropped.
    """
    sorted_losses = sort_array(collect_list("loss")).alias("losses")
    daily_losses = losses.groupBy(
        "list_id", utc_date("bar_time").alias("bar_date")
    ).agg(sorted_losses)
    minute_count = size("losses")
    tail_count = ceil(minute_count / one_in_n).cast("int")
    tail_sum = aggregate(
        F.slice("losses", -tail_count, tail_count),
        lit(0.0),
        lambda acc, loss: acc + loss,
    )
    daily_var = daily_losses.filter(minute_count >= min_minutes).withColumn(
        "risk", sorted_quantile(col("losses"), 1 - 1 / one_in_n)
    )
    with_previous_var = daily_var.withColumn(
        "limit", lag("risk").over(Window.partitionBy("list_id").orderBy("bar_date"))
    )
    breach_count = size(
        F.filter("losses", lambda loss: loss - col("limit") > NOISE_THRESHOLD)
    )
    return with_previous_var.select(
        "list_id",
        "bar_date",
        minute_count.cast("long").alias("minute_count"),
        col("risk").alias("value_at_risk"),
        (tail_sum / tail_count).alias("expected_shortfall"),
        when(col("limit").isNotNull(), breach_count).cast("long").alias("breach_count"),
    )
