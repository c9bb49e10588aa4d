"""Pane-based sliding window aggregation. A pane is a partial aggregate of one symbol's prices in one time slot.

Spark's built-in sliding window replicates each quote to all of its windows before the shuffle. Map-side aggregation
only combines those rows if a task holds adjacent minutes of a symbol, which is not the case for a large market whose
files are in arrival order. This module shuffles only panes, regardless of file layout, and limits each group to at
most one day of one symbol.

Both window builders return one row per ``symbol`` and ``window_end`` for non-empty windows whose previous window is
also non-empty, with ``quote_count``, ``avg_price``, ``price_volatility`` and the previous window's ``previous_price``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    covar_pop,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tickloom.functions.clock import (
    DAY,
    floor_div,
    time_bucket_index,
    time_bucket_start,
)
from tickloom.functions.prices import finite_or_null, varies, suppress_rounding_error


def aggregate_price_panes(
    quotes: DataFrame,
    pane_duration: timedelta,
    by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate quotes into one pane per symbol and ``slot`` index.

    Each pane has the quote count and the count (``size``), sum (``total``) and sum of squared deviations from the mean
    (``scatter``) of the finite close prices. A constant price is multiplied by its count rather than summed, to avoid
    accumulating rounding error. ``by`` adds grouping columns. If ``tasks`` is set, the quotes are repartitioned into
    that many partitions before aggregation.
    """
    price = finite_or_null("close_price")
    price_count = count(price)
    min_price = F.min(price)
    bucketed = quotes.withColumn("slot", time_bucket_index("polled_at", pane_duration))
    keys = ["symbol", *by, "slot"]
    partitioned = bucketed.repartition(tasks, *keys) if tasks else bucketed
    return partitioned.groupBy(keys).agg(
        count("*").alias("quote_count"),
        price_count.alias("size"),
        when(varies(price), F.sum(price))
        .when(price_count > 0, min_price * price_count)
        .otherwise(0.0)
        .alias("total"),
        when(varies(price), var_pop(price) * price_count)
        .otherwise(0.0)
        .alias("scatter"),
        min_price.alias("least"),
        F.max(price).alias("greatest"),
    )


def build_windows_from_lags(
    panes: DataFrame, pane_duration: timedelta, length: int, tasks: int | None = None
) -> DataFrame:
    """Build short windows of ``length`` panes that slide by one pane, using lagged columns.

    Each pane is combined with its preceding panes and emits the windows in which it is the latest. ``reach`` is the
    number of slots a window looks back from that pane; the previous window looks back one slot further. ``tasks`` sets
    the number of partitions, which is otherwise left to Spark.
    """

    def current_sum_sql(term: str) -> str:
        return " + ".join(
            [
                term.format(0),
                *(
                    f"if(gap_{{0}} <= reach, {term}, 0)".format(n)
                    for n in range(1, length)
                ),
            ]
        )

    def previous_sum_sql(term: str) -> str:
        lagged_terms = [
            f"if(gap_{{0}} <= further, {term}, 0)".format(n)
            for n in range(1, length + 1)
        ]
        return " + ".join(
            [f"if(further < {length}, {term.format(0)}, 0)", *lagged_terms]
        )

    means = [
        expr(f"try_divide({sum_sql('total_{0}')}, {sum_sql('size_{0}')})").alias(name)
        for sum_sql, name in [
            (current_sum_sql, "avg_price"),
            (previous_sum_sql, "previous_price"),
        ]
    ]
    sum_sq_dev_sql = current_sum_sql(
        "scatter_{0} + size_{0} * (mean_{0} - avg_price) * (mean_{0} - avg_price)"
    )
    return (
        _with_lagged_panes(panes, length, max(DAY // pane_duration, length), tasks)
        .selectExpr("*", "explode(sequence(shortest_reach, longest_reach)) AS reach")
        .withColumn("further", col("reach") + 1)
        # Use a generator so Spark cannot inline these sums into later filters, making the code too large to compile.
        .select("*", inline(array(struct(*means))))
        .withColumn(
            "spread",
            expr(
                f"sqrt(try_divide({sum_sq_dev_sql}, {current_sum_sql('size_{0}')} - 1))"
            ),
        )
        .select(
            "symbol",
            time_bucket_start(col("slot") - col("reach") + length, pane_duration).alias(
                "window_end"
            ),
            expr(current_sum_sql("quote_count_{0}")).cast("long").alias("quote_count"),
            "avg_price",
            suppress_rounding_error(col("spread"), col("avg_price")).alias(
                "price_volatility"
            ),
            "previous_price",
        )
    )


def build_pooled_windows(
    panes: DataFrame, pane_duration: timedelta, window_specs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Build windows for multiple ``(length, slide)`` pairs, both measured in panes and included as output columns.

    Adjacent panes are co-located before being exploded into their windows, so map-side aggregation combines the
    replicated rows before the next shuffle.
    """
    spec_structs = [
        struct(lit(length).alias("length"), lit(slide).alias("slide"))
        for length, slide in set(window_specs)
    ]
    slot, length, slide, offset = map(col, ("slot", "length", "slide", "ahead"))
    is_current = offset < length
    is_previous = offset > 0
    window_end = time_bucket_start(
        slot - pmod(slot, slide) + slide + offset, pane_duration
    )
    return (
        panes.repartition(
            "symbol", time_bucket_index(time_bucket_start(slot, pane_duration), DAY)
        )
        .select("*", inline(array(*spec_structs)))
        .withColumn("ahead", explode(sequence(lit(0), length, slide)))
        .groupBy("length", "slide", "symbol", window_end.alias("window_end"))
        .agg(
            F.sum(when(is_current, col("quote_count"))).alias("quote_count"),
            _pooled_mean(is_current).alias("avg_price"),
            _pooled_stddev(is_current).alias("price_volatility"),
            _pooled_mean(is_previous).alias("previous_price"),
            bool_or(is_previous).alias("has_previous"),
        )
        .filter((col("quote_count") > 0) & col("has_previous"))
        .drop("has_previous")
    )


def _with_lagged_panes(
    panes: DataFrame, length: int, block_size: int, tasks: int | None
) -> DataFrame:
    """Return each pane (suffix 0) with its lags 1 to ``length`` and the lookback range of the windows it emits.

    Panes are sorted within blocks of slots, and the trailing panes of each block are replicated to the next. The
    summed columns are non-nullable, which keeps the generated code small enough for the JVM to optimize.
    """
    slot = col("slot")
    over_clause = "OVER (PARTITION BY symbol, block ORDER BY slot)"
    fields = ("quote_count", "size", "total", "scatter")
    block_ids = sequence(
        floor_div(slot, block_size), floor_div(slot + length, block_size)
    )
    block_panes = panes.withColumn("block", explode(block_ids))
    lagged = (
        block_panes.repartition(tasks, "symbol", "block") if tasks else block_panes
    ).selectExpr(
        "symbol",
        "slot",
        f"slot - block * {block_size} AS place",
        f"lead(slot) {over_clause} - slot AS next_gap",
        *[
            f"coalesce(slot - lag(slot, {n}) {over_clause}, {length + 1}) AS gap_{n}"
            for n in range(1, length + 1)
        ],
        *[f"coalesce({name}, 0D) AS {name}_0" for name in fields],
        *[
            f"coalesce(lag({name}, {n}) {over_clause}, 0D) AS {name}_{n}"
            for n in range(1, length + 1)
            for name in fields
        ],
    )
    # A window must end within its block and before the next pane. The first one after a long gap has no predecessor.
    return lagged.selectExpr(
        "*",
        *[
            f"coalesce(total_{n} / greatest(size_{n}, 1), 0) AS mean_{n}"
            for n in range(length)
        ],
        f"{length} - least({length}, next_gap, {block_size} - place) AS shortest_reach",
        f"{length - 1} - greatest(if(gap_1 > {length}, 1, 0), -place) AS longest_reach",
    ).filter("shortest_reach <= longest_reach")


def _pooled_mean(condition: Column) -> Column:
    return try_divide(
        F.sum(when(condition, col("total"))), F.sum(when(condition, col("size")))
    )


def _pooled_stddev(condition: Column) -> Column:
    """Return the sample standard deviation of all prices in the panes matching ``condition``.

    The between-pane sum of squares is computed from centred covariances. A raw sum of squares would suffer
    catastrophic cancellation for a price of 20,000 that moves by cents.
    """
    price_count, price_sum, within_sum_sq, min_price, max_price = (
        when(condition, col(name))
        for name in ("size", "total", "scatter", "least", "greatest")
    )
    mean = try_divide(price_sum, price_count)
    between_sum_sq = count(mean) * (
        covar_pop(price_sum, mean)
        - _pooled_mean(condition) * covar_pop(price_count, mean)
    )
    variance = try_divide(
        F.sum(within_sum_sq) + greatest(between_sum_sq, lit(0.0)),
        F.sum(price_count) - 1,
    )
    return when(F.min(min_price) < F.max(max_price), sqrt(variance)).otherwise(0.0)
