"""Volatility alerts, relative to the other symbols in a window or to a symbol's own history."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    inline,
    lit,
    percentile_approx,
    size,
    sort_array,
    struct,
)

from tickloom.functions.arrays import sorted_quantile
from tickloom.functions.clock import HOUR, MINUTE
from tickloom.functions.prices import (
    NOISE_THRESHOLD,
    fill_volatility,
    pct_change,
    relative_volatility,
)
from tickloom.operators.joins import join_group_values
from tickloom.operators.metrics import STANDARD_WINDOWS, Windows
from tickloom.operators.ordering import (
    MovingAggregate,
    with_moving_aggregates,
    merge_consecutive_runs,
)
from tickloom.operators.quantiles import exact_quantile, exact_quantile_by_step
from tickloom.workspace import materialize

# Alert on the most volatile 10% of symbols.
ALERT_QUANTILE = 0.9
# The only metric columns needed to compute alerts.
ALERT_INPUT_COLUMNS = ("window_start", "symbol", "price_volatility")


def volatility_threshold(
    metrics: DataFrame,
    q: float = ALERT_QUANTILE,
    group_cols: Sequence[str] = ("window_start",),
) -> DataFrame:
    """Compute each group's ``symbol_count`` and its exact volatility quantile as ``threshold``.

    Missing volatility is treated as 0. The quantile must be exact: for small groups an approximate quantile returns
    the maximum value, so no alert would ever fire.
    """
    filled = metrics.select(
        *group_cols, fill_volatility("price_volatility").alias("price_volatility")
    )
    quantiles = exact_quantile(filled, group_cols, "price_volatility", q)
    return quantiles.withColumnsRenamed(
        {"value_count": "symbol_count", "quantile": "threshold"}
    )


def volatility_alert(
    metrics: DataFrame,
    q: float = ALERT_QUANTILE,
    group_cols: Sequence[str] = ("window_start",),
) -> DataFrame:
    """Add the group's ``symbol_count`` and ``threshold``, and a ``volatility_alert`` flag (1 if exceeded, else 0)."""
    return flag_alerts(materialize(metrics), q, group_cols)


def flag_alerts(
    stored_metrics: DataFrame, q: float, group_cols: Sequence[str]
) -> DataFrame:
    """Compute `volatility_alert` without materializing the input, which must be cheap to scan repeatedly."""
    filled = stored_metrics.withColumn(
        "price_volatility", fill_volatility("price_volatility")
    )
    with_thresholds = join_group_values(
        filled, volatility_threshold(filled, q, group_cols), group_cols
    )
    return with_thresholds.withColumn(
        "volatility_alert", _exceeds_threshold().cast("int")
    )


def flag_alerts_by_step(
    stored_metrics: DataFrame, steps: DataFrame, q: float = ALERT_QUANTILE
) -> DataFrame:
    """Like `flag_alerts`, for metrics that are valid over a range of steps, as in `exact_quantile_by_step`.

    Each input row yields one row per ``step`` in its range.
    """
    filled = stored_metrics.withColumn(
        "price_volatility", fill_volatility("price_volatility")
    )
    quantiles = exact_quantile_by_step(
        filled, steps, "price_volatility", q
    ).withColumnRenamed("quantile", "threshold")
    thresholds = quantiles.groupBy("stretch").agg(
        collect_list(struct("step", "threshold")).alias("_thresholds")
    )
    exploded = join_group_values(filled, thresholds, ["stretch"]).select(
        *filled.columns, inline("_thresholds")
    )
    return exploded.filter("step BETWEEN first AND last").withColumn(
        "volatility_alert", _exceeds_threshold().cast("int")
    )


def alert_history(metrics: DataFrame, q: float = ALERT_QUANTILE) -> DataFrame:
    """Return the symbols that triggered an alert in each window."""
    return alert_history_from_stored(
        materialize(metrics.select(*ALERT_INPUT_COLUMNS)), q
    )


def alert_history_from_stored(
    stored_metrics: DataFrame, q: float = ALERT_QUANTILE
) -> DataFrame:
    """Compute `alert_history` without materializing the input, which must be cheap to scan repeatedly."""
    flagged = flag_alerts(stored_metrics, q, ["window_start"])
    alerts = flagged.filter(col("volatility_alert") == 1)
    return alerts.select(
        "window_start", "symbol", "price_volatility", "threshold", "symbol_count"
    )


def peer_alerts(
    metrics: DataFrame, peers: DataFrame, q: float = ALERT_QUANTILE
) -> DataFrame:
    """Return symbols whose volatility, as a percentage of price, exceeds their window and ``peer_group`` threshold.

    The standard alert compares volatility in currency units, so it mostly flags high-priced symbols. ``peers`` maps
    each symbol to a zero-based group ID; unmatched symbols are compared with each other in group -1.
    """
    volatility_pct = relative_volatility("price_volatility", "avg_price").alias(
        "price_volatility"
    )
    normalized = metrics.filter(col("avg_price") > 0).select(
        "window_start", "symbol", volatility_pct
    )
    with_peer_groups = normalized.join(peers, "symbol", "left").fillna(-1, "peer_group")
    alerts = volatility_alert(
        with_peer_groups, q, ["window_start", "peer_group"]
    ).filter(col("volatility_alert") == 1)
    renames = {
        "price_volatility": "volatility_pct",
        "threshold": "threshold_pct",
        "symbol_count": "peer_count",
    }
    return alerts.select(
        "window_start", "symbol", "peer_group", *renames
    ).withColumnsRenamed(renames)


def compare_alerts(raw_alerts: DataFrame, clean_alerts: DataFrame) -> DataFrame:
    """Count each symbol's alerts found in both `alert_history` tables, only the raw one, and only the clean one."""
    join_keys = ["symbol", "window_start"]
    in_raw = col("raw").isNotNull()
    in_clean = col("clean").isNotNull()
    return (
        raw_alerts.select(*join_keys, lit(True).alias("raw"))
        .join(
            clean_alerts.select(*join_keys, lit(True).alias("clean")), join_keys, "full"
        )
        .groupBy("symbol")
        .agg(
            count_if(in_raw & in_clean).alias("confirmed_count"),
            count_if(~in_clean).alias("spurious_count"),
            count_if(~in_raw).alias("masked_count"),
        )
    )


def approx_thresholds(
    metrics: DataFrame, q: float = ALERT_QUANTILE, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each window's alert threshold in one pass with a mergeable sketch, to within ``rank_error`` in rank."""
    estimate = percentile_approx(
        fill_volatility("price_volatility"), q, int(1 / rank_error)
    )
    return metrics.groupBy("window_start").agg(
        count("*").alias("symbol_count"), estimate.alias("threshold")
    )


def alert_episodes(alerts: DataFrame, slide: timedelta = MINUTE) -> DataFrame:
    """Merge each symbol's alerts in consecutive windows into episodes, so that each event is reported once."""
    runs = merge_consecutive_runs(
        alerts, ["symbol"], "window_start", slide, col("price_volatility")
    )
    return runs.toDF(
        "symbol",
        "first_window_start",
        "last_window_start",
        "window_count",
        "peak_volatility",
    )


def volatility_spikes(
    metrics: DataFrame,
    q: float = ALERT_QUANTILE,
    look_back: timedelta = HOUR,
    min_history: int = 10,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Return windows whose volatility exceeds a quantile of the same symbol's recent windows, excluding overlaps."""
    history = MovingAggregate(
        collect_list("price_volatility"), -look_back, -windows.length
    )
    series = metrics.select("symbol", "window_start", "price_volatility")
    return (
        with_moving_aggregates(series, ["symbol"], "window_start", {"history": history})
        .filter(
            (size("history") >= min_history)
            & (col("price_volatility") > NOISE_THRESHOLD)
        )
        # Wrap the sort in a generator so that Spark evaluates it once; a projection would be inlined into each use.
        .select(*series.columns, explode(array(sort_array("history"))).alias("history"))
        .withColumns(
            {
                "threshold": sorted_quantile(col("history"), q),
                "history_count": size("history"),
            }
        )
        .filter(_exceeds_threshold())
        .select(*series.columns, "threshold", col("history_count").cast("long"))
    )


def alert_follow_through(
    metrics: DataFrame,
    horizons: Sequence[timedelta] = (5 * MINUTE, 15 * MINUTE, 30 * MINUTE),
) -> DataFrame:
    """Backtest alerts: compute the alert rate and price move at each horizon after windows with and without one."""
    flagged = volatility_alert(
        metrics.select("window_start", "symbol", "avg_price", "price_volatility")
    )
    outcome = first(struct("avg_price", "volatility_alert"))
    horizon_aggs = {
        f"after_{horizon // MINUTE}": MovingAggregate(outcome, horizon, horizon)
        for horizon in horizons
    }
    outcomes = [
        struct(
            lit(agg.end // MINUTE).alias("horizon_minutes"), col(name).alias("later")
        )
        for name, agg in horizon_aggs.items()
    ]
    return (
        with_moving_aggregates(
            flagged.filter(col("avg_price") > 0),
            ["symbol"],
            "window_start",
            horizon_aggs,
        )
        .select("avg_price", "volatility_alert", inline(array(*outcomes)))
        .filter(col("later").isNotNull())
        .groupBy("horizon_minutes", "volatility_alert")
        .agg(
            count("*").alias("pair_count"),
            avg("later.volatility_alert").alias("later_alert_share"),
            avg(F.abs(pct_change("later.avg_price", "avg_price"))).alias(
                "mean_abs_move_pct"
            ),
        )
    )


def _exceeds_threshold() -> Column:
    return col("price_volatility") - col("threshold") > NOISE_THRESHOLD
