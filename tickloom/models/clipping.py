"""Estimate volatility robustly to bad ticks using iterative sigma clipping."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    least,
    pandas_udf,
    when,
)

from tickloom.functions.prices import safe_stddev
from tickloom.workspace import materialize_lookup_table, materialize

# Maximum number of returns per ticker to process in a single task.
RETURNS_PER_TASK = 100_000


def clipped_volatility(
    returns: DataFrame, sigmas: float = 4.0, returns_per_task: int = RETURNS_PER_TASK
) -> DataFrame:
    """Compute the standard deviation before and after sigma clipping for each ticker with at least two returns.

    Each iteration permanently drops returns more than ``sigmas`` standard deviations from the mean of those remaining.
    Tickers with at most ``returns_per_task`` returns are clipped within one task; larger ones use a distributed
    aggregation per iteration.
    """
    if sigmas < 1:
        raise ValueError(
            "Clipping at less than one deviation could discard every return."
        )
    log_returns = materialize(returns.select("ticker", "log_return"))
    raw_stats = materialize(
        log_returns.groupBy("ticker")
        .agg(
            count("*").alias("return_count"),
            safe_stddev("log_return").alias("raw_volatility"),
        )
        .where(col("return_count") >= 2)
    )
    large_tickers = materialize_lookup_table(
        raw_stats.where(col("return_count") > returns_per_task).select("ticker")
    )
    clipped_stats = _clip_in_tasks(
        log_returns.join(large_tickers, "ticker", "left_anti"), sigmas
    )
    if not large_tickers.isEmpty():
        clipped_stats = clipped_stats.unionByName(
            _clip_across_cluster(
                log_returns.join(large_tickers, "ticker", "left_semi"), sigmas
            )
        )
    return raw_stats.join(clipped_stats, "ticker").select(
        "ticker", "return_count", "kept_count", "raw_volatility", "clipped_volatility"
    )


def _clip_in_tasks(log_returns: DataFrame, sigmas: float) -> DataFrame:
    def sigma_clip(values: np.ndarray) -> tuple[int, float]:
        while values.min() < values.max():
            stddev = values.std(ddof=1)
            is_inlier = np.abs(values - values.mean()) <= sigmas * stddev
            if is_inlier.all():
                return len(values), stddev
            values = values[is_inlier]
        return len(values), 0.0

    @pandas_udf("kept_count long, clipped_volatility double")
    def sigma_clip_udf(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(sigma_clip, series), columns=["kept_count", "clipped_volatility"]
        )

    by_ticker = log_returns.groupBy("ticker").agg(
        collect_list("log_return").alias("returns")
    )
    return by_ticker.select("ticker", sigma_clip_udf("returns").alias("result")).select(
        "ticker", "result.*"
    )


def _clip_across_cluster(log_returns: DataFrame, sigmas: float) -> DataFrame:
    """Run distributed sigma clipping. Inliers always form a range, so each iteration only tightens two bounds per ticker."""
    log_returns = materialize(log_returns)
    inliers = log_returns
    while True:
        mean = avg("log_return")
        stddev = safe_stddev("log_return")
        min_return = F.min("log_return")
        max_return = F.max("log_return")
        max_deviation = when(stddev > 0, sigmas * stddev)
        lower_bound = greatest(min_return, mean - max_deviation)
        upper_bound = least(max_return, mean + max_deviation)
        bounds = materialize_lookup_table(
            inliers.groupBy("ticker").agg(
                count("*").alias("kept_count"),
                stddev.alias("clipped_volatility"),
                lower_bound.alias("low"),
                upper_bound.alias("high"),
                ((lower_bound > min_return) | (upper_bound < max_return)).alias(
                    "discards"
                ),
            )
        )
        if bounds.where("discards").isEmpty():
            return bounds.select("ticker", "kept_count", "clipped_volatility")
        is_inlier = col("log_return").between(col("low"), col("high"))
        inliers = (
            log_returns.join(bounds, "ticker")
            .where(is_inlier)
            .select(log_returns.columns)
        )
