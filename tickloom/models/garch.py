"""GARCH(1,1) with variance targeting, fitted per ticker by a maximum likelihood grid search.

With ``m`` the ticker's mean squared return, the variance is ``m * (1 + alpha * state)``, where the state (the
``memory`` column) starts at 0 and is updated as ``beta * state + return**2 / m - 1``. This recurrence is linear and
independent of ``alpha``, so a ticker's history does not have to be scanned sequentially:

1. Reduce each period of each ticker to its contribution to the state, for each ``beta``.
2. Run a prefix scan over these contributions per ticker to get the initial state of each period.
3. Compute each period's log-likelihood over the whole parameter grid, in parallel.
4. Sum the log-likelihoods per ticker and select the best grid point.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    col,
    collect_list,
    lit,
    max_by,
    pandas_udf,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
)

from tickloom.functions.arrays import array_literal, scan_array, sum_arrays
from tickloom.operators.returns import pack_return_periods
from tickloom.session import get_shuffle_partitions
from tickloom.workspace import materialize

_GRID_STEPS = 50
_BETAS = np.arange(_GRID_STEPS) / _GRID_STEPS
# For each beta, all valid multiples of 0.02, plus finer steps near alpha + beta = 1, where minute data often fits best.
_ALPHAS = [
    np.append(_BETAS[: _GRID_STEPS - index], [0.01, 0.99 - beta, 0.998 - beta])
    for index, beta in enumerate(_BETAS)
]
_PARAM_GRID = [
    (alpha, beta) for alphas, beta in zip(_ALPHAS, _BETAS) for alpha in alphas
]


def fit_garch(returns: DataFrame, min_returns: int = 200) -> DataFrame:
    """Fit ``alpha`` and ``beta`` per ticker and forecast the next minute's volatility.

    Tickers with fewer than ``min_returns`` returns, or with only zero returns, are skipped.
    """
    # Scoring is CPU-heavy relative to the data size, so explicitly repartition across all shuffle partitions.
    repartition_args = (
        get_shuffle_partitions(returns.sparkSession),
        "ticker",
        "period",
    )
    periods = materialize(pack_return_periods(returns).drop("times"))
    boundary_states = _compute_boundary_states(periods, min_returns)
    scores = pandas_udf(_score_periods, "array<double>")(
        "returns", "mean_square", "opening"
    )
    scored = (
        periods.repartition(*repartition_args)
        .join(boundary_states, ["ticker", "period"])
        .withColumn("scores", scores)
    )

    ticker_scores = scored.groupBy("ticker").agg(
        F.sum("return_count").alias("return_count"),
        F.max("mean_square").alias("mean_square"),
        max_by("closing", "period").alias("memory"),
        sum_arrays(collect_list("scores"), len(_PARAM_GRID)).alias("scores"),
    )
    best_fits = ticker_scores.withColumn(
        "best", array_position("scores", array_max("scores")).cast("int") - 1
    )
    alpha, beta = (array_literal(values)[col("best")] for values in zip(*_PARAM_GRID))
    final_state = col("memory")[F.round(beta * _GRID_STEPS).cast("int")]
    return best_fits.select(
        "ticker",
        "return_count",
        alpha.alias("alpha"),
        beta.alias("beta"),
        array_max("scores").alias("log_likelihood"),
        sqrt(col("mean_square") * (1 + alpha * final_state)).alias("next_volatility"),
    )


def _compute_boundary_states(periods: DataFrame, min_returns: int) -> DataFrame:
    """Compute the initial (``opening``) and final (``closing``) state per beta for each period of eligible tickers."""
    decayed_squares = pandas_udf(_sum_decayed_squares, "array<double>")("returns")
    ticker_summaries = (
        periods.withColumn("squares", decayed_squares)
        .groupBy("ticker")
        .agg(
            F.sum("return_count").alias("total_count"),
            (F.sum("square_sum") / F.sum("return_count")).alias("mean_square"),
            sort_array(collect_list(struct("period", "return_count", "squares"))).alias(
                "effects"
            ),
        )
    )

    def update_states(memory: Column, period_summary: Column) -> Column:
        def update_beta_state(state: Column, index: Column) -> Column:
            beta = index / _GRID_STEPS
            decay = F.pow(beta, period_summary["return_count"])
            return (
                decay * state
                + period_summary["squares"][index] / col("mean_square")
                - (1 - decay) / (1 - beta)
            )

        return transform(memory, update_beta_state)

    memory, position = col("memory"), col("place")
    return (
        ticker_summaries.where(
            (col("total_count") >= min_returns) & (col("mean_square") > 0)
        )
        .withColumn(
            "memory",
            scan_array("effects", array_repeat(lit(0.0), _GRID_STEPS), update_states),
        )
        .select("*", posexplode("effects.period").alias("place", "period"))
        .select(
            "ticker",
            "period",
            "mean_square",
            memory[position].alias("opening"),
            memory[position + 1].alias("closing"),
        )
    )


def _sum_decayed_squares(periods: pd.Series) -> pd.Series:
    return periods.map(lambda returns: np.vander(_BETAS, len(returns)) @ returns**2)


def _score_periods(
    periods: pd.Series, mean_squares: pd.Series, openings: pd.Series
) -> pd.Series:
    return pd.Series(
        map(_compute_log_likelihoods, periods, mean_squares, openings), dtype=object
    )


def _compute_log_likelihoods(
    returns: np.ndarray, mean_square: float, memory: np.ndarray
) -> np.ndarray:
    normalized_squares = returns**2 / mean_square
    states = np.empty((len(returns), _GRID_STEPS))
    for step, excess in enumerate(normalized_squares - 1):
        states[step] = memory
        memory = _BETAS * memory + excess
    losses = []
    for alphas, beta_states in zip(_ALPHAS, states.T):
        variances = 1 + np.outer(alphas, beta_states)
        losses.append(
            np.log(variances).sum(axis=1) + (normalized_squares / variances).sum(axis=1)
        )
    return -0.5 * (np.concatenate(losses) + len(returns) * np.log(mean_square))
