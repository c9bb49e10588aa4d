"""Calm and turbulent volatility regimes, from a two-state hidden Markov model fitted to each ticker's full history.

Returns are modeled as normal with mean 0 and the variance of the current regime. A ticker's returns are only ever
processed one period at a time. Each Baum-Welch iteration reduces a period to a *summary*: its 2-by-2 transfer matrix
and its expected counts for each combination of start and end regime. A ticker's summaries combine exactly, so the
result does not depend on the period boundaries. A ticker with a single period has no summaries to combine and runs all
its iterations in one task.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    col,
    collect_list,
    explode,
    first,
    flatten,
    lit,
    nullif,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    when,
)

from tickloom.operators.returns import pack_return_periods
from tickloom.workspace import broadcast_if_small, materialize

_FIT_SCHEMA = (
    "chances array<double>, calm_volatility double, turbulent_volatility double"
)
_ITERATION_SCHEMA = "model array<double>, edges array<double>"
_MAX_ITERATIONS = 50
# Transition pseudocounts, which give an expected regime duration of about 30 minutes when the data is uninformative.
_PRIOR_TRANSITION_COUNTS = np.array([[30.0, 1.0], [1.0, 30.0]])


def label_volatility_regimes(returns: DataFrame) -> DataFrame:
    """Label each return ``calm`` or ``turbulent``, with the probability of turbulence and both regime volatilities.

    Labels use the full history, including later minutes. If two regimes fit a ticker's returns no better than one,
    every minute is labeled calm and ``turbulent_volatility`` is null.
    """
    periods = _fit_multi_period_models(materialize(pack_return_periods(returns)))
    fitted = periods.withColumn(
        "fit", pandas_udf(_label_periods, _FIT_SCHEMA)("returns", "model", "edges")
    )
    exploded = fitted.select("*", "fit.*").withColumn(
        "at", explode(arrays_zip("times", "returns", "chances"))
    )
    return exploded.select(
        "ticker",
        timestamp_micros("at.times").alias("bar_time"),
        col("at.returns").alias("log_return"),
        when(col("at.chances") > 0.5, "turbulent").otherwise("calm").alias("regime"),
        col("at.chances").alias("turbulent_probability"),
        "calm_volatility",
        "turbulent_volatility",
    )


def _fit_multi_period_models(periods: DataFrame) -> DataFrame:
    """Fit the tickers that have multiple periods, and add ``model`` and ``edges`` columns to their periods.

    ``edges`` holds the forward and backward weights at a period's boundaries, derived from the ticker's other periods.
    """
    min_nonzero_square = array_min(
        transform("returns", lambda r: nullif(r * r, lit(0.0)))
    )
    ticker_stats = array(
        F.sum("return_count"), F.sum("square_sum"), F.min(min_nonzero_square)
    )
    needs_distributed_fit = (F.count("*") > 1) & (F.sum("square_sum") > 0)
    initial_models = periods.groupBy("ticker").agg(
        when(needs_distributed_fit, ticker_stats).alias("model")
    )
    pending = materialize(initial_models.dropna())
    finished_batches = []
    while not pending.isEmpty():
        summary = pandas_udf(_summarize_periods, "array<double>")("returns", "model")
        summarized = periods.join(broadcast_if_small(pending), "ticker").withColumn(
            "summary", summary
        )
        chains = summarized.groupBy("ticker").agg(
            first("model").alias("model"),
            sort_array(collect_list(struct("period", "summary"))).alias("chain"),
        )
        result = pandas_udf(_update_ticker_models, _ITERATION_SCHEMA)(
            "model", flatten("chain.summary")
        ).alias("result")
        updated = materialize(
            chains.select("ticker", "chain.period", result).select(
                "ticker", "period", "result.*"
            )
        )
        finished_batches.append(updated.dropna())
        pending = updated.where(col("edges").isNull()).select("ticker", "model")
    if not finished_batches:
        return periods.withColumns(
            dict.fromkeys(["model", "edges"], lit(None).cast("array<double>"))
        )
    exploded_period = posexplode("period").alias("n", "period")
    period_models = reduce(DataFrame.union, finished_batches).select(
        "ticker", "model", "edges", exploded_period
    )
    with_period_edges = period_models.withColumn(
        "edges", F.slice("edges", 4 * col("n") + 1, 4)
    )
    return periods.join(with_period_edges, ["ticker", "period"], "left")


class _Model(NamedTuple):
    """A ticker's return statistics and HMM parameters, with the previous iteration's log-likelihood as ``score``."""

    count: float
    square_sum: float
    least_square: float
    variances: np.ndarray
    moves: np.ndarray
    score: float
    rounds: float

    @classmethod
    def unpacked(cls, numbers: np.ndarray) -> "_Model":
        """Deserialize a model from a flat array, or initialize one if the array has only the three statistics."""
        if len(numbers) > 3:
            return cls(
                *numbers[:3], numbers[3:5], numbers[5:9].reshape(2, 2), *numbers[9:]
            )
        initial = cls(
            *numbers, np.array([0.5, 2.0]), _PRIOR_TRANSITION_COUNTS, -np.inf, 0
        )
        return initial._replace(variances=initial.variances * initial.pooled)

    def packed(self) -> np.ndarray:
        return np.concatenate([np.ravel(field) for field in self])

    @property
    def floor(self) -> float:
        """The variance floor. Prices move in ticks, so without it zero returns would form a zero-variance regime."""
        return self.least_square / 4

    @property
    def pooled(self) -> float:
        return max(self.square_sum / self.count, self.floor)

    def steps(self, squared_returns: np.ndarray) -> tuple[np.ndarray, float]:
        """Return per-minute transfer matrices, indexed by (previous, current) regime, and their total log scale."""
        variances = np.maximum(self.variances, self.floor)[:, None]
        log_densities = -0.5 * (np.log(variances) + squared_returns / variances)
        log_scales = log_densities.max(axis=0)
        transition_probs = self.moves / self.moves.sum(axis=1, keepdims=True)
        return (
            transition_probs[:, :, None] * np.exp(log_densities - log_scales),
            log_scales.sum(),
        )

    def summary(self, squared_returns: np.ndarray) -> np.ndarray:
        """Summarize a period as its path weights, alone and multiplied by each sufficient statistic.

        The statistics are the four transition counts and the two per-regime sums of squared returns.
        """
        stats = np.zeros((7, 2, 2, len(squared_returns)))
        stats[0], stats[1:5] = 1, np.eye(4).reshape(4, 2, 2, 1)
        stats[5, :, 0] = stats[6, :, 1] = squared_returns
        transfer_matrices, log_scale = self.steps(squared_returns)
        return _chain_summaries(stats * transfer_matrices, log_scale)

    def improved(self, summary: np.ndarray) -> tuple["_Model", bool]:
        """Run the M-step on the full-history summary, and return the model and whether fitting has finished.

        On convergence or at the iteration limit, only the score is updated.
        """
        score = summary[0] - np.log(2)
        expected_stats = summary[1:].reshape(7, 4).sum(axis=1)
        if (
            abs(score - self.score) < 1e-4 * self.count
            or self.rounds >= _MAX_ITERATIONS
        ):
            return self._replace(score=score), True
        transition_counts = expected_stats[1:5].reshape(2, 2)
        variances = (expected_stats[5:] + self.pooled) / (
            transition_counts.sum(axis=0) + 1
        )
        updated = self._replace(
            variances=variances, moves=transition_counts + _PRIOR_TRANSITION_COUNTS
        )
        return updated._replace(score=score, rounds=self.rounds + 1), False

    def has_two_regimes(self) -> bool:
        """Return whether the Bayesian information criterion favors two regimes over one."""
        one_regime_score = -0.5 * (
            self.count * np.log(self.pooled) + self.square_sum / self.pooled
        )
        return self.score - one_regime_score > 1.5 * np.log(self.count + 1)


def _summarize_periods(returns: pd.Series, models: pd.Series) -> pd.Series:
    return pd.Series(
        [
            _Model.unpacked(model).summary(period**2)
            for period, model in zip(returns, models)
        ]
    )


def _update_ticker_models(models: pd.Series, chains: pd.Series) -> pd.DataFrame:
    rows = []
    for packed_model, flat_summaries in zip(models, chains):
        summaries = flat_summaries.reshape(-1, 29).T
        weights = summaries[1:].reshape(7, 2, 2, -1)
        model, is_final = _Model.unpacked(packed_model).improved(
            _chain_summaries(weights, summaries[0].sum())
        )
        edges = (
            np.vstack(_run_forward_backward(weights[0], np.ones(4))).T.ravel()
            if is_final
            else None
        )
        rows.append((model.packed(), edges))
    return pd.DataFrame(rows, columns=["model", "edges"])


def _label_periods(
    returns: pd.Series, models: pd.Series, edges: pd.Series
) -> pd.DataFrame:
    rows = map(_label_period, returns, models, edges)
    return pd.DataFrame(
        rows, columns=["chances", "calm_volatility", "turbulent_volatility"]
    )


def _label_period(
    returns: np.ndarray, numbers: np.ndarray | None, edges: np.ndarray | None
) -> tuple:
    squared_returns = returns**2
    if numbers is not None:
        model = _Model.unpacked(numbers)
    elif squared_returns.any():
        model = _fit_single_period(squared_returns)
        edges = np.ones(4)
    else:
        return np.zeros(len(squared_returns)), 0.0, None
    if not model.has_two_regimes():
        return (
            np.zeros(len(squared_returns)),
            np.sqrt(model.square_sum / model.count),
            None,
        )
    transfer_matrices, _ = model.steps(squared_returns)
    forward, backward = _run_forward_backward(transfer_matrices, edges)
    weights = (forward[:, None] * transfer_matrices).sum(axis=0) * backward
    return weights[model.variances.argmax()] / weights.sum(axis=0), *np.sqrt(
        np.sort(model.variances)
    )


def _fit_single_period(squared_returns: np.ndarray) -> _Model:
    model = _Model.unpacked(
        np.array(
            [
                len(squared_returns),
                squared_returns.sum(),
                squared_returns[squared_returns > 0].min(),
            ]
        )
    )
    is_final = False
    while not is_final:
        model, is_final = model.improved(model.summary(squared_returns))
    return model


def _chain_summaries(weights: np.ndarray, log_scale: float) -> np.ndarray:
    """Tree-reduce the weights of consecutive segments into one summary, whose first element is its log scale."""
    while True:
        norms = weights[0].sum(axis=(0, 1))
        weights = weights / norms
        log_scale = log_scale + np.log(norms).sum()
        if len(norms) == 1:
            return np.append(log_scale, weights)
        left = weights[..., :-1:2]
        right = weights[..., 1::2]
        merged = _multiply_matrices(left, right[0])
        merged[1:] += _multiply_matrices(left[0], right[1:])
        weights = np.concatenate(
            [merged, weights[..., 2 * merged.shape[-1] :]], axis=-1
        )


def _run_forward_backward(
    matrices: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward regime weights before each transfer matrix and the backward weights after it.

    ``edges`` holds the forward weights before the first matrix, followed by the backward weights after the last.
    """

    def propagate(
        initial_weights: np.ndarray, transfer_matrices: np.ndarray
    ) -> np.ndarray:
        return np.column_stack(
            [
                initial_weights,
                np.tensordot(
                    initial_weights, _compute_prefix_products(transfer_matrices), 1
                )[:, :-1],
            ]
        )

    return (
        propagate(edges[:2], matrices),
        propagate(edges[2:], matrices.transpose(1, 0, 2)[:, :, ::-1])[:, ::-1],
    )


def _compute_prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute the normalized prefix products of a sequence of 2-by-2 matrices by recursive doubling."""
    products = matrices / matrices.sum(axis=(0, 1))
    offset = 1
    while offset < products.shape[2]:
        merged = _multiply_matrices(products[:, :, :-offset], products[:, :, offset:])
        products[:, :, offset:] = merged / merged.sum(axis=(0, 1))
        offset *= 2
    return products


def _multiply_matrices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply batches of 2-by-2 matrices stacked along the last axis."""
    return (
        left[..., :, :1, :] * right[..., :1, :, :]
        + left[..., :, 1:, :] * right[..., 1:, :, :]
    )
