"""Estimate the market factor as the leading eigenvector of the cosine similarity matrix of ticker returns.

The ticker-by-ticker matrix is never materialized. Multiplying by it takes two joins with the returns, aggregating
first by minute and then by ticker. Block Davidson iteration needs only a few such products: it stores a small basis of
trial vectors in a DataFrame with one row per ticker, and solves the projected eigenproblem from the Gram matrix, which
is small enough to collect to the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    lit,
    pandas_udf,
    size,
    xxhash64,
)

from tickloom.operators.returns import (
    MIN_RETURNS,
    pack_return_periods,
    unpack_return_periods,
    compute_return_norms,
)
from tickloom.workspace import fits_broadcast_threshold, materialize

_BLOCK_SIZE = 8
_MAX_ITERATIONS = 200


def fit_market_factor(
    returns: DataFrame, min_returns: int = MIN_RETURNS, tolerance: float = 1e-4
) -> DataFrame:
    """Compute each ticker's ``loading`` on the market factor and the ``variance_share`` that the factor explains.

    Each ticker's vector of per-minute returns is zero-filled for missing minutes and normalized to unit length. The
    loadings have unit norm and a non-negative sum, and are within ``tolerance`` of the exact eigenvector.
    """
    periods = materialize(pack_return_periods(returns))
    tickers = materialize(compute_return_norms(periods, min_returns))
    n_tickers = tickers.count()
    if n_tickers == 0:
        return _build_loadings(tickers, lit(0.0), 0.0)

    with_products = _make_multiply_step(periods, tickers)
    initial_vectors = array(
        lit(1.0),
        *[xxhash64("ticker", lit(seed)) / 2.0**63 for seed in range(1, _BLOCK_SIZE)],
    )
    state = with_products(tickers.withColumn("vectors", initial_vectors))
    for _ in range(_MAX_ITERATIONS):
        gram, sums = _compute_gram_and_sums(state)
        eigenvalues, vector_weights, product_weights = _solve_rayleigh_ritz(gram)
        residuals = product_weights - vector_weights * eigenvalues
        residual_norms = np.sqrt(np.abs(np.diag(residuals.T @ gram @ residuals)))
        # The error is bounded by the residual norm divided by the eigengap. Repeated eigenvalues have no gap, but in
        # that case any vector with a negligible residual is a valid solution.
        if residual_norms[0] <= max(
            tolerance * (eigenvalues[0] - eigenvalues[1] - residual_norms[1]),
            1e-7 * eigenvalues[0],
        ):
            leading_weights = vector_weights[:, :1] * (
                1 if sums @ vector_weights[:, 0] >= 0 else -1
            )
            return _build_loadings(
                state, _combine_vectors(leading_weights)[0], eigenvalues[0] / n_tickers
            )
        next_basis = np.hstack(
            [residuals[:, :_BLOCK_SIZE], vector_weights, product_weights]
        )
        state = with_products(state.withColumn("vectors", _combine_vectors(next_basis)))
    raise ArithmeticError(
        f"The market factor did not converge in {_MAX_ITERATIONS} steps."
    )


def _make_multiply_step(
    periods: DataFrame, tickers: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a step that extends ``vectors`` from [new, old, old products] to [new, old, new products, old products]."""
    can_broadcast_tickers = fits_broadcast_threshold(tickers, 8 * _BLOCK_SIZE)
    can_broadcast_minutes = fits_broadcast_threshold(
        unpack_return_periods(periods).select("bar_time").distinct(), 8 * _BLOCK_SIZE
    )
    block_cols = [f"x{index}" for index in range(_BLOCK_SIZE)]
    dot_products = [
        F.sum(col("log_return") * col(name)).alias(name) for name in block_cols
    ]

    def project_to_minutes(block: DataFrame) -> DataFrame:
        joined = periods.join(
            broadcast(block) if can_broadcast_tickers else block, "ticker"
        )
        return unpack_return_periods(joined).groupBy("bar_time").agg(*dot_products)

    def project_to_tickers(block: DataFrame) -> DataFrame:
        joined = unpack_return_periods(periods).join(
            broadcast(block) if can_broadcast_minutes else block, "bar_time"
        )
        return joined.groupBy("ticker").agg(*dot_products)

    def with_products(state: DataFrame) -> DataFrame:
        vectors, norm = col("vectors"), col("length")
        block = state.select(
            "ticker",
            *[
                (vectors[index] / norm).alias(name)
                for index, name in enumerate(block_cols)
            ],
        )
        products = project_to_tickers(project_to_minutes(block))
        basis_size = ((size(vectors) + _BLOCK_SIZE) / 2).cast("int")
        extended_vectors = concat(
            F.slice(vectors, 1, basis_size),
            array(*[col(name) / norm for name in block_cols]),
            F.slice(vectors, basis_size + 1, basis_size - _BLOCK_SIZE),
        )
        return materialize(
            state.join(products, "ticker").select(
                *tickers.columns, extended_vectors.alias("vectors")
            )
        )

    return with_products


def _compute_gram_and_sums(state: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix of the vectors and the sum of each vector's elements."""

    def compute_partial_grams(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.column_stack([np.stack(batch["vectors"]), np.ones(len(batch))])
            yield pd.DataFrame({"value": (rows.T @ rows).ravel()}).reset_index(
                names="cell"
            )

    partial_grams = state.select("vectors").mapInPandas(
        compute_partial_grams, "cell long, value double"
    )
    entries = np.array(
        [
            value
            for _, value in sorted(partial_grams.groupBy("cell").sum("value").collect())
        ]
    )
    matrix = entries.reshape(2 * [int(np.sqrt(len(entries)))])
    return matrix[:-1, :-1], matrix[-1, :-1]


def _solve_rayleigh_ritz(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the largest Ritz values and the weights that form their Ritz vectors and those vectors' matrix products.

    The results are zero-padded to a fixed size, since a market with few tickers has fewer linearly independent vectors.
    """
    basis_size = len(gram) // 2
    n_ritz = 2 * _BLOCK_SIZE
    norms = np.sqrt(np.diag(gram)[:basis_size])
    scale = np.diag(np.divide(1, norms, out=np.zeros(basis_size), where=norms > 0))
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(
        scale @ gram[:basis_size, :basis_size] @ scale
    )
    is_independent = gram_eigenvalues > 1e-6
    orthonormal = (
        scale
        @ gram_eigenvectors[:, is_independent]
        / np.sqrt(gram_eigenvalues[is_independent])
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        orthonormal.T @ gram[:basis_size, basis_size:] @ orthonormal
    )
    weights = np.pad((orthonormal @ eigenvectors)[:, ::-1], ((0, 0), (0, n_ritz)))[
        :, :n_ritz
    ]
    zeros = np.zeros_like(weights)
    return (
        np.pad(eigenvalues[::-1], (0, n_ritz))[:n_ritz],
        np.vstack([weights, zeros]),
        np.vstack([zeros, weights]),
    )


def _combine_vectors(weights: np.ndarray) -> Column:
    @pandas_udf("array<double>")
    def combine(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(vectors) @ weights))

    return combine("vectors")


def _build_loadings(
    tickers: DataFrame, loading: Column, variance_share: float
) -> DataFrame:
    loadings = tickers.select("ticker", "return_count", loading.alias("loading"))
    return loadings.withColumn("variance_share", lit(float(variance_share)))
