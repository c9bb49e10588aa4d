"""Test return models against brute-force references and synthetic series with known ground truth."""

import itertools

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_rows, collect_rows, run_sql
from tests.rows import at, make_bar, table
from tickloom.functions.clock import DAY, MINUTE
from tickloom.models.autoregression import fit_autoregression
from tickloom.models.clipping import clipped_volatility
from tickloom.models.clusters import cluster_tickers
from tickloom.models.factor import fit_market_factor
from tickloom.models.garch import fit_garch
from tickloom.models.regimes import label_volatility_regimes
from tickloom.models.similarity import find_similar_tickers
from tickloom.operators.returns import ewma_volatility
from tickloom.plans.common import RETURN_TABLES_SQL
from tickloom.schemas import BARS_SCHEMA


@pytest.fixture(params=["medium_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def load_return_series(tables: str, cte_name: str = "returns") -> dict[str, pd.Series]:
    """Load each ticker's log returns as a series indexed and sorted by epoch second."""
    sql = f"WITH {RETURN_TABLES_SQL} SELECT ticker, epoch(bar_time) AS time, log_return FROM {cte_name} ORDER BY time"
    returns_pdf = run_sql(sql, tables).to_pandas().set_index("time")
    return {
        ticker: group["log_return"] for ticker, group in returns_pdf.groupby("ticker")
    }


def make_returns_df(spark, series: dict[str, np.ndarray], step=MINUTE):
    rows = [
        (ticker, at("00:00") + n * step, float(r))
        for ticker in series
        for n, r in enumerate(series[ticker])
    ]
    return table(spark, "ticker string, bar_time timestamp, log_return double", rows)


def cosine_similarity_matrix(series: dict) -> pd.DataFrame:
    vectors = pd.DataFrame(
        {ticker: r for ticker, r in series.items() if len(r) >= 30 and r.any()}
    ).fillna(0)
    unit_vectors = (vectors / np.sqrt((vectors**2).sum())).to_numpy()
    return pd.DataFrame(unit_vectors.T @ unit_vectors, vectors.columns, vectors.columns)


def test_autoregression_has_no_unique_fit_for_alternating_prices(spark):
    bars_df = table(
        spark,
        BARS_SCHEMA,
        [
            make_bar("A", at("10:00") + n * MINUTE, 10.0 + n % 2 / 100)
            for n in range(43)
        ],
    )
    assert collect_rows(fit_autoregression(bars_df)) == [
        ("A", 40, None, None, None, None)
    ]


def clipped(ticker: str, returns: np.ndarray) -> tuple:
    inliers = returns
    while (
        is_outlier := np.abs(inliers - inliers.mean()) > 4 * inliers.std(ddof=1)
    ).any():
        inliers = inliers[~is_outlier]
    return ticker, len(returns), len(inliers), returns.std(ddof=1), inliers.std(ddof=1)


def test_sigma_clipping_matches_reference_for_tickers_above_task_row_limit(spark):
    rng = np.random.default_rng(0)
    series = {
        "heavy": rng.standard_t(2, 900),
        "cascade": np.append(np.zeros(300), 5.0 ** np.arange(6)),
        "flat": np.full(200, 0.1),
        "small": rng.standard_t(2, 50),
    }
    result_df = clipped_volatility(make_returns_df(spark, series), returns_per_task=100)
    assert_rows(result_df, itertools.starmap(clipped, series.items()))


@pytest.mark.parametrize("decay", [0.94, 0.01])
def test_ewma_state_carries_across_chunks_and_periods(spark, decay):
    values = np.random.default_rng(0).normal(0, 0.01, 900)
    expected = np.sqrt(pd.Series(values**2).ewm(alpha=1 - decay, adjust=False).mean())
    result_df = ewma_volatility(
        make_returns_df(spark, {"A": values}, step=DAY / 6), decay
    ).orderBy("bar_time")
    assert [row[2] for row in collect_rows(result_df)] == pytest.approx(
        list(expected), rel=1e-10
    )


def reference_garch(returns: np.ndarray, alpha, beta) -> tuple:
    """Compute the log-likelihood and one-step volatility forecast using the direct GARCH(1,1) recursion."""
    long_run_variance = np.mean(returns**2)
    variance, log_likelihood = long_run_variance, 0
    for r in returns:
        log_likelihood = log_likelihood - 0.5 * (np.log(variance) + r * r / variance)
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * r * r + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def assert_optimal_garch_fit(fits, series: dict) -> None:
    grid = np.array([(a, b) for a in range(50) for b in range(50 - a)]).T / 50
    assert sorted(fit[0] for fit in fits) == sorted(
        t for t, r in series.items() if len(r) >= 200 and r.any()
    )
    for ticker, count, alpha, beta, log_likelihood, next_volatility in fits:
        returns = np.asarray(series[ticker])
        assert count == len(returns) and min(alpha, beta) >= 0 and alpha + beta <= 0.999
        assert (log_likelihood, next_volatility) == pytest.approx(
            reference_garch(returns, alpha, beta), rel=1e-9
        )
        assert log_likelihood >= reference_garch(returns, *grid)[0].max() - 1e-6


def test_garch_recovers_known_parameters_from_multi_period_history(spark):
    variance, values = 1.0, []
    for shock in np.random.default_rng(0).standard_normal(6000):
        values.append(shock * np.sqrt(variance))
        variance = 0.1 + 0.2 * values[-1] ** 2 + 0.7 * variance
    series = {"A": np.array(values) / 1000}
    fits = collect_rows(fit_garch(make_returns_df(spark, series, step=DAY)))
    assert_optimal_garch_fit(fits, series)
    assert fits[0][2:4] == pytest.approx((0.2, 0.7), abs=0.05)


def assert_leading_eigenvector(result_df, matrix: pd.DataFrame) -> None:
    result_pdf = pd.DataFrame(
        collect_rows(result_df), columns=result_df.columns
    ).set_index("ticker")
    assert sorted(result_pdf.index) == sorted(matrix.index)
    if len(matrix):
        eigenvalues, eigenvectors = np.linalg.eigh(matrix)
        leading_vectors = eigenvectors[:, eigenvalues > eigenvalues[-1] - 1e-9]
        loadings = result_pdf["loading"][matrix.index].to_numpy()
        assert (
            np.linalg.norm(loadings - leading_vectors @ leading_vectors.T @ loadings)
            < 2e-4
        )
        assert np.linalg.norm(loadings) == pytest.approx(1) and loadings.sum() > -1e-12
        assert list(result_pdf["variance_share"]) == pytest.approx(
            [eigenvalues[-1] / len(matrix)] * len(matrix), rel=1e-7
        )


@pytest.mark.parametrize("market", ["noise", "tied", "inverse", "single"])
def test_market_factor_converges_on_degenerate_inputs(spark, market):
    noise = np.random.default_rng(0).standard_normal((40, 400))
    vectors = {
        "noise": noise,
        "tied": np.eye(30),
        "inverse": [noise[0], -noise[0]],
        "single": noise[:1],
    }[market]
    series = {f"T{n}": values for n, values in enumerate(vectors)}
    assert_leading_eigenvector(
        fit_market_factor(make_returns_df(spark, series)),
        cosine_similarity_matrix(series),
    )


def assert_similar_pairs(result_df, matrix: pd.DataFrame, recall: float) -> None:
    expected = {
        (a, b): value
        for (a, b), value in matrix.stack().items()
        if a < b and value >= 0.7
    }
    pairs = collect_rows(result_df)
    assert_rows(
        pairs, [(a, b, expected[a, b]) for a, b in {pair[:2] for pair in pairs}]
    )
    assert len(pairs) >= int(recall * len(expected))


def test_similarity_search_has_high_recall_just_above_threshold(scattered):
    rng, series = np.random.default_rng(0), {}
    for n in range(150):
        base, orthogonal = np.linalg.qr(rng.standard_t(3, (60, 2)))[0].T
        series |= {
            f"A{n}": base,
            f"B{n}": 0.705 * base + np.sqrt(1 - 0.705**2) * orthogonal,
        }
    assert_similar_pairs(
        find_similar_tickers(make_returns_df(scattered, series)),
        cosine_similarity_matrix(series),
        recall=0.96,
    )


def test_identical_tickers_form_one_cluster(spark):
    result_df = cluster_tickers(
        make_returns_df(spark, {"A": np.zeros(30), "B": np.zeros(30)})
    )
    assert_rows(result_df, [("A", 30, 0.0, 1.0, 0), ("B", 30, 0.0, 1.0, 0)])


def test_detects_regime_switches_without_false_positives_on_single_regime_series(spark):
    rng = np.random.default_rng(0)
    is_turbulent = np.arange(3000) % 300 >= 220
    series = {
        "switching": rng.standard_normal(3000) * np.where(is_turbulent, 0.003, 0.001),
        "steady": rng.standard_normal(3000) * 0.001,
        "ticking": rng.choice([-0.003, 0.0, 0.0, 0.003], 3000),
        "frozen": np.zeros(50),
    }
    regimes_pdf = (
        label_volatility_regimes(make_returns_df(spark, series))
        .orderBy("bar_time")
        .toArrow()
        .to_pandas()
    )
    switching_pdf = regimes_pdf[regimes_pdf["ticker"] == "switching"]
    assert ((switching_pdf["regime"] == "turbulent") == is_turbulent).mean() > 0.97
    volatilities = switching_pdf.iloc[0][["calm_volatility", "turbulent_volatility"]]
    assert list(volatilities) == pytest.approx([0.001, 0.003], rel=0.1)
    assert set(regimes_pdf[regimes_pdf["ticker"] != "switching"]["regime"]) == {"calm"}


def test_regimes_are_independent_of_period_boundaries(scattered):
    series = np.random.default_rng(1).standard_normal(2000) * np.repeat(
        [0.001, 0.01], 1000
    )
    timings = {
        "one period": (at("00:00", "2024-03-01"), MINUTE),
        "cut at the change": (at("00:00", "2024-03-14") - 1000 * MINUTE, MINUTE),
        "nine periods": (at("00:00", "2024-03-01"), 170 * MINUTE),
    }
    rows = [
        (name, start + n * step, float(r))
        for name, (start, step) in timings.items()
        for n, r in enumerate(series)
    ]
    returns = table(
        scattered, "ticker string, bar_time timestamp, log_return double", rows
    )
    regimes_by_ticker = (
        label_volatility_regimes(returns)
        .orderBy("bar_time")
        .toArrow()
        .to_pandas()
        .groupby("ticker")
    )
    metric_cols = ["turbulent_probability", "calm_volatility", "turbulent_volatility"]
    for _, ticker_pdf in regimes_by_ticker:
        assert (
            (ticker_pdf["regime"] == "turbulent") != (np.arange(2000) >= 1000)
        ).sum() <= 2
        assert np.allclose(
            ticker_pdf[metric_cols],
            regimes_by_ticker.get_group("one period")[metric_cols],
            rtol=1e-7,
            atol=1e-9,
        )
