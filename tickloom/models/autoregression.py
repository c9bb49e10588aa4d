"""AR(2) model that measures momentum or mean reversion in each ticker's one-minute returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, when

from tickloom.functions.prices import varies
from tickloom.operators.returns import MIN_RETURNS, minute_returns

# Lags whose squared correlation is within this tolerance of 1 are collinear, so the fit has no unique solution.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_autoregression(bars: DataFrame, min_samples: int = MIN_RETURNS) -> DataFrame:
    """Fit a least-squares regression of each return on its one- and two-minute lags, per ticker.

    With two regressors there is a closed-form solution in means and covariances, so the fit is a single aggregation.
    The coefficients and ``rmse`` are null when the solution is not unique.
    """
    samples = minute_returns(bars, lags=2).toDF("ticker", "bar_time", "y", "a", "b")
    moments = samples.groupBy("ticker").agg(
        count("*").alias("sample_count"),
        (varies("a") & varies("b")).alias("lags_vary"),
        *[avg(name).alias(name) for name in "yab"],
        *[
            covar_pop(*pair).alias(pair)
            for pair in ("yy", "ya", "yb", "aa", "ab", "bb")
        ],
    )
    mean_y, mean_a, mean_b, var_y, cov_ya, cov_yb, var_a, cov_ab, var_b = map(
        col, ("y", "a", "b", "yy", "ya", "yb", "aa", "ab", "bb")
    )
    determinant = var_a * var_b - cov_ab * cov_ab
    divisor = when(
        col("lags_vary") & (determinant > _COLLINEARITY_TOLERANCE * var_a * var_b),
        determinant,
    )
    lag1 = (cov_ya * var_b - cov_yb * cov_ab) / divisor
    lag2 = (cov_yb * var_a - cov_ya * cov_ab) / divisor
    return moments.filter(col("sample_count") >= min_samples).select(
        "ticker",
        "sample_count",
        (mean_y - lag1 * mean_a - lag2 * mean_b).alias("intercept"),
        lag1.alias("lag1"),
        lag2.alias("lag2"),
        sqrt(F.abs(var_y - lag1 * cov_ya - lag2 * cov_yb)).alias("rmse"),
    )
