"""Cluster tickers into peer groups by activity and volatility."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, greatest, lit, min_by

from tickloom.functions.prices import safe_stddev, varies
from tickloom.functions.symbols import clean_symbol
from tickloom.operators.returns import MIN_RETURNS
from tickloom.session import run_concurrently
from tickloom.workspace import materialize

FEATURES = ["return_count", "return_deviation", "zero_share"]


def cluster_tickers(
    returns: DataFrame,
    n_clusters: int = 4,
    min_returns: int = MIN_RETURNS,
    n_init: int = 3,
) -> DataFrame:
    """Return the features and k-means ``cluster_id`` of each ticker with at least ``min_returns`` returns.

    Features are standardized before clustering. K-means can converge to a poor local optimum, so it is run with
    ``n_init`` seeds and the model with the lowest training cost is used.
    """
    features = materialize(
        returns.groupBy("ticker")
        .agg(
            count("*").alias("return_count"),
            safe_stddev("log_return").alias("return_deviation"),
            avg((col("log_return") == 0).cast("double")).alias("zero_share"),
        )
        .filter(col("return_count") >= min_returns)
    )
    if not features.agg(greatest(*map(varies, FEATURES))).first()[0]:
        return features.withColumn("cluster_id", lit(0))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(features)
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    estimators = [
        KMeans(k=n_clusters, seed=seed, tol=0.01, maxIter=50) for seed in range(n_init)
    ]
    models = run_concurrently(
        returns.sparkSession,
        *[partial(estimator.fit, scaled) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(
        *features.columns, col("prediction").alias("cluster_id")
    )


def assign_peer_groups(clustered: DataFrame) -> DataFrame:
    """Set each symbol's ``peer_group`` to its ticker's cluster, using the first ticker in sort order if it has several."""
    peer_group = min_by("cluster_id", "ticker").alias("peer_group")
    return clustered.groupBy(clean_symbol("ticker").alias("symbol")).agg(peer_group)
