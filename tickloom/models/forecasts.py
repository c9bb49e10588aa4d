"""Five-minute volatility and alert forecasts, trained on data before the ``cut`` timestamp and tested on the rest.

Both require metrics with a ``quote_count`` column. To prevent data leakage, a row's features use only its own and
earlier windows, and a training row's label window must end by the cutoff, so no quote at or after it affects a model.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.base import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    first,
    greatest,
    least,
    lit,
    log1p,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tickloom.functions.clock import DAY, HOUR, MINUTE, floor_time, shift
from tickloom.functions.prices import relative_volatility
from tickloom.operators.alerts import volatility_alert
from tickloom.operators.ordering import (
    MovingAggregate,
    MovingMean,
    RunningAggregate,
    with_moving_aggregates,
    with_running_aggregates,
)
from tickloom.workspace import materialize

log = logging.getLogger(__name__)

HORIZON = 5 * MINUTE
_LOOKBACKS = {"recent": 15 * MINUTE, "hourly": HOUR}


@dataclass(frozen=True)
class ForecastResult:
    """Test set predictions, the fitted model and its evaluation scores.

    If there is no training data, ``model`` is None and predictions carry the current value forward.
    """

    predictions: DataFrame
    model: PipelineModel | None
    scores: dict[str, float | None]


def last_midnight(quotes: DataFrame) -> Column:
    """Return the start of the UTC day containing the latest ``polled_at``."""
    micros = quotes.agg(unix_micros(floor_time(F.max("polled_at"), DAY))).first()[0]
    return timestamp_micros(lit(micros).cast("long"))


def forecast_volatility(metrics: DataFrame, cut: Column) -> ForecastResult:
    """Forecast volatility as a percentage of price, capped at 1, using ridge regression.

    A bad tick pushes a window to the cap but says little about the next one, so capped windows get separate features.
    The scores are the mean squared errors of the model and of two baselines: the current value and the historical mean.
    """
    current_pct = col("current_pct")
    windows = metrics.filter(col("avg_price") > 0).withColumn(
        "current_pct", _capped_pct()
    )
    rolling_inputs = {
        "calm": when(current_pct < 1, current_pct),
        "wild": (current_pct >= 1).cast("double"),
    }
    featurized = _add_features_and_label(windows, rolling_inputs, outcome="current_pct")
    features = {
        "calm_now": coalesce(rolling_inputs["calm"], "recent_calm"),
        "wild_now": rolling_inputs["wild"],
        "flat_now": current_pct == 0,
        "polling": F.log("quote_count"),
        **{
            name: col(name)
            for name in ("recent_calm", "hourly_calm", "recent_wild", "hourly_wild")
        },
    }
    examples = _build_examples(featurized, features, "current_pct")
    model, test_df = _fit_and_predict(
        LinearRegression(regParam=1e-4, solver="normal"), examples, features, cut
    )
    predicted_pct = (
        least(greatest("prediction", lit(0.0)), lit(1.0)) if model else current_pct
    )
    output_cols = [
        col("label").alias("actual_pct"),
        predicted_pct.alias("predicted_pct"),
    ]
    predictions = materialize(
        test_df.select("symbol", "window_start", current_pct, *output_cols)
    )

    past_mean = (
        examples.filter(col("window_end") <= cut).agg(avg(current_pct)).first()[0]
    )
    forecasts = {
        "model_mse": col("predicted_pct"),
        "current_mse": current_pct,
        "past_mean_mse": lit(past_mean),
    }
    mse_cols = [
        avg((forecast - col("actual_pct")) ** 2).alias(name)
        for name, forecast in forecasts.items()
    ]
    scores = predictions.agg(*mse_cols).first().asDict()
    log.info("Volatility forecast: %s", scores)
    return ForecastResult(predictions, model, scores)


def predict_alerts(metrics: DataFrame, cut: Column) -> ForecastResult:
    """Predict whether a symbol will trigger a volatility alert, using logistic regression.

    The scores are the ROC AUC of the model and of a baseline: the symbol's cumulative alert rate.
    """
    flagged = volatility_alert(metrics).withColumn("current_pct", _capped_pct())
    indicators = {
        "n_windows": lit(1),
        "n_alerts": col("volatility_alert"),
        "n_wild": col("current_pct") >= 1,
    }
    running_totals = {
        name: RunningAggregate(F.sum, indicator.cast("long"))
        for name, indicator in indicators.items()
    }
    windows = with_running_aggregates(
        flagged, ["symbol"], unix_micros("window_start"), running_totals
    )
    windows = windows.withColumn("baseline", col("n_alerts") / col("n_windows"))
    rolling_inputs = {
        "calm": when(col("current_pct") < 1, col("price_volatility")),
        "alerts": col("volatility_alert"),
    }

    def normalize_volatility(volatility_col: str) -> Column:
        """Scale volatility to [0, 1], where 0.5 corresponds to the window's alert threshold."""
        return try_divide(volatility_col, col(volatility_col) + col("threshold"))

    features = {
        "standing_now": normalize_volatility("price_volatility"),
        "recent_standing": normalize_volatility("recent_calm"),
        "hourly_standing": normalize_volatility("hourly_calm"),
        "recent_alerts": col("recent_alerts"),
        "hourly_alerts": col("hourly_alerts"),
        "wild_now": col("current_pct") >= 1,
        "flat_now": col("price_volatility") == 0,
        "polling": F.log("quote_count"),
        "price_level": log1p(F.abs("avg_price")),
        "alert_share": col("baseline"),
        "alert_odds": F.log(
            (col("n_alerts") + 1) / (col("n_windows") - col("n_alerts") + 9)
        ),
        "wild_share": col("n_wild") / col("n_windows"),
    }
    examples = _build_examples(
        _add_features_and_label(windows, rolling_inputs, outcome="volatility_alert"),
        features,
        "baseline",
    )
    model, test_df = _fit_and_predict(
        LogisticRegression(regParam=1e-3, tol=1e-4), examples, features, cut
    )
    probability = (
        vector_to_array(col("probability"))[1] if model else col("standing_now")
    )
    label = col("label").cast("int").alias("alerted_later")
    prediction_cols = [probability.alias("alert_probability"), "baseline"]
    predictions = materialize(
        test_df.select("symbol", "window_start", label, *prediction_cols)
    )
    has_both_classes = predictions.select("alerted_later").distinct().count() == 2

    def compute_roc_auc(prediction_col: str) -> float | None:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=prediction_col, labelCol="alerted_later", numBins=0
        )
        return evaluator.evaluate(predictions) if has_both_classes else None

    scores = {
        "roc_auc": compute_roc_auc("alert_probability"),
        "baseline_roc_auc": compute_roc_auc("baseline"),
    }
    log.info("Alert prediction: %s", scores)
    return ForecastResult(predictions.drop("baseline"), model, scores)


def _capped_pct() -> Column:
    percent = relative_volatility("price_volatility", "avg_price")
    return when(percent > 1, 1.0).otherwise(percent)


def _add_features_and_label(
    df: DataFrame, rolling_inputs: Mapping[str, Column], outcome: str
) -> DataFrame:
    """Add each input's rolling mean over each lookback, and a ``label`` holding ``outcome`` one horizon ahead."""
    aggregates = {
        f"{lookback_name}_{name}": MovingMean(column, -lookback, 0 * MINUTE)
        for lookback_name, lookback in _LOOKBACKS.items()
        for name, column in rolling_inputs.items()
    }
    aggregates["label"] = MovingAggregate(
        first(col(outcome).cast("double")), HORIZON, HORIZON
    )
    return with_moving_aggregates(df, ["symbol"], "window_start", aggregates)


def _build_examples(
    df: DataFrame, features: Mapping[str, Column], baseline_col: str
) -> DataFrame:
    feature_cols = [
        coalesce(column.cast("double"), lit(0.0)).alias(name)
        for name, column in features.items()
    ]
    return materialize(
        df.select(
            "symbol", "window_start", "window_end", baseline_col, "label", *feature_cols
        )
    )


def _fit_and_predict(
    estimator: Estimator,
    examples: DataFrame,
    features: Mapping[str, Column],
    cut: Column,
) -> tuple[PipelineModel | None, DataFrame]:
    labelled = examples.filter(col("label").isNotNull())
    train_df = labelled.filter(shift("window_end", HORIZON) <= cut)
    test_df = labelled.filter(col("window_start") >= cut)
    if train_df.isEmpty():
        return None, test_df
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            estimator,
        ]
    ).fit(train_df)
    return model, model.transform(test_df)
