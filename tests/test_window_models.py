"""Tests for the window metric models: accuracy on a held-out day and absence of look-ahead leakage."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.compare import assert_rows, collect_rows
from tests.rows import at, make_quote, quotes, table
from tickloom.functions.clock import MINUTE, shift
from tickloom.models.forecasts import forecast_volatility, last_midnight, predict_alerts
from tickloom.operators.alerts import peer_alerts
from tickloom.operators.metrics import window_metrics_with_counts, window_metrics
from tickloom.sources.tables import read_table


def fit_on_feed(fit_fn, quotes_df):
    return fit_fn(window_metrics_with_counts(quotes_df), last_midnight(quotes_df))


def test_alert_prediction_achieves_and_reports_high_roc_auc(spark, medium_tables):
    forecast = fit_on_feed(predict_alerts, read_table(spark, medium_tables, "quotes"))
    predictions_pdf = forecast.predictions.toArrow().to_pandas()
    positive_ranks = predictions_pdf["alert_probability"].rank()[
        predictions_pdf["alerted_later"] == 1
    ]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(predictions_pdf) - len(positive_ranks)
    )
    assert roc_auc >= 0.9
    assert forecast.scores["roc_auc"] == pytest.approx(roc_auc, abs=0.002)
    assert 0.5 < forecast.scores["baseline_roc_auc"] < roc_auc


def test_alert_prediction_uses_multi_day_history_of_rare_bad_ticks(spark):
    rng = random.Random(3)
    times = [
        at("10:00") + (1440 * day + n) * MINUTE
        for day in range(5)
        for n in range(40 if day == 4 else 200)
    ]
    rows = [
        make_quote(f"S{n}", time, 1e4 if rng.random() < n**2 / 30_000 else 100.0)
        for n in range(30)
        for time in times
    ]
    scores = fit_on_feed(predict_alerts, quotes(spark, *rows)).scores
    assert 0.6 < scores["baseline_roc_auc"] < scores["roc_auc"] + 0.02


@pytest.mark.parametrize(
    ("learn", "column"),
    [(forecast_volatility, "predicted_pct"), (predict_alerts, "alert_probability")],
)
def test_future_quotes_do_not_leak_into_predictions(spark, small_tables, learn, column):
    quotes_df = read_table(spark, small_tables, "quotes")
    [(cutoff,)] = collect_rows(quotes_df.agg(shift(F.max("polled_at"), -40 * MINUTE)))
    perturbed_price = when(col("polled_at") >= cutoff, col("volume") + 1.0).otherwise(
        col("close_price")
    )
    original_df, perturbed_df = (
        fit_on_feed(learn, input_df).predictions.where(
            col("window_start") <= cutoff - 5 * MINUTE
        )
        for input_df in (
            quotes_df,
            quotes_df.withColumn("close_price", perturbed_price),
        )
    )
    assert not original_df.isEmpty()
    assert_rows(
        *(
            df.select("symbol", "window_start", column)
            for df in (original_df, perturbed_df)
        ),
        tolerance=1e-6,
    )


@pytest.mark.parametrize("learn", [forecast_volatility, predict_alerts])
def test_first_day_is_predicted_without_a_model(spark, learn):
    forecast = fit_on_feed(
        learn,
        quotes(
            spark,
            *[
                make_quote("A", at("10:00") + n * MINUTE, 100.0 + n % 3)
                for n in range(20)
            ],
        ),
    )
    assert forecast.model is None
    assert forecast.predictions.dropna().count() == 18


def test_peer_alerts_match_pandas_quantile_per_window_and_group(scattered, odd_tables):
    metrics_df = window_metrics(read_table(scattered, odd_tables, "quotes"))
    pdf = metrics_df.where(col("avg_price") > 0).toArrow().to_pandas()
    group_by_symbol = {
        symbol: index % 2 for index, symbol in enumerate(sorted(set(pdf["symbol"]))[3:])
    }
    pdf["group"] = [group_by_symbol.get(symbol, -1) for symbol in pdf["symbol"]]
    pdf["pct"] = 100 * pdf["price_volatility"] / pdf["avg_price"]
    grouped_pct = pdf.groupby(["window_start", "group"])["pct"]
    pdf["threshold"], pdf["peers"] = grouped_pct.transform(
        "quantile", 0.9
    ), grouped_pct.transform("size")
    expected = pdf[pdf["pct"] - pdf["threshold"] > 1e-9]
    assert set(expected["group"]) == {-1, 0, 1}
    actual_df = peer_alerts(
        metrics_df,
        table(scattered, "symbol string, peer_group int", group_by_symbol.items()),
    )
    assert_rows(
        actual_df,
        expected[
            ["window_start", "symbol", "group", "pct", "threshold", "peers"]
        ].itertuples(False),
    )
