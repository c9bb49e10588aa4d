"""Tests for the cost of computing alerts at scale. All symbols and prices are synthetic."""

import math
import random

import pytest
from pyspark.sql.functions import count, percentile

from tests.compare import assert_rows
from tests.rows import write_stream_file, make_quote, table
from tickloom.operators import quantiles
from tickloom.schemas import LANDED_QUOTES_SCHEMA
from tickloom.sources.alert_log import AlertLog
from tickloom.sources.tables import stream_files
from tickloom.streaming.metrics import start_volatility_alerts
from tickloom.streaming.runner import TRIGGER_ONCE

SCHEMA = "key string, value double"


def builtin_quantile(df, q: float):
    return df.groupBy("key").agg(count("value"), percentile("value", q))


def test_exact_quantile_sorts_only_values_near_the_quantile(spark, monkeypatch):
    rng = random.Random(3)
    df = table(
        spark,
        SCHEMA,
        [(key, rng.lognormvariate(0, 2)) for key in "ab" for _ in range(2000)],
    )
    original_numbered = quantiles.numbered
    sorted_row_counts = []

    def spy_numbered(values_df, *args):
        sorted_row_counts.append(values_df.count())
        return original_numbered(values_df, *args)

    monkeypatch.setattr(quantiles, "numbered", spy_numbered)
    assert_rows(
        quantiles.exact_quantile(df, ["key"], "value", 0.9, in_memory_values=1),
        builtin_quantile(df, 0.9),
    )
    assert 0 < sum(sorted_row_counts) < 200


@pytest.mark.parametrize("q", [0.0, 0.5, 0.9])
def test_binned_quantiles_are_exact_for_clustered_extreme_and_non_finite_values(
    scattered, q
):
    groups = {
        "crowded": [100 + n * 1e-4 for n in range(300)],
        "distant": [-1e305, 1e305],
        "signed": [-5.0, -1e-12, -0.0, 0.0, 1e-12, 7.0],
        "unbounded": [*map(float, range(40)), math.inf, math.nan],
        None: [1.0, 2.0, 400.0],
    }
    df = table(
        scattered,
        SCHEMA,
        [(key, value) for key, values in groups.items() for value in values],
    )
    assert_rows(
        quantiles.exact_quantile(df, ["key"], "value", q, in_memory_values=1),
        builtin_quantile(df, q),
    )


def test_closed_windows_are_checkpointed_once_with_only_required_columns(
    spark, tmp_path, monkeypatch
):
    write_stream_file(
        tmp_path / "inbox",
        *(
            make_quote(symbol, time, 1.0)
            for symbol in "AB"
            for time in ("10:00", "11:00")
        )
    )
    stream_df = stream_files(spark, tmp_path / "inbox", LANDED_QUOTES_SCHEMA)
    original_checkpoint = type(stream_df).checkpoint
    checkpointed_columns = []

    def spy_checkpoint(df):
        if "symbol" in df.columns:
            checkpointed_columns.append(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(type(stream_df), "checkpoint", spy_checkpoint)
    query = start_volatility_alerts(
        stream_df, AlertLog(spark, tmp_path / "log"), TRIGGER_ONCE
    )
    query.awaitTermination()
    assert checkpointed_columns == [["window_start", "symbol", "price_volatility"]] * 2
