"""Tests for reconstructing the dashboard's refresh history. All symbols and prices are synthetic."""

import random

import numpy as np

from tests.compare import assert_rows
from tests.rows import at, make_quote, quotes, table
from tickloom.functions.clock import MINUTE
from tickloom.operators.hindsight import refresh_history
from tickloom.operators.quantiles import exact_quantile_by_step


def test_refresh_history_does_not_checkpoint_leaderboard_per_refresh(
    spark, monkeypatch
):
    on_time_rows = [
        make_quote(f"S{n}", poll_time, 1.0 + n)
        for n in range(50)
        for poll_time in ("10:00", "10:30")
    ]
    late_rows = [
        make_quote("S0", "10:00", 2.0, landed_at=at("11:00") + 5 * n * MINUTE)
        for n in range(100)
    ]
    quotes_df = quotes(spark, *on_time_rows, *late_rows)
    checkpoints = []
    original_checkpoint = type(quotes_df).checkpoint
    monkeypatch.setattr(
        type(quotes_df),
        "checkpoint",
        lambda self: checkpoints.append(original_checkpoint(self)) or checkpoints[-1],
    )
    history_df = refresh_history(quotes_df)
    assert history_df.count() == 50 * 101
    assert max(df.count() for df in checkpoints) <= len(on_time_rows + late_rows)
    assert_rows(
        history_df.filter("symbol = 'S0'").select("avg_price"),
        [((1 + 2 * n) / (1 + n),) for n in range(101)],
    )


def test_quantile_by_step_is_exact_across_blocks(scattered):
    rng = random.Random(1)
    rows = [
        (n % 2, *sorted(rng.choices(range(12), k=2)), float(rng.randrange(30)))
        for n in range(200)
    ]
    steps = [(segment, step) for segment in range(2) for step in range(0, 12, 2)]
    values_df = table(
        scattered, "stretch long, first long, last long, value double", rows
    )
    actual = exact_quantile_by_step(
        values_df,
        table(scattered, "stretch long, step long", steps),
        "value",
        0.9,
        block_rows=4,
    )
    active_values = [
        [
            value
            for s, first, last, value in rows
            if s == segment and first <= step <= last
        ]
        for segment, step in steps
    ]
    assert_rows(
        actual,
        [
            (*step, float(np.quantile(values, 0.9)))
            for step, values in zip(steps, active_values)
        ],
    )
