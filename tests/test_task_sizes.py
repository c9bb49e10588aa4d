"""Test that task count scales with row count so task size stays bounded. All symbols and prices are synthetic."""

from tests.compare import assert_rows
from tests.rows import make_bar, make_quote, quotes, table
from tickloom.operators.bars import bar_time_metrics
from tickloom.operators.quality import reconcile_with_bars
from tickloom.schemas import BARS_SCHEMA


def test_reconciliation_partition_count_scales_with_row_count(spark):
    bars_df = table(
        spark, BARS_SCHEMA, [make_bar(f"S{n}", "10:00", 1.0) for n in range(200)]
    )
    quotes_df = quotes(
        spark,
        *(
            make_quote(f"S{n}", "10:01", 1.0, bar_text="2024-01-02 10:00:00+00:00")
            for n in range(200)
        ),
    )
    reconciled_df = reconcile_with_bars(quotes_df, bars_df, task_rows=10)
    assert reconciled_df.rdd.getNumPartitions() >= 40
    assert_rows(reconciled_df, [(f"S{n}", "equal", 1) for n in range(200)])


def test_bar_metrics_partition_count_scales_with_bar_count(spark, capsys):
    metrics_df = bar_time_metrics(
        table(
            spark,
            BARS_SCHEMA,
            [make_bar(f"S{n}", "10:00", 1.0) for n in range(200)] * 2,
        ),
        task_rows=10,
    )
    metrics_df.explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out
    assert metrics_df.rdd.getNumPartitions() >= 40 and metrics_df.count() == 200 * 4
