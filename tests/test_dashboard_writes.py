"""Tests for the write cost of a dashboard refresh. All symbols and prices are synthetic."""

from tests.compare import assert_rows
from tests.rows import make_metric, table
from tickloom.jobs.dashboard import Dashboard
from tickloom.schemas import METRICS_SCHEMA
from tickloom.sources.stores import MetricsStore
from tickloom.sources.versioned import VersionedTable


def test_series_and_matrix_are_written_without_extra_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    store = MetricsStore(spark, tmp_path / "metrics")
    dashboard = Dashboard(spark, tmp_path / "dashboard")
    store.append(
        table(
            spark,
            METRICS_SCHEMA,
            [
                make_metric(s, time, 1.0, 0.0, 2.0)
                for s in "AB"
                for time in ("10:00", "11:00")
            ],
        )
    )
    original_write = VersionedTable._write

    def explain_and_write(self, df, *args, **kwargs):
        if self.partitioning:
            df.explain()
        original_write(self, df, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "_write", explain_and_write)
    dashboard.refresh(store, store.read())
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 2 and "Exchange" not in plans
    assert_rows(dashboard.points(), store.read().select(dashboard.points().columns))
