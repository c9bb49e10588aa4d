"""End-of-day job: apply late quotes to the metrics store, the live dashboard and the alert log, and run compaction."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.jobs.dashboard import Dashboard
from tickloom.operators.alerts import alert_history
from tickloom.operators.metrics import ALLOWED_LATENESS, STANDARD_WINDOWS, Windows
from tickloom.operators.repairs import restated_closed_metrics
from tickloom.sources.alert_log import AlertLog
from tickloom.sources.stores import MetricsStore
from tickloom.streaming.runner import TRIGGER_ONCE
from tickloom.workspace import materialize


def run_end_of_day(
    quotes: DataFrame,
    late_quotes: DataFrame,
    store: MetricsStore,
    dashboard: Dashboard,
    alert_log: AlertLog,
    window_spec: Windows = STANDARD_WINDOWS,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> None:
    """Restate the windows affected or closed by ``late_quotes``, compact the store, and update downstream tables.

    ``quotes`` must hold all quotes, including the late ones. Every step is idempotent, so the job is safe to rerun. The
    metrics stream may keep running, but the streams that write the dashboard and the alert log must be paused.
    """
    restated = materialize(
        restated_closed_metrics(quotes, late_quotes, window_spec, allowed_lateness)
    )
    store.upsert(restated)
    # Until a date is compacted, every read of it needs a shuffle to drop the superseded rows.
    compacted_dates = store.compact()
    dashboard.follow(store, TRIGGER_ONCE).awaitTermination()
    # Recompute alerts for all symbols: one symbol's volatility changes the threshold for the whole window.
    alert_log.correct(
        restated, alert_history(store.read_hours(restated), dashboard.alert_quantile)
    )
    alert_log.compact_dates(compacted_dates)
