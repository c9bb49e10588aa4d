"""Query plans for validating, compacting and repairing the stores."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import upkeep
from tickloom.jobs.dashboard import Dashboard
from tickloom.jobs.nightly import run_end_of_day
from tickloom.operators import repairs
from tickloom.operators.alerts import alert_history
from tickloom.operators.feed_health import daily_quote_stats
from tickloom.operators.metrics import filter_closed_windows, window_metrics
from tickloom.plans.common import (
    BAR_VALUES_SQL,
    CHECKED_QUOTES_SQL,
    JUDGED_METRICS_SQL,
    METRIC_TABLES_SQL,
    metric_tables_sql,
    utc_date_sql,
)
from tickloom.sources.alert_log import AlertLog
from tickloom.sources.stores import MetricsStore
from tickloom.sources.tables import read_table
from tickloom.streaming.runner import TRIGGER_ONCE
from tickloom.workspace import create_scratch_folder

_ON_TIME_TABLES_SQL = metric_tables_sql(
    "(FROM quotes WHERE landed_at <= polled_at + to_minutes(15))"
)


def validate_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Split the quotes into accepted and quarantined rows, and return the quarantined rows."""
    validation = upkeep.validate_quotes(
        read_table(spark, tables, "quotes"), create_scratch_folder(spark, "validation")
    )
    return validation.quarantine.read()


QUARANTINE_SQL = (
    f"WITH {CHECKED_QUOTES_SQL} SELECT * FROM checked WHERE reason IS NOT NULL"
)


def compact_quote_store(spark: SparkSession, tables: str) -> DataFrame:
    """Compact the quotes into a few large files per day and return daily per-symbol statistics for the output."""
    archive = upkeep.open_quote_archive(spark, create_scratch_folder(spark, "archive"))
    upkeep.compact_quotes(read_table(spark, tables, "quotes"), archive)
    return daily_quote_stats(archive.read())


DAILY_QUOTE_COUNTS_SQL = f"""
SELECT symbol, {utc_date_sql("polled_at")} AS poll_date, count(*) AS quote_count,
       count(*) FILTER (isfinite(close_price)) AS priced_count,
       min(close_price) FILTER (isfinite(close_price)) AS min_close,
       max(close_price) FILTER (isfinite(close_price)) AS max_close,
       min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at
FROM quotes GROUP BY ALL"""


def merge_bar_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Store the bars, upsert the revisions, and return the history with each bar's merge action."""
    history = upkeep.open_bar_history(spark, create_scratch_folder(spark, "bars"))
    upkeep.merge_bars(history, read_table(spark, tables, "bars"))
    actions = upkeep.merge_bars(history, read_table(spark, tables, "bar_revisions"))
    merged = history.read().join(
        actions.select("ticker", "bar_time", "merge_action"),
        ["ticker", "bar_time"],
        "left",
    )
    return merged.fillna("unchanged", "merge_action")


MERGED_BARS_SQL = f"""
WITH stored AS (SELECT DISTINCT ticker, bar_time, {BAR_VALUES_SQL} FROM bars),
revised AS (
  SELECT DISTINCT ticker, bar_time, {BAR_VALUES_SQL}, fetched_at
  FROM bar_revisions QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker, bar_time)),
changed AS (SELECT * EXCLUDE (fetched_at) FROM revised EXCEPT FROM stored)
SELECT revised.*, CASE WHEN stored.ticker IS NULL THEN 'inserted' WHEN changed.ticker IS NULL THEN 'unchanged'
                       ELSE 'updated' END AS merge_action
FROM revised LEFT JOIN stored USING (ticker, bar_time) LEFT JOIN changed USING (ticker, bar_time)
UNION ALL SELECT *, NULL, 'unchanged' FROM stored ANTI JOIN revised USING (ticker, bar_time)"""


def restate_late_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Store metrics for on-time quotes, restate them with late-arriving quotes, and return the restated rows."""
    quotes = read_table(spark, tables, "quotes")
    store = MetricsStore(spark, create_scratch_folder(spark, "metrics"))
    store.append(window_metrics(quotes.filter(~repairs.is_late_arrival())))
    return upkeep.restate_metrics(
        store, quotes, quotes.filter(repairs.is_late_arrival())
    )


RESTATED_METRICS_SQL = f"""
WITH {METRIC_TABLES_SQL},
on_time AS (WITH {_ON_TIME_TABLES_SQL} FROM metrics),
touched AS (
  SELECT DISTINCT symbol, time_bucket(to_minutes(1), polled_at) - to_minutes(back) AS window_start
  FROM keyed, range(-1, 5) steps(back) WHERE landed_at > polled_at + to_minutes(15))
SELECT metrics.*, if(on_time.symbol IS NULL, 'inserted', 'updated') AS merge_action
FROM metrics JOIN touched USING (symbol, window_start) LEFT JOIN on_time USING (symbol, window_start)"""


def nightly_restate_and_compact(spark: SparkSession, tables: str) -> DataFrame:
    """Publish on-time metrics, run the end-of-day job with late quotes, and return the dashboard's data points."""
    quotes = read_table(spark, tables, "quotes")
    base_dir = create_scratch_folder(spark, "home")
    store = MetricsStore(spark, f"{base_dir}/metrics")
    alert_log = AlertLog(spark, f"{base_dir}/alerts")
    dashboard = Dashboard(spark, f"{base_dir}/dashboard")
    on_time_quotes = quotes.filter(~repairs.is_late_arrival())
    store.append(filter_closed_windows(window_metrics(on_time_quotes), on_time_quotes))
    dashboard.follow(store, TRIGGER_ONCE).awaitTermination()
    alert_log.append(alert_history(store.read()), batch_id=0)

    run_end_of_day(
        quotes, quotes.filter(repairs.is_late_arrival()), store, dashboard, alert_log
    )
    return (
        dashboard.points()
        .join(alert_log.states(), store.keys, "left")
        .fillna("none", "alert_state")
    )


RESTATED_POINTS_SQL = f"""
WITH {METRIC_TABLES_SQL}, {JUDGED_METRICS_SQL},
on_time AS (
  WITH {_ON_TIME_TABLES_SQL}, {JUDGED_METRICS_SQL}
  SELECT symbol, window_start, volatility_alert AS at_first FROM judged WHERE window_end <= (FROM watermark))
SELECT symbol, window_start, avg_price, price_volatility, price_pct_change,
       ['none', 'raised', 'withdrawn', 'kept'][1 + volatility_alert + 2 * coalesce(at_first, 0)] AS alert_state
FROM judged LEFT JOIN on_time USING (symbol, window_start) WHERE window_end <= (FROM watermark)"""


def backfill_missed_polls(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill each minute in which a symbol's poll was missed with the latest bar available at that time."""
    return repairs.backfill_polls(
        read_table(spark, tables, "quotes"), read_table(spark, tables, "bars")
    )


BACKFILLED_POLLS_SQL = f"""
WITH polls AS (
  SELECT DISTINCT symbol, time_bucket(to_minutes(1), polled_at) AS polled_at
  FROM quotes WHERE symbol IS NOT NULL AND polled_at IS NOT NULL),
spans AS (SELECT symbol, min(polled_at) AS first_poll, max(polled_at) AS last_poll FROM polls GROUP BY ALL),
missed AS (
  SELECT symbol, polled_at
  FROM spans JOIN (SELECT DISTINCT polled_at FROM polls) ON polled_at BETWEEN first_poll AND last_poll
  EXCEPT FROM polls),
history AS (
  SELECT replace(ticker, '^', '') AS symbol, * FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY ticker) = 1)
SELECT m.symbol, polled_at, bar_time, {BAR_VALUES_SQL}
FROM missed m ASOF JOIN history h ON m.symbol = h.symbol AND polled_at > bar_time
WHERE bar_time > polled_at - to_hours(168)"""
