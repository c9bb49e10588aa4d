"""Volatility alerts over the full history, including the latest windows that are still open."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import alerts
from tickloom.operators.metrics import window_metrics
from tickloom.operators.quality import split_by_validity
from tickloom.plans.common import (
    CHECKED_QUOTES_SQL,
    JUDGED_METRICS_SQL,
    METRIC_TABLES_SQL,
    compute_all_metrics,
    metric_tables_sql,
)
from tickloom.sources.tables import read_table


def volatility_alert_history(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the dashboard's alert rule to every window, returning one row per alerted symbol and window."""
    return alerts.alert_history(compute_all_metrics(spark, tables))


ALERT_HISTORY_SQL = f"""
WITH {METRIC_TABLES_SQL}, {JUDGED_METRICS_SQL}
SELECT window_start, symbol, price_volatility, threshold, symbol_count FROM judged WHERE volatility_alert = 1"""


def alert_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Merge each symbol's consecutive alerts into episodes."""
    return alerts.alert_episodes(volatility_alert_history(spark, tables))


ALERT_EPISODES_SQL = f"""
WITH {METRIC_TABLES_SQL}, {JUDGED_METRICS_SQL},
alerted AS (
  SELECT *, window_start - to_minutes(row_number() OVER (PARTITION BY symbol ORDER BY window_start)) AS episode
  FROM judged WHERE volatility_alert = 1)
SELECT symbol, min(window_start) AS first_window_start, max(window_start) AS last_window_start,
       count(*) AS window_count, max(price_volatility) AS peak_volatility
FROM alerted GROUP BY symbol, episode"""


def volatility_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Find windows in which a symbol's volatility spikes relative to its own trailing hour."""
    return alerts.volatility_spikes(compute_all_metrics(spark, tables))


VOLATILITY_SPIKES_SQL = f"""
WITH {METRIC_TABLES_SQL}
SELECT symbol, window_start, price_volatility, quantile_cont(price_volatility, 0.9) OVER history AS threshold,
       count(*) OVER history AS history_count
FROM metrics
WINDOW history AS (PARTITION BY symbol ORDER BY epoch(window_start) RANGE BETWEEN 3600 PRECEDING AND 300 PRECEDING)
QUALIFY history_count >= 10 AND price_volatility - threshold > 1e-9"""


def alert_follow_through(spark: SparkSession, tables: str) -> DataFrame:
    """Compare price moves and alert rates 5, 15 and 30 minutes after windows with and without an alert."""
    return alerts.alert_follow_through(compute_all_metrics(spark, tables))


ALERT_FOLLOW_THROUGH_SQL = f"""
WITH {METRIC_TABLES_SQL}, {JUDGED_METRICS_SQL},
earlier AS (SELECT *, unnest([5, 15, 30]) AS horizon_minutes FROM judged WHERE avg_price > 0)
SELECT horizon_minutes, e.volatility_alert, count(*) AS pair_count, avg(l.volatility_alert) AS later_alert_share,
       avg(abs(l.avg_price - e.avg_price) / e.avg_price * 100) AS mean_abs_move_pct
FROM earlier e JOIN judged l ON l.symbol = e.symbol AND l.window_start = e.window_start + to_minutes(horizon_minutes)
WHERE l.avg_price > 0 GROUP BY ALL"""


def bad_quote_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the alerts caused or masked by invalid quotes per symbol, showing the effect of validating quotes first."""
    valid_quotes, _ = split_by_validity(read_table(spark, tables, "quotes"))
    clean_alerts = alerts.alert_history(window_metrics(valid_quotes))
    return alerts.compare_alerts(volatility_alert_history(spark, tables), clean_alerts)


_ALERTED_SQL = f"{JUDGED_METRICS_SQL} SELECT symbol, window_start FROM judged WHERE volatility_alert = 1"

BAD_QUOTE_ALERTS_SQL = f"""
WITH {CHECKED_QUOTES_SQL},
raw AS (WITH {METRIC_TABLES_SQL}, {_ALERTED_SQL}),
clean AS (WITH {metric_tables_sql("(FROM checked WHERE reason IS NULL)")}, {_ALERTED_SQL})
SELECT symbol, count(*) FILTER (raw.symbol = clean.symbol) AS confirmed_count,
       count(*) FILTER (clean.symbol IS NULL) AS spurious_count, count(*) FILTER (raw.symbol IS NULL) AS masked_count
FROM raw FULL JOIN clean USING (symbol, window_start) GROUP BY 1"""


def approx_volatility_thresholds(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each window's alert threshold, for markets where the exact quantile is too expensive."""
    return alerts.approx_thresholds(compute_all_metrics(spark, tables))
