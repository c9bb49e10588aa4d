"""Data quality audits of the quote feed: coverage, accuracy, freshness and latency."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.polling import Provider
from tickloom.operators import feed_health, quality
from tickloom.operators.ingest import standby_to_quotes
from tickloom.plans.common import TIMED_QUOTES_SQL, TIMED_STANDBY_SQL, utc_date_sql
from tickloom.sources.tables import read_table


def distinct_symbols(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct symbols in the quote store."""
    return feed_health.distinct_symbols(read_table(spark, tables, "quotes"))


DISTINCT_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM quotes WHERE symbol IS NOT NULL"


def symbol_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """List the symbols in the quote store with their quote counts and time coverage."""
    return feed_health.symbol_catalog(
        read_table(spark, tables, "quotes"), read_table(spark, tables, "instruments")
    )


SYMBOL_CATALOG_SQL = f"""
SELECT symbol, count(*) AS quote_count, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
       count(DISTINCT {utc_date_sql("polled_at")}) AS day_count, exchange_code, title
FROM quotes LEFT JOIN instruments USING (symbol) WHERE symbol IS NOT NULL GROUP BY ALL"""


def reconcile_quotes_with_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile quotes with the provider's bar history, counting each symbol's matches and its mismatches by reason."""
    return quality.reconcile_with_bars(
        read_table(spark, tables, "quotes"), read_table(spark, tables, "bars")
    )


RECONCILIATION_SQL = f"""
WITH {TIMED_QUOTES_SQL},
history AS (SELECT replace(ticker, '^', '') AS symbol, bar_time, coalesce(close_price, 'NaN') AS close_price FROM bars),
verdicts AS (
  SELECT symbol, CASE
    WHEN bar_time IS NULL THEN 'unreadable'
    WHEN NOT EXISTS (FROM history h WHERE h.symbol = q.symbol AND h.bar_time = q.bar_time) THEN 'no_bar'
    WHEN polled_at IS NULL OR polled_at < bar_time + to_minutes(1) THEN 'unfinished'
    WHEN EXISTS (FROM history h WHERE h.symbol = q.symbol AND h.bar_time = q.bar_time
                                  AND h.close_price = coalesce(q.close_price, 'NaN')) THEN 'equal'
    ELSE 'different' END AS verdict
  FROM timed q WHERE symbol IS NOT NULL)
SELECT symbol, verdict, count(*) AS quote_count FROM verdicts GROUP BY ALL"""


def stale_quote_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count stale quotes inside and outside trading hours to distinguish stalled feeds from closed markets."""
    return feed_health.stale_quotes(
        read_table(spark, tables, "quotes"),
        Provider.from_tables(spark, tables).listings,
    )


STALE_QUOTES_SQL = f"""
WITH {TIMED_QUOTES_SQL},
marked AS (
  SELECT symbol, timezone(zone_name, polled_at) AS local_time, bar_time < polled_at - to_minutes(5) AS is_stale,
         isodow(local_time) <= 5 AND hour(local_time) * 60 + minute(local_time) BETWEEN opens_minute
                                                                                AND closes_minute - 1 AS in_hours
  FROM timed JOIN instruments USING (symbol) JOIN exchanges USING (exchange_code) WHERE polled_at IS NOT NULL)
SELECT symbol, local_time::DATE AS local_date, count(*) AS quote_count, count(*) FILTER (in_hours) AS in_hours_count,
       count(*) FILTER (is_stale) AS stale_count, count(*) FILTER (in_hours AND is_stale) AS stale_in_hours_count
FROM marked GROUP BY ALL"""


def late_quote_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the late quotes the metrics stream would drop with watermark delays of 5, 15 and 60 minutes."""
    return feed_health.count_late_drops(read_table(spark, tables, "quotes"))


LATENESS_LOSSES_SQL = """
WITH batched AS (
  SELECT *, time_bucket(to_minutes(5), landed_at) AS batch
  FROM quotes WHERE symbol IS NOT NULL AND polled_at IS NOT NULL),
progress AS (
  SELECT batch, max(max(polled_at)) OVER (ORDER BY batch ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS newest
  FROM batched GROUP BY batch),
misses AS (
  SELECT delay_minutes, symbol,
         len([ahead FOR ahead IN [1, 2, 3, 4, 5]
              IF time_bucket(to_minutes(1), polled_at) + to_minutes(ahead) <= newest - to_minutes(delay_minutes)])
           AS missed
  FROM batched JOIN progress USING (batch), (VALUES (5), (15), (60)) delays(delay_minutes))
SELECT delay_minutes, symbol, count(*) AS quote_count, count(*) FILTER (missed BETWEEN 1 AND 4) AS partly_late_count,
       count(*) FILTER (missed = 5) AS dropped_count
FROM misses GROUP BY ALL"""


def standby_feed_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each standby quote with the primary feed's price using an as-of join."""
    standby_quotes = standby_to_quotes(read_table(spark, tables, "standby_quotes"))
    return quality.feed_divergence(standby_quotes, read_table(spark, tables, "quotes"))


FEED_DIVERGENCE_SQL = f"""
WITH {TIMED_STANDBY_SQL},
main AS (
  SELECT symbol, polled_at, max(close_price) AS close_price
  FROM quotes WHERE isfinite(close_price) AND close_price > 0 AND polled_at IS NOT NULL GROUP BY ALL)
SELECT s.symbol, s.polled_at, s.close_price AS standby_close,
       CASE WHEN m.polled_at >= s.polled_at - to_minutes(2) THEN m.polled_at END AS primary_polled_at,
       CASE WHEN primary_polled_at IS NOT NULL THEN m.close_price END AS primary_close,
       (standby_close - primary_close) / primary_close * 100 AS gap_pct
FROM standby s ASOF LEFT JOIN main m ON s.symbol = m.symbol AND s.polled_at >= m.polled_at
WHERE s.symbol IS NOT NULL AND s.polled_at IS NOT NULL AND isfinite(s.close_price) AND s.close_price > 0"""


def approx_feed_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of symbols and bars, showing how much polling is redundant."""
    return feed_health.feed_coverage(read_table(spark, tables, "quotes"))


def approx_landing_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate hourly quantiles of ingestion latency (poll to landing), for tuning the allowed lateness."""
    return feed_health.landing_delays(read_table(spark, tables, "quotes"))
