"""End-to-end and single-step query plans for the leaderboard and other per-window comparisons of symbols."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions import prices
from tickloom.jobs.report import Report
from tickloom.operators import alerts, hindsight, summary
from tickloom.plans.common import (
    BOARD_COLUMNS_SQL,
    DIRECTION_SQL,
    JUDGED_METRICS_SQL,
    METRIC_TABLES_SQL,
    compute_all_metrics,
    board_tables_sql,
    compute_closed_metrics,
    label_sql,
    metric_tables_sql,
    create_metrics_store,
    utc_date_sql,
)
from tickloom.sources.tables import read_table
from tickloom.workspace import materialize, create_scratch_folder

_BOARD_TABLES_SQL = f"{METRIC_TABLES_SQL}, {board_tables_sql()}"


def market_dashboard_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write closed-window metrics to a store, publish all dashboard tables from it, and return the leaderboard."""
    report = Report(spark, create_scratch_folder(spark, "report"))
    report.publish(create_metrics_store(spark, tables))
    return report.summary().drop("time_label")


def market_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Build the leaderboard for the latest closed window directly from the quotes."""
    return summary.build_leaderboard(latest_window(spark, tables))


MARKET_SUMMARY_SQL = (
    f"WITH {_BOARD_TABLES_SQL} SELECT {BOARD_COLUMNS_SQL}, direction FROM board"
)


def dashboard_for_range(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the dashboard tables for the full history and for each reporting day, and return their matrices."""
    report = Report(spark, create_scratch_folder(spark, "report"))
    report.publish(create_metrics_store(spark, tables), by_day=True)
    return report.captioned_matrices()


RANGE_MATRICES_SQL = f"""
WITH {METRIC_TABLES_SQL},
ranged AS (SELECT *, unnest(['all', {label_sql("window_start", "%Y-%m-%d")}]) AS range_name FROM closed),
places AS (
  FROM (SELECT DISTINCT range_name, symbol FROM ranged)
  JOIN (SELECT DISTINCT range_name, window_start FROM ranged) USING (range_name))
SELECT range_name, symbol, {label_sql("min(window_start)", "%Y-%m-%d %H:%M")} AS first_label,
       {label_sql("max(window_start)", "%Y-%m-%d %H:%M")} AS last_label,
       list(avg_price ORDER BY window_start) AS prices, list(price_pct_change ORDER BY window_start) AS changes
FROM places LEFT JOIN ranged USING (range_name, symbol, window_start) GROUP BY range_name, symbol"""


def dashboard_refresh_history(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the point-in-time leaderboard for each 5-minute refresh, using only quotes that had arrived by then."""
    return hindsight.refresh_history(read_table(spark, tables, "quotes"))


_KNOWN_QUOTES_SQL = """(
  SELECT {'at': refreshed_at, 'name': symbol} AS symbol, polled_at, close_price
  FROM quotes JOIN (
    SELECT DISTINCT time_bucket(to_minutes(5), landed_at) + to_minutes(5) AS refreshed_at
    FROM quotes WHERE symbol IS NOT NULL AND polled_at IS NOT NULL) ON landed_at < refreshed_at
  WHERE quotes.symbol IS NOT NULL)"""

REFRESH_HISTORY_SQL = f"""
WITH {metric_tables_sql(_KNOWN_QUOTES_SQL)},
progress AS (SELECT symbol['at'] AS refreshed_at, max(polled_at) AS newest FROM keyed GROUP BY ALL),
shown AS (
  SELECT refreshed_at, symbol['name'] AS symbol, window_start, avg_price, price_pct_change, price_volatility
  FROM metrics JOIN progress ON metrics.symbol['at'] = refreshed_at WHERE window_end <= newest - to_minutes(15)
  QUALIFY window_start = max(window_start) OVER (PARTITION BY refreshed_at))
SELECT *, (price_volatility - quantile_cont(price_volatility, 0.9) OVER (PARTITION BY refreshed_at) > 1e-9)::INT
         AS volatility_alert
FROM shown"""


def watchlist_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Build a leaderboard with volatility alerts for each watchlist."""
    leaderboards = summary.watchlist_summaries(
        _read_latest_closed_metrics(spark, tables),
        read_table(spark, tables, "watchlists"),
    )
    return leaderboards.drop("direction")


WATCHLIST_SUMMARIES_SQL = f"""
WITH {METRIC_TABLES_SQL},
listed AS (
  FROM (SELECT DISTINCT list_id, replace(ticker, '^', '') AS symbol FROM watchlists) JOIN closed USING (symbol)),
{board_tables_sql("listed", "PARTITION BY list_id")}
SELECT list_id, {BOARD_COLUMNS_SQL} FROM board"""


def latest_metrics_per_symbol(spark: SparkSession, tables: str) -> DataFrame:
    """Return each symbol's latest closed-window metrics and their lag, including symbols not on the leaderboard."""
    return summary.metrics_lag(_read_latest_closed_metrics(spark, tables))


LATEST_METRICS_SQL = f"""
WITH {METRIC_TABLES_SQL}
SELECT *, (epoch_us(max(window_start) OVER ()) - epoch_us(window_start)) // 60000000 AS minutes_behind
FROM closed QUALIFY window_start = max(window_start) OVER (PARTITION BY symbol)"""


def top_movers_per_window(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five gainers and top five losers in each window."""
    return summary.top_movers(compute_all_metrics(spark, tables))


TOP_MOVERS_SQL = f"""
WITH {METRIC_TABLES_SQL}
SELECT window_start, if(price_pct_change > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY window_start, side ORDER BY abs(price_pct_change) DESC, symbol)::INT
         AS mover_rank,
       symbol, price_pct_change
FROM metrics WHERE price_pct_change <> 0 QUALIFY mover_rank <= 5"""


def market_breadth(spark: SparkSession, tables: str) -> DataFrame:
    """Count the symbols that moved up, moved down or stayed flat in each window."""
    return summary.market_breadth(compute_all_metrics(spark, tables))


MARKET_BREADTH_SQL = f"""
WITH {METRIC_TABLES_SQL}
SELECT window_start, count(*) FILTER (price_pct_change > 0) AS up_count,
       count(*) FILTER (price_pct_change < 0) AS down_count, count(*) FILTER (price_pct_change = 0) AS flat_count,
       count(*) FILTER (price_pct_change IS NULL) AS unknown_count, median(price_pct_change) AS median_change
FROM metrics GROUP BY ALL"""


def exchange_metrics_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate metrics by exchange and day, with subtotals and a grand total."""
    return summary.exchange_rollup(
        compute_all_metrics(spark, tables), read_table(spark, tables, "instruments")
    )


EXCHANGE_ROLLUP_SQL = f"""
WITH {METRIC_TABLES_SQL},
placed AS (
  SELECT metrics.*, coalesce(exchange_code, 'unknown') AS exchange_code, {utc_date_sql("window_start")} AS window_date
  FROM metrics LEFT JOIN instruments USING (symbol))
SELECT exchange_code, window_date, count(DISTINCT symbol) AS symbol_count, count(*) AS window_count,
       count(*) FILTER (price_pct_change > 0) AS up_count, count(*) FILTER (price_pct_change < 0) AS down_count,
       avg(100 * price_volatility / nullif(avg_price, 0)) FILTER (avg_price > 0) AS mean_volatility_pct
FROM placed GROUP BY CUBE (exchange_code, window_date) HAVING count(*) > 0"""


def latest_window_start(spark: SparkSession, tables: str) -> DataFrame:
    """Return the start time of the latest closed window."""
    return summary.latest_window_start(latest_window(spark, tables))


LATEST_WINDOW_START_SQL = (
    f"WITH {METRIC_TABLES_SQL} SELECT max(window_start) AS latest_start FROM closed"
)


def latest_window(spark: SparkSession, tables: str) -> DataFrame:
    """Return the metrics for the latest closed window."""
    return summary.latest_closed_window(read_table(spark, tables, "quotes"))


LATEST_WINDOW_SQL = f"WITH {_BOARD_TABLES_SQL} SELECT * FROM latest"


def rank_movers(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the symbols in the latest closed window by percent change."""
    return summary.rank_movers(latest_window(spark, tables)).orderBy("board_rank")


RANKED_MOVERS_SQL = f"WITH {_BOARD_TABLES_SQL} SELECT * EXCLUDE (volatility_alert, direction) FROM board"


def volatility_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact volatility alert threshold for each closed window."""
    return alerts.volatility_threshold(
        materialize(
            compute_closed_metrics(spark, tables).select(
                "window_start", "price_volatility"
            )
        )
    )


VOLATILITY_THRESHOLDS_SQL = f"""
WITH {METRIC_TABLES_SQL}
SELECT window_start, count(*) AS symbol_count, quantile_cont(price_volatility, 0.9) AS threshold
FROM closed GROUP BY ALL"""


def volatility_alert(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest closed window's metrics with the alert threshold and each symbol's alert flag."""
    return alerts.volatility_alert(latest_window(spark, tables))


LATEST_ALERT_FLAGS_SQL = f"""
WITH {_BOARD_TABLES_SQL}, {JUDGED_METRICS_SQL} SELECT * FROM judged SEMI JOIN latest USING (window_start)"""


def price_direction(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each closed window's price change as up, down or flat."""
    changes = compute_closed_metrics(spark, tables).select(
        "symbol", "window_start", "price_pct_change"
    )
    return changes.withColumn("direction", prices.price_direction("price_pct_change"))


PRICE_DIRECTIONS_SQL = f"""
WITH {METRIC_TABLES_SQL} SELECT symbol, window_start, price_pct_change, {DIRECTION_SQL} AS direction FROM closed"""


def fill_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """Return each instrument's volatility in the latest closed window, filling missing values with 0."""
    instrument_metrics = read_table(spark, tables, "instruments").join(
        latest_window(spark, tables), "symbol", "left"
    )
    return instrument_metrics.select(
        "symbol", prices.fill_volatility("price_volatility").alias("price_volatility")
    )


FILLED_VOLATILITY_SQL = f"""
WITH {_BOARD_TABLES_SQL}
SELECT symbol, coalesce(price_volatility, 0) AS price_volatility FROM instruments LEFT JOIN latest USING (symbol)"""


def _read_latest_closed_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return summary.latest_closed_metrics_per_symbol(read_table(spark, tables, "quotes"))
