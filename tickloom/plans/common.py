"""Shared query inputs and their equivalent SQL common table expressions (CTEs)."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.metrics import filter_closed_windows, window_metrics
from tickloom.operators.returns import minute_returns
from tickloom.schemas import BAR_VALUE_FIELDS
from tickloom.sources.stores import MetricsStore
from tickloom.sources.tables import read_table
from tickloom.workspace import create_scratch_folder


def metric_tables_sql(
    quotes_table: str = "quotes", length_minutes: int = 5, slide_minutes: int = 1
) -> str:
    """Return CTEs for the ``keyed`` quotes, their sliding ``windows``, all ``metrics`` and the ``closed`` metrics."""
    return f"""
keyed AS (
  SELECT *, CASE WHEN isfinite(close_price) THEN close_price END AS price
  FROM {quotes_table} WHERE symbol IS NOT NULL AND polled_at IS NOT NULL),
windows AS (
  SELECT time_bucket(to_minutes({slide_minutes}), polled_at) - to_minutes(back * {slide_minutes}) AS window_start,
         window_start + to_minutes({length_minutes}) AS window_end, symbol, count(*) AS quote_count,
         avg(price) AS avg_price, if(min(price) < max(price), stddev_samp(price), 0) AS price_volatility
  FROM keyed, range({length_minutes // slide_minutes}) steps(back) GROUP BY 1, symbol),
changes AS (
  SELECT w.*, p.avg_price AS previous_price, (w.avg_price - p.avg_price) / nullif(p.avg_price, 0) * 100 AS change
  FROM windows w JOIN windows p ON w.symbol = p.symbol AND w.window_start = p.window_start + to_minutes({slide_minutes})),
metrics AS (
  SELECT window_start, window_end, symbol, avg_price, price_volatility,
         if(abs(change) < 1e-9, 0, change) AS price_pct_change
  FROM changes),
watermark AS (SELECT max(polled_at) - to_minutes(15) FROM keyed),
closed AS (SELECT * FROM metrics WHERE window_end <= (FROM watermark))"""


def board_tables_sql(metrics_table: str = "closed", partition_clause: str = "") -> str:
    """Return CTEs for the ``latest`` window and its leaderboard (``board``), with an optional ``PARTITION BY`` clause."""
    return f"""
latest AS (SELECT * FROM {metrics_table} QUALIFY window_start = max(window_start) OVER ({partition_clause})),
board AS (
  SELECT *, (price_volatility - quantile_cont(price_volatility, 0.9) OVER ({partition_clause}) > 1e-9)::INT AS volatility_alert,
         row_number() OVER ({partition_clause} ORDER BY price_pct_change DESC NULLS LAST, symbol)::INT AS board_rank,
         {DIRECTION_SQL} AS direction
  FROM latest)"""


def label_sql(timestamp: str, pattern: str) -> str:
    """Return a SQL expression that formats a timestamp in the reporting time zone."""
    return f"strftime(timezone('Asia/Riyadh', {timestamp}), '{pattern}')"


def utc_date_sql(timestamp: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"timezone('UTC', {timestamp})::DATE"


METRIC_TABLES_SQL = metric_tables_sql()
DIRECTION_SQL = "CASE sign(price_pct_change) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END"
BOARD_COLUMNS_SQL = "symbol, window_start, avg_price, price_pct_change, price_volatility, volatility_alert, board_rank"
BAR_VALUES_SQL = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in BAR_VALUE_FIELDS
)

JUDGED_METRICS_SQL = """
judged AS (
  SELECT *, count(*) OVER per_window AS symbol_count, quantile_cont(price_volatility, 0.9) OVER per_window AS threshold,
         (price_volatility - threshold > 1e-9)::INT AS volatility_alert
  FROM metrics WINDOW per_window AS (PARTITION BY window_start))"""

TIMED_QUOTES_SQL = r"""
timed AS (
  SELECT *, CASE WHEN bar_text SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]((0\d|1[0-7]):[0-5]\d|18:00)'
                 THEN timezone('UTC', try_strptime(bar_text[1:19], '%Y-%m-%d %H:%M:%S'))
                      - to_minutes(if(bar_text[20] = '-', -1, 1) * (bar_text[21:22]::INT * 60 + bar_text[24:25]::INT))
            END AS bar_time
  FROM quotes)"""

CHECKED_QUOTES_SQL = f"""{TIMED_QUOTES_SQL},
checked AS (
  SELECT * EXCLUDE (bar_time), CASE
    WHEN symbol IS NULL OR symbol = '' OR polled_at IS NULL THEN 'missing_key'
    WHEN bar_time IS NULL THEN 'bad_bar_time'
    WHEN len([p FOR p IN [open_price, high_price, low_price, close_price] IF isfinite(p) AND p > 0]) < 4
      THEN 'bad_price'
    WHEN open_price NOT BETWEEN low_price AND high_price OR close_price NOT BETWEEN low_price AND high_price
      THEN 'bad_range'
    WHEN volume < 0 THEN 'bad_volume' END AS reason
  FROM timed)"""

# Resolve local times around DST changes with the previous day's UTC offset, unless only the next day's round-trips.
TIMED_STANDBY_SQL = """
zoned_standby AS (
  SELECT standby_quotes.*, coalesce(name, 'UTC') AS zone_name,
         timezone(zone_name, polled_local - to_hours(24)) + to_hours(24) AS by_old_offset,
         timezone(zone_name, polled_local + to_hours(24)) - to_hours(24) AS by_new_offset
  FROM standby_quotes LEFT JOIN pg_timezone_names() ON name = host_zone),
standby AS (
  SELECT *, if(timezone(zone_name, by_old_offset) <> polled_local AND timezone(zone_name, by_new_offset) = polled_local,
               by_new_offset, by_old_offset) AS polled_at
  FROM zoned_standby)"""

RETURN_TABLES_SQL = """
closes AS (SELECT DISTINCT ticker, bar_time, close_price FROM bars WHERE isfinite(close_price) AND close_price > 0),
all_returns AS (
  SELECT c.ticker, c.bar_time, ln(c.close_price / p.close_price) AS log_return
  FROM closes c JOIN closes p ON c.ticker = p.ticker AND c.bar_time = p.bar_time + to_minutes(1)),
returns AS (SELECT * FROM all_returns WHERE abs(log_return) <= 0.05)"""


def compute_all_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute metrics for all quotes, including the latest windows that are still open."""
    return window_metrics(read_table(spark, tables, "quotes"))


def compute_closed_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the closed-window metrics that a streaming query over all quotes would have emitted."""
    quotes = read_table(spark, tables, "quotes")
    return filter_closed_windows(window_metrics(quotes), quotes)


def create_metrics_store(spark: SparkSession, tables: str) -> MetricsStore:
    """Create a store populated with the closed metrics."""
    store = MetricsStore(spark, create_scratch_folder(spark, "metrics"))
    store.append(compute_closed_metrics(spark, tables))
    return store


def compute_bar_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Compute one-minute returns for all bars, excluding implausibly large outliers."""
    return minute_returns(read_table(spark, tables, "bars"))
