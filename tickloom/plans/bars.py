"""Candles, adjusted prices, and volatility and co-movement statistics from one-minute returns."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.polling import Provider
from tickloom.operators import bars, comovement, returns, risk
from tickloom.plans.common import (
    RETURN_TABLES_SQL,
    TIMED_QUOTES_SQL,
    compute_bar_returns,
    utc_date_sql,
)
from tickloom.sources.tables import read_table

_CORRELATION_SQL = """
  CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
       THEN corr(a.log_return, b.log_return) END"""

_PARTNER_TABLES_SQL = f"""{RETURN_TABLES_SQL},
partners AS (
  SELECT DISTINCT a.ticker AS ticker_a, b.ticker AS ticker_b
  FROM watchlists a JOIN watchlists b ON a.list_id = b.list_id AND a.ticker < b.ticker),
correlations AS (
  SELECT ticker_a, ticker_b, count(*) AS shared_minutes, {_CORRELATION_SQL} AS correlation
  FROM partners JOIN returns a ON a.ticker = ticker_a JOIN returns b ON b.ticker = ticker_b AND b.bar_time = a.bar_time
  GROUP BY ticker_a, ticker_b HAVING shared_minutes >= 30)"""


def bars_from_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate repeated polls of the same bar, keeping the values from the latest poll."""
    return bars.bars_from_quotes(read_table(spark, tables, "quotes"))


BARS_FROM_QUOTES_SQL = f"""
WITH {TIMED_QUOTES_SQL}
SELECT symbol, bar_time, open_price, high_price, low_price, close_price, volume, count(*) OVER bar AS sightings,
       min(polled_at) OVER bar AS first_polled_at, max(polled_at) OVER bar AS last_polled_at
FROM timed WHERE symbol IS NOT NULL AND polled_at IS NOT NULL AND bar_time IS NOT NULL
WINDOW bar AS (PARTITION BY symbol, bar_time)
QUALIFY row_number() OVER (
  PARTITION BY symbol, bar_time
  ORDER BY polled_at DESC, landed_at DESC, open_price DESC NULLS LAST, high_price DESC NULLS LAST,
           low_price DESC NULLS LAST, close_price DESC NULLS LAST, volume DESC NULLS LAST) = 1"""


def daily_candles(spark: SparkSession, tables: str) -> DataFrame:
    """Build daily candles by exchange-local date, with the change from the previous close."""
    provider = Provider.from_tables(spark, tables)
    return bars.daily_candles(provider.bars, provider.listings)


DAILY_CANDLES_SQL = """
WITH candles AS (
  SELECT ticker, timezone(coalesce(zone_name, 'UTC'), bar_time)::DATE AS trade_date,
         arg_min(open_price, bar_time) FILTER (isfinite(open_price)) AS open_price,
         max(high_price) FILTER (isfinite(high_price)) AS high_price,
         min(low_price) FILTER (isfinite(low_price)) AS low_price,
         arg_max(close_price, bar_time) AS close_price, coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS volume,
         sum(close_price * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap, count(*) AS bar_count
  FROM (SELECT DISTINCT * FROM bars WHERE isfinite(close_price) AND close_price > 0)
  LEFT JOIN instruments ON symbol = replace(ticker, '^', '') LEFT JOIN exchanges USING (exchange_code)
  GROUP BY 1, 2)
SELECT *, (close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) - 1) * 100 AS day_change_pct
FROM candles"""


def bar_history_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps in the bar history of otherwise actively traded tickers, as time ranges to backfill."""
    provider = Provider.from_tables(spark, tables)
    return bars.find_history_gaps(provider.bars, provider.listings)


HISTORY_GAPS_SQL = """
WITH minutes AS (
  SELECT DISTINCT ticker, time_bucket(to_minutes(1), bar_time) AS gap_end, epoch_us(gap_end) // 60000000 AS number,
         timezone(coalesce(zone_name, 'UTC'), gap_end)::DATE AS trade_date
  FROM bars LEFT JOIN instruments ON symbol = replace(ticker, '^', '') LEFT JOIN exchanges USING (exchange_code))
SELECT ticker, trade_date, lag(gap_end) OVER in_order + to_minutes(1) AS gap_start, gap_end,
       number - lag(number) OVER in_order - 1 AS missing_minutes,
       count(*) OVER whole_day / (max(number) OVER whole_day - min(number) OVER whole_day + 1) AS day_coverage
FROM minutes
WINDOW whole_day AS (PARTITION BY ticker, trade_date), in_order AS (PARTITION BY ticker, trade_date ORDER BY number)
QUALIFY missing_minutes >= 3 AND day_coverage >= 0.8"""


def adjusted_close_series(spark: SparkSession, tables: str) -> DataFrame:
    """Back-adjust close prices for splits and dividends so that corporate actions don't look like price moves."""
    return bars.adjusted_closes(read_table(spark, tables, "bars"))


ADJUSTED_CLOSES_SQL = """
WITH history AS (
  SELECT DISTINCT *, CASE WHEN isfinite(close_price) AND close_price > 0 THEN close_price END AS price FROM bars),
priced AS (
  SELECT *, lag(price IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY bar_time) AS price_before FROM history),
actions AS (
  SELECT *, CASE WHEN isfinite(stock_splits) AND stock_splits > 0 THEN stock_splits END AS split,
         CASE WHEN dividends > 0 AND dividends < price_before THEN 1 - dividends / price_before END AS kept_share
  FROM priced)
SELECT ticker, bar_time, coalesce(product(split) OVER later, 1) AS split_factor,
       coalesce(product(kept_share) OVER later, 1) AS dividend_factor,
       price * dividend_factor / split_factor AS adjusted_close
FROM actions WINDOW later AS (PARTITION BY ticker ORDER BY bar_time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"""


def realized_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each ticker's daily realized volatility from one-minute returns."""
    return returns.realized_volatility(compute_bar_returns(spark, tables))


REALIZED_VOLATILITY_SQL = f"""
WITH {RETURN_TABLES_SQL}
SELECT ticker, {utc_date_sql("bar_time")} AS bar_date, count(*) AS return_count,
       sqrt(sum(log_return ** 2)) AS realized_volatility, sqrt(sum(least(log_return, 0) ** 2)) AS downside_volatility,
       max(abs(log_return)) AS largest_move
FROM returns GROUP BY ALL"""


def ewma_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exponentially weighted volatility over each ticker's full history."""
    return returns.ewma_volatility(compute_bar_returns(spark, tables))


EWMA_VOLATILITY_SQL = f"""
WITH RECURSIVE {RETURN_TABLES_SQL},
steps AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_time) AS step FROM returns),
variances AS (
  SELECT ticker, bar_time, step, log_return ** 2 AS weighted FROM steps WHERE step = 1
  UNION ALL
  SELECT s.ticker, s.bar_time, s.step, 0.94 * weighted + 0.06 * s.log_return ** 2
  FROM variances v JOIN steps s ON s.ticker = v.ticker AND s.step = v.step + 1)
SELECT ticker, bar_time, sqrt(weighted) AS ewma_volatility FROM variances"""


def intraday_volatility_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute volatility by local time of day for each exchange."""
    return returns.intraday_profile(
        compute_bar_returns(spark, tables), Provider.from_tables(spark, tables).listings
    )


INTRADAY_PROFILE_SQL = f"""
WITH {RETURN_TABLES_SQL},
placed AS (
  SELECT *, timezone(zone_name, bar_time) AS local_time,
         sqrt(avg(log_return ** 2) OVER (PARTITION BY exchange_code)) AS overall
  FROM returns JOIN instruments ON symbol = replace(ticker, '^', '') JOIN exchanges USING (exchange_code))
SELECT exchange_code, ((hour(local_time) * 60 + minute(local_time)) // 15 * 15)::INT AS slot_minute,
       count(*) AS return_count, count(DISTINCT ticker) AS ticker_count, sqrt(avg(log_return ** 2)) AS rms_return,
       rms_return / nullif(max(overall), 0) AS relative_volatility
FROM placed GROUP BY 1, 2"""


def benchmark_beta(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each ticker's daily beta against the benchmark index."""
    return comovement.benchmark_beta(compute_bar_returns(spark, tables))


BENCHMARK_BETA_SQL = f"""
WITH {RETURN_TABLES_SQL}
SELECT a.ticker, {utc_date_sql("bar_time")} AS bar_date, count(*) AS shared_minutes,
       CASE WHEN min(b.log_return) < max(b.log_return) THEN regr_slope(a.log_return, b.log_return) END AS beta,
       {_CORRELATION_SQL} AS correlation
FROM returns a JOIN returns b USING (bar_time) WHERE a.ticker <> '^ALLMKT' AND b.ticker = '^ALLMKT'
GROUP BY 1, 2 HAVING shared_minutes >= 30"""


def watchlist_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise return correlations for tickers that share a watchlist."""
    return comovement.watchlist_correlations(
        compute_bar_returns(spark, tables), read_table(spark, tables, "watchlists")
    )


WATCHLIST_CORRELATIONS_SQL = f"WITH {_PARTNER_TABLES_SQL} SELECT * FROM correlations"


def comovement_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group watched tickers into connected components of the correlation graph."""
    return comovement.comovement_groups(
        compute_bar_returns(spark, tables), read_table(spark, tables, "watchlists")
    )


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE {_PARTNER_TABLES_SQL},
links AS MATERIALIZED (
  SELECT unnest([ticker_a, ticker_b]) AS here, unnest([ticker_b, ticker_a]) AS there
  FROM correlations WHERE correlation >= 0.5 AND '^ALLMKT' NOT IN (ticker_a, ticker_b)),
reach AS (
  SELECT ticker, ticker AS reached FROM returns SEMI JOIN watchlists USING (ticker) WHERE ticker <> '^ALLMKT'
  UNION SELECT ticker, there FROM reach JOIN links ON here = reached)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size FROM reach GROUP BY ALL"""


def watchlist_value_at_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Compute one-minute value at risk (VaR) per day and equal-weighted watchlist, with breaches of the prior day's VaR."""
    return risk.value_at_risk(
        risk.basket_losses(
            compute_bar_returns(spark, tables), read_table(spark, tables, "watchlists")
        )
    )


VALUE_AT_RISK_SQL = f"""
WITH {RETURN_TABLES_SQL},
members AS (
  SELECT *, count(*) OVER (PARTITION BY list_id) AS size
  FROM (SELECT DISTINCT list_id, ticker FROM watchlists SEMI JOIN returns USING (ticker))),
losses AS (
  SELECT list_id, bar_time, -sum(log_return) / size AS loss
  FROM members JOIN returns USING (ticker) GROUP BY list_id, bar_time, size),
daily AS (
  SELECT list_id, {utc_date_sql("bar_time")} AS bar_date, count(*) AS minute_count,
         quantile_cont(loss, 0.95) AS value_at_risk, list(loss ORDER BY loss DESC) AS worst_first
  FROM losses GROUP BY ALL HAVING minute_count >= 30),
compared AS (SELECT *, lag(value_at_risk) OVER (PARTITION BY list_id ORDER BY bar_date) AS earlier FROM daily)
SELECT list_id, bar_date, minute_count, value_at_risk,
       list_avg(worst_first[1:(minute_count + 19) // 20]) AS expected_shortfall,
       CASE WHEN earlier IS NOT NULL THEN len([x FOR x IN worst_first IF x - earlier > 1e-9]) END AS breach_count
FROM compared"""
