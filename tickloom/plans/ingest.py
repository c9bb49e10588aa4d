"""End-to-end and single-step query plans for polling the provider and combining quote feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions import symbols
from tickloom.jobs.polling import Provider, poll_and_land
from tickloom.operators import ingest, watchlists
from tickloom.plans.common import BAR_VALUES_SQL, TIMED_STANDBY_SQL
from tickloom.schemas import QUOTES_SCHEMA, conform_to_schema
from tickloom.sources.stores import QuoteStore
from tickloom.sources.tables import read_table
from tickloom.workspace import create_scratch_folder

POLL_TABLES_SQL = f"""
poll AS (SELECT max(bar_time) + to_minutes(1) FROM bars),
zoned AS (
  SELECT b.*, replace(ticker, '^', '') AS symbol, timezone(coalesce(zone_name, 'UTC'), bar_time) AS local_time,
         (epoch_us(local_time) - epoch_us(bar_time)) // 60000000 AS ahead
  FROM bars b LEFT JOIN instruments i ON i.symbol = replace(ticker, '^', '') LEFT JOIN exchanges USING (exchange_code)),
described AS (
  SELECT ticker, bar_time, symbol,
         strftime(local_time, '%Y-%m-%d %H:%M:%S')
           || printf('%s%02d:%02d', if(ahead < 0, '-', '+'), abs(ahead) // 60, abs(ahead) % 60) AS bar_text,
         {BAR_VALUES_SQL}
  FROM zoned),
history AS (
  SELECT DISTINCT * FROM described
  WHERE ticker IN (SELECT ticker FROM watchlists) AND bar_time > (FROM poll) - to_hours(168)),
landed AS (
  SELECT symbol, (FROM poll) AS polled_at, * EXCLUDE (ticker, bar_time, symbol)
  FROM history QUALIFY bar_time = max(bar_time) OVER (PARTITION BY ticker))"""


def poll_and_land_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Poll once just after the latest bar, write to an empty quote store, and return the store's contents."""
    provider = Provider.from_tables(spark, tables)
    watchlists_df = read_table(spark, tables, "watchlists")
    store = QuoteStore(spark, create_scratch_folder(spark, "quotes"))
    poll_and_land(provider, watchlists_df, ingest.next_poll_time(provider.bars), store)
    return store.read()


LANDED_POLL_SQL = f"WITH {POLL_TABLES_SQL} SELECT * FROM landed"


def watched_bar_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the last seven days of deduplicated bars for watched tickers, with symbol and exchange-local time text."""
    provider = Provider.from_tables(spark, tables)
    recent_bars = ingest.filter_lookback(
        provider.bars, ingest.next_poll_time(provider.bars)
    )
    watched_bars = ingest.filter_watched_bars(
        ingest.deduplicate_bars(recent_bars), read_table(spark, tables, "watchlists")
    )
    return ingest.with_symbol_and_bar_text(watched_bars, provider.listings)


WATCHED_BAR_HISTORY_SQL = f"WITH {POLL_TABLES_SQL} SELECT * FROM history"


def missing_symbols(spark: SparkSession, tables: str) -> DataFrame:
    """Return watched tickers with no bar in the last seven days, so that watchlists can be corrected."""
    bars = read_table(spark, tables, "bars")
    return ingest.find_missing_symbols(
        bars, read_table(spark, tables, "watchlists"), ingest.next_poll_time(bars)
    )


MISSING_SYMBOLS_SQL = """
SELECT ticker, count(DISTINCT list_id) AS list_count, last_bar_time
FROM watchlists LEFT JOIN (SELECT ticker, max(bar_time) AS last_bar_time FROM bars GROUP BY ALL) USING (ticker)
WHERE ticker IS NOT NULL
  AND coalesce(last_bar_time <= (SELECT max(bar_time) + to_minutes(1) - to_hours(168) FROM bars), true)
GROUP BY ALL"""


def watchlist_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest a ticker for each watchlist entry that matches no recent bars and looks like a typo."""
    return watchlists.corrections(
        read_table(spark, tables, "watchlists"), lookback_filter(spark, tables)
    )


WATCHLIST_CORRECTIONS_SQL = """
WITH live AS (
  SELECT DISTINCT ticker FROM bars WHERE bar_time > (SELECT max(bar_time) + to_minutes(1) - to_hours(168) FROM bars)),
spellings AS (
  SELECT ticker, upper(trim(replace(array_to_string(
           [CASE WHEN ord(c) BETWEEN 65281 AND 65374 THEN chr(ord(c) - 65248) WHEN ord(c) = 12288 THEN ' ' ELSE c END
            FOR c IN split(ticker, '')], ''), '^', ''), ' ')) AS spelling
  FROM (FROM live UNION SELECT ticker FROM watchlists))
SELECT list_id, typed.ticker, min(meant.ticker) AS suggestion, count(DISTINCT meant.ticker) AS candidate_count
FROM watchlists ANTI JOIN live USING (ticker) JOIN spellings typed USING (ticker)
JOIN (FROM spellings SEMI JOIN live USING (ticker)) meant USING (spelling) GROUP BY ALL"""


def symbol_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Return watched tickers that map to the same symbol, where their mixed prices cause persistent false volatility."""
    return watchlists.find_symbol_collisions(
        read_table(spark, tables, "watchlists"), lookback_filter(spark, tables)
    )


SYMBOL_COLLISIONS_SQL = f"""
WITH {POLL_TABLES_SQL}
SELECT symbol, ticker, count(*) OVER (PARTITION BY symbol) AS ticker_count, max(bar_time) AS bar_time,
       arg_max_null(close_price, bar_time) AS close_price
FROM history GROUP BY symbol, ticker QUALIFY ticker_count > 1"""


def union_quote_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Union the primary and standby feeds, with timestamps in UTC and NaN replaced by null."""
    standby = ingest.standby_to_quotes(read_table(spark, tables, "standby_quotes"))
    combined = ingest.union_labelled_feeds(
        primary=read_table(spark, tables, "quotes"), standby=standby
    )
    return ingest.replace_nan_with_null(combined).select(
        "feed", *QUOTES_SCHEMA.names, "capital_gains", "landed_at"
    )


STACKED_FEEDS_SQL = f"""
WITH {TIMED_STANDBY_SQL}
SELECT feed, symbol, polled_at, bar_text, {BAR_VALUES_SQL},
       if(isnan(capital_gains), NULL, capital_gains) AS capital_gains, landed_at
FROM (SELECT 'primary' AS feed, * FROM quotes UNION ALL BY NAME SELECT 'standby' AS feed, * FROM standby)"""


def union_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Union both feeds under the base quote schema, with values unchanged, for writing to a single store."""
    standby = ingest.standby_to_quotes(read_table(spark, tables, "standby_quotes"))
    return conform_to_schema(
        ingest.union_quotes(read_table(spark, tables, "quotes"), standby), QUOTES_SCHEMA
    )


ALL_QUOTES_SQL = f"""
WITH {TIMED_STANDBY_SQL} SELECT {", ".join(QUOTES_SCHEMA.names)} FROM (FROM quotes UNION ALL BY NAME FROM standby)"""


def land_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Write all quotes to a store partitioned by symbol and read them back."""
    store = QuoteStore(spark, create_scratch_folder(spark, "quotes"))
    store.append(read_table(spark, tables, "quotes"))
    return store.read()


QUOTE_FIELDS_SQL = "SELECT * EXCLUDE (landed_at) FROM quotes"


def select_symbols(spark: SparkSession, tables: str) -> DataFrame:
    """Return the bars for tickers on any watchlist."""
    return ingest.filter_watched_bars(
        read_table(spark, tables, "bars"), read_table(spark, tables, "watchlists")
    )


WATCHED_BARS_SQL = "SELECT * FROM bars WHERE ticker IN (SELECT ticker FROM watchlists)"


def lookback_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Return the bars within the lookback period of a poll made just after the latest bar."""
    bars = read_table(spark, tables, "bars")
    return ingest.filter_lookback(bars, ingest.next_poll_time(bars))


RECENT_BARS_SQL = "SELECT * FROM bars WHERE bar_time > (SELECT max(bar_time) + to_minutes(1) - to_hours(168) FROM bars)"


def latest_bar(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest bar for each ticker."""
    return ingest.get_latest_bars(read_table(spark, tables, "bars"))


LATEST_BAR_SQL = "SELECT DISTINCT * FROM bars QUALIFY bar_time = max(bar_time) OVER (PARTITION BY ticker)"


def stamp_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each bar to a quote with a poll time just after the latest bar."""
    provider = Provider.from_tables(spark, tables)
    return ingest.bars_to_quotes(
        provider.bars, provider.listings, ingest.next_poll_time(provider.bars)
    )


STAMPED_BARS_SQL = f"""
WITH {POLL_TABLES_SQL} SELECT symbol, (FROM poll) AS polled_at, * EXCLUDE (ticker, bar_time, symbol) FROM described"""


def bar_time_text(spark: SparkSession, tables: str) -> DataFrame:
    """Format each bar's timestamp as text in its exchange's time zone."""
    provider = Provider.from_tables(spark, tables)
    return ingest.with_symbol_and_bar_text(provider.bars, provider.listings).select(
        "ticker", "bar_time", "bar_text"
    )


BAR_TIME_TEXT_SQL = (
    f"WITH {POLL_TABLES_SQL} SELECT ticker, bar_time, bar_text FROM described"
)


def clean_symbol(spark: SparkSession, tables: str) -> DataFrame:
    """Map each distinct ticker in the bars table to the symbol it is stored under."""
    tickers = read_table(spark, tables, "bars").select("ticker").distinct()
    return tickers.withColumn("symbol", symbols.clean_symbol(col("ticker")))


TICKER_SYMBOLS_SQL = (
    "SELECT DISTINCT ticker, replace(ticker, '^', '') AS symbol FROM bars"
)


def ingest_time_utc(spark: SparkSession, tables: str) -> DataFrame:
    """Return standby quotes with poll times converted from the host's local time to UTC."""
    standby = ingest.standby_to_quotes(read_table(spark, tables, "standby_quotes"))
    return standby.select("symbol", "polled_at", "close_price")


STANDBY_POLL_TIMES_SQL = (
    f"WITH {TIMED_STANDBY_SQL} SELECT symbol, polled_at, close_price FROM standby"
)
