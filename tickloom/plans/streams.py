"""Query plans that run each streaming job over all archived quotes and return the output it wrote."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.jobs.dashboard import Dashboard
from tickloom.jobs.service import Service
from tickloom.jobs.watch import watch
from tickloom.operators.ingest import standby_to_quotes
from tickloom.operators.metrics import flatten_window, window_prices
from tickloom.plans.common import (
    BOARD_COLUMNS_SQL,
    JUDGED_METRICS_SQL,
    METRIC_TABLES_SQL,
    TIMED_STANDBY_SQL,
    board_tables_sql,
    metric_tables_sql,
    create_metrics_store,
    utc_date_sql,
)
from tickloom.plans.ingest import POLL_TABLES_SQL
from tickloom.schemas import LANDED_QUOTES_SCHEMA, METRICS_SCHEMA, QUOTES_SCHEMA
from tickloom.sources.alert_log import AlertLog
from tickloom.sources.stores import MetricsStore, QuoteStore
from tickloom.sources.tables import read_table, stream_table
from tickloom.sources.versioned import VersionedTable
from tickloom.streaming import extremes, feeds, metrics, watermarks
from tickloom.streaming.replay import (
    assign_bounded_batches,
    assign_daily_batches,
    assign_equal_batches,
    replay,
)
from tickloom.streaming.runner import TRIGGER_ONCE
from tickloom.streaming.sinks import start_parquet_log
from tickloom.workspace import create_scratch_folder

_PRICE_POINT_COLUMNS = ("symbol", "polled_at", "close_price")


def stream_raw_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Stream quotes to the console and return all emitted rows."""
    return _collect_view_output(spark, tables, "raw", QUOTES_SCHEMA)


def stream_window_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Stream metrics to the console as each window closes and return all emitted rows."""
    return _collect_view_output(spark, tables, "metrics", METRICS_SCHEMA)


def stream_metrics_to_store(spark: SparkSession, tables: str) -> DataFrame:
    """Stream closed-window metrics to a store partitioned by symbol, restarting the query after each batch."""
    store = MetricsStore(spark, create_scratch_folder(spark, "metrics"))
    _replay_by_poll_time(
        spark,
        tables,
        lambda quotes: metrics.start_metrics_writer(quotes, store, TRIGGER_ONCE),
    )
    return store.read()


def stream_metrics_late_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Replay quotes in daily batches by arrival time, so that late quotes only count toward open windows."""
    store = MetricsStore(spark, create_scratch_folder(spark, "metrics"))
    archive = read_table(spark, tables, "quotes").select(
        *_PRICE_POINT_COLUMNS, "landed_at"
    )
    replay(
        archive,
        assign_daily_batches("landed_at"),
        lambda quotes: metrics.start_metrics_writer(quotes, store, TRIGGER_ONCE),
    )
    return store.read()


METRICS_AS_LANDED_SQL = f"""
WITH {METRIC_TABLES_SQL},
delivered AS (SELECT *, {utc_date_sql("landed_at")} AS delivery FROM keyed),
progress AS (
  SELECT delivery, max(max(polled_at)) OVER (ORDER BY delivery ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS newest
  FROM delivered GROUP BY delivery),
counted AS (
  SELECT time_bucket(to_minutes(1), polled_at) + to_minutes(ahead) AS window_end, symbol, avg(price) AS avg_price,
         coalesce(stddev_samp(price), 0) AS price_volatility
  FROM delivered JOIN progress USING (delivery), range(1, 6) steps(ahead)
  WHERE newest IS NULL OR window_end > newest - to_minutes(15) GROUP BY ALL),
compared AS (
  SELECT w.*, (w.avg_price - p.avg_price) / nullif(p.avg_price, 0) * 100 AS change
  FROM counted w JOIN counted p ON w.symbol = p.symbol AND w.window_end = p.window_end + to_minutes(1))
SELECT window_end - to_minutes(5) AS window_start, * EXCLUDE (change),
       if(abs(change) < 1e-9, 0, change) AS price_pct_change
FROM compared WHERE window_end <= (FROM watermark)"""


def live_dashboard_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh the dashboard after each batch is written to the metrics store and return the final leaderboard."""
    store = MetricsStore(spark, create_scratch_folder(spark, "metrics"))
    dashboard = Dashboard(spark, create_scratch_folder(spark, "dashboard"))

    def write_and_refresh(quotes: DataFrame) -> StreamingQuery:
        metrics.start_metrics_writer(quotes, store, TRIGGER_ONCE).awaitTermination()
        return dashboard.follow(store, TRIGGER_ONCE)

    _replay_by_poll_time(spark, tables, write_and_refresh)
    return dashboard.summary().drop("direction", "time_label")


LEADERBOARD_SQL = f"WITH {METRIC_TABLES_SQL}, {board_tables_sql()} SELECT {BOARD_COLUMNS_SQL} FROM board"


def poll_to_live_dashboard(spark: SparkSession, tables: str) -> DataFrame:
    """Run the service end to end once on a store seeded with the archived quotes and return the leaderboard."""
    archive = read_table(spark, tables, "quotes")
    service = Service(spark, tables, create_scratch_folder(spark, "service"))
    service.quotes.append(archive)
    service.run_once()
    return service.dashboard.summary().drop("direction", "time_label")


LEADERBOARD_AFTER_POLL_SQL = f"""
WITH {POLL_TABLES_SQL}, {metric_tables_sql("(FROM quotes UNION ALL BY NAME FROM landed)")}, {board_tables_sql()}
SELECT {BOARD_COLUMNS_SQL} FROM board"""


def stream_provisional_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a table of all windows, including open ones, by upserting those updated in each batch."""
    table = metrics.provisional_table(
        spark, create_scratch_folder(spark, "provisional")
    )
    _replay_by_poll_time(
        spark,
        tables,
        lambda quotes: metrics.start_provisional_windows(quotes, table, TRIGGER_ONCE),
    )
    return table.read()


ALL_WINDOWS_SQL = f"WITH {METRIC_TABLES_SQL} SELECT * FROM windows"


def stream_volatility_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Append volatility alerts to a log as windows close."""
    alert_log = AlertLog(spark, create_scratch_folder(spark, "alerts"))
    _replay_by_poll_time(
        spark,
        tables,
        lambda quotes: metrics.start_volatility_alerts(quotes, alert_log, TRIGGER_ONCE),
    )
    return alert_log.read()


CLOSED_ALERTS_SQL = f"""
WITH {METRIC_TABLES_SQL}, {JUDGED_METRICS_SQL}
SELECT window_start, symbol, price_volatility, threshold
FROM judged WHERE volatility_alert = 1 AND window_end <= (FROM watermark)"""


def stream_dedup_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the quote stream and append the result to a clean store."""
    store = QuoteStore(spark, create_scratch_folder(spark, "quotes"))
    feeds.start_clean_store(
        stream_table(spark, tables, "quotes", QUOTES_SCHEMA), store, TRIGGER_ONCE
    ).awaitTermination()
    return store.read()


DISTINCT_QUOTES_SQL = """
SELECT DISTINCT * EXCLUDE (landed_at) FROM quotes WHERE symbol IS NOT NULL AND polled_at IS NOT NULL"""


def stream_latest_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a table of the latest quote per symbol while replaying quotes in arrival order."""
    table = feeds.latest_quotes_table(spark, create_scratch_folder(spark, "latest"))
    archive = read_table(spark, tables, "quotes").select(
        feeds.LATEST_QUOTES_SCHEMA.names
    )
    batches = assign_equal_batches(archive, "landed_at")
    replay(
        archive,
        batches,
        lambda quotes: feeds.start_latest_quotes(quotes, table, TRIGGER_ONCE),
        LANDED_QUOTES_SCHEMA,
    )
    return table.read()


LATEST_QUOTES_SQL = """
SELECT symbol, polled_at, landed_at, close_price, volume, bar_text
FROM quotes WHERE symbol IS NOT NULL AND polled_at IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY symbol
  ORDER BY polled_at DESC, landed_at DESC, close_price DESC NULLS LAST, volume DESC NULLS LAST,
           bar_text DESC NULLS LAST) = 1"""


def stream_feed_silences(spark: SparkSession, tables: str) -> DataFrame:
    """Return each symbol's polling sessions that were followed by a gap of more than five minutes."""
    return _drain_stream(
        feeds.detect_feed_gaps(stream_table(spark, tables, "quotes", QUOTES_SCHEMA))
    )


FEED_SILENCES_SQL = f"""
WITH {METRIC_TABLES_SQL},
polls AS (SELECT symbol, polled_at, count(*) AS copies FROM keyed GROUP BY ALL),
gaps AS (
  SELECT *, polled_at > lag(polled_at) OVER (PARTITION BY symbol ORDER BY polled_at) + to_minutes(5) AS after_silence
  FROM polls),
runs AS (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY symbol ORDER BY polled_at) AS run FROM gaps)
SELECT symbol, min(polled_at) AS run_start, max(polled_at) AS silent_since, sum(copies)::BIGINT AS quote_count
FROM runs GROUP BY symbol, run HAVING silent_since + to_minutes(5) < (FROM watermark)"""


def stream_feed_failover(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the primary and standby streams into one price per symbol and minute, preferring the primary feed."""
    standby = standby_to_quotes(stream_table(spark, tables, "standby_quotes"))
    return _drain_stream(
        feeds.merge_prices_with_failover(
            stream_table(spark, tables, "quotes", QUOTES_SCHEMA), standby
        )
    )


FAILOVER_PRICES_SQL = f"""
WITH {TIMED_STANDBY_SQL},
counted AS (
  FROM (SELECT 'primary' AS feed, * FROM quotes UNION ALL BY NAME SELECT 'standby' AS feed, * FROM standby)
  WHERE symbol IS NOT NULL AND polled_at IS NOT NULL AND isfinite(close_price)),
progress AS (SELECT max(polled_at) AS newest FROM counted GROUP BY feed),
minutes AS (
  SELECT symbol, time_bucket(to_minutes(1), polled_at) AS minute_start, feed, count(*) AS quote_count,
         avg(close_price) AS avg_price
  FROM counted GROUP BY ALL)
SELECT * FROM minutes
WHERE minute_start + to_minutes(1) <= (SELECT min(newest) - to_minutes(15) FROM progress HAVING count(*) = 2)
QUALIFY feed = min(feed) OVER (PARTITION BY symbol, minute_start)"""


def stream_exchange_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Count quotes, symbols and missing prices per exchange in 5-minute tumbling windows."""
    quotes = stream_table(spark, tables, "quotes", QUOTES_SCHEMA)
    return _drain_stream(
        feeds.aggregate_exchange_activity(
            quotes, read_table(spark, tables, "instruments")
        )
    )


EXCHANGE_ACTIVITY_SQL = f"""
WITH {METRIC_TABLES_SQL}
SELECT coalesce(exchange_code, 'unknown') AS exchange_code, time_bucket(to_minutes(5), polled_at) AS window_start,
       count(*) AS quote_count, count(DISTINCT symbol) AS symbol_count,
       count(*) FILTER (price IS NULL OR price <= 0) AS unpriced_count
FROM keyed LEFT JOIN instruments USING (symbol) WHERE window_start + to_minutes(5) <= (FROM watermark) GROUP BY 1, 2"""


def stream_day_highs_lows(spark: SparkSession, tables: str) -> DataFrame:
    """Log an event whenever a symbol's price sets a new intraday high or low."""
    event_log = extremes.extremes_log(spark, create_scratch_folder(spark, "extremes"))
    _replay_by_poll_time(
        spark,
        tables,
        lambda quotes: extremes.start_day_highs_lows(quotes, event_log, TRIGGER_ONCE),
    )
    return event_log.read()


DAY_HIGHS_LOWS_SQL = f"""
WITH points AS (
  SELECT DISTINCT symbol, polled_at, close_price FROM quotes
  WHERE symbol IS NOT NULL AND polled_at IS NOT NULL AND isfinite(close_price) AND close_price > 0),
compared AS (
  SELECT *, min(close_price) OVER earlier AS low, max(close_price) OVER earlier AS high FROM points
  WINDOW earlier AS (PARTITION BY symbol, {utc_date_sql("polled_at")} ORDER BY epoch_us(polled_at)
                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT symbol, polled_at, close_price, if(close_price > high, 'high', 'low') AS extreme,
       if(close_price > high, high, low) AS previous_extreme
FROM compared
WHERE close_price NOT BETWEEN low AND high AND polled_at < (SELECT max(polled_at) - to_minutes(15) FROM points)"""


def quote_stream_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Write the quotes to a store and read them back as a stream."""
    store = QuoteStore(spark, create_scratch_folder(spark, "quotes"))
    store.append(read_table(spark, tables, "quotes"))
    return _drain_stream(store.stream())


def watermark_late_data(spark: SparkSession, tables: str) -> DataFrame:
    """Return the windows closed by a 15-minute watermark once all quotes are processed."""
    quotes = watermarks.watermark_late_data(
        stream_table(spark, tables, "quotes", QUOTES_SCHEMA)
    )
    return _drain_stream(flatten_window(window_prices(quotes)))


CLOSED_WINDOWS_SQL = f"WITH {METRIC_TABLES_SQL} SELECT * FROM windows WHERE window_end <= (FROM watermark)"


def checkpointed_trigger(spark: SparkSession, tables: str) -> DataFrame:
    """Copy the quotes with exactly-once semantics, using a stream that stops and resumes from its checkpoint."""
    path = create_scratch_folder(spark, "copy")
    _replay_by_poll_time(
        spark,
        tables,
        lambda quotes: start_parquet_log(quotes, path, TRIGGER_ONCE),
        QUOTES_SCHEMA.names,
    )
    return spark.read.schema(QUOTES_SCHEMA).parquet(path)


def live_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Stream a prepopulated metrics store into a live dashboard and return its leaderboard."""
    dashboard = Dashboard(spark, create_scratch_folder(spark, "dashboard"))
    dashboard.follow(
        create_metrics_store(spark, tables), TRIGGER_ONCE
    ).awaitTermination()
    return dashboard.summary().drop("time_label")


def _collect_view_output(
    spark: SparkSession, tables: str, view: str, schema: StructType
) -> DataFrame:
    output_table = VersionedTable(spark, create_scratch_folder(spark, view), schema)
    watch(
        stream_table(spark, tables, "quotes", QUOTES_SCHEMA),
        view,
        TRIGGER_ONCE,
        output_table,
    ).awaitTermination()
    return output_table.read()


def _drain_stream(stream: DataFrame) -> DataFrame:
    spark = stream.sparkSession
    path = create_scratch_folder(spark, "stream")
    start_parquet_log(stream, path, TRIGGER_ONCE).awaitTermination()
    return spark.read.schema(stream.schema).parquet(path)


def _replay_by_poll_time(
    spark: SparkSession,
    tables: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    columns: Sequence[str] = _PRICE_POINT_COLUMNS,
) -> None:
    archive = read_table(spark, tables, "quotes").select(*columns)
    replay(archive, assign_bounded_batches(archive, "polled_at"), start_query)
