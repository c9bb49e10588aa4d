"""End-to-end and single-step query plans for batch window metrics."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions import prices
from tickloom.functions.clock import shift
from tickloom.operators import bars, metrics
from tickloom.plans.common import (
    METRIC_TABLES_SQL,
    compute_closed_metrics,
    metric_tables_sql,
    create_metrics_store,
)
from tickloom.sources.stores import MetricsStore
from tickloom.sources.tables import read_table
from tickloom.workspace import create_scratch_folder


def window_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute average price, volatility and percent change per symbol over 5-minute windows with a 1-minute slide."""
    return metrics.window_metrics(read_table(spark, tables, "quotes"))


WINDOW_METRICS_SQL = f"WITH {METRIC_TABLES_SQL} SELECT * FROM metrics"


def window_metrics_by_horizon(spark: SparkSession, tables: str) -> DataFrame:
    """Compute metrics over 15-minute, 1-hour and 5-hour windows, so that one table serves several charts."""
    return metrics.metrics_by_horizon(read_table(spark, tables, "quotes"))


METRICS_BY_HORIZON_SQL = " UNION ALL ".join(
    f"(WITH {metric_tables_sql('quotes', length, slide)}"
    f" SELECT {length} AS length_minutes, {slide} AS slide_minutes, * FROM metrics)"
    for length, slide in [(15, 15), (60, 5), (300, 60)]
)


def bar_time_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute metrics per ticker from the bar history, which includes data from before polling began."""
    return bars.bar_time_metrics(read_table(spark, tables, "bars"))


BAR_TIME_METRICS_SQL = f"""
WITH {metric_tables_sql("(SELECT DISTINCT ticker AS symbol, bar_time AS polled_at, close_price FROM bars)")}
SELECT * RENAME (symbol AS ticker) FROM metrics"""


def metrics_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Write closed-window metrics to a store and read them back with the metrics schema."""
    return create_metrics_store(spark, tables).read()


def metrics_scan_or_empty(spark: SparkSession, tables: str) -> DataFrame:
    """Read a missing store as empty, then union that with a second read after writing closed-window metrics."""
    store = MetricsStore(spark, f"{create_scratch_folder(spark, 'home')}/metrics")
    empty_df = store.read_or_empty()
    store.append(compute_closed_metrics(spark, tables))
    return empty_df.union(store.read_or_empty())


CLOSED_METRICS_SQL = f"WITH {METRIC_TABLES_SQL} SELECT * FROM closed"


def sliding_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each quote's close price to the five sliding windows that contain it."""
    quotes = metrics.filter_keyed_quotes(read_table(spark, tables, "quotes")).select(
        "symbol", "polled_at", "close_price"
    )
    return metrics.flatten_window(metrics.assign_sliding_windows(quotes))


SLIDING_WINDOWS_SQL = """
SELECT time_bucket(to_minutes(1), polled_at) - to_minutes(back) AS window_start,
       window_start + to_minutes(5) AS window_end, symbol, polled_at, close_price
FROM quotes, range(5) steps(back) WHERE symbol IS NOT NULL AND polled_at IS NOT NULL"""


def window_avg_price(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the average price per symbol and non-empty window."""
    return _window_prices(spark, tables).select(
        "window_start", "window_end", "symbol", "avg_price"
    )


WINDOW_AVG_PRICE_SQL = f"WITH {METRIC_TABLES_SQL} SELECT window_start, window_end, symbol, avg_price FROM windows"


def window_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the price volatility per symbol and non-empty window."""
    return _window_prices(spark, tables).select(
        "window_start", "window_end", "symbol", "price_volatility"
    )


WINDOW_VOLATILITY_SQL = f"""
WITH {METRIC_TABLES_SQL} SELECT window_start, window_end, symbol, price_volatility FROM windows"""


def shift_window_start(spark: SparkSession, tables: str) -> DataFrame:
    """Return each symbol's windows with the start of the next window, which will be compared against it."""
    window_starts = _window_prices(spark, tables).select("symbol", "window_start")
    return window_starts.withColumn(
        "next_start", shift("window_start", metrics.STANDARD_WINDOWS.slide)
    )


NEXT_WINDOW_STARTS_SQL = f"""
WITH {METRIC_TABLES_SQL} SELECT symbol, window_start, window_start + to_minutes(1) AS next_start FROM windows"""


def previous_window_join(spark: SparkSession, tables: str) -> DataFrame:
    """Join each window's average price with that of the window one minute earlier."""
    return metrics.join_previous_window(window_avg_price(spark, tables))


PREVIOUS_PRICES_SQL = f"""
WITH {METRIC_TABLES_SQL} SELECT window_start, window_end, symbol, avg_price, previous_price FROM changes"""


def pct_change(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the raw percent change in average price from the previous window."""
    return previous_window_join(spark, tables).withColumn(
        "change", prices.pct_change("avg_price", "previous_price")
    )


PRICE_CHANGES_SQL = f"""
WITH {METRIC_TABLES_SQL} SELECT window_start, window_end, symbol, avg_price, previous_price, change FROM changes"""


def _window_prices(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.flatten_window(
        metrics.window_prices(read_table(spark, tables, "quotes"))
    )
