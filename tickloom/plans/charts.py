"""Series and matrices for line charts and heatmaps."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions import clock, prices
from tickloom.jobs.charts import PriceCharts, SymbolTables
from tickloom.operators import matrices, series
from tickloom.operators.summary import leading_indices
from tickloom.plans.common import (
    DIRECTION_SQL,
    METRIC_TABLES_SQL,
    compute_all_metrics,
    compute_closed_metrics,
    label_sql,
    create_metrics_store,
)
from tickloom.sources.tables import read_table
from tickloom.workspace import create_scratch_folder

_CELL_TABLES_SQL = f"""{METRIC_TABLES_SQL},
all_windows AS (
  SELECT window_start, row_number() OVER (ORDER BY window_start)::INT AS window_no,
         {label_sql("window_start", "%Y-%m-%d %H:%M")} AS time_label
  FROM closed GROUP BY window_start),
all_symbols AS (SELECT symbol, row_number() OVER (ORDER BY symbol)::INT AS symbol_no FROM closed GROUP BY symbol),
cells AS (FROM (FROM all_windows, all_symbols) LEFT JOIN closed USING (window_start, symbol))"""

_CLAMPED_SQL = "CASE WHEN price_pct_change IS NOT NULL THEN least(10, greatest(-10, price_pct_change)) END"


def price_chart_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Store the closed metrics, write the matrix of average prices and its transpose, and return the cells."""
    charts = PriceCharts(spark, create_scratch_folder(spark, "charts"))
    charts.publish(create_metrics_store(spark, tables))
    return charts.cells()


PRICE_CELLS_SQL = f"""
WITH {_CELL_TABLES_SQL} SELECT window_start, symbol, window_no, symbol_no, time_label, avg_price FROM cells"""


def change_heatmap(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cells of the symbol-by-time heatmap of percent change, clamped to [-10, 10]."""
    return matrices.change_heatmap(compute_closed_metrics(spark, tables))


CHANGE_HEATMAP_SQL = f"""
WITH {_CELL_TABLES_SQL}
SELECT symbol, window_start, time_label, price_pct_change, {_CLAMPED_SQL} AS clamped_change FROM cells"""


def pct_change_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Build a time-by-symbol matrix of percent change for each watchlist."""
    return matrices.watchlist_change_matrices(
        compute_closed_metrics(spark, tables), read_table(spark, tables, "watchlists")
    )


WATCHLIST_MATRICES_SQL = f"""
WITH {METRIC_TABLES_SQL},
members AS (SELECT DISTINCT list_id, symbol FROM watchlists JOIN closed ON symbol = replace(ticker, '^', '')),
lines AS (SELECT DISTINCT list_id, window_start FROM members JOIN closed USING (symbol))
SELECT list_id, window_start, list(symbol ORDER BY symbol) AS symbols, list(price_pct_change ORDER BY symbol) AS changes
FROM lines JOIN members USING (list_id) LEFT JOIN closed USING (symbol, window_start) GROUP BY ALL"""


def display_series(spark: SparkSession, tables: str) -> DataFrame:
    """Return each symbol's closed-window price and volatility in time order, labelled in the reporting time zone."""
    return series.display_series(compute_closed_metrics(spark, tables))


DISPLAY_SERIES_SQL = f"""
WITH {METRIC_TABLES_SQL}
SELECT symbol, window_start, row_number() OVER (PARTITION BY symbol ORDER BY window_start)::INT AS point_no,
       {label_sql("window_start", "%Y-%m-%d %H:%M:%S")} AS time_label, avg_price, price_volatility
FROM closed"""


def rebased_price_series(spark: SparkSession, tables: str) -> DataFrame:
    """Rebase each symbol's average price to 100 and express it as a percentage of its running peak."""
    return series.rebased_prices(compute_all_metrics(spark, tables))


REBASED_PRICES_SQL = f"""
WITH {METRIC_TABLES_SQL}
SELECT symbol, window_start, avg_price, 100 * avg_price / first(avg_price) OVER so_far AS rebased_price,
       max(avg_price) OVER so_far AS peak_price, 100 * avg_price / peak_price AS pct_of_peak
FROM metrics WHERE avg_price > 0 WINDOW so_far AS (PARTITION BY symbol ORDER BY window_start)"""


def chart_downsample(spark: SparkSession, tables: str) -> DataFrame:
    """Downsample the closed metrics to 30-minute buckets, keeping the first, last, minimum and maximum prices."""
    return series.downsample(compute_closed_metrics(spark, tables))


DOWNSAMPLED_SERIES_SQL = f"""
WITH {METRIC_TABLES_SQL}
SELECT symbol, time_bucket(to_minutes(30), window_start) AS bucket_start, count(*) AS point_count,
       arg_min(avg_price, window_start) AS first_price, arg_max(avg_price, window_start) AS last_price,
       min(avg_price) AS min_price, max(avg_price) AS max_price, max(price_volatility) AS max_volatility
FROM closed WHERE avg_price IS NOT NULL GROUP BY ALL"""


def direction_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find each symbol's streaks of consecutive rising or falling windows."""
    return series.find_direction_streaks(compute_all_metrics(spark, tables))


DIRECTION_STREAKS_SQL = f"""
WITH {METRIC_TABLES_SQL},
moves AS (
  SELECT *, {DIRECTION_SQL} AS direction,
         window_start - to_minutes(row_number() OVER (PARTITION BY symbol, direction ORDER BY window_start)) AS streak
  FROM metrics WHERE price_pct_change <> 0)
SELECT symbol, min(window_start) AS first_window_start, max(window_start) AS last_window_start, direction,
       count(*) AS window_count, max(abs(price_pct_change)) AS largest_change
FROM moves GROUP BY symbol, direction, streak"""


def sort_series(spark: SparkSession, tables: str) -> DataFrame:
    """Sort the closed metrics by symbol, then time."""
    return series.sort_series(compute_closed_metrics(spark, tables))


def price_series(spark: SparkSession, tables: str) -> DataFrame:
    """Return the data points for the price line chart."""
    return series.price_series(compute_closed_metrics(spark, tables))


PRICE_SERIES_SQL = (
    f"WITH {METRIC_TABLES_SQL} SELECT symbol, window_start, avg_price FROM closed"
)


def volatility_series(spark: SparkSession, tables: str) -> DataFrame:
    """Return the data points for the volatility line chart."""
    return series.volatility_series(compute_closed_metrics(spark, tables))


VOLATILITY_SERIES_SQL = f"WITH {METRIC_TABLES_SQL} SELECT symbol, window_start, price_volatility FROM closed"


def pivot_avg_price(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot average prices into a time-by-symbol matrix for the whole market."""
    return matrices.time_by_symbol(compute_closed_metrics(spark, tables), "avg_price")


def pivot_pct_change(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot percent change into a time-by-symbol matrix for the whole market."""
    return matrices.time_by_symbol(
        compute_closed_metrics(spark, tables), "price_pct_change"
    )


PRICE_MATRIX_SQL, CHANGE_MATRIX_SQL = (f"""
WITH {_CELL_TABLES_SQL}
SELECT window_start, list(symbol ORDER BY symbol) AS labels, list({value_column} ORDER BY symbol) AS "values"
FROM cells GROUP BY ALL""" for value_column in ("avg_price", "price_pct_change"))


def heatmap_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot percent change into one row per symbol, with minute labels in the reporting time zone."""
    return matrices.symbol_by_time(
        compute_closed_metrics(spark, tables), "price_pct_change"
    )


HEATMAP_MATRIX_SQL = f"""
WITH {_CELL_TABLES_SQL}
SELECT symbol, list(time_label ORDER BY window_start) AS labels,
       list(price_pct_change ORDER BY window_start) AS "values"
FROM cells GROUP BY ALL"""


def world_index_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Write price and change tables with a named column for each exchange's leading index, and return their cells."""
    store = create_metrics_store(spark, tables)
    indices = leading_indices(store.read(), read_table(spark, tables, "instruments"))
    index_tables = SymbolTables(spark, create_scratch_folder(spark, "indices"))
    index_tables.publish(store, [row.symbol for row in indices.collect()])
    return index_tables.cells()


WORLD_INDEX_CELLS_SQL = f"""
WITH {METRIC_TABLES_SQL},
leaders AS (
  SELECT symbol FROM closed JOIN instruments USING (symbol) WHERE kind = 'index' AND exchange_code IS NOT NULL
  GROUP BY exchange_code, symbol
  QUALIFY row_number() OVER (PARTITION BY exchange_code ORDER BY count(*) DESC, symbol) = 1),
places AS (FROM (SELECT DISTINCT window_start FROM closed JOIN leaders USING (symbol)), leaders)
SELECT window_start, symbol, dense_rank() OVER (ORDER BY symbol)::INT AS column_no,
       {label_sql("window_start", "%Y-%m-%d %H:%M")} AS time_label, avg_price, price_pct_change
FROM places LEFT JOIN closed USING (window_start, symbol)"""


def clamp_change(spark: SparkSession, tables: str) -> DataFrame:
    """Return each closed window's percent change, both raw and clamped to the heatmap's colour scale."""
    changes = compute_closed_metrics(spark, tables).select(
        "symbol", "window_start", "price_pct_change"
    )
    return changes.withColumn("clamped_change", prices.clamp_change("price_pct_change"))


CLAMPED_CHANGES_SQL = f"""
WITH {METRIC_TABLES_SQL} SELECT symbol, window_start, price_pct_change, {_CLAMPED_SQL} AS clamped_change FROM closed"""


def to_display_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each poll timestamp to local time in the reporting time zone."""
    polls = read_table(spark, tables, "quotes").select("symbol", "polled_at")
    return polls.withColumn("display_time", clock.to_display_zone("polled_at"))


DISPLAY_TIMES_SQL = "SELECT symbol, polled_at, timezone('Asia/Riyadh', polled_at) AS display_time FROM quotes"


def time_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Format each poll timestamp for chart axes, logs and file names."""
    labels = {
        f"{style}_label": clock.format_time_label("polled_at", style)
        for style in ("minute", "second", "stamp")
    }
    return (
        read_table(spark, tables, "quotes")
        .select("symbol", "polled_at")
        .withColumns(labels)
    )


TIME_LABELS_SQL = f"""
SELECT symbol, polled_at, {label_sql("polled_at", "%Y-%m-%d %H:%M")} AS minute_label,
       {label_sql("polled_at", "%Y-%m-%d %H:%M:%S")} AS second_label,
       {label_sql("polled_at", "%Y%m%d_%H%M%S")} AS stamp_label
FROM quotes"""
