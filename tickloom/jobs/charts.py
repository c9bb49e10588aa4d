"""Tables for the price line chart and the price heatmap, and pivot tables for comparing selected symbols."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
)
from pyspark.sql.types import ArrayType

from tickloom.functions.clock import DISPLAY_ZONE, format_time_label
from tickloom.operators.matrices import (
    align_to_axis,
    build_hourly_sparse_rows,
    build_sparse_rows,
    pivot_symbols,
    require_unique_labels,
)
from tickloom.operators.ordering import numbered
from tickloom.schemas import DOUBLE, INSTANT, INT, TEXT, build_schema
from tickloom.session import run_concurrently, using_settings
from tickloom.sources.stores import MetricsStore
from tickloom.sources.versioned import VersionedTable
from tickloom.workspace import broadcast_if_small, materialize

BY_WINDOW_SCHEMA = build_schema(
    window_start=INSTANT, window_no=INT, time_label=TEXT, values=ArrayType(DOUBLE)
)
BY_SYMBOL_SCHEMA = build_schema(symbol=TEXT, symbol_no=INT, values=ArrayType(DOUBLE))

_CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}


class PriceCharts:
    """A folder with the time-by-symbol matrix of average prices, ``by_window``, and its transpose, ``by_symbol``.

    They have one row per window and per symbol, respectively. Each table's row numbers index the other's ``values``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.by_window = VersionedTable(spark, f"{path}/by_window", BY_WINDOW_SCHEMA)
        self.by_symbol = VersionedTable(spark, f"{path}/by_symbol", BY_SYMBOL_SCHEMA)

    def publish(
        self,
        store: MetricsStore,
        start: datetime | None = None,
        end: datetime | None = None,
        zone: str = DISPLAY_ZONE,
    ) -> None:
        """Rebuild both matrices from the store, optionally for a time range. Duplicate cells fail before any write."""
        spark = store.spark
        prices = store.read_or_empty(start=start, end=end)

        def build_numbered_rows(
            row_key: str, column_key: str, index_col: str
        ) -> DataFrame:
            return require_unique_labels(
                numbered(
                    build_sparse_rows(prices, [row_key], column_key, ["avg_price"]),
                    [row_key],
                    index_col,
                ),
                row_key,
            )

        def build_dense_matrix(rows_df: DataFrame, axis_df: DataFrame) -> DataFrame:
            axis = axis_df.agg(sort_array(collect_list(axis_df.columns[0]))).scalar()
            return rows_df.withColumn("axis", axis).withColumn(
                "values", align_to_axis(col("axis"), "avg_price")
            )

        symbol_rows, window_rows = run_concurrently(
            spark,
            lambda: build_numbered_rows("symbol", "window_start", "symbol_no"),
            lambda: build_numbered_rows("window_start", "symbol", "window_no"),
        )
        labelled_window_rows = window_rows.withColumn(
            "time_label", format_time_label("window_start", "minute", zone)
        )
        run_concurrently(
            spark,
            lambda: self.by_window.replace(
                build_dense_matrix(labelled_window_rows, symbol_rows)
            ),
            lambda: self.by_symbol.replace(
                build_dense_matrix(symbol_rows, window_rows)
            ),
        )

    def cells(self) -> DataFrame:
        """Return the published matrix in long format, with one row per cell, including null cells."""
        cells = (
            self.by_window.read()
            .select("*", posexplode("values").alias("place", "avg_price"))
            .drop("values")
        )
        symbols = broadcast_if_small(self.by_symbol.read().drop("values"))
        labelled_cells = cells.join(symbols, col("symbol_no") == col("place") + 1)
        return labelled_cells.select(
            "window_start",
            "symbol",
            "window_no",
            "symbol_no",
            "time_label",
            "avg_price",
        )


class SymbolTables:
    """A folder with the plain Parquet tables ``avg_price`` and ``price_pct_change``, for spreadsheets and notebooks.

    Each has one row per window, sorted by time. The first column is the window start, and the others are named exactly
    after the selected symbols.
    """

    VALUES = ("avg_price", "price_pct_change")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def publish(self, store: MetricsStore, symbols: Sequence[str]) -> None:
        """Write both tables, which must not exist yet. Any duplicate window in the store fails before any write."""
        build_hourly_sparse_rows(store.read_or_empty(), [])
        symbols = sorted(set(symbols))
        time_column = "window_start"
        while time_column in symbols:
            time_column += "_"
        metrics = store.read_or_empty(symbols)
        with using_settings(self.spark, _CASE_SENSITIVE_CONF):
            for metric in self.VALUES:
                pivot_symbols(metrics, metric, symbols).toDF(
                    time_column, *symbols
                ).write.parquet(f"{self.path}/{metric}")

    def cells(self, zone: str = DISPLAY_ZONE) -> DataFrame:
        """Unpivot both published tables into one row per window and symbol, including null cells."""
        prices, changes = map(self._rows, self.VALUES)
        joined = prices.join(changes.drop("symbol"), "window_start")
        cells = joined.select(
            "window_start",
            posexplode(arrays_zip("symbol", *self.VALUES)).alias("place", "cell"),
        )
        return cells.select(
            "window_start",
            "cell.symbol",
            (col("place") + 1).alias("column_no"),
            format_time_label("window_start", "minute", zone).alias("time_label"),
            *(f"cell.{metric}" for metric in self.VALUES),
        )

    def _rows(self, metric: str) -> DataFrame:
        """Read a table's symbols and values as arrays. Materializes while case-sensitive column names are enabled."""
        with using_settings(self.spark, _CASE_SENSITIVE_CONF):
            wide_df = self.spark.read.parquet(f"{self.path}/{metric}")
            cell_columns = [
                f"cell_{position}" for position in range(1, len(wide_df.columns))
            ]
            symbols = lit(wide_df.columns[1:]).cast("array<string>").alias("symbol")
            values = array(*cell_columns).cast("array<double>").alias(metric)
            return materialize(
                wide_df.toDF("window_start", *cell_columns).select(
                    "window_start", symbols, values
                )
            )
