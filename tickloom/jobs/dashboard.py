"""Tables for the live dashboard, kept in sync with the metrics store as windows are appended or restated."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from tickloom.functions.clock import (
    DISPLAY_ZONE,
    utc_hour_key,
    in_time_range,
    format_time_label,
)
from tickloom.operators import series
from tickloom.operators.alerts import ALERT_QUANTILE
from tickloom.operators.matrices import (
    build_hourly_sparse_rows,
    explode_matrix,
    symbol_by_time,
)
from tickloom.operators.summary import market_summary
from tickloom.schemas import (
    DOUBLE,
    INSTANT,
    METRIC_COLUMNS,
    SERIES_SCHEMA,
    SUMMARY_SCHEMA,
    TEXT,
    build_schema,
)
from tickloom.session import run_concurrently
from tickloom.sources.stores import MetricsStore
from tickloom.sources.versioned import Partitioning, VersionedTable
from tickloom.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    build_foreach_batch_writer,
    start,
)

_HOURLY_CHANGES_SCHEMA = build_schema(
    hour_start=INSTANT, symbol=TEXT, labels=ArrayType(INSTANT), values=ArrayType(DOUBLE)
)


class Dashboard:
    """A folder with the leaderboard, the price and volatility series, and the percent change matrix.

    The series and matrix are partitioned by hour, so a refresh rewrites only the changed partitions. They can be read
    in full or for ``[start, end)``, with a ``time_label`` or ``labels`` in the reporting time zone. If there are no
    metrics yet, every output is an empty table with its full schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        alert_quantile: float = ALERT_QUANTILE,
        zone: str = DISPLAY_ZONE,
    ):
        self.spark = spark
        self.path = str(path)
        self.alert_quantile = alert_quantile
        self.zone = zone
        self._summary = VersionedTable(spark, f"{path}/summary", SUMMARY_SCHEMA)
        self._series = VersionedTable(
            spark, f"{path}/series", SERIES_SCHEMA, _hourly_partitioning("window_start")
        )
        self._matrix = VersionedTable(
            spark,
            f"{path}/change_matrix",
            _HOURLY_CHANGES_SCHEMA,
            _hourly_partitioning("hour_start"),
        )

    def summary(self) -> DataFrame:
        """Return the leaderboard for the latest window, ordered by rank."""
        return self._labelled(self._summary.read().orderBy("board_rank"))

    def price_series(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return average prices by symbol and time."""
        return self._labelled(series.price_series(self._points(start, end)))

    def volatility_series(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return volatility by symbol and time."""
        return self._labelled(series.volatility_series(self._points(start, end)))

    def change_matrix(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return one row per symbol, with each window's minute in ``labels`` and its change, or null, in ``values``."""
        return symbol_by_time(
            self._changes(start, end), "price_pct_change", start, end, self.zone
        )

    def points(self) -> DataFrame:
        """Return every series point, left-joined with its percent change from the matrix."""
        changes = self._changes().select(*MetricsStore.keys, "price_pct_change")
        return self._points().join(changes, MetricsStore.keys, "left")

    def follow(
        self,
        store: MetricsStore,
        trigger_interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
    ) -> StreamingQuery:
        """Start a streaming query that incrementally refreshes the outputs from the store's changes."""
        writer = build_foreach_batch_writer(
            store.stream_changes(),
            lambda changed_df, _: self.refresh(store, changed_df),
            stateful=False,
        )
        return start(self.spark, writer, f"{self.path}/_checkpoint", trigger_interval)

    def refresh(self, store: MetricsStore, changed_df: DataFrame) -> None:
        """Reload from the store every hour that contains a ``window_start`` in ``changed_df``. Idempotent."""
        self._write(store, store.read_hours(changed_df), VersionedTable.patch)

    def publish(self, store: MetricsStore) -> None:
        """Rebuild every output from the whole store."""
        self._write(store, store.read_or_empty(), VersionedTable.replace)

    def _write(
        self, store: MetricsStore, metrics: DataFrame, write_fn: Callable
    ) -> None:
        """Write the summary, series and matrix. A duplicate window raises before anything is written."""
        sparse_rows, leaderboard = run_concurrently(
            self.spark,
            lambda: build_hourly_sparse_rows(metrics, METRIC_COLUMNS, in_ranges=True),
            lambda: market_summary(store.read_newest_date(), self.alert_quantile),
        )
        points = sparse_rows.select("symbol", inline("entries")).withColumnRenamed(
            "label", "window_start"
        )
        changes = sparse_rows.withColumns(
            {"labels": col("entries.label"), "values": col("entries.price_pct_change")}
        )
        run_concurrently(
            self.spark,
            lambda: self._summary.replace(leaderboard),
            lambda: write_fn(self._series, points, MetricsStore.keys, in_ranges=True),
            lambda: write_fn(self._matrix, changes, ["symbol"], in_ranges=True),
        )

    def _points(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        return _read_hour_partitions(self._series, start, end).filter(
            in_time_range("window_start", start, end)
        )

    def _changes(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        return explode_matrix(
            _read_hour_partitions(self._matrix, start, end),
            "window_start",
            "price_pct_change",
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "time_label", format_time_label("window_start", "minute", self.zone)
        )


def _hourly_partitioning(time_column: str) -> Partitioning:
    return Partitioning("hour", utc_hour_key(time_column))


def _read_hour_partitions(
    table: VersionedTable, start: datetime | None, end: datetime | None
) -> DataFrame:
    first_hour, last_hour = (
        bound and int(f"{bound.astimezone(UTC):%Y%m%d%H}") for bound in (start, end)
    )
    return table.read(
        {
            str(hour)
            for hour in map(int, table.partitions())
            if (first_hour or hour) <= hour <= (last_hour or hour)
        }
    )
