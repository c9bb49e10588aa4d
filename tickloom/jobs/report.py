"""Chart-ready tables for the static dashboard, covering the full history or a time range."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    element_at,
    explode,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from tickloom.functions.clock import DISPLAY_ZONE, local_date, format_time_label
from tickloom.operators.alerts import ALERT_QUANTILE
from tickloom.operators.matrices import (
    align_to_axis,
    minute_labels,
    build_sorted_sparse_rows,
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
from tickloom.sources.versioned import VersionedTable
from tickloom.workspace import broadcast_if_small, materialize

#: The ``range_name`` of the range that spans the entire report.
FULL_RANGE_NAME = "all"

AXES_SCHEMA = build_schema(
    range_name=TEXT, window_starts=ArrayType(INSTANT), labels=ArrayType(TEXT)
)
MATRICES_SCHEMA = build_schema(
    range_name=TEXT, symbol=TEXT, prices=ArrayType(DOUBLE), changes=ArrayType(DOUBLE)
)


class Report:
    """A folder with four tables, each with ``range_name`` as its first column.

    * ``summaries``: the leaderboard for each range's latest window, ordered by rank;
    * ``series``: average price and volatility, ordered by symbol and time;
    * ``axes``: each range's windows and their minute labels;
    * ``matrices``: one row per symbol, with its prices and percent changes aligned to that axis, null where missing.

    If there are no metrics yet, every table is empty and has its full schema.
    """

    def __init__(
        self, spark: SparkSession, path: str, alert_quantile: float = ALERT_QUANTILE
    ):
        self.alert_quantile = alert_quantile
        self.summaries = VersionedTable(
            spark, f"{path}/summaries", _labelled(SUMMARY_SCHEMA)
        )
        self.series = VersionedTable(spark, f"{path}/series", _labelled(SERIES_SCHEMA))
        self.axes = VersionedTable(spark, f"{path}/axes", AXES_SCHEMA)
        self.matrices = VersionedTable(spark, f"{path}/matrices", MATRICES_SCHEMA)

    def publish(
        self,
        store: MetricsStore,
        start: datetime | None = None,
        end: datetime | None = None,
        zone: str = DISPLAY_ZONE,
        by_day: bool = False,
    ) -> None:
        """Rebuild the tables for the windows in ``[start, end)``, with time labels in the time zone ``zone``.

        With ``by_day``, each calendar day in that zone also gets its own range. Series and matrices are built from one
        sorted pass over the store. Nothing is written if the store has a duplicate (symbol, window) key.
        """
        range_names = [
            lit(FULL_RANGE_NAME),
            *([local_date("window_start", zone).cast("string")] if by_day else []),
        ]
        metrics = store.read_or_empty(start=start, end=end).withColumn(
            "range_name", explode(array(*range_names))
        )
        windows = metrics.select("range_name", "window_start").distinct()
        window_starts = windows.groupBy("range_name").agg(
            sort_array(collect_list("window_start")).alias("window_starts")
        )
        axes, sparse_rows, leaderboard = run_concurrently(
            store.spark,
            lambda: materialize(window_starts),
            lambda: build_sorted_sparse_rows(
                metrics, ["range_name", "symbol"], "window_start", METRIC_COLUMNS
            ),
            lambda: market_summary(
                store.read_newest_date(start, end), self.alert_quantile
            ),
        )
        leaderboards = leaderboard.withColumn("range_name", lit(FULL_RANGE_NAME))
        if by_day:
            latest_points = _points(
                sparse_rows.withColumn("entries", array(array_max("entries")))
            )
            daily_latest_points = latest_points.filter(
                col("range_name") != FULL_RANGE_NAME
            )
            leaderboards = market_summary(
                daily_latest_points, self.alert_quantile, ["range_name"]
            ).unionByName(leaderboards)
        time_label = format_time_label("window_start", "minute", zone)
        run_concurrently(
            store.spark,
            lambda: self.summaries.replace(
                leaderboards.withColumn("time_label", time_label)
            ),
            lambda: self.series.replace(
                _points(sparse_rows).withColumn("time_label", time_label)
            ),
            lambda: self.axes.replace(
                axes.withColumn("labels", minute_labels("window_starts", zone))
            ),
            lambda: self.matrices.replace(_build_matrices(sparse_rows, axes)),
        )

    def summary(self, range_name: str = FULL_RANGE_NAME) -> DataFrame:
        """Return the leaderboard for one range."""
        return (
            self.summaries.read()
            .filter(col("range_name") == range_name)
            .drop("range_name")
            .orderBy("board_rank")
        )

    def captioned_matrices(self) -> DataFrame:
        """Return the matrices with the ``first_label`` and ``last_label`` of each row's axis."""
        boundary_labels = (
            element_at("labels", index).alias(name)
            for index, name in [(1, "first_label"), (-1, "last_label")]
        )
        captions = broadcast_if_small(
            self.axes.read().select("range_name", *boundary_labels)
        )
        captioned = self.matrices.read().join(captions, "range_name")
        return captioned.select(
            "range_name", "symbol", "first_label", "last_label", "prices", "changes"
        )


def _build_matrices(sparse_rows: DataFrame, axes: DataFrame) -> DataFrame:
    """Align each row to its axis. All axes total about two output rows in size, so a scalar subquery avoids a shuffle."""
    axes_by_range = axes.agg(
        map_from_entries(collect_list(struct("range_name", "window_starts")))
    )
    with_axis = sparse_rows.withColumn(
        "axis", axes_by_range.scalar()[col("range_name")]
    )
    axis = col("axis")
    return with_axis.withColumns(
        {
            "prices": align_to_axis(axis, "avg_price"),
            "changes": align_to_axis(axis, "price_pct_change"),
        }
    )


def _labelled(schema: StructType) -> StructType:
    return build_schema(
        range_name=TEXT,
        **{field.name: field.dataType for field in schema},
        time_label=TEXT,
    )


def _points(sparse_rows: DataFrame) -> DataFrame:
    points = sparse_rows.select("range_name", "symbol", inline(sort_array("entries")))
    return points.withColumnRenamed("label", "window_start")
