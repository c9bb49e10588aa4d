"""Volatility alert log: the alerts raised when each window closed, and any later corrections."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, max_by, when

from tickloom.functions.clock import utc_date
from tickloom.schemas import DOUBLE, INSTANT, LONG, TEXT, build_schema
from tickloom.sources.versioned import Partitioning, VersionedTable
from tickloom.workspace import materialize_lookup_table, materialize

ALERTS_SCHEMA = build_schema(
    window_start=INSTANT, symbol=TEXT, price_volatility=DOUBLE, threshold=DOUBLE
)
CORRECTIONS_SCHEMA = build_schema(
    **{field.name: field.dataType for field in ALERTS_SCHEMA},
    correction=TEXT,
    revision=LONG,
)

_KEY_COLUMNS = ["window_start", "symbol"]


class AlertLog(VersionedTable):
    """Append-only log partitioned by UTC date. Entries are immutable; ``corrections`` raise or withdraw alerts."""

    def __init__(self, spark: SparkSession, path: str):
        date_partitioning = Partitioning("date", utc_date("window_start"))
        super().__init__(spark, path, ALERTS_SCHEMA, date_partitioning)
        self.corrections = VersionedTable(
            spark, f"{path}/corrections", CORRECTIONS_SCHEMA, date_partitioning
        )

    def states(self, dates: Collection[str] | None = None) -> DataFrame:
        """Return the ``alert_state`` of each logged window and symbol, comparing its current and window-close status.

        The state is ``kept``, ``raised``, ``withdrawn``, or ``none`` if a correction raised it and another withdrew it.
        """
        entries = self.read(dates).unionByName(
            self.corrections.read(dates), allowMissingColumns=True
        )
        was_active = bool_or(col("revision").isNull())
        is_active = ~max_by("correction", "revision").eqNullSafe("withdrawn")
        state = (
            when(was_active & is_active, "kept")
            .when(is_active, "raised")
            .when(was_active, "withdrawn")
            .otherwise("none")
        )
        return entries.groupBy(_KEY_COLUMNS).agg(state.alias("alert_state"))

    def correct(self, windows: DataFrame, alerts: DataFrame) -> None:
        """Append any corrections needed to make ``alerts`` the only active alerts in the given windows."""
        window_starts = materialize_lookup_table(
            windows.select("window_start").distinct()
        )
        dates = [
            date
            for (date,) in window_starts.select(utc_date("window_start").cast("string"))
            .distinct()
            .collect()
        ]
        active_alerts = self.states(dates).filter(
            col("alert_state").isin("kept", "raised")
        )
        correction = when(col("alert_state").isNull(), "raised").when(
            col("threshold").isNull(), "withdrawn"
        )
        joined_df = alerts.join(active_alerts, _KEY_COLUMNS, "full").join(
            window_starts, "window_start", "left_semi"
        )
        changes = materialize(
            joined_df.withColumn("correction", correction).dropna(subset="correction")
        )
        if not changes.isEmpty():
            revision = self.corrections.version() + 1
            self.corrections.append(
                changes.withColumn("revision", lit(revision)).hint("rebalance"),
                revision,
            )

    def compact_dates(self, dates: Collection[str]) -> None:
        """Compact the given date partitions of both the log and its corrections."""
        for table in (self, self.corrections):
            table.compact(_KEY_COLUMNS, dates)
