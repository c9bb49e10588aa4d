"""Window metrics and volatility alerts on a stream of quotes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import utc_hour_key, shift
from tickloom.operators.alerts import (
    ALERT_INPUT_COLUMNS,
    ALERT_QUANTILE,
    alert_history_from_stored,
)
from tickloom.operators.metrics import (
    ALLOWED_LATENESS,
    STANDARD_WINDOWS,
    Windows,
    filter_keyed_quotes,
    metric_columns,
)
from tickloom.schemas import DOUBLE, INSTANT, LONG, TEXT, build_schema
from tickloom.sources.alert_log import AlertLog
from tickloom.sources.stores import MetricsStore
from tickloom.sources.versioned import Partitioning, VersionedTable
from tickloom.streaming.open_windows import emit_updated_windows, emit_closed_windows
from tickloom.streaming.replay import assign_daily_batches, replay
from tickloom.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TRIGGER_ONCE,
    build_foreach_batch_writer,
    start,
)
from tickloom.streaming.sinks import upsert_sink

PROVISIONAL_WINDOWS_SCHEMA = build_schema(
    window_start=INSTANT,
    window_end=INSTANT,
    symbol=TEXT,
    quote_count=LONG,
    avg_price=DOUBLE,
    price_volatility=DOUBLE,
)


def stream_window_metrics(
    quotes: DataFrame,
    windows: Windows = STANDARD_WINDOWS,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Emit each symbol's metrics once per window, when the window closes.

    A late quote counts only toward windows that are still open. Changes are computed against the previous window's
    values at the time it closed.
    """
    return emit_closed_windows(quotes, windows, lateness).select(
        metric_columns(col("window_end"), windows)
    )


def start_metrics_writer(
    quotes: DataFrame,
    store: MetricsStore,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
    windows: Windows = STANDARD_WINDOWS,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start a query that appends closed windows to the metrics store. Progress and open windows are checkpointed."""
    writer = store.sink(stream_window_metrics(quotes, windows, lateness))
    return start(store.spark, writer, store.checkpoint, every)


def backfill_metrics(
    archived_quotes: DataFrame,
    store: MetricsStore,
    windows: Windows = STANDARD_WINDOWS,
    lateness: timedelta = ALLOWED_LATENESS,
) -> None:
    """Backfill an empty store from archived quotes one day at a time, so the state never holds the full history.

    The latest windows stay open in the store's checkpoint, from which `start_metrics_writer` resumes with the quotes
    that arrived after the archive was created.
    """
    if store.folder.names():
        raise ValueError(
            f"{store.folder.path} is not empty; its open windows would count the archived quotes twice."
        )
    price_points = filter_keyed_quotes(archived_quotes).select(
        "symbol", "polled_at", "close_price"
    )
    replay(
        price_points,
        assign_daily_batches("polled_at"),
        lambda stream: start_metrics_writer(
            stream, store, TRIGGER_ONCE, windows, lateness
        ),
    )


def provisional_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of open and closed windows, partitioned by hour so a batch rewrites only the last hour or two."""
    return VersionedTable(
        spark,
        path,
        PROVISIONAL_WINDOWS_SCHEMA,
        Partitioning("hour", utc_hour_key("window_start")),
    )


def start_provisional_windows(
    quotes: DataFrame,
    table: VersionedTable,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
    windows: Windows = STANDARD_WINDOWS,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start a query that upserts into a `provisional_table`, so dashboards need not wait for windows to close."""
    updated_windows = emit_updated_windows(quotes, windows, lateness)
    prices = updated_windows.withColumn(
        "window_start", shift("window_end", -windows.length)
    )
    return start(
        table.spark,
        upsert_sink(prices, table, ["symbol", "window_start"]),
        table.checkpoint,
        every,
    )


def start_volatility_alerts(
    quotes: DataFrame,
    log: AlertLog,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
    windows: Windows = STANDARD_WINDOWS,
    lateness: timedelta = ALLOWED_LATENESS,
    q: float = ALERT_QUANTILE,
) -> StreamingQuery:
    """Start a query that appends each window's alerts to the log when the window closes.

    The global watermark closes a window for all symbols in the same batch, so every threshold covers the whole market.
    """

    def append_alerts(closed_windows: DataFrame, batch_id: int) -> None:
        log.append(
            alert_history_from_stored(closed_windows, q).hint("rebalance"), batch_id
        )

    writer = build_foreach_batch_writer(
        stream_window_metrics(quotes, windows, lateness).select(*ALERT_INPUT_COLUMNS),
        append_alerts,
    )
    return start(log.spark, writer, log.checkpoint, every)
