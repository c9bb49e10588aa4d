"""Point-in-time reconstruction of past dashboard refreshes, using only the quotes that had landed by each one."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from tickloom.functions.clock import (
    MINUTE,
    floor_div,
    time_bucket_index,
    time_bucket_start,
)
from tickloom.operators.alerts import ALERT_QUANTILE, flag_alerts_by_step
from tickloom.operators.joins import salted_join, join_group_values
from tickloom.operators.metrics import (
    ALLOWED_LATENESS,
    STANDARD_WINDOWS,
    Windows,
    filter_keyed_quotes,
    metric_columns,
)
from tickloom.operators.ordering import RunningAggregate, with_running_aggregates
from tickloom.operators.panes import build_pooled_windows, aggregate_price_panes
from tickloom.schemas import SUMMARY_SCHEMA
from tickloom.workspace import materialize_lookup_table, materialize

_SLOTS_PER_BLOCK = 10_000
_REFRESHES_PER_SEGMENT = 256


def refresh_history(
    quotes: DataFrame,
    refresh_interval: timedelta = 5 * MINUTE,
    windows: Windows = STANDARD_WINDOWS,
    lateness: timedelta = ALLOWED_LATENESS,
    quantile: float = ALERT_QUANTILE,
) -> DataFrame:
    """Return the latest closed window and its alerts as of each refresh.

    A refresh occurs at the end (``refreshed_at``) of every interval in which a quote landed.

    History is not replayed. Poll and landing times alone determine which window each refresh shows, and refreshes that
    show the same window form a segment (the ``stretch`` column). A symbol's row is computed once per segment and
    recomputed only when a late quote changes it. Rows are expanded to their refreshes after the last shuffle, so
    shuffle and storage volume scale with the number of quotes.
    """
    if windows.overlap < 2 or lateness % windows.slide:
        raise ValueError(
            "The windows must overlap, and the lateness must be a whole number of slides."
        )
    landed_quotes = filter_keyed_quotes(quotes).withColumn(
        "known_from", time_bucket_index("landed_at", refresh_interval) + 1
    )
    panes = materialize(
        aggregate_price_panes(landed_quotes, windows.slide, by=["known_from"])
    )
    refreshes = materialize_lookup_table(
        _build_refresh_schedule(panes, windows.overlap, lateness // windows.slide)
    )
    latest_versions = _expire_superseded_versions(
        materialize(_build_metric_versions(panes, refreshes, windows))
    )
    flagged = flag_alerts_by_step(
        latest_versions,
        refreshes.select("stretch", col("refresh").alias("step")),
        quantile,
    )
    return flagged.select(
        time_bucket_start(col("step"), refresh_interval).alias("refreshed_at"),
        *SUMMARY_SCHEMA.names[:6],
    )


def _build_metric_versions(
    panes: DataFrame, refreshes: DataFrame, windows: Windows
) -> DataFrame:
    """Compute metrics for each segment's candidate windows, versioned by the refresh range ``first`` to ``last``."""
    start, closed_until, known_from = map(col, ("start", "closed_until", "known_from"))
    segments = refreshes.groupBy("stretch", start, closed_until).agg(
        F.max("refresh").alias("last")
    )
    required_slots = sequence(
        start - 1, least(start + windows.overlap, closed_until - 1)
    )
    visible_panes = salted_join(
        segments.withColumn("slot", explode(required_slots)), panes, ["slot"]
    ).filter("known_from <= last")
    version_starts = sort_array(
        collect_set(known_from).over(Window.partitionBy("stretch", "symbol"))
    )
    version_end = coalesce(get("changes", col("number") + 1) - 1, "last").alias("last")
    versioned_panes = (
        visible_panes.withColumn("known_from", greatest(known_from, "stretch"))
        .withColumn("changes", version_starts)
        .select("*", posexplode("changes").alias("number", "first"))
        .filter(known_from <= col("first"))
        .withColumn(
            "symbol",
            struct(
                "stretch",
                "first",
                version_end,
                start,
                closed_until,
                col("symbol").alias("name"),
            ),
        )
    )
    windowed = build_pooled_windows(
        versioned_panes, windows.slide, [(windows.overlap, 1)]
    )
    end_bounds = col("symbol.start") + windows.overlap, col("symbol.closed_until")
    closed_windows = windowed.filter(
        col("window_end").between(
            *(time_bucket_start(bound, windows.slide) for bound in end_bounds)
        )
    )
    validity_columns = "symbol.stretch", "symbol.first", "symbol.last"
    metrics = closed_windows.select(
        *validity_columns, *metric_columns(col("window_end"), windows)
    )
    return metrics.withColumn("symbol", col("symbol.name")).drop("window_end")


def _expire_superseded_versions(versions: DataFrame) -> DataFrame:
    """Expire each version just before the first refresh at which its segment has a row in a later window."""
    keys = ["stretch", "window_start"]
    later_windows = (
        Window.partitionBy("stretch")
        .orderBy("window_start")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    first_refreshes = versions.groupBy(keys).agg(F.min("first").alias("first"))
    superseded_at = first_refreshes.select(
        *keys, F.min("first").over(later_windows).alias("overtaken")
    )
    truncated = join_group_values(versions, superseded_at, keys).withColumn(
        "last", least("last", col("overtaken") - 1)
    )
    return truncated.filter("first <= last").drop("overtaken")


def _build_refresh_schedule(
    panes: DataFrame, window_slots: int, lateness_slots: int
) -> DataFrame:
    """Compute each refresh's watermark slot (``closed_until``) and a lower bound on its latest window's ``start``.

    Consecutive refreshes that share both values form a segment (``stretch``), identified by its first refresh.

    A slot is ``settled`` once it has landed and falls in two closed windows. The latest settled slot always produces a
    metrics row, and only the window after that one can produce a later row.
    """
    slot = col("slot")
    known_from = col("known_from")
    slots = materialize(
        panes.groupBy("slot").agg(F.min(known_from).alias("known_from"))
    )
    close_events = slots.select(
        (slot - lateness_slots - 2).alias("slot"), known_from.alias("closes_from")
    )
    earliest_close = {"closed_from": RunningAggregate(F.min, col("closes_from"))}
    slot_timeline = with_running_aggregates(
        slots.unionByName(close_events, True),
        [],
        -slot,
        earliest_close,
        block_size=_SLOTS_PER_BLOCK,
    )
    settled_slots = slot_timeline.dropna(subset=["known_from", "closed_from"])

    events = panes.select(
        known_from.alias("refresh"), slot.alias("newest")
    ).unionByName(
        settled_slots.select(
            greatest(known_from, "closed_from").alias("refresh"), slot.alias("settled")
        ),
        True,
    )
    running_maxima = {
        name: RunningAggregate(F.max, col(name)) for name in ("newest", "settled")
    }
    refreshes = materialize(
        events.groupBy("refresh").agg(
            *(F.max(name).alias(name) for name in running_maxima)
        )
    )
    progress = with_running_aggregates(
        refreshes, [], col("refresh"), running_maxima, block_size=_SLOTS_PER_BLOCK
    ).dropna()
    closed_until = col("newest") - lateness_slots
    start = least("settled", closed_until - window_slots)
    schedule = progress.select(
        "refresh", closed_until.alias("closed_until"), start.alias("start")
    )
    segment_window = Window.partitionBy(
        "closed_until", "start", floor_div(col("refresh"), _REFRESHES_PER_SEGMENT)
    )
    return schedule.withColumn("stretch", F.min("refresh").over(segment_window))
