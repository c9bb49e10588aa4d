"""Gap detection, backfills for missed polls and metric restatement for late-arriving quotes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
)

from tickloom import schemas
from tickloom.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
    shift,
    time_bucket_index,
    time_bucket_start,
)
from tickloom.functions.symbols import clean_symbol
from tickloom.operators.ingest import LOOKBACK, replace_nan_with_null
from tickloom.operators.joins import as_of_join
from tickloom.operators.metrics import (
    ALLOWED_LATENESS,
    STANDARD_WINDOWS,
    Windows,
    filter_closed_windows,
    filter_keyed_quotes,
    pane_metrics,
    window_metrics,
)
from tickloom.operators.ordering import numbered
from tickloom.operators.panes import aggregate_price_panes
from tickloom.workspace import materialize_lookup_table, materialize


def find_missed_polls(quotes: DataFrame) -> DataFrame:
    """Return the minutes, as ``polled_at``, in which a symbol was not polled but other symbols were.

    Only minutes between the symbol's first and last poll count. Each hour's polled minutes are encoded as a bitmask,
    which reduces the quotes to one row per symbol and hour before the first shuffle and yields the missed minutes
    with a single XOR.
    """
    minute_of_hour = pmod(time_bucket_index("polled_at", MINUTE), lit(60))
    minute_bit = call_function("shiftleft", lit(1).cast("long"), minute_of_hour)
    symbol_masks = materialize(
        filter_keyed_quotes(quotes)
        .groupBy("symbol", floor_time("polled_at", HOUR).alias("hour_start"))
        .agg(
            bit_or(minute_bit).alias("own"),
            F.min("polled_at").alias("first"),
            F.max("polled_at").alias("last"),
        )
    )
    global_masks = symbol_masks.groupBy("hour_start").agg(bit_or("own").alias("anyone"))
    hour_lookup = materialize_lookup_table(
        numbered(global_masks, ["hour_start"], "hour_no")
    )
    by_symbol = symbol_masks.join(hour_lookup, "hour_start").groupBy("symbol")
    expected_hours = by_symbol.agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        explode(sequence(F.min("hour_no"), F.max("hour_no"))).alias("hour_no"),
    )
    missed_mask = col("anyone").bitwiseXOR(coalesce("own", lit(0)))
    return (
        expected_hours.join(hour_lookup, "hour_no")
        .join(
            symbol_masks.select("symbol", "hour_start", "own"),
            ["symbol", "hour_start"],
            "left",
        )
        .filter(missed_mask != 0)
        .withColumn("minute", explode(sequence(lit(0), lit(59))))
        .withColumn("polled_at", shift("hour_start", MINUTE, col("minute")))
        .filter(
            (bit_get(missed_mask, "minute") == 1)
            & col("polled_at").between(col("first"), col("last"))
        )
        .select("symbol", "polled_at")
    )


def backfill_polls(
    quotes: DataFrame, bars: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Backfill each missed poll with the latest earlier bar within ``lookback``. Ties go to the smallest ticker."""
    history = schemas.conform_to_schema(bars, schemas.BARS_SCHEMA).withColumn(
        "symbol", clean_symbol("ticker")
    )
    joined = as_of_join(
        materialize(find_missed_polls(quotes)),
        history,
        ["symbol"],
        "polled_at",
        "bar_time",
        strictly_before=True,
        last_by=[desc("ticker")],
    )
    within_lookback = joined.filter(
        micros_between("bar_time", "polled_at") < to_micros(lookback)
    )
    return replace_nan_with_null(
        within_lookback.select(
            "symbol", "polled_at", "bar_time", *schemas.BAR_VALUE_FIELDS
        )
    )


def is_late_arrival(allowed_lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Return whether a quote landed more than ``allowed_lateness`` after it was polled."""
    return micros_between("polled_at", "landed_at") > to_micros(allowed_lateness)


def restated_metrics(
    quotes: DataFrame, late_quotes: DataFrame, window_spec: Windows = STANDARD_WINDOWS
) -> DataFrame:
    """Recompute metrics from all ``quotes`` for windows that contain a late quote or directly follow one that does.

    Only panes within one window length of a late quote are aggregated.
    """
    keys = ["symbol", "slot"]
    panes_per_window = window_spec.overlap
    late_slots = filter_keyed_quotes(late_quotes).select(
        "symbol", time_bucket_index("polled_at", window_spec.slide).alias("late")
    )
    required_slots = materialize_lookup_table(
        late_slots.withColumn(
            "step", explode(sequence(lit(-panes_per_window), lit(panes_per_window)))
        )
        .groupBy("symbol", (col("late") + col("step")).alias("slot"))
        .agg(
            bool_or(col("step").between(1 - panes_per_window, 1)).alias(
                "starts_touched_window"
            )
        )
    )
    bucketed = filter_keyed_quotes(quotes).withColumn(
        "slot", time_bucket_index("polled_at", window_spec.slide)
    )
    required_quotes = bucketed.join(required_slots, keys, "left_semi").withColumn(
        "polled_at", time_bucket_start(col("slot"), window_spec.slide)
    )
    panes = aggregate_price_panes(required_quotes, window_spec.slide)
    metrics = pane_metrics(panes, window_spec).withColumn(
        "slot", time_bucket_index("window_start", window_spec.slide)
    )
    return metrics.join(
        required_slots.filter("starts_touched_window"), keys, "left_semi"
    ).select(schemas.METRICS_SCHEMA.names)


def restated_closed_metrics(
    quotes: DataFrame,
    late_quotes: DataFrame,
    window_spec: Windows = STANDARD_WINDOWS,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return `restated_metrics` for closed windows, plus windows closed only by a late quote advancing the watermark."""
    on_time_quotes = filter_keyed_quotes(quotes).filter(
        ~is_late_arrival(allowed_lateness)
    )
    max_on_time_micros = on_time_quotes.agg(F.max(unix_micros("polled_at"))).first()[0]
    if max_on_time_micros is None:
        return filter_closed_windows(
            window_metrics(quotes, window_spec), quotes, allowed_lateness
        )
    on_time_watermark = timestamp_micros(
        lit(max_on_time_micros - to_micros(allowed_lateness))
    )
    recent_quotes = quotes.filter(
        col("polled_at")
        >= shift(on_time_watermark, -window_spec.length - window_spec.slide)
    )
    newly_closed = filter_closed_windows(
        window_metrics(recent_quotes, window_spec), recent_quotes, allowed_lateness
    )
    was_closed = col("window_end") <= on_time_watermark
    return (
        restated_metrics(quotes, late_quotes, window_spec)
        .filter(was_closed)
        .union(newly_closed.filter(~was_closed))
    )
