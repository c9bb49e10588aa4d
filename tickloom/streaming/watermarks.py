"""Event-time watermarks for quote streams."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    make_interval,
    timestamp_micros,
    unix_micros,
)

from tickloom.functions.clock import DAY, MICROSECOND, to_interval_string, to_micros
from tickloom.operators.metrics import ALLOWED_LATENESS, filter_keyed_quotes

SCALED_TIME_COLUMN = "fine_time"
_TIME_SCALE_FACTOR = 1000
# Length of the scaled range after the Unix epoch, and the supported range on either side of the epoch.
# Both are chosen so that scaled timestamps fit in 64 bits.
_STRETCHED = 230 * 366 * DAY
_REACH = 25_000 * 366 * DAY


def watermark_late_data(
    quotes: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Watermark ``polled_at`` to allow late quotes. Quotes without a symbol are dropped and do not advance it."""
    return filter_keyed_quotes(quotes).withWatermark(
        "polled_at", to_interval_string(lateness)
    )


def with_microsecond_watermark(
    quotes: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Add `SCALED_TIME_COLUMN`, whose watermark passes a poll time once it is strictly more than ``lateness`` old.

    Spark's watermark has millisecond precision. That is exact for minute-aligned windows, but not for state that
    expires at a poll time, so event time is scaled by 1000 to get microsecond precision. Timestamps outside the years
    1970 to 2200 are not scaled, so quotes with similar timestamps take longer to advance the watermark past them.
    """
    scaled_quotes = quotes.withColumn(
        SCALED_TIME_COLUMN, timestamp_micros(_to_scaled_micros("polled_at"))
    )
    return filter_keyed_quotes(scaled_quotes).withWatermark(
        SCALED_TIME_COLUMN,
        to_interval_string((lateness + MICROSECOND) * _TIME_SCALE_FACTOR),
    )


def to_scaled_gap(gap: timedelta) -> Column:
    """Convert a session window gap, measured from each quote's poll time, to an interval on `SCALED_TIME_COLUMN`."""
    scaled_gap_micros = _to_scaled_micros("polled_at", gap) - _to_scaled_micros(
        "polled_at"
    )
    return make_interval(secs=scaled_gap_micros.cast("decimal(18, 0)") / 1_000_000)


def _to_scaled_micros(time_col: str, offset: timedelta = timedelta(0)) -> Column:
    """Convert a timestamp plus ``offset`` to scaled microseconds.

    The origin is long before 1970, because Spark treats events before its epoch as late.
    """

    def clamp(value: Column, low: timedelta, high: timedelta) -> Column:
        return least(greatest(value, lit(to_micros(low))), lit(to_micros(high)))

    unscaled_micros = clamp(unix_micros(time_col), -_REACH, _REACH) + to_micros(offset)
    return (
        unscaled_micros
        + to_micros(_REACH)
        + (_TIME_SCALE_FACTOR - 1) * clamp(unscaled_micros, timedelta(0), _STRETCHED)
    )
