"""Timestamp arithmetic, time zone conversion and formatting.

Spark's built-in date functions interpret timestamps in the session time zone. These helpers use epoch microseconds
and TIMESTAMP_NTZ values instead, so results do not depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    convert_timezone,
    date_from_unix_date,
    day,
    expr,
    from_utc_timestamp,
    lit,
    lpad,
    month,
    pmod,
    replace,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
    year,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Default time zone for timestamps shown in reports.
DISPLAY_ZONE = "Asia/Riyadh"

# Format of the bar start time in a quote, e.g. 2024-03-13 10:49:00-04:00. UTC offsets are limited to 18 hours.
_BAR_TEXT_PATTERN = r"\A\d\d\d\d-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def time_bucket_index(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the time bucket containing the timestamp, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), to_micros(bucket_size))


def time_bucket_start(bucket_index: Column, bucket_size: timedelta) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return timestamp_micros(bucket_index * to_micros(bucket_size))


def floor_time(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Truncate a timestamp to the start of its time bucket."""
    return time_bucket_start(time_bucket_index(timestamp, bucket_size), bucket_size)


def shift(
    timestamp: Column | str, duration: timedelta, periods: Column | int = 1
) -> Column:
    """Add ``periods * duration`` to a timestamp. A day is always 24 hours, even across a DST transition."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(periods).cast("long") * to_micros(duration)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def in_time_range(
    column: str, start: datetime | None = None, end: datetime | None = None
) -> Column:
    """Check whether a timestamp column is in ``[start, end)``. An omitted bound leaves that side unbounded."""
    if any(bound and bound.tzinfo is None for bound in (start, end)):
        raise ValueError("The bounds of a range need a time zone.")
    return (col(column) >= start if start else lit(True)) & (
        col(column) < end if end else lit(True)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_hour_key(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp as a yyyyMMddHH integer, e.g. 2024031314."""
    date = utc_date(timestamp)
    hour = pmod(time_bucket_index(timestamp, HOUR), lit(24))
    return (
        year(date).cast("long") * 10_000 + month(date) * 100 + day(date)
    ) * 100 + hour


def local_date(timestamp: Column | str, zone: Column | str) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return utc_date(_shift_to_local_time(timestamp, zone))


def local_minute_of_day(timestamp: Column | str, zone: Column | str) -> Column:
    """Return the wall-clock time in the given time zone as whole minutes after midnight."""
    return pmod(
        time_bucket_index(_shift_to_local_time(timestamp, zone), MINUTE),
        lit(DAY // MINUTE),
    ).cast("int")


def to_display_zone(
    timestamp: Column | str, zone: Column | str = DISPLAY_ZONE
) -> Column:
    """Convert a timestamp to wall-clock time in the given time zone, as a TIMESTAMP_NTZ."""
    return _epoch_ntz() + expr("INTERVAL '0.000001' SECOND") * unix_micros(
        _shift_to_local_time(timestamp, zone)
    )


def local_to_utc(local_time: Column | str, source_zone: Column | str = "UTC") -> Column:
    """Convert a TIMESTAMP_NTZ in ``source_zone`` to a UTC timestamp.

    Nonexistent or ambiguous local times (DST gaps and overlaps) use the offset in effect before the transition.
    """
    since_epoch = (
        convert_timezone(lit(source_zone), lit("UTC"), local_time) - _epoch_ntz()
    )
    return timestamp_seconds(since_epoch.cast("decimal(20, 6)"))


def zone_or_utc(spark: SparkSession, column: str) -> Column:
    """Return the IANA time zone name in a column, falling back to UTC if it is null or unrecognized."""
    jvm = spark.sparkContext._jvm
    zone_ids = jvm.java.lang.String.join(
        " ", jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    # Java does not list these three IANA names, but Spark supports them.
    valid_zones_sql = ", ".join(
        f"'{zone_id}'" for zone_id in [*zone_ids, "EST", "HST", "MST"]
    )
    return expr(
        f"CASE WHEN `{column}` IN ({valid_zones_sql}) THEN `{column}` ELSE 'UTC' END"
    )


def format_time_label(
    timestamp: Column | str, style: str = "minute", zone: Column | str = DISPLAY_ZONE
) -> Column:
    """Format a timestamp as ``minute`` (2024-03-13 17:29), ``second`` (2024-03-13 17:29:00) or ``stamp`` (20240313_172900)."""
    local_time = _shift_to_local_time(timestamp, zone)
    date = utc_date(local_time).cast("string")
    hour, minute, second = _format_hms_fields(time_bucket_index(local_time, SECOND))
    styles = {
        "minute": concat(date, lit(" "), hour, lit(":"), minute),
        "second": concat(date, lit(" "), hour, lit(":"), minute, lit(":"), second),
        "stamp": concat(replace(date, lit("-")), lit("_"), hour, minute, second),
    }
    if style not in styles:
        raise ValueError(
            f"Unknown label style {style!r}; choose from {sorted(styles)}."
        )
    return styles[style]


def format_bar_text(timestamp: Column | str, zone: Column | str = "UTC") -> Column:
    """Format a timestamp as local time with the UTC offset in effect at that time, e.g. 2024-03-13 10:49:00-04:00."""
    offset_seconds = floor_div(
        micros_between(timestamp, _shift_to_local_time(timestamp, zone)),
        to_micros(SECOND),
    )
    hours, minutes, _ = _format_hms_fields(F.abs(offset_seconds))
    sign = when(offset_seconds < 0, "-").otherwise("+")
    return concat(
        format_time_label(timestamp, "second", zone), sign, hours, lit(":"), minutes
    )


def is_bar_text(column: str) -> Column:
    """Check whether `parse_bar_text` can parse a string, without the cost of a full parse."""
    return when(
        col(column).rlike(_BAR_TEXT_PATTERN), substring(column, 1, 10).try_cast("date")
    ).isNotNull()


def parse_bar_text(column: str) -> Column:
    """Parse a bar time string; return null unless it is a valid timestamp in the exact format of `format_bar_text`."""
    return when(col(column).rlike(_BAR_TEXT_PATTERN), col(column).try_cast("timestamp"))


def _shift_to_local_time(timestamp: Column | str, zone: Column | str) -> Column:
    """Shift a timestamp by the zone's UTC offset, so that reading it in UTC gives the local wall-clock time."""
    return from_utc_timestamp(timestamp, lit(zone))


def _format_hms_fields(seconds: Column) -> list[Column]:
    """Return the hour, minute and second of the day as zero-padded two-digit strings."""
    fields = [
        pmod(floor_div(seconds, unit_seconds), lit(modulus))
        for unit_seconds, modulus in [(3600, 24), (60, 60), (1, 60)]
    ]
    return [lpad(field.cast("string"), 2, "0") for field in fields]


def _epoch_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
