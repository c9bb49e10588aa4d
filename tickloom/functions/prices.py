"""Column expressions for prices that may be null, NaN, infinite or zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    isnan,
    lit,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

# Differences smaller than this are floating-point noise, not market moves.
NOISE_THRESHOLD = 1e-9

# Merging partial variances of identical values can leave a standard deviation of a few ULPs of the value.
_ROUNDING_TOLERANCE = 2e-15


def is_finite(value: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def is_valid_price(price: Column | str) -> Column:
    """Check whether a price is finite and positive. Null input returns null."""
    return (_column(price) > 0) & is_finite(price)


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), _column(value))


def valid_price_or_null(price: Column | str) -> Column:
    """Return the price if it is finite and positive, otherwise null."""
    return when(is_valid_price(price), _column(price))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts and compares NaN as greater than any other number."""
    return when(~isnan(value), _column(value))


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """Return the percent change, or null if either value is null or the previous value is 0."""
    return try_divide(_column(current) - _column(previous), _column(previous)) * 100


def suppress_noise(change: Column) -> Column:
    """Set changes with magnitude below `NOISE_THRESHOLD` to 0, so an unchanged price is never reported as a move."""
    return when(F.abs(change) < NOISE_THRESHOLD, 0.0).otherwise(change)


def suppress_rounding_error(stddev: Column, mean: Column) -> Column:
    """Set a standard deviation to 0 if it is null or within the rounding tolerance relative to the mean."""
    return when(stddev > F.abs(mean) * _ROUNDING_TOLERANCE, stddev).otherwise(0.0)


def fill_volatility(volatility: Column | str) -> Column:
    """Replace null or NaN volatility with 0."""
    return coalesce(nan_to_null(volatility), lit(0.0))


def relative_volatility(volatility: Column | str, price: Column | str) -> Column:
    """Return volatility as a percentage of the price, or null if the price is not positive."""
    return when(
        _column(price) > 0, try_divide(_column(volatility) * 100, _column(price))
    )


def clamp_change(
    change: Column | str, low: float = -10.0, high: float = 10.0
) -> Column:
    """Clamp a percent change to the range of a heatmap's colour scale. Null or NaN input returns null."""
    cleaned_change = nan_to_null(change)
    return (
        when(cleaned_change < low, float(low))
        .when(cleaned_change > high, float(high))
        .otherwise(cleaned_change)
    )


def price_direction(change: Column | str) -> Column:
    """Classify a change as ``up``, ``down`` or ``flat`` by its sign. Null or NaN input returns null."""
    cleaned_change = nan_to_null(change)
    return (
        when(cleaned_change > 0, "up")
        .when(cleaned_change < 0, "down")
        .when(cleaned_change == 0, "flat")
    )


def varies(value: Column | str) -> Column:
    """Aggregate: check for at least two distinct values. Merged variance is not always exactly 0 for a constant group."""
    return F.min(value) < F.max(value)


def safe_stddev(value: Column | str) -> Column:
    """Aggregate: return the sample standard deviation, or exactly 0 for a constant group or fewer than two values."""
    return suppress_rounding_error(stddev_samp(value), avg(value))


def correlation(x_col: str, y_col: str) -> Column:
    """Aggregate: return the Pearson correlation, or null if either column is constant."""
    coefficient = try_divide(
        covar_pop(x_col, y_col), stddev_pop(x_col) * stddev_pop(y_col)
    )
    return when(varies(x_col) & varies(y_col), coefficient)


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
