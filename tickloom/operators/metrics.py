"""Average price, volatility and percent change per symbol over sliding windows.

A window has a metrics row if both it and the window one slide earlier contain a quote, even one without a price:

* ``avg_price``: the mean of the finite close prices, or null if there are none;
* ``price_volatility``: their sample standard deviation, or 0 if there are fewer than two;
* ``price_pct_change``: the percent change in ``avg_price`` from the previous window, or null if undefined.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, window

from tickloom.functions.clock import (
    MICROSECOND,
    MINUTE,
    to_interval_string,
    to_micros,
    shift,
)
from tickloom.functions.prices import (
    safe_stddev,
    finite_or_null,
    pct_change,
    suppress_noise,
)
from tickloom.operators.panes import (
    build_pooled_windows,
    aggregate_price_panes,
    build_windows_from_lags,
)

# Watermark delay: how long after its end a window still accepts late quotes.
ALLOWED_LATENESS = 15 * MINUTE

# Lagging more panes than this would make rows too wide for Spark's code generation.
_MAX_NEIGHBOURS = 6


@dataclass(frozen=True)
class Windows:
    """Half-open windows that start at every multiple of the slide since the Unix epoch."""

    length: timedelta = 5 * MINUTE
    slide: timedelta = MINUTE

    def __post_init__(self):
        if not timedelta(0) < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "The window length must be a whole number of slides, and the slide must be positive."
            )

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.length // self.slide


STANDARD_WINDOWS = Windows()
CHART_HORIZONS = (
    Windows(15 * MINUTE, 15 * MINUTE),
    Windows(60 * MINUTE, 5 * MINUTE),
    Windows(300 * MINUTE, 60 * MINUTE),
)


def filter_keyed_quotes(quotes: DataFrame) -> DataFrame:
    """Drop quotes with a null symbol or poll time, since they cannot be assigned to a time series."""
    return quotes.filter(col("symbol").isNotNull() & col("polled_at").isNotNull())


def window_metrics(
    quotes: DataFrame, windows: Windows = STANDARD_WINDOWS, tasks: int | None = None
) -> DataFrame:
    """Compute metrics per symbol and window in a single pass over the quotes, without a join."""
    return window_metrics_with_counts(quotes, windows, tasks).drop("quote_count")


def window_metrics_with_counts(
    quotes: DataFrame, windows: Windows = STANDARD_WINDOWS, tasks: int | None = None
) -> DataFrame:
    """Compute metrics per symbol and window, including the window's ``quote_count``.

    Quotes are pre-aggregated to one pane per symbol and slide before the first shuffle, regardless of symbol volume.
    This saves nothing when panes hold about one quote each; set ``tasks`` to repartition across that many tasks instead.
    """
    return pane_metrics(
        aggregate_price_panes(filter_keyed_quotes(quotes), windows.slide, tasks=tasks),
        windows,
        tasks,
    )


def pane_metrics(
    panes: DataFrame, windows: Windows = STANDARD_WINDOWS, tasks: int | None = None
) -> DataFrame:
    """Compute `window_metrics_with_counts` from the output of `aggregate_price_panes`, with panes one slide long."""
    if windows.overlap <= _MAX_NEIGHBOURS:
        windowed = build_windows_from_lags(panes, windows.slide, windows.overlap, tasks)
    else:
        windowed = build_pooled_windows(panes, windows.slide, [(windows.overlap, 1)])
    return windowed.select(*metric_columns(col("window_end"), windows), "quote_count")


def metric_columns(window_end: Column, windows: Windows) -> list[Column]:
    """Build the metrics schema's columns from ``symbol``, ``avg_price``, ``price_volatility`` and ``previous_price``."""
    return [
        shift(window_end, -windows.length).alias("window_start"),
        window_end.alias("window_end"),
        *_measure_columns(),
    ]


def metrics_by_horizon(
    quotes: DataFrame, horizons: Sequence[Windows] = CHART_HORIZONS
) -> DataFrame:
    """Compute metrics for several window specs, each in whole minutes, in a single pass over the quotes.

    All specs share the same panes, whose length is the greatest common divisor of the slides.
    """
    if any(windows.slide % MINUTE for windows in horizons):
        raise ValueError(
            "Horizons are labelled in minutes, so their slides must be whole minutes."
        )
    pane_length = (
        math.gcd(*(to_micros(windows.slide) for windows in horizons)) * MICROSECOND
    )
    specs_in_panes = [
        (windows.length // pane_length, windows.slide // pane_length)
        for windows in horizons
    ]
    windowed = build_pooled_windows(
        aggregate_price_panes(filter_keyed_quotes(quotes), pane_length),
        pane_length,
        specs_in_panes,
    )
    horizon_columns = [
        (col(name) * (pane_length // MINUTE)).alias(f"{name}_minutes")
        for name in ("length", "slide")
    ]
    window_start = shift("window_end", -pane_length, col("length")).alias(
        "window_start"
    )
    return windowed.select(
        *horizon_columns, window_start, "window_end", *_measure_columns()
    )


def final_watermark(
    quotes: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> Column:
    """Return the watermark a stream would reach after processing all the quotes."""
    return (
        filter_keyed_quotes(quotes).agg(shift(F.max("polled_at"), -lateness)).scalar()
    )


def filter_closed_windows(
    windowed: DataFrame, quotes: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Keep the windows that a stream over these quotes would have closed: the batch equivalent of a watermark."""
    return windowed.filter(col("window_end") <= final_watermark(quotes, lateness))


def assign_sliding_windows(
    quotes: DataFrame, windows: Windows = STANDARD_WINDOWS
) -> DataFrame:
    """Expand each quote to one row per ``window`` that contains it. Supports batch and streaming input."""
    return quotes.withColumn(
        "window",
        window(
            "polled_at",
            to_interval_string(windows.length),
            to_interval_string(windows.slide),
        ),
    )


def window_prices(quotes: DataFrame, windows: Windows = STANDARD_WINDOWS) -> DataFrame:
    """Compute quote count, average price and volatility per symbol and non-empty ``window``, in batch or streaming."""
    price = finite_or_null("close_price")
    return (
        assign_sliding_windows(filter_keyed_quotes(quotes), windows)
        .groupBy("window", "symbol")
        .agg(
            count("*").alias("quote_count"),
            avg(price).alias("avg_price"),
            safe_stddev(price).alias("price_volatility"),
        )
    )


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace Spark's ``window`` struct with leading ``window_start`` and ``window_end`` columns."""
    bounds = [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]
    return df.select(*bounds, "*").drop("window")


def join_previous_window(prices: DataFrame, slide: timedelta = MINUTE) -> DataFrame:
    """Add the symbol's ``avg_price`` from one slide earlier as ``previous_price``, dropping windows with no predecessor.

    Use this for windows that are already aggregated. For raw quotes, `window_metrics` avoids the join.
    """
    previous_prices = prices.select(
        "symbol",
        shift("window_start", slide).alias("window_start"),
        col("avg_price").alias("previous_price"),
    )
    return prices.join(previous_prices, ["symbol", "window_start"]).select(
        *prices.columns, "previous_price"
    )


def _measure_columns() -> list[Column]:
    change = suppress_noise(pct_change("avg_price", "previous_price"))
    return [
        col("symbol"),
        col("avg_price"),
        col("price_volatility"),
        change.alias("price_pct_change"),
    ]
