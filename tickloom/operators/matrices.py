"""Reshape metrics into time-by-symbol or symbol-by-time matrices.

A column per symbol does not scale to a million symbols, so a matrix has one row per window or symbol and stores its
cells in an array. Cells are shuffled as *sparse rows*, which hold only the ``entries`` that exist. Empty cells and
labels are added after the last shuffle. For a short, known list of symbols, `pivot_symbols` returns ordinary columns.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    raise_error,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tickloom.functions.arrays import align_to_labels
from tickloom.functions.clock import (
    DISPLAY_ZONE,
    HOUR,
    floor_time,
    in_time_range,
    format_time_label,
)
from tickloom.functions.prices import clamp_change
from tickloom.operators.joins import salted_join
from tickloom.operators.summary import get_watchlist_members
from tickloom.workspace import materialize_lookup_table, materialize

_DUPLICATE_WINDOW_MESSAGE = "The metrics hold a symbol and window twice"


class DuplicateWindowError(ValueError):
    """Raised when metrics have duplicate rows for a symbol and window, making the value to chart ambiguous."""


def pivot_symbols(
    metrics: DataFrame, value_col: str, symbols: Sequence[str]
) -> DataFrame:
    """Pivot the given symbols into columns, with one row per window in time order. Fails on duplicate cells."""
    symbols = list(dict.fromkeys(symbols))
    unique_value = when(
        count("*") > 1, raise_error(_DUPLICATE_WINDOW_MESSAGE)
    ).otherwise(F.max(value_col))
    cells = (
        metrics.filter(col("symbol").isin(symbols))
        .groupBy("window_start", "symbol")
        .agg(unique_value.alias("cell"))
    )
    # Pivot on position and rename at the end, because symbols may contain dots or differ only in case.
    indexed_cells = cells.withColumn(
        "place", array_position(lit(symbols).cast("array<string>"), col("symbol"))
    )
    matrix = (
        indexed_cells.groupBy("window_start")
        .pivot("place", list(range(1, len(symbols) + 1)))
        .agg(F.max("cell"))
    )
    return matrix.orderBy("window_start").toDF("window_start", *symbols)


def time_by_symbol(metrics: DataFrame, value_col: str) -> DataFrame:
    """Return one row per window in time order, with all symbols as ``labels`` and a metric's ``values``.

    Missing cells are null. Raises `DuplicateWindowError` on duplicate cells.
    """
    sparse_rows = build_sorted_sparse_rows(
        metrics, ["window_start"], "symbol", [value_col]
    )
    return _densify_rows(
        sparse_rows.withColumn("labels", build_axis_labels(sparse_rows).scalar()),
        value_col,
    )


def symbol_by_time(
    metrics: DataFrame,
    value_col: str,
    start: datetime | None = None,
    end: datetime | None = None,
    zone: str = DISPLAY_ZONE,
) -> DataFrame:
    """Return the transpose of `time_by_symbol` for windows from ``start`` up to ``end``, with minute labels in ``zone``."""
    sparse_rows = build_sorted_sparse_rows(
        metrics.filter(in_time_range("window_start", start, end)),
        ["symbol"],
        "window_start",
        [value_col],
    )
    axis = build_axis_labels(sparse_rows).select(
        struct("labels", minute_labels("labels", zone).alias("captions"))
    )
    matrix = _densify_rows(
        sparse_rows.withColumn("axis", axis.scalar()).select("*", "axis.*"), value_col
    )
    return matrix.select("symbol", col("captions").alias("labels"), "values")


def explode_matrix(matrix: DataFrame, label_col: str, value_col: str) -> DataFrame:
    """Explode a matrix into one row per cell, including empty cells. ``place`` is the zero-based column index."""
    cells = matrix.select(
        "*", posexplode(arrays_zip("labels", "values")).alias("place", "cell")
    )
    flattened = cells.withColumns(
        {label_col: col("cell.labels"), value_col: col("cell.values")}
    )
    return flattened.drop("labels", "values", "cell")


def change_heatmap(metrics: DataFrame, zone: str = DISPLAY_ZONE) -> DataFrame:
    """Return a cell for every symbol and window with its percent change, if any, both raw and clamped to the colour scale."""
    sparse_rows = build_hourly_sparse_rows(metrics, ["price_pct_change"])
    hourly_axes = materialize_lookup_table(
        build_axis_labels(sparse_rows, ["hour_start"]).withColumn(
            "captions", minute_labels("labels", zone)
        )
    )
    # The result is dense by definition. Building it per hour keeps each row's arrays small.
    symbols = (
        sparse_rows.select("symbol")
        .distinct()
        .withColumn("hours", hourly_axes.agg(collect_list("hour_start")).scalar())
    )
    symbol_hours = symbols.select("symbol", explode("hours").alias("hour_start"))
    joined = symbol_hours.join(sparse_rows, ["hour_start", "symbol"], "left").join(
        hourly_axes, "hour_start"
    )
    matrix = _densify_rows(
        joined.withColumn("entries", coalesce("entries", array())), "price_pct_change"
    )
    return explode_matrix(matrix, "window_start", "price_pct_change").select(
        "symbol",
        "window_start",
        col("captions")[col("place")].alias("time_label"),
        "price_pct_change",
        clamp_change("price_pct_change").alias("clamped_change"),
    )


def watchlist_change_matrices(metrics: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Build a time-by-symbol matrix of percent change for each watchlist, covering its symbols that have metrics.

    Evaluating the result fails if a watchlist symbol has a duplicate window.
    """
    changes = materialize(metrics.select("symbol", "window_start", "price_pct_change"))
    symbols_with_metrics = materialize_lookup_table(changes.select("symbol").distinct())
    members = materialize(
        get_watchlist_members(watchlists).join(
            symbols_with_metrics, "symbol", "left_semi"
        )
    )
    cells = salted_join(members, changes, ["symbol"]).repartition(
        "list_id", "window_start"
    )
    sparse_rows = build_sparse_rows(
        cells, ["list_id", "window_start"], "symbol", ["price_pct_change"]
    )
    entries = when(
        _has_duplicate_labels(), raise_error(_DUPLICATE_WINDOW_MESSAGE)
    ).otherwise(col("entries"))
    labels = materialize_lookup_table(
        members.groupBy("list_id").agg(
            sort_array(collect_list("symbol")).alias("labels")
        )
    )
    matrices = _densify_rows(
        sparse_rows.withColumn("entries", entries).join(labels, "list_id"),
        "price_pct_change",
    )
    return matrices.withColumnsRenamed({"labels": "symbols", "values": "changes"})


def build_sparse_rows(
    cells: DataFrame, row_keys: Sequence[str], label_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Group cells by row key into an unordered ``entries`` array of structs, each with a column ``label`` and its values."""
    return cells.groupBy(*row_keys).agg(
        collect_list(struct(col(label_col).alias("label"), *value_cols)).alias(
            "entries"
        )
    )


def build_sorted_sparse_rows(
    cells: DataFrame, row_keys: Sequence[str], label_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build and materialize sparse rows sorted by row key, validated with `require_unique_labels`."""
    return require_unique_labels(
        materialize(
            build_sparse_rows(cells, row_keys, label_col, value_cols).orderBy(*row_keys)
        ),
        row_keys[-1],
    )


def build_hourly_sparse_rows(
    metrics: DataFrame, value_cols: Sequence[str], *, in_ranges: bool = False
) -> DataFrame:
    """Build and materialize sparse rows per ``hour_start`` and symbol, validated with `require_unique_labels`.

    ``in_ranges`` range-partitions them evenly by hour and symbol, so they can be written without another shuffle.
    """
    cells = metrics.withColumn("hour_start", floor_time("window_start", HOUR))
    row_keys = ["hour_start", "symbol"]
    partitioned = cells.repartitionByRange(*row_keys) if in_ranges else cells
    return require_unique_labels(
        materialize(
            build_sparse_rows(partitioned, row_keys, "window_start", value_cols)
        ),
        "symbol",
    )


def require_unique_labels(sparse_rows: DataFrame, key: str) -> DataFrame:
    """Return the rows unchanged, or raise `DuplicateWindowError` if any row has a duplicate label.

    The cells are already grouped into arrays, so the check does not need to shuffle them.
    """
    example_key = sparse_rows.filter(_has_duplicate_labels()).agg(F.min(key)).first()[0]
    if example_key is not None:
        raise DuplicateWindowError(
            f"{_DUPLICATE_WINDOW_MESSAGE}, for instance where {key} is {example_key}."
        )
    return sparse_rows


def build_axis_labels(
    sparse_rows: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Collect the distinct labels, overall or per group, into a sorted ``labels`` array the length of a dense row."""
    distinct_labels = sparse_rows.select(
        *group_keys, explode("entries.label").alias("label")
    ).distinct()
    return distinct_labels.groupBy(*group_keys).agg(
        sort_array(collect_list("label")).alias("labels")
    )


def minute_labels(timestamps_col: str, zone: str) -> Column:
    return transform(
        timestamps_col, lambda timestamp: format_time_label(timestamp, "minute", zone)
    )


def align_to_axis(labels: Column, value_col: str) -> Column:
    """Align one value field of a sparse row's entries to the axis labels, filling missing cells with null."""
    entries = arrays_zip(
        col("entries.label").alias("label"), col("entries")[value_col].alias("value")
    )
    return align_to_labels(entries, labels)


def _densify_rows(sparse_rows: DataFrame, value_col: str) -> DataFrame:
    return sparse_rows.withColumn(
        "values", align_to_axis(col("labels"), value_col)
    ).drop("entries")


def _has_duplicate_labels() -> Column:
    return size(array_distinct("entries.label")) < size("entries")
