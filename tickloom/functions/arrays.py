"""Column expressions for small arrays."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_repeat,
    arrays_zip,
    ceil,
    concat,
    element_at,
    floor,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)


def array_literal(values: Iterable[float], element_type: str = "double") -> Column:
    """Build a numeric array from a single literal to keep the query plan small; ``lit`` adds a node per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def sum_arrays(arrays: Column, length: int) -> Column:
    """Return the element-wise sum of an array of equal-length arrays."""
    zeros = array_repeat(lit(0.0), length)
    return aggregate(arrays, zeros, lambda acc, x: zip_with(acc, x, lambda a, b: a + b))


def scan_array(
    items: Column | str, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan in one pass, returning the initial state followed by the state after each item."""

    def append_next_state(states: Column, item: Column) -> Column:
        return array_append(states, step(element_at(states, -1), item))

    return aggregate(items, array(initial), append_next_state)


def labeled_entry(label: Column, value: Column) -> Column:
    """Build a (label, value) struct in the format expected by `align_to_labels`."""
    return struct(label.alias("label"), value.alias("value"))


def align_to_labels(entries: Column, labels: Column) -> Column:
    """Return entry values in ascending label order, with null for missing labels. Entry labels must be distinct."""
    missing_labels = array_except(labels, entries["label"])
    null_entries = arrays_zip(
        missing_labels.alias("label"), array().cast("array<double>").alias("value")
    )
    padded_entries = when(size(entries) == size(labels), entries).otherwise(
        concat(entries, null_entries)
    )
    return sort_array(padded_entries)["value"]


def sorted_quantile(sorted_values: Column, q: float) -> Column:
    """Return the exact, linearly interpolated quantile of an array sorted in ascending order, or null if it is empty."""
    position = (size(sorted_values) - 1) * float(q)
    lower, upper = (
        get(sorted_values, index.cast("int"))
        for index in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * (position - floor(position))
