"""Helpers for comparing tables regardless of row order, with a floating-point tolerance."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.sources.tables import TABLE_SCHEMAS


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order. Timestamps with a time zone become timezone-aware datetimes."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | Iterable[tuple],
    tolerance: float = 1e-9,
):
    """Assert that two tables contain the same rows, including duplicates, in any order."""
    left, right = (
        _sort_rows(collect_rows(side) if isinstance(side, DataFrame) else side)
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row} ({len(left)}/{len(right)} rows)"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, tables_dir: str) -> int:
    """Assert that a DataFrame has the same schema and rows as its reference SQL, and return the row count."""
    actual = actual_df.toArrow()
    expected = run_sql(sql, tables_dir)
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert_rows(
        collect_rows(_timestamps_to_ints(actual)),
        collect_rows(_timestamps_to_ints(expected)),
    )
    return actual.num_rows


def _timestamps_to_ints(table: pa.Table) -> pa.Table:
    """Cast timestamp columns to int64, since building millions of datetimes would take longer than the queries."""
    columns = [
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "wall clock"
    return str(data_type)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows, using float and list columns last so that floating-point error cannot misalign the comparison."""
    rows = [tuple(row) for row in rows]
    is_inexact = [
        any(isinstance(value, float | list) for value in column)
        for column in zip(*rows)
    ]
    column_order = sorted(range(len(is_inexact)), key=is_inexact.__getitem__)
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in column_order]
    )


def _sort_key(value):
    if isinstance(value, list):
        return (2, [_sort_key(item) for item in value])
    return (0,) if value is None else (1,) if value != value else (2, value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
