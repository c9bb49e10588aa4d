"""Helpers for building small test tables. All symbols and prices are synthetic."""

import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.clock import MINUTE


def at(time_of_day: str, day: str = "2024-01-02") -> datetime:
    """Return the UTC timestamp for a time of day on the given date."""
    return datetime.fromisoformat(f"{day} {time_of_day}").replace(tzinfo=UTC)


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_quote(
    symbol: str | None, time: str | datetime | None, close: float | None, **overrides
) -> dict:
    polled_at = at(time) if isinstance(time, str) else time
    return {
        "symbol": symbol,
        "polled_at": polled_at,
        "close_price": close,
        "landed_at": polled_at,
        **overrides,
    }


def quotes(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, schemas.LANDED_QUOTES_SCHEMA, rows)


def make_bar(
    ticker: str, time: str | datetime, close: float | None, **overrides
) -> dict:
    bar_time = at(time) if isinstance(time, str) else time
    return {"ticker": ticker, "bar_time": bar_time, "close_price": close, **overrides}


def make_metric(
    symbol: str,
    start_time: str,
    price: float | None,
    volatility: float | None,
    change: float | None,
) -> tuple:
    """Build a metrics row for the five-minute window beginning at `start_time`."""
    return (
        at(start_time),
        at(start_time) + 5 * MINUTE,
        symbol,
        price,
        volatility,
        change,
    )


def write_stream_file(
    source_dir: Path, *rows: dict, schema: StructType = schemas.LANDED_QUOTES_SCHEMA
) -> None:
    """Write the rows to a new Parquet file in a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows), source_dir / f"{uuid.uuid4().hex}.parquet"
    )
