"""Schemas for the input tables and stores. Files are always read with these explicit schemas, never inferred ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INSTANT = TimestampType()
DOUBLE = DoubleType()
LONG = LongType()
INT = IntegerType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PRICE_FIELDS = dict(
    open_price=DOUBLE, high_price=DOUBLE, low_price=DOUBLE, close_price=DOUBLE
)
BAR_VALUE_FIELDS = dict(
    **PRICE_FIELDS, volume=LONG, dividends=DOUBLE, stock_splits=DOUBLE
)

QUOTES_SCHEMA = build_schema(
    symbol=TEXT, polled_at=INSTANT, bar_text=TEXT, **BAR_VALUE_FIELDS
)
LANDED_QUOTES_SCHEMA = build_schema(
    symbol=TEXT, polled_at=INSTANT, bar_text=TEXT, **BAR_VALUE_FIELDS, landed_at=INSTANT
)
BARS_SCHEMA = build_schema(ticker=TEXT, bar_time=INSTANT, **BAR_VALUE_FIELDS)
FETCHED_BARS_SCHEMA = build_schema(
    ticker=TEXT, bar_time=INSTANT, **BAR_VALUE_FIELDS, fetched_at=INSTANT
)
STANDBY_QUOTES_SCHEMA = build_schema(
    symbol=TEXT,
    polled_local=TimestampNTZType(),
    host_zone=TEXT,
    bar_text=TEXT,
    **PRICE_FIELDS,
    volume=INT,
    capital_gains=DOUBLE,
)
WATCHLISTS_SCHEMA = build_schema(list_id=LONG, ticker=TEXT)
INSTRUMENTS_SCHEMA = build_schema(
    symbol=TEXT, exchange_code=TEXT, kind=TEXT, title=TEXT
)
EXCHANGES_SCHEMA = build_schema(
    exchange_code=TEXT, zone_name=TEXT, opens_minute=INT, closes_minute=INT
)

METRICS_SCHEMA = build_schema(
    window_start=INSTANT,
    window_end=INSTANT,
    symbol=TEXT,
    avg_price=DOUBLE,
    price_volatility=DOUBLE,
    price_pct_change=DOUBLE,
)
METRIC_COLUMNS = ("avg_price", "price_volatility", "price_pct_change")
SERIES_SCHEMA = build_schema(
    symbol=TEXT, window_start=INSTANT, avg_price=DOUBLE, price_volatility=DOUBLE
)
SUMMARY_SCHEMA = build_schema(
    symbol=TEXT,
    window_start=INSTANT,
    avg_price=DOUBLE,
    price_pct_change=DOUBLE,
    price_volatility=DOUBLE,
    volatility_alert=INT,
    board_rank=INT,
    direction=TEXT,
)

# Column names in quote files that use the price provider's original headers, in QUOTES_SCHEMA field order.
PROVIDER_COLUMNS = (
    "Index",
    "StreamDatetime",
    "Datetime",
    "Open",
    "High",
    "Low",
    "Close",
    "Volume",
    "Dividends",
    "Stock Splits",
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match the schema, filling missing columns with null and dropping extra ones."""
    existing_columns = set(df.columns)
    return df.select(
        [
            (col(f.name) if f.name in existing_columns else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        ]
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it can be optimized away."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)
