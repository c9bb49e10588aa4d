"""Input table readers. Each table is a Parquet file or directory named ``<table>.parquet`` in a common directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schemas

TABLE_SCHEMAS = {
    "quotes": schemas.LANDED_QUOTES_SCHEMA,
    "standby_quotes": schemas.STANDBY_QUOTES_SCHEMA,
    "bars": schemas.BARS_SCHEMA,
    "bar_revisions": schemas.FETCHED_BARS_SCHEMA,
    "watchlists": schemas.WATCHLISTS_SCHEMA,
    "instruments": schemas.INSTRUMENTS_SCHEMA,
    "exchanges": schemas.EXCHANGES_SCHEMA,
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, input_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read an input table as a stream, with its declared schema or a narrower one."""
    # The streaming file source rejects a single-file path, but accepts a glob that matches a file or a directory.
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(input_dir))
    return stream_files(
        spark, f"{escaped_dir}/{{{name}.parquet}}", schema or TABLE_SCHEMAS[name]
    )


def read_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Recursively read the Parquet files under a path. Columns missing from a file are read as null."""
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(str(path))
    )


def stream_files(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Recursively stream the Parquet files under a path, reading at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(str(path))
