"""Append-only Parquet stores for quotes and metrics, partitioned by UTC date and symbol.

    metrics/date=2024-03-13/symbol_key=5-of-8/part-....parquet

Symbols are hashed into `NUM_BUCKETS` partitions by default. Pass ``buckets`` to change the count, or None for one
partition per symbol. The symbol is also stored as a data column, so any symbol string round-trips unchanged.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StructField, StructType

from tickloom import schemas
from tickloom.functions.clock import (
    HOUR,
    MICROSECOND,
    floor_time,
    in_time_range,
    shift,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from tickloom.functions.symbols import folder_may_contain, symbol_folder
from tickloom.sources.folders import Folder
from tickloom.sources.tables import read_files, stream_files
from tickloom.sources.versioned import Partitioning, VersionedTable

NUM_BUCKETS = 8
_DATE, _FOLDER = "date", "symbol_key"

# Spark resolves file columns case-insensitively, so provider columns that differ only in case need no mapping.
_PROVIDER_COLUMN_MAP = {
    name: provider_name
    for name, provider_name in zip(
        schemas.QUOTES_SCHEMA.names, schemas.PROVIDER_COLUMNS
    )
    if provider_name.lower() != name
}
_COMBINED_QUOTES_SCHEMA = StructType(
    [
        *schemas.LANDED_QUOTES_SCHEMA,
        *(
            StructField(provider_name, schemas.QUOTES_SCHEMA[name].dataType)
            for name, provider_name in _PROVIDER_COLUMN_MAP.items()
        ),
    ]
)


class SymbolStore(ABC):
    """Fixed-schema store partitioned by date and symbol. Write to it in batch mode or from one stream, not both."""

    schema: StructType
    time_column: str

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = NUM_BUCKETS
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.buckets = buckets

    @property
    def checkpoint(self) -> str:
        """Checkpoint location of the writing stream, kept inside the store so both are moved or deleted together."""
        return f"{self.folder.path}/_checkpoint"

    def append(self, df: DataFrame) -> None:
        """Append rows, writing one file per partition, or more if the data size requires it."""
        if (self.folder / "_spark_metadata").exists():
            raise ValueError(
                f"{self.folder.path} is written by a stream; readers would not see appended rows."
            )
        rebalanced_df = self._foldered(df).hint("rebalance", _DATE, _FOLDER)
        sorted_df = rebalanced_df.sortWithinPartitions(
            _DATE, _FOLDER, "symbol", self.time_column
        )
        sorted_df.write.mode("append").partitionBy(_DATE, _FOLDER).parquet(
            self.folder.path
        )

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends to the store with exactly-once semantics."""
        writer = self._spread(self._foldered(stream)).writeStream
        return (
            writer.format("parquet")
            .partitionBy(_DATE, _FOLDER)
            .option("path", self.folder.path)
        )

    def dates(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> list[str]:
        """Return the sorted partition dates, optionally only those that overlap a time range."""
        return _filter_dates_in_range(self._appended_dates(), start, end)

    def read(
        self,
        symbols: Sequence[str] | None = None,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read the store, optionally filtered by symbols and the range ``[start, end)``, with partition pruning."""
        dates = self.dates(start, end) if start or end else None
        return self._read(dates, symbols).filter(
            in_time_range(self.time_column, start, end)
        )

    def read_or_empty(
        self,
        symbols: Sequence[str] | None = None,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the store does not exist. Other errors still propagate."""
        return (
            self.read(symbols, start, end)
            if self.folder.exists()
            else schemas.empty_table(self.spark, self.schema)
        )

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream new files from all partitions. The store does not need to exist yet."""
        return _stream_folder(self.spark, self.folder, self.schema, max_files)

    def _read(
        self, dates: Collection[str] | None, symbols: Sequence[str] | None = None
    ) -> DataFrame:
        return self._appended(_build_date_filter(dates), symbols)

    def _appended(
        self, date_filter: Column, symbols: Sequence[str] | None = None
    ) -> DataFrame:
        partitioned_schema = StructType(
            [
                *self.schema,
                StructField(_DATE, DateType()),
                StructField(_FOLDER, schemas.TEXT),
            ]
        )
        df = (
            self.spark.read.schema(partitioned_schema)
            .parquet(self.folder.path)
            .filter(date_filter)
        )
        if symbols is not None:
            df = df.filter(
                folder_may_contain(col(_FOLDER), symbols)
                & col("symbol").isin(list(symbols))
            )
        return df.drop(_DATE, _FOLDER)

    def _appended_dates(self) -> list[str]:
        values = (
            name.removeprefix(f"{_DATE}=")
            for name in self.folder.names()
            if name.startswith(f"{_DATE}=")
        )
        return [value for value in values if value[-1].isdigit()]

    def _foldered(self, df: DataFrame) -> DataFrame:
        partition_columns = {
            _DATE: utc_date(self.time_column),
            _FOLDER: symbol_folder("symbol", self.buckets),
        }
        return schemas.conform_to_schema(df, self.schema).withColumns(partition_columns)

    @abstractmethod
    def _spread(self, stream: DataFrame) -> DataFrame:
        """Distribute a stream's rows across write tasks. Spark does not size streaming tasks by data volume."""


class QuoteStore(SymbolStore):
    """Store of landed quotes using the ten-field quote schema.

    Streaming reads and `read_landed` also accept files landed by other pollers, in any directory layout and with either
    the standard or the provider's column names.
    """

    schema = schemas.QUOTES_SCHEMA
    time_column = "polled_at"

    def stream(self, max_files: int | None = None) -> DataFrame:
        return self.stream_landed(max_files).drop("landed_at")

    def stream_landed(self, max_files: int | None = None) -> DataFrame:
        """Streaming equivalent of `read_landed`."""
        self._refuse_other_tables()
        return _normalize_landed_quotes(
            _stream_folder(self.spark, self.folder, _COMBINED_QUOTES_SCHEMA, max_files)
        )

    def read_landed(self) -> DataFrame:
        """Read the quotes with ``landed_at``, falling back to the file modification time where it is missing."""
        self._refuse_other_tables()
        return _normalize_landed_quotes(
            read_files(self.spark, self.folder.path, _COMBINED_QUOTES_SCHEMA)
        )

    def _refuse_other_tables(self) -> None:
        """Check one footer for the key columns. With an explicit schema, any Parquet file would read as null quotes."""
        if not self.folder.exists():
            return
        for (path,) in (
            read_files(self.spark, self.folder.path, self.schema)
            .select("_metadata.file_path")
            .head(1)
        ):
            columns = self.spark.read.parquet(unquote(path)).columns
            if not any(
                set(names[:2]) <= set(columns)
                for names in (self.schema.names, schemas.PROVIDER_COLUMNS)
            ):
                raise ValueError(
                    f"{path} has no columns for the symbol and the poll time, only {columns}."
                )

    def _spread(self, stream: DataFrame) -> DataFrame:
        """Keep the input partitioning, since quotes can be heavily skewed toward one symbol."""
        return stream


class MetricsStore(SymbolStore):
    """Store of window metrics.

    Appended files are never modified, so a stream can keep writing. Restated windows and compacted dates are stored in
    a separate table and override the appended rows at read time.
    """

    schema = schemas.METRICS_SCHEMA
    time_column = "window_start"
    keys = ["symbol", "window_start"]

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = NUM_BUCKETS
    ):
        super().__init__(spark, path, buckets)
        date_partitioning = Partitioning(_DATE, utc_date("window_start"))
        self._rewritten = VersionedTable(
            spark, f"{self.folder.path}/_rewritten", self.schema, date_partitioning
        )
        self._compacted, self._restated_hours = (
            self.folder / "_compacted",
            self.folder / "_restated" / "hours",
        )

    def append(self, df: DataFrame) -> None:
        if compacted_dates := self._compacted.names():
            is_uncompacted = (
                ~utc_date("window_start").cast("string").isin(compacted_dates)
            )
            df = df.filter(
                assert_true(
                    is_uncompacted, "A compacted date takes upserts only"
                ).isNull()
            )
        super().append(df)

    def upsert(self, metrics: DataFrame) -> None:
        """Upsert individual windows. The input is evaluated multiple times."""
        self._rewritten.upsert(metrics, self.keys)
        hours = metrics.select(
            floor_time("window_start", HOUR).alias("window_start")
        ).distinct()
        hours.write.mode("append").parquet(self._restated_hours.path)

    def compact(self) -> list[str]:
        """Compact each completed date into a few sorted files, unless already done, and return all completed dates.

        Windows close in order, so a date is complete once a later date has appended rows.
        """
        appended_dates = reversed(_filter_dates_in_range(self._appended_dates()))
        latest_date = next(
            (
                date
                for date in appended_dates
                if not self._appended(_build_date_filter([date])).isEmpty()
            ),
            None,
        )
        dates = self.dates()
        completed_dates = dates[: dates.index(latest_date)] if latest_date else []
        if pending_dates := set(completed_dates).difference(self._compacted.names()):
            self._rewritten.patch(self._read(pending_dates), order=self.keys)
            for date in pending_dates:
                self._compacted.mark(date)
        return completed_dates

    def superseded(self) -> list[str]:
        """Return the directories superseded by compaction and upserts, for a retention job to expire."""
        return [
            f"{self.folder.path}/{_DATE}={date}" for date in self._compacted.names()
        ] + self._rewritten.superseded()

    def dates(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> list[str]:
        return _filter_dates_in_range(
            [*self._appended_dates(), *self._rewritten.partitions()], start, end
        )

    def read_newest_date(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the latest non-empty date, optionally within a time range. A leaderboard needs only this date."""
        daily_dfs = (
            self._read([date]).filter(in_time_range("window_start", start, end))
            for date in self.dates(start, end)[::-1]
        )
        return next(
            (df for df in daily_dfs if not df.isEmpty()),
            schemas.empty_table(self.spark, self.schema),
        )

    def read_hours(self, windows: DataFrame) -> DataFrame:
        """Read all rows in the hours that contain a ``window_start`` from ``windows``."""
        hour = time_bucket_index("window_start", HOUR)
        date_by_hour = dict(
            windows.select(hour, utc_date("window_start").cast("string"))
            .distinct()
            .collect()
        )
        first_hour, last_hour = (
            time_bucket_start(lit(agg_fn(date_by_hour, default=0)).cast("long"), HOUR)
            for agg_fn in (min, max)
        )
        df = self._read(set(date_by_hour.values())).filter(
            col("window_start").between(first_hour, shift(last_hour, HOUR))
        )
        return df.filter(hour.isin(list(date_by_hour)))

    def stream_changes(self) -> DataFrame:
        """Return a change stream with a ``window_start`` for every hour that is appended to or restated."""
        change_schema = schemas.build_schema(window_start=schemas.INSTANT)
        return _stream_folder(self.spark, self.folder, change_schema).union(
            _stream_folder(self.spark, self._restated_hours, change_schema)
        )

    def _read(
        self, dates: Collection[str] | None, symbols: Sequence[str] | None = None
    ) -> DataFrame:
        compacted_dates = set(self._compacted.names())
        appended_df = self._appended(
            _build_date_filter(dates) & ~_build_date_filter(compacted_dates), symbols
        )
        rewritten_dates = {
            date
            for date in self._rewritten.partitions()
            if dates is None or date in dates
        }
        if not rewritten_dates:
            return appended_df
        rewritten_df = self._rewritten.read(rewritten_dates)
        if symbols is not None:
            rewritten_df = rewritten_df.filter(col("symbol").isin(list(symbols)))
        replaced_keys = self._rewritten.read(rewritten_dates - compacted_dates).select(
            self.keys
        )
        return rewritten_df.unionByName(
            appended_df.join(replaced_keys, self.keys, "left_anti")
        )

    def _spread(self, stream: DataFrame) -> DataFrame:
        """Write one file per bucket, hour and batch. Buckets are balanced, as each symbol has one row per window."""
        return stream.repartition(_FOLDER, time_bucket_index("window_start", HOUR))


def read_provider_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read metrics from another job that stores the symbol only as a partition column, such as ``Index=000001``.

    The schema is explicit because partition type inference would parse that symbol as the integer 1.
    """
    symbol_column = schemas.PROVIDER_COLUMNS[0]
    fields = [
        StructField(symbol_column, schemas.TEXT) if field.name == "symbol" else field
        for field in schemas.METRICS_SCHEMA
    ]
    df = spark.read.schema(StructType(fields)).parquet(str(path))
    return schemas.conform_to_schema(
        df.withColumnRenamed(symbol_column, "symbol"), schemas.METRICS_SCHEMA
    )


def _normalize_landed_quotes(raw_df: DataFrame) -> DataFrame:
    fallbacks = _PROVIDER_COLUMN_MAP | {"landed_at": "_metadata.file_modification_time"}
    coalesced_df = raw_df.withColumns(
        {name: coalesce(name, fallback) for name, fallback in fallbacks.items()}
    )
    return coalesced_df.select(schemas.LANDED_QUOTES_SCHEMA.names)


def _stream_folder(
    spark: SparkSession,
    folder: Folder,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    folder.make()
    return stream_files(spark, folder.path, schema, max_files)


def _build_date_filter(dates: Collection[str] | None) -> Column:
    return lit(True) if dates is None else col(_DATE).cast("string").isin(sorted(dates))


def _filter_dates_in_range(
    dates: Iterable[str], start: datetime | None = None, end: datetime | None = None
) -> list[str]:
    parsed_dates = sorted(
        (tuple(map(int, date.rsplit("-", 2))), date) for date in set(dates)
    )
    first_day, last_day = (
        bound and bound.astimezone(UTC).timetuple()[:3]
        for bound in (start, end and end - MICROSECOND)
    )
    return [
        date
        for day, date in parsed_dates
        if (first_day or day) <= day <= (last_day or day)
    ]
