"""Store maintenance jobs. Each is idempotent: rerunning it after an interruption neither loses nor duplicates rows."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, unix_micros, when
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.clock import utc_date
from tickloom.operators.ingest import replace_nan_with_null
from tickloom.operators.metrics import STANDARD_WINDOWS, Windows
from tickloom.operators.quality import split_by_validity
from tickloom.operators.repairs import restated_metrics
from tickloom.session import run_concurrently
from tickloom.sources.stores import MetricsStore
from tickloom.sources.versioned import Partitioning, VersionedTable
from tickloom.workspace import broadcast_if_small, materialize, estimate_size_bytes

ROWS_PER_FILE = 10_000_000
# Each file is sorted by a single task, so its in-memory size is capped as well.
SORT_PARTITION_BYTES = 256 * 2**20
_BAR_KEYS = ["ticker", "bar_time"]


class RowCountMismatch(RuntimeError):
    """Raised when the row counts of a rewrite do not match those of its input."""


@dataclass(frozen=True)
class ValidationResult:
    """The two output tables of `validate_quotes`."""

    accepted: VersionedTable
    quarantine: VersionedTable


def validate_quotes(quotes: DataFrame, path: str) -> ValidationResult:
    """Write quotes that pass the bar validation rules to ``accepted``, and the rest to ``quarantine`` with a reason."""
    spark = quotes.sparkSession
    valid_df, invalid_df = split_by_validity(quotes)
    accepted = VersionedTable(spark, f"{path}/accepted", valid_df.schema)
    quarantine = VersionedTable(spark, f"{path}/quarantine", invalid_df.schema)
    run_concurrently(
        spark,
        lambda: accepted.replace(valid_df),
        lambda: quarantine.replace(invalid_df),
    )
    return ValidationResult(accepted, quarantine)


def open_quote_archive(
    spark: SparkSession, path: str, schema: StructType = schemas.LANDED_QUOTES_SCHEMA
) -> VersionedTable:
    """Open the table of compacted quotes, partitioned by UTC poll date. Null poll times get their own partition."""
    return VersionedTable(
        spark, path, schema, Partitioning("poll_date", utc_date("polled_at"))
    )


def compact_quotes(
    quotes: DataFrame,
    archive: VersionedTable,
    rows_per_file: int = ROWS_PER_FILE,
    sorted_bytes: int = SORT_PARTITION_BYTES,
) -> None:
    """Compact whole days of quotes into a few large files, overwriting those days in an `open_quote_archive` table.

    Files are range-partitioned by symbol and time, so they are evenly sized despite symbol skew, and readers can skip
    most of them. They are committed only if every day's row count matches the input. A day with more rows in the
    archive than in the input is rejected: its source files have expired, so overwriting would leave only late quotes.
    """
    input_counts = _count_rows_by_day(quotes)
    archived_counts = _count_rows_by_day(archive.read_beside(quotes))
    if incomplete_days := [
        day for day, count in archived_counts.items() if count > input_counts[day]
    ]:
        raise RowCountMismatch(
            f"The archive holds more rows than the input for {incomplete_days}; compact both together."
        )

    def validate_row_counts(written_df: DataFrame) -> None:
        if (output_counts := _count_rows_by_day(written_df)) != input_counts:
            raise RowCountMismatch(
                f"Rows per day were {input_counts} before compaction and {output_counts} after it."
            )

    num_files = sum(math.ceil(count / rows_per_file) for count in input_counts.values())
    num_files = max(
        num_files,
        math.ceil(
            estimate_size_bytes(schemas.conform_to_schema(quotes, archive.schema))
            / sorted_bytes
        ),
    )
    archive.patch(quotes, ["symbol", "polled_at"], num_files, validate_row_counts)


def open_bar_history(spark: SparkSession, path: str) -> VersionedTable:
    """Open the bar history table, which has one row per ticker and bar time and is partitioned by UTC date."""
    return VersionedTable(
        spark,
        path,
        schemas.FETCHED_BARS_SCHEMA,
        Partitioning("bar_date", utc_date("bar_time")),
    )


def merge_bars(history: VersionedTable, fetched_bars: DataFrame) -> DataFrame:
    """Upsert bars into an `open_bar_history` table, rewriting only the affected date partitions.

    A bar replaces the stored one only if it was fetched later; a null ``fetched_at`` counts as the oldest.
    Returns the upserted rows, with a ``merge_action`` of ``inserted``, ``updated`` or ``unchanged``.
    """
    incoming = replace_nan_with_null(
        schemas.conform_to_schema(fetched_bars, schemas.FETCHED_BARS_SCHEMA)
    )
    fetched_micros = coalesce(unix_micros("fetched_at"), lit(-(2**63)))
    deduplicated = materialize(
        incoming.groupBy(_BAR_KEYS).agg(
            *[
                max_by(name, fetched_micros).alias(name)
                for name in schemas.BAR_VALUE_FIELDS
            ],
            F.max("fetched_at").alias("fetched_at"),
        )
    )
    if history.is_blank():
        history.upsert(deduplicated, _BAR_KEYS)
        return deduplicated.withColumn("merge_action", lit("inserted"))

    values = struct(*schemas.BAR_VALUE_FIELDS)
    matched = history.read_beside(deduplicated).join(
        broadcast_if_small(deduplicated.select(_BAR_KEYS)), _BAR_KEYS, "left_semi"
    )
    existing = matched.select(
        *_BAR_KEYS, values.alias("old_values"), fetched_micros.alias("old_age")
    )
    is_new = col("old_age").isNull()
    merge_action = (
        when(is_new, "inserted")
        .when(values.eqNullSafe(col("old_values")), "unchanged")
        .otherwise("updated")
    )
    upserts = materialize(
        deduplicated.join(existing, _BAR_KEYS, "left")
        .filter(is_new | (fetched_micros > col("old_age")))
        .select(*schemas.FETCHED_BARS_SCHEMA.names, merge_action.alias("merge_action"))
    )
    history.upsert(upserts, _BAR_KEYS)
    return upserts


def restate_metrics(
    store: MetricsStore,
    quotes: DataFrame,
    late_quotes: DataFrame,
    window_spec: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Recompute and upsert only the windows affected by ``late_quotes``, using all ``quotes``, late ones included.

    Returns the upserted rows, with a ``merge_action`` of ``inserted`` or ``updated``.
    """
    existing_keys = store.read_or_empty().select(
        *store.keys, lit("updated").alias("merge_action")
    )
    with_action = restated_metrics(quotes, late_quotes, window_spec).join(
        existing_keys, store.keys, "left"
    )
    restated = materialize(
        with_action.select(*store.schema.names, "merge_action").fillna(
            "inserted", "merge_action"
        )
    )
    store.upsert(restated)
    return restated


def _count_rows_by_day(quotes: DataFrame) -> dict:
    daily_counts = quotes.groupBy(utc_date("polled_at").alias("day")).count()
    return dict(daily_counts.select(col("day").cast("string"), "count").collect())
