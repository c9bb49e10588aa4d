from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, input_file_name, raise_error, when
from pyspark.sql.types import StructField, StructType

from tests.compare import assert_rows
from tests.odd_market import TICKERS
from tests.rows import at, write_stream_file, make_metric, make_quote, table
from tickloom import workspace
from tickloom.functions.clock import DAY
from tickloom.operators.metrics import window_metrics
from tickloom.schemas import (
    LONG,
    METRICS_SCHEMA,
    PROVIDER_COLUMNS,
    QUOTES_SCHEMA,
    TEXT,
    build_schema,
)
from tickloom.sources.stores import MetricsStore, QuoteStore
from tickloom.sources.tables import read_table, stream_files
from tickloom.sources.versioned import Partitioning, VersionedTable
from tickloom.streaming.runner import TRIGGER_ONCE, start
from tickloom.streaming.sinks import start_parquet_log

ITEMS_SCHEMA = build_schema(day=LONG, key=TEXT, value=LONG)


@pytest.fixture
def items(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, tmp_path / "items", ITEMS_SCHEMA, Partitioning("part", col("day"))
    )
    versioned_table.replace(
        table(
            spark, ITEMS_SCHEMA, [(1, "a", 1), (2, "a", 2), (2, "b", 3), (None, "c", 4)]
        )
    )
    return versioned_table


@pytest.mark.parametrize(("buckets", "folders"), [(None, len(TICKERS) + 1), (2, 2)])
def test_symbols_round_trip_unchanged(spark, tmp_path, buckets, folders):
    rows = [make_metric(symbol, "10:00", 1.0, 0.0, None) for symbol in [*TICKERS, ""]]
    store = MetricsStore(spark, tmp_path, buckets)
    store.append(table(spark, METRICS_SCHEMA, rows))
    assert len(list(tmp_path.glob("date=2024-01-02/symbol_key=*"))) == folders
    assert store.read().schema == METRICS_SCHEMA
    assert_rows(store.read(), rows)
    assert_rows(
        MetricsStore(spark, tmp_path).read(["000001", "A B=C"]).select("symbol"),
        [("000001",), ("A B=C",)],
    )


def test_store_files_are_sorted_by_symbol_and_time(spark, small_tables, tmp_path):
    MetricsStore(spark, tmp_path, buckets=2).append(
        window_metrics(read_table(spark, small_tables, "quotes"))
    )
    arrow_tables = [
        pq.read_table(file, columns=MetricsStore.keys)
        for file in tmp_path.glob("date=*/*/*.parquet")
    ]
    assert arrow_tables and all(
        rows == rows.sort_by([(key, "ascending") for key in MetricsStore.keys])
        for rows in arrow_tables
    )


def test_missing_store_raises_unless_read_or_empty_is_used(spark, tmp_path):
    store = MetricsStore(spark, tmp_path / "missing")
    assert store.read_or_empty().schema == METRICS_SCHEMA
    assert store.read_or_empty().isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        store.read()


def test_readers_support_plain_symbol_directories_and_provider_column_names(
    spark, tmp_path
):
    provider_schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(PROVIDER_COLUMNS, QUOTES_SCHEMA)
        ]
    )
    row = (
        "000001.SS",
        at("10:00"),
        "2024-01-02 17:59:00+08:00",
        1.0,
        2.0,
        0.5,
        1.5,
        10,
        0.0,
        2.0,
    )
    write_stream_file(tmp_path / "quotes" / "theirs 100%", row, schema=provider_schema)
    write_stream_file(tmp_path / "quotes" / "ours 100%", row, schema=QUOTES_SCHEMA)
    store = QuoteStore(spark, tmp_path / "quotes")
    start_parquet_log(store.stream(), tmp_path / "log", TRIGGER_ONCE).awaitTermination()
    assert_rows(spark.read.parquet(str(tmp_path / "log")), [row, row])
    assert_rows(store.read_landed().dropna().drop("landed_at"), [row, row])


def test_readers_reject_files_without_quote_columns(spark, tmp_path):
    write_stream_file(tmp_path, (1, "a", 1), schema=ITEMS_SCHEMA)
    for read in (QuoteStore.read_landed, QuoteStore.stream):
        with pytest.raises(ValueError, match="no columns for the symbol"):
            read(QuoteStore(spark, tmp_path))


def test_small_batch_file_count_is_independent_of_shuffle_partitions(spark, tmp_path):
    rows = [make_metric(f"S{n}", "10:00", 1.0, 0.0, None) for n in range(400)]
    write_stream_file(tmp_path / "inbox", *rows, schema=METRICS_SCHEMA)
    for num_partitions in (4, 200):
        session, base_dir = spark.newSession(), tmp_path / str(num_partitions)
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        QuoteStore(session, base_dir / "quotes").append(
            table(session, QUOTES_SCHEMA, [(row[2], row[0]) for row in rows])
        )
        MetricsStore(session, base_dir / "batch").append(
            table(session, METRICS_SCHEMA, rows)
        )
        stream_store = MetricsStore(session, base_dir / "stream")
        writer = stream_store.sink(
            stream_files(session, tmp_path / "inbox", METRICS_SCHEMA)
        )
        start(session, writer, stream_store.checkpoint, TRIGGER_ONCE).awaitTermination()
        assert [
            len(list(store_dir.rglob("*.parquet"))) for store_dir in base_dir.iterdir()
        ] == [8, 8, 8]


def test_compaction_preserves_rows_and_skips_latest_date(spark, tmp_path):
    def make_day_metrics(day_offset: int, time: str, price: float = 1.0) -> list[tuple]:
        return [
            (at(time) + day_offset * DAY, None, f"S{n}", price, 0.0, None)
            for n in range(20)
        ]

    store = MetricsStore(spark, tmp_path)
    for time in ("10:00", "10:01"):
        store.append(
            table(
                spark,
                METRICS_SCHEMA,
                make_day_metrics(0, time)
                + make_day_metrics(1, time)
                + make_day_metrics(2, time),
            )
        )
    store.upsert(
        table(
            spark,
            METRICS_SCHEMA,
            make_day_metrics(1, "10:00", 2.0) + make_day_metrics(3, "10:00", 2.0),
        )
    )
    # Simulate the empty partition directory left by a stream that crashed mid-write.
    (tmp_path / "date=2024-01-09" / "symbol_key=0-of-8").mkdir(parents=True)
    rows_before = store.read().toArrow().to_pylist()
    for _ in range(2):
        assert store.compact() == ["2024-01-02", "2024-01-03"]
        assert_rows(store.read(), table(spark, METRICS_SCHEMA, rows_before))
    compacted_df = store.read(end=at("00:00") + 2 * DAY)
    assert (
        len(
            {
                row.file
                for row in compacted_df.select(
                    input_file_name().alias("file")
                ).collect()
            }
        )
        == 2
    )
    assert [Path(path).name for path in store.superseded()] == [
        "date=2024-01-02",
        "date=2024-01-03",
        "date=2024-01-03",
    ]

    with pytest.raises(PySparkException, match="upserts only"):
        store.append(table(spark, METRICS_SCHEMA, make_day_metrics(0, "10:02")))
    store.upsert(table(spark, METRICS_SCHEMA, make_day_metrics(0, "10:01", 3.0)))
    assert_rows(
        store.read(start=at("10:01"), end=at("10:02")),
        make_day_metrics(0, "10:01", 3.0),
    )


def test_log_compaction_preserves_last_batch_id(spark, tmp_path):
    log = VersionedTable(spark, tmp_path, ITEMS_SCHEMA)
    for batch_id in range(5):
        log.append(table(spark, ITEMS_SCHEMA, [(1, "a", batch_id)]), batch_id)
    log.compact(order=["value"])
    log.append(table(spark, ITEMS_SCHEMA, [(1, "a", 4)]), 4)
    assert_rows(log.read(), [(1, "a", n) for n in range(5)])
    assert len(log.read().inputFiles()) == 1 and len(log.superseded()) == 5


def test_stream_respects_max_files_per_trigger(spark, tmp_path):
    for minute in range(3):
        write_stream_file(
            tmp_path / "quotes" / "A", make_quote("A", f"10:0{minute}", 1.0)
        )
    query = start_parquet_log(
        QuoteStore(spark, tmp_path / "quotes").stream(max_files=2),
        tmp_path / "log",
        TRIGGER_ONCE,
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 1]


def test_upsert_rewrites_only_affected_partitions(spark, items):
    items.upsert(
        table(spark, ITEMS_SCHEMA, [(2, "b", 30), (3, "b", 50)]), ["day", "key"]
    )
    assert_rows(
        items.read(),
        [(1, "a", 1), (2, "a", 2), (2, "b", 30), (3, "b", 50), (None, "c", 4)],
    )
    assert [Path(path).parts[-2:] for path in items.superseded()] == [
        ("00000001-replace", "part=2")
    ]


def test_partition_pruned_reads_use_latest_versions(spark, items):
    items.patch(table(spark, ITEMS_SCHEMA, [(2, "p", 20)]))
    items.append(table(spark, ITEMS_SCHEMA, [(2, "q", 21), (1, "q", 11)]), batch_id=1)
    items.append(table(spark, ITEMS_SCHEMA, [(2, "r", 22)]), batch_id=11)
    assert_rows(items.read(["2"]), [(2, "p", 20), (2, "q", 21), (2, "r", 22)])
    matching_partitions_df = items.read_beside(
        table(spark, ITEMS_SCHEMA, [(1,), (None,), (7,)])
    )
    assert_rows(matching_partitions_df, [(1, "a", 1), (1, "q", 11), (None, "c", 4)])


def test_replace_overwrites_all_rows_and_preserves_existing_snapshots(spark, items):
    snapshot_df = items.read()
    items.replace(table(spark, ITEMS_SCHEMA, [(9, "z", 9)]))
    assert_rows(items.read(), [(9, "z", 9)])
    assert snapshot_df.count() == 4


def test_append_is_atomic_on_failure_and_idempotent_on_retry(spark, items):
    batch_df = table(spark, ITEMS_SCHEMA, [(1, "x", 7), (2, "x", 8)])
    failing_df = batch_df.repartition(2).withColumn(
        "value", when(col("day") == 2, raise_error("stop")).otherwise(7)
    )
    with pytest.raises(PySparkException, match="stop"):
        items.append(failing_df, batch_id=5)
    assert items.read().count() == 4
    for _ in range(2):
        items.append(batch_df, batch_id=5)
        assert items.read().count() == 6


def test_scratch_folders_are_created_under_shared_folder(spark):
    assert workspace.create_scratch_folder(spark, "test").startswith(
        workspace.get_shared_folder(spark)
    )
