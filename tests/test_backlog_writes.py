"""Tests for how a backlog of windows is distributed across write tasks. All symbols and prices are synthetic."""

import pyarrow.parquet as pq

from tests.compare import assert_rows
from tests.rows import write_stream_file, make_metric
from tickloom.schemas import METRICS_SCHEMA
from tickloom.sources.stores import MetricsStore
from tickloom.sources.tables import stream_files
from tickloom.streaming.runner import TRIGGER_ONCE, start


def test_hours_in_one_output_partition_are_written_by_separate_tasks(spark, tmp_path):
    rows = [
        make_metric("A", f"{hour}:{minute:02d}", 1.0, 0.0, None)
        for hour in range(12, 16)
        for minute in range(60)
    ]
    write_stream_file(tmp_path / "inbox", *rows, schema=METRICS_SCHEMA)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 200)
    # In production the windows come from a stateful stream, for which Spark disables adaptive query execution.
    session.conf.set("spark.sql.adaptive.enabled", "false")
    store = MetricsStore(session, tmp_path / "store")
    writer = store.sink(stream_files(session, tmp_path / "inbox", METRICS_SCHEMA))
    start(session, writer, store.checkpoint, TRIGGER_ONCE).awaitTermination()
    assert [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "store").rglob("*.parquet")
    ] == [60] * 4
    assert_rows(store.read(), rows)
