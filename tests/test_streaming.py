"""Streaming tests for late quotes, restarts, batch replay and bounded state."""

import math
import struct
from functools import partial
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.rows import at, write_stream_file, make_quote, table
from tickloom.functions.clock import MINUTE
from tickloom.jobs.watch import watch
from tickloom.operators.metrics import filter_closed_windows, window_metrics
from tickloom.plans import streams
from tickloom.plans.metrics import CLOSED_METRICS_SQL
from tickloom.schemas import LANDED_QUOTES_SCHEMA
from tickloom.sources.alert_log import AlertLog
from tickloom.sources.stores import MetricsStore, QuoteStore
from tickloom.sources.tables import read_table, stream_files
from tickloom.streaming import extremes, feeds, metrics
from tickloom.streaming.replay import (
    assign_bounded_batches,
    assign_equal_batches,
    replay,
)
from tickloom.streaming.runner import TRIGGER_ONCE
from tickloom.streaming.sinks import start_parquet_log

# Job name -> (output factory, function that starts the job, reference SQL for its expected output).
JOBS = {
    "metrics": (MetricsStore, metrics.start_metrics_writer, CLOSED_METRICS_SQL),
    "provisional": (
        metrics.provisional_table,
        metrics.start_provisional_windows,
        streams.ALL_WINDOWS_SQL,
    ),
    "alerts": (AlertLog, metrics.start_volatility_alerts, streams.CLOSED_ALERTS_SQL),
    "latest": (
        feeds.latest_quotes_table,
        feeds.start_latest_quotes,
        streams.LATEST_QUOTES_SQL,
    ),
    "extremes": (
        extremes.extremes_log,
        partial(extremes.start_day_highs_lows, block_rows=20),
        streams.DAY_HIGHS_LOWS_SQL,
    ),
}
TWO_HOURS_OF_QUOTES = [
    [
        make_quote("A", at("10:00") + (60 * hour + n) * MINUTE, 1.0 + n)
        for n in range(60)
    ]
    for hour in range(2)
]


@pytest.fixture
def counting(spark):
    """Return a session with RocksDB state store row count tracking enabled."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true"
    )
    return session


def land_and_process(spark, input_dir: Path, start_job, output, *rows) -> int:
    """Write rows to the input directory, run the job to completion and return its state row count."""
    write_stream_file(input_dir, *rows)
    query = start_job(
        stream_files(spark, input_dir, LANDED_QUOTES_SCHEMA), output, TRIGGER_ONCE
    )
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(checkpoint) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_late_quotes_update_only_open_windows_and_pct_change_uses_finalized_average(
    spark, tmp_path
):
    store = MetricsStore(spark, tmp_path / "metrics")

    def process_and_read(close_prices: dict[str, float]):
        rows = [make_quote("A", time, close) for time, close in close_prices.items()]
        land_and_process(
            spark, tmp_path / "inbox", metrics.start_metrics_writer, store, *rows
        )
        return store.read().select("window_start", "avg_price", "price_pct_change")

    early_windows = [
        (at("09:57"), 101.0, 1.0),
        (at("09:58"), 102.0, 0.990099),
        (at("09:59"), 102.0, 0.0),
    ]
    later_windows = [
        (at("10:00"), 126.5, 24.019608),
        (at("10:01"), 103.0, -18.577075),
        (at("10:02"), 104.0, 0.970874),
    ]
    later_windows += [(at(f"10:{minute}"), 110.0, 0.0) for minute in range(16, 20)]
    assert_rows(
        process_and_read({"10:00:10": 100.0, "10:01:10": 102.0, "10:02:10": 104.0}), []
    )
    assert_rows(process_and_read({"10:19:30": 110.0}), early_windows, tolerance=1e-6)
    assert_rows(
        process_and_read({"10:00:30": 200.0, "09:50:00": 999.0}),
        early_windows,
        tolerance=1e-6,
    )
    assert_rows(
        process_and_read({"11:00:00": 1.0}),
        early_windows + later_windows,
        tolerance=1e-6,
    )
    assert_rows(process_and_read({}), early_windows + later_windows, tolerance=1e-6)


@pytest.mark.parametrize(
    ("open_output", "start"),
    [
        (MetricsStore, metrics.start_metrics_writer),
        (QuoteStore, feeds.start_clean_store),
    ],
)
def test_state_size_stays_bounded(counting, tmp_path, open_output, start):
    output = open_output(counting, tmp_path / "out")
    first_size, second_size = (
        land_and_process(counting, tmp_path / "inbox", start, output, *rows)
        for rows in TWO_HOURS_OF_QUOTES
    )
    assert 0 < first_size == second_size <= 21


def test_highs_lows_state_size_stays_bounded(counting, tmp_path):
    log = extremes.extremes_log(counting, tmp_path / "out")
    input_dir = tmp_path / "inbox"
    state_table = extremes.get_extremes_state_table(log)
    start_job = extremes.start_day_highs_lows
    first_size, second_size = (
        land_and_process(counting, input_dir, start_job, log, *rows)
        + state_table.read().count()
        for rows in TWO_HOURS_OF_QUOTES
    )
    assert 0 < first_size == second_size <= 21


def test_late_quote_sets_extreme_only_within_watermark(spark, tmp_path):
    log = extremes.extremes_log(spark, tmp_path / "out")
    batches = [
        {"10:00": 5.0, "10:10": 6.0, "10:20": 5.5},
        {"10:04:59.999999": 9.0, "10:05": 7.0},
        {"10:40": 1.0},
    ]
    for close_prices in batches:
        rows = [make_quote("A", time, close) for time, close in close_prices.items()]
        land_and_process(
            spark, tmp_path / "inbox", extremes.start_day_highs_lows, log, *rows
        )
    assert collect_rows(log.read()) == [("A", at("10:05"), 7.0, "high", 5.0)]


@pytest.mark.parametrize("job", JOBS)
def test_output_is_independent_of_batch_boundaries_and_replays(
    spark, odd_tables, tmp_path, job
):
    open_output, start_job, reference_sql = JOBS[job]
    output = open_output(spark, tmp_path / "out")

    def crash_and_restart(quotes_df):
        start_job(quotes_df, output, TRIGGER_ONCE).awaitTermination()
        delete_last_commit(output.checkpoint)
        return start_job(quotes_df, output, TRIGGER_ONCE)

    archive_df = read_table(spark, odd_tables, "quotes")
    replay(
        archive_df,
        assign_equal_batches(archive_df, "polled_at", 3),
        crash_and_restart,
        LANDED_QUOTES_SCHEMA,
    )
    assert_matches_sql(output.read(), reference_sql, odd_tables)


@pytest.mark.parametrize(
    ("rows", "sizes"), [(10**6, [12, 12]), (8, [8, 8, 8]), (1, [4] * 6)]
)
def test_replay_splits_whole_days_into_at_least_two_bounded_batches(spark, rows, sizes):
    archive_df = table(
        spark,
        LANDED_QUOTES_SCHEMA,
        [make_quote("A", at("00:00") + 360 * n * MINUTE, 1.0) for n in range(24)],
    )
    batch_sizes_df = archive_df.groupBy(
        assign_bounded_batches(archive_df, "polled_at", rows)
    ).count()
    assert [size for _, size in sorted(batch_sizes_df.collect())] == sizes


def test_live_stream_resumes_after_backfill(spark, tmp_path):
    rows = [make_quote("A", at("23:30") + n * MINUTE, 1.0 + n % 7) for n in range(90)]
    archive_df = table(spark, LANDED_QUOTES_SCHEMA, rows[:50])
    all_quotes_df = table(spark, LANDED_QUOTES_SCHEMA, rows)
    store = MetricsStore(spark, tmp_path / "metrics")
    metrics.backfill_metrics(archive_df, store)
    land_and_process(
        spark, tmp_path / "inbox", metrics.start_metrics_writer, store, *rows[50:]
    )
    assert_rows(
        store.read(),
        filter_closed_windows(window_metrics(all_quotes_df), all_quotes_df),
    )
    with pytest.raises(ValueError, match="not empty"):
        metrics.backfill_metrics(archive_df, store)


def test_deduplicates_nan_variants_and_signed_zeros_across_restart(spark, tmp_path):
    other_nan = struct.unpack("d", struct.pack("Q", 0xFFF8000000000001))[0]
    store = QuoteStore(spark, tmp_path / "clean")
    batches = [
        [
            make_quote("A", "10:00", math.nan),
            make_quote("A", "10:01", 0.0),
            make_quote(None, "10:00", 1.0),
        ],
        [
            make_quote("A", "10:00", other_nan),
            make_quote("A", "10:01", -0.0),
            make_quote("A", "10:01", 5.0),
        ],
    ]
    for rows in batches:
        land_and_process(
            spark, tmp_path / "inbox", feeds.start_clean_store, store, *rows
        )
    expected = [(at("10:00"), math.nan), (at("10:01"), 0.0), (at("10:01"), 5.0)]
    assert_rows(store.read().select("polled_at", "close_price"), expected)


def test_hot_key_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    write_stream_file(tmp_path / "inbox", *[make_quote("A", "10:00", 1.0)] * 30_000)
    store = QuoteStore(spark, tmp_path / "clean")
    query = feeds.start_clean_store(
        stream_files(spark, tmp_path / "inbox", LANDED_QUOTES_SCHEMA),
        store,
        TRIGGER_ONCE,
    )
    query.awaitTermination()
    assert store.read().count() == 1
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_feed_gap_is_reported_once_without_waiting_for_symbol_to_resume(
    spark, tmp_path
):
    def start_gap_detection(quotes_df, path, trigger):
        return start_parquet_log(feeds.detect_feed_gaps(quotes_df), path, trigger)

    for symbol, time in [
        ("A", "10:00"),
        ("A", "10:05"),
        ("B", "10:26"),
        ("B", "10:30"),
    ]:
        land_and_process(
            spark,
            tmp_path / "inbox",
            start_gap_detection,
            tmp_path / "log",
            make_quote(symbol, time, None),
        )
    assert collect_rows(spark.read.parquet(str(tmp_path / "log"))) == [
        ("A", at("10:00"), at("10:05"), 2)
    ]


def test_feed_gap_detection_handles_extreme_timestamps(spark, tmp_path):
    far_past = at("10:00", "1601-01-01")
    far_future = at("10:00", "9999-01-01")
    times = [
        far_past,
        far_past + 5 * MINUTE,
        far_past + 11 * MINUTE,
        at("10:00"),
        far_future,
        at("23:59", "9999-12-31"),
    ]
    write_stream_file(
        tmp_path / "inbox", *(make_quote("A", time, None) for time in times)
    )
    gaps_df = feeds.detect_feed_gaps(
        stream_files(spark, tmp_path / "inbox", LANDED_QUOTES_SCHEMA)
    )
    start_parquet_log(gaps_df, tmp_path / "log", TRIGGER_ONCE).awaitTermination()
    expected = [("A", *times[:2], 2), *(("A", time, time, 1) for time in times[2:5])]
    assert_rows(spark.read.parquet(str(tmp_path / "log")), expected)


def test_failover_waits_for_slower_feed(spark, tmp_path):
    def process_and_read(*standby_rows):
        write_stream_file(tmp_path / "standby", *standby_rows)
        merged_df = feeds.merge_prices_with_failover(
            *(
                stream_files(spark, tmp_path / feed, LANDED_QUOTES_SCHEMA)
                for feed in ("main", "standby")
            )
        )
        start_parquet_log(merged_df, tmp_path / "log", TRIGGER_ONCE).awaitTermination()
        return spark.read.schema(merged_df.schema).parquet(str(tmp_path / "log"))

    write_stream_file(
        tmp_path / "main",
        make_quote("A", "10:00:10", 1.0),
        make_quote("A", "10:01:10", math.nan),
        make_quote("A", "11:00", 3.0),
    )
    assert_rows(process_and_read(), [])
    write_stream_file(tmp_path / "main", make_quote("A", "11:01", 3.0))
    result_df = process_and_read(
        make_quote("A", "10:00:20", 8.0),
        make_quote("A", "10:01:20", 9.0),
        make_quote("A", "10:17", 7.0),
    )
    assert_rows(
        result_df,
        [("A", at("10:00"), "primary", 1, 1.0), ("A", at("10:01"), "standby", 1, 9.0)],
    )


def test_console_prints_raw_and_metrics_views_untruncated(spark, tmp_path, capsys):
    long_symbol = "LONG-" * 40
    write_stream_file(
        tmp_path,
        make_quote(long_symbol, "10:00", 1.5, bar_text="made up " * 200),
        make_quote("B", "11:00", 1.0),
    )
    watch(QuoteStore(spark, tmp_path).stream(), "raw", TRIGGER_ONCE).awaitTermination()
    assert "made up " * 200 in capsys.readouterr().out
    watch(
        QuoteStore(spark, tmp_path).stream(), "metrics", TRIGGER_ONCE
    ).awaitTermination()
    stdout = capsys.readouterr().out
    assert "price_volatility" in stdout and stdout.count(long_symbol) == 4


def test_starting_stream_leaves_session_config_unchanged(spark, tmp_path):
    conf_before = dict(spark.conf.getAll)
    land_and_process(spark, tmp_path / "inbox", start_parquet_log, tmp_path / "log")
    assert dict(spark.conf.getAll) == conf_before
