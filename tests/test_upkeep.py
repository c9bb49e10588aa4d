import math

import pytest
from pyspark.sql.functions import collect_set, minute

from tests.compare import assert_rows, collect_rows
from tests.rows import at, make_bar, write_stream_file, make_quote, quotes, table
from tickloom.cli import main
from tickloom.functions.clock import DAY, MINUTE
from tickloom.jobs import upkeep
from tickloom.jobs.dashboard import Dashboard
from tickloom.jobs.nightly import run_end_of_day
from tickloom.operators.alerts import alert_history
from tickloom.operators.metrics import filter_closed_windows, window_metrics
from tickloom.operators.repairs import is_late_arrival
from tickloom.schemas import FETCHED_BARS_SCHEMA, QUOTES_SCHEMA
from tickloom.sources.alert_log import AlertLog
from tickloom.sources.stores import MetricsStore, QuoteStore
from tickloom.sources.tables import read_table


@pytest.fixture
def odd_quotes(spark, odd_tables):
    return read_table(spark, odd_tables, "quotes")


def test_validation_splits_input_into_accepted_and_quarantined(odd_quotes, tmp_path):
    upkeep.validate_quotes(odd_quotes, tmp_path)
    result = upkeep.validate_quotes(odd_quotes, tmp_path)
    accepted_df = result.accepted.read()
    quarantined_df = result.quarantine.read()
    assert accepted_df.schema == QUOTES_SCHEMA
    assert_rows(
        accepted_df.union(quarantined_df.select(QUOTES_SCHEMA.names)),
        odd_quotes.select(QUOTES_SCHEMA.names),
    )
    reasons = {reason for (reason,) in collect_rows(quarantined_df.select("reason"))}
    assert reasons == {
        "missing_key",
        "bad_bar_time",
        "bad_price",
        "bad_range",
        "bad_volume",
    }


def test_compaction_preserves_rows_reduces_file_count_and_is_idempotent(
    spark, odd_quotes, tmp_path
):
    store = QuoteStore(spark, tmp_path / "store")
    for _ in range(2):
        store.append(odd_quotes)
    archive = upkeep.open_quote_archive(spark, tmp_path / "archive", QUOTES_SCHEMA)
    for read_source in (store.read, store.read, archive.read):
        upkeep.compact_quotes(read_source(), archive)
        assert_rows(archive.read(), store.read())
    assert len(archive.read().inputFiles()) < 8 < 30 < len(store.read().inputFiles())


def test_compaction_limits_bytes_sorted_per_task(spark, tmp_path):
    wide_df = quotes(
        spark,
        *(
            make_quote(f"S{n}", "10:00", 1.0, bar_text="made up " * 125)
            for n in range(400)
        ),
    )
    archive = upkeep.open_quote_archive(spark, tmp_path)
    upkeep.compact_quotes(wide_df, archive, sorted_bytes=100_000)
    assert_rows(archive.read(), wide_df)
    assert (
        max(
            row_count
            for _, row_count in archive.read()
            .groupBy("_metadata.file_path")
            .count()
            .collect()
        )
        <= 100
    )


def test_compaction_publishes_nothing_on_row_count_mismatch(
    spark, odd_quotes, tmp_path, monkeypatch
):
    archive = upkeep.open_quote_archive(spark, tmp_path)
    original_patch = archive.patch
    monkeypatch.setattr(
        archive,
        "patch",
        lambda df, *args: original_patch(df.dropna(subset="symbol"), *args),
    )
    with pytest.raises(upkeep.RowCountMismatch):
        upkeep.compact_quotes(odd_quotes, archive)
    assert archive.read().isEmpty()


def test_compaction_rejects_overwriting_a_day_with_only_late_quotes(
    spark, odd_quotes, tmp_path
):
    archive = upkeep.open_quote_archive(spark, tmp_path)
    upkeep.compact_quotes(odd_quotes, archive)
    with pytest.raises(upkeep.RowCountMismatch, match="more rows"):
        upkeep.compact_quotes(odd_quotes.filter(is_late_arrival()), archive)
    assert_rows(archive.read(), odd_quotes)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (0, 2, 1, 2, 0)])
def test_merge_bars_keeps_latest_fetch_regardless_of_order(spark, tmp_path, order):
    fetches = [
        [
            make_bar("A", "10:00", 1.0),
            make_bar("A", "10:00", 1.0),
            make_bar("A", "10:01", math.nan),
        ],
        [
            make_bar("A", "10:00", 2.0, volume=5, fetched_at=at("11:00")),
            make_bar("B", "10:00", 7.0, fetched_at=at("11:00")),
        ],
        [make_bar("A", "10:00", None, fetched_at=at("12:00"))],
    ]
    history = upkeep.open_bar_history(spark, tmp_path)
    for index in order:
        upkeep.merge_bars(history, table(spark, FETCHED_BARS_SCHEMA, fetches[index]))
    assert_rows(
        history.read(),
        table(
            spark,
            FETCHED_BARS_SCHEMA,
            [fetches[2][0], make_bar("A", "10:01", None), fetches[1][1]],
        ),
    )


def test_restatement_matches_batch_metrics_and_is_idempotent(
    spark, odd_quotes, tmp_path
):
    store = MetricsStore(spark, tmp_path, buckets=2)
    store.append(window_metrics(odd_quotes.filter(~is_late_arrival())))
    appended_files = sorted(tmp_path.glob("date=*/*/*"))
    for expected_actions in ({"inserted", "updated"}, {"updated"}):
        restated_df = upkeep.restate_metrics(
            store, odd_quotes, odd_quotes.filter(is_late_arrival())
        )
        assert (
            set(restated_df.agg(collect_set("merge_action")).first()[0])
            == expected_actions
        )
        assert_rows(store.read(), window_metrics(odd_quotes))
    assert appended_files and sorted(tmp_path.glob("date=*/*/*")) == appended_files


def test_end_of_day_corrects_alerts_closes_windows_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def at_minute(offset: int):
        return at("23:50") + offset * MINUTE

    price_swings = {"A": 1, "B": 0}
    on_time_rows = [
        make_quote(symbol, at_minute(n), 10.0 + n % 2 * swing)
        for n in range(40)
        for symbol, swing in price_swings.items()
    ]
    late_rows = [
        make_quote("B", at_minute(n), 99.0, landed_at=at_minute(0) + DAY)
        for n in (6, 50)
    ]
    on_time_df = quotes(spark, *on_time_rows)
    all_quotes_df = quotes(spark, *on_time_rows, *late_rows)
    store = MetricsStore(spark, tmp_path / "metrics")
    alert_log = AlertLog(spark, tmp_path / "alerts")
    dashboard = Dashboard(spark, tmp_path / "dashboard")
    store.append(filter_closed_windows(window_metrics(on_time_df), on_time_df))
    for batch_id in range(2):
        alert_log.append(
            alert_history(store.read().filter(minute("window_start") % 2 == batch_id)),
            batch_id,
        )

    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(store, "compact", lambda: 1 / 0)
        run_end_of_day(
            all_quotes_df,
            all_quotes_df.filter(is_late_arrival()),
            store,
            dashboard,
            alert_log,
        )
    write_stream_file(tmp_path / "quotes", *on_time_rows, *late_rows)
    main(
        [
            "nightly",
            *(
                f"--{name}={tmp_path / name}"
                for name in ("quotes", "metrics", "dashboard", "alerts")
            ),
        ],
        spark,
    )

    expected_df = filter_closed_windows(window_metrics(all_quotes_df), all_quotes_df)
    assert_rows(store.read(), expected_df)
    assert_rows(dashboard.points(), expected_df.select(dashboard.points().columns))
    reassigned_alerts = [
        (at_minute(n), *correction)
        for n in range(2, 7)
        for correction in [("A", "withdrawn"), ("B", "raised")]
    ]
    new_window_alerts = [(at_minute(n), "A", "raised") for n in range(20, 31)]
    assert_rows(
        alert_log.corrections.read().select("window_start", "symbol", "correction"),
        reassigned_alerts + new_window_alerts,
    )
    assert_rows(
        alert_log.states().filter("alert_state <> 'kept'"),
        reassigned_alerts + new_window_alerts,
    )
    assert (
        len(alert_log.read(["2024-01-02"]).inputFiles())
        == 1
        < len(alert_log.read(["2024-01-03"]).inputFiles())
    )
