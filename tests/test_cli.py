import pytest

from tests.compare import assert_matches_sql, assert_rows
from tests.definitions import SQL_DEFINITIONS
from tests.rows import at, write_stream_file, make_metric, make_quote, table
from tickloom.cli import main, get_builtin_queries
from tickloom.functions.clock import HOUR, MINUTE
from tickloom.jobs.charts import PriceCharts
from tickloom.jobs.dashboard import Dashboard
from tickloom.jobs.report import Report
from tickloom.jobs.upkeep import open_quote_archive
from tickloom.operators.metrics import Windows, filter_closed_windows, window_metrics
from tickloom.operators.repairs import is_late_arrival
from tickloom.plans import charts, feed, streams
from tickloom.schemas import (
    METRICS_SCHEMA,
    PROVIDER_COLUMNS,
    QUOTES_SCHEMA,
    STANDBY_QUOTES_SCHEMA,
)
from tickloom.sources.stores import MetricsStore, QuoteStore
from tickloom.sources.tables import read_table


@pytest.fixture
def run(spark):
    def run_cli(*args: str, **options) -> None:
        main(
            [
                *args,
                *(
                    arg
                    for name, value in options.items()
                    for arg in (f"--{name}", str(value))
                ),
            ],
            spark,
        )

    return run_cli


@pytest.fixture
def quote_folder(spark, small_tables, tmp_path):
    QuoteStore(spark, tmp_path / "quotes").append(
        read_table(spark, small_tables, "quotes")
    )
    return tmp_path / "quotes"


def test_list_describes_every_query(run, capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(get_builtin_queries())
    assert set(SQL_DEFINITIONS) < set(get_builtin_queries().values())


def test_query_writes_result(spark, run, small_tables, tmp_path):
    run("query", "symbol_catalog", tables=small_tables, out=tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), feed.SYMBOL_CATALOG_SQL, small_tables
    )


def test_end_to_end_from_poll_to_dashboard(
    spark, run, small_tables, quote_folder, tmp_path
):
    run("poll", tables=small_tables, quotes=quote_folder)
    run("store-metrics", "--once", quotes=quote_folder, metrics=tmp_path / "metrics")
    run("report", metrics=tmp_path / "metrics", out=tmp_path / "static")
    run("dashboard", "--once", metrics=tmp_path / "metrics", out=tmp_path / "live")
    for output in (
        Report(spark, tmp_path / "static"),
        Dashboard(spark, tmp_path / "live"),
    ):
        summary_df = output.summary().drop("direction", "time_label")
        assert_matches_sql(summary_df, streams.LEADERBOARD_AFTER_POLL_SQL, small_tables)


def test_charts_read_metrics_written_by_stream(
    spark, run, small_tables, quote_folder, tmp_path
):
    run(
        "store-metrics",
        "--once",
        quotes=quote_folder,
        metrics=tmp_path / "metrics",
        buckets=0,
    )
    run("charts", metrics=tmp_path / "metrics", out=tmp_path / "charts")
    assert_matches_sql(
        PriceCharts(spark, tmp_path / "charts").cells(),
        charts.PRICE_CELLS_SQL,
        small_tables,
    )


def test_store_metrics_accepts_custom_window_and_lateness(
    spark, run, quote_folder, tmp_path
):
    run(
        "store-metrics",
        "--once",
        quotes=quote_folder,
        metrics=tmp_path / "metrics",
        length=60,
        slide=15,
        lateness=2,
    )
    quotes_df = QuoteStore(spark, quote_folder).read()
    expected = filter_closed_windows(
        window_metrics(quotes_df, Windows(HOUR, 15 * MINUTE)), quotes_df, 2 * MINUTE
    )
    assert_rows(MetricsStore(spark, tmp_path / "metrics").read(), expected)


def test_restate_backfills_late_quotes_with_custom_window(
    spark, run, odd_tables, tmp_path
):
    quotes_df = read_table(spark, odd_tables, "quotes")
    window_spec = Windows(6 * MINUTE, 2 * MINUTE)
    store = MetricsStore(spark, tmp_path / "metrics", buckets=2)
    store.append(window_metrics(quotes_df.filter(~is_late_arrival()), window_spec))
    run(
        "restate",
        quotes=f"{odd_tables}/quotes.parquet",
        metrics=tmp_path / "metrics",
        length=6,
        slide=2,
    )
    assert_rows(store.read(), window_metrics(quotes_df, window_spec))


@pytest.mark.parametrize("symbols", [["000001", "007"], ["000001.SS", "A B=C"]])
def test_import_metrics_reads_symbol_partition_values_as_strings(
    spark, run, tmp_path, symbols
):
    rows = [make_metric(symbol, "10:00", 1.0, 0.0, None) for symbol in symbols]
    external_df = table(spark, METRICS_SCHEMA, rows).withColumnRenamed(
        "symbol", "Index"
    )
    external_df.write.partitionBy("Index").parquet(str(tmp_path / "theirs"))
    run("import-metrics", source=tmp_path / "theirs", metrics=tmp_path / "metrics")
    assert_rows(MetricsStore(spark, tmp_path / "metrics").read(), rows)


@pytest.mark.parametrize(
    "command",
    [
        "validate",
        "compact",
        *(
            f"{name} --once"
            for name in ("provisional", "dedup", "latest-quotes", "silences")
        ),
    ],
)
def test_quote_store_jobs_write_output(run, quote_folder, tmp_path, command):
    run(*command.split(), quotes=quote_folder, out=tmp_path / "out")
    assert list((tmp_path / "out").rglob("*.parquet"))


def test_failover_reads_each_feed_with_its_own_schema(
    spark, run, small_tables, quote_folder, tmp_path
):
    standby_rows = (
        read_table(spark, small_tables, "standby_quotes").toArrow().to_pylist()
    )
    write_stream_file(tmp_path / "standby", *standby_rows, schema=STANDBY_QUOTES_SCHEMA)
    run(
        "failover",
        "--once",
        quotes=quote_folder,
        standby=tmp_path / "standby",
        out=tmp_path / "out",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        streams.FAILOVER_PRICES_SQL,
        small_tables,
    )


@pytest.mark.parametrize(("view", "count"), [("raw", 3000), ("metrics", 2983)])
def test_watch_prints_all_rows_in_reporting_time_zone_unless_limited(
    run, tmp_path, capsys, view, count
):
    write_stream_file(
        tmp_path,
        *(make_quote("SHOWN", at("10:00") + n * MINUTE, 1.0) for n in range(3000)),
    )
    run("watch", view, "--once", quotes=tmp_path)
    lines = [line for line in capsys.readouterr().out.splitlines() if "SHOWN" in line]
    assert len(lines) == len(set(lines)) == count and "2024-01-02 13:0" in min(lines)
    run("watch", view, "--once", quotes=tmp_path, rows=7, zone="UTC")
    assert capsys.readouterr().out.count("SHOWN") == 7


def test_compact_preserves_values_from_files_with_provider_column_names(
    spark, run, tmp_path
):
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
    table(spark, QUOTES_SCHEMA, [row]).toDF(*PROVIDER_COLUMNS).write.parquet(
        str(tmp_path / "quotes" / "000001.SS")
    )
    run("compact", quotes=tmp_path / "quotes", out=tmp_path / "archive")
    assert_rows(
        open_quote_archive(spark, tmp_path / "archive").read().drop("landed_at"), [row]
    )


def test_pivot_writes_one_column_per_symbol_after_compaction(
    spark, run, quote_folder, tmp_path, capsys
):
    run("store-metrics", "--once", quotes=quote_folder, metrics=tmp_path / "metrics")
    pre_compaction_df = (
        MetricsStore(spark, tmp_path / "metrics")
        .read(["ALLMKT"])
        .select("window_start", "avg_price")
    )
    run("compact-metrics", metrics=tmp_path / "metrics")
    assert "date=" in capsys.readouterr().out
    run("pivot", metrics=tmp_path / "metrics", out=tmp_path / "out", symbols="ALLMKT")
    pivoted_df = spark.read.parquet(str(tmp_path / "out" / "avg_price"))
    assert pivoted_df.columns == ["window_start", "ALLMKT"] and not pivoted_df.isEmpty()
    assert_rows(pivoted_df, pre_compaction_df)


def test_poll_rejects_timestamp_without_utc_offset(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("poll", tables=tmp_path, quotes=tmp_path, at="2024-03-13T14:50")
    assert "offset" in capsys.readouterr().err
