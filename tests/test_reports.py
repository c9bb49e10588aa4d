"""Tests for leaderboards, time series, matrices and the jobs that write them."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, size

from tests.compare import assert_rows, collect_rows
from tests.rows import at, make_metric, make_quote, quotes, table
from tickloom.functions.clock import MINUTE, time_bucket_start
from tickloom.jobs.charts import PriceCharts, SymbolTables
from tickloom.jobs.dashboard import Dashboard
from tickloom.jobs.report import Report
from tickloom.operators import matrices
from tickloom.operators.alerts import volatility_alert, volatility_threshold
from tickloom.operators.metrics import Windows, filter_closed_windows, window_metrics
from tickloom.operators.summary import (
    latest_closed_window,
    latest_window,
    market_summary,
)
from tickloom.plans import charts
from tickloom.schemas import METRICS_SCHEMA, WATCHLISTS_SCHEMA
from tickloom.sources.stores import MetricsStore
from tickloom.streaming.runner import TRIGGER_ONCE

MARKET_METRICS = [
    make_metric("OLD", "09:59", 5.0, 99.0, 99.0),
    make_metric("UP", "09:59", 99.5, 1.0, 0.25),
    make_metric("000001.SS", "10:00", 30.0, 1.0, None),
    make_metric("DOWN", "10:00", 300.0, 2.0, -11.0),
    make_metric("FLAT", "10:00", 80.0, None, 0.0),
    make_metric("UP", "10:00", 100.0, 3.0, 0.5),
    make_metric("WILD", "10:00", 150.0, 10.0, 12.5),
]
EXPECTED_LEADERBOARD = [
    ("WILD", at("10:00"), 150.0, 12.5, 10.0, 1, 1, "up"),
    ("UP", at("10:00"), 100.0, 0.5, 3.0, 0, 2, "up"),
    ("FLAT", at("10:00"), 80.0, 0.0, 0.0, 0, 3, "flat"),
    ("DOWN", at("10:00"), 300.0, -11.0, 2.0, 0, 4, "down"),
    ("000001.SS", at("10:00"), 30.0, None, 1.0, 0, 5, None),
]


def make_metrics_store(spark, base_dir, rows) -> MetricsStore:
    store = MetricsStore(spark, base_dir / "metrics")
    store.append(table(spark, METRICS_SCHEMA, rows))
    return store


def get_dashboard_tables(dashboard: Dashboard) -> list:
    return [
        dashboard.summary(),
        dashboard.price_series(),
        dashboard.volatility_series(),
        dashboard.change_matrix(),
    ]


def collect_dashboard_outputs(dashboard: Dashboard) -> list[list[tuple]]:
    return [collect_rows(df) for df in get_dashboard_tables(dashboard)]


def read_rows_in_file_order(table_dir) -> list[tuple]:
    """Read a table's rows in Parquet file order. Assumes the table was written only once."""
    return [
        row
        for file in sorted(table_dir.rglob("*.parquet"))
        for row in collect_rows(pq.read_table(file))
    ]


def collect_report_outputs(
    spark, store: MetricsStore, output_dir, **options
) -> list[list[tuple]]:
    """Publish a static report and return its rows in the same format as `collect_dashboard_outputs`."""
    Report(spark, output_dir).publish(store, **options)
    series, [(_, _, labels)] = read_rows_in_file_order(
        output_dir / "series"
    ), read_rows_in_file_order(output_dir / "axes")
    return [
        [row[1:] for row in read_rows_in_file_order(output_dir / "summaries")],
        [(symbol, start, price, label) for _, symbol, start, price, _, label in series],
        [
            (symbol, start, volatility, label)
            for _, symbol, start, _, volatility, label in series
        ],
        [
            (symbol, labels, changes)
            for _, symbol, _, changes in read_rows_in_file_order(
                output_dir / "matrices"
            )
        ],
    ]


def test_leaderboard_ranks_latest_window_and_alerts_above_exact_quantile(spark):
    metrics_df = table(spark, METRICS_SCHEMA, MARKET_METRICS)
    assert collect_rows(market_summary(metrics_df)) == EXPECTED_LEADERBOARD
    assert_rows(
        volatility_threshold(metrics_df),
        [(at("09:59"), 2, 89.2), (at("10:00"), 5, 7.2)],
    )


@pytest.mark.parametrize(
    "volatilities", [[1.0, 2.0, 3.0, 10.0, 10.0], [4.0], [math.nan, None, 0.0]]
)
def test_no_alert_for_tied_max_volatility_or_single_symbol(spark, volatilities):
    metrics_df = table(
        spark,
        METRICS_SCHEMA,
        [
            make_metric(f"S{n}", "10:00", 1.0, value, 0.0)
            for n, value in enumerate(volatilities)
        ],
    )
    assert collect_rows(volatility_alert(metrics_df).select("volatility_alert")) == [
        (0,)
    ] * len(volatilities)


def test_nan_changes_rank_last_and_ties_break_by_code_point(spark):
    changes = {"nan": math.nan, "𝒜": 1.0, "Ｗ": 1.0, "a": 1.0, "B": 1.0}
    metrics_df = table(
        spark,
        METRICS_SCHEMA,
        [
            make_metric(symbol, "10:00", 1.0, 0.0, change)
            for symbol, change in changes.items()
        ],
    )
    assert [row[0] for row in collect_rows(market_summary(metrics_df))] == [
        "B",
        "a",
        "Ｗ",
        "𝒜",
        "nan",
    ]


@pytest.mark.parametrize(
    "query", [charts.display_series, charts.price_series, charts.volatility_series]
)
def test_series_are_sorted_by_symbol_and_time(scattered, odd_tables, query):
    keys = [row[:2] for row in collect_rows(query(scattered, odd_tables))]
    assert keys == sorted(keys)


def test_pivot_handles_dotted_and_case_sensitive_symbols(spark):
    pivoted_df = matrices.pivot_symbols(
        table(spark, METRICS_SCHEMA, MARKET_METRICS),
        "avg_price",
        ["000001.SS", "UP", "up", "OLD"],
    )
    assert pivoted_df.columns == ["window_start", "000001.SS", "UP", "up", "OLD"]
    assert collect_rows(pivoted_df) == [
        (at("09:59"), None, 99.5, None, 5.0),
        (at("10:00"), 30.0, 100.0, None, None),
    ]


def test_matrices_reject_duplicate_windows(spark):
    duplicated_df = table(spark, METRICS_SCHEMA, [*MARKET_METRICS, MARKET_METRICS[-1]])
    with pytest.raises(PySparkException, match="twice"):
        matrices.pivot_symbols(duplicated_df, "avg_price", ["WILD"]).collect()
    with pytest.raises(PySparkException, match="twice"):
        matrices.watchlist_change_matrices(
            duplicated_df, table(spark, WATCHLISTS_SCHEMA, [(1, "^WILD")])
        ).collect()


@pytest.mark.parametrize(
    ("report", "options"),
    [
        (Dashboard, {}),
        (Report, {}),
        (PriceCharts, {}),
        (SymbolTables, {"symbols": ["UP"]}),
    ],
)
def test_reports_write_nothing_when_store_has_duplicate_windows(
    spark, tmp_path, report, options
):
    with pytest.raises(matrices.DuplicateWindowError, match="OLD"):
        report(spark, tmp_path / "out").publish(
            make_metrics_store(spark, tmp_path, [*MARKET_METRICS, MARKET_METRICS[0]]),
            **options,
        )
    assert not (tmp_path / "out").exists()


def test_price_matrix_and_transpose_have_same_values(spark, tmp_path):
    PriceCharts(spark, tmp_path).publish(
        make_metrics_store(spark, tmp_path, MARKET_METRICS)
    )
    by_window = [
        [None, None, None, 5.0, 99.5, None],
        [30.0, 300.0, 80.0, None, 100.0, 150.0],
    ]
    assert read_rows_in_file_order(tmp_path / "by_window") == [
        (at("09:59"), 1, "2024-01-02 12:59", by_window[0]),
        (at("10:00"), 2, "2024-01-02 13:00", by_window[1]),
    ]
    symbols = ["000001.SS", "DOWN", "FLAT", "OLD", "UP", "WILD"]
    assert read_rows_in_file_order(tmp_path / "by_symbol") == list(
        zip(symbols, range(1, 7), map(list, zip(*by_window)))
    )


def test_week_of_price_charts_has_one_row_per_window_and_per_symbol(spark, tmp_path):
    store = MetricsStore(spark, tmp_path / "metrics")
    price_charts = PriceCharts(spark, tmp_path / "charts")
    week_df = spark.range(5 * 10_080).withColumn(
        "window_start", time_bucket_start(expr("id div 5"), MINUTE)
    )
    store.append(
        week_df.selectExpr(
            "window_start", "string(id % 5) AS symbol", "id AS avg_price"
        )
    )
    price_charts.publish(store)
    assert_rows(
        price_charts.by_window.read().groupBy(size("values")).count(), [(5, 10_080)]
    )
    assert_rows(
        price_charts.by_symbol.read(),
        [(str(n), n + 1, list(range(n, 5 * 10_080, 5))) for n in range(5)],
    )


def test_symbol_tables_use_exact_symbols_as_column_names(spark, tmp_path):
    symbols = ["000001.SS", "A B=C", "UP", "a`b", "absent", "up", "window_start"]
    rows = [
        make_metric(symbol, "10:01", float(n), 0.0, -1.0)
        for n, symbol in enumerate(symbols)
        if symbol != "absent"
    ]
    tables = SymbolTables(spark, tmp_path / "out")
    tables.publish(
        make_metrics_store(spark, tmp_path, [*rows, *MARKET_METRICS[:2]]), symbols[::-1]
    )
    price_table = pq.read_table(tmp_path / "out" / "avg_price")
    assert price_table.column_names == ["window_start_", *symbols]
    assert collect_rows(price_table) == [
        (at("09:59"), None, None, 99.5, *[None] * 4),
        (at("10:01"), 0, 1, 2, 3, None, 5, 6),
    ]
    cells = collect_rows(tables.cells("UTC"))
    assert (
        len(cells) == 14
        and (at("10:01"), "up", 6, "2024-01-02 10:01", 5.0, -1.0) in cells
    )


def test_static_report_writes_all_four_outputs_sorted(spark, tmp_path):
    summary, prices, volatilities, matrix = collect_report_outputs(
        spark, make_metrics_store(spark, tmp_path, MARKET_METRICS), tmp_path / "out"
    )
    labels = {at("09:59"): "2024-01-02 12:59", at("10:00"): "2024-01-02 13:00"}
    assert summary == [(*row, "2024-01-02 13:00") for row in EXPECTED_LEADERBOARD]
    assert prices == sorted(
        (symbol, start, price, labels[start])
        for start, _, symbol, price, _, _ in MARKET_METRICS
    )
    assert volatilities == sorted(
        (symbol, start, value, labels[start])
        for start, _, symbol, _, value, _ in MARKET_METRICS
    )
    assert matrix[3:5] == [
        ("OLD", [*labels.values()], [99.0, None]),
        ("UP", [*labels.values()], [0.25, 0.5]),
    ]


def test_matrix_fills_missing_hour_with_null_for_custom_range_and_timezone(
    spark, tmp_path
):
    times = ["07:00", "08:30", "09:30", "10:30", "11:30"]
    rows = [make_metric("A", time, 1.0, 0.0, 1.0) for time in times]
    store = make_metrics_store(
        spark,
        tmp_path,
        [
            *rows,
            make_metric("B", "08:30", 1.0, 0.0, 2.0),
            make_metric("B", "10:30", 1.0, 0.0, 3.0),
        ],
    )
    time_range = {"start": at("08:30"), "end": at("11:30")}
    labels = [f"2024-01-02 {time}" for time in ("14:00", "15:00", "16:00")]
    expected = [("A", labels, [1.0, 1.0, 1.0]), ("B", labels, [2.0, None, 3.0])]
    summary, prices, _, matrix = collect_report_outputs(
        spark, store, tmp_path / "static", **time_range, zone="Asia/Kolkata"
    )
    dashboard = Dashboard(spark, tmp_path / "live", zone="Asia/Kolkata")
    dashboard.publish(store)
    assert matrix == collect_rows(dashboard.change_matrix(**time_range)) == expected
    assert prices == collect_rows(dashboard.price_series(**time_range))
    assert [(row[0], row[-1]) for row in summary] == [
        ("B", labels[-1]),
        ("A", labels[-1]),
    ]


def test_daily_report_has_one_leaderboard_and_axis_per_day(spark, tmp_path):
    day_boundary_rows = [
        make_metric("UP", "20:59", 1.0, 0.0, 1.0),
        make_metric("UP", "21:00", 2.0, 0.0, 2.0),
    ]
    report = Report(spark, tmp_path / "out")
    report.publish(
        make_metrics_store(spark, tmp_path, [*MARKET_METRICS[:2], *day_boundary_rows]),
        by_day=True,
    )
    last_labels = {
        "2024-01-02": "2024-01-02 23:59",
        "2024-01-03": "2024-01-03 00:00",
        "all": "2024-01-03 00:00",
    }
    assert_rows(
        report.summaries.read().select("range_name", "time_label"), last_labels.items()
    )
    daily_df = (
        report.captioned_matrices()
        .filter("range_name <> 'all'")
        .select("symbol", "last_label", "prices")
    )
    first_day = last_labels["2024-01-02"]
    second_day = last_labels["2024-01-03"]
    assert_rows(
        daily_df,
        [
            ("OLD", first_day, [5.0, None]),
            ("UP", first_day, [99.5, 1.0]),
            ("UP", second_day, [2.0]),
        ],
    )


def test_missing_store_yields_empty_outputs_with_full_schemas(spark, tmp_path):
    missing_store = MetricsStore(spark, tmp_path / "missing")
    dashboard = Dashboard(spark, tmp_path / "live")
    report = Report(spark, tmp_path / "static")
    report.publish(missing_store)
    dashboard.follow(missing_store, TRIGGER_ONCE).awaitTermination()
    assert (
        collect_dashboard_outputs(dashboard) == [[], [], [], []]
        and report.summary().isEmpty()
        and report.captioned_matrices().isEmpty()
    )
    empty_dtypes = [df.dtypes for df in get_dashboard_tables(dashboard)]
    dashboard.publish(make_metrics_store(spark, tmp_path, MARKET_METRICS))
    assert empty_dtypes == [df.dtypes for df in get_dashboard_tables(dashboard)]


def test_incremental_refresh_matches_static_report_after_split_windows_upserts_and_replays(
    spark, tmp_path
):
    store = MetricsStore(spark, tmp_path / "metrics")
    dashboard = Dashboard(spark, tmp_path / "live")
    updates_df = table(
        spark,
        METRICS_SCHEMA,
        [
            make_metric("UP", "10:00", 2.0, 50.0, -20.0),
            make_metric("NEW", "08:00", 1.0, 1.0, 1.0),
        ],
    )
    for batch in (MARKET_METRICS[:4], MARKET_METRICS[4:]):
        store.append(table(spark, METRICS_SCHEMA, batch))
        dashboard.follow(store, TRIGGER_ONCE).awaitTermination()
    assert [
        row[:-1] for row in collect_rows(dashboard.summary())
    ] == EXPECTED_LEADERBOARD
    store.upsert(updates_df)
    dashboard.follow(store, TRIGGER_ONCE).awaitTermination()
    expected = collect_report_outputs(spark, store, tmp_path / "static")
    assert (
        collect_dashboard_outputs(dashboard) == expected
        and ("UP", at("10:00"), 2.0, "2024-01-02 13:00") in expected[1]
    )
    dashboard.refresh(store, updates_df)
    assert collect_dashboard_outputs(dashboard) == expected


@pytest.mark.parametrize(
    "windows", [Windows(), Windows(4 * MINUTE, 2 * MINUTE), Windows(MINUTE, MINUTE)]
)
@pytest.mark.parametrize(
    "clocks",
    [
        ["01:00", "01:01", "10:00"],
        ["09:38", "09:39:30", "09:44:30", "10:00:30"],
        ["09:40", "09:41", *(f"09:{minute}" for minute in range(43, 60)), "10:00"],
    ],
)
def test_latest_closed_window_handles_feed_gaps(spark, clocks, windows):
    quotes_df = quotes(
        spark,
        make_quote("B", clocks[0], 9.0),
        *(make_quote("A", time, 1.0 + n) for n, time in enumerate(clocks)),
    )
    expected = collect_rows(
        latest_window(
            filter_closed_windows(window_metrics(quotes_df, windows), quotes_df)
        )
    )
    assert expected
    assert_rows(latest_closed_window(quotes_df, windows), expected)
