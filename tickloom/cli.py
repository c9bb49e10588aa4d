"""The command line: ``python -m tickloom <command>``, or the same module under ``spark-submit``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom import plans, schemas
from tickloom.functions.clock import DISPLAY_ZONE, MINUTE, in_time_range
from tickloom.jobs import upkeep
from tickloom.jobs.charts import PriceCharts, SymbolTables
from tickloom.jobs.dashboard import Dashboard
from tickloom.jobs.nightly import run_end_of_day
from tickloom.jobs.polling import Provider, poll_and_land
from tickloom.jobs.report import Report
from tickloom.jobs.service import Service
from tickloom.jobs.watch import VIEWS, watch
from tickloom.operators.ingest import standby_to_quotes
from tickloom.operators.metrics import ALLOWED_LATENESS, STANDARD_WINDOWS, Windows
from tickloom.operators.repairs import is_late_arrival
from tickloom.session import build_session
from tickloom.sources.alert_log import AlertLog
from tickloom.sources.stores import (
    NUM_BUCKETS,
    MetricsStore,
    QuoteStore,
    read_provider_metrics,
)
from tickloom.sources.tables import read_files, read_table, stream_files
from tickloom.streaming import extremes, feeds, metrics
from tickloom.streaming.runner import (
    TRIGGER_ASAP,
    DEFAULT_TRIGGER_INTERVAL,
    TRIGGER_ONCE,
)
from tickloom.streaming.sinks import start_parquet_log


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. A command that starts a stream returns when the stream stops."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in sorted(get_builtin_queries().items()):
            print(f"{name}: {inspect.getdoc(query)}")
    elif stream := args.run(spark or build_session(args.master), args):
        stream.awaitTermination()


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The queries of `tickloom.plans` by name."""
    names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name != "common"
    ]
    modules = [importlib.import_module(f"{plans.__name__}.{name}") for name in names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query and print its first rows, or write all of them to a new Parquet folder."""
    result = get_builtin_queries()[args.name](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the newest bar of every watched ticker in the quote store."""
    if args.tickers:
        watchlist = spark.createDataFrame(
            [(ticker,) for ticker in args.tickers], "ticker string"
        )
    else:
        watchlist = read_table(spark, args.tables, "watchlists")
    store = QuoteStore(spark, args.quotes, args.buckets)
    poll_and_land(Provider.from_tables(spark, args.tables), watchlist, args.at, store)


def _watch(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Print landed quotes, or their closed window metrics, as they come."""
    return watch(
        _read_quote_stream(spark, args),
        args.view,
        args.every,
        rows=args.rows,
        zone=args.zone,
    )


def _store_metrics(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Keep appending closed window metrics to the metrics store."""
    store = MetricsStore(spark, args.metrics, args.buckets)
    return metrics.start_metrics_writer(
        _read_quote_stream(spark, args),
        store,
        args.every,
        _windows_from_args(args),
        args.lateness,
    )


def _backfill_metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill a new metrics store from the archive that compact wrote; store-metrics can then carry on."""
    archive = upkeep.open_quote_archive(spark, args.archive).read()
    metrics.backfill_metrics(
        archive,
        MetricsStore(spark, args.metrics, args.buckets),
        _windows_from_args(args),
        args.lateness,
    )


def _import_metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append metrics that another job wrote to a metrics store, for reports and charts."""
    MetricsStore(spark, args.metrics, args.buckets).append(
        read_provider_metrics(spark, args.source)
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard's tables from the metrics store, or from a range of it."""
    Report(spark, args.out).publish(
        MetricsStore(spark, args.metrics), args.start, args.end, args.zone, args.by_day
    )


def _charts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the matrix of average prices and its transpose from the metrics store."""
    PriceCharts(spark, args.out).publish(
        MetricsStore(spark, args.metrics), args.start, args.end, args.zone
    )


def _pivot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write tables of average price and percent change with one column per chosen symbol."""
    SymbolTables(spark, args.out).publish(
        MetricsStore(spark, args.metrics), args.symbols
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Keep the dashboard's tables current while the metrics store grows."""
    return Dashboard(spark, args.out).follow(
        MetricsStore(spark, args.metrics), args.every
    )


def _service(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll, store metrics and refresh the dashboard, all under one home folder."""
    service = Service(spark, args.tables, args.home, args.buckets)
    if args.every is TRIGGER_ONCE:
        service.run_once()
    else:
        service.start(refresh_every=args.every)
        spark.streams.awaitAnyTermination()


def _provisional(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Keep a table of average price and volatility that includes open windows."""
    quotes = _read_quote_stream(spark, args)
    table = metrics.provisional_table(spark, args.out)
    return metrics.start_provisional_windows(
        quotes, table, args.every, _windows_from_args(args), args.lateness
    )


def _alerts(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Append volatility alerts to a log as windows close."""
    log = AlertLog(spark, args.out)
    return metrics.start_volatility_alerts(
        _read_quote_stream(spark, args),
        log,
        args.every,
        _windows_from_args(args),
        args.lateness,
    )


def _highs_lows(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Append new highs and lows of the day to a log."""
    return extremes.start_day_highs_lows(
        _read_quote_stream(spark, args),
        extremes.extremes_log(spark, args.out),
        args.every,
    )


def _dedup(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Append each distinct quote to a clean store."""
    return feeds.start_clean_store(
        _read_quote_stream(spark, args),
        QuoteStore(spark, args.out, args.buckets),
        args.every,
    )


def _latest_quotes(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Keep a table with the newest quote of every symbol."""
    quotes = QuoteStore(spark, args.quotes).stream_landed()
    return feeds.start_latest_quotes(
        quotes, feeds.latest_quotes_table(spark, args.out), args.every
    )


def _silences(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Log every symbol whose polls fall silent."""
    return start_parquet_log(
        feeds.detect_feed_gaps(_read_quote_stream(spark, args)), args.out, args.every
    )


def _failover(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Log one price per symbol and minute, from the standby feed where the main one has none."""
    standby = standby_to_quotes(
        stream_files(spark, args.standby, schemas.STANDBY_QUOTES_SCHEMA)
    )
    return start_parquet_log(
        feeds.merge_prices_with_failover(_read_quote_stream(spark, args), standby),
        args.out,
        args.every,
    )


def _activity(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Log the quotes, symbols and missing prices of every exchange."""
    activity = feeds.aggregate_exchange_activity(
        _read_quote_stream(spark, args), read_table(spark, args.tables, "instruments")
    )
    return start_parquet_log(activity, args.out, args.every)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sort quotes into accepted and quarantined ones."""
    upkeep.validate_quotes(QuoteStore(spark, args.quotes).read_landed(), args.out)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite quotes into an archive of few large files per day."""
    upkeep.compact_quotes(
        QuoteStore(spark, args.quotes).read_landed(),
        upkeep.open_quote_archive(spark, args.out),
    )


def _merge_bars(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert fetched bars into the stored history, and print what was done."""
    taken = upkeep.merge_bars(
        upkeep.open_bar_history(spark, args.out),
        read_files(spark, args.bars, schemas.FETCHED_BARS_SCHEMA),
    )
    taken.groupBy("merge_action").count().show()


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the metrics store for quotes that landed too late, and print what was done."""
    quotes = QuoteStore(spark, args.quotes).read_landed()
    restated = upkeep.restate_metrics(
        MetricsStore(spark, args.metrics),
        quotes,
        _filter_late_quotes(quotes, args),
        _windows_from_args(args),
    )
    restated.groupBy("merge_action").count().show()


def _compact_metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the finished dates of the metrics store into few files, and print the folders that may be expired."""
    store = MetricsStore(spark, args.metrics)
    store.compact()
    print(*store.superseded(), sep="\n")


def _nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry late quotes into the metrics store, the live dashboard and the alert log, then compact finished dates."""
    quotes = QuoteStore(spark, args.quotes).read_landed()
    targets = (
        MetricsStore(spark, args.metrics),
        Dashboard(spark, args.dashboard),
        AlertLog(spark, args.alerts),
    )
    run_end_of_day(
        quotes,
        _filter_late_quotes(quotes, args),
        *targets,
        _windows_from_args(args),
        args.lateness,
    )


def _filter_late_quotes(quotes: DataFrame, args: argparse.Namespace) -> DataFrame:
    return quotes.filter(
        is_late_arrival(args.lateness) & in_time_range("landed_at", args.landed_since)
    )


def _read_quote_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return QuoteStore(spark, args.quotes).stream(args.max_files)


def _windows_from_args(args: argparse.Namespace) -> Windows:
    return Windows(args.length, args.slide)


_DURATION_OPTIONS = {
    "length": ("length of a window", STANDARD_WINDOWS.length),
    "slide": ("time between the starts of windows", STANDARD_WINDOWS.slide),
    "lateness": ("how long a window waits for late quotes", ALLOWED_LATENESS),
}
_PATH_OPTIONS = {
    "tables": "folder with the input tables",
    "quotes": "folder of quote files, under the quote schema or the provider's headings",
    "archive": "folder of compacted quotes",
    "standby": "folder of the standby feed's files",
    "bars": "folder of fetched bars",
    "metrics": "folder of the metrics store",
    "dashboard": "folder of the live dashboard",
    "alerts": "folder of the alert log",
    "source": "folder of metrics split as Index=<symbol>",
    "home": "folder for the service's stores and dashboard",
    "out": "folder to write to",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market feed analytics on PySpark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit names one"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("list", help="List the ready-made queries.")

    def batch(run: Callable, *folders: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for folder in folders:
            command.add_argument(
                f"--{folder}", required=True, help=_PATH_OPTIONS[folder]
            )
        return command

    def stream(
        run: Callable, *folders: str, every: timedelta = DEFAULT_TRIGGER_INTERVAL
    ) -> argparse.ArgumentParser:
        command = batch(run, *folders)
        cadence = command.add_mutually_exclusive_group()
        cadence.add_argument(
            "--every",
            type=_minutes,
            metavar="MINUTES",
            help=f"default: {every / MINUTE:g}",
        )
        cadence.add_argument(
            "--once",
            dest="every",
            action="store_const",
            const=TRIGGER_ONCE,
            help="stop when up to date",
        )
        command.set_defaults(every=every)
        return command

    def quote_stream(
        run: Callable, *folders: str, every: timedelta = DEFAULT_TRIGGER_INTERVAL
    ) -> argparse.ArgumentParser:
        command = stream(run, "quotes", *folders, every=every)
        command.add_argument(
            "--max-files", type=int, help="most files to take into one batch"
        )
        return command

    def windowed(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        for name, (meaning, span) in _DURATION_OPTIONS.items():
            text = f"{meaning}; default: {span / MINUTE:g}"
            command.add_argument(
                f"--{name}", type=_minutes, default=span, metavar="MINUTES", help=text
            )
        return command

    query = batch(_query, "tables")
    query.add_argument(
        "name",
        choices=sorted(get_builtin_queries()),
        metavar="name",
        help="see the list command",
    )
    query.add_argument("--out", help=_PATH_OPTIONS["out"])
    poll = batch(_poll, "tables", "quotes")
    poll.add_argument(
        "--at",
        type=_instant,
        help="poll time with its offset; default: the end of the newest bar",
    )
    poll.add_argument(
        "--tickers", nargs="+", help="poll these instead of the tables' watchlists"
    )
    watching = quote_stream(_watch, every=TRIGGER_ASAP)
    watching.add_argument("view", choices=sorted(VIEWS))
    watching.add_argument(
        "--rows", type=int, help="most rows to print of a batch; default: all"
    )
    writers = [
        poll,
        windowed(quote_stream(_store_metrics, "metrics")),
        batch(_import_metrics, "source", "metrics"),
        windowed(batch(_backfill_metrics, "archive", "metrics")),
        stream(_service, "tables", "home"),
        quote_stream(_dedup, "out"),
    ]
    for command in writers:
        shared = f"folders that the symbols of a date share, or 0 for a folder per symbol; default: {NUM_BUCKETS}"
        command.add_argument("--buckets", type=int, default=NUM_BUCKETS, help=shared)
    report = batch(_report, "metrics", "out")
    charts = batch(_charts, "metrics", "out")
    report.add_argument(
        "--by-day",
        action="store_true",
        help="also report on each day of the zone's calendar",
    )
    for command in (report, charts):
        command.add_argument(
            "--start",
            type=_instant,
            help="first window start to include, with its offset",
        )
        command.add_argument(
            "--end",
            type=_instant,
            help="first window start to leave out, with its offset",
        )
    for command in (report, charts, watching):
        command.add_argument(
            "--zone",
            default=DISPLAY_ZONE,
            help=f"zone of the times shown; default: {DISPLAY_ZONE}",
        )
    batch(_pivot, "metrics", "out").add_argument(
        "--symbols", nargs="+", required=True, help="one per column"
    )
    stream(_dashboard, "metrics", "out")
    stream(_latest_quotes, "quotes", "out")
    windowed(quote_stream(_provisional, "out"))
    windowed(quote_stream(_alerts, "out"))
    quote_stream(_highs_lows, "out")
    quote_stream(_silences, "out")
    quote_stream(_failover, "standby", "out")
    quote_stream(_activity, "tables", "out")
    batch(_validate, "quotes", "out")
    batch(_compact, "quotes", "out")
    batch(_merge_bars, "bars", "out")
    batch(_compact_metrics, "metrics")
    for command in (
        batch(_restate, "quotes", "metrics"),
        batch(_nightly, "quotes", "metrics", "dashboard", "alerts"),
    ):
        windowed(command).add_argument(
            "--landed-since", type=_instant, help="take only quotes landed from then on"
        )
    return parser


def _minutes(text: str) -> timedelta:
    return float(text) * MINUTE


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    if moment.tzinfo is None:
        raise argparse.ArgumentTypeError(
            "give the time with its offset, like 2024-03-13T14:50:00+00:00"
        )
    return moment
