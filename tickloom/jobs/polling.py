"""Polling job: ingest the latest bar of every watched ticker as a quote."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.clock import MICROSECOND
from tickloom.operators import ingest
from tickloom.sources.stores import QuoteStore
from tickloom.sources.tables import read_table
from tickloom.workspace import materialize

log = logging.getLogger(__name__)

_MAX_TICKERS_IN_WARNING = 10


@dataclass(frozen=True)
class Provider:
    """The price provider's data: the bar history and the `tickloom.operators.ingest.listings` of its symbols."""

    bars: DataFrame
    listings: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_path: str) -> "Provider":
        listings = ingest.listings(
            read_table(spark, tables_path, "instruments"),
            read_table(spark, tables_path, "exchanges"),
        )
        return cls(read_table(spark, tables_path, "bars"), listings)


def poll_and_land(
    provider: Provider,
    watchlists: DataFrame,
    poll_time: datetime | None,
    store: QuoteStore,
    lookback: timedelta = ingest.LOOKBACK,
) -> DataFrame:
    """Append one quote per watched ticker that has a recent bar, and return the tickers that have none.

    If ``poll_time`` is None, the end of the latest bar is used. Tickers without data are also logged and never block
    the others. Repeating a poll does not append duplicate quotes.
    """
    poll_time = poll_time or ingest.next_poll_time(provider.bars)
    latest_bars = ingest.get_latest_bars(
        ingest.filter_lookback(provider.bars, poll_time, lookback)
    )
    watched_bars = materialize(
        ingest.watched_tickers(watchlists).join(latest_bars, "ticker", "left")
    )
    has_bar = col("bar_time").isNotNull()
    quotes = ingest.bars_to_quotes(
        watched_bars.filter(has_bar), provider.listings, poll_time
    )
    if poll_time is not None:
        quotes = quotes.exceptAll(
            store.read_or_empty(start=poll_time, end=poll_time + MICROSECOND)
        )
    store.append(quotes)

    missing_tickers = watched_bars.filter(~has_bar).select("ticker")
    if missing_count := missing_tickers.count():
        examples = [
            row.ticker
            for row in missing_tickers.orderBy("ticker").head(_MAX_TICKERS_IN_WARNING)
        ]
        log.warning(
            "The poll at %s found no data for %d watched tickers, such as %s.",
            poll_time,
            missing_count,
            examples,
        )
    return missing_tickers
