"""Entry point for the end-to-end pipeline: poll for quotes, stream metrics into the store, refresh the dashboard."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import MINUTE
from tickloom.jobs.dashboard import Dashboard
from tickloom.jobs.polling import Provider, poll_and_land
from tickloom.sources.stores import NUM_BUCKETS, MetricsStore, QuoteStore
from tickloom.sources.tables import read_table
from tickloom.streaming.metrics import start_metrics_writer
from tickloom.streaming.runner import DEFAULT_TRIGGER_INTERVAL, TRIGGER_ONCE, start

POLL_INTERVAL = MINUTE


class Service:
    """Runs the three stages under the ``home`` folder. They share only their stores, so each restarts independently.

    ``tables`` is the folder with the provider's bars, the instruments, the exchanges and the watchlists.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: str,
        home: str,
        buckets: int | None = NUM_BUCKETS,
    ):
        self.spark = spark
        self.tables = tables
        self.quotes = QuoteStore(spark, f"{home}/quotes", buckets)
        self.metrics = MetricsStore(spark, f"{home}/metrics", buckets)
        self.dashboard = Dashboard(spark, f"{home}/dashboard")

    def poll(self, poll_time: datetime | None = None) -> DataFrame:
        """Ingest quotes from the current source tables, and return the watched tickers that have no data."""
        provider = Provider.from_tables(self.spark, self.tables)
        return poll_and_land(
            provider,
            read_table(self.spark, self.tables, "watchlists"),
            poll_time,
            self.quotes,
        )

    def run_once(self, poll_time: datetime | None = None) -> DataFrame:
        """Poll, process all pending quotes through to the dashboard, and return the tickers that have no data."""
        missing_tickers = self.poll(poll_time)
        start_metrics_writer(
            self.quotes.stream(), self.metrics, TRIGGER_ONCE
        ).awaitTermination()
        self.dashboard.follow(self.metrics, TRIGGER_ONCE).awaitTermination()
        return missing_tickers

    def start(
        self,
        poll_every: timedelta = POLL_INTERVAL,
        refresh_every: timedelta = DEFAULT_TRIGGER_INTERVAL,
    ) -> list[StreamingQuery]:
        """Start the three stages as streaming queries and return them. Polls are timestamped with wall-clock time."""
        timer_stream = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return [
            start(
                self.spark,
                timer_stream.writeStream.foreachBatch(self._poll_now),
                self.quotes.checkpoint,
                poll_every,
            ),
            start_metrics_writer(self.quotes.stream(), self.metrics, refresh_every),
            self.dashboard.follow(self.metrics, refresh_every),
        ]

    def _poll_now(self, _batch_df: DataFrame, _batch_id: int) -> None:
        self.poll(datetime.now(UTC))
