"""Ticker comovement: benchmark beta, pairwise correlations within watchlists, and groups of correlated tickers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from tickloom.functions.arrays import align_to_labels, labeled_entry
from tickloom.functions.clock import MINUTE, shift, time_bucket_index, utc_date
from tickloom.functions.prices import correlation, varies
from tickloom.operators.components import connected_components
from tickloom.operators.ingest import filter_watched_bars
from tickloom.operators.joins import salted_join
from tickloom.operators.returns import MIN_RETURNS
from tickloom.session import get_shuffle_partitions
from tickloom.workspace import materialize_lookup_table, materialize

BENCHMARK = "^ALLMKT"
_MINUTES_PER_BLOCK = 60
_TICKERS_PER_BUCKET = 64


def benchmark_beta(
    returns: DataFrame,
    benchmark: str = BENCHMARK,
    min_shared_minutes: int = MIN_RETURNS,
) -> DataFrame:
    """Compute each non-benchmark ticker's daily beta and correlation to the benchmark over their shared minutes."""
    is_benchmark = col("ticker") == benchmark
    benchmark_returns = materialize_lookup_table(
        returns.filter(is_benchmark).select(
            "bar_time", col("log_return").alias("market")
        )
    )
    beta = when(
        varies("market"),
        try_divide(covar_pop("log_return", "market"), var_pop("market")),
    )
    return (
        returns.filter(~is_benchmark)
        .join(benchmark_returns, "bar_time")
        .groupBy("ticker", utc_date("bar_time").alias("bar_date"))
        .agg(
            count("*").alias("shared_minutes"),
            beta.alias("beta"),
            correlation("log_return", "market").alias("correlation"),
        )
        .filter(col("shared_minutes") >= min_shared_minutes)
    )


def pack_hourly_returns(returns: DataFrame) -> DataFrame:
    """Pack returns into one array (``strip``) per ticker and hour, indexed by minute, with nulls where missing."""
    minute_index = pmod(
        time_bucket_index("bar_time", MINUTE), lit(_MINUTES_PER_BLOCK)
    ).cast("int")
    packed = (
        returns.withColumn("strip_start", shift("bar_time", -MINUTE, minute_index))
        .repartition("ticker", "strip_start")
        .groupBy("ticker", "strip_start")
        .agg(
            collect_list(labeled_entry(minute_index, col("log_return"))).alias(
                "entries"
            )
        )
    )
    aligned_returns = align_to_labels(
        col("entries"), sequence(lit(0), lit(_MINUTES_PER_BLOCK - 1))
    )
    return packed.select("ticker", "strip_start", aligned_returns.alias("strip"))


def join_pair_returns(pairs: DataFrame, hourly_returns: DataFrame) -> DataFrame:
    """Return ``return_a`` and ``return_b`` for each minute shared by a (``ticker_a``, ``ticker_b``) pair.

    ``ticker_b`` is hashed into buckets (``shelf``), each holding a map of its tickers' return arrays per hour. Each
    ``ticker_a`` array is shuffled once per bucket that contains a paired ticker, rather than once per pair. Pairs and
    minutes are exploded only after the joins, so a downstream aggregation can reduce them before the next shuffle.
    Both inputs are scanned more than once.
    """
    bucket_count = (
        1
        + pairs.agg(approx_count_distinct("ticker_b")).first()[0] // _TICKERS_PER_BUCKET
    )
    bucket = pmod(xxhash64("ticker_b"), lit(bucket_count)).alias("shelf")
    bucketed_returns_b = (
        hourly_returns.toDF("ticker_b", "strip_start", "strip")
        .join(
            materialize_lookup_table(pairs.select("ticker_b").distinct()),
            "ticker_b",
            "left_semi",
        )
        .groupBy(bucket, "strip_start")
        .agg(
            map_from_entries(collect_list(struct("ticker_b", "strip"))).alias("strips")
        )
    )
    pairs_by_bucket = pairs.groupBy("ticker_a", bucket).agg(
        sort_array(collect_list("ticker_b")).alias("partners")
    )
    replicated_returns_a = salted_join(
        pairs_by_bucket,
        hourly_returns.toDF("ticker_a", "strip_start", "return_a"),
        ["ticker_a"],
    )
    return (
        replicated_returns_a.repartition(
            get_shuffle_partitions(pairs.sparkSession), "shelf", "strip_start"
        )
        .join(bucketed_returns_b, ["shelf", "strip_start"])
        .withColumn("ticker_b", explode("partners"))
        .withColumn("return_b", col("strips")[col("ticker_b")])
        .select("ticker_a", "ticker_b", inline(arrays_zip("return_a", "return_b")))
        .filter(col("return_a").isNotNull() & col("return_b").isNotNull())
    )


def watchlist_correlations(
    returns: DataFrame, watchlists: DataFrame, min_shared_minutes: int = MIN_RETURNS
) -> DataFrame:
    """Compute the correlation of each distinct ticker pair that shares a watchlist and enough minutes."""
    hourly_returns = materialize(
        pack_hourly_returns(filter_watched_bars(returns, watchlists))
    )
    return _compute_pair_correlations(hourly_returns, watchlists, min_shared_minutes)


def comovement_groups(
    returns: DataFrame,
    watchlists: DataFrame,
    min_correlation: float = 0.5,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Group watched tickers into connected components, linking correlated tickers that share a watchlist.

    The benchmark is excluded because it would connect nearly every ticker. Each group is identified by its
    lexicographically smallest ticker.
    """
    filtered_watchlists = watchlists.filter(col("ticker") != benchmark)
    hourly_returns = materialize(
        pack_hourly_returns(filter_watched_bars(returns, filtered_watchlists))
    )
    edges = _compute_pair_correlations(
        hourly_returns, filtered_watchlists, MIN_RETURNS
    ).filter(col("correlation") >= min_correlation)
    roots = connected_components(edges.select("ticker_a", "ticker_b")).toDF(
        "ticker", "root"
    )
    non_root_counts = materialize_lookup_table(
        roots.groupBy(col("root").alias("group_ticker")).agg(
            count("*").alias("followers")
        )
    )
    return (
        hourly_returns.select("ticker")
        .distinct()
        .join(roots, "ticker", "left")
        .withColumn("group_ticker", coalesce("root", "ticker"))
        .join(non_root_counts, "group_ticker", "left")
        .select(
            "ticker",
            "group_ticker",
            (coalesce("followers", lit(0)) + 1).alias("group_size"),
        )
    )


def _compute_pair_correlations(
    hourly_returns: DataFrame, watchlists: DataFrame, min_shared_minutes: int
) -> DataFrame:
    minute_counts = hourly_returns.groupBy("ticker").agg(
        F.sum(size(array_compact("strip"))).alias("minutes")
    )
    eligible_tickers = minute_counts.filter(col("minutes") >= min_shared_minutes)
    entries = materialize(
        watchlists.join(eligible_tickers, "ticker", "left_semi")
        .select("list_id", "ticker")
        .distinct()
    )
    watchlist_pairs = salted_join(
        entries.toDF("list_id", "ticker_a"),
        entries.toDF("list_id", "ticker_b"),
        ["list_id"],
    )
    pairs = materialize(
        watchlist_pairs.filter(col("ticker_a") < col("ticker_b"))
        .drop("list_id")
        .distinct()
    )
    return (
        join_pair_returns(pairs, hourly_returns)
        .groupBy("ticker_a", "ticker_b")
        .agg(
            count("*").alias("shared_minutes"),
            correlation("return_a", "return_b").alias("correlation"),
        )
        .filter(col("shared_minutes") >= min_shared_minutes)
    )
