"""Weighted source mixing by hash-threshold sampling, using only DataFrame functions.

Each document gets a deterministic sampling hash (``draw``). A source is repeated in full as many times as fits in its
target, and documents whose hash is below the source's threshold are included once more. The threshold comes from a
histogram of word counts by hash bucket, refining only the bucket that contains the boundary. Documents are filtered but
never sorted. Hashes do not depend on the budget, so the mix for a smaller budget is always a subset of the mix for a
larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.steps import (
    Materializer,
    broadcast_or_salted_join,
    scratch_tables,
    stored,
    text_or_empty,
    unique_column_name,
)
from tickloom.operators.ordering import numbered

_SAMPLE_HASH_BITS = 60
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixRecipe:
    """Source weights, word budget and sampling settings for a data mix.

    ``weights`` is either a mapping from source to weight, which excludes unlisted sources, or a sequence that is
    assigned round-robin to the sources in code point order, nulls last. The total target is ``budget`` times the corpus
    word count. Each source is capped at ``max_repeats`` times its own word count; any excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 1
    seed: int = 0
    bucket_bits: int = 10

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            min(weights, default=-1) < 0
            or self.budget < 0
            or self.max_repeats < 1
            or self.bucket_bits < 1
        ):
            raise ValueError(
                "Give weights and a budget of at least 0, and max_repeats and bucket_bits of at least 1."
            )


def build_mix_report(
    docs: DataFrame,
    recipe: MixRecipe,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's id, ``size``, ``source_size``, per-source ``target``, ``taken``, ``copies`` and ``source``.

    Sizes are word counts, and ``taken`` is ``copies`` times ``size``. Documents are never split, so a source can miss
    its target by up to half a document. Null and empty texts have size 0, and a source with no words has target 0. Null
    sources and ids are treated as ordinary values. Rows with the same id and text get the same hash and are sampled
    together, like one larger document. Other columns are ignored, and empty input gives an empty result.
    """
    doc_sizes = _compute_doc_sizes(docs, recipe, id_col, text_col, source_col)
    n_copies = _num_copies(col("draw"), "passes", "threshold")
    return broadcast_or_salted_join(
        doc_sizes, _compute_sampling_rules(doc_sizes, recipe), ["source"], "n_rows"
    ).select(
        col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (n_copies * col("size")).alias("taken"),
        n_copies.alias("copies"),
        "source",
    )


def mix_sources(
    docs: DataFrame,
    recipe: MixRecipe,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the mixed dataset: each row, with all its columns, repeated ``copies`` times (see `build_mix_report`)."""
    rules = _compute_sampling_rules(
        _compute_doc_sizes(docs, recipe, id_col, text_col, source_col), recipe
    )
    n_rows_col, passes_col, threshold_col, copy_col = temp_cols = [
        unique_column_name(name, docs)
        for name in ("n_rows", "passes", "threshold", "copy")
    ]
    rules = rules.select("source", "n_rows", "passes", "threshold").toDF(
        source_col, n_rows_col, passes_col, threshold_col
    )
    n_copies = _num_copies(
        _sample_hash(docs, recipe, id_col, text_col), passes_col, threshold_col
    )
    docs_with_rules = broadcast_or_salted_join(docs, rules, [source_col], n_rows_col)
    return docs_with_rules.withColumn(
        copy_col, explode(array_repeat(lit(0), n_copies))
    ).drop(*temp_cols)


def _sample_hash(
    docs: DataFrame, recipe: MixRecipe, id_col: str, text_col: str
) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(recipe.seed), docs[id_col], text_or_empty(docs, text_col)),
        64 - _SAMPLE_HASH_BITS,
    )


def _num_copies(sample_hash: Column, passes_col: str, threshold_col: str) -> Column:
    return col(passes_col) + (sample_hash < col(threshold_col)).cast("int")


def _compute_doc_sizes(
    docs: DataFrame, recipe: MixRecipe, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    return stored(
        docs.select(
            docs[id_col].alias("id"),
            docs[source_col].alias("source"),
            regexp_count(text_or_empty(docs, text_col), lit(_WORD_PATTERN))
            .cast("long")
            .alias("size"),
            _sample_hash(docs, recipe, id_col, text_col).alias("draw"),
        )
    )


def _compute_sampling_rules(doc_sizes: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Compute each source's size, target, number of full ``passes`` and hash ``threshold`` for the partial pass."""
    with scratch_tables(doc_sizes.sparkSession) as materialize:
        source_totals = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("n_rows")
        )
        sources = _with_targets(
            materialize(_with_weights(source_totals, recipe.weights)), recipe
        )
        full_passes = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast(
            "int"
        )
        sources = sources.withColumns(
            {
                "passes": full_passes,
                "wanted": col("target") - full_passes * col("source_size"),
            }
        )
        pending_sources = sources.filter(col("wanted") > 0).select(
            "source", "wanted", "n_rows"
        )
        thresholds = _thresholds(
            doc_sizes, pending_sources, recipe.bucket_bits, materialize
        ).withColumnRenamed("source", "searched")
        rules = sources.join(
            thresholds, col("source").eqNullSafe(col("searched")), "left"
        )
        return stored(rules.drop("searched", "wanted").fillna(0, ["threshold"]))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    weight_array = lit([float(weight) for weight in weights])
    ranked_sources = numbered(sources, [col("source").asc_nulls_last()], "place")
    return ranked_sources.withColumn(
        "weight", weight_array[(col("place") - 1) % len(weights)]
    ).drop("place")


def _with_targets(sources: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no further source hits its cap."""
    cap = col("source_size") * float(recipe.max_repeats)
    words_per_weight, n_uncapped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        remaining = sources.agg(
            (
                F.sum("source_size") * recipe.budget
                - F.sum(when(is_capped, cap).otherwise(0))
            ).alias("words"),
            F.sum(when(~is_capped, col("weight"))).alias("weight"),
            count_if(~is_capped).alias("n_open"),
        ).first()
        if remaining.n_open == n_uncapped or not remaining.weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        words_per_weight = max(words_per_weight, remaining.words / remaining.weight)
        n_uncapped = remaining.n_open


def _thresholds(
    doc_sizes: DataFrame,
    pending_sources: DataFrame,
    bucket_bits: int,
    materialize: Materializer,
) -> DataFrame:
    """For each pending source, find the hash ``threshold`` that selects the word count closest to ``wanted``."""
    candidates = broadcast_or_salted_join(
        doc_sizes.filter(col("size") > 0), pending_sources, ["source"], "n_rows"
    )
    is_single_hash = col("low") == col("high")
    threshold = col("low") + (2 * col("wanted") >= col("words")).cast("long")
    resolved_dfs = []
    remaining_bits = _SAMPLE_HASH_BITS
    while True:
        remaining_bits = max(0, remaining_bits - bucket_bits)
        boundary_buckets = materialize(
            _find_boundary_buckets(candidates, remaining_bits)
        )
        resolved_dfs.append(
            boundary_buckets.filter(is_single_hash).select(
                "source", threshold.alias("threshold")
            )
        )
        pending_sources = boundary_buckets.filter(~is_single_hash)
        if pending_sources.isEmpty():
            return reduce(DataFrame.union, resolved_dfs)
        candidates_with_bounds = broadcast_or_salted_join(
            candidates.select("source", "size", "draw"),
            pending_sources,
            ["source"],
            "n_rows",
        )
        candidates = materialize(
            candidates_with_bounds.filter(col("draw").between(col("low"), col("high")))
        )


def _find_boundary_buckets(candidates: DataFrame, remaining_bits: int) -> DataFrame:
    """For each source, find the bucket where the running total exceeds ``wanted`` and the words needed from it."""
    histogram = candidates.groupBy(
        "source", "wanted", shiftright("draw", remaining_bits).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
        count("*").alias("n"),
    )
    source_window = Window.partitionBy("source")
    preceding_words = F.sum("words").over(source_window.orderBy("bucket")) - col(
        "words"
    )
    remainders = histogram.withColumns(
        {
            "wanted": col("wanted") - preceding_words,
            "n_rows": F.sum("n").over(source_window),
        }
    )
    return remainders.filter(
        (col("wanted") >= 0) & (col("wanted") < col("words"))
    ).drop("bucket", "n")
