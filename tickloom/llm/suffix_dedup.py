"""Byte-exact substring deduplication.

`prefix_doubling` ranks suffixes until they are unique or their compared prefixes reach the length threshold. Ranking
every byte would shuffle many times the corpus size, so two lossless pruning steps run first. A suffix cannot tie with
another if the seed of its first window is unique, which narrows the search to candidate *regions*; see `minimizers`.
Identical regions are duplicates in their entirety, so only one copy of each needs to be ranked.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
    zip_with,
)

from tickloom.llm.batches import split_batches_by_bytes, get_bytes_and_offsets
from tickloom.llm.minimizers import split_by_minimizer
from tickloom.llm.prefix_doubling import (
    OFFSET_BITS,
    SLICE_BYTES,
    find_repeated_prefixes,
)
from tickloom.llm.steps import (
    Materializer,
    broadcast_or_salted_join,
    merge_intervals,
    scratch_tables,
    surrogate_key,
    stored,
    text_or_empty,
)
from tickloom.workspace import broadcast_if_small

#: Long texts are split into overlapping chunks of this many windows.
_WINDOWS_PER_CHUNK = 1 << (OFFSET_BITS - 2)
_DOCUMENT_KEYS = ["id", "content"]
_SEEDS_SCHEMA = "piece long, start int, end int, seed long, n int"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    first_bytes: int = 50,
    bucket_windows: int = 1 << 17,
) -> DataFrame:
    """Return each row's id, ``n_bytes``, removed ``spans`` as ``(start, end)`` byte offsets, and ``kept_bytes``.

    A byte of the UTF-8 text is removed if it is part of a substring of length ``min_bytes`` that also occurs at another
    position, in the same or any other document, including overlapping matches. Every occurrence is removed. A span may
    split a multi-byte character; use ``make_valid_utf8`` to convert the remaining bytes back to text. ``first_bytes``
    and ``bucket_windows`` are passed to `find_repeated_prefixes` and affect only performance.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Null and duplicate ids are
    allowed, and duplicate rows count as repeats of each other. Other columns are ignored, and empty input produces an
    empty result.
    """
    if not 1 <= min_bytes <= _WINDOWS_PER_CHUNK:
        raise ValueError(f"min_bytes must be from 1 to {_WINDOWS_PER_CHUNK}.")
    text_bytes = text_or_empty(docs, text_col).cast("binary")
    texts = docs.select(
        docs[id_col].alias("id"),
        xxhash64(text_bytes).alias("content"),
        text_bytes.alias("data"),
    )
    with scratch_tables(docs.sparkSession) as materialize:
        with scratch_tables(docs.sparkSession) as materialize_temp:
            regions = materialize(
                _find_candidate_regions(texts, min_bytes, materialize_temp)
            )
        intervals = _find_repeated_intervals(
            regions, min_bytes, first_bytes, bucket_windows, materialize
        )
        spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
        doc_spans = broadcast_if_small(
            stored(
                merge_intervals(intervals.distinct(), _DOCUMENT_KEYS)
                .groupBy(*_DOCUMENT_KEYS)
                .agg(spans)
            )
        )
    joined = texts.join(
        doc_spans,
        [texts[key].eqNullSafe(doc_spans[key]) for key in _DOCUMENT_KEYS],
        "left",
    )
    joined = joined.select(
        texts["id"], "data", coalesce("spans", array()).alias("spans")
    )
    kept_bytes = _remove_spans(col("data"), col("spans")).alias("kept_bytes")
    return joined.select(
        col("id").alias(id_col),
        length("data").cast("long").alias("n_bytes"),
        "spans",
        kept_bytes,
    )


def _find_candidate_regions(
    texts: DataFrame, window: int, materialize: Materializer
) -> DataFrame:
    """Return the ``offset``, ``data`` and ``digest`` of the regions covering every window with a repeated seed."""
    chunk_offsets = sequence(lit(0), length("data") - window, lit(_WINDOWS_PER_CHUNK))
    chunks = texts.filter(length("data") >= window).withColumn(
        "origin", explode(chunk_offsets)
    )
    chunks = chunks.withColumns(
        {
            "piece": xxhash64(*_DOCUMENT_KEYS, "origin"),
            "data": substring(
                "data", col("origin") + 1, _WINDOWS_PER_CHUNK + window - 1
            ),
        }
    )
    seeds = materialize(
        chunks.select("piece", "data").mapInArrow(
            partial(_find_seeds, window), _SEEDS_SCHEMA
        )
    )
    repeated_seeds = materialize(
        seeds.groupBy("seed").agg(F.sum("n").alias("n_seen")).filter(col("n_seen") > 1)
    )
    candidates = (
        broadcast_or_salted_join(
            seeds.drop("n"), repeated_seeds, ["seed"], "n_seen", "left_semi"
        )
        .drop("seed")
        .distinct()
    )
    region_bytes = substring("data", col("start") + 1, col("end") - col("start"))
    joined = chunks.join(
        broadcast_if_small(materialize(merge_intervals(candidates, ["piece"]))), "piece"
    )
    regions = joined.select(
        *_DOCUMENT_KEYS,
        (col("origin") + col("start")).alias("offset"),
        region_bytes.alias("data"),
    )
    return regions.filter(length("data") >= window).withColumn(
        "digest", unhex(sha2("data", 256))
    )


def _find_seeds(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "data", SLICE_BYTES):
        segments = split_by_minimizer(*get_bytes_and_offsets(batch["data"]), window)
        yield pa.record_batch(
            {
                "piece": batch["piece"].to_numpy()[segments.row],
                "start": segments.start.astype(np.int32),
                "end": (segments.start + segments.n_windows + window - 1).astype(
                    np.int32
                ),
                "seed": segments.seed,
                "n": np.minimum(segments.n_seeds, 2).astype(np.int32),
            }
        )


def _find_repeated_intervals(
    regions: DataFrame,
    window: int,
    first_bytes: int,
    bucket_windows: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the ``[start, end)`` document intervals whose union is exactly the repeated windows."""
    representative = any_value(struct(*_DOCUMENT_KEYS, "offset", "data")).alias("copy")
    distinct_regions = regions.groupBy("digest").agg(
        representative, count("*").alias("n_copies")
    )
    region_id = surrogate_key(regions.sparkSession).alias("string")
    distinct_regions = materialize(
        distinct_regions.select("digest", "n_copies", "copy.*", region_id)
    )

    offset = col("offset")
    region_bounds = regions.select(
        *_DOCUMENT_KEYS,
        "digest",
        offset.alias("start"),
        (offset + length("data")).alias("end"),
    )
    duplicate_digests = distinct_regions.filter(col("n_copies") > 1).select(
        "digest", "n_copies"
    )
    duplicate_regions = broadcast_or_salted_join(
        region_bounds, duplicate_digests, ["digest"], "n_copies", "left_semi"
    ).drop("digest")

    strings = distinct_regions.select(
        shiftleft("string", OFFSET_BITS).alias("position"), "data"
    )
    start = col("position") % (1 << OFFSET_BITS)
    repeats = find_repeated_prefixes(
        strings, window, first_bytes, bucket_windows, materialize
    ).select(
        shiftright("position", OFFSET_BITS).alias("string"),
        start.alias("start"),
        (start + col("length") + window - 1).alias("end"),
    )
    singleton_regions = distinct_regions.filter(col("n_copies") == 1).select(
        "string", *_DOCUMENT_KEYS, "offset"
    )
    doc_bounds = (
        (offset + col(bound)).cast("int").alias(bound) for bound in ("start", "end")
    )
    return (
        merge_intervals(repeats, ["string"])
        .join(singleton_regions, "string")
        .select(*_DOCUMENT_KEYS, *doc_bounds)
        .unionByName(duplicate_regions)
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. They are concatenated as strings, which Spark copies without decoding."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
