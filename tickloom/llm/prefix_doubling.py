"""Distributed prefix doubling (Manber and Myers, 1993) on run-length encoded ranks.

After each round, two positions have the same rank if and only if their next ``h`` bytes are equal. The next round pairs
each position's rank with the rank ``h`` bytes ahead, sorts the pairs in Spark and reranks them, which doubles ``h``.
Positions with a unique rank are dropped, and the last offset is shortened so that ``h`` ends exactly at the threshold.

Within a repeated substring, consecutive positions have consecutive ranks. Each row therefore encodes a *run*:
``length`` positions starting at ``position``, with ranks starting at ``rank``. The cost of a round scales with the
number of points where duplicates begin, end or diverge, not with their size in bytes. Ranks identify equivalence
classes; they do not reflect lexicographic order.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    substring,
    when,
)

from tickloom.llm.batches import (
    to_binary_column,
    split_batches_by_bytes,
    get_bytes_and_offsets,
    group_offsets,
    lengths_to_offsets,
    concat_ranges,
    iter_row_slices,
    rebatch_by_group,
)
from tickloom.llm.minimizers import (
    doubling_steps,
    split_by_minimizer,
    window_equivalence_classes,
)
from tickloom.llm.steps import (
    Materializer,
    broadcast_or_salted_join,
    merge_intervals,
    scratch_tables,
    surrogate_key,
)

#: A position packs a string's index above this many offset bits. A string may use up to half of the offset range.
OFFSET_BITS = 20

SLICE_BYTES = 64 << 10

_RUNS_SCHEMA = "position long, length long, rank long"
_RANK_BLOCK_SIZE = 1024
_BUCKET_BATCH_BYTES = 256 << 10


def find_repeated_prefixes(
    strings: DataFrame,
    threshold: int,
    initial_bytes: int,
    max_bucket_windows: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the runs of positions whose next ``threshold`` bytes also occur at another position.

    ``strings`` holds the ``position`` of each string's first byte and its ``data``, which must be at least
    ``threshold`` bytes long. Initial ranks are computed over windows of ``initial_bytes`` bytes. At most
    ``max_bucket_windows`` windows are ranked together in one task.
    """
    initial_bytes = min(initial_bytes, threshold)
    with scratch_tables(strings.sparkSession) as materialize_temp:
        runs = materialize(
            _compute_initial_ranks(
                strings, initial_bytes, max_bucket_windows, materialize_temp
            )
        )
    for offset in doubling_steps(initial_bytes, threshold):
        runs = _rerank_pairs(materialize(_build_rank_pairs(runs, offset)), materialize)
    return runs


def _compute_initial_ranks(
    strings: DataFrame, window: int, max_bucket_windows: int, materialize: Materializer
) -> DataFrame:
    """Rank each repeated window by its smallest position. Windows are shuffled as segments, partitioned by seed."""
    segments = materialize(
        strings.mapInArrow(
            partial(_split_into_segments, window),
            "seed long, position long, data binary",
        )
    )
    n_windows = F.sum(F.length("data") - window + 1)
    seed_counts = segments.groupBy("seed").agg(
        n_windows.alias("n_windows"), count("*").alias("crowd")
    )
    skewed_seeds = materialize(
        seed_counts.filter(col("n_windows") > max_bucket_windows).drop("n_windows")
    )
    unskewed = broadcast_or_salted_join(
        segments, skewed_seeds, ["seed"], "crowd", "left_anti"
    )
    runs = (
        unskewed.repartition("seed")
        .sortWithinPartitions("seed")
        .mapInArrow(partial(_rank_buckets, window), _RUNS_SCHEMA)
    )
    if skewed_seeds.isEmpty():
        return runs
    return runs.unionByName(
        _rank_skewed_seeds(
            broadcast_or_salted_join(
                segments, skewed_seeds, ["seed"], "crowd", "left_semi"
            ),
            window,
            materialize,
        )
    )


def _split_into_segments(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "data", SLICE_BYTES):
        data, offsets = get_bytes_and_offsets(batch["data"])
        segments = split_by_minimizer(data, offsets, window)
        lengths = segments.n_windows + window - 1
        segment_data = to_binary_column(
            data[concat_ranges(offsets[segments.row] + segments.start, lengths)],
            lengths_to_offsets(lengths),
        )
        positions = batch["position"].to_numpy()[segments.row] + segments.start
        yield pa.record_batch(
            {"seed": segments.seed, "position": positions, "data": segment_data}
        )


def _rank_buckets(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["seed"]):
        bucket_offsets = group_offsets(batch, ["seed"])
        for bucket_slice in iter_row_slices(
            get_bytes_and_offsets(batch["data"])[1][bucket_offsets], _BUCKET_BATCH_BYTES
        ):
            rows = batch[
                bucket_offsets[bucket_slice.start] : bucket_offsets[bucket_slice.stop]
            ]
            data, offsets = get_bytes_and_offsets(rows["data"])
            positions = concat_ranges(
                rows["position"].to_numpy(), np.diff(offsets) - window + 1
            )
            classes = window_equivalence_classes(data, offsets, window)
            min_positions = np.full(len(classes), np.iinfo(np.int64).max)
            np.minimum.at(min_positions, classes, positions)
            is_tied = np.bincount(classes)[classes] > 1
            position, length, rank = _merge_adjacent_runs(
                positions[is_tied],
                np.ones(is_tied.sum(), np.int64),
                min_positions[classes[is_tied]],
            )
            yield pa.record_batch(
                {"position": position, "length": length, "rank": rank}
            )


def _rank_skewed_seeds(
    segments: DataFrame, window: int, materialize: Materializer
) -> DataFrame:
    """Rank the windows of seeds too frequent for one task by deduplicating segments, then grouping by window."""
    variants = materialize(
        segments.groupBy("data").agg(
            F.min("position").alias("variant"), count("*").alias("n_stretches")
        )
    )
    starts = variants.withColumn(
        "start", explode(sequence(lit(0), F.length("data") - window))
    )
    windows = starts.withColumn("data", substring("data", col("start") + 1, window))
    classes = windows.groupBy("data").agg(
        F.min(col("variant") + col("start")).alias("rank"),
        F.sum("n_stretches").alias("n"),
        count("*").alias("size"),
    )
    ranked = broadcast_or_salted_join(
        windows, materialize(classes.filter(col("n") > 1)), ["data"], "size"
    )
    unit_intervals = ranked.withColumns(
        {"end": col("start") + 1, "shift": col("rank") - col("start")}
    )
    runs = materialize(
        merge_intervals(unit_intervals, ["variant", "n_stretches", "shift"])
    )
    occurrences = broadcast_or_salted_join(
        segments, variants, ["data"], "n_stretches"
    ).select("variant", "position")
    return broadcast_or_salted_join(
        occurrences, runs, ["variant"], "n_stretches"
    ).select(
        (col("position") + col("start")).alias("position"),
        (col("end") - col("start")).cast("long").alias("length"),
        (col("shift") + col("start")).alias("rank"),
    )


def _merge_adjacent_runs(
    position: np.ndarray, length: np.ndarray, rank: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge consecutive runs that are contiguous in both position and rank."""
    is_run_start = np.ones(len(position), bool)
    is_run_start[1:] = (np.diff(position) != length[:-1]) | (
        np.diff(rank) != length[:-1]
    )
    return (
        position[is_run_start],
        np.add.reduceat(length, np.flatnonzero(is_run_start)),
        rank[is_run_start],
    )


def _build_rank_pairs(runs: DataFrame, offset: int) -> DataFrame:
    """Return runs of (rank, rank ``offset`` bytes ahead) pairs for the positions where both ranks are still tied.

    Within a run, the second rank exceeds the first by a constant ``gap``. Runs are split where the first rank crosses
    a ``block`` boundary, and each piece covers ``[start, end)`` of its block. Two pairs are equal if and only if they
    have the same block, gap and offset within the block.
    """
    runs_with_string_id = runs.withColumn("string", shiftright("position", OFFSET_BITS))
    sorted_runs = runs_with_string_id.repartition("string").sortWithinPartitions(
        "position"
    )
    pairs = sorted_runs.mapInArrow(
        partial(_pair_runs, offset), f"{_RUNS_SCHEMA}, gap long"
    )
    rank = col("rank")
    last_rank = col("rank") + col("length") - 1
    blocks = sequence(rank - rank % _RANK_BLOCK_SIZE, last_rank, lit(_RANK_BLOCK_SIZE))
    first_rank_in_block = greatest(rank, "block")
    return pairs.withColumn("block", explode(blocks)).select(
        (col("position") + first_rank_in_block - rank).alias("position"),
        "block",
        "gap",
        (first_rank_in_block - col("block")).cast("int").alias("start"),
        least(last_rank + 1 - col("block"), lit(_RANK_BLOCK_SIZE))
        .cast("int")
        .alias("end"),
    )


def _pair_runs(
    offset: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["string"]):
        starts, lengths, ranks = _merge_adjacent_runs(
            *(batch[name].to_numpy() for name in ("position", "length", "rank"))
        )
        ends = starts + lengths
        boundaries = np.unique(
            np.concatenate([starts, ends, starts - offset, ends - offset])
        )
        pair_positions = boundaries[:-1] + np.array([[0], [offset]])
        run_index = np.searchsorted(starts, pair_positions, "right") - 1
        both_tied = ((run_index >= 0) & (pair_positions < ends[run_index])).all(axis=0)
        first_rank, second_rank = (
            ranks[run_index] + pair_positions - starts[run_index]
        )[:, both_tied]
        position = boundaries[:-1][both_tied]
        length = np.diff(boundaries)[both_tied]
        yield pa.record_batch(
            {
                "position": position,
                "length": length,
                "rank": first_rank,
                "gap": second_rank - first_rank,
            }
        )


def _rerank_pairs(pairs: DataFrame, materialize: Materializer) -> DataFrame:
    """Assign new ranks to the pairs that occur more than once, and return them as runs.

    Identical runs are aggregated first, so the sort per block and gap stays small regardless of the duplicate count.
    """
    keys = ["block", "gap"]
    run_counts = pairs.groupBy(*keys, "start", "end").agg(count("*").alias("n"))
    key_window = Window.partitionBy(*keys)
    prev_max_end = F.max("end").over(
        key_window.orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    )
    tied_end = when(col("n") > 1, col("end")).otherwise(
        least("end", coalesce(prev_max_end, lit(0)))
    )
    tied_runs = run_counts.withColumns(
        {"end": tied_end, "n": F.sum("n").over(key_window)}
    ).filter(col("start") < col("end"))
    tied_intervals = merge_intervals(
        tied_runs, keys, F.max("n").alias("n_pairs")
    ).withColumnsRenamed({"start": "low", "end": "high"})
    tied_intervals = materialize(
        tied_intervals.withColumn(
            "base", surrogate_key(pairs.sparkSession) * _RANK_BLOCK_SIZE
        )
    )
    start = greatest("start", "low")
    end = least("end", "high")
    overlapping = broadcast_or_salted_join(
        pairs, tied_intervals, keys, "n_pairs"
    ).filter(start < end)
    return overlapping.select(
        (col("position") + start - col("start")).alias("position"),
        (end - start).cast("long").alias("length"),
        (col("base") + start).alias("rank"),
    )
