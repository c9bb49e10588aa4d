"""Minimizer-based segmentation of bytes, so that equal substrings can be grouped without emitting a row for each.

A *window* is a fixed-length substring at a given position. Its *seed*, or minimizer, is the minimum hash among its
shorter substrings (Roberts et al., 2004). Equal windows have equal seeds, as do most adjacent windows. A *segment* is a
run of consecutive windows with the same seed.
"""

from typing import NamedTuple

import numpy as np

from tickloom.llm.batches import sliding_uint64, concat_ranges

_POSITION_MASK = (1 << 24) - 1
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class MinimizerSegments(NamedTuple):
    """Per-segment arrays: row index, start offset within the row, window count, seed, and seed occurrence count."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    seed: np.ndarray
    n_seeds: np.ndarray


def split_by_minimizer(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> MinimizerSegments:
    """Split rows into minimizer segments, using a seed length of one third of the window size.

    Each row must be at least one window long, and the rows must not exceed 16 MiB in total.
    """
    seed_bytes = max(1, window_size // 3)
    hashes = substring_hashes(data, seed_bytes)
    minimizers = (hashes & ~np.uint64(_POSITION_MASK)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in doubling_steps(1, window_size - seed_bytes + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    ends = offsets[1:] - window_size + 1
    is_run_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(offsets, starts, "right") - 1
    starts, rows = starts[starts < ends[rows]], rows[starts < ends[rows]]
    seeds = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)

    first_run_idx = np.flatnonzero(
        np.concatenate([[True], (seeds[1:] != seeds[:-1]) | (rows[1:] != rows[:-1])])
    )
    n_seeds = np.diff(first_run_idx, append=len(starts))
    starts = starts[first_run_idx]
    rows = rows[first_run_idx]
    n_windows = np.minimum(np.append(starts[1:], len(minimizers)), ends[rows]) - starts
    return MinimizerSegments(
        rows, starts - offsets[rows], n_windows, seeds[first_run_idx], n_seeds
    )


def doubling_steps(length: int, target: int) -> list[int]:
    """Return the increments that grow ``length`` to ``target``, at most doubling it at each step."""
    steps = []
    while length < target:
        steps.append(min(length, target - length))
        length += steps[-1]
    return steps


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of the ``length``-byte substring at each position."""
    hashes, base_length = (
        (sliding_uint64(data)[:-7], 8) if length >= 8 else (data.astype(np.uint64), 1)
    )
    for step in doubling_steps(base_length, length):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> 32
        hashes = mixed + hashes[step:]
    return hashes * _HASH_MULTIPLIER


def window_equivalence_classes(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a class id for each window of each row, in order. Ids are equal if and only if the bytes are equal."""
    positions = concat_ranges(offsets[:-1], np.diff(offsets) - window_size + 1)
    windows = np.ndarray(
        len(data) - window_size + 1, f"V{window_size}", data, strides=(1,)
    )
    hashes = substring_hashes(data, window_size)[positions]
    order = np.argsort(hashes)
    same_as_prev = np.diff(hashes[order]) == 0
    if (
        windows[positions[order[1:][same_as_prev]]].tobytes()
        != windows[positions[order[:-1][same_as_prev]]].tobytes()
    ):
        return np.unique(windows[positions], return_inverse=True)[1]
    class_ids = np.zeros(len(positions), np.int64)
    class_ids[order[1:]] = np.cumsum(~same_as_prev)
    return class_ids
