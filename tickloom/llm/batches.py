"""Helpers for processing Arrow batches as flat NumPy arrays inside a task.

A ragged column is represented as its concatenated values plus ``offsets``: row ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. The column must not contain nulls."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each row's values."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_row_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most ``max_values`` values in total. A longer row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of one column, so that memory usage does not depend on Spark's batch size."""
    for batch in batches:
        for row_slice in iter_row_slices(
            get_bytes_and_offsets(batch[column])[1], max_bytes
        ):
            yield batch[row_slice]


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the offsets of each run of equal integer keys. The batch must not be empty."""
    key_columns = [batch[key].to_numpy() for key in keys]
    key_changed = np.any([column[1:] != column[:-1] for column in key_columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [batch.num_rows]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by integer keys, so that no group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = int(group_offsets(batch, keys)[-2])
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers in which each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 that starts at each byte offset, zero-padded past the end of the data."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


class Words(NamedTuple):
    """The words in a column of texts, where a word is a maximal run of bytes other than ASCII whitespace."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, fold_case: bool = False, marks: bytes = b""
    ) -> "Words":
        """Split texts. ``fold_case`` lowercases ASCII only. A byte in ``marks`` after an ASCII letter starts a word."""
        data, text_offsets = get_bytes_and_offsets(
            pc.ascii_lower(texts) if fold_case else texts
        )
        is_word_byte = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        if marks:
            mark_positions = 1 + np.flatnonzero(
                np.isin(np.arange(256), list(marks)).take(data[1:])
            )
            continues_word[
                mark_positions[(data[mark_positions - 1] | 0x20) - ord("a") < 26]
            ] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
        return cls(
            data,
            starts,
            inclusive_ends + 1 - starts,
            np.searchsorted(starts, text_offsets),
        )

    def column(self) -> pa.Array:
        """Return all words as one binary column."""
        boundaries = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]), len(self.data)
        )
        return to_binary_column(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed as the sum of the hashes of its eight-byte chunks."""
        n_chunks = (self.lengths + 7) // 8
        chunk_offsets = 8 * concat_ranges(np.zeros_like(n_chunks), n_chunks)
        remaining_bytes = (np.repeat(self.lengths, n_chunks) - chunk_offsets).astype(
            np.uint64
        )
        chunks = sliding_uint64(self.data)[
            np.repeat(self.starts, n_chunks) + chunk_offsets
        ] << (64 - 8 * np.minimum(remaining_bytes, 8))
        return np.add.reduceat(
            splitmix64(splitmix64(chunks) + remaining_bytes),
            lengths_to_offsets(n_chunks)[:-1],
        )
