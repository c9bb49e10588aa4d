"""Word shingling, MinHash signatures, and the approximate and exact Jaccard checks used for near-deduplication."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tickloom.llm.batches import (
    Words,
    to_binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

#: Number of bytes stored per MinHash value in a signature.
MINHASH_VALUE_BYTES = 2
#: Number of bytes of text to shingle at a time.
SLICE_BYTES = 256 << 10

_SHINGLES_PER_PASS = 512
_COLUMNS_PER_PASS = 4096


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A text is represented by its set of ``shingle_words``-word shingles, with A-Z lowercased; a shorter text is a single
    shingle. Two texts match if the Jaccard similarity of their sets is at least ``percent`` percent. With the defaults,
    the LSH false negative rate is 2e-6 for a pair exactly at the threshold and 5e-9 for a pair at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    rows_per_band: int = 5
    signature_miss_rate: float = 1e-7
    seed: int = 0

    @property
    def n_hashes(self) -> int:
        return self.bands * self.rows_per_band

    def min_agreement(self) -> int:
        """Return the number of MinHash values that must match for two signatures to agree.

        This is the highest cutoff that rejects a pair at the threshold with probability at most ``signature_miss_rate``.
        """
        p, n = self.percent / 100, self.n_hashes
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, cdf in enumerate(accumulate(binomial_pmf))
            if cdf > self.signature_miss_rate
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text, sorted in ascending order."""
        words = Words.of(texts, fold_case=True)
        word_indices, shingle_counts = self._shingle_places(words)
        word_hashes = np.append(words.hashes(), np.uint64(0))
        shingle_hashes = np.zeros(word_indices.shape[1], np.uint64)
        for indices in word_indices:
            shingle_hashes = splitmix64(shingle_hashes) + word_hashes[indices]
        return [
            _dedup_sorted(hashes)
            for hashes in np.split(
                splitmix64(shingle_hashes), np.cumsum(shingle_counts)[:-1]
            )
        ]

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute each text's ``n_shingles``, a 128-bit ``set_digest`` of its shingle set, and its ``signature``.

        The hash functions are ``a * x + b`` modulo 2**32 with odd ``a``, whose high bits form a universal family.
        """
        multipliers, increments = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.n_hashes), dtype=np.uint32
        )
        multipliers |= 1
        min_hashes = np.full((len(texts), self.n_hashes), 2**32 - 1, np.uint32)
        shingle_sets = self.shingle_sets(texts)
        for signature, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_PER_PASS):
                hashes = (
                    shingles[start : start + _SHINGLES_PER_PASS, None].astype(np.uint32)
                    * multipliers
                )
                hashes += increments
                np.minimum(signature, hashes.min(axis=0), out=signature)
        return {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_digest": pa.array(
                [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                pa.binary(),
            ),
            "signature": to_binary_column(
                min_hashes.astype(f"u{MINHASH_VALUE_BYTES}"),
                self.n_hashes * np.arange(len(shingle_sets) + 1),
            ),
        }

    def signatures_agree(
        self, min_agreement: int, signatures: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Compare signatures as a `linking.Relation`. True matches pass with very high probability."""
        min_hashes = (
            get_bytes_and_offsets(signatures)[0]
            .view(f"u{MINHASH_VALUE_BYTES}")
            .reshape(-1, self.n_hashes)
        )
        return (
            lambda row, others: (min_hashes[others] == min_hashes[row]).sum(
                axis=1, dtype=np.uint16
            )
            >= min_agreement
        )

    def sets_overlap(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Check exact Jaccard similarity against the threshold, as a `linking.Relation`.

        Words and shingles are dictionary-encoded rather than hashed, so hash collisions cannot affect the result.
        """
        words = Words.of(texts, fold_case=True)
        word_indices, shingle_counts = self._shingle_places(words)
        word_ids = np.append(_dictionary_encode(words.column()) + 1, 0)
        shingle_ids = word_ids[word_indices[0]]
        for indices in word_indices[1:]:
            shingle_ids = _dictionary_encode(
                pa.array(shingle_ids * len(word_ids) + word_ids[indices])
            )
        n_texts = len(texts)
        shingle_ids, text_ids = np.divmod(
            _dedup_sorted(
                shingle_ids * n_texts + np.repeat(np.arange(n_texts), shingle_counts)
            ),
            n_texts,
        )
        set_sizes = np.bincount(text_ids, minlength=n_texts)
        shared_counts = _count_shared_shingles(shingle_ids, text_ids, n_texts)
        is_match = (shared_counts > 0) & (
            100 * shared_counts
            >= self.percent * (set_sizes[:, None] + set_sizes - shared_counts)
        )
        return lambda row, others: is_match[row, others]

    def _shingle_places(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices (one column per shingle, padded with -1 for short texts) and shingle counts per text."""
        n_words = np.diff(words.offsets)
        shingle_counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        word_indices = (
            concat_ranges(words.offsets[:-1], shingle_counts)
            + np.arange(self.shingle_words)[:, None]
        )
        word_indices[word_indices >= np.repeat(words.offsets[1:], shingle_counts)] = -1
        return word_indices, shingle_counts


def _dedup_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_shared_shingles(
    shingle_ids: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the shingles shared by each pair of texts by multiplying the incidence matrix by its transpose.

    The input (shingle, text) pairs must be sorted by shingle.
    """
    doc_freqs = np.bincount(shingle_ids)
    text_ids = text_ids[doc_freqs[shingle_ids] > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)
    shared_counts = np.zeros((n_texts, n_texts), np.int64)
    for start in range(0, len(doc_freqs), _COLUMNS_PER_PASS):
        chunk_freqs = doc_freqs[start : start + _COLUMNS_PER_PASS]
        incidence = np.zeros((n_texts, len(chunk_freqs)), np.float32)
        incidence[
            text_ids[offsets[start] : offsets[start + len(chunk_freqs)]],
            np.repeat(np.arange(len(chunk_freqs)), chunk_freqs),
        ] = 1
        shared_counts += (incidence @ incidence.T).astype(np.int64)
    return shared_counts
