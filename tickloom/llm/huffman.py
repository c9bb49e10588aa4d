"""Canonical, length-limited Huffman coding with independently decodable blocks."""

import numpy as np

from tickloom.llm.batches import lengths_to_offsets

_SYMBOLS_PER_PASS = 1 << 16


def length_limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990).

    Symbols with a zero count get length 0. If only one symbol occurs, it gets length 1.
    """
    used_symbols = np.flatnonzero(counts)
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    if not 1 <= max_bits <= 24 or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most 24 and allow for {len(used_symbols)} codes."
        )
    leaf_weights = counts[used_symbols].astype(np.int64)
    weights, leaf_masks = leaf_weights[:0], []
    for _ in range(max_bits):
        merged = np.concatenate([leaf_weights, weights[:-1:2] + weights[1::2]])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        leaf_masks.append(order < len(leaf_weights))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(len(used_symbols), 2 * len(used_symbols) - 2)
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalHuffmanCode:
    """Huffman encoder and decoder whose codewords are assigned in order of length, then symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._table_bits = int(lengths.max(initial=1))
        symbols = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        n_entries = 1 << (self._table_bits - lengths[symbols].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[symbols] = lengths_to_offsets(n_entries)[:-1].astype(
            np.uint64
        ) << (64 - self._table_bits)
        self._symbol_table = np.repeat(symbols.astype(np.uint32), n_entries)

    def encode(
        self, symbols: np.ndarray, block_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols and return the bitstream as bytes (MSB first) and the bit offset of each block."""
        code_lengths = self.lengths[symbols]
        if not code_lengths.all():
            raise ValueError("A symbol has no code.")
        words = np.zeros(int(code_lengths.sum()) // 32 + 2, np.uint32)
        block_offsets = [np.zeros(0, np.int64)]
        bit_pos = 0
        for chunk_start in range(0, len(symbols), _SYMBOLS_PER_PASS):
            chunk = slice(chunk_start, chunk_start + _SYMBOLS_PER_PASS)
            bit_offsets = bit_pos + lengths_to_offsets(code_lengths[chunk])
            starts = bit_offsets[:-1]
            bit_pos = bit_offsets[-1]
            block_offsets.append(starts[-chunk_start % block_size :: block_size].copy())
            # A codeword spans at most two consecutive 32-bit words.
            word_idx = starts >> 5
            shifted_codes = self._left_aligned[symbols[chunk]] >> (starts & 31).astype(
                np.uint64
            )
            word_pairs = np.bitwise_or.reduceat(
                shifted_codes, np.flatnonzero(np.diff(word_idx, prepend=-1))
            )
            words[word_idx[0] : word_idx[-1] + 1] |= (word_pairs >> 32).astype(
                np.uint32
            )
            words[word_idx[0] + 1 : word_idx[-1] + 2] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").view(np.uint8)[: (bit_pos + 7) // 8], np.concatenate(
            block_offsets
        )

    def decode(
        self,
        stream: np.ndarray,
        block_offsets: np.ndarray,
        block_size: int,
        n_symbols: int,
    ) -> np.ndarray:
        """Decode the first ``n_symbols`` from the blocks at the given bit offsets, vectorized across blocks."""
        words = (
            np.concatenate([stream, np.zeros(8 - len(stream) % 4, np.uint8)])
            .view(">u4")
            .astype(np.uint64)
        )
        word_pairs = (words[:-1] << 32) | words[1:]
        bit_positions = block_offsets.astype(np.int64)
        symbols = np.empty((min(block_size, n_symbols), len(bit_positions)), np.uint32)
        for step_symbols in symbols:
            lookahead = word_pairs.take(bit_positions >> 5, mode="clip") << (
                bit_positions & 31
            ).view(np.uint64)
            self._symbol_table.take(
                (lookahead >> (64 - self._table_bits)).view(np.int64),
                out=step_symbols,
                mode="clip",
            )
            bit_positions += self.lengths.take(step_symbols)
        return symbols.T.ravel()[:n_symbols]
