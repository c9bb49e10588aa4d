"""Tokenize text word by word, using a bounded per-worker cache of encoded words."""

import os
from array import array
from collections.abc import Callable, Sequence
from functools import partial
from itertools import compress, count, pairwise
from pathlib import Path
from string import ascii_letters, punctuation
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickloom.llm.batches import Words, get_bytes_and_offsets

Made = TypeVar("Made")

#: Encodes a batch of strings as token ids.
EncodeFn = Callable[[list[str]], Sequence[Sequence[int]]]

#: Bytes of text to pass to a `CachedWordEncoder` per call.
SLICE_BYTES = 4 << 20

#: Memory overhead of a Python dict entry, excluding the bytes of its key and value.
_ENTRY_BYTES = 130
#: Batch size small enough for the encoder's intermediate results to stay in the CPU cache.
_STRINGS_PER_CALL = 64
_PROBE_TEXT = "It's  a probe,\n\n\tof 12 345 wórds . . \r\n"


def read_tokenizer_definition(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file as JSON text. The text is shipped with the tasks, so only the driver needs the file.

    A relative name is resolved against ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return Path(directory or os.environ.get("TOKENIZER_DIR", ""), name).read_text(
        encoding="utf-8"
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, regardless of its definition."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_word_boundary_marks(tokenizer: Tokenizer) -> bytes | None:
    """Return the ``marks`` for `Words.of` that make per-word encoding match full-text encoding, or None if unsupported.

    Per-word encoding requires a tokenizer that splits on whitespace and discards it. Marks are the punctuation
    characters before which it also splits, so a word need not be re-encoded for each character that may follow it.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or any(map(str.isspace, added_chars)):
        return None
    if pre_tokenize(_PROBE_TEXT) != [
        piece for word in _PROBE_TEXT.split() for piece in pre_tokenize(word)
    ]:
        return None
    candidates = (char for char in punctuation if char not in added_chars)
    return "".join(
        char
        for char in candidates
        if pre_tokenize(f"it{char}s") == pre_tokenize(f"it {char}s")
    ).encode()


class CachedWordEncoder:
    """Encodes text columns, calling ``encode`` only for words that are not cached.

    A column's most frequent words are cached first. When the cache exceeds ``capacity`` bytes, the most recently
    inserted quarter is evicted. ``marks`` comes from `get_word_boundary_marks`; if None, each text is encoded whole.
    """

    def __init__(self, encode: EncodeFn, marks: bytes | None, capacity: int = 96 << 20):
        self._encode = encode
        self._marks = marks
        self._room = capacity
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._marks is None:
            return _unpack_ids(
                pa.array(self._encoded(_to_bytes_array(texts)), pa.binary())
            )
        words = Words.of(texts, marks=self._marks)
        dict_encoded = words.column().dictionary_encode()
        packed_ids = self._looked_up(
            _to_bytes_array(dict_encoded.dictionary), np.bincount(dict_encoded.indices)
        )
        ids, offsets = _unpack_ids(packed_ids.take(dict_encoded.indices))
        return ids, offsets[words.offsets]

    def _looked_up(self, words: np.ndarray, counts: np.ndarray) -> pa.Array:
        packed_ids = np.fromiter(map(self._known.get, words), object, len(words))
        miss_indices = np.flatnonzero(np.equal(packed_ids, None))
        miss_indices = miss_indices[np.argsort(-counts[miss_indices], kind="stable")]
        new_words = words[miss_indices]
        packed_ids[miss_indices] = new_ids = self._encoded(new_words)
        self._known.update(zip(new_words, new_ids))
        self._room -= (
            _ENTRY_BYTES * len(new_words)
            + sum(map(len, new_words))
            + sum(map(len, new_ids))
        )
        while self._room < 0:
            for _ in range(len(self._known) // 4 + 1):
                word, ids = self._known.popitem()
                self._room += _ENTRY_BYTES + len(word) + len(ids)
        return pa.array(packed_ids, pa.binary())

    def _encoded(self, strings: np.ndarray) -> np.ndarray:
        """Encode each string and return its token ids packed as bytes."""
        texts = [string.decode("utf-8", "replace") for string in strings]
        batches = (
            texts[start : start + _STRINGS_PER_CALL]
            for start in range(0, len(texts), _STRINGS_PER_CALL)
        )
        packed_ids = (
            array("I", ids).tobytes()
            for batch in batches
            for ids in self._encode(batch)
        )
        return np.fromiter(packed_ids, object, len(texts))


def library_memo(definition: str) -> CachedWordEncoder:
    """Create a `CachedWordEncoder` backed by the ``tokenizers`` library."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = load_tokenizer(definition)

    def encode(strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    marks = get_word_boundary_marks(tokenizer)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    word_ends = {
        token_id
        for token, token_id in tokenizer.get_vocab().items()
        if suffix and token.endswith(suffix)
    }
    letters_have_end_tokens = all(
        ids and ids[-1] in word_ends for ids in encode(list(ascii_letters))
    )
    if marks is None or not letters_have_end_tokens:
        return CachedWordEncoder(encode, marks)
    return CachedWordEncoder(partial(_encode_concatenated, encode, word_ends), marks)


def _encode_concatenated(
    encode: EncodeFn, word_ends: set[int], words: list[str]
) -> Sequence[Sequence[int]]:
    """Encode alphabetic words as one string, which halves the tokenizer's work, then split the ids at ``word_ends``.

    Only words ending in an ASCII letter are concatenated, so each has at least one end-of-word token. If any has more,
    fall back to encoding all words individually.
    """
    concat_mask = [word.isalpha() and word[-1].isascii() for word in words]
    other_words = (
        word for word, can_concat in zip(words, concat_mask) if not can_concat
    )
    encoded = iter(encode([" ".join(compress(words, concat_mask)), *other_words]))
    ids = next(encoded)
    end_offsets = list(compress(count(1), map(word_ends.__contains__, ids)))
    if len(end_offsets) != sum(concat_mask):
        return encode(words)
    split_ids = (ids[start:end] for start, end in pairwise([0, *end_offsets]))
    return [next(split_ids if can_concat else encoded) for can_concat in concat_mask]


def _to_bytes_array(strings: pa.Array) -> np.ndarray:
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def _unpack_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(packed_ids)
    return data.view(np.uint32), offsets // 4


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Made]
) -> Callable[[], Made]:
    """Return a getter that calls ``factory`` once per worker process, so the result is reused across tasks.

    The result is stored in a broadcast variable, which a worker evicts when it runs a task that does not use it.
    """
    broadcast = spark.sparkContext.broadcast({"make": cloudpickle.dumps(factory)})

    def get_or_create() -> Made:
        if "made" not in broadcast.value:
            broadcast.value["made"] = cloudpickle.loads(broadcast.value["make"])()
        return broadcast.value["made"]

    return get_or_create
