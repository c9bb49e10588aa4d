"""BPE encoding and decoding of text columns with a compiled `TokenAutomaton`.

The tokenizers library only normalizes and pre-tokenizes; the automaton performs all merges. It is compiled once,
broadcast (its size depends only on the vocabulary), and applied in one pass without a shuffle. Token ids are stored as
binary values of little-endian unsigned 32-bit integers, the format that training data loaders memory-map.
"""

import json
import re
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from tickloom.llm.automaton import TokenAutomaton
from tickloom.llm.batches import (
    to_binary_column,
    get_bytes_and_offsets,
    iter_row_slices,
)
from tickloom.llm.steps import text_or_empty, unique_column_name
from tickloom.llm.word_memo import (
    SLICE_BYTES,
    CachedWordEncoder,
    load_tokenizer,
    cache_per_worker,
    get_word_boundary_marks,
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class BpeCodec:
    """A plain BPE tokenizer compiled from its JSON definition; see `word_memo.read_tokenizer_definition`.

    Its output matches ``encode(text, add_special_tokens=False)`` and ``decode(ids, skip_special_tokens=False)`` in the
    tokenizers library.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [
            option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)
        ]
        unsupported += [
            option
            for option in _UNSUPPORTED_TOKEN_OPTIONS
            if any(token[option] for token in added_tokens)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"Only plain BPE can be compiled, not {model['type']} with {unsupported}."
            )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.automaton = TokenAutomaton(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        self._marks = get_word_boundary_marks(tokenizer)
        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        }
        self._labels = pa.array(
            [id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return to_binary_column(*self._memo(texts))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed token ids to text. If the tokenizer defines no decoder, tokens are joined with spaces."""
        data, offsets = get_bytes_and_offsets(packed_ids)
        tokens = pa.LargeListArray.from_arrays(
            offsets // 4, self._labels.take(np.require(data.view("<u4"), None, "A"))
        )
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [self._decoder.decode(row) for row in tokens.to_pylist()], pa.string()
        )

    @cached_property
    def _memo(self) -> CachedWordEncoder:
        return CachedWordEncoder(lambda texts: list(map(self._ids, texts)), self._marks)

    def _ids(self, text: str) -> list[int]:
        ids = []
        for segment in filter(None, self._around_special.split(text)):
            if segment in self._special:
                ids.append(self._special[segment])
                continue
            if self._normalizer is not None:
                segment = self._normalizer.normalize_str(segment)
            for word, _ in (
                [(segment, None)]
                if self._splitter is None
                else self._splitter.pre_tokenize_str(segment)
            ):
                ids += self.automaton.encode(word)
        return ids


def encode_texts(
    docs: DataFrame, codec: BpeCodec, text_col: str = "text", ids_col: str = "token_ids"
) -> DataFrame:
    """Add a column with the token ids of each full text.

    Null and empty texts produce no tokens. Rows are encoded independently, so duplicate rows, null ids and empty input
    need no special handling. Other columns are preserved, and an existing ``ids_col`` is overwritten.
    """
    return docs.withColumn(
        ids_col,
        _make_codec_udf(docs, codec, BpeCodec.encode, "binary")(
            text_or_empty(docs, text_col)
        ),
    )


def decode_ids(
    df: DataFrame,
    codec: BpeCodec,
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add a column with each row's decoded text; null decodes to an empty string. Otherwise like `encode_texts`."""
    packed_ids = coalesce(df[ids_col], lit(b""))
    return df.withColumn(
        text_col, _make_codec_udf(df, codec, BpeCodec.decode, "string")(packed_ids)
    )


def round_trip(docs: DataFrame, codec: BpeCodec, text_col: str = "text") -> DataFrame:
    """Encode and decode in one pass, adding ``token_ids`` and ``decoded`` (the text as a model would see it)."""
    temp_col = unique_column_name("both", docs)
    result = _make_codec_udf(
        docs, codec, _encode_and_decode, "token_ids binary, decoded string"
    )(text_or_empty(docs, text_col))
    fields = {name: col(temp_col)[name] for name in ("token_ids", "decoded")}
    return docs.withColumn(temp_col, result).withColumns(fields).drop(temp_col)


def _encode_and_decode(codec: BpeCodec, texts: pa.Array) -> pa.Array:
    packed_ids = codec.encode(texts)
    return pa.StructArray.from_arrays(
        [packed_ids, codec.decode(packed_ids)], ["token_ids", "decoded"]
    )


def _make_codec_udf(
    df: DataFrame,
    codec: BpeCodec,
    method: Callable[[BpeCodec, pa.Array], pa.Array],
    result_type: str,
) -> Callable[[Column], Column]:
    get_worker_codec = cache_per_worker(df.sparkSession, lambda: codec)

    @arrow_udf(result_type)
    def bpe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_row_slices(
                get_bytes_and_offsets(batch)[1], SLICE_BYTES
            ):
                yield method(get_worker_codec(), batch[row_slice])

    return bpe
