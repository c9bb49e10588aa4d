"""On-disk format for token ids: a single stream in document order, compressed with a corpus-wide Huffman code.

Documents are globally sorted and tokenized once. A canonical code is built from the global token counts, and each task
then writes its segment of the stream. Each file contains whole documents, is named after the stream offset of its first
token, and can be read independently. All numbers are little-endian::

    header        magic, offset of the first token, token and document counts, block size, code size, CRC-32
    code          the code length of each token id (one byte each), deflate-compressed
    documents     per document: id (int64), null flag for the id (one byte) and token count (int64)
    checkpoints   the starting bit offset of each block of tokens (int64)
    stream        the code words, most significant bit first
"""

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, spark_partition_id, xxhash64

from tickloom.llm.batches import (
    to_binary_column,
    split_batches_by_bytes,
    get_bytes_and_offsets,
    group_offsets,
    lengths_to_offsets,
    iter_row_slices,
)
from tickloom.llm.huffman import CanonicalHuffmanCode, length_limited_code_lengths
from tickloom.llm.steps import scratch_tables, text_or_empty
from tickloom.llm.task_files import (
    is_complete,
    list_files,
    new_folder,
    open_input_stream,
    published,
)
from tickloom.llm.word_memo import (
    SLICE_BYTES,
    CachedWordEncoder,
    library_memo,
    load_tokenizer,
    cache_per_worker,
)

_MAGIC = b"HUFFIDS1"
_HEADER_FORMAT = "<8sqqqIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])
_SUFFIX = ".tokens"
_TOKENS_PER_READ = 1 << 21


class TokenFileLayout(NamedTuple):
    """Format settings: maximum code word length, tokens per checkpoint block, and target tokens per file."""

    max_bits: int = 20
    block_tokens: int = 1024
    file_tokens: int = 1 << 24


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each full text, append ``end_id``, and write the token ids to an empty folder in document id order.

    ``tokenizer`` is a JSON definition in the tokenizers library's format. A null or empty text produces only the end
    id. Null ids sort last, rows with the same id are ordered by text hash, and duplicate rows are all written. Other
    columns are ignored, and empty input produces a folder with no token files.
    """
    spark = docs.sparkSession
    n_symbols = max(end_id, *load_tokenizer(tokenizer).get_vocab().values()) + 1
    id_type = np.min_scalar_type(n_symbols - 1)
    texts = docs.select(
        docs[id_col].cast("long").alias("id"),
        text_or_empty(docs, text_col).alias("text"),
    )
    # Use the input partition id as the final tiebreaker to avoid skew when many rows are identical.
    sort_keys = asc_nulls_last("id"), xxhash64("text"), "origin"
    sorted_texts = (
        texts.withColumn("origin", spark_partition_id())
        .orderBy(*sort_keys)
        .drop("origin")
    )
    tokenize = partial(
        _tokenize_batches,
        cache_per_worker(spark, partial(library_memo, tokenizer)),
        end_id,
        id_type,
    )
    with new_folder(spark, path) as folder, scratch_tables(spark) as materialize:
        tokens = materialize(
            sorted_texts.mapInArrow(
                tokenize, "id long, part int, start long, ids binary"
            )
        )
        counts, partition_sizes = _count_tokens(tokens, n_symbols, id_type)
        code_lengths = length_limited_code_lengths(counts, layout.max_bits)
        write = partial(
            _write_files,
            folder,
            code_lengths,
            lengths_to_offsets(partition_sizes),
            id_type,
            layout,
        )
        with_file_index = tokens.withColumn(
            "file", expr(f"start div {layout.file_tokens}")
        )
        n_written = (
            with_file_index.mapInArrow(write, "n_tokens long")
            .agg(F.sum("n_tokens"))
            .first()[0]
            or 0
        )
        if n_written != counts.sum():
            raise RuntimeError(f"Wrote {n_written} of {counts.sum()} tokens.")


def read_token_files(
    spark: SparkSession, path: str, id_col: str = "doc_id"
) -> DataFrame:
    """Read token files into one row per document: its id, ``start`` stream offset, ``n_tokens`` and ``token_ids``.

    The token ids are packed into one binary value of little-endian unsigned 32-bit integers. An incomplete folder or a
    corrupt file raises an error.
    """
    if not is_complete(spark, path):
        raise FileNotFoundError(f"{path} holds no finished token files.")
    files = list_files(spark, path, f"*{_SUFFIX}")
    documents = files.mapInArrow(
        _read_files, "id long, start long, n_tokens long, token_ids binary"
    )
    return documents.withColumnRenamed("id", id_col)


class TokenFile:
    """A parsed token file that supports random access to any range of its tokens."""

    def __init__(self, content: bytes):
        header_fields = struct.unpack_from(_HEADER_FORMAT, content)
        magic, self.start, self.n_tokens, n_docs, self._block, code_size, checksum = (
            header_fields
        )
        body = np.frombuffer(content, np.uint8, offset=_HEADER_BYTES)
        if magic != _MAGIC or checksum != zlib.crc32(
            body, zlib.crc32(content[: _HEADER_BYTES - 4])
        ):
            raise ValueError("This is not a token file, or it is damaged.")
        section_sizes = (
            code_size,
            n_docs * _DOCUMENT_DTYPE.itemsize,
            8 * -(-self.n_tokens // self._block),
        )
        compressed_lengths, documents, checkpoints, self._stream = np.split(
            body, np.cumsum(section_sizes)
        )
        self._code = CanonicalHuffmanCode(
            np.frombuffer(zlib.decompress(compressed_lengths), np.uint8)
        )
        self.documents = documents.view(_DOCUMENT_DTYPE)
        self._checkpoints = np.append(checkpoints.view("<i8"), 8 * len(self._stream))

    @staticmethod
    def packed(
        start: int,
        documents: np.ndarray,
        ids: np.ndarray,
        code: CanonicalHuffmanCode,
        block_tokens: int,
    ) -> bytes:
        stream, checkpoints = code.encode(ids, block_tokens)
        compressed_lengths = zlib.compress(code.lengths)
        body = b"".join(
            [compressed_lengths, documents.tobytes(), checkpoints.astype("<i8"), stream]
        )
        header_fields = (
            _MAGIC,
            start,
            len(ids),
            len(documents),
            block_tokens,
            len(compressed_lengths),
        )
        checksum = zlib.crc32(
            body, zlib.crc32(struct.pack(_HEADER_FORMAT[:-1], *header_fields))
        )
        return struct.pack(_HEADER_FORMAT, *header_fields, checksum) + body

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids in ``[start, end)``, with offsets relative to this file."""
        bit_offsets = self._checkpoints[
            start // self._block : -(-end // self._block) + 1
        ]
        n_skipped = start % self._block
        first_byte = bit_offsets[0] // 8
        stream = self._stream[first_byte : bit_offsets[-1] // 8 + 1]
        return self._code.decode(
            stream,
            bit_offsets[:-1] - 8 * first_byte,
            self._block,
            n_skipped + end - start,
        )[n_skipped:]


def _tokenize_batches(
    own_memo: Callable[[], CachedWordEncoder],
    end_id: int,
    id_type: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token ids, its partition id (``part``) and its ``start`` offset within that partition."""
    encoder = own_memo()
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in split_batches_by_bytes(batches, "text", SLICE_BYTES):
        ids, offsets = encoder(batch["text"])
        ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        position_cols = {
            "part": np.full(batch.num_rows, partition_id, np.int32),
            "start": token_offset + offsets[:-1],
        }
        yield pa.record_batch(
            {"id": batch["id"], **position_cols, "ids": to_binary_column(ids, offsets)}
        )
        token_offset += len(ids)


def _count_tokens(
    tokens: DataFrame, n_symbols: int, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Count tokens per token id and per partition. Only these two small arrays are collected to the driver."""

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_symbols, np.int64)
        for batch in split_batches_by_bytes(batches, "ids", SLICE_BYTES):
            data, offsets = get_bytes_and_offsets(batch["ids"])
            counts += np.bincount(data.view(id_type), minlength=n_symbols)
            run_offsets = group_offsets(batch, ["part"])
            partition_ids = batch["part"].to_numpy()[run_offsets[:-1]].astype(np.int64)
            yield pa.record_batch(
                {
                    "place": n_symbols + partition_ids,
                    "n": np.diff(offsets[run_offsets]) // id_type.itemsize,
                }
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    sums = (
        tokens.select("part", "ids")
        .mapInArrow(compute_partial_counts, "place long, n long")
        .groupBy("place")
        .sum("n")
        .toArrow()
    )
    indices = sums[0].to_numpy()
    totals = np.zeros(indices.max(initial=n_symbols) + 1, np.int64)
    totals[indices] = sums[1].to_numpy()
    return totals[:n_symbols], totals[n_symbols:]


def _write_files(
    folder: str,
    lengths: np.ndarray,
    part_starts: np.ndarray,
    id_type: np.dtype,
    layout: TokenFileLayout,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    code = CanonicalHuffmanCode(lengths)
    for rows in _split_contiguous_runs(batches, id_type):
        data, offsets = get_bytes_and_offsets(rows["ids"])
        columns = (
            rows["id"].fill_null(0),
            rows["id"].is_null(),
            np.diff(offsets) // id_type.itemsize,
        )
        documents = np.rec.fromarrays(
            [np.asarray(column) for column in columns], dtype=_DOCUMENT_DTYPE
        )
        start = int(part_starts[rows["part"][0].as_py()]) + rows["start"][0].as_py()
        with published(f"{folder}/{start:020d}{_SUFFIX}") as file:
            file.write(
                TokenFile.packed(
                    start, documents, data.view(id_type), code, layout.block_tokens
                )
            )
        yield pa.record_batch({"n_tokens": [len(data) // id_type.itemsize]})


def _split_contiguous_runs(
    batches: Iterable[pa.RecordBatch], id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per output file: a run of rows with the same ``part`` and ``file`` and contiguous offsets."""
    pending, expected_start = [], (-1, -1, -1)
    for batch in filter(len, batches):
        partition_ids, file_indices, starts = (
            batch[name].to_numpy() for name in ("part", "file", "start")
        )
        ends = np.column_stack(
            [
                partition_ids,
                file_indices,
                starts
                + np.diff(get_bytes_and_offsets(batch["ids"])[1]) // id_type.itemsize,
            ]
        )
        is_run_start = (
            np.column_stack([partition_ids, file_indices, starts])
            != np.vstack([expected_start, ends[:-1]])
        ).any(axis=1)
        first_row, expected_start = 0, ends[-1]
        for row in np.flatnonzero(is_run_start).tolist():
            if pending or row:
                yield pa.concat_batches([*pending, batch[first_row:row]])
            pending, first_row = [], row
        pending.append(batch[first_row:])
    if pending:
        yield pa.concat_batches(pending)


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        with open_input_stream(uri) as stream:
            token_file = TokenFile(stream.read())
        offsets = lengths_to_offsets(token_file.documents["n_tokens"])
        for row_slice in iter_row_slices(offsets, _TOKENS_PER_READ):
            documents = token_file.documents[row_slice]
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            yield pa.record_batch(
                {
                    "id": pa.array(
                        documents["id"].copy(), mask=documents["is_null"].copy()
                    ),
                    "start": token_file.start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": to_binary_column(
                        token_file.tokens(bounds[0], bounds[-1]), bounds - bounds[0]
                    ),
                }
            )
