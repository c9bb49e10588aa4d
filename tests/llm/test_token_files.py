import random
import zlib
from itertools import accumulate, product

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    make_random_text,
    read_document_rows,
)
from tests.sessions import create_shuffle_session
from tickloom.llm import queries
from tickloom.llm.corpus import TOKENIZER_FILE
from tickloom.llm.huffman import CanonicalHuffmanCode, length_limited_code_lengths
from tickloom.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    read_token_files,
    write_token_files,
)
from tickloom.llm.word_memo import read_tokenizer_definition


def build_expected_documents(
    ordered_rows: list[tuple], tokenizer_file: str = TOKENIZER_FILE, end_id: int = 2
) -> list[tuple]:
    encodings = load_reference_tokenizer(tokenizer_file).encode_batch(
        [row[1] or "" for row in ordered_rows], add_special_tokens=False
    )
    ids_per_doc = [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (row[0], offset, len(ids), ids.tobytes())
        for row, offset, ids in zip(ordered_rows, offsets, ids_per_doc)
    ]


@pytest.mark.parametrize("max_bits", [3, 4, 5])
@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 4, 8, 100], [5, 5, 5, 5, 5], [1, 2, 3, 5, 8, 13], [9, 1]]
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    feasible = (
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in candidate) <= 1
    )
    lengths = length_limited_code_lengths(np.array([0, *counts]), max_bits)
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:]).sum() == 1
    )
    assert lengths[1:] @ np.array(counts) == min(
        np.dot(candidate, counts) for candidate in feasible
    )


def test_code_words_are_canonical():
    stream, checkpoints = CanonicalHuffmanCode(np.array([2, 1, 3, 3], np.uint8)).encode(
        np.array([0, 1, 2, 3]), block_size=2
    )
    assert "".join(map(str, np.unpackbits(stream))) == "10 0 110 111 0000000".replace(
        " ", ""
    )
    assert list(checkpoints) == [0, 3]


@pytest.mark.parametrize(
    "symbols", [np.full(10, 3), np.random.default_rng(0).zipf(1.3, 150_001) % 3000]
)
def test_blocks_decode_independently(symbols):
    code = CanonicalHuffmanCode(length_limited_code_lengths(np.bincount(symbols), 13))
    stream, checkpoints = code.encode(symbols, 7)
    assert (code.decode(stream, checkpoints, 7, len(symbols)) == symbols).all()
    assert (code.decode(stream, checkpoints[1:2], 7, 3) == symbols[7:10]).all()


@pytest.mark.parametrize(
    ("name", "end_id"), [(TOKENIZER_FILE, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_round_trip_preserves_document_order_across_small_files(
    spark, tmp_path, name, end_id
):
    session = create_shuffle_session(spark)
    rng = random.Random(6)
    output_dir = tmp_path / "token files é"
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(rng, 100_000),
        *(make_random_text(rng, rng.randint(1, 90)) for _ in range(150)),
    ]
    rows = [*enumerate(texts, -4), (2**40, "again"), (2**40, "again"), (None, "no id")]
    layout = TokenFileLayout(max_bits=12, block_tokens=50, file_tokens=2000)
    write_token_files(
        documents(session, rows),
        output_dir,
        read_tokenizer_definition(name),
        end_id,
        layout=layout,
    )
    expected = build_expected_documents(rows, name, end_id)
    assert_rows(read_token_files(session, output_dir), expected)

    token_stream = np.frombuffer(b"".join(row[3] for row in expected), "<u4")
    contents = [file.read_bytes() for file in sorted(output_dir.glob("*.tokens"))]
    assert len(contents) > 8 and sum(map(len, contents)) < 1.5 * len(token_stream)
    for file in map(TokenFile, contents):
        offset = file.n_tokens // 3
        assert (
            file.tokens(offset, file.n_tokens)
            == token_stream[file.start + offset : file.start + file.n_tokens]
        ).all()
    # Flip one bit to simulate file corruption.
    with pytest.raises(ValueError, match="damaged"):
        TokenFile(contents[0][:-1] + bytes([contents[0][-1] ^ 1]))


def test_writes_empty_table_and_rejects_overwrite_and_incomplete_output(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, tmp_path)
    write_token_files(
        documents(spark, []), tmp_path, read_tokenizer_definition(TOKENIZER_FILE), 2
    )
    assert read_token_files(spark, tmp_path).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), tmp_path, read_tokenizer_definition(TOKENIZER_FILE), 2
        )


def test_query_matches_reference_tokenizer(spark, medium_tables):
    expected = build_expected_documents(sorted(read_document_rows(medium_tables)))
    assert_rows(
        queries.token_file_index(spark, medium_tables),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )
