import json
import random
from hashlib import sha256
from itertools import product
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    make_random_text,
    read_document_rows,
)
from tickloom.llm import queries
from tickloom.llm.automaton import TokenAutomaton
from tickloom.llm.corpus import TOKENIZER_FILE
from tickloom.llm.tokenizing import BpeCodec, decode_ids, encode_texts, round_trip
from tickloom.llm.word_memo import (
    CachedWordEncoder,
    library_memo,
    read_tokenizer_definition,
)


def tokenize_with_reference(tokenizer_file: str, rows: list[tuple]) -> list[tuple]:
    tokenizer = load_reference_tokenizer(tokenizer_file)
    encodings = tokenizer.encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    return [
        (
            row[0],
            np.array(encoding.ids, "<u4").tobytes(),
            tokenizer.decode(encoding.ids, skip_special_tokens=False),
        )
        for row, encoding in zip(rows, encodings)
    ]


def apply_merges_in_order(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    for merge in merges:
        index = 0
        while index < len(tokens):
            if tuple(tokens[index : index + 2]) == merge:
                tokens[index : index + 2] = ["".join(merge)]
            index += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 10:
        merge = rng.choice(vocab), rng.choice(vocab)
        if "".join(merge) not in vocab and len("".join(merge)) < 6:
            merges.append(merge)
            vocab.append("".join(merge))
    automaton = TokenAutomaton(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    for word in (
        "".join(letters)
        for length in range(9)
        for letters in product("ab", repeat=length)
    ):
        assert [
            vocab[token_id] for token_id in automaton.encode(word)
        ] == apply_merges_in_order(word, merges)
    for token_ids in product(range(len(vocab)), repeat=3):
        tokens = [vocab[token_id] for token_id in token_ids]
        assert automaton.accepts(token_ids) == (
            apply_merges_in_order("".join(tokens), merges) == tokens
        )


def test_rejects_out_of_order_merges_and_unsupported_models():
    with pytest.raises(ValueError, match="earlier"):
        TokenAutomaton({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])
    definition = json.loads(read_tokenizer_definition(TOKENIZER_FILE))
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(json.dumps(definition))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoding_and_decoding_match_reference_tokenizer(spark, name):
    rng = random.Random(4)
    alphabet = [*map(chr, range(0x400)), *" \n'sd" * 60, *punctuation * 5, *"가 　😀"]
    random_texts = ["".join(rng.choices(alphabet, k=200)) for _ in range(200)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, make_random_text(rng, 100_000)]),
        (None, "no id"),
        (7, "again"),
        (7, "again"),
    ]
    codec = BpeCodec(read_tokenizer_definition(name))
    docs_df = documents(spark, rows)
    decoded_df = decode_ids(encode_texts(docs_df, codec), codec)
    assert (
        decoded_df.columns
        == round_trip(docs_df, codec).columns
        == [*docs_df.columns, "token_ids", "decoded"]
    )
    assert_rows(
        decoded_df.select("doc_id", "token_ids", "decoded"),
        tokenize_with_reference(name, rows),
    )
    assert round_trip(documents(spark, []), codec).collect() == []


def test_cache_eviction_preserves_results_and_retains_frequent_words():
    cache_misses = []

    def encode(words: list[str]) -> list[list[int]]:
        cache_misses.extend(words)
        return [list(word.encode()) for word in words]

    encoder = CachedWordEncoder(encode, marks=b"", capacity=2000)
    rng = random.Random(5)
    for texts in (
        [f"{make_random_text(rng, 100)}{' often' * 20}", ""] for _ in range(10)
    ):
        ids, offsets = encoder(pa.array(texts))
        assert bytes(ids.tolist()) == texts[0].replace(" ", "").encode() and list(
            offsets
        ) == [0, len(ids), len(ids)]
    assert cache_misses.count("often") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_batched_word_encoding_matches_full_text_encoding_for_all_unicode_letters(name):
    rng = random.Random(16)
    letters = list(filter(str.isalpha, map(chr, range(0x110000))))
    mixed_words = [
        f"{make_random_text(rng, 1)}{rng.choice(['', '', ',', '42', 'é', '<|endoftext|>', chr(0xA0)])}"
        for _ in range(5000)
    ]
    unicode_texts = [
        " ".join(f"{letter}a" for letter in letters[start::50]) for start in range(50)
    ]
    encoder = library_memo(read_tokenizer_definition(name))
    tokenizer = load_reference_tokenizer(name)
    for texts in (
        [" ".join(mixed_words)],
        ["12 ..."],
        EDGE_CASE_TEXTS[1:],
        unicode_texts,
    ):
        ids, offsets = encoder(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_query_matches_reference_tokenizer(spark, medium_tables):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in tokenize_with_reference(
            TOKENIZER_FILE, read_document_rows(medium_tables)
        )
    ]
    assert_rows(queries.bpe_round_trip(spark, medium_tables), expected)
