"""Test byte-level BPE against tiktoken and verify lossless round trips."""

import base64
import hashlib
import os
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftwise.llm import arrays, bpe, queries, tables
from shiftwise.llm.perfect_hash import PerfectHash
from tests.llm import corpora

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return tables.load_tokenizer()


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], tables.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("size", [1, 2, 3, 50, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    hashes = arrays.mix64(np.arange(2 * size, dtype=np.uint64))
    slots = PerfectHash(hashes[:size]).slots(hashes)
    assert (
        sorted(slots[:size]) == list(range(size))
        and 0 <= slots.min() <= slots.max() < size
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(" \n\t\x0b\x1c\x85\xa0 　'stemld=0٣½éaÁ漢🙂\x00") | st.text()))
def test_token_ids_match_tiktoken_for_arbitrary_text(tokenizer, library, texts):
    ids, offsets = tokenizer.encode(texts)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets)[1:-1]] == list(
        map(library.encode_ordinary, texts)
    )
    assert tokenizer.decode(ids, offsets).to_pylist() == [
        text.encode() for text in texts
    ]


def test_pretokenization_matches_tiktoken_for_all_letters_and_numbers(
    tokenizer, library
):
    characters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    # After a letter or a number, 's is one token; any other character is grouped with the apostrophe.
    text = "'s\n".join(characters)
    assert np.array_equal(tokenizer.encode([text])[0], library.encode_ordinary(text))


def test_encode_prefers_whole_token_match_and_merges_leftmost_on_ties():
    custom_tokenizer = bpe.Tokenizer(SINGLE_BYTE_VOCAB | {b"aa": 256, b"xyz": 300})
    assert custom_tokenizer.encode(["aaa", "xyz", "xyzw"])[0].tolist() == [
        256,
        97,
        300,
        *b"xyzw",
    ]
    for unknown_id in (-1, 299, 301):
        with pytest.raises(ValueError, match="not in the vocabulary"):
            custom_tokenizer.decode(np.array([unknown_id]), np.array([0, 1]))
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Tokenizer({b"a": 0})


def test_edge_case_rows_and_long_texts_round_trip(spark, tokenizer, library):
    rows = [
        *corpora.EDGE_CASE_ROWS,
        (1, "<|endoftext|>"),
        (2, "ab" * 20_000),
        (3, corpora.random_words(0, 600_000)),
    ]
    encoded_df = bpe.encode(corpora.table(spark, rows), tokenizer).checkpoint()
    expected = [
        (doc_id, len(ids := library.encode_ordinary(text or "")), ids)
        for doc_id, text in rows
    ]
    assert corpora.sort_rows(encoded_df.collect()) == corpora.sort_rows(expected)
    decoded = [
        (doc_id, bytes(data))
        for doc_id, data in bpe.decode(encoded_df, tokenizer).collect()
    ]
    assert corpora.sort_rows(decoded) == corpora.sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_decode_handles_null_token_ids_and_empty_input(spark, tokenizer, no_docs):
    token_ids_df = spark.createDataFrame(
        [(1, None), (2, [64, None])], "doc_id long, token_ids array<int>"
    )
    assert sorted(bpe.decode(token_ids_df, tokenizer).collect()) == [
        (1, b""),
        (2, b"a"),
    ]
    assert bpe.decode(bpe.encode(no_docs, tokenizer), tokenizer).collect() == []


def test_sample_document_digests_match_reference(
    spark, sample_dir, sample_rows, library
):
    def compute_digests(doc_id, text):
        ids = np.array(library.encode_ordinary(text), dtype="<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == sorted(
        compute_digests(*row) for row in sample_rows
    )
