"""Test substring deduplication against brute-force window counts, and LCP arrays against sorted rotations."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftwise.llm import bwt
from shiftwise.llm.substring_dedup import remove_repeats
from tests.llm import corpora


def brute_force_dedup(rows, length):
    def sliding_windows(data):
        return [data[i : i + length] for i in range(len(data) - length + 1)]

    counts = Counter(
        window
        for _, text in set(rows)
        for window in sliding_windows((text or "").encode())
    )
    for doc_id, text in rows:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for i, window in enumerate(sliding_windows(data)):
            if counts[window] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )


def collect_results(df):
    return corpora.sort_rows(
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in df.collect()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("ab\x00", min_size=1, max_size=60), st.integers(1, 3), st.integers(1, 30)
)
def test_bounded_lcp_matches_sorted_rotations(pattern, n_repeats, limit):
    text = (pattern * n_repeats).encode()
    data = np.frombuffer(text, dtype=np.uint8)
    rotations = sorted((text * (limit + 1))[i : i + limit] for i in range(len(text)))
    expected = [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])
    ]
    assert (
        bwt.bounded_lcp(data[bwt.suffix_array(data, limit) - 1], limit).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("length", "max_home_bytes"), [(200, 1 << 20), (200, 2_000), (7, 300)]
)
def test_dedup_matches_brute_force_on_skewed_data(
    spark, sample_rows, length, max_home_bytes
):
    passage = corpora.random_chars("passage", 900, "abcdé漢")
    snippet = corpora.random_chars("own", 3 * length)
    texts = [
        corpora.random_chars(i, 150)
        + passage[i : 500 + 9 * i]
        + corpora.random_chars(99 + i, 90)
        for i in range(40)
    ]
    texts += [
        f"<{snippet[:length]}>",
        f"[{snippet[:length]}]",
        f"({snippet[-length + 1 :]})",
        f"{{{snippet[-length + 1 :]}}}",
    ]
    texts += [
        "y" * length,
        "z" * (length + 1),
        "pq" * length + "r",
        corpora.random_chars(1, length + 5, "STUV") * 2,
    ]
    # The two halves would match the full text only if a window crossed a document boundary.
    full_text = corpora.random_chars(2, 2 * length - 2, "KLMN")
    texts += [
        full_text,
        full_text[: length - 1],
        full_text[length - 1 :],
        *[corpora.random_chars(3, 700)] * 30,
    ]
    rows = [
        *enumerate(texts, start=1000),
        *corpora.EDGE_CASE_ROWS,
        *sample_rows[:60],
        *[(7000, corpora.random_chars(4, 900))] * 2,
    ]
    result = remove_repeats(corpora.table(spark, rows), length, max_home_bytes)
    assert collect_results(result) == corpora.sort_rows(brute_force_dedup(rows, length))


def test_deduplicates_very_long_texts(spark):
    long_text = corpora.random_chars("long", 700_000)
    rows = [(1, long_text), (2, long_text[524_000:525_000]), (3, "ha" * 300_000)]
    assert collect_results(remove_repeats(corpora.table(spark, rows))) == list(
        brute_force_dedup(rows, 200)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeats(no_docs).collect() == []
