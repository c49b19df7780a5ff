"""Test benchmark matching against the full edit-distance matrix for every item-document pair."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftwise.llm import queries, tables
from shiftwise.llm.decontamination import (
    find_best_match,
    drop_contaminated,
    find_contamination,
)
from tests.llm import corpora


def benchmark(spark, items):
    return spark.createDataFrame(
        [(*item, "clash") for item in items], "item_id long, text string, doc_id string"
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distances = corpora.edit_distances(pattern, text, anywhere=True)
    assert find_best_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize(
    ("error_percent", "block_bytes"), [(20, 1 << 20), (0, 1 << 20), (45, 300)]
)
def test_finds_all_matches_within_max_edit_distance_for_any_block_size(
    spark, error_percent, block_bytes
):
    items = [
        (size, corpora.random_words(size, size, 30))
        for size in (4, 5, 6, 9, 10, 17, 40, 75)
    ]
    texts = []
    for size, item in items:
        for variant in range(10):
            edited_item = " ".join(
                corpora.apply_random_edits(
                    variant, item.split(), variant * size // 20, ["x", "w1"]
                )
            )
            texts.append(
                f"{corpora.random_words(variant, variant % 3 * 9, 30)} {edited_item} {corpora.random_words(-variant, variant % 2 * 9, 30)}"
            )
    rows = [*enumerate(texts), *corpora.EDGE_CASE_ROWS]
    benchmark_df = benchmark(spark, [*items, items[3], (100, None), (101, "")])
    matches = find_contamination(
        corpora.table(spark, rows), benchmark_df, error_percent, block_bytes=block_bytes
    ).collect()

    expected = []
    for doc_id, text in enumerate(texts):
        for size, item in items[1:]:
            distance = min(
                corpora.edit_distances(item.split(), text.split(), anywhere=True)
            )
            expected += [(doc_id, size, size, distance)] * (
                distance <= size * error_percent // 100
            )
    assert sorted(row[:4] for row in matches) == expected
    for row in matches:
        span = texts[row.doc_id][row.start : row.end]
        assert (
            corpora.edit_distances(dict(items)[row.item_id].split(), span.split())[-1]
            == row.distance
        )


def test_matching_ignores_case_whitespace_and_punctuation_across_scripts(spark):
    # The benchmark items are synthetic.
    items = [(1, "Où est l'école du village, Émile?"), (None, "天地玄黄宇宙洪荒日月")]
    reformatted_item = "OÙ  est\nl’école «du» village — émile"
    filler = corpora.random_words(0, 300_000)
    rows = [
        (1, f"🙂 {filler} {reformatted_item}!"),
        (2, "曰天地玄黄宇宙大荒日月也"),
        (3, "Où est l'école"),
        (4, "du village, Émile"),
    ]
    matches = sorted(
        find_contamination(
            corpora.table(spark, rows, 1), benchmark(spark, items)
        ).collect()
    )
    assert [
        (
            row.doc_id,
            row.item_id,
            row.distance,
            dict(rows)[row.doc_id][row.start : row.end],
        )
        for row in matches
    ] == [
        (1, 1, 0, reformatted_item),
        (2, None, 1, "天地玄黄宇宙大荒日月"),
    ]


def test_drop_contaminated_preserves_clean_rows_and_columns(spark, no_docs):
    item = corpora.random_words(5, 20)
    docs_df = corpora.table(
        spark,
        [*corpora.EDGE_CASE_ROWS, (None, item), (9006, item), (1, item), (1, item)],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, item)]))
    assert clean_df.columns == docs_df.columns
    assert corpora.sort_rows(
        clean_df.select("doc_id", "text").collect()
    ) == corpora.sort_rows(corpora.EDGE_CASE_ROWS)
    assert find_contamination(docs_df, benchmark(spark, [])).collect() == []
    assert find_contamination(no_docs, benchmark(spark, [(1, item)])).collect() == []


def test_finds_exact_matches_in_sample_documents(spark, sample_dir, sample_rows):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        (item_id, normalize(text))
        for item_id, text in tables.read(spark, sample_dir, "benchmark").collect()
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in sample_rows
        for item_id, item in items
        if item in normalize(text)
    }
    matches = queries.benchmark_matches(spark, sample_dir).collect()
    assert expected and expected == {row[:2] for row in matches if row.distance == 0}
