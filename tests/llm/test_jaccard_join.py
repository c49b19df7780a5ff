"""Test the parity-sketch similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shiftwise.llm.components import connected_components
from shiftwise.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    similarity_classes,
)
from shiftwise.llm.parity_sketch import ShingleSets
from tests.llm import corpora


def shingles(text, ngram):
    words = corpora.lowercase_words(text)
    return {
        tuple(words[start : start + ngram])
        for start in range(max(len(words) - ngram + 1, min(len(words), 1)))
    }


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        old_label, new_label = sorted((labels[src], labels[dst]), reverse=True)
        labels = [new_label if label == old_label else label for label in labels]
    return labels


def find_similar_pairs(sets, threshold):
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def brute_force_clusters(rows, ngram, threshold):
    sets = [shingles(text, ngram) for _, text in rows]
    labels = label_connected_components(len(rows), find_similar_pairs(sets, threshold))
    ids_by_label = {
        label: [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    }
    return [
        (row[0], len(shingle_set), min(ids_by_label[label], default=None))
        for row, shingle_set, label in zip(rows, sets, labels)
    ]


def make_near_duplicates():
    """Generate variants above and below the threshold, a transitive chain, a large cluster and partial overlaps."""
    texts = [
        "A B",
        "a b",
        "a  B\n",
        "É b",
        "é b",
        "a b c d e",
        "a a a a a a a a",
        "a a a a a",
    ]
    for seed, size in enumerate([6, 9, 14, 22, 30, 45, 70, 100, 150, 400]):
        original = corpora.random_words(seed, size).split()
        texts += [
            " ".join(
                corpora.apply_random_edits(
                    variant, original, variant * size // 150, ["x", "y"]
                )
            )
            for variant in range(8)
        ]
        texts += [
            " ".join(original[: size - n_dropped])
            for n_dropped in (1, size // 7, size // 5)
        ]
    chain_words = corpora.random_words("chain", 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 7)]
    cluster_words = corpora.random_words("crowd", 120).split()
    texts += [
        " ".join(
            corpora.apply_random_edits(
                variant, cluster_words, 1 + variant % 3, ["x", "y", "z"]
            )
        )
        for variant in range(90)
    ]
    texts += [
        f"{corpora.random_words('passage', 70)} {corpora.random_words(variant, 4 + variant)}"
        for variant in range(40)
    ]
    texts += [
        corpora.random_words("long", 60_000),
        corpora.random_words("long", 56_000),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *corpora.EDGE_CASE_ROWS, (None, "a b")]


@pytest.mark.parametrize(
    ("ngram", "threshold", "tile_shingles"), [(4, "0.85", 400_000), (5, "0.8", 3_000)]
)
def test_clusters_match_brute_force_for_any_tile_size(
    spark, ngram, threshold, tile_shingles
):
    rows = make_near_duplicates()
    actual = similarity_classes(
        corpora.table(spark, rows), ngram, float(threshold), tile_shingles
    ).collect()
    assert corpora.sort_rows(actual) == corpora.sort_rows(
        brute_force_clusters(rows, ngram, Fraction(threshold))
    )


def test_link_counts_match_brute_force_across_tiles(spark):
    rows = make_near_duplicates()
    rows += [(doc_id + 1_000, text) for doc_id, text in rows[:60]] + rows[:20]
    degrees = Counter(
        node
        for edge in find_similar_pairs(
            [shingles(text, 5) for _, text in rows], Fraction("0.8")
        )
        for node in edge
    )
    actual = (
        count_links(corpora.table(spark, rows), 5, 0.8, tile_shingles=3_000)
        .select("doc_id", "n_links")
        .collect()
    )
    assert corpora.sort_rows(actual) == corpora.sort_rows(
        (row[0], degrees[index]) for index, row in enumerate(rows)
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(19, 20)]
)
def test_sets_at_threshold_share_required_block_keys(threshold):
    for size in range(2, 260):
        min_overlap = -(-size * threshold.numerator // threshold.denominator)
        if min_overlap == size:
            continue
        texts = [
            " ".join(f"{size}-{word}" for word in range(count))
            for count in (size, min_overlap)
        ]
        sets = ShingleSets.of_texts(pa.array(texts), 1)
        keys, _, bands, required_counts = sets.block_keys(threshold)
        shared_counts = [
            np.count_nonzero(bands == band) - len(set(keys[bands == band]))
            for band in bands
        ]
        assert (shared_counts >= required_counts).any()
        assert list(sets.spanning_links(np.arange(2), threshold)) == [(0, 1)]


def test_hamming_distance_never_exceeds_symmetric_difference():
    texts = [corpora.random_words(seed % 3, 40 + 5 * seed) for seed in range(12)]
    sketches = ShingleSets.of_texts(pa.array(texts), 3).folded_sketches()
    for a, b in combinations(range(len(texts)), 2):
        assert np.bitwise_count(sketches[a] ^ sketches[b]).sum() <= len(
            shingles(texts[a], 3) ^ shingles(texts[b], 3)
        )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = corpora.random_words(1, 200)
    rows = [
        (7, text),
        (3, text + " more"),
        (5, text.upper()),
        (8, corpora.random_words(2, 200)),
        *corpora.EDGE_CASE_ROWS,
    ]
    docs_df = corpora.table(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {rows[1], rows[3], *corpora.EDGE_CASE_ROWS}
    assert corpora.sort_rows(
        deduped_df.select("doc_id", "text").collect()
    ) == corpora.sort_rows(expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (250, 250),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == [
        (node, root)
        for node, root in enumerate(label_connected_components(400, edges))
        if node != root
    ]


def test_empty_input_produces_no_clusters_or_links(no_docs):
    assert similarity_classes(no_docs).collect() == []
    assert count_links(no_docs).collect() == []
