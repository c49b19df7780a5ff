"""Tests for nearest-neighbour search, the k-NN classifier, and the UMAP graph and embedding."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_array_equal

from shiftwise.functions.distances import may_have_neighbours
from shiftwise.operators import neighbours, sweep, umap
from shiftwise.operators.blocks import DEFAULT_FIT_ID, Blocks
from shiftwise.operators.neighbours import NeighbourIndex
from shiftwise.operators.subsets import full_subsets
from tests import brute, made_up


def make_blocks(spark, x, y=None):
    y = np.zeros(len(x)) if y is None else y
    return Blocks.for_many_scans(
        made_up.frame(spark, x, y, np.arange(len(x))), ["sample_id"]
    )


@pytest.fixture(params=["broadcast", "tiled"])
def either_join(request, monkeypatch):
    if request.param == "tiled":
        monkeypatch.setattr(neighbours, "MAX_BROADCAST_MEMBER_BYTES", 0)


def test_search_is_exact_across_cells_and_tiles_with_ties_and_skew(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(neighbours, "TILE_MEMBERS", 16)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 16)
    rng = np.random.default_rng(0)
    members = rng.integers(30, size=(900, 2)) * 1.0
    queries = rng.integers(-10, 40, size=(300, 2)) * 1.0
    members[::3], queries[::3] = 5.0, 5.0
    index = NeighbourIndex.build(make_blocks(spark, members), 7, cell_rows=50)
    result = brute.ordered(
        index.search(make_blocks(spark, queries)), "sample_id", "place"
    )
    expected_ids, expected_distances = brute.find_nearest_neighbours(
        members, queries, 7
    )
    assert_array_equal(result["neighbour_id"], expected_ids.ravel())
    assert_array_equal(result["distance"], expected_distances.ravel())

    cells = index.maps[DEFAULT_FIT_ID]
    assert np.mean(cells.remoteness(queries, cells.bound(queries, 7)) <= 1) < 0.4
    assert index.members.count() < 620


def test_query_is_replicated_once_per_cell_group(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_MEMBER_BYTES", 0)
    monkeypatch.setattr(neighbours, "TILE_MEMBERS", 400)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 100)
    members = made_up.planted(1200, 6)[0]
    queries = made_up.planted(250, 6, seed=1)[0]
    index = NeighbourIndex.build(make_blocks(spark, members), 7, cell_rows=40)
    query_blocks = make_blocks(spark, queries)
    result = brute.ordered(index.search(query_blocks), "sample_id", "place")
    assert_array_equal(
        result["neighbour_id"],
        brute.find_nearest_neighbours(members, queries, 7)[0].ravel(),
    )
    assert (
        index._visits(query_blocks, shelf_cells=10).count()
        <= 3 * len(queries)
        < index._visits(query_blocks, 1).count() / 3
    )


def test_search_returns_all_rows_when_index_has_fewer_than_k(spark):
    x, _ = made_up.planted(3, 4)
    assert (
        NeighbourIndex.build(make_blocks(spark, x), 7)
        .search(make_blocks(spark, x + 1))
        .count()
        == 9
    )


def test_reduced_search_radius_stays_near_target_recall(spark, either_join):
    members = made_up.planted(2000, 10)[0]
    queries = made_up.planted(900, 10, seed=1)[0]
    index = NeighbourIndex.build(make_blocks(spark, members), 7, cell_rows=20)
    index = index.with_recall(make_blocks(spark, queries), recall=0.95)
    result = brute.ordered(
        index.search(make_blocks(spark, queries)), "sample_id", "place"
    )
    distances = result["distance"].to_numpy().reshape(len(queries), 7)
    assert index.reach < 0.5
    assert (
        0.9
        <= np.mean(
            distances
            <= brute.find_nearest_neighbours(members, queries, 7)[1][:, -1:] + 1e-9
        )
        < 1
    )
    assert replace(index, reach=0.0).search(
        make_blocks(spark, queries)
    ).count() == 7 * len(queries)


def test_cell_count_scales_with_rows_and_classifier_supports_approximate_search(spark):
    x, y = made_up.planted(16_000, 5)
    assert (
        len(
            NeighbourIndex.build(make_blocks(spark, x[:4000]), 7)
            .maps[DEFAULT_FIT_ID]
            .centres
        )
        == 2
    )
    train = make_blocks(spark, x[500:], y[500:])
    (model,) = neighbours.NeighbourLearner(recall=0.95).fit(train, full_subsets(train))
    assert len(model.index.maps[DEFAULT_FIT_ID].centres) == 8 and model.index.reach < 1
    distances = brute.ordered(
        model.index.search(make_blocks(spark, x[:500])), "sample_id", "place"
    )["distance"]
    assert (
        0.9
        <= np.mean(
            distances.to_numpy().reshape(-1, 7)
            <= brute.find_nearest_neighbours(x[500:], x[:500], 7)[1][:, -1:] + 1e-9
        )
        < 1
    )


def test_similarity_curve_matches_published_parameters():
    assert umap.fit_similarity_curve(0.1) == pytest.approx((1.577, 0.895), abs=1e-3)


def test_umap_separates_clusters_that_overlap_under_pca(spark):
    rng = np.random.default_rng(0)
    cluster = np.arange(1200) % 20
    x = 7 * np.eye(20)[cluster] + rng.standard_normal((1200, 20))
    model = umap.UmapLearner().fit(make_blocks(spark, x[:1000], cluster[:1000] % 2))
    embedding = np.stack(
        brute.ordered(model.transform(make_blocks(spark, x)).to_rows(), "sample_id")[
            "features"
        ]
    )

    def compute_purity(points):
        return np.mean(
            cluster[brute.find_nearest_neighbours(points[:1000], points[1000:], 5)[0]]
            == cluster[1000:, None]
        )

    assert compute_purity(brute.project_pca(x, slice(1000), 2)[0]) < 0.6
    assert compute_purity(embedding) > 0.9


@pytest.mark.parametrize("reach", [1.0, 0.1])
def test_high_replication_join_falls_back_to_sweep_with_same_results(
    spark, monkeypatch, reach
):
    rng = np.random.default_rng(0)
    members = rng.integers(12, size=(3000, 4)) * 1.0
    queries = rng.integers(-3, 15, size=(300, 4)) * 1.0
    members[::5], queries[::5] = 5.0, 5.0

    def make_two_fit_blocks(x):
        df = made_up.frame(spark, x, np.arange(len(x)) % 3 // 2, np.arange(len(x)))
        return Blocks.from_rows(
            df.selectExpr("*", "int(sample_id % 2) AS fit"), ["sample_id"], [0, 1]
        )

    index = replace(
        NeighbourIndex.build(make_two_fit_blocks(members), 7, cell_rows=40), reach=reach
    )
    expected = brute.ordered(
        index.search(make_two_fit_blocks(queries)), "sample_id", "place"
    )
    limits = {
        "MAX_BROADCAST_MEMBER_BYTES": 0,
        "SMALL_JOIN_BYTES": 0,
        "TILE_MEMBERS": 4,
        "TILE_QUERIES": 1,
    }
    for name, value in limits.items():
        monkeypatch.setattr(neighbours, name, value)
    monkeypatch.setattr(sweep, "PART_VALUES", 3500)
    monkeypatch.delattr(NeighbourIndex, "_search_tiles")
    result = brute.ordered(
        index.search(make_two_fit_blocks(queries)), "sample_id", "place"
    )
    pd.testing.assert_frame_equal(result, expected, check_exact=True)


@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e30])
def test_prefilter_has_no_false_negatives_at_distance_bound(scale):
    members, queries = (
        scale * (1000 + made_up.planted(900, 20, seed=seed)[0]) for seed in (0, 1)
    )
    min_distances = np.linalg.norm(queries[:, None] - members, axis=2).min(axis=1)
    assert may_have_neighbours(queries, min_distances, members).all()
    assert (
        scale != 1
        or not may_have_neighbours(queries, 0.99 * min_distances, members).any()
    )
