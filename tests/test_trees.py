"""Tests for gradient-boosted trees and random forests, including per-node checks against reference calculations."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import functions as F

from shiftwise.functions.arrays import hashed_uniform
from shiftwise.operators import aggregation, boosting
from shiftwise.operators.blocks import DEFAULT_FIT_ID, Block, Blocks
from shiftwise.operators.boosting import BoostingLearner
from shiftwise.operators.forest import ForestLearner, bootstrap_counts
from shiftwise.operators.selection import IMPORTANCE_BOOSTING
from shiftwise.operators.subsets import Subset, full_subsets
from shiftwise.operators.summaries import Moments
from shiftwise.operators.trees import ValueSketch, fit_cuts
from tests import brute, made_up


def candidate_splits(x, bins):
    """Return the feature indices and thresholds of all candidate splits."""
    cuts = ValueSketch.of(x, Moments.of(x)).cuts(Moments.of(x), bins)
    return np.repeat(np.arange(x.shape[1]), cuts.per_feature), cuts.value


def fit(spark, learner, x, y, partitions=4):
    df = made_up.frame(spark, x, y).repartition(partitions)
    with Blocks.from_rows(df, ["sample_id"]).cached() as train:
        return learner.fit(train, full_subsets(train))[0].only


def node_row_masks(trees, tree_idx, x):
    """Return a boolean mask of the rows that reach each node, in heap order."""
    masks = [np.ones(len(x), bool)]
    for node, (feature, threshold) in enumerate(
        zip(trees.feature[tree_idx], trees.threshold[tree_idx])
    ):
        masks += [
            masks[node] & (x[:, feature] <= threshold),
            masks[node] & (x[:, feature] > threshold),
        ]
    return masks


@pytest.mark.parametrize(
    "learner",
    [IMPORTANCE_BOOSTING, BoostingLearner(n_trees=6, feature_share=1.0, bins=16)],
)
def test_boosting_splits_maximize_gain_at_each_iteration(spark, learner):
    x, y = made_up.planted(500, 5)
    model = fit(spark, learner, x, y)
    splits = list(zip(*candidate_splits(x, learner.bins)))
    margin = np.full(len(y), np.log(y.mean() / (1 - y.mean())))
    for tree_idx in range(learner.n_trees):
        p, masks = brute.sigmoid(margin), node_row_masks(model.trees, tree_idx, x)
        sampled = (
            hashed_uniform(np.arange(len(x)) * 3 - 40, learner.seed, tree_idx)[0]
            < learner.row_share
        )
        gradient, hessian = (p - y) * sampled, p * (1 - p) * sampled

        def leaf_weight(mask):
            gradient_sum = gradient[mask].sum()
            return (
                -np.sign(gradient_sum)
                * max(abs(gradient_sum) - learner.l1, 0)
                / (hessian[mask].sum() + learner.l2)
            )

        def split_gain(parent_mask, left_mask):
            split_masks = parent_mask & left_mask, parent_mask & ~left_mask, parent_mask
            scores = [
                leaf_weight(mask) ** 2 * (hessian[mask].sum() + learner.l2)
                for mask in split_masks
            ]
            return (
                scores[0] + scores[1] - scores[2]
                if min(hessian[mask].sum() for mask in split_masks) >= 1
                else 0
            )

        for node in range(7):
            assert model.gains[tree_idx, node] == pytest.approx(
                split_gain(masks[node], masks[2 * node + 1]), abs=1e-9
            )
            best_gain = max(
                0,
                *(
                    split_gain(masks[node], x[:, feature] <= threshold)
                    for feature, threshold in splits
                ),
            )
            assert model.gains[tree_idx, node] == pytest.approx(best_gain, abs=1e-6)
        for leaf_mask in masks[7:]:
            margin[leaf_mask] += learner.rate * leaf_weight(leaf_mask)
    assert_allclose(model(x), brute.sigmoid(margin), atol=1e-10)


@pytest.mark.parametrize(
    "learner", [BoostingLearner(n_trees=5), ForestLearner(n_trees=4, depth=3)]
)
def test_predictions_match_whether_rows_or_histograms_are_shuffled(
    spark, monkeypatch, learner
):
    x, y = made_up.planted(300, 6)
    df = (
        made_up.frame(spark, x, y)
        .withColumn("fit", F.pmod("sample_id", F.lit(2)))
        .repartition(3)
    )
    scores = []
    for shuffle_rows in (False, True):
        monkeypatch.setattr(
            Blocks,
            "smaller_than_summaries",
            lambda *_, result=shuffle_rows, **__: result,
        )
        with Blocks.from_rows(df, ["sample_id"], [0, 1]).cached() as train:
            scores.append([learner.fit(train, full_subsets(train))[0].functions[1](x)])
    assert_array_equal(*scores)


def test_forest_leaf_values_equal_weighted_positive_rate_of_bootstrap_sample(spark):
    x, y = made_up.planted(300, 5)
    x[:, 4] = 1.0
    learner = ForestLearner(n_trees=30, depth=4)
    forest = fit(spark, learner, x, y)
    score_sum = np.zeros(len(y))
    for tree_idx, counts in enumerate(
        bootstrap_counts(np.arange(len(x)) * 3 - 40, learner.seed, np.arange(30))
    ):
        for leaf_mask in filter(np.any, node_row_masks(forest.trees, tree_idx, x)[15:]):
            score_sum[leaf_mask] += np.average(
                y[leaf_mask], weights=(counts * brute.balanced(y))[leaf_mask]
            )
    assert_allclose(forest(x), score_sum / 30, atol=1e-6)
    assert_array_equal(fit(spark, learner, x, y, partitions=3)(x), forest(x))


def test_forest_stump_splits_minimize_gini_impurity(spark):
    x, y = made_up.planted(200, 3)
    x, learner = x[:, :1], ForestLearner(n_trees=5, depth=1)
    forest = fit(spark, learner, x, y)
    for tree_idx, counts in enumerate(
        bootstrap_counts(np.arange(len(x)) * 3 - 40, learner.seed, np.arange(5))
    ):

        def impurity(threshold):
            sample_weights = counts * brute.balanced(y)
            left_mask = x[:, 0] <= threshold
            child_weights = [
                np.bincount(y[mask], sample_weights[mask], 2)
                for mask in (left_mask, ~left_mask)
            ]
            return sum(
                weights.prod() / weights.sum()
                for weights in child_weights
                if weights.any()
            )

        min_impurity = min(map(impurity, candidate_splits(x, learner.bins)[1]))
        assert impurity(forest.trees.threshold[tree_idx, 0]) == pytest.approx(
            min_impurity
        )


def test_candidate_splits_separate_rare_values_and_skip_constant_features():
    sample = np.zeros((200, 3))
    sample[0, 1], sample[0, 2] = 5, -5
    features, thresholds = candidate_splits(sample, 8)
    assert list(features) == [1, 2] and 0 < thresholds[0] < 5 and -5 < thresholds[1] < 0


def test_candidate_splits_match_quantiles_with_large_offset():
    x = 1e7 + np.exp(made_up.planted(20_000, 3)[0])
    features, thresholds = candidate_splits(x, 16)
    assert_allclose(
        (x[:, features] <= thresholds).mean(axis=0),
        np.tile(np.arange(1, 16) / 16, 3),
        atol=0.01,
    )


def test_fit_cuts_splits_every_sparse_binary_feature_in_large_dataset(spark):
    blocks = Blocks.from_rows(
        spark.range(200_000).selectExpr("array(double(id % 50000)) AS features"), ()
    )
    binary_blocks = blocks.map_features(lambda x: 1.0 * (x == 499 * np.arange(100)))
    assert_array_equal(
        fit_cuts(binary_blocks, 32)[DEFAULT_FIT_ID](np.eye(100)), np.eye(100)
    )


@pytest.mark.parametrize("depth", [3, 7])
def test_boosting_per_feature_and_per_row_aggregation_build_identical_trees(
    monkeypatch, depth
):
    x, y = made_up.planted(3000, 6)
    learner = BoostingLearner(n_trees=4, depth=depth)
    moments = Moments.of(x)
    cuts = ValueSketch.of(x, moments).cuts(moments, learner.bins)
    subset = Subset(tuple(np.bincount(y).tolist()))
    full_block = Block(
        DEFAULT_FIT_ID,
        pa.record_batch({"sample_id": np.arange(3000), "label": y}),
        cuts(x),
    )
    (block,) = boosting._coalesce_blocks(
        full_block.where(full_block.ids // 100 == chunk) for chunk in range(30)
    )
    initial_state = boosting._BoostingState.start(learner, cuts, [subset])
    by_feature = boosting._train_on_block(block, initial_state)
    monkeypatch.setattr(boosting, "_LONG_ROWS", 10_000)
    for name, by_row in vars(boosting._train_on_block(block, initial_state)).items():
        assert_array_equal(getattr(by_feature, name), by_row)
    margins = boosting._BoostingBlock.of(block, [subset]).after(by_feature).margins[0]
    assert_allclose(
        brute.sigmoid(margins), by_feature.model(0, cuts, subset)(x), atol=1e-12
    )


def test_multiple_forests_bound_histogram_memory_per_task_and_match_single_forest(
    spark, monkeypatch
):
    (x, y), original_aggregate, task_bytes = (
        made_up.planted(60, 100),
        aggregation.aggregate,
        [],
    )

    def aggregate_spy(blocks, measure, requests, finish, nbytes, cached):
        task_bytes.append(len(requests) * nbytes)
        return original_aggregate(blocks, measure, requests, finish, nbytes, cached)

    monkeypatch.setattr(aggregation, "aggregate", aggregate_spy)
    with Blocks.from_rows(
        made_up.frame(spark, x, y).repartition(2), ["sample_id"]
    ).cached() as train:
        forests = ForestLearner().fit(
            train, {DEFAULT_FIT_ID: full_subsets(train)[DEFAULT_FIT_ID] * 3}
        )
    assert max(task_bytes) <= 64 << 20
    assert_array_equal(
        [forest.only(x) for forest in forests],
        [fit(spark, ForestLearner(), x, y, 1)(x)] * 3,
    )


def test_boosting_rebalances_skewed_partitions_to_one_task_per_core(spark, monkeypatch):
    (x, y), learner = made_up.planted(2000, 4), BoostingLearner(n_trees=2)
    expected = fit(spark, learner, x, y)
    original_iterate_over = boosting.iterate_over
    sizes = []

    def iterate_over_spy(rdd, *args, **kwargs):
        sizes.extend(
            rdd.mapPartitions(
                lambda blocks: [sum(len(block.ids) for block in blocks)]
            ).collect()
        )
        return original_iterate_over(rdd, *args, **kwargs)

    monkeypatch.setattr(boosting, "iterate_over", iterate_over_spy)
    monkeypatch.setattr(boosting, "_TASK_CELLS", 100)
    labelled_df, unlabelled_df = (
        made_up.frame(spark, x, labels).repartition(9)
        for labels in (y, np.full(len(y), -1))
    )
    with Blocks.from_rows(
        labelled_df.union(unlabelled_df), ["sample_id"]
    ).labelled().cached() as train:
        assert_array_equal(
            learner.fit(train, full_subsets(train))[0].only(x), expected(x)
        )
    assert (
        len(sizes) == spark.sparkContext.defaultParallelism
        and sum(sizes) == 2000
        and max(sizes) < 2 * min(sizes)
    )
