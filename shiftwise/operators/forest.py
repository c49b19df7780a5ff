"""Class-balanced random forests (Breiman, 2001), trained from class histograms with one scan per tree level.

MLlib's random forest trains one model per call and samples per partition. Validation and stacking need
hundreds of forests, so here they all share the same scans, and a row's bootstrap counts depend only on its id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from shiftwise.functions.arrays import hashed_bits
from shiftwise.operators.blocks import (
    Block,
    Blocks,
    Key,
    PerFitTransform,
    iterate_over,
    run_on_block,
)
from shiftwise.operators.subsets import (
    Subset,
    Subsets,
    index_subsets,
    group_into_scorers,
)
from shiftwise.operators.trees import (
    NO_SPLIT,
    Cuts,
    Trees,
    fit_cuts,
    validate_bin_count,
)

_TREES_PER_BATCH = 25
# Tree batches share a scan as long as their histograms fit within this per-task memory limit.
_MAX_SCAN_BYTES = 64 << 20

# Each row appears Poisson(1) times in a bootstrap sample. The lookup table maps a 16-bit hash to that count.
_DRAW_BITS = 16
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)])
_BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
).astype(np.uint8)


def bootstrap_counts(ids: np.ndarray, seed: int, tree_ids: np.ndarray) -> np.ndarray:
    """Return how many times each row appears in each tree's bootstrap sample, with shape (tree, row)."""
    return _BOOTSTRAP_COUNTS[hashed_bits(ids, seed, tree_ids, _DRAW_BITS)]


@dataclass(frozen=True)
class Forest:
    """A fitted random forest whose leaves store the weighted positive rate."""

    trees: Trees

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.trees.total(x) / len(self.trees.leaves)


@dataclass(frozen=True)
class ForestLearner:
    """Trains decision trees on bootstrap samples, splitting by weighted Gini impurity."""

    n_trees: int = 200
    depth: int = 7
    bins: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        validate_bin_count(self.bins)

    def fit(self, train: Blocks, subsets: Subsets) -> list[PerFitTransform]:
        cuts = fit_cuts(train, self.bins)
        subsets_by_key = index_subsets(subsets)
        tree_id_batches = np.array_split(
            np.arange(self.n_trees), math.ceil(self.n_trees / _TREES_PER_BATCH)
        )
        batches = {
            (*key, batch_idx): _TreeBatch.planted(
                self, subset, train.shapes[key[0]].width, tree_ids
            )
            for key, subset in subsets_by_key.items()
            for batch_idx, tree_ids in enumerate(tree_id_batches)
        }
        with PerFitTransform(cuts).transform(train).cached() as binned:
            batches = _grow_tree_batches(binned, batches)
        return group_into_scorers(
            {
                key: _build_forest(
                    [batches[(*key, i)] for i in range(len(tree_id_batches))],
                    cuts[key[0]],
                )
                for key in subsets_by_key
            }
        )


@dataclass(frozen=True)
class _TreeBatch:
    """Training state for a batch of trees from one forest, grown level by level.

    ``feature`` and ``last_left_bin`` store the splits so far, in heap order. ``share`` and ``impure``
    store the weighted positive rate and the impurity flag of each node in the next level.
    """

    learner: ForestLearner
    subset: Subset
    width: int
    trees: np.ndarray
    feature: np.ndarray
    last_left_bin: np.ndarray
    share: np.ndarray
    impure: np.ndarray

    @classmethod
    def planted(
        cls, learner: ForestLearner, subset: Subset, width: int, tree_ids: np.ndarray
    ) -> _TreeBatch:
        split_shape = (len(tree_ids), 0)
        root_shape = (len(tree_ids), 1)
        splits = np.zeros(split_shape, np.int32), np.zeros(split_shape, np.uint8)
        return cls(
            learner,
            subset,
            width,
            tree_ids,
            *splits,
            np.full(root_shape, 0.5),
            np.ones(root_shape, bool),
        )

    @property
    def done(self) -> bool:
        return self.share.shape[1] == 2**self.learner.depth

    @property
    def result(self) -> _TreeBatch:
        return self

    @property
    def count_type(self) -> np.dtype:
        """An integer dtype wide enough to sum the bootstrap counts of all rows without overflow."""
        return np.promote_types(
            np.uint32, np.min_scalar_type(int(_BOOTSTRAP_COUNTS[-1]) * self.subset.size)
        )

    @property
    def nbytes(self) -> int:
        n_nodes = len(self.trees) * 2 ** (self.learner.depth - 1)
        return (
            2
            * self.count_type.itemsize
            * self.learner.bins
            * math.isqrt(self.width)
            * n_nodes
        )

    @cached_property
    def drawn_features(self) -> np.ndarray:
        """The sqrt(width) distinct candidate features sampled for each impure node, with shape (candidate, node)."""
        rng = np.random.default_rng(
            [self.learner.seed, self.trees[0], self.share.shape[1]]
        )
        shuffled = rng.permuted(
            np.tile(np.arange(self.width), (len(self.trees), 1)), axis=1
        )
        tree_idx = np.nonzero(self.impure)[0]
        positions = (
            rng.integers(self.width, size=len(tree_idx))
            + np.arange(math.isqrt(self.width))[:, None]
        )
        return shuffled[tree_idx, positions % self.width]

    def measure(self, block: Block) -> np.ndarray:
        """Build histograms of bootstrap counts by candidate feature, bin, class and impure node."""
        counts = bootstrap_counts(
            block.ids, self.learner.seed, self.trees
        ) * self.subset.mask(block)
        tree_idx, row_idx = np.nonzero(counts)
        node_idx = self._reached(block.x, tree_idx, row_idx)
        is_impure = self.impure.take(node_idx)
        weights = counts[tree_idx, row_idx][is_impure].astype(np.float64)
        row_idx = row_idx[is_impure]
        impure_idx = (np.cumsum(self.impure) - 1)[node_idx[is_impure]]

        n_candidates, n_nodes = self.drawn_features.shape
        row_offset = row_idx * self.width
        class_node_idx = block.labels[row_idx] * n_nodes + impure_idx
        histograms = np.empty(
            (n_candidates, self.learner.bins * 2 * n_nodes), self.count_type
        )
        for histogram, features in zip(histograms, self.drawn_features):
            bins = block.x.take(row_offset + features.take(impure_idx)).astype(np.intp)
            histogram[:] = np.bincount(
                bins * (2 * n_nodes) + class_node_idx, weights, len(histogram)
            )
        return histograms.reshape(n_candidates, self.learner.bins, 2, n_nodes)

    def advance(self, histograms: np.ndarray) -> _TreeBatch:
        """Split every impure node. If a node's candidate features are all constant, resample at the next level."""
        exact_dtype = (
            np.float32
            if histograms[0].sum(axis=0).max(initial=0) <= 1 << 24
            else np.float64
        )
        best_candidate, best_bin, child_rates = _find_best_splits(
            histograms.astype(exact_dtype), self.subset.class_weights
        )
        feature = np.zeros(self.share.shape, np.int32)
        feature[self.impure] = self.drawn_features[
            best_candidate, np.arange(len(best_candidate))
        ]
        last_left_bin = np.full(self.share.shape, NO_SPLIT, np.uint8)
        last_left_bin[self.impure] = best_bin
        positive_rates = np.repeat(self.share[..., None], 2, axis=-1)
        positive_rates[self.impure] = child_rates
        impure = self.impure[..., None] & (positive_rates > 0) & (positive_rates < 1)
        return replace(
            self,
            feature=np.hstack([self.feature, feature]),
            last_left_bin=np.hstack([self.last_left_bin, last_left_bin]),
            share=positive_rates.reshape(len(positive_rates), -1),
            impure=impure.reshape(len(positive_rates), -1),
        )

    def _reached(
        self, bins: np.ndarray, tree_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """For each (tree, row) pair, return the flat index into ``share`` of the node the row is routed to."""
        n_internal = self.feature.shape[1]
        row_offset = row_idx * self.width
        node_idx = np.zeros(len(row_idx), np.intp)
        for _ in range(n_internal.bit_length()):
            split_idx = tree_idx * n_internal + node_idx
            goes_right = bins.take(
                row_offset + self.feature.take(split_idx)
            ) > self.last_left_bin.take(split_idx)
            node_idx = 2 * node_idx + 1 + goes_right
        return tree_idx * (n_internal + 1) + node_idx - n_internal


def _grow_tree_batches(
    binned: Blocks, batches: dict[Key, _TreeBatch]
) -> dict[Key, _TreeBatch]:
    """Grow all tree batches to full depth. When training by scans, limit the batches per scan to bound memory."""
    if binned.smaller_than_summaries(batches, value_bytes=1):
        return binned.solve_by_fit(run_on_block, batches)
    pending, trained = list(batches.items()), {}
    batches_per_scan = max(
        1, _MAX_SCAN_BYTES // max(batch.nbytes for batch in batches.values())
    )
    for start in range(0, len(pending), batches_per_scan):
        trained |= iterate_over(
            binned.rdd,
            dict(pending[start : start + batches_per_scan]),
            binned.from_cache,
        )
    return trained


def _find_best_splits(
    histograms: np.ndarray, class_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best candidate index, last left bin, and the weighted positive rates of both children."""
    n_candidates, n_bins, _, n_nodes = histograms.shape
    cumulative_counts = np.tri(n_bins, dtype=histograms.dtype) @ histograms.reshape(
        n_candidates, n_bins, 2 * n_nodes
    )
    left_counts = cumulative_counts.reshape(n_candidates * n_bins, 2, n_nodes)
    child_counts = (
        np.array([left_counts, left_counts[-1] - left_counts], np.float32)
        * class_weights.astype(np.float32)[:, None]
    )
    positives = child_counts[:, :, 1]
    sizes = child_counts[:, :, 0] + positives
    positive_rates = positives / np.maximum(sizes, 1e-30)

    # With two classes, minimizing Gini impurity is equivalent to maximizing sum(positives * positive rate).
    purity = (positive_rates * positives).sum(axis=0) * (sizes.min(axis=0) > 0)
    has_valid_split = purity.max(axis=0) > 0
    best = np.where(has_valid_split, purity.argmax(axis=0), n_bins - 1)
    return (
        best // n_bins,
        np.where(has_valid_split, best % n_bins, NO_SPLIT),
        positive_rates[:, best, np.arange(n_nodes)].T,
    )


def _build_forest(batches: list[_TreeBatch], cuts: Cuts) -> Forest:
    feature = np.vstack([batch.feature for batch in batches])
    last_left_bin = np.vstack([batch.last_left_bin for batch in batches])
    return Forest(
        Trees(
            feature,
            cuts.threshold(feature, last_left_bin),
            np.vstack([batch.share for batch in batches]),
        )
    )
