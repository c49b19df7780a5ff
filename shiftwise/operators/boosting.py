"""Second-order gradient boosting on log-loss with L1 and L2 leaf penalties (Chen and Guestrin, 2016).

Features are stored as one-byte bin indices. Trees are built sequentially, one level per scan. Each scan sums
gradients and Hessians by node and bin for all models at once, and each node selects its best candidate split.

Gradients are quantized to the finest resolution that sums exactly in double precision. The sums, and therefore
the trees, do not depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
from pyspark import RDD

from shiftwise import runtime
from shiftwise.functions.arrays import hashed_bits, hashed_uniform, sigmoid
from shiftwise.operators.blocks import (
    Block,
    Blocks,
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

# Number of trees between refreshes of the cached margins. Newer trees are sent to the tasks on each scan.
_TREES_PER_REFRESH = 20
_MIN_GAIN = 1e-6
_MIN_GRADIENT_BITS = 20
_CHUNK_CELLS = 1 << 16
# Up to this many nodes per level, comparing a whole feature column per node is faster than a per-row lookup.
_COMPARED_NODES = 16
# Blocks are coalesced up to this many rows or binned values. With ``_LONG_ROWS`` or more sampled rows, histograms
# are built one feature at a time.
_JOINED_ROWS, _JOINED_CELLS = 1 << 15, 1 << 24
_LONG_ROWS = 512
# Below this many values per task, task startup takes longer than the scan itself.
_TASK_CELLS = 1 << 21
# Each scan runs one task per core, adding more only if a task would exceed this many values.
_MAX_TASK_CELLS = 1 << 27
_PARTITIONING_STREAM = 1 << 41


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble. ``gains`` holds the gain of each split, or 0 for unsplit nodes."""

    trees: Trees
    prior_log_odds: float
    gains: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.prior_log_odds + self.trees.total(x))

    def split_statistics(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each feature's split count, mean gain and normalized mean gain."""
        is_split = self.gains > 0
        n_splits = np.bincount(self.trees.feature[is_split], minlength=width)
        mean_gain = np.bincount(
            self.trees.feature[is_split], self.gains[is_split], width
        ) / np.maximum(n_splits, 1)
        return n_splits, mean_gain, mean_gain / (mean_gain.sum() or 1.0)


@dataclass(frozen=True)
class BoostingLearner:
    """Gradient-boosted tree learner without class weights."""

    n_trees: int = 200
    depth: int = 3
    rate: float = 0.05
    row_share: float = 0.7
    feature_share: float = 0.5
    l1: float = 2.0
    l2: float = 3.0
    min_child_weight: float = 1.0
    bins: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        validate_bin_count(self.bins)

    def fit(self, train: Blocks, subsets: Subsets) -> list[PerFitTransform]:
        cuts = fit_cuts(train, self.bins)
        binned = PerFitTransform(cuts).transform(train)
        states = {
            fit_id: _BoostingState.start(self, cuts[fit_id], fit_subsets)
            for fit_id, fit_subsets in subsets.items()
        }
        if binned.smaller_than_summaries(states, value_bytes=1):
            trees = binned.solve_by_fit(_train_on_block, states)
        else:
            trees = _train_distributed(binned, states, self.n_trees)
        return group_into_scorers(
            {
                (fit_id, i): trees[fit_id].model(i, cuts[fit_id], subset)
                for (fit_id, i), subset in index_subsets(subsets).items()
            }
        )

    def shrunk(self, gradient: np.ndarray) -> np.ndarray:
        """Apply L1 soft thresholding to a node's gradient sum."""
        return gradient - gradient.clip(-self.l1, self.l1) if self.l1 else gradient

    def score(self, sums: np.ndarray) -> np.ndarray:
        """Score a leaf by its loss reduction. ``sums`` are encoded as complex numbers: gradient + i * Hessian."""
        return np.square(self.shrunk(sums.real)) / (sums.imag + self.l2)

    def best_cuts(
        self, histograms: np.ndarray, totals: np.ndarray, bin_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find each node's best split and return its last left bin, combined child score and left child sums."""
        left_sums = histograms.copy()
        left_sums[:, bin_offsets[1:-1]] -= totals
        right_sums = totals - left_sums.cumsum(axis=1, out=left_sums)
        split_scores = self.score(left_sums) + self.score(right_sums)
        split_scores *= (
            np.minimum(left_sums.imag, right_sums.imag) >= self.min_child_weight
        )
        nodes = np.arange(len(histograms))
        best_bins = split_scores.argmax(axis=1)
        return best_bins, split_scores[nodes, best_bins], left_sums[nodes, best_bins]

    def leaf(self, sums: np.ndarray) -> np.ndarray:
        """Compute the leaf value added to the margin from the gradient and Hessian sums."""
        return -self.rate * self.shrunk(sums.real) / (sums.imag + self.l2)


@dataclass(frozen=True)
class _BoostedTrees:
    """Trees of equal depth in heap order, indexed by model, tree and node."""

    feature: np.ndarray
    last_left_bin: np.ndarray
    gains: np.ndarray
    leaves: np.ndarray

    @classmethod
    def unsplit(cls, n_models: int, n_trees: int, depth: int) -> _BoostedTrees:
        split_shape = (n_models, n_trees, 2**depth - 1)
        leaf_shape = (n_models, n_trees, 2**depth)
        return cls(
            np.zeros(split_shape, np.int32),
            np.zeros(split_shape, np.uint8),
            np.zeros(split_shape),
            np.zeros(leaf_shape),
        )

    @classmethod
    def joined(cls, parts: Sequence[_BoostedTrees], axis: int = 1) -> _BoostedTrees:
        return cls(
            *(
                np.concatenate(arrays, axis)
                for arrays in zip(*(vars(part).values() for part in parts))
            )
        )

    def reached(self, bins: np.ndarray, model: int, tree: int) -> np.ndarray:
        """Return each row's leaf index in one tree. ``bins`` has shape ``(n_features, n_rows)``."""
        feature = self.feature[model, tree]
        last_left_bin = self.last_left_bin[model, tree]
        row_nodes = np.zeros(bins.shape[1], np.min_scalar_type(len(feature)))
        for level_start in (2**level - 1 for level in range(len(feature).bit_length())):
            if level_start < _COMPARED_NODES:
                goes_right = np.zeros(len(row_nodes), bool)
                for node in range(level_start + 1):
                    goes_right |= (
                        bins[feature[level_start + node]]
                        > last_left_bin[level_start + node]
                    ) & (row_nodes == node)
            else:
                goes_right = (
                    bins[feature[level_start + row_nodes], np.arange(len(row_nodes))]
                    > last_left_bin[level_start + row_nodes]
                )
            row_nodes += row_nodes + goes_right
        return row_nodes

    def model(self, i: int, cuts: Cuts, subset: Subset) -> BoostedTrees:
        trees = Trees(
            self.feature[i],
            cuts.threshold(self.feature[i], self.last_left_bin[i]),
            self.leaves[i],
        )
        return BoostedTrees(trees, _prior_log_odds(subset), self.gains[i])


@dataclass(frozen=True)
class _BoostingBlock:
    """Binned features of shape ``(n_features, n_rows)``, with each model's subset mask and margins."""

    fit: int
    ids: np.ndarray
    labels: np.ndarray
    bins: np.ndarray
    members: np.ndarray
    margins: np.ndarray

    @classmethod
    def of(cls, block: Block, subsets: Sequence[Subset]) -> _BoostingBlock:
        subset_masks = np.array([subset.mask(block) for subset in subsets])
        base_margins = np.array(
            [np.full(len(block), _prior_log_odds(subset)) for subset in subsets]
        )
        return cls(
            block.fit,
            block.ids,
            block.labels,
            np.ascontiguousarray(block.x.T),
            subset_masks,
            base_margins,
        )

    def after(self, new_trees: _BoostedTrees) -> _BoostingBlock:
        """Return the block with updated margins, adding one tree at a time to keep rounding deterministic."""
        margins = self.margins.copy()
        for model, tree in np.ndindex(new_trees.leaves.shape[:2]):
            margins[model] += new_trees.leaves[model, tree].take(
                new_trees.reached(self.bins, model, tree)
            )
        return replace(self, margins=margins)


@dataclass(frozen=True)
class _BoostingState:
    """Iteration state for training one fit's models up to tree index ``stop`` (exclusive).

    ``recent`` holds completed trees not yet applied to the rows' margins. ``growing`` holds the levels built so
    far for the current tree, whose index is ``tree``.
    """

    learner: BoostingLearner
    subsets: tuple[Subset, ...]
    n_bins: np.ndarray
    recent: _BoostedTrees
    growing: _BoostedTrees
    tree: int = 0
    stop: int = 0

    @classmethod
    def start(
        cls, learner: BoostingLearner, cuts: Cuts, subsets: Sequence[Subset]
    ) -> _BoostingState:
        empty_ensemble = _BoostedTrees.unsplit(len(subsets), 0, learner.depth)
        root = _BoostedTrees.unsplit(len(subsets), 1, 0)
        return cls(learner, tuple(subsets), cuts.per_feature + 1, empty_ensemble, root)

    @property
    def done(self) -> bool:
        return self.tree >= self.stop

    @property
    def result(self) -> _BoostedTrees:
        return self.recent

    @property
    def nbytes(self) -> int:
        n_bins = self.learner.feature_share * self.n_bins.sum()
        return int(16 * len(self.subsets) * 2 ** (self.learner.depth - 1) * n_bins)

    def measure(self, rows: _BoostingBlock) -> np.ndarray:
        """Sum gradient + i * Hessian by model, node and bin, using the rows and features sampled for this tree."""
        features, bin_offsets = self._layout()
        sampled_rows = np.flatnonzero(
            hashed_uniform(rows.ids, self.learner.seed, self.tree)
            < self.learner.row_share
        )
        probability = sigmoid(
            rows.after(self.recent).margins.take(sampled_rows, axis=1)
        )
        scale = 2.0 ** -max(
            52 - max(subset.size for subset in self.subsets).bit_length(),
            _MIN_GRADIENT_BITS,
        )
        masked_scale = scale * rows.members.take(sampled_rows, axis=1)
        derivatives = np.empty(probability.shape, complex)
        derivatives.real = (
            np.rint((probability - rows.labels[sampled_rows]) * (1 / scale))
            * masked_scale
        )
        derivatives.imag = (
            np.rint(probability * (1 - probability) * (1 / scale)) * masked_scale
        )
        nodes = np.array(
            [
                self.growing.reached(rows.bins, model, 0).take(sampled_rows)
                for model in range(len(self.subsets))
            ]
        )

        bins = rows.bins if len(features) == len(rows.bins) else rows.bins[features]
        bins = (
            bins
            if len(sampled_rows) == len(rows.ids)
            else bins.take(sampled_rows, axis=1)
        )
        histograms = np.zeros(
            (len(self.subsets), self.growing.leaves.shape[2], bin_offsets[-1]), complex
        )
        if len(sampled_rows) < _LONG_ROWS:
            _update_histograms_vectorized(
                histograms, bins, bin_offsets, nodes, derivatives
            )
        else:
            for model_hist, row_nodes, values in zip(histograms, nodes, derivatives):
                _update_histograms_by_feature(
                    model_hist, bins, bin_offsets, row_nodes, values
                )
        return histograms

    def advance(self, histograms: np.ndarray) -> _BoostingState:
        """Split each node whose best gain exceeds ``_MIN_GAIN``, and start the next tree after the last level."""
        learner, (features, bin_offsets) = self.learner, self._layout()
        totals = histograms[..., : bin_offsets[1]].sum(axis=-1, keepdims=True)
        splits_by_model = (
            learner.best_cuts(model_hist, model_totals, bin_offsets)
            for model_hist, model_totals in zip(histograms, totals)
        )
        best_bins, split_scores, best_left_sums = (
            np.array(arrays)[..., None] for arrays in zip(*splits_by_model)
        )
        gains = split_scores - learner.score(totals)
        should_split = gains > _MIN_GAIN
        feature_idx = np.searchsorted(bin_offsets, best_bins, side="right") - 1
        left_sums = np.where(should_split, best_left_sums, totals)
        level = (
            (features[feature_idx] * should_split).astype(np.int32),
            np.where(
                should_split, best_bins - bin_offsets[feature_idx], NO_SPLIT
            ).astype(np.uint8),
            np.where(should_split, gains, 0.0),
            learner.leaf(np.concatenate([left_sums, totals - left_sums], axis=-1)),
        )
        level = _BoostedTrees(
            *(array.reshape(len(self.subsets), 1, -1) for array in level)
        )
        current_tree = replace(
            _BoostedTrees.joined([self.growing, level], axis=2), leaves=level.leaves
        )
        if current_tree.leaves.shape[2] < 2**learner.depth:
            return replace(self, growing=current_tree)
        root = _BoostedTrees.unsplit(len(self.subsets), 1, 0)
        return replace(
            self,
            recent=_BoostedTrees.joined([self.recent, current_tree]),
            growing=root,
            tree=self.tree + 1,
        )

    def _layout(self) -> tuple[np.ndarray, np.ndarray]:
        """Return this tree's sampled features and their bin offsets in a node's histogram, plus the end offset."""
        features = _sample_features(self.learner, self.tree, len(self.n_bins))
        return features, np.append(0, np.cumsum(self.n_bins[features], dtype=np.intp))


def _train_distributed(
    binned: Blocks, initial_states: Mapping[int, _BoostingState], n_trees: int
) -> dict[int, _BoostedTrees]:
    """Train trees in batches. Each batch scans a cached RDD whose margins include all previous batches."""
    sc, tree_batches = binned.spark.sparkContext, []
    subsets = runtime.SharedParams(
        sc, {fit_id: state.subsets for fit_id, state in initial_states.items()}
    )
    n_values = (
        binned.n_rows
        * binned.width
        * sum(len(state.subsets) for state in initial_states.values())
    )
    blocks_rdd = _prepare_partitions(
        binned, n_values, lambda block: _BoostingBlock.of(block, subsets[block.fit])
    )
    cached_rdds = [blocks_rdd.persist(runtime.MEMORY_THEN_DISK)]
    try:
        for start in range(0, n_trees, _TREES_PER_REFRESH):
            stop = min(start + _TREES_PER_REFRESH, n_trees)
            states = {
                fit_id: replace(state, tree=start, stop=stop)
                for fit_id, state in initial_states.items()
            }
            tree_batches.append(iterate_over(cached_rdds[-1], states, cached=True))
            trees = runtime.SharedParams(sc, tree_batches[-1])
            updated_rdd = cached_rdds[-1].map(
                lambda rows, trees=trees: rows.after(trees[rows.fit])
            )
            cached_rdds.append(updated_rdd.persist(runtime.MEMORY_THEN_DISK))
            if len(cached_rdds) > 2:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
        if binned.from_cache:
            blocks_rdd.cleanShuffleDependencies(blocking=True)
    return {
        fit_id: _BoostedTrees.joined([batch[fit_id] for batch in tree_batches])
        for fit_id in initial_states
    }


def _prepare_partitions(
    binned: Blocks, n_values: int, prepare: Callable[[Block], _BoostingBlock]
) -> RDD:
    """Return the prepared blocks in the fewest partitions that keep the cores busy.

    Training runs hundreds of scans, each launching one task per partition. A table's input splits have skewed
    labelled row counts, sometimes zero, so its rows are repartitioned evenly. Folds are views of partitions that
    are already balanced.
    """
    cores = binned.spark.sparkContext.defaultParallelism
    read = binned.read
    n_partitions = min(
        2 + n_values // _TASK_CELLS,
        cores * math.ceil(n_values / (cores * _MAX_TASK_CELLS)),
    )
    if (
        len(binned.fits) > 1
        or n_values < _TASK_CELLS
        or binned.rdd.getNumPartitions() <= n_partitions
    ):
        return (
            binned.rdd.mapPartitions(_coalesce_blocks)
            .map(prepare)
            .coalesce(n_partitions)
        )

    def assign_partitions(block: Block) -> np.ndarray:
        return hashed_bits(block.ids, 0, _PARTITIONING_STREAM, 32)[0] % n_partitions

    coalesced = replace(binned, read=lambda batches: _coalesce_blocks(read(batches)))
    return (
        coalesced.dealt(n_partitions, assign_partitions)
        .mapPartitions(_coalesce_blocks)
        .map(prepare)
    )


def _coalesce_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Merge each fit's blocks into larger ones, since every scan builds a full set of histograms per block."""
    buffers_by_fit: dict[int, list[Block]] = {}
    for block in blocks:
        buffers_by_fit.setdefault(block.fit, []).append(block)
        if sum(map(len, buffers_by_fit[block.fit])) >= min(
            _JOINED_ROWS, _JOINED_CELLS // block.x.shape[1]
        ):
            yield Block.joined(buffers_by_fit.pop(block.fit))
    yield from map(Block.joined, buffers_by_fit.values())


def _update_histograms_by_feature(
    histograms: np.ndarray,
    bins: np.ndarray,
    bin_offsets: np.ndarray,
    row_nodes: np.ndarray,
    values: np.ndarray,
) -> None:
    """Add each row's value to one model's histograms, one feature at a time."""
    flat_hist = histograms.ravel()
    node_offsets = row_nodes * np.intp(bin_offsets[-1])
    hist_indices = np.empty_like(node_offsets)
    for feature_bins, offset in zip(bins, bin_offsets):
        np.add.at(
            flat_hist[offset:],
            np.add(node_offsets, feature_bins, out=hist_indices),
            values,
        )


def _update_histograms_vectorized(
    histograms: np.ndarray,
    bins: np.ndarray,
    bin_offsets: np.ndarray,
    nodes: np.ndarray,
    values: np.ndarray,
) -> None:
    """Add a small block's values to every model's histograms, vectorized across features."""
    # Sparse features fall mostly in bin 0, so skip that bin and derive it by subtraction from the node total.
    for chunk in np.array_split(
        np.arange(bins.shape[1]), bins.size // _CHUNK_CELLS + 1
    ):
        row_bins = np.ascontiguousarray(bins.T[chunk])
        nonzero_indices = np.flatnonzero(row_bins > 0)
        hist_indices = (row_bins + bin_offsets[:-1]).take(nonzero_indices)
        nnz_per_row = np.diff(
            nonzero_indices.searchsorted(len(bins) * np.arange(len(chunk) + 1))
        )
        for model_hist, node_offsets, row_values in zip(
            histograms, nodes[:, chunk] * np.intp(bin_offsets[-1]), values[:, chunk]
        ):
            np.add.at(
                model_hist.ravel(),
                hist_indices + node_offsets.repeat(nnz_per_row),
                row_values.repeat(nnz_per_row),
            )
    totals = np.zeros(histograms.shape[:2], complex)
    np.add.at(totals, (np.arange(len(histograms))[:, None], nodes), values)
    histograms[..., bin_offsets[:-1]] = totals[..., None] - np.add.reduceat(
        histograms, bin_offsets[:-1], axis=-1
    )


def _train_on_block(block: Block, state: _BoostingState) -> _BoostedTrees:
    boosting_block = _BoostingBlock.of(block, state.subsets)
    trees = []
    for tree in range(state.learner.n_trees):
        trees.append(
            run_on_block(boosting_block, replace(state, tree=tree, stop=tree + 1))
        )
        boosting_block = boosting_block.after(trees[-1])
    return _BoostedTrees.joined(trees)


def _prior_log_odds(subset: Subset) -> float:
    return math.log(subset.class_sizes[1] / subset.class_sizes[0])


@lru_cache(maxsize=256)
def _sample_features(learner: BoostingLearner, tree: int, width: int) -> np.ndarray:
    random_ranks = np.random.default_rng([learner.seed, tree]).permutation(width)
    return np.flatnonzero(random_ranks < max(1, int(learner.feature_share * width)))
