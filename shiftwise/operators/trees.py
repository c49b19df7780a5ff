"""Candidate cut points and fitted tree structures shared by the boosting and forest learners."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shiftwise.operators.alignment import feature_moments
from shiftwise.operators.blocks import Block, Blocks
from shiftwise.operators.summaries import Moments

# Sentinel used as the last left bin of an unsplit node.
NO_SPLIT = 255

_TRAVERSAL_BATCH_ROWS = 256
# Sketch cell width is 1/256 of a standard deviation at the mean, and 1/64 of the distance from the mean in the tails.
_CELLS_PER_UNIT = 64
_UNITS_PER_DEVIATION = 4
_N_CELLS = 4096


def validate_bin_count(n_bins: int) -> None:
    """Raise ``ValueError`` unless ``n_bins`` is at least 2 and fits in a byte."""
    if not 2 <= n_bins <= NO_SPLIT:
        raise ValueError(f"bins must be between 2 and {NO_SPLIT}")


@dataclass(frozen=True)
class Cuts:
    """Candidate splits ``x[feature] <= value``, sorted by feature and then value. Call an instance to bin features."""

    value: np.ndarray
    per_feature: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Return each value's bin index, which is the number of its feature's cut points below it."""
        bins = np.zeros(x.shape, np.uint8)
        for thresholds in self.threshold(
            np.arange(x.shape[1]), np.arange(self.per_feature.max())[:, None]
        ):
            bins += x > thresholds
        return bins

    def threshold(self, feature: np.ndarray, last_left_bin: np.ndarray) -> np.ndarray:
        """Return the upper edge of a feature's bin, or infinity for the last bin and beyond."""
        offsets = np.cumsum(self.per_feature, dtype=np.intp) - self.per_feature
        cut_idx = np.where(
            last_left_bin < self.per_feature[feature],
            offsets[feature] + last_left_bin,
            -1,
        )
        return np.append(self.value, np.inf)[cut_idx]


@dataclass(frozen=True)
class ValueSketch:
    """A sparse histogram of each feature over a fixed, fine grid. Merging is lossless."""

    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, moments: Moments) -> ValueSketch:
        scaled = (x - moments.mean) * (_UNITS_PER_DEVIATION / _safe_scale(moments))
        cells = np.rint(_CELLS_PER_UNIT * np.arcsinh(scaled)).astype(np.int64)
        return cls(
            *np.unique(
                cells + _N_CELLS * np.arange(x.shape[1]) + _N_CELLS // 2,
                return_counts=True,
            )
        )

    def __add__(self, other: ValueSketch) -> ValueSketch:
        cells = np.sort(np.concatenate([self.cells, other.cells]), kind="stable")
        cells = cells[np.diff(cells, prepend=-1) > 0]
        counts = np.zeros(len(cells), np.int64)
        for sketch in (self, other):
            counts[cells.searchsorted(sketch.cells)] += sketch.counts
        return ValueSketch(cells, counts)

    def cuts(self, moments: Moments, n_bins: int) -> Cuts:
        """Return cut points at the midpoints between adjacent occupied cells.

        Features with at most ``n_bins`` occupied cells use every midpoint. The rest use those nearest their quantiles.
        """
        width, n_rows = len(moments.mean), moments.count
        feature, cell = np.divmod(self.cells, _N_CELLS)
        n_cells = np.bincount(feature, minlength=width)
        last_idx = np.cumsum(n_cells) - 1
        target_ranks = (
            n_rows * np.arange(width)[:, None] + np.arange(1, n_bins) * n_rows // n_bins
        )
        mid_ranks = np.cumsum(self.counts) - self.counts / 2
        quantile_idx = np.clip(
            mid_ranks.searchsorted(target_ranks) - 1,
            (last_idx - n_cells + 1)[:, None],
            last_idx[:, None] - 1,
        )
        cut_mask = n_cells[feature] <= n_bins
        cut_mask[quantile_idx[n_cells > n_bins]] = True
        cut_mask[last_idx] = False

        left_idx = np.flatnonzero(cut_mask)
        midpoints = (
            np.sinh(
                (cell[left_idx] + cell[left_idx + 1] - _N_CELLS) / (2 * _CELLS_PER_UNIT)
            )
            / _UNITS_PER_DEVIATION
        )
        values = (
            moments.mean[feature[left_idx]]
            + _safe_scale(moments)[feature[left_idx]] * midpoints
        )
        return Cuts(
            values, np.bincount(feature[left_idx], minlength=width).astype(np.uint8)
        )


def _safe_scale(moments: Moments) -> np.ndarray:
    return np.where(moments.deviation > 0, moments.deviation, 1.0)


def fit_cuts(train: Blocks, n_bins: int) -> dict[int, Cuts]:
    """Compute up to ``n_bins - 1`` cut points per feature from a sketch of all rows.

    Every non-constant feature gets at least one.
    """

    def build_sketch(block: Block, moments: Moments) -> ValueSketch:
        return ValueSketch.of(block.x, moments)

    nbytes = 16 * min(train.n_rows, _N_CELLS) * train.width
    return train.aggregate(
        build_sketch,
        feature_moments(train),
        lambda sketch, moments: sketch.cuts(moments, n_bins),
        nbytes,
    )


@dataclass(frozen=True)
class Trees:
    """Complete binary trees in heap order, one per row. An unsplit node has an infinite threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def total(self, x: np.ndarray) -> np.ndarray:
        """Return each row's leaf values summed over all trees."""
        n_trees, n_internal = self.feature.shape
        root_offsets = np.arange(n_trees) * n_internal
        leaf_offsets = np.arange(n_trees) * (n_internal + 1)
        totals = np.empty(len(x))
        for start in range(0, len(x), _TRAVERSAL_BATCH_ROWS):
            rows = x[start : start + _TRAVERSAL_BATCH_ROWS]
            row_offsets = np.arange(len(rows))[:, None] * x.shape[1]
            node = np.zeros((len(rows), n_trees), np.intp)
            for _ in range(n_internal.bit_length()):
                split_idx = root_offsets + node
                goes_right = rows.take(
                    row_offsets + self.feature.take(split_idx)
                ) > self.threshold.take(split_idx)
                node = 2 * node + 1 + goes_right
            totals[start : start + _TRAVERSAL_BATCH_ROWS] = self.leaves.take(
                leaf_offsets + node - n_internal
            ).sum(axis=1)
        return totals
