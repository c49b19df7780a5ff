"""Subsets of a fit's labelled rows, used as inner folds for calibration and stacking.

An inner fold is a contiguous range of ``sample_id`` values within each class. A subset is therefore defined by a
few id ranges, so it needs no shuffle and many subsets can share one cached copy of the features.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np

from shiftwise.errors import FitError
from shiftwise.operators.blocks import Block, Blocks, Key, PerFitTransform
from shiftwise.operators.ranks import LOWEST, OrderStatistics


@dataclass(frozen=True)
class Subset:
    """All rows of a fit, or the rows of ``parent`` inside (or outside) one id range per class."""

    class_sizes: tuple[int, int]
    parent: Subset | None = None
    first_ids: tuple[int, int] = (0, 0)
    last_ids: tuple[int, int] = (0, 0)
    inside: bool = True

    def mask(self, block: Block) -> np.ndarray:
        if self.parent is None:
            return np.ones(len(block), bool)
        ids, labels = block.ids, block.labels
        in_range = (ids >= np.take(self.first_ids, labels)) & (
            ids <= np.take(self.last_ids, labels)
        )
        return (in_range == self.inside) & self.parent.mask(block)

    def ids_of_class(self, label: int, block: Block) -> np.ndarray:
        return block.ids[self.mask(block) & (block.labels == label)]

    @property
    def size(self) -> int:
        return sum(self.class_sizes)

    @property
    def class_weights(self) -> np.ndarray:
        """Balanced class weights, scaled so that the mean row weight is 1."""
        return self.size / (2 * np.array(self.class_sizes))

    def balanced(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return features, labels and class-balanced weights. Rows outside the subset get zero weight."""
        return (
            block.x,
            block.labels,
            self.class_weights[block.labels] * self.mask(block),
        )

    def require_both_classes(self) -> Subset:
        if min(self.class_sizes) == 0:
            negatives, positives = self.class_sizes
            raise FitError(
                f"Training needs both classes, but has {negatives} negative and {positives} positive rows"
            )
        return self


@dataclass(frozen=True)
class InnerFold:
    held_out: Subset
    rest: Subset


Subsets = Mapping[int, Sequence[Subset]]


class Scorer(Protocol):
    """A fitted classifier, covering every fit of the blocks it was trained on."""

    def score(self, blocks: Blocks, output_col: str) -> Blocks:
        """Add each row's predicted probability of label 1 as the column ``output_col``."""


class Learner(Protocol):
    """An unfitted classifier and its hyperparameters."""

    def fit(self, train: Blocks, subsets: Subsets) -> list[Scorer]:
        """Return one scorer per subset index, where scorer i is trained on the i-th subset of every fit."""


def full_subsets(train: Blocks) -> dict[int, list[Subset]]:
    """Return one subset per fit containing all its rows. Raise ``FitError`` if a fit is missing a class."""
    return {
        fit: [Subset(shape.class_sizes).require_both_classes()]
        for fit, shape in train.shapes.items()
    }


def index_subsets(subsets: Subsets) -> dict[tuple[int, int], Subset]:
    """Return the subsets keyed by fit and subset index."""
    return {
        (fit, i): subset
        for fit, fit_subsets in subsets.items()
        for i, subset in enumerate(fit_subsets)
    }


def group_into_scorers(
    models: Mapping[tuple[int, int], Callable],
) -> list[PerFitTransform]:
    """Group models keyed as in ``index_subsets`` into one scorer per subset index."""
    subset_indices = sorted({i for _, i in models})
    return [
        PerFitTransform(
            {fit: model for (fit, i), model in models.items() if i == index}
        )
        for index in subset_indices
    ]


def split_inner_folds(
    train: Blocks, subsets: Mapping[Key, Subset], n_folds: int
) -> dict[Key, list[InnerFold]]:
    """Split each subset into stratified folds.

    Within a class of m rows ordered by id, row i is assigned to fold ``floor(n_folds * i / m)``.
    """

    def get_fold_ends(size: int) -> list[int]:
        return [-(-size * fold // n_folds) for fold in range(1, n_folds + 1)]

    boundary_searches = {
        (*key, label): OrderStatistics.at(
            [end - 1 for end in get_fold_ends(size)],
            partial(subset.ids_of_class, label),
        )
        for key, subset in subsets.items()
        for label, size in enumerate(subset.class_sizes)
    }
    with train.narrowed(0, lambda block: np.empty((len(block), 0))) as id_blocks:
        boundary_ids = id_blocks.iterate(boundary_searches)

    def get_id_ranges(key: Key, label: int) -> list[tuple[int, int, int]]:
        last_ids = boundary_ids[(*key, label)]
        sizes = [
            end - start
            for start, end in pairwise(
                [0, *get_fold_ends(subsets[key].class_sizes[label])]
            )
        ]
        return list(
            zip(sizes, [LOWEST, *(last_id + 1 for last_id in last_ids)], last_ids)
        )

    def build_fold(
        parent: Subset, sizes: tuple, first_ids: tuple, last_ids: tuple
    ) -> InnerFold:
        train_sizes = (
            parent.class_sizes[0] - sizes[0],
            parent.class_sizes[1] - sizes[1],
        )
        train_subset = Subset(
            train_sizes, parent, first_ids, last_ids, inside=False
        ).require_both_classes()
        return InnerFold(Subset(sizes, parent, first_ids, last_ids), train_subset)

    return {
        key: [
            build_fold(subset, *zip(*pair))
            for pair in zip(get_id_ranges(key, 0), get_id_ranges(key, 1))
        ]
        for key, subset in subsets.items()
    }
