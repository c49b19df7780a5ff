"""Class-balanced linear classifiers: logistic models, and margin models calibrated to probabilities."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from shiftwise import runtime
from shiftwise.functions.arrays import sigmoid
from shiftwise.operators.blocks import Block, Blocks, PerFitTransform
from shiftwise.operators.newton import LinearModel, Objective, NewtonSolver
from shiftwise.operators.subsets import (
    Subset,
    Subsets,
    split_inner_folds,
    index_subsets,
    group_into_scorers,
)

# A tiny per-row L2 penalty, so that the sigmoid fit has a unique optimum even when all margins are equal.
_SIGMOID_RIDGE = 1e-11


@dataclass(frozen=True)
class LogisticModel:
    """Predicts probabilities by applying the sigmoid to a linear margin."""

    margin: LinearModel

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(x))


@dataclass(frozen=True)
class FoldEnsemble:
    """Averages the probabilities predicted by one calibrated model per fold."""

    members: tuple[LogisticModel, ...]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return sum(member(x) for member in self.members) / len(self.members)


@dataclass(frozen=True)
class LogisticLearner:
    """Trains logistic regression with any penalty supported by ``Objective``."""

    objective: Objective

    def fit(self, train: Blocks, subsets: Subsets) -> list[PerFitTransform]:
        margin_models = fit_linear_models(train, self.objective, index_subsets(subsets))
        return group_into_scorers(
            {key: LogisticModel(model) for key, model in margin_models.items()}
        )


@dataclass(frozen=True)
class CalibratedLearner:
    """For each inner fold, trains a margin model on the other folds and fits a sigmoid to its held-out margins."""

    objective: Objective
    n_folds: int

    def fit(self, train: Blocks, subsets: Subsets) -> list[PerFitTransform]:
        folds_by_subset = split_inner_folds(train, index_subsets(subsets), self.n_folds)
        folds = {
            (*key, j): fold
            for key, subset_folds in folds_by_subset.items()
            for j, fold in enumerate(subset_folds)
        }
        margin_models = fit_linear_models(
            train, self.objective, {key: fold.rest for key, fold in folds.items()}
        )
        sigmoids = _fit_sigmoids(
            train, margin_models, {key: fold.held_out for key, fold in folds.items()}
        )
        calibrated = {
            key: LogisticModel(compose_linear_models(sigmoids[key], margin_models[key]))
            for key in folds
        }
        return group_into_scorers(
            {
                key: FoldEnsemble(
                    tuple(calibrated[(*key, j)] for j in range(self.n_folds))
                )
                for key in folds_by_subset
            }
        )


def fit_linear_models(
    train: Blocks, objective: Objective, subsets: dict[tuple, Subset]
) -> dict[tuple, LinearModel]:
    """Fit one class-balanced linear model per subset. Each key must start with the subset's fit id."""
    shapes = train.shapes
    return train.iterate(
        {
            key: NewtonSolver.start(
                objective, subset.balanced, subset.size, shapes[key[0]].width
            )
            for key, subset in subsets.items()
        }
    )


def _fit_sigmoids(
    train: Blocks,
    margin_models: dict[tuple, LinearModel],
    held_out: dict[tuple, Subset],
) -> dict[tuple, LinearModel]:
    """Fit a sigmoid per (fit, subset, inner fold). Each row's held-out margin is computed only once per subset."""
    n_subsets = 1 + max(subset_idx for _, subset_idx, _ in margin_models)
    folds_by_fit = {}
    for key, subset in held_out.items():
        folds_by_fit.setdefault(key[0], []).append((key[1], subset, margin_models[key]))

    def compute_held_out_margins(block: Block) -> np.ndarray:
        margins = np.zeros((len(block), n_subsets))
        for subset_idx, subset, model in shared_folds[block.fit]:
            mask = subset.mask(block)
            margins[mask, subset_idx] = block.x[mask] @ model.weights + model.intercept
        return margins

    with runtime.SharedParams(
        train.spark.sparkContext, folds_by_fit
    ) as shared_folds, train.narrowed(n_subsets, compute_held_out_margins) as scored:
        return scored.iterate(
            {
                key: build_sigmoid_solver(key[1], subset)
                for key, subset in held_out.items()
            }
        )


@dataclass(frozen=True)
class _MarginDesign:
    feature: int
    rows: Subset

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        negatives, positives = self.rows.class_sizes
        targets = np.array([1 / (negatives + 2), (positives + 1) / (positives + 2)])
        mask = self.rows.mask(block)
        margins = block.x[:, self.feature][mask]
        return margins[:, None], targets[block.labels[mask]], np.ones(len(margins))


def build_sigmoid_solver(feature: int, subset: Subset) -> NewtonSolver:
    """Build a logistic solver for one ``feature`` of ``subset``, with targets smoothed away from 0 and 1 (Platt, 1999)."""
    negatives, positives = subset.class_sizes
    prior_log_odds = math.log((positives + 1) / (negatives + 1))
    objective = Objective(l2=_SIGMOID_RIDGE * subset.size)
    return NewtonSolver.start(
        objective, _MarginDesign(feature, subset), subset.size, 1, prior_log_odds
    )


def compose_linear_models(outer: LinearModel, inner: LinearModel) -> LinearModel:
    """Return the linear model equivalent to ``outer(inner(x))``, where ``outer`` has a single feature."""
    slope = float(outer.weights[0])
    return LinearModel(slope * inner.weights, slope * inner.intercept + outer.intercept)
