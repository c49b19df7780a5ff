"""Gaussian naive Bayes, fitted from per-class moments computed in a single scan."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from shiftwise.functions.arrays import sigmoid
from shiftwise.operators.blocks import Block, Blocks, PerFitTransform
from shiftwise.operators.subsets import (
    Subset,
    Subsets,
    index_subsets,
    group_into_scorers,
)
from shiftwise.operators.summaries import Moments


@dataclass(frozen=True)
class GaussianBayes:
    """A fitted model: feature means and variances (one row per class) and the prior log-odds."""

    means: np.ndarray
    variances: np.ndarray
    prior_log_odds: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        # Subtract per feature before summing, so a very large term shared by both classes cancels exactly.
        distance_0, distance_1 = (
            (x - mean) ** 2 / variance
            for mean, variance in zip(self.means, self.variances)
        )
        deviance_diff = (distance_0 - distance_1).sum(axis=1) + np.log(
            self.variances[0] / self.variances[1]
        ).sum()
        log_odds = self.prior_log_odds + deviance_diff / 2
        # With thousands of features most probabilities are near 0 or 1. This form preserves the last bit of
        # precision, which is needed to rank them.
        min_class_probability = sigmoid(-np.abs(log_odds))
        return np.where(log_odds > 0, 1 - min_class_probability, min_class_probability)


@dataclass(frozen=True)
class BayesLearner:
    """Gaussian naive Bayes learner. Adds ``smoothing`` times the largest feature variance to every variance."""

    smoothing: float = 1e-9

    def fit(self, train: Blocks, subsets: Subsets) -> list[PerFitTransform]:
        return group_into_scorers(
            train.aggregate(
                class_moments,
                index_subsets(subsets),
                self._model,
                2 * Moments.nbytes(train.width),
            )
        )

    def _model(
        self, moments_by_class: tuple[Moments, Moments], _: Subset
    ) -> GaussianBayes:
        negative, positive = moments_by_class
        epsilon = self.smoothing * ((negative + positive).variance.max() or 1.0)
        return GaussianBayes(
            np.array([negative.mean, positive.mean]),
            np.array([negative.variance, positive.variance]) + epsilon,
            math.log(positive.count / negative.count),
        )


def class_moments(
    block: Block, subset: Subset | None = None
) -> tuple[Moments, Moments]:
    """Compute feature moments for both classes in a block, optionally restricted to a subset."""
    in_subset = True if subset is None else subset.mask(block)
    return Moments.of(block.x[in_subset & (block.labels == 0)]), Moments.of(
        block.x[in_subset & (block.labels == 1)]
    )
