"""Feature scoring and top-k selection, using either the ANOVA F statistic or a blend of three scorers."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np

from shiftwise import runtime
from shiftwise.operators.bayes import class_moments
from shiftwise.operators.blocks import Blocks
from shiftwise.operators.boosting import BoostingLearner
from shiftwise.operators.information import mutual_information
from shiftwise.operators.linear import fit_linear_models
from shiftwise.operators.newton import Objective
from shiftwise.operators.subsets import index_subsets, full_subsets
from shiftwise.operators.summaries import Moments

ALL = "all"

# Weights of the L1 logistic, boosted-tree and mutual-information ranks in the blended score.
BLEND_WEIGHTS = (0.4, 0.4, 0.2)

IMPORTANCE_BOOSTING = BoostingLearner(
    n_trees=100, depth=3, rate=0.1, row_share=1.0, feature_share=1.0, l1=0.0, l2=1.0
)

# Round F scores to six decimals so that floating-point summation order cannot break ties.
_F_DECIMALS = 6


def moments_by_class(train: Blocks, width: int) -> dict[int, tuple[Moments, Moments]]:
    """Compute each fit's class 0 and class 1 moments for up to ``width`` features in a single scan."""
    moments_by_fit = train.aggregate(class_moments, nbytes=2 * Moments.nbytes(width))
    return {
        fit: moments_by_fit.get(fit) or (Moments.empty(width),) * 2
        for fit in train.fits
    }


def f_statistic(negative: Moments, positive: Moments) -> np.ndarray:
    """Compute the one-way ANOVA F per feature: NaN if undefined, infinite if all variance is between classes."""
    n = negative.count + positive.count
    if n < 3 or not (negative.count and positive.count):
        return np.full(len(negative.mean), np.nan)
    ss_between = (positive.mean - negative.mean) ** 2 * (
        negative.count * positive.count / n
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        return ss_between / ((negative.squares + positive.squares) / (n - 2))


def f_scores(train: Blocks, width: int) -> dict[int, np.ndarray]:
    """Return each fit's F statistics, rounded to the precision used for feature selection."""
    return {
        fit: np.around(f_statistic(*moments), _F_DECIMALS)
        for fit, moments in moments_by_class(train, width).items()
    }


def rank_features(scores: np.ndarray) -> np.ndarray:
    """Return feature indices by descending score. NaN ranks last, and ties go to the higher index."""
    return np.argsort(np.where(np.isnan(scores), -np.inf, scores), kind="stable")[::-1]


def ordinal_ranks(scores: np.ndarray) -> np.ndarray:
    """Return each feature's 1-based position in the ``rank_features`` order."""
    return np.argsort(rank_features(scores)) + 1


def best(scores: np.ndarray, k: int | str) -> np.ndarray:
    """Return the top ``k`` feature indices, best first. ``k`` may be ``"all"`` or exceed the feature count."""
    return rank_features(scores)[: None if k == ALL else k]


def average_ranks(scores: np.ndarray) -> np.ndarray:
    """Return 1-based ranks by ascending score, assigning tied scores their average rank."""
    sorted_scores = np.sort(scores)
    return (
        sorted_scores.searchsorted(scores, "left")
        + sorted_scores.searchsorted(scores, "right")
        + 1
    ) / 2


def normalized_ranks(scores: np.ndarray) -> np.ndarray:
    """Return average ranks scaled to [0, 1], so that results from different scorers are comparable."""
    return (average_ranks(scores) - 1) / max(len(scores) - 1, 1)


def l1_importance(train: Blocks, cost: float = 1.0) -> dict[int, np.ndarray]:
    """Return each fit's absolute coefficients from a class-balanced, L1-penalized logistic regression."""
    models = fit_linear_models(
        train,
        Objective(cost=cost, l1=1.0, penalize_intercept=True),
        index_subsets(full_subsets(train)),
    )
    return {fit: np.abs(model.weights) for (fit, _), model in models.items()}


def boost_importance(
    train: Blocks, learner: BoostingLearner = IMPORTANCE_BOOSTING
) -> dict[int, tuple]:
    """Train a boosted model per fit and return each feature's split count, mean gain and normalized mean gain."""
    (models,) = learner.fit(train, full_subsets(train))
    return {
        fit: model.split_statistics(train.shapes[fit].width)
        for fit, model in models.functions.items()
    }


@dataclass(frozen=True)
class BlendedScores:
    """The L1, boosting and mutual-information feature scores for one fit."""

    l1: np.ndarray
    boost: np.ndarray
    information: np.ndarray

    @cached_property
    def ranks(self) -> np.ndarray:
        return np.array(
            [
                normalized_ranks(scores)
                for scores in (self.l1, self.boost, self.information)
            ]
        )

    @cached_property
    def final(self) -> np.ndarray:
        """The weighted mean of the normalized ranks. Rounding keeps floating-point error from breaking ties."""
        blend = np.array(BLEND_WEIGHTS) @ [
            average_ranks(scores) for scores in (self.l1, self.boost, self.information)
        ]
        return (np.around(blend, 6) - 1) / max(len(blend) - 1, 1)

    def support(self, k: int | str) -> tuple[float, np.ndarray]:
        """Return the lowest blended score and each scorer's mean normalized rank among the top ``k`` features."""
        selected = best(self.final, k)
        return float(self.final[selected[-1]]), self.ranks[:, selected].mean(axis=1)


@dataclass(frozen=True)
class BlendedScorer:
    """Combines linear, tree-based and mutual-information feature scores, which capture complementary signals."""

    l1_cost: float = 1.0
    information_neighbours: int = 3
    boosting: BoostingLearner = IMPORTANCE_BOOSTING

    def score(
        self, train: Blocks, cache: dict | None = None
    ) -> dict[int, BlendedScores]:
        """Score each fit's features. Calls on the same rows can share a ``cache`` to reuse identical scorers' results."""
        full_subsets(train)
        cache = {} if cache is None else cache
        scorers = [
            (l1_importance, self.l1_cost),
            (boost_importance, self.boosting),
            (mutual_information, self.information_neighbours, self.boosting.seed),
        ]
        uncached = [scorer for scorer in scorers if scorer not in cache]
        calls = [partial(score_fn, train, *args) for score_fn, *args in uncached]
        cache.update(zip(uncached, runtime.run_concurrently(train.spark, calls)))
        l1, boost, information = (cache[scorer] for scorer in scorers)
        return {
            fit: BlendedScores(l1[fit], boost[fit][2], information[fit])
            for fit in train.fits
        }
