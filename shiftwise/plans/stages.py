"""Fit the reducers and classifiers specified by recipes, reusing shared computations."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import Protocol, TypeVar

import numpy as np

from shiftwise import runtime
from shiftwise.errors import FitError
from shiftwise.operators import committees, selection
from shiftwise.operators.alignment import FeatureSubset
from shiftwise.operators.blocks import Blocks, PerFitTransform
from shiftwise.operators.projection import QuadraticFeatures, fit_factors, fit_pca
from shiftwise.operators.subsets import Scorer, full_subsets
from shiftwise.operators.umap import UmapLearner
from shiftwise.plans.recipe import Recipe

log = logging.getLogger(__name__)

T = TypeVar("T")

# The number of degree-two terms grows quadratically, so ``poly_pca`` always selects this many input features.
POLYNOMIAL_INPUTS = 50


class Stage(Protocol):
    """A fitted feature transformer."""

    def transform(self, blocks: Blocks) -> Blocks: ...


def apply_stages(stages: Sequence[Stage], blocks: Blocks) -> Blocks:
    return reduce(lambda acc, stage: stage.transform(acc), stages, blocks)


class ReducerFitter:
    """Fits reducers on aligned data: feature selectors on labelled rows, projections on all rows.

    Feature scores are cached and PCA is fitted once with ``max_components``, so a search over sizes
    recomputes neither. With ``exact_sizes``, requesting more components than there are rows or
    features raises an error instead of returning fewer components.
    """

    def __init__(
        self,
        pool: Blocks,
        train: Blocks,
        max_components: int = 0,
        exact_sizes: bool = False,
    ):
        self._pool, self._train = pool, train
        self._max_components = max_components
        self._exact_sizes = exact_sizes
        self._remembered: dict[Hashable, object] = {}

    def fit(self, recipe: Recipe) -> tuple[Stage, ...]:
        stages = self.fit_selection(recipe)
        n_components = recipe.n_components
        if recipe.dim_method in ("none", "baseline_select"):
            return stages
        if recipe.dim_method == "umap":
            return *stages, UmapLearner(n_components, seed=recipe.seed).fit(
                apply_stages(stages, self._train)
            )

        pool = self._once(
            ("selected", recipe.selection_key), lambda: apply_stages(stages, self._pool)
        )
        for shape in pool.shapes.values():
            if self._exact_sizes and n_components > min(shape.n_rows, shape.width):
                raise FitError(
                    f"{n_components} components cannot be had from {shape.n_rows} rows of {shape.width} features"
                )
        if recipe.dim_method == "fa":
            return *stages, fit_factors(pool, n_components)
        max_components = max(n_components, self._max_components)
        pca = self._once(
            ("axes", max_components, recipe.selection_key),
            lambda: fit_pca(pool, max_components, recipe.seed),
        )
        return *stages, PerFitTransform(
            {
                fit_id: projection.first(n_components)
                for fit_id, projection in pca.functions.items()
            }
        )

    def fit_selection(self, recipe: Recipe) -> tuple[PerFitTransform, ...]:
        """Fit the pre-projection stages. Blended selection orders by score; F-score selection keeps feature order."""
        if recipe.dim_method in ("none", "pca"):
            return ()
        if recipe.dim_method == "ensemble_spca":
            blended = recipe.blended_scorer.score(self._train, self._remembered)
            for fit_id, scores in blended.items():
                log.debug(
                    "Selection %d: cutoff %.4f, scorers' support %s",
                    fit_id,
                    *scores.support(recipe.spca_k),
                )
            selectors = {
                fit_id: FeatureSubset(selection.best(scores.final, recipe.spca_k))
                for fit_id, scores in blended.items()
            }
            return (PerFitTransform(selectors),)
        is_polynomial = recipe.dim_method == "poly_pca"
        k = POLYNOMIAL_INPUTS if is_polynomial else recipe.spca_k
        f_scores = self._once(
            "f", lambda: selection.f_scores(self._train, self._train.width)
        )
        selector = PerFitTransform(
            {
                fit_id: FeatureSubset(np.sort(selection.best(scores, k)))
                for fit_id, scores in f_scores.items()
            }
        )
        return (
            (selector, PerFitTransform(dict.fromkeys(f_scores, QuadraticFeatures())))
            if is_polynomial
            else (selector,)
        )

    def _once(self, key: Hashable, compute: Callable[[], T]) -> T:
        if key not in self._remembered:
            self._remembered[key] = compute()
        return self._remembered[key]


@contextmanager
def classifier_inputs(
    recipe: Recipe, stages: Sequence[Stage], train: Blocks
) -> Iterator[Blocks]:
    """Yield the reduced rows. Only projections are cached, since selections are as cheap to recompute as to read."""
    reduced = apply_stages(stages, train)
    if recipe.dim_method in ("none", "baseline_select"):
        yield reduced
    else:
        with reduced.cached() as cached:
            yield cached


def timed(call: Callable[..., T], *arguments: object) -> tuple[T, float]:
    """Run ``call`` and return its result and the elapsed time in seconds."""
    start_time = time.monotonic()
    return call(*arguments), time.monotonic() - start_time


def fit_classifiers(
    train: Blocks, recipes: Sequence[Recipe]
) -> list[tuple[Scorer, float]]:
    """Return each recipe's classifier and fit time in seconds. Learners are deduplicated and fitted concurrently."""
    all_row_subsets = full_subsets(train)
    stacking_learners = {
        recipe.learner(name)
        for recipe in recipes
        if recipe.clf_method == "stacking"
        for name in recipe.voters
    }
    stacking_subsets = (
        committees.stacking_subsets(train) if stacking_learners else all_row_subsets
    )
    learners = list(
        dict.fromkeys(
            recipe.learner(name) for recipe in recipes for name in recipe.members
        )
    )
    calls = [
        partial(
            timed,
            learner.fit,
            train,
            stacking_subsets if learner in stacking_learners else all_row_subsets,
        )
        for learner in learners
    ]
    fitted = dict(zip(learners, runtime.run_concurrently(train.spark, calls)))

    def build_classifier(recipe: Recipe) -> Scorer:
        members = {name: fitted[recipe.learner(name)][0] for name in recipe.members}
        if recipe.clf_method == "stacking":
            return committees.stacking(train, stacking_subsets, members)
        full_models = {name: models[0] for name, models in members.items()}
        if recipe.clf_method == "voting":
            return committees.voting(train, full_models, recipe.voting_weights)
        return full_models[recipe.clf_method]

    def build_with_timing(recipe: Recipe) -> tuple[Scorer, float]:
        classifier, seconds = timed(build_classifier, recipe)
        return classifier, seconds + max(
            fitted[recipe.learner(name)][1] for name in recipe.members
        )

    return list(map(build_with_timing, recipes))
