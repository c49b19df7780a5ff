"""Leakage-free cross-validation: every stage is refitted per fold, using only that fold's training rows.

Validation never uses cross-domain data, so it evaluates a recipe without pooled alignment and without
the final threshold. Accuracy treats probabilities above 0.5 as positive predictions.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise import runtime
from shiftwise.functions.arrays import signed_log1p
from shiftwise.operators.alignment import fit_scaler
from shiftwise.operators.folds import FoldBatch, FoldConfig, fold_batches
from shiftwise.operators.metrics import ranking_metrics, summarize_folds
from shiftwise.operators.subsets import full_subsets
from shiftwise.plans.recipe import Recipe
from shiftwise.plans.stages import (
    ReducerFitter,
    Stage,
    apply_stages,
    classifier_inputs,
    fit_classifiers,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CrossValidator:
    """Scores held-out rows for multiple recipes using the same folds."""

    batches: Sequence[FoldBatch]
    align: bool = True
    max_components: int = 0
    exact_sizes: bool = False

    def fit_reducer(self, recipe: Recipe) -> list[tuple[Stage, ...]]:
        """Fit the recipe's dimensionality reduction stages for each batch of folds."""
        return [fitter.fit(recipe) for fitter in self._reducers]

    def held_out_scores(
        self, reducer: Sequence[tuple[Stage, ...]], recipes: Mapping[int, Recipe]
    ) -> tuple[DataFrame, dict[int, float]]:
        """Return held-out scores and classifier fit times, in seconds, for recipes that share ``reducer``.

        The score columns are ``cell_no``, ``fit``, ``sample_id``, ``label`` and ``probability``.
        """
        score_dfs = []
        first_recipe = next(iter(recipes.values()))
        fit_seconds = dict.fromkeys(recipes, 0.0)
        score_structs = [
            F.struct(F.lit(n).alias("cell_no"), F.col(f"cell{n}").alias("probability"))
            for n in recipes
        ]
        for batch, stages in zip(self._aligned, reducer):
            with runtime.scratch():
                with classifier_inputs(first_recipe, stages, batch.train) as train:
                    classifiers = dict(
                        zip(recipes, fit_classifiers(train, list(recipes.values())))
                    )
                scored = apply_stages(stages, batch.held_out)
                for cell_no, (classifier, elapsed) in classifiers.items():
                    scored = classifier.score(scored, f"cell{cell_no}")
                    fit_seconds[cell_no] += elapsed
                batch_df = scored.to_rows(features=False).select(
                    "fit", "sample_id", "label", F.inline(F.array(score_structs))
                )
                score_dfs.append(runtime.checkpoint_and_release(batch_df))
        return reduce(DataFrame.union, score_dfs), fit_seconds

    @cached_property
    def _aligned(self) -> Sequence[FoldBatch]:
        for batch in self.batches:
            full_subsets(batch.train)
        if not self.align:
            return self.batches
        scalers = [fit_scaler(batch.train) for batch in self.batches]
        return [
            FoldBatch(s.transform(b.train), s.transform(b.held_out))
            for s, b in zip(scalers, self.batches)
        ]

    @cached_property
    def _reducers(self) -> list[ReducerFitter]:
        return [
            ReducerFitter(b.train, b.train, self.max_components, self.exact_sizes)
            for b in self._aligned
        ]


@contextmanager
def validator(
    rows: DataFrame, folding: FoldConfig, align: bool = True, **options
) -> Iterator[CrossValidator]:
    """Yield a ``CrossValidator`` over valid labelled ``rows``. Pass ``align=False`` if they are already preprocessed."""
    with fold_batches(rows, folding, signed_log1p if align else lambda x: x) as batches:
        yield CrossValidator(batches, align, **options)


def predict_out_of_fold(
    rows: DataFrame,
    recipe: Recipe,
    folding: FoldConfig | None = None,
    align: bool = True,
) -> DataFrame:
    """Return each row's ``fold`` and out-of-fold ``probability`` for every repeat (one by default)."""
    recipe.require_validatable()
    folding = folding or FoldConfig(n_repeats=1, seed=recipe.seed)
    with validator(rows, folding, align) as cv:
        scores_df, _ = cv.held_out_scores(cv.fit_reducer(recipe), {0: recipe})
    return scores_df.withColumns(folding.of_fit("fit")).select(
        "repeat_no", "fold", "sample_id", "label", "probability"
    )


def cross_validate(
    rows: DataFrame,
    recipe: Recipe,
    folding: FoldConfig | None = None,
    align: bool = True,
) -> DataFrame:
    """Return held-out ``n_rows``, ``n_positive``, ``accuracy`` and ``auc`` per repeat and fold, and log a summary."""
    folding = folding or FoldConfig(seed=recipe.seed)
    join_keys = ["repeat_no", "fold"]
    metrics_df = ranking_metrics(
        predict_out_of_fold(rows, recipe, folding, align), join_keys
    )
    folds_df = (
        rows.sparkSession.range(folding.n_fits)
        .withColumns(folding.of_fit("id"))
        .join(metrics_df, join_keys, "left")
    )
    n_rows = F.zeroifnull(F.col("n_positive") + F.col("n_negative"))
    count_cols = n_rows.alias("n_rows"), F.zeroifnull("n_positive").alias("n_positive")
    result_df = runtime.checkpoint(
        folds_df.select(*join_keys, *count_cols, "accuracy", "auc")
    )
    log.info(
        "Validation of %s and %s: %s",
        recipe.dim_method,
        recipe.clf_method,
        summarize_cross_validation(result_df),
    )
    return result_df


def summarize_cross_validation(folds_df: DataFrame) -> dict:
    """Return the mean and twice the population standard deviation of accuracy and AUC across folds."""
    return summarize_folds(folds_df).first().asDict()
