"""Train a model on labelled rows aligned with unlabelled rows from the target (cross) domain.

The constant-feature filter, scaler and projection are fitted on both domains so that they share one scale.
The supervised stages (selector, classifier, threshold) are fitted on the training rows only.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shiftwise import runtime
from shiftwise.errors import DirtyDataError
from shiftwise.functions.arrays import signed_log1p
from shiftwise.operators import feature_stats
from shiftwise.operators.alignment import fit_coral, fit_scaler
from shiftwise.operators.blocks import DEFAULT_FIT_ID, UNLABELLED, Blocks
from shiftwise.operators.committees import Ensemble
from shiftwise.operators.subsets import Scorer, full_subsets
from shiftwise.operators.thresholds import prior_threshold, sweep_thresholds
from shiftwise.plans.model import Model, Preprocessor
from shiftwise.plans.recipe import Recipe
from shiftwise.plans.stages import (
    ReducerFitter,
    apply_stages,
    classifier_inputs,
    fit_classifiers,
)
from shiftwise.plans.validation import (
    cross_validate,
    predict_out_of_fold,
    summarize_cross_validation,
)
from shiftwise.sources import sinks
from shiftwise.sources.samples import ALL_SPLITS, POOLED_SPLITS, TRAIN, Samples


@dataclass(frozen=True)
class AlignedPool:
    """The valid training and cross-domain rows after alignment, and the preprocessor that aligned them."""

    preparation: Preprocessor
    rows: Blocks

    @cached_property
    def train(self) -> Blocks:
        return self.rows.labelled()

    def reducers(self) -> ReducerFitter:
        return ReducerFitter(self.rows, self.train)


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model and its training report."""

    model: Model
    report: dict


def build_signed_log_pool(samples: Samples) -> Blocks:
    """Apply the signed log to the valid training and cross-domain rows, masking labels outside the train split."""
    label = (
        F.when(F.col("split") == TRAIN, F.col("label"))
        .otherwise(UNLABELLED)
        .alias("label")
    )
    valid_df = (
        samples.only(*POOLED_SPLITS).usable().select("sample_id", label, "features")
    )
    return Blocks.for_many_scans(valid_df, ["sample_id", "label"]).map_features(
        signed_log1p
    )


@contextmanager
def aligned_pool(samples: Samples) -> Iterator[AlignedPool]:
    """Apply the signed log, drop constant features and standardize across both domains. Rows are cached until exit."""
    with build_signed_log_pool(samples).cached() as log_pool:
        scaler = fit_scaler(log_pool)
        yield AlignedPool(
            Preprocessor(samples.feature_names, scaler), scaler.transform(log_pool)
        )


def fit_preprocessor(samples: Samples, recipe: Recipe) -> Preprocessor:
    """Fit the alignment and the recipe's reducer, without a classifier."""
    with aligned_pool(samples) as pool:
        return replace(pool.preparation, reducer=pool.reducers().fit(recipe))


def fit_model(samples: Samples, recipe: Recipe = Recipe()) -> TrainingResult:
    """Fit every stage and the threshold. Raises ``FitError`` unless the training rows contain both classes."""
    with aligned_pool(samples) as pool:
        full_subsets(pool.train)
        reducer = train_stages = pool.reducers().fit(recipe)
        if recipe.coral:
            shared_stage, recolouring = fit_coral(apply_stages(reducer, pool.rows))
            reducer, train_stages = (*reducer, shared_stage), (
                *reducer,
                shared_stage,
                recolouring,
            )
        with classifier_inputs(recipe, train_stages, pool.train) as train_blocks:
            [(classifier, _)] = fit_classifiers(train_blocks, [recipe])
            report = _choose_threshold(samples, recipe, train_blocks, classifier)
    if isinstance(classifier, Ensemble):
        report["voter_weights"] = classifier.voter_weights()
    return TrainingResult(
        Model(
            replace(pool.preparation, reducer=reducer), classifier, report["threshold"]
        ),
        report,
    )


def train(
    samples: Samples,
    model_dir: str,
    recipe: Recipe = Recipe(),
    strict: bool = False,
    validate: bool = False,
) -> TrainingResult:
    """Run the training job: check the input, fit the model and save it to ``model_dir`` with a report.

    Invalid rows are counted and quarantined in ``model_dir``; with ``strict`` they raise an error. ``validate``
    adds leakage-free cross-validated accuracy and AUC to the report, at the cost of 50 additional fits.
    """
    spark = samples.rows.sparkSession
    pooled = samples.only(*POOLED_SPLITS)
    if validate:
        recipe.require_validatable()
    if strict:
        feature_stats.check_finite(samples.rows, ALL_SPLITS, samples.width, strict=True)
        if n_invalid := samples.unusable().count():
            raise DirtyDataError(
                f"{n_invalid} rows have a label other than 0 and 1, or too many features"
            )

    result, invalid_counts, variances = runtime.run_concurrently(
        spark,
        [
            lambda: fit_model(pooled, recipe),
            lambda: set_aside(samples, model_dir),
            lambda: feature_stats.variance_range(
                feature_stats.variances(pooled.usable(), samples.width)
            ),
        ],
    )
    result.model.save(spark, model_dir)
    n_kept_features = len(result.model.preparation.kept_features)
    report = {
        "unusable_rows": invalid_counts,
        "n_features": samples.width,
        "n_kept_features": n_kept_features,
    }
    report |= variances | result.report
    if validate:
        report["validation"] = summarize_cross_validation(
            cross_validate(samples.only(TRAIN).usable(), recipe)
        )
    sinks.write_report(spark, model_dir, "training_report", report)
    return TrainingResult(result.model, report)


def set_aside(samples: Samples, out_dir: str) -> dict[str, int]:
    """Quarantine invalid rows in the ``set_aside`` table under ``out_dir`` and return their counts by reason."""
    observation = Observation()
    count_exprs = [
        F.count_if(F.col("reason") == reason).alias(reason)
        for reason in ("bad_feature", "bad_label")
    ]
    sinks.write_table(
        samples.unusable().observe(observation, *count_exprs), out_dir, "set_aside"
    )
    return dict(observation.get)


def _choose_threshold(
    samples: Samples, recipe: Recipe, train_blocks: Blocks, classifier: Scorer
) -> dict:
    shape = train_blocks.shapes[DEFAULT_FIT_ID]
    report = {
        "n_train_rows": shape.n_rows,
        "positive_share": shape.class_sizes[1] / shape.n_rows,
    }
    if recipe.threshold == "balanced_accuracy":
        best = sweep_thresholds(
            predict_out_of_fold(samples.only(TRAIN).usable(), recipe), ["repeat_no"]
        ).first()
        return report | {
            "threshold": best.threshold,
            "balanced_accuracy": best.balanced_accuracy,
        }
    if recipe.threshold != "prior":
        return report | {"threshold": float(recipe.threshold)}
    with classifier.score(train_blocks, "probability").map_features(
        lambda x: x[:, :0]
    ).cached() as scored:
        threshold = prior_threshold(scored, shape.class_sizes)
        positive_counts = scored.aggregate(
            lambda block, _: int(np.sum(block.column("probability") >= threshold))
        )
    return report | {
        "threshold": threshold,
        "predicted_share": positive_counts[DEFAULT_FIT_ID] / shape.n_rows,
    }
