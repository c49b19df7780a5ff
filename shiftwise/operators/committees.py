"""Ensemble classifiers: soft voting, and stacking on out-of-fold probabilities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np

from shiftwise.operators.blocks import Block, Blocks, PerFitTransform
from shiftwise.operators.linear import LogisticModel, LogisticLearner
from shiftwise.operators.newton import Objective
from shiftwise.operators.subsets import (
    Learner,
    Scorer,
    Subset,
    Subsets,
    split_inner_folds,
    index_subsets,
    full_subsets,
)

STACKING_FOLDS = 5
META_LEARNER_OBJECTIVE = Objective(l1=0.5, l2=0.5)


@dataclass(frozen=True)
class WeightedMean:
    weights: np.ndarray

    def __call__(self, probabilities: np.ndarray) -> np.ndarray:
        return (probabilities * self.weights).sum(axis=1) / self.weights.sum()


@dataclass(frozen=True)
class Ensemble:
    """Fitted base models and the function that blends their probabilities."""

    voters: dict[str, Scorer]
    blend: PerFitTransform

    def score(self, blocks: Blocks, output_col: str) -> Blocks:
        """Append the blended probability as ``output_col`` and each base model's as ``<output_col>_<model_name>``."""
        columns = [f"{output_col}_{model}" for model in self.voters]
        for column, model in zip(columns, self.voters.values()):
            blocks = model.score(blocks, column)
        return blocks.with_column(
            output_col,
            self.blend.functions,
            lambda block, blend: blend(_stack_columns(block, columns)),
        )

    def voter_weights(self) -> dict[str, float]:
        """Return the weight of each base model in an ensemble that has a single fit."""
        blend = self.blend.only
        weights = (
            blend.margin.weights
            if isinstance(blend, LogisticModel)
            else blend.weights / blend.weights.sum()
        )
        return dict(zip(self.voters, weights.tolist()))


def voting(
    train: Blocks,
    base_models: Mapping[str, Scorer],
    weights: Sequence[float] | None = None,
) -> Ensemble:
    """Build an ensemble that averages the base models' probabilities, equally unless ``weights`` are given."""
    mean = WeightedMean(
        np.ones(len(base_models)) if weights is None else np.array(weights, float)
    )
    return Ensemble(dict(base_models), PerFitTransform(dict.fromkeys(train.fits, mean)))


@dataclass(frozen=True)
class VotingLearner:
    """An equally weighted soft-voting learner that can be nested in another ensemble."""

    members: tuple[tuple[str, Learner], ...]

    def fit(self, train: Blocks, subsets: Subsets) -> list[Ensemble]:
        fitted_models = {
            name: learner.fit(train, subsets) for name, learner in self.members
        }
        return [
            voting(train, dict(zip(fitted_models, models)))
            for models in zip(*fitted_models.values())
        ]


def stacking_subsets(train: Blocks) -> dict[int, list[Subset]]:
    """Return the base models' training subsets: all rows, followed by the training split of each inner fold."""
    full_by_fit = full_subsets(train)
    folds = split_inner_folds(train, index_subsets(full_by_fit), STACKING_FOLDS)
    return {
        fit_id: [*full_by_fit[fit_id], *(fold.rest for fold in folds[fit_id, 0])]
        for fit_id in full_by_fit
    }


def stacking(
    train: Blocks, subsets: Subsets, base_models: Mapping[str, Sequence[Scorer]]
) -> Ensemble:
    """Fit a meta-learner on the out-of-fold predictions of base models trained on ``stacking_subsets``."""
    columns = {
        name: [f"{name}_{fold}" for fold in range(STACKING_FOLDS)]
        for name in base_models
    }
    scored = train
    for name, (_, *fold_models) in base_models.items():
        for column, model in zip(columns[name], fold_models):
            scored = model.score(scored, column)

    def select_oof_predictions(block: Block, fit_subsets: Sequence[Subset]) -> Block:
        held_out_mask = np.column_stack(
            [~train_subset.mask(block) for train_subset in fit_subsets[1:]]
        )
        return replace(
            block,
            x=np.column_stack(
                [
                    _stack_columns(block, names)[held_out_mask]
                    for names in columns.values()
                ]
            ),
        )

    with scored.map_with(subsets, select_oof_predictions).cached() as oof_predictions:
        (meta_model,) = LogisticLearner(META_LEARNER_OBJECTIVE).fit(
            oof_predictions, full_subsets(oof_predictions)
        )
    return Ensemble(
        {name: models[0] for name, models in base_models.items()}, meta_model
    )


def _stack_columns(block: Block, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([block.column(name) for name in columns])
