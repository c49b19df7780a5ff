"""Test each classifier against a reference implementation or, if it is randomized, on held-out accuracy."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from shiftwise.errors import FitError
from shiftwise.operators.boosting import BoostingLearner
from shiftwise.operators.forest import ForestLearner
from shiftwise.plans.recipe import Recipe
from shiftwise.plans.training import fit_model
from shiftwise.sources.samples import Samples, positional_names
from tests import brute, made_up

KEYS = ("split", "sample_id")


def assert_duplicates_score_equally(rows, probabilities):
    _, group_ids = np.unique(rows.x + 0.0, axis=0, return_inverse=True)
    assert group_ids.max() + 1 < len(group_ids)
    assert pd.Series(probabilities).groupby(group_ids).nunique().max() == 1


def assert_learned(rows, probabilities):
    z = rows.aligned()
    baseline_scores = z @ (z[rows.y == 1].mean(axis=0) - z[rows.y == 0].mean(axis=0))
    assert probabilities.between(0, 1).all()
    assert brute.auc(probabilities[rows.train], rows.y[rows.train]) >= 0.78
    for split in set(rows.split):
        assert (
            np.corrcoef(
                probabilities[rows.split == split], baseline_scores[rows.split == split]
            )[0, 1]
            >= 0.5
        )
    assert_duplicates_score_equally(rows, probabilities)


def fit_and_score(spark, x, y, x_test, recipe):
    trained = fit_model(
        Samples(made_up.frame(spark, x, y), positional_names(x.shape[1])), recipe
    )
    scored_df = trained.model.transform(
        made_up.frame(spark, x_test, np.zeros(len(x_test)))
    )
    return trained.report, brute.ordered(scored_df, "sample_id")


def test_stacking_fits_meta_learner_on_out_of_fold_predictions(spark):
    x, y = made_up.planted(150, 4)
    z = brute.align(x, slice(None))
    folds = brute.assign_inner_folds(y, 5)
    voters = (brute.svm_calib, brute.gnb, brute.knn)
    oof_scores = np.empty((len(y), 3))
    for val_mask in (folds == fold for fold in range(5)):
        oof_scores[val_mask] = np.column_stack(
            [voter(z[~val_mask], y[~val_mask], z[val_mask]) for voter in voters]
        )
    weights = brute.fit_blender(oof_scores, y)

    report, result = fit_and_score(
        spark, x, y, x, Recipe("none", "stacking", "svm_calib, gnb, knn", threshold=0.5)
    )
    assert_allclose(list(report["voter_weights"].values()), weights[:3], atol=1e-6)
    meta_features = brute.add_intercept_column(
        np.column_stack([voter(z, y, z) for voter in voters])
    )
    assert_allclose(
        result["probability"], brute.sigmoid(meta_features @ weights), atol=1e-7
    )


def test_voting_honours_weights(spark):
    x, y = made_up.planted(60, 4)
    _, result = fit_and_score(
        spark,
        x,
        y,
        x,
        Recipe("none", "voting", "lr,gnb", voting_weights="1,3", threshold=0.5),
    )
    assert_allclose(
        result["probability"],
        (result["probability_lr"] + 3 * result["probability_gnb"]) / 4,
    )


@pytest.mark.parametrize(
    "learner",
    [
        ForestLearner(n_trees=60),
        BoostingLearner(n_trees=30, rate=0.5, feature_share=1.0),
    ],
)
def test_tree_ensembles_generalize_on_xor_interaction(spark, learner):
    x, _ = made_up.planted(2000, 4)
    y = ((x[:, 0] > 0.3) ^ (x[:, 1] > -0.3)).astype(int)
    recipe = Recipe("none", "trees", learners={"trees": learner}, threshold=0.5)
    _, result = fit_and_score(spark, x[:1500], y[:1500], x[1500:], recipe)
    assert np.mean(result["prediction"] == y[1500:]) > 0.95


def test_single_class_training_data_is_rejected(spark):
    x, _ = made_up.planted(20, 4)
    with pytest.raises(FitError, match="both classes"):
        fit_and_score(spark, x, np.ones(20), x, Recipe())


@pytest.mark.parametrize(
    "settings, message",
    [
        ({"dim_method": "tsne"}, "Unknown reducer"),
        ({"clf_method": "mlp"}, "Unknown classifier"),
        ({"voters": "lr,mlp"}, "Unknown voter"),
        ({"voters": "lr,stacking"}, "cannot be one itself"),
        ({"voters": "lr,lr"}, "none twice"),
        ({"voting_weights": "1,2"}, "one non-negative weight per voter"),
        ({"threshold": "f1"}, "Unknown threshold rule"),
        ({"spca_k": 0}, "must be positive"),
    ],
)
def test_invalid_recipes_are_rejected(settings, message):
    with pytest.raises(ValueError, match=message):
        Recipe(**settings)
