"""Tests for approximate per-run metrics and per-group models computed from the experiment logs."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from shiftwise.operators import group_models, metrics, thresholds
from shiftwise.queries import experiments
from tests import brute

VOTES = list(experiments.VOTE_COLUMNS)


@pytest.fixture(scope="module")
def runs(data_dir):
    log = pd.read_parquet(f"{data_dir}/score_log.parquet").drop_duplicates("score_id")
    valid = log[log["label"].isin([0, 1]) & log["probability"].between(0, 1)]
    return {
        run: (rows["probability"].to_numpy(), rows["label"].to_numpy(int))
        for run, rows in valid.groupby("run_id")
    }


@pytest.fixture(scope="module")
def examples(data_dir):
    table = pd.read_parquet(f"{data_dir}/voter_scores.parquet")
    return table[table["label"].isin([0, 1])].astype({"label": int})


@pytest.fixture(params=["broadcast models", "shuffled models"])
def either_join(request, monkeypatch):
    if request.param == "shuffled models":
        monkeypatch.setattr(group_models, "MAX_BROADCAST_MODELS", 0)


def test_approx_auc_is_within_error_bound(spark, data_dir, runs):
    result = experiments.approx_roc_auc(spark, data_dir).collect()
    assert sorted(row.run_id for row in result) == sorted(runs)
    for row in result:
        scores, y = runs[row.run_id]
        assert (row.n_positive, row.n_negative) == (y.sum(), len(y) - y.sum())
        assert row.auc_estimate == (
            pytest.approx(brute.auc(scores, y), abs=0.002) if np.ptp(y) else None
        )


def test_approx_threshold_is_within_rank_error_bound(spark, data_dir, runs):
    result = experiments.approx_prior_threshold(spark, data_dir).collect()
    assert sorted(row.run_id for row in result) == sorted(runs)
    for row in result:
        (scores, y), tolerance = runs[row.run_id], 0.001 * row.n_rows + 1
        assert (row.n_rows, row.n_positive) == (
            len(y),
            y.sum(),
        ) and scores.min() <= row.threshold <= scores.max()
        assert (
            np.sum(scores > row.threshold) - tolerance
            <= y.sum()
            <= np.sum(scores >= row.threshold) + tolerance
        )


def test_estimates_stay_accurate_after_sketch_compression(spark):
    labels_df = spark.range(0, 400_000, 1, 4).selectExpr(
        "0 AS run", "int(rand(1) < 0.3) AS label"
    )
    scores_df = labels_df.selectExpr(
        "*", "1 - pow(rand(2), 4 + 4 * label) * 1e-6 AS probability"
    )
    table = scores_df.toArrow()
    p = table["probability"].to_numpy()
    y = table["label"].to_numpy().astype(int)
    assert metrics.estimate_auc(
        scores_df, ["run"]
    ).first().auc_estimate == pytest.approx(brute.auc(p, y), abs=0.002)
    assert (
        abs(
            np.sum(
                p
                >= thresholds.estimate_prior_thresholds(scores_df, ["run"])
                .first()
                .threshold
            )
            - y.sum()
        )
        <= 401
    )


@pytest.mark.parametrize(
    "scores, threshold, n_predicted",
    [
        ([0.1, 0.2, 0.3, 0.6, 0.5, 0.9], 8 / 15, 2),
        ([0.1, 0.2, 0.4, 0.4, 0.4, 0.9], 0.4, 4),
    ],
)
def test_ties_get_half_auc_credit_and_can_exceed_prior_rate(
    spark, many_partitions, scores, threshold, n_predicted
):
    df = spark.createDataFrame(
        zip([1] * 6, [0, 0, 0, 0, 1, 1], scores),
        "run int, label int, probability double",
    )
    result = thresholds.prior_thresholds(df, ["run"]).first()
    assert (result.threshold, result.predicted_rate) == pytest.approx(
        (threshold, n_predicted / 6)
    )
    assert metrics.ranking_metrics(df, ["run"]).first().auc == 0.875


def test_sigmoid_calibration_matches_reference_per_group(
    spark, data_dir, examples, either_join
):
    expected = [
        (
            *key,
            rows.label.sum(),
            (1 - rows.label).sum(),
            *-brute.fit_platt_scaling(rows.margin.to_numpy(), rows.label.to_numpy()),
        )
        for key, rows in examples[np.isfinite(examples["margin"])].groupby(
            ["run_id", "fold"]
        )
    ]
    result = brute.ordered(
        experiments.sigmoid_calibration(spark, data_dir), "run_id", "fold"
    )
    assert_allclose(result, expected, rtol=0, atol=1e-8)


def test_meta_weights_match_reference_per_run(spark, data_dir, examples, either_join):
    valid = examples[(examples[VOTES].ge(0) & examples[VOTES].le(1)).all(axis=1)]
    expected = [
        (
            run,
            len(rows),
            *brute.fit_blender(rows[VOTES].to_numpy(), rows["label"].to_numpy()),
        )
        for run, rows in valid.groupby("run_id")
        if rows["label"].nunique() == 2
    ]
    assert_allclose(
        brute.ordered(experiments.meta_weights(spark, data_dir), "run_id"),
        expected,
        0,
        1e-6,
    )
