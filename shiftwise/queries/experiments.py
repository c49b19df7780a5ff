"""Queries over experiment logs: scores, ensemble voter outputs and grid search attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise import runtime
from shiftwise.functions.columns import is_binary, is_finite, is_probability, soft_vote
from shiftwise.operators import group_models, groups, metrics, thresholds
from shiftwise.plans import results
from shiftwise.sources import sinks
from shiftwise.sources.logs import read_grid_attempts, read_valid_scores
from shiftwise.sources.samples import read_table

RUN_KEYS = ("run_id",)
FOLD_KEYS = ("run_id", "repeat_no", "fold")
VOTE_COLUMNS = ("p_lr", "p_svm", "p_boost")


def fold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of every logged held-out fold."""
    return metrics.accuracy(read_valid_scores(spark, data_dir, *FOLD_KEYS), FOLD_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact area under the ROC curve."""
    return metrics.ranking_metrics(
        read_valid_scores(spark, data_dir, *RUN_KEYS), RUN_KEYS
    ).drop("accuracy")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's AUC to within 0.002 without sorting its scores."""
    return metrics.estimate_auc(read_valid_scores(spark, data_dir, *RUN_KEYS), RUN_KEYS)


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's mean and two-sigma spread of accuracy and AUC across folds."""
    return metrics.summarize_folds(
        metrics.ranking_metrics(
            read_valid_scores(spark, data_dir, *FOLD_KEYS), FOLD_KEYS
        ),
        RUN_KEYS,
    )


def prior_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that matches each run's class prior, and the resulting predicted positive rate."""
    return thresholds.prior_thresholds(
        read_valid_scores(spark, data_dir, *RUN_KEYS), RUN_KEYS
    )


def approx_prior_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's prior-matching threshold to within 0.001 relative rank error, without sorting."""
    return thresholds.estimate_prior_thresholds(
        read_valid_scores(spark, data_dir, *RUN_KEYS), RUN_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes balanced accuracy for each run."""
    return thresholds.sweep_thresholds(
        read_valid_scores(spark, data_dir, *RUN_KEYS), RUN_KEYS
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that balance the two classes within each run."""
    labelled_df = read_table(spark, data_dir, "score_log").where(
        is_binary(F.col("label"))
    )
    return groups.with_balanced_weights(
        labelled_df.select("score_id", *RUN_KEYS, "label").distinct(),
        RUN_KEYS,
        "score_id",
    )


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid calibrator per run and fold that maps held-out margins to probabilities."""
    valid_df = read_table(spark, data_dir, "voter_scores").where(
        is_binary(F.col("label")) & is_finite(F.col("margin"))
    )
    return group_models.calibrate_groups(valid_df, [*RUN_KEYS, "fold"], "margin")


def weighted_soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each example's voter probabilities, both with equal weights and with the boosted voter's doubled."""
    vote_cols = [F.col(name) for name in VOTE_COLUMNS]
    ensemble_cols = soft_vote(vote_cols).alias("p_equal"), soft_vote(
        vote_cols, [1, 1, 2]
    ).alias("p_weighted")
    return read_table(spark, data_dir, "voter_scores").select(
        "example_id", *RUN_KEYS, *ensemble_cols
    )


def meta_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a stacking meta-learner on each run's voter probabilities and return its weights."""
    is_valid = is_binary(F.col("label")) & F.forall(
        F.array(*VOTE_COLUMNS), is_probability
    )
    models_df = group_models.fit_group_meta_learners(
        read_table(spark, data_dir, "voter_scores").where(is_valid),
        RUN_KEYS,
        VOTE_COLUMNS,
    )
    weight_cols = [
        F.col("weights")[i].alias(name)
        for i, name in enumerate(("w_lr", "w_svm", "w_boost"))
    ]
    return models_df.select(
        *RUN_KEYS,
        (F.col("n_negative") + F.col("n_positive")).alias("n_rows"),
        *weight_cols,
        "intercept",
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 successful attempts of every logged grid search."""
    output_cols = [
        "cell_no",
        "dim_method",
        "clf_method",
        "spca_k",
        "n_components",
        "auc_no_leak",
        "acc_no_leak",
    ]
    attempts_df = read_grid_attempts(
        spark, data_dir, "search_id", "returncode", *output_cols
    )
    return results.leaderboard(attempts_df).select(
        "search_id", "place", "attempt_id", *output_cols
    )


def export_grid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all logged attempts to CSV and read them back, preserving multi-line error text."""
    config_cols = [
        "search_id",
        "cell_no",
        "dim_method",
        "clf_method",
        "voters",
        "spca_k",
        "n_components",
        "random_state",
    ]
    result_cols = [*results.METRICS, "returncode", "duration_sec", "stderr_tail"]
    attempts_df = results.without_nan_metrics(
        read_grid_attempts(spark, data_dir, *config_cols, *result_cols)
    )
    path = sinks.write_csv(
        attempts_df, runtime.new_folder(spark, "export"), "grid_results"
    )
    return sinks.read_csv(spark, path, attempts_df.schema)


def upsert_grid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full log into a results table in three batches and return the latest attempt per grid cell."""
    table = results.current_results(spark, runtime.new_folder(spark, "grid-results"))
    attempts_df = results.without_nan_metrics(
        read_table(spark, data_dir, "grid_log")
    ).select(*table.schema.names)
    for batch_df in attempts_df.randomSplit([1.0, 1.0, 1.0], seed=42):
        table.merge(batch_df)
    return table.read()
