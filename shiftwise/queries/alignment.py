"""Queries that align the labelled source domain with the shifted target domain and measure the effect."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise import runtime
from shiftwise.errors import FitError
from shiftwise.functions import columns
from shiftwise.operators import feature_stats
from shiftwise.operators.alignment import (
    FeatureSubset,
    domain_moments,
    fit_coral,
    fit_scaler,
)
from shiftwise.operators.blocks import Blocks
from shiftwise.plans.recipe import Recipe
from shiftwise.plans.training import (
    aligned_pool,
    fit_model,
    fit_preprocessor,
    set_aside,
)
from shiftwise.queries.tables import (
    FEATURES,
    BASELINE_LOGISTIC,
    WIDE_WIDTH,
    explode_features,
    read_narrow_samples,
    wide,
)
from shiftwise.sources import sinks
from shiftwise.sources.artefacts import save_artefacts
from shiftwise.sources.samples import (
    ALL_SPLITS,
    CROSS_DOMAIN,
    IN_DOMAIN,
    POOLED_SPLITS,
    SAMPLE_KEYS,
    TRAIN,
)


def drop_constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and reindex the wide features that are non-constant in the pooled domains, and save that subset."""
    pooled_df = wide(spark, data_dir, *POOLED_SPLITS).rows
    keep_mask, varies_in_train = feature_stats.variation(
        pooled_df, WIDE_WIDTH, F.col("split") == TRAIN
    )
    if not keep_mask.any():
        raise FitError("Every feature is constant")
    save_artefacts(
        spark,
        runtime.new_folder(spark, "kept-features"),
        {"kept_features": FeatureSubset(np.flatnonzero(keep_mask))},
    )
    new_idx = pa.array(np.cumsum(keep_mask) - 1, mask=~keep_mask)
    report = {
        "feature_idx": range(WIDE_WIDTH),
        "kept": keep_mask,
        "new_idx": new_idx,
        "varies_in_train": varies_in_train,
    }
    return runtime.create_small_dataframe(
        spark,
        report,
        "feature_idx int, kept boolean, new_idx int, varies_in_train boolean",
    )


def signed_log1p(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a sign-preserving log1p transform to every training feature value to compress long tails."""
    values_df = explode_features(
        read_narrow_samples(spark, data_dir, TRAIN).rows,
        ["sample_id"],
        FEATURES,
        "value",
    )
    return values_df.select(
        "sample_id", "feature", columns.signed_log1p(F.col("value")).alias("log_value")
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of the raw training and in-domain features using the training mean and standard deviation."""
    samples = read_narrow_samples(spark, data_dir, TRAIN, IN_DOMAIN)
    train_blocks = Blocks.from_rows(samples.only(TRAIN).finite().select("features"), ())
    scaler = fit_scaler(train_blocks, drop_constants=False).only
    values_df = samples.finite().select(
        *SAMPLE_KEYS, F.posexplode("features").alias("position", "value")
    )
    mean, std = (
        F.get(columns.double_literals(v), "position")
        for v in (scaler.mean, scaler.deviation)
    )
    z = (F.col("value") - mean) / std
    return values_df.select(
        *SAMPLE_KEYS,
        columns.name_at(FEATURES, "position").alias("feature"),
        z.alias("z"),
    )


def global_alignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize all valid rows using statistics pooled over both domains.

    Saves the statistics, and quarantines and counts invalid rows.
    """
    samples = read_narrow_samples(spark, data_dir, *ALL_SPLITS)
    output_path = out_dir or runtime.new_folder(spark, "alignment")
    preprocessor, invalid_counts = runtime.run_concurrently(
        spark,
        [
            lambda: fit_preprocessor(samples, Recipe("none")),
            lambda: set_aside(samples, output_path),
        ],
    )
    preprocessor.save(spark, output_path)
    report = {
        "unusable_rows": invalid_counts,
        "kept_features": preprocessor.kept_features,
    }
    sinks.write_report(spark, output_path, "alignment_report", report)
    aligned_df = preprocessor.transform(
        samples.usable().select(*SAMPLE_KEYS, "features")
    )
    return explode_features(aligned_df, SAMPLE_KEYS, preprocessor.kept_features, "z")


def domain_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wide feature's mean and standard deviation per domain after pooled alignment."""
    with aligned_pool(wide(spark, data_dir, *POOLED_SPLITS)) as pool:
        moments_by_domain = dict(zip(("train", "cross"), domain_moments(pool.rows)))
    report = {"feature_idx": pool.preparation.scaler.only.kept}
    for domain, moments in moments_by_domain.items():
        nulls = [None] * len(moments.mean)
        report[f"{domain}_mean"] = moments.mean if moments.count else nulls
        report[f"{domain}_std"] = moments.deviation if moments.count else nulls
    schema = "feature_idx int, train_mean double, train_std double, cross_mean double, cross_std double"
    return runtime.create_small_dataframe(spark, report, schema).withColumn(
        "mean_gap", F.col("cross_mean") - F.col("train_mean")
    )


def coral_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply CORAL to the aligned training rows so that they match the cross-domain covariance."""
    samples = read_narrow_samples(spark, data_dir, *POOLED_SPLITS)
    with aligned_pool(samples) as pool:
        shared_features, coral_transform = fit_coral(pool.rows)
    preprocessor = replace(pool.preparation, reducer=(shared_features, coral_transform))
    coral_df = preprocessor.transform(
        samples.only(TRAIN).usable().select(*SAMPLE_KEYS, "features")
    )
    feature_names = [
        preprocessor.kept_features[index] for index in shared_features.only.indices
    ]
    return explode_features(coral_df, ["sample_id"], feature_names, "coral_value")


def coral_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cross-domain samples with a logistic regression fitted on CORAL-aligned training rows."""
    samples = read_narrow_samples(spark, data_dir, *POOLED_SPLITS)
    model = fit_model(samples, replace(BASELINE_LOGISTIC, coral=True)).model
    scored_df = model.transform(samples.only(CROSS_DOMAIN).usable())
    return scored_df.select(
        "sample_id",
        "probability",
        F.lit(model.threshold).alias("threshold"),
        "prediction",
    )


def compare_alignment_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cross-domain samples using models trained with and without the unlabelled cross-domain rows."""
    samples = read_narrow_samples(spark, data_dir, *POOLED_SPLITS)
    recipe = Recipe("pca", "lr", n_components=8)
    pooled_model, source_model = runtime.run_concurrently(
        spark,
        [
            lambda: fit_model(samples, recipe).model,
            lambda: fit_model(samples.only(TRAIN), recipe).model,
        ],
    )
    cross_df = (
        samples.only(CROSS_DOMAIN)
        .usable()
        .select(*SAMPLE_KEYS, "features", F.col("features").alias("raw"))
    )
    scored_df = pooled_model.transform(cross_df).withColumnsRenamed(
        {"probability": "p_pooled", "prediction": "pred_pooled"}
    )
    comparison_df = source_model.transform(
        scored_df.withColumnRenamed("raw", "features")
    )
    comparison_df = comparison_df.withColumnsRenamed(
        {"probability": "p_source", "prediction": "pred_source"}
    )
    return comparison_df.select(
        "sample_id", "p_pooled", "p_source", "pred_pooled", "pred_source"
    )
