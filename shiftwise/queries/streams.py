"""Streaming queries that process all available input, then stop and return their persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftwise import runtime
from shiftwise.queries.tables import (
    FEATURES,
    read_narrow_samples,
    save_baseline_logistic,
)
from shiftwise.sources.samples import TRAIN, table_path
from shiftwise.streaming import arrivals, samples, scores


def stream_score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed in-domain samples with a saved model, appending each prediction exactly once."""
    path = table_path(data_dir, "in_domain_samples")
    out_dir = runtime.new_folder(spark, "stream")
    samples.score_stream(
        spark, path, save_baseline_logistic(spark, data_dir), out_dir
    ).awaitTermination()
    return arrivals.read_appended(spark, out_dir, "predictions")


def stream_finite_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted rows, rejected rows and invalid feature values per batch of cross-domain samples."""
    path = table_path(data_dir, "cross_domain_samples")
    out_dir = runtime.new_folder(spark, "stream")
    samples.guard_stream(spark, path, FEATURES, out_dir).awaitTermination()
    return samples.read_batch_error_counts(spark, out_dir)


def stream_alignment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the cross-domain samples and return the final pooled alignment statistics."""
    path = table_path(data_dir, "cross_domain_samples")
    out_dir = runtime.new_folder(spark, "stream")
    samples.track_alignment(
        read_narrow_samples(spark, data_dir, TRAIN), path, out_dir
    ).awaitTermination()
    return samples.read_alignment_statistics(spark, out_dir)


def stream_prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the score log and return daily score statistics per run."""
    out_dir = runtime.new_folder(spark, "stream")
    scores.track_daily_scores(
        spark, table_path(data_dir, "score_log"), out_dir
    ).awaitTermination()
    return scores.read_daily_scores(spark, out_dir)
