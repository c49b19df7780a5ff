"""Evaluation metrics for scored DataFrames with a binary (0/1) ``label`` and a ``probability`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions.columns import double_literals, population_stddev

# For accuracy, a probability strictly above this threshold counts as a positive prediction.
DEFAULT_THRESHOLD = 0.5


def accuracy(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``n_correct`` and ``accuracy`` per group."""
    n_correct = F.count_if(
        (F.col("probability") > DEFAULT_THRESHOLD) == (F.col("label") == 1)
    )
    counts_df = scores_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), n_correct.alias("n_correct")
    )
    return counts_df.withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))


def class_counts(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct value of ``keys``, collapsing tied rows into one."""
    return scores_df.groupBy(*keys).agg(
        F.sum("label").alias("positives"), F.sum(1 - F.col("label")).alias("negatives")
    )


def ranking_metrics(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_positive``, ``n_negative``, ``accuracy`` and the exact ``auc`` (null for a single class) per group.

    Range partitioning splits a skewed group into normal-sized slices. Pairs are counted within each slice
    and then across slices. A group has at most one slice per partition.
    """
    n_correct = F.when(
        F.col("probability") > DEFAULT_THRESHOLD, F.col("positives")
    ).otherwise(F.col("negatives"))
    counts_df = _count_by_probability(scores_df, keys).repartitionByRange(
        *keys, "probability"
    )
    counts_df = counts_df.withColumns(
        {"correct": n_correct, "slice": F.spark_partition_id()}
    )
    slices_df = _merge_partial_counts(
        counts_df, [*keys, "slice"], "probability", F.sum("correct").alias("correct")
    )
    groups_df = _merge_partial_counts(
        slices_df, keys, "slice", F.sum("correct").alias("correct")
    )
    return groups_df.select(
        *keys,
        F.col("positives").alias("n_positive"),
        F.col("negatives").alias("n_negative"),
        (F.col("correct") / (F.col("positives") + F.col("negatives"))).alias(
            "accuracy"
        ),
        _auc_from_counts().alias("auc"),
    )


def estimate_auc(
    scores_df: DataFrame, keys: Sequence[str], error: float = 0.002
) -> DataFrame:
    """Compute exact class counts and an ``auc_estimate`` within ``error`` per group, using only mergeable sketches.

    Each class is approximated by evenly spaced quantiles. This shifts its CDF by at most half a step plus
    the sketch error, even when scores are tied or clustered. The AUC error is bounded by the sum of these
    shifts over both classes.
    """
    n_quantiles = int(2 / error)
    quantile_levels = double_literals(
        (i + 0.5) / n_quantiles for i in range(n_quantiles)
    )
    scores_by_class = [
        F.when(F.col("label") == label, F.col("probability")) for label in (0, 1)
    ]
    sketches_df = scores_df.groupBy(*keys).agg(
        F.sum("label").alias("n_positive"),
        F.sum(1 - F.col("label")).alias("n_negative"),
        F.array(
            [
                F.percentile_approx(scores, quantile_levels, 10 * n_quantiles)
                for scores in scores_by_class
            ]
        ).alias("classes"),
    )
    group_cols = [*keys, "n_positive", "n_negative"]
    quantiles_df = sketches_df.select(
        *group_cols, F.posexplode("classes").alias("label", "quantiles")
    )
    counts_df = _count_by_probability(
        quantiles_df.withColumn("probability", F.explode("quantiles")), group_cols
    )
    return _merge_partial_counts(counts_df, group_cols, "probability").select(
        *group_cols, _auc_from_counts().alias("auc_estimate")
    )


def summarize_folds(folds_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the mean and twice the population standard deviation of ``accuracy`` and ``auc`` per group of folds."""
    return folds_df.groupBy(*keys).agg(
        F.count("accuracy").alias("n_folds"),
        F.avg("accuracy").alias("acc_mean"),
        (2 * population_stddev("accuracy")).alias("acc_spread"),
        F.count("auc").alias("n_auc_folds"),
        F.avg("auc").alias("auc_mean"),
        (2 * population_stddev("auc")).alias("auc_spread"),
    )


def summarize_predictions(
    predictions_df: DataFrame, keys: Sequence[str | Column]
) -> DataFrame:
    """Compute ``probability`` statistics and ``prediction`` counts per group. Also supports streaming DataFrames."""
    return predictions_df.groupBy(*keys).agg(
        F.count("probability").alias("n_rows"),
        F.avg("probability").alias("mean_probability"),
        population_stddev("probability").alias("std_probability"),
        F.count_if(F.col("prediction") == 1).alias("n_positive"),
        F.count_if(F.col("prediction") == 0).alias("n_negative"),
        F.avg("prediction").alias("positive_rate"),
    )


def _count_by_probability(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count classes per distinct probability. Half of the tied positive-negative pairs count as ``ordered``."""
    return class_counts(scores_df, [*keys, "probability"]).withColumn(
        "ordered", F.expr("positives / 2 * negatives")
    )


def _merge_partial_counts(
    partials_df: DataFrame, keys: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Merge each group's partial counts, adding the concordant pairs across them. Scores must increase with ``order_col``."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_pairs = F.col("positives").cast("double") * F.zeroifnull(
        F.sum("negatives").over(preceding_window)
    )
    sum_aggs = [
        F.sum(name).alias(name) for name in ("positives", "negatives", "ordered")
    ]
    return (
        partials_df.withColumn("ordered", F.col("ordered") + cross_pairs)
        .groupBy(*keys)
        .agg(*sum_aggs, *extra_aggs)
    )


def _auc_from_counts() -> Column:
    return F.try_divide(
        "ordered", F.col("positives").cast("double") * F.col("negatives")
    )
