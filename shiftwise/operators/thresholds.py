"""Select a decision threshold that either matches the class prior or maximizes balanced accuracy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions.columns import double_literals
from shiftwise.operators.blocks import DEFAULT_FIT_ID, Block, Blocks
from shiftwise.operators.groups import hashed_salt, with_group_aggregates
from shiftwise.operators.metrics import class_counts
from shiftwise.operators.ranks import OrderStatistics, with_prefix_sums

# The sweep evaluates the thresholds 0.100, 0.101, ..., 0.900, expressed in thousandths.
SWEEP_STEPS = 1000
SWEEP_FIRST = 100
SWEEP_LAST = 900


def prior_thresholds(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's prior-matching ``threshold`` and the resulting predicted positive rate.

    The threshold aims to predict as many positives as there are rows labelled 1. It is interpolated from
    the ascending probabilities at the zero-based position ``(n - 1) * negatives / n``.
    """
    counts = class_counts(scores, [*keys, "probability"]).withColumn(
        "size", F.col("positives") + F.col("negatives")
    )
    ranked = with_prefix_sums(counts, keys, ["probability"], {"below": F.col("size")})
    totals = {
        "n_rows": (F.sum, F.col("size")),
        "n_positive": (F.sum, F.col("positives")),
    }
    ranked = with_group_aggregates(
        ranked, keys, hashed_salt(ranked, "probability"), totals
    )

    # The position equals (negatives - 1) + positives / n, so it lies between ranks negatives - 1 and negatives.
    n_rows = F.col("n_rows")
    n_negative = F.col("n_rows") - F.col("n_positive")
    boundary_rows = ranked.where(
        (F.col("below") <= n_negative) & (F.col("below") + F.col("size") >= n_negative)
    )
    lower = F.min("probability")
    upper = F.max("probability")
    positive_rate = F.col("n_positive") / n_rows
    threshold = F.least(lower + positive_rate * (upper - lower), upper)
    n_predicted = n_rows - F.when(threshold <= lower, F.min("below")).otherwise(
        F.max("below")
    )
    return (
        boundary_rows.groupBy(*keys, "n_rows", "n_positive")
        .agg(
            positive_rate.alias("positive_rate"),
            threshold.alias("threshold"),
            (n_predicted / n_rows).alias("predicted_rate"),
        )
        .drop("n_positive")
    )


def prior_threshold(scored: Blocks, class_sizes: tuple[int, int]) -> float:
    """Compute the same threshold as ``prior_thresholds`` from the ``probability`` column of one fit's labelled blocks."""
    negatives, positives = class_sizes
    bits = scored.iterate(
        {
            DEFAULT_FIT_ID: OrderStatistics.at(
                [negatives - 1, negatives], _probability_bits
            )
        }
    )
    lower, upper = np.array(bits[DEFAULT_FIT_ID], np.int64).view(np.float64)
    return float(
        min(lower + positives / (negatives + positives) * (upper - lower), upper)
    )


def estimate_prior_thresholds(
    scores: DataFrame, keys: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate each group's prior-matching ``threshold`` to within ``rank_error * n + 1`` ranks with one quantile sketch."""
    n_steps = int(1 / rank_error)
    quantile_levels = double_literals(step / n_steps for step in range(n_steps + 1))
    quantile_idx = F.floor(F.avg(1 - F.col("label")) * n_steps + 0.5).cast("int")
    return scores.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.sum("label").alias("n_positive"),
        F.get(
            F.percentile_approx("probability", quantile_levels, 10 * n_steps),
            quantile_idx,
        ).alias("threshold"),
    )


def sweep_thresholds(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the lowest candidate ``threshold`` that maximizes balanced accuracy for each group with both classes.

    Rows are pre-aggregated by the first candidate that classifies them as negative, so the window functions
    process at most one row per candidate.
    """
    probability = F.col("probability")
    nearest_step = F.floor(probability * SWEEP_STEPS + 0.5)
    first_step_above = nearest_step + (probability >= nearest_step / SWEEP_STEPS).cast(
        "int"
    )
    step = F.least(
        F.greatest(first_step_above, F.lit(SWEEP_FIRST)), F.lit(SWEEP_LAST + 1)
    )
    counts = class_counts(scores.withColumn("step", step), [*keys, "step"])

    # The confusion matrix changes only at steps where predictions turn negative, so evaluate just those and the first step.
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy("step")
    totals = counts.withColumns(
        {
            "n_positive": F.sum("positives").over(group_window),
            "n_negative": F.sum("negatives").over(group_window),
            "false_negatives": F.sum("positives").over(cumulative_window),
            "true_negatives": F.sum("negatives").over(cumulative_window),
            "lowest_step": F.min("step").over(group_window),
        }
    ).where("n_positive > 0 AND n_negative > 0")
    true_positives = (F.col("n_positive") - F.col("false_negatives")).alias(
        "true_positives"
    )
    step_key = F.when(
        F.col("step") <= SWEEP_LAST,
        _candidate_sort_key(F.col("step"), true_positives, F.col("true_negatives")),
    )
    all_positive_key = _candidate_sort_key(
        F.lit(SWEEP_FIRST), F.col("n_positive"), F.lit(0)
    )
    first_step_key = F.when(F.col("lowest_step") > SWEEP_FIRST, all_positive_key)
    best = totals.groupBy(*keys, "n_positive", "n_negative").agg(
        F.max(F.greatest(step_key, first_step_key)).alias("best")
    )
    recall_sum = F.col("best.true_positives") / F.col("n_positive") + F.col(
        "best.true_negatives"
    ) / F.col("n_negative")
    return best.select(
        *keys,
        (-F.col("best.lowness") / SWEEP_STEPS).alias("threshold"),
        (recall_sum / 2).alias("balanced_accuracy"),
        "best.true_positives",
        "best.true_negatives",
    )


def _probability_bits(block: Block) -> np.ndarray:
    """Reinterpret the probabilities as int64 bit patterns, which preserves the order of non-negative doubles."""
    return block.column("probability").view(np.int64)


def _candidate_sort_key(
    step: Column, true_positives: Column, true_negatives: Column
) -> Column:
    """Build a struct that orders candidates by exact balanced accuracy, breaking ties in favour of the lower threshold."""
    decimal_type = "decimal(18, 0)"
    scaled_accuracy = true_positives.cast(decimal_type) * F.col(
        "n_negative"
    ) + true_negatives.cast(decimal_type) * F.col("n_positive")
    return F.struct(
        scaled_accuracy.alias("merit"),
        (-step).cast("bigint").alias("lowness"),
        true_positives.cast("bigint").alias("true_positives"),
        true_negatives.cast("bigint").alias("true_negatives"),
    )
