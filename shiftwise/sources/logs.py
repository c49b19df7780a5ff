"""Readers for past experiment logs. Rows may be delivered more than once, so every reader deduplicates events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.functions.columns import is_probability
from shiftwise.sources.samples import read_table


def read_valid_scores(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Read distinct ``score_log`` events with a 0/1 label and a valid probability, including the given keys."""
    is_valid = F.col("label").isin(0, 1) & is_probability(F.col("probability"))
    valid_df = read_table(spark, data_dir, "score_log").where(is_valid)
    return valid_df.select("score_id", *keys, "label", "probability").distinct()


def read_grid_attempts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read distinct ``grid_log`` attempts, selecting ``attempt_id`` and the given columns."""
    return (
        read_table(spark, data_dir, "grid_log")
        .select("attempt_id", *columns)
        .distinct()
    )
