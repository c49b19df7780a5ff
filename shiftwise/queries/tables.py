"""Sample dataset readers, recipes and reshaping helpers shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise import runtime, storage
from shiftwise.functions.columns import name_at
from shiftwise.plans.recipe import Recipe
from shiftwise.plans.training import fit_model
from shiftwise.sources.csv_table import store_lines
from shiftwise.sources.samples import (
    CSV_NAMES,
    POOLED_SPLITS,
    ArrayTable,
    ColumnTables,
    Samples,
    positional_names,
    read_table,
)

FEATURES = tuple(f"f{i:02d}" for i in range(32))
WIDE_WIDTH = 3600

# Alignment and logistic regression, without dimensionality reduction.
BASELINE_LOGISTIC = Recipe("none", "lr")


def read_narrow_samples(spark: SparkSession, data_dir: str, *splits: str) -> Samples:
    """Read the 32-feature samples, which are stored as one table per split."""
    return ColumnTables(spark, data_dir, FEATURES).load(*splits)


def wide(spark: SparkSession, data_dir: str, *splits: str) -> Samples:
    """Read the 3,600-feature samples."""
    return ArrayTable(spark, data_dir, positional_names(WIDE_WIDTH)).load(*splits)


def export_csv_splits(spark: SparkSession, data_dir: str, *splits: str) -> str:
    """Export the splits' CSV files verbatim to a new directory and return its path.

    Splits that are missing from ``wide_csv_lines`` are skipped.
    """
    lines_df = read_table(spark, data_dir, "wide_csv_lines")
    out_dir = runtime.new_folder(spark, "csv")
    selected_df = lines_df.where(
        F.col("file_name").isin([CSV_NAMES[split] for split in splits])
    )

    def write_file(name: str) -> None:
        store_lines(
            lines_df.where(F.col("file_name") == name),
            "line_id",
            storage.join_path(out_dir, name),
        )

    runtime.run_concurrently(
        spark,
        [
            partial(write_file, name)
            for (name,) in selected_df.select("file_name").distinct().collect()
        ],
    )
    return out_dir


def save_baseline_logistic(spark: SparkSession, data_dir: str) -> str:
    """Train ``BASELINE_LOGISTIC`` on the 32-feature samples, save it to a new directory and return the path."""
    model_dir = runtime.new_folder(spark, "model")
    fit_model(
        read_narrow_samples(spark, data_dir, *POOLED_SPLITS), BASELINE_LOGISTIC
    ).model.save(spark, model_dir)
    return model_dir


def explode_features(
    df: DataFrame, keys: Sequence[str], feature_names: Sequence[str], value_col: str
) -> DataFrame:
    """Explode the ``features`` array into one row per element, with its name in the ``feature`` column."""
    exploded_df = df.select(
        *keys, F.posexplode("features").alias("position", value_col)
    )
    return exploded_df.select(
        *keys, name_at(feature_names, "position").alias("feature"), value_col
    )
