"""Data profiling queries for ``mixed_records`` and diagnostics for the sample tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise import runtime, storage
from shiftwise.operators import feature_stats, profile
from shiftwise.operators.profile import ROW_ID, Table
from shiftwise.plans import profiling
from shiftwise.queries.tables import (
    FEATURES,
    WIDE_WIDTH,
    export_csv_splits,
    read_narrow_samples,
    wide,
)
from shiftwise.sources.samples import (
    ALL_SPLITS,
    CSV_NAMES,
    POOLED_SPLITS,
    TRAIN,
    read_table,
    table_path,
)

log = logging.getLogger(__name__)

RECORDS_TABLE = "mixed_records"
TARGET = "label"


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job: column types, missing value counts, the duplicate count and the data for each chart."""
    table = profiling.read_input(spark, table_path(data_dir, RECORDS_TABLE))
    return profiling.profile_table(table, runtime.new_folder(spark, "profile"), TARGET)


def profile_training_csv(
    spark: SparkSession, data_dir: str, ellipses: bool = False
) -> DataFrame:
    """Profile the raw, wide ``train.csv`` and return each column's type, missing count, median and PCA loadings."""
    table = profiling.read_input(
        spark,
        storage.join_path(export_csv_splits(spark, data_dir, TRAIN), CSV_NAMES[TRAIN]),
    )
    profile_df, pca_view = runtime.run_concurrently(
        spark,
        [
            lambda: profiling.profile_table(
                table, runtime.new_folder(spark, "profile"), TARGET
            ),
            lambda: profiling.write_pca_view(
                table, runtime.new_folder(spark, "view"), TARGET, ellipses
            ),
        ],
    )
    counts_df = profile_df.select(
        "column_no",
        "column_name",
        "n_rows",
        "n_missing",
        "data_type",
        "n_duplicate_rows",
    )
    ratio_cols = {
        f"ratio{axis}": F.lit(ratio)
        for axis, ratio in enumerate(pca_view.ratios, start=1)
    }
    return counts_df.join(pca_view.features, "column_no", "left").withColumns(
        ratio_cols
    )


def pca_2d_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the PCA view job and return each record's label and projection onto the first two principal components."""
    table = profiling.read_input(spark, table_path(data_dir, RECORDS_TABLE))
    return profiling.write_pca_view(
        table, runtime.new_folder(spark, "view"), TARGET
    ).points


def class_ellipses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's two-sigma ellipse in the 2D PCA projection to show class overlap."""
    points_df = profiling.compute_pca_view(
        Table.of(read_table(spark, data_dir, RECORDS_TABLE)), TARGET
    ).points
    return profile.class_ellipses(points_df, TARGET, "pc1", "pc2")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of exactly 1,000 records."""
    records_df = read_table(spark, data_dir, RECORDS_TABLE).select(
        ROW_ID, "station", "mass", TARGET
    )
    return profile.sample_rows(records_df, 1000, ROW_ID)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all numeric feature values, imputing missing and infinite ones with the column's exact median."""
    table = Table.of(read_table(spark, data_dir, RECORDS_TABLE))
    medians = {
        table.names[i]: median
        for i, median in profiling.compute_fill_medians(table, TARGET).items()
    }
    return profile.filled_cells(table.rows, medians, ROW_ID)


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's median to within 0.001 relative rank error, without sorting."""
    records_df = read_table(spark, data_dir, RECORDS_TABLE)
    return profile.estimate_medians(
        records_df, profile.columns_of_kind(records_df, "numeric", [ROW_ID, TARGET])
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate records, each paired with its first occurrence."""
    return profile.duplicate_rows(read_table(spark, data_dir, RECORDS_TABLE), ROW_ID)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of records per label, including missing and unexpected labels."""
    return profile.class_distribution(
        read_table(spark, data_dir, RECORDS_TABLE), TARGET
    )


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins for every numeric column."""
    records_df = read_table(spark, data_dir, RECORDS_TABLE)
    return profile.histograms(
        records_df, profile.columns_of_kind(records_df, "numeric", [ROW_ID])
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between all numeric columns using pairwise-complete observations."""
    records_df = read_table(spark, data_dir, RECORDS_TABLE)
    return profile.correlations(
        runtime.ensure_parallelism(records_df, ROW_ID),
        profile.columns_of_kind(records_df, "numeric", [ROW_ID]),
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of every string and boolean column."""
    records_df = read_table(spark, data_dir, RECORDS_TABLE)
    return profile.top_categories(
        records_df, profile.columns_of_kind(records_df, "categorical")
    )


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 wide features with the most missing values."""
    return feature_stats.most_missing(
        read_table(spark, data_dir, "wide_samples"), WIDE_WIDTH
    )


def variance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wide feature's variance over both domains, before and after signed log1p, and log the range."""
    variances = feature_stats.variances(
        wide(spark, data_dir, *POOLED_SPLITS).rows, WIDE_WIDTH
    )
    log.info("Feature variances: %s", feature_stats.variance_range(variances))
    return spark.createDataFrame(variances)


def check_finite(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Report missing and infinite feature values per sample table. With ``strict``, raise if any are found."""
    return feature_stats.check_finite(
        read_narrow_samples(spark, data_dir, *ALL_SPLITS).rows,
        ALL_SPLITS,
        len(FEATURES),
        strict,
    )
