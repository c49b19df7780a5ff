"""Ingestion queries: parse uploaded CSV files and union the two domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftwise import runtime
from shiftwise.queries.tables import FEATURES, read_narrow_samples
from shiftwise.sources import csv_lines, sinks
from shiftwise.sources.samples import POOLED_SPLITS, read_table

UPLOADS_TABLE = "csv_lines"


def read_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field of the uploaded files as text and as a number, and quarantine malformed lines."""
    parsed_df = csv_lines.parse_data_lines(read_table(spark, data_dir, UPLOADS_TABLE))
    sinks.write_table(
        csv_lines.malformed_lines(parsed_df),
        runtime.new_folder(spark, "uploads"),
        "quarantine",
    )
    return csv_lines.typed_cells(parsed_df)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded file's schema from all of its lines."""
    return csv_lines.infer_types(read_table(spark, data_dir, UPLOADS_TABLE))


def conform_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's header against the training features, reporting missing and extra columns."""
    return csv_lines.check_headers(read_table(spark, data_dir, UPLOADS_TABLE), FEATURES)


def prepare_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each line in the labelled uploads, and write training and quarantine tables."""
    lines_df = read_table(spark, data_dir, UPLOADS_TABLE)
    return csv_lines.load_labelled(
        lines_df, FEATURES, runtime.new_folder(spark, "labelled")
    )


def union_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the unfiltered training and cross-domain rows, with features in training order."""
    return read_narrow_samples(spark, data_dir, *POOLED_SPLITS).rows.select(
        "split", "sample_id", "label", "features"
    )
