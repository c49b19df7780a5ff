"""Write job outputs. Each has a fixed name in the output directory, and a rerun overwrites only that output."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shiftwise import storage

log = logging.getLogger(__name__)

PREDICTION_HEADER = "y-pred"

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a Parquet table and read it back, so downstream steps do not recompute it."""
    path = storage.join_path(out_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, out_dir: str, name: str) -> str:
    """Write UTF-8 CSV with a header, preserving line breaks, quotes and whitespace in strings. Returns its path."""
    path = storage.join_path(out_dir, name)
    df.write.mode("overwrite").options(quoteAll=True, **_CSV_DIALECT).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output. CSV cannot distinguish null from empty strings, so both are read as empty."""
    df = (
        spark.read.schema(schema)
        .options(multiLine=True, mode="FAILFAST", **_CSV_DIALECT)
        .csv(path)
    )
    return df.fillna(
        "", [field.name for field in schema if isinstance(field.dataType, StringType)]
    )


def write_predictions(
    scored_df: DataFrame,
    out_dir: str,
    name: str,
    order_by: str,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
) -> str:
    """Write only the ``prediction`` column, sorted by ``order_by`` and optionally partitioned by ``partition_by``.

    Reading part files in name order gives the sorted rows. A null prediction is written as a ``""`` line.
    ``single_file`` writes the one-character rows from a single task, for consumers that need one file.
    """
    path = storage.join_path(out_dir, name)
    predictions_df = scored_df.select(
        *partition_by, order_by, F.col("prediction").alias(PREDICTION_HEADER)
    )
    partitioned_df = (
        predictions_df.repartition(1)
        if single_file
        else predictions_df.repartitionByRange(*partition_by, order_by)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*partition_by, order_by).drop(
        order_by
    )
    sorted_df.write.mode("overwrite").partitionBy(*partition_by).csv(
        path, header=True, nullValue='""', quote=""
    )
    return path


def write_report(spark: SparkSession, out_dir: str, name: str, report: Mapping) -> None:
    """Log a job report and write it to ``<name>.json``."""
    report_json = json.dumps(report, indent=2, ensure_ascii=False)
    log.info("%s: %s", name, report_json)
    storage.write_text(
        spark, storage.join_path(out_dir, f"{name}.json"), report_json + "\n"
    )
