"""Text table loaders and settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise import storage
from shiftwise.llm.bpe import Tokenizer

RANK_FILE = "byte_bpe_50k.tiktoken"

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(storage.join_path(data_dir, f"{name}.parquet"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small for Spark to split across all cores."""
    docs = read(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        storage.size(spark, storage.join_path(data_dir, "documents.parquet"))
        < cores * _MIN_SPLIT_BYTES
    )
    return docs.repartition(cores, "doc_id") if is_small else docs


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents that ``labels`` marks as high quality and does not flag as toxic."""
    labels = read(spark, data_dir, "labels")
    return labels.where((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the 50k byte-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
