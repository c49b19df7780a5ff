"""Turn the ``documents`` of a data folder into tokenized training data: filter, deduplicate, decontaminate, encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``; all but the last preserve the input columns.
See each stage's operator for how it handles null, empty and duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise import runtime, storage
from shiftwise.llm import bpe, tables
from shiftwise.llm.columns import WORD_PATTERN, words
from shiftwise.llm.decontamination import drop_contaminated
from shiftwise.llm.jaccard_join import drop_near_duplicates
from shiftwise.llm.line_dedup import drop_repeated_lines
from shiftwise.llm.quality import QualityModel

# Minimum word count for a single line of a benchmark item to count as contamination on its own.
MIN_DISTINCTIVE_LINE_WORDS = 13


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short (including null and empty), repetitive, or dissimilar to the trusted documents."""
    return QualityModel.fit(docs, tables.load_trusted_ids(spark, sf_dir)).keep(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents that this leaves with no words."""
    deduped_docs = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, ngram=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, one of its long lines, or its first and last lines concatenated.

    When several documents quote an item inline, line deduplication leaves only the item's first and last lines.
    """
    items = tables.read(spark, sf_dir, "benchmark").select("item_id", "text")
    lines = items.withColumn("text", F.explode(F.split("text", "\n")))
    distinctive_lines = lines.where(
        F.size(words(F.col("text"))) >= MIN_DISTINCTIVE_LINE_WORDS
    )
    content_lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    first_and_last = F.concat_ws(
        "\n", F.get(content_lines, 0), F.get(content_lines, F.size(content_lines) - 1)
    )
    boundary_lines = items.where(F.size(content_lines) > 2).withColumn(
        "text", first_and_last
    )
    return drop_contaminated(docs, items.union(distinctive_lines).union(boundary_lines))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning ``doc_id``, ``n_tokens`` and ``token_ids``."""
    return bpe.encode(docs, tables.load_tokenizer())


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` in order, materializing each output as Parquet in the shared folder for the next stage to read."""
    staging_dir = runtime.new_folder(spark, "corpus")
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = storage.join_path(staging_dir, name)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
