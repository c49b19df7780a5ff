"""Predefined queries that run each text operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm import bpe, tables
from shiftwise.llm.decontamination import find_contamination
from shiftwise.llm.jaccard_join import count_links
from shiftwise.llm.language_id import LanguageIdentifier
from shiftwise.llm.line_dedup import dedup_lines
from shiftwise.llm.pitman_yor import PitmanYorModel
from shiftwise.llm.quality import QualityModel
from shiftwise.llm.substring_dedup import remove_repeats
from shiftwise.llm.url_filter import Rule, judge_urls

# URL allowlist and blocklist for the crawl.
URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)


def _is_held_out(n_folds: int) -> Column:
    """Return a boolean column marking the one fold out of ``n_folds`` that is held out from training."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by Jaccard similarity >= 0.85 on four-word shingles, and count links per document."""
    return count_links(tables.documents(spark, data_dir), ngram=4, threshold=0.85)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line in the corpus."""
    return dedup_lines(tables.documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token IDs and decoded text."""
    round_trip_df = bpe.round_trip(
        tables.documents(spark, data_dir), tables.load_tokenizer()
    )
    digests = F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return round_trip_df.select("doc_id", "n_tokens", *digests)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, similarity score against trusted documents, and keep/drop verdict."""
    docs = tables.documents(spark, data_dir)
    return QualityModel.fit(docs, tables.load_trusted_ids(spark, data_dir)).judge(docs)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents and positions that match a benchmark item, allowing edits to up to 20% of its words."""
    return find_contamination(
        tables.documents(spark, data_dir), tables.read(spark, data_dir, "benchmark")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page's URL. URLs that match no rule are allowed."""
    return judge_urls(tables.read(spark, data_dir, "pages"), map(Rule.parse, URL_RULES))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Pitman-Yor language model on 80% of the documents and score all documents."""
    docs = tables.documents(spark, data_dir)
    model = PitmanYorModel.fit(docs.where(~_is_held_out(5)))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        _is_held_out(5),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, returning removal counts and a digest of the remainder."""
    return remove_repeats(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict the language of all documents."""
    docs = tables.documents(spark, data_dir)
    predictions = LanguageIdentifier.fit(docs.where(~_is_held_out(3))).predict(docs)
    return predictions.select("doc_id", _is_held_out(3), *predictions.columns[1:])
