"""Quality filtering by a hashed n-gram likelihood ratio (Xie et al. 2023), using only built-in DataFrame functions.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets models the trusted documents and
another models the whole corpus. A document's score is the mean log-likelihood ratio of its n-grams.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.columns import WORD_PATTERN, let, text_or_empty, words

# The characters that count as markup or decoration.
SYMBOL_PATTERN = "[#*$%&|<>]"

# Limit the number of buckets because the model weights are serialized with every task.
MAX_BUCKETS = 1 << 18


@dataclass(frozen=True)
class QualityRules:
    """Word count, repetition and score thresholds that a document must meet to be kept.

    The score is in nats per n-gram. Zero means a text is equally likely under the trusted and corpus models. The
    default ``min_score`` allows a text to be about 5% less likely per n-gram, to tolerate noise in short texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.05


def _extend_ngram_hashes(prefix_hashes: Column, hashes: Column, length: int) -> Column:
    """Hash the n-grams of ``length`` words by combining the hashes of ``length - 1`` words with single-word hashes."""
    n_ngrams = F.greatest(F.size(hashes) - (length - 1), F.lit(0))
    return F.zip_with(
        F.slice(prefix_hashes, 1, n_ngrams),
        F.slice(hashes, length, n_ngrams),
        lambda a, b: F.xxhash64(a, b),
    )


def _word_hashes(word_list: Column) -> Column:
    return F.transform(word_list, lambda word: F.xxhash64(word))


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(triples: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text."""

    def get_duplicate_positions(left: Column, right: Column) -> Column:
        positions = [
            trigram["at"] + offset for trigram in (left, right) for offset in range(3)
        ]
        return F.when(left["hash"] == right["hash"], F.array(*positions))

    def count_positions(trigrams: Column) -> Column:
        duplicate_positions = F.zip_with(
            trigrams, F.slice(trigrams, 2, F.size(trigrams)), get_duplicate_positions
        )
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.filter(
                        duplicate_positions, lambda positions: positions.isNotNull()
                    )
                )
            )
        )

    sorted_trigrams = F.sort_array(
        F.transform(
            triples, lambda value, idx: F.struct(value.alias("hash"), idx.alias("at"))
        )
    )
    return F.when(
        F.size(F.array_distinct(triples)) < F.size(triples),
        let(sorted_trigrams, count_positions),
    ).otherwise(0)


@dataclass(frozen=True)
class QualityModel:
    """The log-likelihood ratio of trusted to raw text in each bucket."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        n_buckets: int = 1 << 15,
        prior: int = 25,
        max_trusted: int = 500_000,
    ) -> QualityModel:
        """Fit the model in one scan, counting n-grams in all ``docs`` and in those whose ``doc_id`` is in ``trusted``.

        Trusted ids are sampled by hash down to ``max_trusted`` to bound the broadcast size. Raw counts are scaled to
        the trusted total, and both get ``prior`` pseudo-counts per bucket. This limits sampling noise in a score to
        about ``1 / prior``, however small the corpus. With no trusted documents, every score is zero.
        """
        if not 1 <= n_buckets <= MAX_BUCKETS:
            raise ValueError(f"n_buckets must lie in 1 .. {MAX_BUCKETS}")
        trusted_ids = (
            trusted.select("doc_id")
            .distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_trusted)
        )
        flagged_df = docs.select("doc_id", "text").join(
            F.broadcast(trusted_ids.withColumn("trusted", F.lit(1))), "doc_id", "left"
        )
        ngrams = let(
            _word_hashes(words(text_or_empty())),
            lambda hashes: F.concat(hashes, _extend_ngram_hashes(hashes, hashes, 2)),
        )
        counts = (
            flagged_df.select("trusted", F.explode(ngrams).alias("gram"))
            .groupBy(F.pmod("gram", F.lit(n_buckets)).alias("bucket"))
            .agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))
            .collect()
        )

        scale = sum(row.target for row in counts) / max(
            sum(row.raw for row in counts), 1
        )
        log_ratios = {
            row.bucket: math.log((row.target + prior) / (row.raw * scale + prior))
            for row in counts
        }
        return cls(
            tuple(round(log_ratios.get(bucket, 0.0), 6) for bucket in range(n_buckets))
        )

    def _score(self, ngrams: Column) -> Column:
        # Spark constant-folds this into one array literal; a list would create one expression per bucket.
        weights = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        n_buckets = F.lit(len(self.log_ratios))
        total = F.aggregate(
            ngrams,
            F.lit(0.0),
            lambda acc, ngram: acc + weights[F.pmod(ngram, n_buckets)],
        )
        return total / F.greatest(F.size(ngrams), F.lit(1))

    def _signals(self, text: Column) -> Column:
        """Return a generator column with one row of metrics. It blocks filter pushdown, so text is tokenized once."""

        def build_metrics(word_list: Column, hashes: Column, bigrams: Column) -> Column:
            counts = {
                "n_words": F.size(word_list),
                "word_chars": F.length(F.concat_ws("", word_list)),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
                "n_dup_lines": _count_duplicate_lines(text),
                "n_repeat_words": let(
                    _extend_ngram_hashes(bigrams, hashes, 3), _count_repeated_words
                ),
            }
            score = let(F.concat(hashes, bigrams), self._score)
            return F.struct(
                *(count.cast("long").alias(name) for name, count in counts.items()),
                score.alias("score"),
            )

        def build_metrics_from_words(word_list: Column) -> Column:
            return let(
                _word_hashes(word_list),
                lambda hashes: let(
                    _extend_ngram_hashes(hashes, hashes, 2),
                    lambda bigrams: build_metrics(word_list, hashes, bigrams),
                ),
            )

        return F.inline(F.transform(F.array(words(text)), build_metrics_from_words))

    def _judged(
        self, docs: DataFrame, passthrough_col: Column, rules: QualityRules
    ) -> DataFrame:
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
        )
        base_failed = (n_words < rules.min_words) | is_repetitive
        flag_cols = {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= rules.min_score),
        }
        return docs.select(passthrough_col, self._signals(text_or_empty())).withColumns(
            flag_cols
        )

    def judge(self, docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
        """Return each document's ``doc_id``, quality metrics and pass/fail flags, without a shuffle.

        ``n_words``, ``word_chars`` and ``n_symbols`` count words, their characters and ``SYMBOL_PATTERN`` matches.
        ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in
        repeated trigrams. ``base_failed`` is true if these counts violate ``rules``. ``kept`` is true if both the
        counts and the ``score`` pass; the score threshold is inclusive.

        Null or empty text has no words, scores zero and fails. Rows are evaluated independently, regardless of
        ``doc_id``. Other columns are ignored, and empty input produces an empty result.
        """
        metrics_df = self._judged(docs, F.col("doc_id"), rules)
        return metrics_df.select(
            *(name for name in metrics_df.columns if name != "score"), "score"
        )

    def keep(self, docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
        """Filter ``docs`` to the rows that ``judge`` flags as ``kept``, preserving all columns."""
        return (
            self._judged(docs, F.struct("*").alias("row"), rules)
            .where("kept")
            .select("row.*")
        )
