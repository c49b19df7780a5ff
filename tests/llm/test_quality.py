"""Test quality metrics against reference counts, and likelihood-ratio scoring on held-out labels."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shiftwise.llm import tables
from shiftwise.llm.quality import MAX_BUCKETS, QualityModel, QualityRules
from tests.llm import corpora

CONSTANT_MODEL = QualityModel((0.0,))


def reference_metrics(text):
    words = corpora.words(text)
    lines = [line for line in (text or "").split("\n") if corpora.words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_metrics_match_reference(spark):
    unique_words = [f"u{number}" for number in range(100)]
    texts = [" ".join(unique_words[:size]) for size in (2, 3, 49, 50)]
    texts += [" ".join(unique_words[:size] + ["x"] * 50) for size in (49, 50)]
    texts += ["a b c\na b c\n \n \na b c \nA b c <#*$%&|>", "a a a a"]
    texts += [corpora.random_words(1, 80, 5), corpora.random_words(2, 100_000)]
    rows = [*enumerate(texts), *corpora.EDGE_CASE_ROWS]
    actual = CONSTANT_MODEL.judge(corpora.table(spark, rows)).collect()
    expected = [
        (doc_id, *(metrics := reference_metrics(text)), not metrics[-1], 0.0)
        for doc_id, text in rows
    ]
    assert corpora.sort_rows(actual) == corpora.sort_rows(expected)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def ngrams(text):
        words = corpora.words(text)
        return [*words, *zip(words, words[1:])]

    rows = [
        (doc_id, corpora.random_words(doc_id, 300, 4 + doc_id % 4))
        for doc_id in range(12)
    ]
    raw, target = (
        Counter(gram for _, text in corpus for gram in ngrams(text))
        for corpus in (rows, rows[::4])
    )
    docs = corpora.table(spark, rows)
    trusted = spark.createDataFrame(
        [(0,), (4,), (8,), (8,), (None,), (99,)], "doc_id long"
    )
    scores = dict(
        QualityModel.fit(docs, trusted, MAX_BUCKETS, prior=2)
        .judge(docs)
        .select("doc_id", "score")
        .collect()
    )
    for doc_id, text in rows:
        log_ratios = [
            math.log(
                (target[gram] + 2) / (raw[gram] * target.total() / raw.total() + 2)
            )
            for gram in ngrams(text)
        ]
        assert scores[doc_id] == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-6
        )


def test_separates_held_out_documents_by_quality(spark, test_data):
    input_dir = str(test_data / "sf0.01")
    docs = tables.read(spark, input_dir, "documents")
    is_train = F.col("doc_id") % 3 > 0
    scored_df = QualityModel.fit(
        docs, tables.load_trusted_ids(spark, input_dir).where(is_train)
    ).judge(docs)
    held_out = scored_df.join(
        tables.read(spark, input_dir, "labels").where(~is_train), "doc_id"
    )
    held_out = held_out.where("not base_failed").toPandas()
    high_quality, low_quality = (
        held_out[held_out["quality"] == label] for label in (1, 0)
    )
    assert high_quality["kept"].all() and low_quality["kept"].mean() < 0.7
    assert low_quality["score"].max() < high_quality["score"].quantile(0.05)


def test_filter_preserves_columns_without_python_udfs_or_shuffle(spark):
    docs = corpora.table(spark, [(1, "long enough"), (2, "short"), (3, None)])
    filtered = CONSTANT_MODEL.keep(docs, QualityRules(min_words=2, min_score=0.0))
    assert (
        filtered.collect() == [(1, "long enough", *corpora.CONFLICTING_COLUMNS)]
        and filtered.columns == docs.columns
    )
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_log_ratios_are_zero_without_trusted_documents(spark, no_docs):
    assert set(
        QualityModel.fit(
            corpora.table(spark, corpora.EDGE_CASE_ROWS), no_docs, 8
        ).log_ratios
    ) == {0.0}
    assert QualityModel.fit(no_docs, no_docs, 8).judge(no_docs).collect() == []
