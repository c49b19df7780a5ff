"""Test Kneser-Ney probabilities against a recursive reference, and language identification on held-out texts."""

import math
import sys
from collections import Counter

import numpy as np
import pytest

from shiftwise.llm import queries, tables
from shiftwise.llm.kneser_ney import CharacterModel, suffix_hashes
from shiftwise.llm.language_id import LanguageIdentifier
from tests.llm import corpora

ALPHABETS = {"one": "aabcde ", "two": "ddeéf漢🙂 "}


def labelled(spark, rows):
    return spark.createDataFrame(
        [(*row, "clash") for row in rows], "lang string, text string, held_back string"
    )


def ngrams(text, order):
    padded = "\x02" * (order - 1) + text.lower()
    return [padded[i : i + order] for i in range(len(text.lower()))]


def kneser_ney(counts, ngram):
    if not ngram:
        return 1 / (sys.maxunicode + 1)
    backoff_prob = kneser_ney(Counter(key[1:] for key in counts), ngram[1:])
    successor_counts = [
        count for key, count in counts.items() if key[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, corpora.random_chars(seed, 200, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(400)
    ]
    return LanguageIdentifier.fit(labelled(spark, rows), order=3)


def test_character_probabilities_sum_to_one():
    counts = Counter(ngrams(corpora.random_chars(0, 300, "abcé"), 3))
    model = CharacterModel(
        np.array([list(map(ord, ngram)) for ngram in counts], np.uint32),
        np.array([*counts.values()]),
    )
    for context in ("ab", "zb", "zz"):
        code_points = np.array(
            [list(map(ord, context + char)) for char in "abcéz"], np.uint32
        )
        *seen_probs, unseen_prob = model.probabilities(
            suffix_hashes(code_points), suffix_hashes(code_points[:, :-1])
        )
        assert sum(seen_probs) + unseen_prob * (
            sys.maxunicode + 1 - len(seen_probs)
        ) == pytest.approx(1)


def test_cross_entropy_matches_recursive_reference(spark):
    texts = [corpora.random_chars(seed, 12, "abcDé🙂") for seed in range(15)]
    rows = [
        *(("one", text) for text in texts),
        (None, "zzz"),
        ("one", None),
        ("digits", "123"),
    ]
    model = LanguageIdentifier.fit(labelled(spark, rows), order=3)
    counts = Counter(ngram for text in texts for ngram in ngrams(text, 3))
    text = "Abcd zé🙂aab"
    (row,) = model.predict(corpora.table(spark, [(1, text)])).collect()
    assert row.cross_entropy == pytest.approx(
        -np.mean([math.log2(kneser_ney(counts, ngram)) for ngram in ngrams(text, 3)])
    )
    assert (row.lang_pred, row.score, list(model.models)) == ("one", 1.0, ["one"])


def pruned_kneser_ney(counts, retained, ngram):
    if len(ngram) == 1:
        return kneser_ney(counts, ngram)
    backoff_prob = pruned_kneser_ney(
        Counter(key[1:] for key in counts), {key[1:] for key in retained}, ngram[1:]
    )
    successors = {key: count for key, count in counts.items() if key[:-1] == ngram[:-1]}
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
    probs = {
        key: (successors[key] - discount) / sum(successors.values())
        for key in retained & set(successors)
    }
    return probs.get(ngram, 0) + (1 - sum(probs.values())) * backoff_prob


@pytest.mark.parametrize("least", [3, 1_000])
def test_pruned_model_uses_unpruned_ngram_statistics(spark, least):
    texts = [corpora.random_chars(seed, 20, "abcDé🙂") for seed in range(15)]
    counts = Counter(ngram for text in texts for ngram in ngrams(text, 3))
    text = f"{texts[0]} z{texts[1]}"
    retained = {ngram for ngram, count in counts.items() if count >= least}
    model = LanguageIdentifier.fit(
        labelled(spark, [("one", text) for text in texts]),
        order=3,
        max_ngrams=len(retained),
    )
    (row,) = model.predict(corpora.table(spark, [(1, text)])).collect()
    expected = [
        math.log2(pruned_kneser_ney(counts, retained, ngram))
        for ngram in ngrams(text, 3)
    ]
    assert len(retained) < len(counts) and row.cross_entropy == pytest.approx(
        -np.mean(expected)
    )


def test_accepts_known_languages_and_rejects_unknown(spark, identifier):
    rows = [
        (seed, corpora.random_chars(-seed, 200, ALPHABETS["two"]))
        for seed in range(1000, 1040)
    ]
    rows += [
        (1, corpora.random_chars(1, 200, "абвгд ")),
        (2, "d"),
        (3, corpora.random_chars(3, 1_000, ALPHABETS["one"]) * 2_200),
    ]
    unknown, short, long, *known = sorted(
        identifier.predict(corpora.table(spark, rows)).collect()
    )
    assert (
        unknown.rejected
        and 0.5 <= short.score < long.score <= 1
        and long.lang_pred == "one"
    )
    assert {row.lang_pred for row in known} == {"two"} and sum(
        row.rejected for row in known
    ) <= 6


def test_texts_without_letters_are_undetermined(spark, identifier, no_docs):
    rows = [*corpora.EDGE_CASE_ROWS, (1, "12 3.4 🙂")]
    predictions = identifier.predict(corpora.table(spark, rows)).collect()
    undetermined = [
        (doc_id, "und", 0.0, None, True) for doc_id in (1, 9001, 9002, 9003, None)
    ]
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        corpora.sort_rows(row for row in predictions if row.lang_pred == "und")
        == undetermined
    )
    assert identifier.predict(no_docs).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = corpora.table(spark, [(1, "same")])
    tied = (
        LanguageIdentifier.fit(labelled(spark, [("b", "same"), ("a", "same")]))
        .predict(docs)
        .first()
    )
    assert (tied.lang_pred, tied.score) == ("a", 0.5)
    assert LanguageIdentifier.fit(labelled(spark, [])).predict(docs).collect() == [
        (1, "und", 0.0, None, True)
    ]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions_df = queries.predicted_languages(spark, sample_dir).where("held_out")
    held_out = predictions_df.join(
        tables.documents(spark, sample_dir), "doc_id"
    ).toPandas()
    assert (
        len(held_out) > 40 and (held_out["lang_pred"] == held_out["lang"]).mean() > 0.97
    )
