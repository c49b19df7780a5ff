"""Test Pitman-Yor sampling against exact distributions, and the model against counts and probability invariants."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shiftwise.llm import arrays, pitman_yor, seating
from shiftwise.llm.batches import word_hashes
from shiftwise.llm.pitman_yor import PitmanYorModel, Settings
from tests.llm import corpora

FAST_SETTINGS = Settings(burn_in=2, n_samples=2)


def make_markov_text(seed, n_words=80):
    """Generate text from a noisy first-order Markov chain over words."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(n_words):
        word_id = (
            (7 * word_id + rng.randrange(3)) % 50
            if rng.random() < 0.9
            else rng.randrange(50)
        )
        words.append(f"W{word_id}")
    return " ".join(words)


TRAINING_ROWS = [
    *((seed, make_markov_text(seed)) for seed in range(150)),
    (500, "very long " * 100_000),
    *corpora.EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def model(spark):
    return PitmanYorModel.fit(corpora.table(spark, TRAINING_ROWS), FAST_SETTINGS)


def sample_table_counts(n_customers, rate, discount, size):
    seeds = arrays.mix64(np.arange(size, dtype=np.uint64))
    return seating.draw_tables(
        np.full(size, n_customers), np.full(size, rate), discount, seeds
    )


def test_table_count_distribution_matches_exact_enumeration():
    discount, rate, seatings = 0.7, 1.3, [((), 1.0)]
    for _ in range(6):
        existing_table_seatings = [
            ((*sizes[:i], size + 1, *sizes[i + 1 :]), weight * (size - discount))
            for sizes, weight in seatings
            for i, size in enumerate(sizes)
        ]
        seatings = existing_table_seatings + [
            ((*sizes, 1), weight * rate) for sizes, weight in seatings
        ]
    exact = np.bincount(
        [len(sizes) for sizes, _ in seatings], [weight for _, weight in seatings]
    )
    assert np.bincount(
        sample_table_counts(6, rate, discount, 100_000)
    ) / 100_000 == pytest.approx(exact / exact.sum(), abs=0.005)


@pytest.mark.parametrize("discount", [0.5, 0.8])
@pytest.mark.parametrize("rate", [1e-6, 0.5, 10, 100, 3_000, 1e7])
def test_table_counts_approximate_exact_mean_and_std_for_many_customers(discount, rate):
    table_counts = np.arange(1, 601)
    log_weights = seating.log_stirling(discount, 600)[
        600, 1:
    ] + table_counts * math.log(rate)
    weights = np.exp(log_weights - log_weights.max())
    mean = np.average(table_counts, weights=weights)
    std = math.sqrt(np.average((table_counts - mean) ** 2, weights=weights))
    draws = sample_table_counts(600, rate, discount, 2_000)
    assert draws.mean() == pytest.approx(mean, rel=0.05)
    assert draws.std() == pytest.approx(std, rel=0.2, abs=0.2)


def test_gibbs_sweeps_converge_to_exact_posterior():
    discount = 0.6
    strength = 2.0
    customers = np.array([5, 3])
    parent_probs = np.array([0.7, 0.3])
    stirling = np.exp(seating.log_stirling(discount, 5))
    exact = np.zeros((6, 4))
    for t1, t2 in np.ndindex(exact.shape):
        rising_factorial = math.prod(
            strength + discount * table for table in range(t1 + t2)
        )
        exact[t1, t2] = (
            rising_factorial
            * stirling[5, t1]
            * stirling[3, t2]
            * np.prod(parent_probs ** [t1, t2])
        )

    rng = np.random.default_rng(0)
    tables = np.ones((20_000, 2), dtype=np.int64)
    empirical = np.zeros_like(exact)
    for _ in range(10):
        rates = (
            seating.draw_rates(tables.sum(axis=1), discount, strength, rng)[:, None]
            * parent_probs
        )
        seeds = rng.integers(1 << 64, size=rates.size, dtype=np.uint64)
        tables = seating.draw_tables(
            np.tile(customers, len(tables)), rates.ravel(), discount, seeds
        ).reshape(-1, 2)
    np.add.at(empirical, tuple(tables.T), 1 / len(tables))
    assert empirical == pytest.approx(exact / exact.sum(), abs=0.01)


def test_token_counts_and_base_scores_match_reference(spark, model):
    def tokenize(text):
        return [*corpora.lowercase_words(text), "end"]

    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    assert (model.n_tokens, model.n_words) == (counts.total(), len(counts))
    rows = [*TRAINING_ROWS[140:], (600, "w1 unseen W2 Unseen")]
    actual = sorted(
        model.score(corpora.table(spark, rows)).collect(), key=lambda row: repr(row[:2])
    )
    rows.sort(key=lambda doc: repr((doc[0], len(tokenize(doc[1])))))
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        token_counts = [counts[token] for token in tokenize(text)]
        assert row[:3] == (doc_id, len(token_counts), np.count_nonzero(token_counts))
        expected = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        assert row.base_score == pytest.approx(expected, rel=1e-10)
        assert row.score < 0 and row.perplexity == pytest.approx(
            10 ** (-row.score / row.n_tokens)
        )


def test_held_out_score_exceeds_unigram_and_shuffled_baselines(spark, model):
    text = make_markov_text(999, 2_000)
    shuffled_text = " ".join(random.Random(0).sample(text.split(), 2_000))
    original, shuffled = sorted(
        model.score(corpora.table(spark, [(1, text), (2, shuffled_text)])).collect()
    )
    assert original.perplexity < 7 < 50 < shuffled.perplexity
    assert original.score > original.base_score / 2


def test_next_token_probabilities_sum_to_one(spark):
    # For vocabulary {a}, P(a^n) = P(a|start) P(a|a)^(n-1) P(end|a); the remaining mass goes to unseen words.
    one_word_model = PitmanYorModel.fit(
        corpora.table(spark, [(n, "a " * (n % 7)) for n in range(700)]), FAST_SETTINGS
    )
    scores = sorted(
        one_word_model.score(
            corpora.table(spark, [(n, "a " * n) for n in range(3)])
        ).collect()
    )
    p_empty, p_single, p_double = (10**row.score for row in scores)
    assert 0.97 < p_empty + p_single / (1 - p_double / p_single) <= 1


def test_hash_prefix_collision_does_not_merge_contexts(spark):
    hash_prefixes = (
        word_hashes(pa.array([f"w{number}" for number in range(300_000)]))[0] >> 32
    )
    order = np.argsort(hash_prefixes)
    collision_index = np.flatnonzero(np.diff(hash_prefixes[order]) == 0)[0]
    word_a, word_b = (
        f"w{number}" for number in order[collision_index : collision_index + 2]
    )
    texts = [f"{word_a} left", f"{word_b} right", f"{word_a} right", f"{word_b} left"]
    fitted = PitmanYorModel.fit(
        corpora.table(spark, list(enumerate(texts[:2] * 200))), FAST_SETTINGS
    )
    scores = [
        row.score
        for row in sorted(
            fitted.score(corpora.table(spark, list(enumerate(texts)))).collect()
        )
    ]
    assert min(scores[:2]) > max(scores[2:]) + 1


def test_scores_are_exact_when_table_counts_are_deterministic(spark):
    # Each of the four tokens has one customer at one table, both as a context and in the parent restaurant.
    fitted = PitmanYorModel.fit(corpora.table(spark, [(1, "a b c")]), FAST_SETTINGS)
    strengths = np.array([sample.strength for sample in fitted.samples])
    p_bigram = np.mean(0.2 / (strengths + 1))
    backoff = np.mean((strengths + 0.8) / (strengths + 1))
    p_oov = (1 + 0.5 * 4) / 5 / (1 + 4)
    p_seen = p_oov + 0.5 / (1 + 4)
    (row,) = fitted.score(corpora.table(spark, [(1, "a c z")])).collect()
    assert 10**row.score == pytest.approx(
        (p_bigram + backoff * p_seen) * (backoff * p_seen) * (backoff * p_oov) * p_seen
    )


@pytest.mark.parametrize("shape", [0.2, 0.5, 1, 7.5, 1e6])
def test_seeded_gamma_draws_follow_the_gamma_distribution(shape):
    draws = seating.draw_gamma(
        np.full(200_000, shape), arrays.mix64(np.arange(200_000, dtype=np.uint64))
    )
    probs = np.linspace(0.01, 0.99, 50)
    quantiles = np.quantile(
        np.random.default_rng(0).gamma(shape, size=1_000_000), probs
    )
    assert np.searchsorted(np.sort(draws), quantiles) / len(draws) == pytest.approx(
        probs, abs=0.005
    )


def test_scores_are_independent_of_partitioning(spark, model):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        refitted = PitmanYorModel.fit(
            corpora.table(spark, TRAINING_ROWS[::-1], partitions=2), FAST_SETTINGS
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    docs = corpora.table(spark, TRAINING_ROWS[:20])
    assert sorted(refitted.score(docs).collect()) == sorted(model.score(docs).collect())


def test_multi_pass_scoring_matches_single_pass(spark, model, monkeypatch):
    docs = corpora.table(spark, [*TRAINING_ROWS[:40], *corpora.EDGE_CASE_ROWS])
    expected = corpora.sort_rows(model.score(docs).collect())
    monkeypatch.setattr(pitman_yor, "_BLOCK_BYTES", 500)
    assert corpora.sort_rows(model.score(docs).collect()) == expected


def test_fit_and_score_handle_empty_input(spark, model, no_docs):
    assert model.score(no_docs).collect() == []
    (row,) = (
        PitmanYorModel.fit(no_docs, FAST_SETTINGS)
        .score(corpora.table(spark, [(1, "a b")]))
        .collect()
    )
    assert row[:4] == (1, 3, 0, 0.0) and row.perplexity == pytest.approx(1)


def test_pack_count_is_bounded_with_many_shuffle_partitions(spark, model):
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    try:
        refitted = PitmanYorModel.fit(
            corpora.table(spark, TRAINING_ROWS), FAST_SETTINGS
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert refitted.n_shards == spark.sparkContext.defaultParallelism
    assert (
        refitted.counts.count() <= 3 * refitted.n_shards
        and refitted.samples == model.samples
    )
