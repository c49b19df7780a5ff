"""Score texts with a hierarchical Pitman-Yor language model (Teh 2006), fitted with a parallel Gibbs sampler.

In Chinese restaurant process terms, each context (preceding word) has a restaurant, and each of its tables is one
customer in a shared parent restaurant. The parent's base distribution is uniform over the training vocabulary plus
one out-of-vocabulary token.

Words and word pairs (context, target) are identified by 64-bit hashes, and their state stays sharded across the
cluster. In each sweep, pair shards sample table counts and send the totals to word shards, which resample the parent
and reply with per-word totals. A pair seen once always has one table, so it is skipped. Only a histogram of restaurant
sizes is collected to the driver. Draws are seeded by hash, so every shard draws the same value for a given word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise import runtime
from shiftwise.llm import arrays, packs, seating
from shiftwise.llm.batches import (
    Batches,
    map_batches,
    map_groups,
    slice_batches,
    word_hashes,
)
from shiftwise.llm.columns import total_text_bytes, text_or_empty

_END_TOKEN = np.uint64(0)
_BLOCK_BYTES = 4 << 20
_SWEEP_TASK_BYTES = 128 << 20
# Score large inputs in this many passes, so that only one pass's shuffle files are on disk at a time.
_SCORING_PASSES = 3
# Parent weights are summed as integer multiples of this unit, so the result does not depend on summation order.
_WEIGHT_UNIT = 2.0**-16

# Schema of the sampler state. The fields in a pack depend on ``kind``:
#   pairs      pair, count, context                for one block of text
#   single     pair, count                         for pairs seen once
#   repeated   pair, count, context                for pairs seen more than once
#   tables     table count                         for repeated pairs, in sweep ``source``
#   words      word, count, number of singleton pairs with it as context, and as target
#   totals     word, tables as context, as target  summed over the repeated pairs of shard ``source``
#   reply      tables as context, as target, and in the parent, for the words in a ``totals`` pack
#   seats      ``_pack_seating_stats`` for all words, in sweep ``source``
#   census     the fields of ``_SeatingHistogram``
_PARTS_SCHEMA = "shard long, kind string, source long, pack binary"
_Part = tuple[int, str, int, bytes]


@dataclass(frozen=True)
class Settings:
    """Gibbs sampler settings. The discounts are fixed; the strength of the context restaurants is sampled."""

    discount: float = 0.8
    parent_discount: float = 0.5
    parent_strength: float = 1.0
    burn_in: int = 6
    n_samples: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.discount < 1
            and 0 < self.parent_discount < 1
            and self.parent_strength > 0
        ):
            raise ValueError(
                "Discounts must lie between 0 and 1, and the parent's strength above 0"
            )
        if self.burn_in < 0 or self.n_samples < 1:
            raise ValueError("Use at least one sample, and no negative burn-in")


class _SeatingHistogram(NamedTuple):
    """Number of words with ``size`` customers and with ``size`` tables, plus parent tables and weight for the latter."""

    size: np.ndarray
    by_customers: np.ndarray
    by_tables: np.ndarray
    parent_tables: np.ndarray
    parent_weight: np.ndarray


class _SweepState(NamedTuple):
    """Sampled values shared by all shards in one sweep. Sweep zero is the initial state."""

    number: int
    strength: float = 0.0
    spare_weight: float = 0.0
    total_weight: float = 0.0
    parent_rate: float = 0.0


class _PosteriorSample(NamedTuple):
    """Global parameters of one sample. The parent adds ``spare`` to each word's weight and normalizes by ``total``."""

    strength: float
    spare: float
    total: float


class _Shard:
    """The parts received by one shard, sorted by kind and source."""

    def __init__(self, rows: pa.Table):
        self._parts = sorted(zip(*rows.to_pydict().values()))
        self.number = self._parts[0][0]

    def parts(self, kind: str) -> list[_Part]:
        return [part for part in self._parts if part[1] == kind]

    def packs(self, kind: str) -> list[bytes]:
        return [packed for *_, packed in self.parts(kind)]

    def deal(self, kind: str, table: np.ndarray, n_shards: int) -> list[_Part]:
        return [
            (int(shard), kind, self.number, packed)
            for shard, packed in zip(*packs.deal(table, n_shards))
        ]

    def keep(self, kind: str, sweep: _SweepState, *fields: np.ndarray) -> _Part:
        return (
            self.number,
            kind,
            sweep.number,
            packs.pack(packs.make_table(*fields), [0, len(fields[0])])[0],
        )


def _map_shards(
    parts_df: DataFrame, func: Callable[[_Shard], Iterable[_Part]]
) -> DataFrame:
    def apply(rows: pa.Table) -> list:
        return [list(column) for column in zip(*func(_Shard(rows)))] or rows.slice(
            0, 0
        ).columns

    return map_groups(parts_df, "shard", apply, _PARTS_SCHEMA)


def _tokens(batches: Batches) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and text offsets. An end token follows each text and is the next text's first context."""
    tokens, sizes = [], []
    for batch in slice_batches(batches):
        words, offsets = word_hashes(batch["text"])
        tokens.append(np.insert(words, offsets[1:], _END_TOKEN))
        sizes.append(np.diff(offsets) + 1)
    return np.concatenate(tokens), arrays.lengths_to_offsets(np.concatenate(sizes))


def _pair_keys(tokens: np.ndarray) -> np.ndarray:
    """Hash each bigram. A hot word's pairs spread over all shards; the target is recoverable from key and context."""
    return arrays.mix64(np.roll(tokens, 1)) + tokens


def _index_pair_words(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words in ``pairs`` and the indices of each pair's context (row 0) and target (row 1)."""
    keys, _, contexts = pairs
    words, word_idx = np.unique(
        np.concatenate([contexts, keys - arrays.mix64(contexts)]), return_inverse=True
    )
    return words, word_idx.reshape(2, len(keys))


def _sum_by_word(
    words: np.ndarray, word_idx: np.ndarray, values: np.ndarray
) -> list[np.ndarray]:
    """Sum the per-pair ``values`` by word, once for each row of ``word_idx``."""
    return [np.bincount(row, values, len(words)) for row in word_idx]


def _merge_pair_counts(
    keys: np.ndarray, counts: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    order = np.argsort(keys)
    offsets = arrays.run_offsets(keys[order])
    first_idx = order[offsets[:-1]]
    return packs.make_table(
        keys[first_idx], arrays.sums(counts[order], offsets), contexts[first_idx]
    )


def _derive_seeds(
    keys: np.ndarray, namespace: bytes, sweep_number: int, settings: Settings
) -> np.ndarray:
    salt = np.random.SeedSequence(
        [settings.seed, sweep_number, *namespace]
    ).generate_state(1, np.uint64)
    return arrays.mix64(keys ^ salt)


def _draw_dish_weights(
    words: np.ndarray, totals: np.ndarray, sweep_number: int, settings: Settings
) -> np.ndarray:
    """Sample the weight of each word's tables in the parent, given the state after a sweep."""
    _, customer_counts, table_counts = totals
    seeds = _derive_seeds(words, b"weight", sweep_number, settings)
    return seating.draw_gamma(
        customer_counts - settings.parent_discount * table_counts, seeds
    )


def _pack_seating_stats(totals: np.ndarray, settings: Settings) -> np.ndarray:
    """Pack each word's context table count and discounted parent customer count into one field, as two floats."""
    context_tables, customer_counts, table_counts = totals
    stats = np.column_stack(
        [context_tables, customer_counts - settings.parent_discount * table_counts]
    )
    return stats.astype(np.float32).view(np.uint64).ravel()


def _initialize_counts(docs: DataFrame, settings: Settings, n_shards: int) -> DataFrame:
    """Count word pairs, initialize their table counts, and send per-word totals to the word shards."""

    def count_pairs(batches: Batches) -> Iterator[list]:
        for block in slice_batches(batches, _BLOCK_BYTES):
            tokens, _ = _tokens([block])
            pairs = _merge_pair_counts(
                _pair_keys(tokens), np.ones_like(tokens), np.roll(tokens, 1)
            )
            shards, packed = packs.deal(pairs, n_shards)
            yield [shards, ["pairs"] * len(shards), np.zeros_like(shards), packed]

    def aggregate_shard(shard: _Shard) -> Iterator[_Part]:
        pairs = _merge_pair_counts(*packs.concat_packs(shard.packs("pairs"))[0])
        is_singleton, (words, word_idx) = pairs[1] == 1, _index_pair_words(pairs)
        counts = *_sum_by_word(words, word_idx[:1], pairs[1]), *_sum_by_word(
            words, word_idx, is_singleton
        )
        yield from shard.deal("words", packs.make_table(words, *counts), n_shards)
        yield from shard.deal(
            "single", pairs[:2].compress(is_singleton, axis=1), n_shards
        )

        pairs = pairs.compress(~is_singleton, axis=1)
        words, word_idx = _index_pair_words(pairs)
        table_counts = np.rint(pairs[1] ** settings.discount)
        yield from shard.deal(
            "totals",
            packs.make_table(words, *_sum_by_word(words, word_idx, table_counts)),
            n_shards,
        )
        yield from shard.deal("repeated", pairs, n_shards)

    return runtime.checkpoint_and_release(
        _map_shards(
            map_batches(docs.select(text_or_empty()), count_pairs, _PARTS_SCHEMA),
            aggregate_shard,
        )
    )


def _resample_pair_tables(
    parts_df: DataFrame, sweep: _SweepState, settings: Settings, n_shards: int
) -> DataFrame:
    """Resample repeated pairs' table counts from the previous sweep's replies and send totals to the word shards."""

    def resample_shard(shard: _Shard) -> Iterator[_Part]:
        pairs = packs.concat_packs(shard.packs("repeated"))[0]
        totals = packs.unpack(shard.packs("reply"))[0]
        words, word_idx = _index_pair_words(pairs)
        seeds = _derive_seeds(words, b"rate", sweep.number, settings)
        rates = seating.draw_rates(totals[0], settings.discount, sweep.strength, seeds)
        weights = (
            _draw_dish_weights(words, totals, sweep.number - 1, settings)
            + sweep.spare_weight
        ) / sweep.total_weight
        customer_counts = pairs[1].view(np.int64)
        seeds = _derive_seeds(pairs[0], b"pair", sweep.number, settings)
        table_counts = seating.draw_tables(
            customer_counts,
            rates[word_idx[0]] * weights[word_idx[1]],
            settings.discount,
            seeds,
        )
        yield from shard.deal(
            "totals",
            packs.make_table(words, *_sum_by_word(words, word_idx, table_counts)),
            n_shards,
        )
        if sweep.number > settings.burn_in:
            yield shard.keep("tables", sweep, table_counts)

    return _map_shards(parts_df, resample_shard)


def _resample_word_tables(
    parts_df: DataFrame, sweep: _SweepState, settings: Settings, n_shards: int
) -> DataFrame:
    """Sum table counts by word, resample the parent, and reply to the pair shards. ``tables`` parts pass through."""

    def resample_shard(shard: _Shard) -> Iterator[_Part]:
        yield from shard.parts("tables")
        if not shard.parts("words"):
            return
        vocabulary = packs.totals(*packs.concat_packs(shard.packs("words"))[0])
        words = vocabulary[0]
        counts = vocabulary[1].view(np.int64)
        requests = shard.parts("totals")
        partial_totals, offsets = (
            packs.concat_packs(shard.packs("totals"))
            if requests
            else (vocabulary[:3, :0], [0])
        )
        word_idx = np.searchsorted(words, partial_totals[0])

        totals = np.zeros((3, len(words)), dtype=np.int64)
        totals[:2] = vocabulary[2:]
        for row, values in zip(totals, partial_totals[1:]):
            np.add.at(row, word_idx, values.view(np.int64))
        if sweep.number:
            rates = np.full(len(words), sweep.parent_rate)
            seeds = _derive_seeds(words, b"parent", sweep.number, settings)
            totals[2] = seating.draw_tables(
                totals[1], rates, settings.parent_discount, seeds
            )
        else:
            totals[2] = np.minimum(totals[1], 1)
            yield from shard.deal("words", vocabulary, n_shards)
        for (_, _, source, _), packed in zip(
            requests, packs.pack(totals.take(word_idx, axis=1), offsets)
        ):
            yield source, "reply", shard.number, packed
        if sweep.number > settings.burn_in:
            yield shard.keep("seats", sweep, _pack_seating_stats(totals, settings))

        weights = np.rint(
            _draw_dish_weights(words, totals, sweep.number, settings) / _WEIGHT_UNIT
        )
        ones = np.ones_like(counts)
        zeros = np.zeros_like(counts)
        by_customers = packs.make_table(counts, ones, zeros, zeros, zeros)
        by_tables = packs.make_table(totals[0], zeros, ones, totals[2], weights)
        yield shard.keep(
            "census", sweep, *packs.totals(*np.hstack([by_customers, by_tables]))
        )

    return runtime.checkpoint_and_release(_map_shards(parts_df, resample_shard))


def _collect_histogram(parts_df: DataFrame) -> _SeatingHistogram:
    """Sum and collect the per-shard histograms. The length grows at most as the square root of the token count."""

    def merge_histograms(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield list(
                packs.totals(*packs.unpack(batch["pack"].to_pylist())[0]).view(np.int64)
            )

    partial_df = map_batches(
        parts_df,
        merge_histograms,
        ", ".join(f"{name} long" for name in _SeatingHistogram._fields),
    )
    histogram_df = partial_df.groupBy("size").agg(
        *(
            F.sum(F.col(name).cast("decimal(28)"))
            for name in _SeatingHistogram._fields[1:]
        )
    )
    return _SeatingHistogram(
        *np.array(sorted(histogram_df.collect()), dtype=float)
        .reshape(-1, len(_SeatingHistogram._fields))
        .T
    )


def _join_samples(parts_df: DataFrame, settings: Settings, n_shards: int) -> DataFrame:
    """Join counts with their per-sample values: seating stats for words, and count minus table count for pairs."""

    def join_shard(shard: _Shard) -> Iterator[_Part]:
        for kind, sample_kind in ("words", "seats"), ("repeated", "tables"):
            if shard.parts(kind):
                keys, counts, *_ = packs.concat_packs(shard.packs(kind))[0]
                samples = packs.unpack(shard.packs(sample_kind))[0].reshape(
                    settings.n_samples, -1
                )
                fields = samples if kind == "words" else counts - samples
                yield from shard.deal(
                    kind, packs.make_table(keys, counts, *fields), n_shards
                )

    return runtime.checkpoint_and_release(_map_shards(parts_df, join_shard))


def _run_gibbs_sampler(
    counts_df: DataFrame, settings: Settings, n_shards: int, n_tasks: int
) -> tuple[DataFrame, _SeatingHistogram, tuple[_PosteriorSample, ...]]:
    """Run the sampler and return the parts needed for scoring, the final histogram, and the post-burn-in samples."""

    def filter_by_kind(parts_df: DataFrame, *kinds: str) -> DataFrame:
        return parts_df.where(F.col("kind").isin(*kinds)).coalesce(n_tasks)

    rng = np.random.default_rng(settings.seed)
    sweep = _SweepState(0)
    samples = []
    state_df = _resample_word_tables(
        filter_by_kind(counts_df, "words", "totals"), sweep, settings, n_shards
    )
    words_df = filter_by_kind(state_df, "words")
    repeated_df = filter_by_kind(counts_df, "repeated")
    model_dfs = [words_df, repeated_df]
    while True:
        histogram = _collect_histogram(filter_by_kind(state_df, "census"))
        strength = seating.draw_strength(
            histogram.size,
            histogram.by_customers,
            histogram.by_tables,
            settings.discount,
            rng,
        )
        vocab_size = histogram.by_customers.sum() + 1
        parent_tables = histogram.parent_tables.sum()
        backoff_mass = (
            settings.parent_strength + settings.parent_discount * parent_tables
        )
        if sweep.number > settings.burn_in:
            total_mass = settings.parent_strength + histogram.size @ histogram.by_tables
            samples.append(
                _PosteriorSample(strength, backoff_mass / vocab_size, total_mass)
            )
            model_dfs.append(filter_by_kind(state_df, "seats", "tables"))
        if len(samples) == settings.n_samples:
            joined_df = _join_samples(
                reduce(DataFrame.union, model_dfs), settings, n_shards
            )
            return (
                joined_df.union(filter_by_kind(counts_df, "single")),
                histogram,
                tuple(samples),
            )

        backoff_mass = rng.gamma(backoff_mass)
        total_mass = histogram.parent_weight.sum() * _WEIGHT_UNIT + backoff_mass
        rate = seating.draw_rates(
            parent_tables, settings.parent_discount, settings.parent_strength, rng
        )
        sweep = _SweepState(
            sweep.number + 1,
            strength,
            backoff_mass / vocab_size,
            total_mass,
            rate / vocab_size,
        )
        pairs_df = _resample_pair_tables(
            repeated_df.union(filter_by_kind(state_df, "reply")),
            sweep,
            settings,
            n_shards,
        )
        state_df = _resample_word_tables(
            pairs_df.union(words_df), sweep, settings, n_shards
        )


@dataclass(frozen=True)
class PitmanYorModel:
    """Counts and sampled state, checkpointed to shared storage as ``n_shards`` word shards, then as many pair shards."""

    settings: Settings
    counts: DataFrame
    n_shards: int
    n_tokens: int
    n_words: int
    samples: tuple[_PosteriorSample, ...]

    @classmethod
    def fit(cls, docs: DataFrame, settings: Settings = Settings()) -> PitmanYorModel:
        """Fit the model on the full ``text`` of every row. The result does not depend on the input partitioning.

        Tokens are the ASCII-lowercased words plus one end token per text. Null text is treated as empty, and rows
        are not deduplicated. With empty input, the out-of-vocabulary token has probability one.
        """
        spark = docs.sparkSession
        n_bytes = total_text_bytes(docs)
        n_cores = spark.sparkContext.defaultParallelism
        # Each sweep can be an all-to-all shuffle, so use only as many shards as the data size and core count require.
        n_shards = max(
            min(n_cores, runtime.shuffle_partitions(spark)),
            n_bytes // packs.SHARD_BYTES + 1,
        )
        n_tasks = max(n_cores, n_bytes // _SWEEP_TASK_BYTES)
        parts_df, histogram, samples = _run_gibbs_sampler(
            _initialize_counts(docs, settings, n_shards), settings, n_shards, n_tasks
        )
        shard = F.col("shard") + F.when(F.col("kind") == "words", 0).otherwise(n_shards)
        n_tokens = int(histogram.size @ histogram.by_customers)
        n_words = int(histogram.by_customers.sum())
        return cls(
            settings,
            parts_df.select(shard.alias("shard"), "pack"),
            n_shards,
            n_tokens,
            n_words,
            samples,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), scores and ``perplexity``.

        ``score`` is the log10 probability of the text, with each token's probability averaged over the samples, and
        ``perplexity`` is derived from it. ``base_score`` is the log10 probability under a unigram model with
        add-one-half smoothing. Both map all unseen words to a single out-of-vocabulary token.

        Null or empty text has only the end token. Rows are scored independently, regardless of ``doc_id``. Other
        columns are ignored, and empty input produces an empty result.
        """
        settings = self.settings
        n_shards = self.n_shards
        samples = self.samples
        base_total = self.n_tokens + 0.5 * (self.n_words + 1)

        def partition_keys(keys: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
            keys = np.sort(keys)
            return packs.deal(
                packs.make_table(keys[arrays.run_start_mask(keys)]), n_shards
            )

        def build_requests(block: pa.Table) -> tuple[np.ndarray, list[bytes]]:
            tokens, _ = _tokens(block.to_batches())
            (word_shards, word_packs), (pair_shards, pair_packs) = partition_keys(
                tokens
            ), partition_keys(_pair_keys(tokens))
            return (
                np.concatenate([word_shards, n_shards + pair_shards]),
                word_packs + pair_packs,
            )

        def lookup_counts(
            shard: int, requests: np.ndarray, stored_packs: list[bytes]
        ) -> np.ndarray:
            """Return each key's count and one field per sample. The sample fields are zero for pairs seen once."""
            results = np.zeros(
                (1 + settings.n_samples, requests.shape[1]), dtype=np.uint64
            )
            for table in (packs.concat_packs([packed])[0] for packed in stored_packs):
                results[: len(table) - 1] += arrays.lookup_sorted(
                    table[0], table[1:], requests[0]
                )
            return results

        def score_block(block: pa.Table, results: np.ndarray) -> list:
            tokens, offsets = _tokens(block.to_batches())
            words, word_idx = np.unique(tokens, return_inverse=True)
            _, pair_idx = np.unique(_pair_keys(tokens), return_inverse=True)
            counts = results[0, : len(words)]
            return [
                block["doc_id"],
                np.diff(offsets),
                arrays.sums((counts > 0).astype(np.int64)[word_idx], offsets),
                arrays.sums(np.log10((counts + 0.5) / base_total)[word_idx], offsets),
                arrays.sums(
                    np.log10(
                        _predictive_probabilities(
                            results, word_idx, len(words) + pair_idx, samples, settings
                        )
                    ),
                    offsets,
                ),
            ]

        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(n_cores, total_text_bytes(docs) // _BLOCK_BYTES + 1)
        n_passes = min(_SCORING_PASSES, n_blocks // n_cores)
        block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("block")
        texts_df = docs.select("doc_id", block, text_or_empty())
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        pass_dfs = (
            texts_df.where(F.col("block") % n_passes == pass_idx)
            for pass_idx in range(n_passes)
        )
        *earlier_dfs, last_df = (
            packs.lookup_in_shards(
                df, build_requests, lookup_counts, score_block, schema, self.counts
            )
            for df in pass_dfs
        )
        scored_df = reduce(
            DataFrame.union,
            [*map(runtime.checkpoint_and_release, earlier_dfs), last_df],
        )
        return scored_df.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )


def _predictive_probabilities(
    results: np.ndarray,
    word_idx: np.ndarray,
    pair_idx: np.ndarray,
    samples: tuple[_PosteriorSample, ...],
    settings: Settings,
) -> np.ndarray:
    """Return each token's mean probability over the samples, given its word and pair indices in the lookup results."""
    context_idx = np.roll(word_idx, 1)
    pair_counts = results[0, pair_idx]
    context_counts = results[0, context_idx]
    prob_sum = np.zeros(len(pair_idx))
    for field, sample in zip(results[1:], samples):
        context_tables, parent_counts = field.view(np.float32).reshape(-1, 2).T
        parent_prob = (
            parent_counts[word_idx].astype(float) + sample.spare
        ) / sample.total
        backoff_mass = sample.strength + settings.discount * context_tables[
            context_idx
        ].astype(float)
        discounted_counts = pair_counts - settings.discount * (
            pair_counts - field[pair_idx]
        )
        prob_sum += (discounted_counts + backoff_mass * parent_prob) / (
            sample.strength + context_counts
        )
    return prob_sum / len(samples)
