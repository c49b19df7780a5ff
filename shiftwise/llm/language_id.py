"""Language identification by the cross-entropy of per-language Kneser-Ney character models."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise import runtime
from shiftwise.llm import arrays
from shiftwise.llm.batches import (
    Batches,
    binary_array,
    flatten_binary,
    list_array,
    map_batches,
)
from shiftwise.llm.kneser_ney import (
    CharacterModel,
    NgramLevel,
    PrunedModel,
    suffix_hashes,
)

UNDETERMINED = "und"

# Maximum number of distinct language labels allowed in the training data.
MAX_LANGUAGES = 2_000

_START_MARKER = "\x02"
_CHUNK_CHARS = 1 << 21
_COUNT_COLUMNS = ("all", "rest")
# Hold out one in N labelled texts for calibration. A language needs a minimum number of them to get a ceiling.
_CALIBRATION_SHARE = 10
_MIN_CALIBRATION_TEXTS = 20
_SHARPNESS_GRID = tuple(2 ** (step / 2) for step in range(-8, 7))


def _chunk_texts(texts: list[str], order: int) -> Iterator[tuple[list[int], list[str]]]:
    """Yield row indices and text chunks in batches of bounded size. Each chunk is prefixed with its context."""
    rows, chunks, size = [], [], 0
    for row, text in enumerate(texts):
        padded = _START_MARKER * (order - 1) + text.lower()
        for start in range(0, len(padded) - order + 1, _CHUNK_CHARS):
            rows.append(row)
            chunks.append(padded[start : start + _CHUNK_CHARS + order - 1])
            size += len(chunks[-1])
            if size >= _CHUNK_CHARS:
                yield rows, chunks
                rows, chunks, size = [], [], 0
    if rows:
        yield rows, chunks


def _extract_ngrams(
    chunks: list[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ``chunks``, the n-gram index at each position, and the chunk offsets."""
    code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), dtype="<u4")
    sizes = np.array([len(chunk) for chunk in chunks])
    is_valid_start = np.ones(len(code_points), dtype=bool)
    is_valid_start[np.cumsum(sizes)[:, None] - np.arange(1, order)] = False
    positions = np.flatnonzero(is_valid_start)
    encoded = pa.array(
        arrays.hash_windows(code_points.astype(np.uint64), order)[positions]
    ).dictionary_encode()
    gram_ids = encoded.indices.to_numpy().astype(np.intp)
    gram_starts = np.empty(len(encoded.dictionary), dtype=np.int64)
    gram_starts[gram_ids] = positions
    return (
        code_points[gram_starts[:, None] + np.arange(order)],
        gram_ids,
        arrays.lengths_to_offsets(sizes - order + 1),
    )


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, both over every text (``all``) and excluding the holdout set (``rest``)."""

    def count_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for group in (
                pa.table(batch)
                .group_by(["lang", "held_back"], use_threads=False)
                .aggregate([])
                .to_pylist()
            ):
                mask = pc.and_(
                    *(pc.equal(batch[name], value) for name, value in group.items())
                )
                for _, chunks in _chunk_texts(
                    batch["text"].filter(mask).to_pylist(), order
                ):
                    grams, gram_ids, _ = _extract_ngrams(chunks, order)
                    packed = binary_array(
                        grams.view(np.uint8).ravel(),
                        4 * order * np.arange(len(grams) + 1),
                    )
                    counts = np.bincount(gram_ids)
                    yield [
                        pa.repeat(group["lang"], len(grams)),
                        packed,
                        counts,
                        counts * (not group["held_back"]),
                    ]

    partial_counts = map_batches(
        labelled, count_batches, "lang string, gram binary, all long, rest long"
    )
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("all").alias("all"), F.sum("rest").alias("rest")
    )


def _prune_ngrams(counts: DataFrame, order: int, max_per_language: int) -> DataFrame:
    """Keep each language's most frequent n-grams, their suffixes and all unigrams, with pre-pruning statistics."""
    with_thresholds = counts.join(
        F.broadcast(_min_count_thresholds(counts, max_per_language)), "lang", "left"
    )
    levels = [
        with_thresholds.select(
            "lang",
            "gram",
            *_COUNT_COLUMNS,
            (F.col("all") >= F.col("least")).alias("kept"),
        )
    ]
    continuation_counts = [
        F.count_if(F.col(name) > 0).alias(name) for name in _COUNT_COLUMNS
    ]
    for _ in range(order - 1):
        by_suffix = levels[-1].groupBy("lang", F.substr("gram", F.lit(5)).alias("gram"))
        levels.append(by_suffix.agg(*continuation_counts, F.max("kept").alias("kept")))
    grams = reduce(DataFrame.unionByName, levels).withColumn(
        "n_bytes", F.length("gram")
    )
    grams = grams.withColumn(
        "context", F.substr("gram", F.lit(1), F.col("n_bytes") - 4)
    )

    totals = grams.groupBy("lang", "context").agg(
        *(F.sum(name).alias(f"{name}_total") for name in _COUNT_COLUMNS)
    )
    count_of_counts = [
        F.count_if(F.col(name) == n).alias(f"{name}_{n}")
        for name in _COUNT_COLUMNS
        for n in (1, 2)
    ]
    retained = (
        grams.where("kept OR n_bytes = 4")
        .join(totals, ["lang", "context"])
        .drop("kept", "context")
    )
    return retained.join(
        F.broadcast(grams.groupBy("lang", "n_bytes").agg(*count_of_counts)),
        ["lang", "n_bytes"],
    )


def _code_points(ngrams: pa.Table) -> np.ndarray:
    return (
        flatten_binary(ngrams["gram"].combine_chunks())[0]
        .view("<u4")
        .reshape(ngrams.num_rows, -1)
    )


def _build_unpruned_model(ngrams: pa.Table, counts: str) -> CharacterModel:
    return CharacterModel(_code_points(ngrams), ngrams[counts].to_numpy())


def _build_pruned_model(ngrams: pa.Table, counts: str) -> CharacterModel:
    def build_level(n_bytes: int) -> NgramLevel:
        grams = ngrams.filter(pc.field("n_bytes") == n_bytes)
        once, twice = (grams[f"{counts}_{n}"][0].as_py() for n in (1, 2))
        return NgramLevel(
            _code_points(grams),
            grams[counts].to_numpy(),
            grams[f"{counts}_total"].to_numpy(),
            once,
            twice,
        )

    return PrunedModel(map(build_level, ngrams["n_bytes"].unique().to_pylist()))


def _group_by_language(ngrams: pa.Table, counts: str) -> Iterator[tuple[str, pa.Table]]:
    ngrams = ngrams.filter(pc.field(counts) > 0)
    for language in sorted(ngrams["lang"].unique().to_pylist()):
        yield language, ngrams.filter(pc.field("lang") == language)


def _text_if_has_letter() -> Column:
    """Return ``text`` as valid UTF-8 if it contains a letter, otherwise an empty string."""
    return (
        F.when(F.col("text").rlike(r"\p{L}"), F.make_valid_utf8("text"))
        .otherwise("")
        .alias("text")
    )


def _confidence(entropy: Column, sharpness: Column) -> Column:
    """Return the softmax probability for one of a row's ``entropies``, scaling logits by sqrt(text length)."""
    scale = sharpness * F.sqrt("n_chars")
    min_entropy = F.array_min("entropies")
    total = F.aggregate(
        "entropies", F.lit(0.0), lambda acc, x: acc + F.exp(scale * (min_entropy - x))
    )
    return F.exp(scale * (min_entropy - entropy)) / total


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one character model per language and calibrated cross-entropy scores."""

    order: int
    models: Mapping[str, CharacterModel]
    sharpness: float = 1.0
    ceilings: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        acceptance: float = 0.99,
        max_ngrams: int = 4_000_000,
    ) -> LanguageIdentifier:
        """Train on the full ``text`` of each row with a non-null ``lang`` and a letter, including duplicate rows.

        To bound the size of the broadcast models, each language keeps all its unigrams and its most frequent n-grams,
        up to an equal share of ``max_ngrams``. Totals, continuation counts and discounts are computed before pruning.

        A tenth of the texts is held out, split by hash so that duplicates stay together, and scored by models trained
        on the rest. The scores determine the sharpness that minimizes log loss and, for each language with enough
        holdout texts, a cross-entropy ceiling at the ``acceptance`` quantile.
        """
        labelled = docs.select("lang", _text_if_has_letter()).where(
            F.col("lang").isNotNull()
        )
        labelled = labelled.withColumn(
            "held_back", F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_SHARE)) == 0
        )
        counts = runtime.checkpoint(_count_ngrams(labelled, order))
        n_languages, largest_vocab_size = (
            counts.groupBy("lang").count().agg(F.count("*"), F.max("count")).first()
        )
        if n_languages > MAX_LANGUAGES:
            raise ValueError(
                f"{n_languages} distinct labels are more than {MAX_LANGUAGES} languages"
            )

        max_per_language = max_ngrams // max(n_languages, 1)
        if (largest_vocab_size or 0) <= max_per_language:
            ngrams, build_model = counts.toArrow(), _build_unpruned_model
        else:
            ngrams, build_model = (
                _prune_ngrams(counts, order, max_per_language).toArrow(),
                _build_pruned_model,
            )
        initial = cls(
            order,
            {
                lang: build_model(grams, "rest")
                for lang, grams in _group_by_language(ngrams, "rest")
            },
        )
        calibrated = (
            initial._calibrated(labelled.where("held_back"), acceptance)
            if initial.models
            else initial
        )
        models = {
            lang: build_model(grams, "all")
            for lang, grams in _group_by_language(ngrams, "all")
        }
        return replace(calibrated, models=models)

    def _entropies(self, texts: DataFrame, passthrough_ddl: str) -> DataFrame:
        """Return the first input column, ``n_chars``, and the per-model ``entropies`` in bits per character."""
        broadcast_models = texts.sparkSession.sparkContext.broadcast(
            list(self.models.values())
        )
        order = self.order

        def score_batches(batches: Batches) -> Iterator[list]:
            for batch in batches:
                bits = np.zeros((batch.num_rows, len(broadcast_models.value)))
                n_chars = np.zeros(batch.num_rows, dtype=np.int64)
                for rows, chunks in _chunk_texts(batch["text"].to_pylist(), order):
                    grams, gram_ids, offsets = _extract_ngrams(chunks, order)
                    hashes = suffix_hashes(grams), suffix_hashes(grams[:, :-1])
                    np.add.at(n_chars, rows, np.diff(offsets))
                    for model_bits, model in zip(bits.T, broadcast_models.value):
                        surprisal = -np.log2(model.probabilities(*hashes))
                        np.add.at(
                            model_bits,
                            rows,
                            arrays.sums(surprisal.take(gram_ids), offsets),
                        )
                entropies = (bits / np.maximum(n_chars, 1)[:, None]).ravel()
                yield [
                    batch[0],
                    n_chars,
                    list_array(
                        entropies, bits.shape[1] * np.arange(batch.num_rows + 1)
                    ),
                ]

        return map_batches(
            texts,
            score_batches,
            f"{passthrough_ddl}, n_chars long, entropies array<double>",
        )

    def _calibrated(self, holdout: DataFrame, acceptance: float) -> LanguageIdentifier:
        languages = list(self.models)
        scored = self._entropies(
            holdout.where(F.col("lang").isin(languages)).select("lang", "text"),
            "lang string",
        )
        label_entropy = F.element_at(
            "entropies", F.array_position(F.lit(languages), F.col("lang")).cast("int")
        )
        scored = scored.where("n_chars > 0").withColumn("own", label_entropy)
        # Round losses to integers for order-independent sums, and entropies to keep the exact percentile's state small.
        losses = [
            F.round(-1e6 * F.log(_confidence(F.col("own"), F.lit(value)) + 1e-9))
            for value in _SHARPNESS_GRID
        ]
        summary = scored.groupBy("lang").agg(
            F.count("*").alias("n_texts"),
            F.percentile(F.ceil(100 * F.col("own")) / 100, acceptance).alias("ceiling"),
            F.array(*(F.sum(loss) for loss in losses)).alias("losses"),
        )
        if not (rows := summary.collect()):
            return self
        sharpness = _SHARPNESS_GRID[
            np.sum([row.losses for row in rows], axis=0).argmin()
        ]
        ceilings = {
            row.lang: row.ceiling
            for row in rows
            if row.n_texts >= _MIN_CALIBRATION_TEXTS
        }
        return replace(self, sharpness=sharpness, ceilings=ceilings)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id`` and predicted language, using only its full ``text`` and no shuffle.

        ``lang_pred`` is the language with the lowest ``cross_entropy`` (bits per character), with ties broken
        alphabetically. ``score`` is the calibrated probability that it is correct among the trained languages.
        ``rejected`` is true if the cross-entropy exceeds that language's ceiling, which suggests an unseen language.

        Null texts, texts with no letters, and all texts if no language was trained are labelled ``und`` and rejected,
        with a zero score and null cross-entropy. Rows are scored independently, regardless of id. Other columns are
        ignored, and empty input returns an empty result.
        """
        scored = self._entropies(
            docs.select("doc_id", _text_if_has_letter()), "doc_id long"
        )
        scored = scored.withColumn(
            "cross_entropy", F.when(F.col("n_chars") > 0, F.array_min("entropies"))
        )
        entropy = F.col("cross_entropy")
        best_idx = F.array_position("entropies", entropy).cast("int")
        languages = F.lit(list(self.models)).cast("array<string>")
        ceilings = F.lit(
            [self.ceilings.get(lang, np.inf) for lang in self.models]
        ).cast("array<double>")
        return scored.select(
            "doc_id",
            F.coalesce(F.element_at(languages, best_idx), F.lit(UNDETERMINED)).alias(
                "lang_pred"
            ),
            F.when(entropy.isNotNull(), _confidence(entropy, F.lit(self.sharpness)))
            .otherwise(0.0)
            .alias("score"),
            entropy,
            F.coalesce(entropy > F.element_at(ceilings, best_idx), F.lit(True)).alias(
                "rejected"
            ),
        )


def _min_count_thresholds(counts: DataFrame, max_per_language: int) -> DataFrame:
    """Return each language's lowest count threshold (``least``) that keeps at most ``max_per_language`` n-grams."""
    histogram = counts.groupBy("lang", "all").agg(F.count("*").alias("n_grams"))
    cumulative_ngrams = F.sum("n_grams").over(
        Window.partitionBy("lang").orderBy(F.desc("all"))
    )
    within_limit = histogram.withColumn(
        "fits", cumulative_ngrams <= max_per_language
    ).where("fits")
    return within_limit.groupBy("lang").agg(F.min("all").alias("least"))
