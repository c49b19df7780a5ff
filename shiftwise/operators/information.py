"""Mutual information between each feature and the label, from nearest-neighbour distances (Ross, 2014).

For every value, the estimator needs the distance to its k-th neighbour in the same class and the number
of values of any class within that distance. A single shuffle turns rows into sorted runs of one feature each.
Features with many values are range-partitioned to bound their size. The few values near a range boundary,
whose neighbours may lie in other ranges, are then resolved exactly by counting in a second read of the ranges.
Large tables are processed in several passes, with only one pass's shuffle files on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise import runtime
from shiftwise.functions.arrays import digamma, hashed_bits, to_matrix
from shiftwise.operators.alignment import feature_moments
from shiftwise.operators.blocks import Block, Blocks, FitShape
from shiftwise.operators.summaries import Moments

# A task holds one range (about 2 MB) in memory at a time.
RANGE_ROWS = 1 << 18
# Features are processed in several passes if the range boundary table would exceed this size.
MAX_BOUNDARIES = 1 << 22
# A pass shuffles about this many values per core. Each pass rescans the rows, so passes per fit are capped.
PASS_VALUES_PER_CORE = 1 << 24
MAX_PASSES_PER_FIT = 12

_SAMPLE_ROWS_PER_RANGE = 64
_RANGES_PER_BATCH = 1024
_VALUE_BITS = 58
_DISTANCE_SENTINEL = 1 << 62
_FEATURE_KEYS = ["fit", "feature"]
_RANGE_KEYS = [*_FEATURE_KEYS, "range_no"]

Ranks = Mapping[int, tuple[int, int]]


@dataclass(frozen=True)
class _KeyEncoder:
    """Encodes a fit's feature values as integer keys so that distances are exact.

    A key is the scaled value plus a small jitter hashed from the row id, with the label in its lowest bit.
    The jitter breaks ties, which spreads a frequent value across several ranges.
    """

    features: np.ndarray
    moments: Moments
    seed: int
    boundaries: np.ndarray

    def keys(self, block: Block) -> np.ndarray:
        low = self.moments.low[self.features, None]
        high = self.moments.high[self.features, None]
        scaled = (
            (block.x.T[self.features] - low)
            / np.where(high > low, high - low, 1)
            * 2.0**_VALUE_BITS
        )
        jitter = hashed_bits(
            block.ids, self.seed, self.features, self.moments.count.bit_length() + 12
        )
        return np.sort(2 * (scaled.astype(np.int64) + jitter) + block.labels, axis=1)

    def pieces(self, block: Block) -> Iterator[pa.RecordBatch]:
        """Yield the block's keys as one list per feature and range."""
        keys = self.keys(block)
        ends = np.array(
            [
                np.searchsorted(feature_keys, boundaries)
                for feature_keys, boundaries in zip(keys, self.boundaries)
            ]
        )
        sizes = np.diff(ends, axis=1, prepend=0, append=len(block))
        feature_idx, range_no = np.nonzero(sizes)
        key_lists = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sizes[sizes > 0])).astype(np.int32), keys.ravel()
        )
        columns = [
            np.full(len(feature_idx), block.fit),
            self.features[feature_idx],
            range_no,
            key_lists,
        ]
        yield pa.record_batch(columns, names=[*_RANGE_KEYS, "keys"])


def mutual_information(
    train: Blocks, k: int = 3, seed: int = 42
) -> dict[int, np.ndarray]:
    """Estimate each feature's mutual information with the label in nats, per fit. Single-row classes are excluded."""
    shapes = train.shapes
    moments = feature_moments(train)
    ranks = {
        fit: tuple(min(k, size - 1) for size in shape.class_sizes)
        for fit, shape in shapes.items()
    }
    ranks = {
        fit: class_ranks for fit, class_ranks in ranks.items() if min(class_ranks) > 0
    }
    n_ranges = math.ceil(train.n_rows / RANGE_ROWS)
    n_cores = train.spark.sparkContext.defaultParallelism

    digamma_sums = {fit: np.zeros(shape.width) for fit, shape in shapes.items()}
    for features_by_fit in _plan_passes(
        {fit: shapes[fit] for fit in ranks}, n_ranges, n_cores
    ):
        encoders = {
            f: _KeyEncoder(
                features, moments[f], seed, np.zeros((len(features), 0), np.int64)
            )
            for f, features in features_by_fit.items()
        }
        if n_ranges > 1:
            encoders = _fit_range_boundaries(train, encoders, n_ranges, seed)
        sums_df = _digamma_sums(_pieces(train, encoders), ranks, n_ranges)
        sums_df = (
            (runtime.checkpoint_and_release(sums_df) if train.from_cache else sums_df)
            .toArrow()
            .to_pandas()
        )
        for fit, rows in sums_df.groupby("fit"):
            digamma_sums[fit][rows["feature"]] = rows["total"]

    def estimate(fit: int) -> np.ndarray:
        class_sizes = np.array(shapes[fit].class_sizes)
        class_term = class_sizes @ (digamma(ranks[fit]) - digamma(class_sizes))
        return np.maximum(
            0,
            digamma(class_sizes.sum())
            + (class_term - digamma_sums[fit]) / class_sizes.sum(),
        )

    return {
        fit: estimate(fit) if fit in ranks else np.zeros(shape.width)
        for fit, shape in shapes.items()
    }


def _plan_passes(
    shapes: Mapping[int, FitShape], n_ranges: int, n_cores: int
) -> Iterator[dict[int, np.ndarray]]:
    """Yield the feature indices to process in each pass, keyed by fit."""
    if not shapes:
        return
    n_rows = max(shape.n_rows for shape in shapes.values())
    widths = [shape.width for shape in shapes.values()]
    pass_size = max(
        n_cores * PASS_VALUES_PER_CORE // n_rows,
        math.ceil(max(widths) / MAX_PASSES_PER_FIT),
    )
    pass_size = max(1, min(pass_size, MAX_BOUNDARIES // n_ranges))
    fits = np.repeat(list(shapes), widths)
    features = np.concatenate([np.arange(width) for width in widths])
    for start in range(0, len(fits), pass_size):
        pass_fits, pass_features = (
            fits[start : start + pass_size],
            features[start : start + pass_size],
        )
        yield {
            int(fit): pass_features[pass_fits == fit] for fit in np.unique(pass_fits)
        }


def _pieces(train: Blocks, encoders: Mapping[int, _KeyEncoder]) -> DataFrame:
    shared_encoders = runtime.SharedParams(train.spark.sparkContext, encoders)
    return train.emit(
        lambda block: (
            shared_encoders[block.fit].pieces(block)
            if block.fit in shared_encoders.keys
            else ()
        ),
        "fit bigint, feature bigint, range_no bigint, keys array<bigint>",
    )


def _fit_range_boundaries(
    train: Blocks, encoders: Mapping[int, _KeyEncoder], n_ranges: int, seed: int
) -> dict[int, _KeyEncoder]:
    """Use sample quantiles to split each feature into ranges of roughly equal size."""
    fraction = (
        n_ranges
        * _SAMPLE_ROWS_PER_RANGE
        / min(shape.n_rows for shape in train.shapes.values())
    )
    keys_df = _pieces(
        train.map(lambda block: block.sample(fraction, seed)), encoders
    ).withColumn("key", F.explode("keys"))
    positions = F.transform(
        F.sequence(F.lit(1), F.lit(n_ranges - 1)),
        lambda i: i * F.size("sample") / n_ranges,
    )
    samples_df = keys_df.groupBy(*_FEATURE_KEYS).agg(
        F.sort_array(F.collect_list("key")).alias("sample")
    )
    boundaries = F.transform(
        positions, lambda position: F.get("sample", position.cast("int")).cast("double")
    )
    table = (
        samples_df.select(*_FEATURE_KEYS, boundaries.alias("boundaries"))
        .toArrow()
        .sort_by("feature")
    )
    fits = table["fit"].to_numpy()
    boundary_matrix = to_matrix(table["boundaries"]).astype(np.int64)
    return {
        fit: replace(encoder, boundaries=boundary_matrix[fits == fit])
        for fit, encoder in encoders.items()
    }


def _digamma_sums(key_chunks_df: DataFrame, ranks: Ranks, n_ranges: int) -> DataFrame:
    """Sum digamma(number of values within the k-NN radius) over all values of each fit and feature."""
    schema = "fit bigint, feature bigint, range_no bigint, total double, edge array<bigint>, open array<bigint>"
    range_results_df = _partition_by_range(key_chunks_df).mapInArrow(
        partial(_process_ranges, ranks, n_ranges), schema
    )
    totals_df = range_results_df.select(*_FEATURE_KEYS, "total")
    if n_ranges > 1:
        windows_df = range_results_df.groupBy(*_FEATURE_KEYS).applyInPandas(
            lambda edges_pdf: _build_boundary_windows(ranks, edges_pdf),
            "fit bigint, feature bigint, range_no bigint, "
            "window_no array<bigint>, centre array<bigint>, radius array<bigint>",
        )
        partial_counts_df = _partition_by_range(
            key_chunks_df.unionByName(windows_df, allowMissingColumns=True)
        ).mapInArrow(
            _count_keys_in_windows,
            "fit bigint, feature bigint, window_no bigint, n_within bigint",
        )
        window_counts_df = partial_counts_df.groupBy(*_FEATURE_KEYS, "window_no").agg(
            F.greatest(F.sum("n_within"), F.lit(1)).alias("n_within")
        )
        digamma_udf = F.pandas_udf(
            lambda counts: pd.Series(digamma(counts.to_numpy())), "double"
        )
        totals_df = totals_df.union(
            window_counts_df.select(*_FEATURE_KEYS, digamma_udf("n_within"))
        )
    return totals_df.groupBy(*_FEATURE_KEYS).agg(F.sum("total").alias("total"))


def _partition_by_range(df: DataFrame) -> DataFrame:
    return df.repartition(*_RANGE_KEYS).sortWithinPartitions(*_RANGE_KEYS)


def _iter_ranges(
    batches: Iterable[pa.RecordBatch], *list_cols: str
) -> Iterator[tuple[tuple, list[np.ndarray]]]:
    """Yield each range's id and its concatenated ``list_cols``. Rows must be sorted by ``_partition_by_range``."""

    def iter_batch_slices() -> Iterator[tuple[tuple, list[np.ndarray]]]:
        for batch in filter(len, batches):
            range_ids = np.column_stack(
                [batch[name].to_numpy() for name in _RANGE_KEYS]
            )
            ends = [
                *(np.flatnonzero(np.diff(range_ids, axis=0).any(axis=1)) + 1),
                len(batch),
            ]
            for start, end in zip([0, *ends], ends):
                yield tuple(range_ids[start].tolist()), [
                    batch[name][start:end].flatten().to_numpy() for name in list_cols
                ]

    for range_id, slices in groupby(iter_batch_slices(), itemgetter(0)):
        yield range_id, [
            np.concatenate(arrays) for arrays in zip(*map(itemgetter(1), slices))
        ]


def _split_by_class(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_positive = (keys & 1).astype(bool)
    return keys[~is_positive], keys[is_positive]


def _knn_radii(class_keys: np.ndarray, k: int) -> np.ndarray:
    """Return each sorted key's distance to its k-th nearest neighbour: the smallest radius covering k + 1 keys."""
    padded = np.concatenate(
        [[-_DISTANCE_SENTINEL] * k, class_keys, [_DISTANCE_SENTINEL] * k]
    )
    n = len(class_keys)
    candidate_radii = (
        np.maximum(
            class_keys - padded[i : i + n], padded[i + k : i + k + n] - class_keys
        )
        for i in range(k + 1)
    )
    return reduce(np.minimum, candidate_radii)


def _count_within_radii(
    keys: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    return np.maximum(
        keys.searchsorted(centres + radii)
        - keys.searchsorted(centres - radii, side="right"),
        0,
    )


def _process_range(
    keys: np.ndarray, ranks: tuple[int, int], first: bool, last: bool
) -> tuple[float, list, list]:
    """Return the digamma sum over the range's interior keys, the keys near its edges, and the unresolved keys.

    A key is unresolved if its neighbours may lie in another range.
    """
    total, edge_keys, unresolved_keys = 0.0, [], []
    for class_keys, k in zip(_split_by_class(keys), ranks):
        start = 0 if first else min(k, len(class_keys))
        stop = len(class_keys) if last else max(start, len(class_keys) - k)
        counts = _count_within_radii(
            keys, class_keys[start:stop], _knn_radii(class_keys, k)[start:stop]
        )
        total += digamma(np.maximum(counts, 1)).sum()
        if not (first and last):
            unresolved_keys += [*class_keys[:start], *class_keys[stop:]]
            edge_keys += [
                *class_keys[: 2 * k],
                *class_keys[max(2 * k, len(class_keys) - 2 * k) :],
            ]
    return total, edge_keys, unresolved_keys


def _process_ranges(
    ranks: Ranks, n_ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    results = (
        (
            fit,
            feature,
            range_no,
            *_process_range(
                np.sort(keys), ranks[fit], range_no == 0, range_no == n_ranges - 1
            ),
        )
        for (fit, feature, range_no), (keys,) in _iter_ranges(batches, "keys")
    )
    while rows := list(islice(results, _RANGES_PER_BATCH)):
        *scalar_columns, edge_keys, unresolved_keys = zip(*rows)
        key_lists = [
            pa.array(keys, pa.list_(pa.int64()))
            for keys in (edge_keys, unresolved_keys)
        ]
        yield pa.record_batch(
            [*map(pa.array, scalar_columns), *key_lists],
            names=[*_RANGE_KEYS, "total", "edge", "open"],
        )


def _build_boundary_windows(ranks: Ranks, edges_pdf: pd.DataFrame) -> pd.DataFrame:
    """Compute the unresolved keys' k-NN windows from a feature's edge keys, and list those that overlap each range."""
    edge_keys, unresolved_keys = (
        np.sort(np.concatenate(edges_pdf[name].tolist())).astype(np.int64)
        for name in ("edge", "open")
    )
    per_class = zip(
        _split_by_class(edge_keys),
        _split_by_class(unresolved_keys),
        ranks[edges_pdf["fit"].iloc[0]],
    )
    radii = np.concatenate(
        [
            _knn_radii(class_keys, k)[class_keys.searchsorted(query_keys)]
            for class_keys, query_keys, k in per_class
        ]
    )
    centres = np.concatenate(_split_by_class(unresolved_keys))
    overlaps = [
        np.flatnonzero((centres - radii < keys.max()) & (centres + radii > keys.min()))
        for keys in edges_pdf["edge"]
    ]
    return edges_pdf[_RANGE_KEYS].assign(
        window_no=overlaps,
        centre=[centres[idx] for idx in overlaps],
        radius=[radii[idx] for idx in overlaps],
    )


def _count_keys_in_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (fit, feature, _), (keys, window_ids, centres, radii) in _iter_ranges(
        batches, "keys", "window_no", "centre", "radius"
    ):
        group_columns = [np.full(len(window_ids), value) for value in (fit, feature)]
        counts = _count_within_radii(np.sort(keys), centres, radii)
        yield pa.record_batch(
            [*group_columns, window_ids, counts],
            names=[*_FEATURE_KEYS, "window_no", "n_within"],
        )
