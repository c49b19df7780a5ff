"""Label-supervised UMAP as table work (McInnes, Healy and Melville, 2018).

The fuzzy graph is a neighbour join and two aggregations. The layout cuts the graph's edges into parts of
bounded size; each part runs some epochs of gradient descent on its own copy of the positions it touches,
and the copies are then averaged. New rows are placed among their nearest labelled rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise import runtime
from shiftwise.functions.arrays import to_list_array, to_matrix
from shiftwise.operators.blocks import BLOCK_CELLS, Blocks
from shiftwise.operators.neighbours import NeighbourIndex
from shiftwise.operators.projection import Projection, fit_pca

N_NEIGHBOURS = 15
# An edge between rows of different labels keeps this share of its weight.
LABEL_MISMATCH_WEIGHT = math.exp(-5)
# A row's bandwidth is at least this share of the mean distance in its neighbourhood.
MIN_BANDWIDTH_RATIO = 1e-3

_PART_ROWS = 8192
# A small graph is still cut into this many parts of at least that many rows, whatever the cluster.
_MIN_PARTS, _MIN_PART_ROWS = 8, 256
_INITIAL_STDDEV = 2.5
_GRADIENT_LIMIT = 4.0
_PART_KEYS = ("fit", "part")


def memberships(distances: np.ndarray, n_neighbours: int = N_NEIGHBOURS) -> np.ndarray:
    """Per row of distances, weights ``exp(-(d - nearest) / bandwidth)`` that sum to ``log2(n_neighbours)``."""
    nearest = np.where(distances > 0, distances, np.inf).min(axis=1, keepdims=True)
    excess = np.maximum(distances - nearest, 0)
    target = math.log2(n_neighbours)
    floor = np.maximum(
        MIN_BANDWIDTH_RATIO * distances.sum(axis=1, keepdims=True) / n_neighbours,
        1e-300,
    )
    low = np.log(floor)
    high = np.log(floor) + (30.0 if distances.shape[1] > target else 0.0)
    for _ in range(40):
        middle = (low + high) / 2
        too_wide = np.exp(-excess / np.exp(middle)).sum(axis=1, keepdims=True) > target
        low = np.where(too_wide, low, middle)
        high = np.where(too_wide, middle, high)
    return np.exp(-excess / np.exp(low))


def fuzzy_graph(train: Blocks, index: NeighbourIndex) -> DataFrame:
    """One row per pair of which either is the other's neighbour: ``low_id``, ``high_id``, distance, weight.

    ``owner_id`` is an end that has the other among its own neighbours, so no row owns more than ``k`` edges.
    """
    others = index.search(replace(train, keys=("sample_id", "label"))).where(
        "neighbour_id != sample_id"
    )
    directed = _with_memberships(
        others, ["fit", "sample_id", "label"], index.k - 1, index.k
    )
    pair = "sample_id", "neighbour_id"
    ends = F.least(*pair).alias("low_id"), F.greatest(*pair).alias("high_id")
    either = F.sum("weight") - F.when(
        F.count("*") == 2, F.min("weight") * F.max("weight")
    ).otherwise(0.0)
    agreement = F.when(
        F.bool_and(F.col("label") == F.col("neighbour_label")), 1.0
    ).otherwise(LABEL_MISMATCH_WEIGHT)
    return directed.groupBy("fit", *ends).agg(
        F.min("distance").alias("distance"),
        (either * agreement).alias("weight"),
        F.min("sample_id").alias("owner_id"),
    )


@dataclass(frozen=True)
class Embedding:
    """The labelled rows' positions, and the index that finds a new row's place among them."""

    index: NeighbourIndex
    positions: DataFrame
    n_components: int

    def transform(self, blocks: Blocks) -> Blocks:
        """Place each row at the weighted mean of its neighbours; a row equal to labelled ones joins them."""
        keys, k = ["fit", *blocks.keys], self.index.k
        near = _with_memberships(self.index.search(blocks), keys, k, k)
        near = near.where((F.col("nearest_distance") > 0) | (F.col("distance") == 0))
        anchors = self.positions.withColumnRenamed("vertex_id", "neighbour_id")
        placed = near.join(anchors, ["fit", "neighbour_id"]).groupBy(*keys)
        return blocks.join(
            placed.agg(_mean_position(self.n_components).alias("features"))
        )


@dataclass(frozen=True)
class UmapLearner:
    """``n_merges`` averagings of the parts, with ``epochs_per_merge`` epochs before each.

    A ``recall`` below 1 builds the graph from approximate neighbours, which costs less on large tables.
    """

    n_components: int = 2
    n_neighbours: int = N_NEIGHBOURS
    min_distance: float = 0.1
    n_merges: int = 10
    epochs_per_merge: int = 20
    negative_samples: int = 5
    seed: int = 42
    recall: float = 1.0

    def fit(self, train: Blocks) -> Embedding:
        index = NeighbourIndex.build(train, self.n_neighbours, self.seed).with_recall(
            train, self.recall, self.seed
        )
        part_rows = min(
            _PART_ROWS, BLOCK_CELLS // (self.n_neighbours * self.n_components)
        )
        n_parts = max(
            math.ceil(train.n_rows / part_rows),
            min(_MIN_PARTS, train.n_rows // _MIN_PART_ROWS),
        )
        edges = fuzzy_graph(train, index).withColumn(
            "part", F.pmod(F.hash("owner_id"), F.lit(n_parts))
        )
        edges = runtime.checkpoint(
            edges.select(*_PART_KEYS, "low_id", "high_id", "weight")
        )
        touched = edges.select(
            *_PART_KEYS, F.explode(F.array("low_id", "high_id")).alias("vertex_id")
        ).distinct()
        # Fresh aliases keep these keys apart from the edges' own when the two are cogrouped.
        touched = runtime.checkpoint(
            touched.select([F.col(name).alias(name) for name in touched.columns])
        )

        positions = self._start(train)
        curve = fit_similarity_curve(self.min_distance)
        for merge_no in range(self.n_merges):
            copies = (
                touched.join(positions, ["fit", "vertex_id"])
                .groupBy(*_PART_KEYS)
                .cogroup(edges.groupBy(*_PART_KEYS))
            )
            moved = copies.applyInArrow(
                self._descent(merge_no, curve),
                "fit int, vertex_id bigint, weight double, position array<double>",
            )
            merged = moved.groupBy("fit", "vertex_id").agg(
                _mean_position(self.n_components).alias("position")
            )
            positions = runtime.checkpoint(merged)
        return Embedding(index, positions, self.n_components)

    def _start(self, train: Blocks) -> DataFrame:
        """Principal coordinates at the scale of a finished layout, which gives the parts a common frame."""

        def scaled(projection: Projection) -> Projection:
            axes = np.zeros((len(projection.axes), self.n_components))
            axes[:, : len(projection.variances)] = projection.axes
            return replace(
                projection,
                axes=axes * _INITIAL_STDDEV / math.sqrt(projection.variances[0]),
            )

        stage = fit_pca(train, self.n_components, self.seed)
        stage = replace(
            stage,
            functions={
                fit: scaled(projection) for fit, projection in stage.functions.items()
            },
        )
        return (
            stage.transform(train)
            .to_rows()
            .selectExpr("fit", "sample_id AS vertex_id", "features AS position")
        )

    def _descent(self, merge_no: int, curve: tuple[float, float]):
        def descend(vertices: pa.Table, edges: pa.Table) -> pa.Table:
            vertices = vertices.sort_by("vertex_id")
            edges = edges.sort_by([("low_id", "ascending"), ("high_id", "ascending")])
            ids = vertices["vertex_id"].to_numpy()
            position = to_matrix(vertices["position"]).copy()
            low, high = (
                ids.searchsorted(edges[end].to_numpy()) for end in ("low_id", "high_id")
            )
            head = np.append(low, high)
            tail = np.append(high, low)
            weight = np.tile(edges["weight"].to_numpy(), 2)
            random = np.random.default_rng(
                [self.seed, merge_no, vertices["part"][0].as_py()]
            )
            for epoch in range(self.epochs_per_merge):
                rate = 1 - (merge_no + epoch / self.epochs_per_merge) / self.n_merges
                drawn = np.flatnonzero(random.random(len(weight)) < weight)
                _apply_gradient_step(
                    position, head[drawn], tail[drawn], rate, curve, attract=True
                )
                for _ in range(self.negative_samples):
                    _apply_gradient_step(
                        position,
                        head[drawn],
                        random.integers(len(ids), size=len(drawn)),
                        rate,
                        curve,
                        attract=False,
                    )
            say = np.bincount(head, weight, len(ids)) + 1e-12
            return pa.table(
                {
                    "fit": vertices["fit"],
                    "vertex_id": ids,
                    "weight": say,
                    "position": to_list_array(position),
                }
            )

        return descend


def _with_memberships(
    neighbours: DataFrame, keys: list[str], n_kept: int, n_neighbours: int
) -> DataFrame:
    """Each query's first ``n_kept`` neighbours, with their membership ``weight``."""

    def weigh(distances: pd.Series) -> pd.Series:
        weights = pd.Series(index=distances.index, dtype=object)
        for _, alike in distances.groupby(distances.map(len)):
            weights[alike.index] = pd.Series(
                list(memberships(np.vstack(alike), n_neighbours)), alike.index
            )
        return weights

    nearest = F.slice(
        F.sort_array(
            F.collect_list(F.struct("distance", "neighbour_id", "neighbour_label"))
        ),
        1,
        n_kept,
    )
    weighted = neighbours.groupBy(*keys).agg(nearest.alias("near"))
    weighted = weighted.withColumn(
        "weight", F.pandas_udf(weigh, "array<double>")("near.distance")
    )
    first = F.col("near")[0]["distance"].alias("nearest_distance")
    pairs = weighted.select(
        *keys, first, F.inline_outer(F.arrays_zip("near", "weight"))
    )
    return pairs.select(*keys, "nearest_distance", "near.*", "weight")


def _mean_position(n_components: int) -> Column:
    means = (
        f"sum(weight * position[{axis}]) / sum(weight)" for axis in range(n_components)
    )
    return F.expr(f"array({', '.join(means)})")


def fit_similarity_curve(min_distance: float) -> tuple[float, float]:
    """``a`` and ``b`` for which ``1 / (1 + a * d**(2 * b))`` is closest to 1 up to ``min_distance``, then decay."""
    distance = np.linspace(0, 3, 300)[1:]
    wanted = np.exp(-np.maximum(distance - min_distance, 0))
    parameters = np.array([0.0, 1.0])
    terms = np.column_stack([np.ones(len(distance)), 2 * np.log(distance)])
    for _ in range(50):
        similarity = 1 / (1 + np.exp(terms @ parameters))
        slopes = -(similarity * (1 - similarity))[:, None] * terms
        parameters += np.linalg.lstsq(slopes, wanted - similarity)[0]
    return math.exp(parameters[0]), float(parameters[1])


def _apply_gradient_step(
    position: np.ndarray,
    head: np.ndarray,
    tail: np.ndarray,
    rate: float,
    curve: tuple,
    attract: bool,
) -> None:
    """One gradient step of the cross-entropy for each pair, applied to its head."""
    a, b = curve
    gap = position[head] - position[tail]
    squared = np.maximum(np.einsum("ij,ij->i", gap, gap), 1e-12)
    powered = a * squared**b
    force = -2 * b * powered / squared if attract else 2 * b / (0.001 + squared)
    np.add.at(
        position,
        head,
        rate
        * np.clip(
            (force / (1 + powered))[:, None] * gap, -_GRADIENT_LIMIT, _GRADIENT_LIMIT
        ),
    )
