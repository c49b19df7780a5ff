"""K-nearest-neighbour (k-NN) search as a join on Voronoi cells, and a k-NN classifier built on it.

Labelled rows (the index members) are partitioned by nearest centroid. A query probes only the cells whose boundary
is within an upper bound on its k-th neighbour distance, so the search is exact (Lu, Shen, Chen and Ooi, 2012).
Approximate search scales that bound by ``reach``, a fraction calibrated to meet the target recall.

Cells are bucketed into *shelves* of about one task's worth of rows. A query is shuffled once per shelf, however many
of its cells it probes. Skewed shelves are salted on both sides into *tiles* to limit the queries and members per task.
If the members fit under the broadcast threshold, they are broadcast instead and the queries are not shuffled.
If tiling would replicate rows too many times, as in high dimensions, ``search_nearest_neighbours`` is used instead
and returns the same neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftwise import runtime
from shiftwise.functions.arrays import hashed_uniform, to_list_array, to_matrix
from shiftwise.functions.distances import find_nearest_neighbours, squared_distances
from shiftwise.operators.blocks import BLOCK_CELLS, Block, Blocks
from shiftwise.operators.subsets import Subsets
from shiftwise.operators.sweep import search_nearest_neighbours

CELL_ROWS = 2048
TILE_MEMBERS = 65536
TILE_QUERIES = 32768
MAX_BROADCAST_MEMBER_BYTES = 64 << 20
# Up to this many excess duplicates are dropped by a broadcast anti join; more are dropped once, by a shuffle join.
MAX_BROADCAST_SURPLUS = 1 << 20
# Maximum replication factor for the tiled join. It does not apply to shuffles within SMALL_JOIN_BYTES.
MAX_JOIN_COPIES = 3
SMALL_JOIN_BYTES = 256 << 20

_LANDMARKS_PER_CELL = 32
_TILE_VALUES = 1 << 21
# A shelf of average-sized cells fills this fraction of a tile. Its cell count is capped to fit an int64 bitmask.
_SHELF_FILL, _MAX_SHELF_CELLS = 0.75, 63
_CALIBRATION_QUERIES = 400
_DUPLICATE_SQUARED_TOLERANCE = 1e-9
# Route every n-th query to estimate the size of the tiled join.
_ROUTE_STRIDE = 256

_TILE_KEYS = ("fit", "shelf", "member_part", "query_part")
_NEIGHBOUR_FIELDS = "fit int, neighbour_id bigint, neighbour_label int, distance double"


@dataclass(frozen=True)
class CellMap:
    """Cell centroids for one fit, plus the sampled landmark rows used to bound a query's search radius."""

    centres: np.ndarray
    landmarks: np.ndarray

    @classmethod
    def clustered(cls, landmarks: np.ndarray, n_cells: int, k: int) -> CellMap:
        """Run k-means seeded with the first ``n_cells`` shuffled landmarks, keeping cells with at least ``k`` of them."""
        cells = cls(landmarks[:n_cells], landmarks)
        for _ in range(8):
            _, assignments, sizes = np.unique(
                cells.home(landmarks), return_inverse=True, return_counts=True
            )
            sums = np.zeros((len(sizes), landmarks.shape[1]))
            np.add.at(sums, assignments, landmarks)
            cells = cls(sums / sizes[:, None], landmarks)
        sizes = np.bincount(cells.home(landmarks), minlength=len(cells.centres))
        return cls(
            cells.centres[sizes >= k] if sizes.max() >= k else cells.centres[:1],
            landmarks,
        )

    def home(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                sq_dists.argmin(axis=1)
                for sq_dists, _ in squared_distances(x, self.centres)
            ]
        )

    def bound(self, x: np.ndarray, k: int) -> np.ndarray:
        """Return an upper bound on each row's distance to its k-th nearest neighbour."""
        if len(self.landmarks) < k:
            return np.full(len(x), np.inf)
        chunks = squared_distances(x, self.landmarks)
        return np.sqrt(
            np.concatenate(
                [
                    np.partition(sq_dists, k - 1)[:, k - 1] + tol
                    for sq_dists, tol in chunks
                ]
            )
        )

    def remoteness(self, x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each row to each cell, as a fraction of the row's search bound."""
        lower_bounds = []
        for sq_dists, tol in squared_distances(x, self.centres):
            nearest_centres = self.centres[sq_dists.argmin(axis=1)]
            centre_sq_dists = np.vstack(
                [
                    sq + err[:, None]
                    for sq, err in squared_distances(nearest_centres, self.centres)
                ]
            )
            lower_bounds.append(
                np.maximum(sq_dists - (sq_dists.min(axis=1) + tol)[:, None], 0)
                / (2 * np.sqrt(centre_sq_dists))
            )
        return np.vstack(lower_bounds) / bounds[:, None]


@dataclass(frozen=True)
class NeighbourIndex:
    """A k-NN index of labelled rows partitioned into cells. The search is exact when ``reach`` is 1."""

    k: int
    maps: dict[int, CellMap]
    members: DataFrame
    reach: float = 1.0

    @classmethod
    def build(
        cls, train: Blocks, k: int, seed: int = 42, cell_rows: int = CELL_ROWS
    ) -> NeighbourIndex:
        cell_maps = _fit_cell_maps(train, k, seed, cell_rows)
        assigned_df = train.with_column(
            "cell", cell_maps, lambda block, cells: cells.home(block.x).astype(float)
        ).to_rows()
        members_df = assigned_df.selectExpr(
            "fit",
            "int(cell) AS cell",
            "sample_id AS neighbour_id",
            "label AS neighbour_label",
            "features",
        )
        return cls(k, cell_maps, _limit_duplicates(members_df, k, train.width))

    @property
    def width(self) -> int:
        """The largest number of features in any fit."""
        return max(cells.centres.shape[1] for cells in self.maps.values())

    def search(self, queries: Blocks) -> DataFrame:
        """Return each query's nearest neighbours with their 1-based rank in ``place``, breaking ties by lowest id."""
        schema = StructType(
            [
                *(queries.carried[key] for key in queries.keys),
                *StructType.fromDDL(_NEIGHBOUR_FIELDS),
            ]
        )
        n_members = self.members.count()
        if 8 * self.width * n_members <= MAX_BROADCAST_MEMBER_BYTES:
            return self._search_broadcast(queries, schema.add("place", "integer"))
        cell_rows = n_members / sum(len(cells.centres) for cells in self.maps.values())
        shelf_cells = int(
            np.clip(
                _SHELF_FILL * self._tile_rows(TILE_MEMBERS) / cell_rows,
                1,
                _MAX_SHELF_CELLS,
            )
        )
        n_queries, n_probes = self._traffic(queries, shelf_cells)
        # Each probe is replicated to every member partition of its shelf, and each member to every query partition.
        shelf_rows = min(shelf_cells * cell_rows, n_members)
        rows_per_probe = math.ceil(
            shelf_rows / self._tile_rows(TILE_MEMBERS)
        ) + shelf_rows / self._tile_rows(TILE_QUERIES)
        if n_probes * rows_per_probe > max(
            MAX_JOIN_COPIES * (n_queries + n_members),
            SMALL_JOIN_BYTES / (8 * self.width),
        ):
            return self._search_sweep(
                queries, n_queries, schema.add("place", "integer")
            )
        return self._search_tiles(queries, schema, shelf_cells)

    def with_recall(
        self, queries: Blocks, recall: float, seed: int = 42
    ) -> NeighbourIndex:
        """Return a copy of the index with the smallest ``reach`` that achieves ``recall`` on a sample of ``queries``.

        The sample has about ``_CALIBRATION_QUERIES`` rows per fit. Duplicates of a query are found at any reach and
        are excluded, so the training rows themselves can be used as queries.
        """
        if recall >= 1:
            return replace(self, reach=1.0)
        row_counts = queries.aggregate(lambda block, _: len(block))
        k = self.k
        fractions = {
            fit: _CALIBRATION_QUERIES / n_rows for fit, n_rows in row_counts.items()
        }
        nbytes = 8 * _CALIBRATION_QUERIES * self.width
        samples = queries.aggregate(
            lambda block, fraction: [block.sample(fraction, seed).x],
            fractions,
            lambda chunks, _: np.vstack(chunks),
            nbytes,
        )
        params = {fit: (sample, k) for fit, sample in samples.items()}
        required_reach = [np.zeros(1)]
        for fit, top_k in (
            Blocks.from_rows(self.members, ())
            .aggregate(_TopKNeighbours.of, params, nbytes=nbytes)
            .items()
        ):
            relative_dists = self.maps[fit].remoteness(
                samples[fit], self.maps[fit].bound(samples[fit], k)
            )
            required_reach.append(
                np.take_along_axis(relative_dists, top_k.cells, axis=1)[
                    top_k.squares > _DUPLICATE_SQUARED_TOLERANCE
                ]
            )
        return replace(
            self,
            reach=min(
                1.0,
                float(
                    np.quantile(np.concatenate(required_reach), recall, method="higher")
                ),
            ),
        )

    def _search_broadcast(self, queries: Blocks, schema: StructType) -> DataFrame:
        table = self.members.toArrow()
        keys = list(queries.keys)
        k = self.k
        reach = self.reach
        index_by_fit = {
            fit: (cells, table.filter(table["fit"].to_numpy() == fit))
            for fit, cells in self.maps.items()
        }
        broadcast_index = runtime.SharedParams(queries.spark.sparkContext, index_by_fit)

        def search_block(block: Block) -> Iterator[pa.RecordBatch]:
            cells, members = broadcast_index[block.fit]
            _, bounds, probe_mask = zip(*_route_queries(block, cells, k, reach))
            bounds, probe_mask = np.concatenate(bounds), np.vstack(probe_mask).T
            query_idx, member_idx, distances, ranks = _nearest_by_cell(
                block.x, bounds, lambda cell: probe_mask[cell], members, k
            )
            left = block.rows.select(keys).take(query_idx)
            right = members.select(["fit", "neighbour_id", "neighbour_label"]).take(
                member_idx
            )
            yield from pa.table(
                [*left.columns, *right.columns, distances, ranks], names=schema.names
            ).to_batches()

        return queries.emit(search_block, schema)

    def _traffic(self, queries: Blocks, shelf_cells: int) -> tuple[int, float]:
        """Return the query count and the estimated number of probed (query, shelf) pairs."""
        k, reach = self.k, self.reach

        def estimate_probes(block: Block, cells: CellMap) -> tuple[int, float]:
            sample = block.where(np.arange(len(block)) % _ROUTE_STRIDE == 0)
            bitmasks = (
                _encode_cell_bitmasks(mask, shelf_cells)
                for _, _, mask in _route_queries(sample, cells, k, reach)
            )
            return len(block), sum(map(np.count_nonzero, bitmasks)) * len(block) / len(
                sample
            )

        counts = queries.aggregate(estimate_probes, self.maps).values()
        return sum(n_queries for n_queries, _ in counts), sum(
            n_probes for _, n_probes in counts
        )

    def _search_sweep(
        self, queries: Blocks, n_queries: int, schema: StructType
    ) -> DataFrame:
        cell_maps = runtime.SharedParams(queries.spark.sparkContext, self.maps)
        k = self.k
        reach = self.reach

        def locate_queries(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            cells = cell_maps[block.fit]
            is_approximate = reach < 1 and len(cells.landmarks) >= k
            radius = (
                reach * cells.bound(block.x, k)
                if is_approximate
                else np.full(len(block), np.inf)
            )
            return cells.centres, cells.home(block.x), radius

        return search_nearest_neighbours(
            queries, n_queries, self.members, self.width, k, locate_queries, schema
        )

    def _search_tiles(
        self, queries: Blocks, schema: StructType, shelf_cells: int
    ) -> DataFrame:
        keys, k = queries.keys, self.k
        probes_df, members_df = self._tiled(queries, shelf_cells)

        def search_tile(probes: pa.Table, members: pa.Table) -> pa.Table:
            if not (len(probes) and len(members)):
                return pa.table({})
            x = to_matrix(probes["features"])
            bounds = probes["bound"].to_numpy()
            bitmasks = probes["bits"].to_numpy()
            query_idx, member_idx, distances, _ = _nearest_by_cell(
                x, bounds, lambda cell: (bitmasks >> cell % shelf_cells) & 1, members, k
            )
            left = probes.select([*keys, "fit"]).take(query_idx)
            right = members.select(["neighbour_id", "neighbour_label"]).take(member_idx)
            return pa.table(
                [*left.columns, *right.columns, distances], names=schema.names
            )

        candidates_df = (
            probes_df.groupBy(*_TILE_KEYS)
            .cogroup(members_df.groupBy(*_TILE_KEYS))
            .applyInArrow(search_tile, schema)
        )
        # Spark sorts fastest when the first key is the most selective one.
        rank = F.row_number().over(
            Window.partitionBy(*reversed(keys), "fit").orderBy(
                "distance", "neighbour_id"
            )
        )
        return candidates_df.withColumn("place", rank).where(F.col("place") <= k)

    def _tile_rows(self, max_rows: int) -> int:
        return min(max_rows, max(1, _TILE_VALUES // self.width))

    def _tiled(self, queries: Blocks, shelf_cells: int) -> tuple[DataFrame, DataFrame]:
        """Add tile keys to both sides of the join. The broadcast has one row per shelf, so it is smaller than ``maps``."""

        def count_partitions(n_rows: Column, max_tile_rows: int) -> Column:
            return F.ceil(n_rows / self._tile_rows(max_tile_rows)).cast("int")

        members_df = self.members.withColumn(
            "shelf", (F.col("cell") / shelf_cells).cast("int")
        )
        member_parts_df = members_df.groupBy("fit", "shelf").agg(
            count_partitions(F.count("*"), TILE_MEMBERS).alias("member_parts")
        )
        query_parts_df = self._demand(queries, shelf_cells).groupBy("fit", "shelf")
        query_parts_df = query_parts_df.agg(
            count_partitions(F.sum("n_rows"), TILE_QUERIES).alias("query_parts")
        )
        part_counts_df = F.broadcast(
            runtime.checkpoint(member_parts_df.join(query_parts_df, ["fit", "shelf"]))
        )

        def add_tile_keys(
            df: DataFrame, keys: Sequence[str], side: str, other_side: str
        ) -> DataFrame:
            return df.join(part_counts_df, ["fit", "shelf"]).select(
                *df.columns,
                F.pmod(F.hash(*keys), f"{side}_parts").alias(f"{side}_part"),
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)).alias(
                    f"{other_side}_part"
                ),
            )

        probes_df = add_tile_keys(
            self._visits(queries, shelf_cells), queries.keys, "query", "member"
        )
        return probes_df, add_tile_keys(members_df, ["neighbour_id"], "member", "query")

    def _demand(self, queries: Blocks, shelf_cells: int) -> DataFrame:
        cell_maps = runtime.SharedParams(queries.spark.sparkContext, self.maps)
        k = self.k
        reach = self.reach

        def count_probes(block: Block) -> Iterator[pa.RecordBatch]:
            routes = _route_queries(block, cell_maps[block.fit], k, reach)
            n_rows = sum(
                np.count_nonzero(_encode_cell_bitmasks(mask, shelf_cells), axis=0)
                for _, _, mask in routes
            )
            shelf_ids = np.flatnonzero(n_rows).astype(np.int32)
            yield pa.record_batch(
                {
                    "fit": np.full_like(shelf_ids, block.fit),
                    "shelf": shelf_ids,
                    "n_rows": n_rows[shelf_ids],
                }
            )

        return queries.emit(count_probes, "fit int, shelf int, n_rows bigint")

    def _visits(self, queries: Blocks, shelf_cells: int) -> DataFrame:
        cell_maps = runtime.SharedParams(queries.spark.sparkContext, self.maps)
        k = self.k
        reach = self.reach
        keys = list(queries.keys)
        probe_fields = StructType.fromDDL(
            "fit int, shelf int, bits bigint, bound double, features array<double>"
        )
        schema = StructType([*(queries.carried[key] for key in keys), *probe_fields])

        def replicate_queries(block: Block) -> Iterator[pa.RecordBatch]:
            for start, bounds, probe_mask in _route_queries(
                block, cell_maps[block.fit], k, reach
            ):
                bitmasks = _encode_cell_bitmasks(probe_mask, shelf_cells)
                row_idx, shelf_ids = np.nonzero(bitmasks)
                shelf_ids = shelf_ids.astype(np.int32)
                query_keys = block.rows.select(keys).take(start + row_idx)
                route_cols = [
                    np.full_like(shelf_ids, block.fit),
                    shelf_ids,
                    bitmasks[row_idx, shelf_ids],
                    bounds[row_idx],
                ]
                yield pa.record_batch(
                    [
                        *query_keys.columns,
                        *route_cols,
                        to_list_array(block.x[start + row_idx]),
                    ],
                    names=schema.names,
                )

        return queries.emit(replicate_queries, schema)


@dataclass(frozen=True)
class NeighbourClassifier:
    """A k-NN classifier that scores a row by the inverse-distance-weighted fraction of neighbours with label 1."""

    index: NeighbourIndex

    def votes(self, queries: Blocks) -> DataFrame:
        """Return ``probability``, ``nearest_id`` and ``nearest_distance`` for each query.

        If a query has exact matches (distance 0), only their labels contribute to the probability.
        """
        distance = F.col("distance")
        label = F.col("neighbour_label")
        weight = F.try_divide(F.lit(1.0), distance)
        probability = F.coalesce(
            F.avg(F.when(distance == 0, label)), F.sum(weight * label) / F.sum(weight)
        )
        return (
            self.index.search(queries)
            .groupBy("fit", *queries.keys)
            .agg(
                probability.alias("probability"),
                _nearest_value("neighbour_id").alias("nearest_id"),
                _nearest_value("distance").alias("nearest_distance"),
            )
        )

    def score(self, blocks: Blocks, name: str) -> Blocks:
        return blocks.join(
            self.votes(blocks).select(
                "fit", *blocks.keys, F.col("probability").alias(name)
            )
        )


@dataclass(frozen=True)
class NeighbourLearner:
    """Fits k-NN classifiers. The model is the training data itself, so it stays a DataFrame and scoring is a join.

    A ``recall`` below 1 enables approximate search, which is cheaper on large tables.
    """

    k: int = 7
    seed: int = 42
    recall: float = 1.0

    def fit(self, train: Blocks, subsets: Subsets) -> list[NeighbourClassifier]:
        subset_maps = [
            dict(zip(subsets, fit_subsets)) for fit_subsets in zip(*subsets.values())
        ]
        train_sets = [
            train.map_with(
                by_fit, lambda block, subset: block.where(subset.mask(block))
            )
            for by_fit in subset_maps
        ]
        indexes = (
            NeighbourIndex.build(blocks, self.k, self.seed) for blocks in train_sets
        )
        return [
            NeighbourClassifier(index.with_recall(blocks, self.recall, self.seed))
            for index, blocks in zip(indexes, train_sets)
        ]


@dataclass(frozen=True)
class _TopKNeighbours:
    """Partial aggregate of the squared distances and cell ids of each sampled query's ``k`` nearest members."""

    k: int
    squares: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, block: Block, params: tuple[np.ndarray, int]) -> _TopKNeighbours:
        queries, k = params
        sq_dists = np.vstack(
            [chunk for chunk, _ in squared_distances(queries, block.x)]
        )
        return cls(
            k, sq_dists, np.broadcast_to(block.column("cell"), sq_dists.shape)
        ).trimmed()

    def trimmed(self) -> _TopKNeighbours:
        top_idx = np.argpartition(
            self.squares, min(self.k, self.squares.shape[1]) - 1, axis=1
        )[:, : self.k]
        return _TopKNeighbours(
            self.k,
            np.take_along_axis(self.squares, top_idx, 1),
            np.take_along_axis(self.cells, top_idx, 1),
        )

    def __add__(self, other: _TopKNeighbours) -> _TopKNeighbours:
        sq_dists = np.hstack([self.squares, other.squares])
        cell_ids = np.hstack([self.cells, other.cells])
        return replace(self, squares=sq_dists, cells=cell_ids).trimmed()


def _nearest_value(name: str) -> Column:
    return F.min_by(name, "place")


def _limit_duplicates(members_df: DataFrame, k: int, width: int) -> DataFrame:
    """Checkpoint the members, keeping at most ``k`` rows per fit and feature vector.

    Ties are broken by lowest id, so only the first ``k`` duplicates can ever be returned as neighbours.
    """
    fingerprint = F.array([F.xxhash64(F.lit(salt), "features") for salt in range(2)])
    dedup_cols = {"fingerprint": fingerprint, "row_no": F.monotonically_increasing_id()}
    hashed_df = runtime.checkpoint_to_parquet(members_df.withColumns(dedup_cols), width)
    duplicate_rank = F.row_number().over(
        Window.partitionBy("fingerprint", "fit").orderBy("neighbour_id")
    )
    excess_df = (
        hashed_df.withColumn("copy_no", duplicate_rank)
        .where(F.col("copy_no") > k)
        .select("row_no")
    )
    excess_df = runtime.checkpoint_and_release(excess_df)
    if excess_df.count() <= MAX_BROADCAST_SURPLUS:
        return hashed_df.join(F.broadcast(excess_df), "row_no", "left_anti").select(
            members_df.columns
        )
    return runtime.checkpoint_to_parquet(
        hashed_df.join(excess_df, "row_no", "left_anti").select(members_df.columns),
        width,
    )


def _fit_cell_maps(
    train: Blocks, k: int, seed: int, cell_rows: int
) -> dict[int, CellMap]:
    """Cluster a sample of each fit. The cell count grows linearly with the row count, capped at its square root."""
    n_cells = min(math.ceil(train.n_rows / cell_rows), math.isqrt(train.n_rows))
    if n_cells <= 1:
        return {
            fit: CellMap(np.zeros((1, s.width)), np.zeros((0, s.width)))
            for fit, s in train.shapes.items()
        }

    def cluster_samples(samples: list[Block], _: float) -> CellMap:
        order = np.argsort(
            hashed_uniform(np.concatenate([sample.ids for sample in samples]), seed, 0)[
                0
            ]
        )
        return CellMap.clustered(
            np.vstack([sample.x for sample in samples])[order], n_cells, k
        )

    n_landmarks = n_cells * _LANDMARKS_PER_CELL
    fractions = {fit: n_landmarks / shape.n_rows for fit, shape in train.shapes.items()}
    nbytes = 8 * n_landmarks * train.width
    return train.aggregate(
        lambda block, fraction: [block.sample(fraction, seed)],
        fractions,
        cluster_samples,
        nbytes,
    )


def _nearest_by_cell(
    queries: np.ndarray,
    bounds: np.ndarray,
    get_probe_mask: Callable[[int], np.ndarray],
    members: pa.Table,
    k: int,
) -> list[np.ndarray]:
    """Return query indices, member indices, distances and ranks of the ``k`` nearest members in the probed cells."""
    x = to_matrix(members["features"])
    ids = members["neighbour_id"].to_numpy()
    cell_ids = members["cell"].to_numpy()
    bounds = bounds.copy()
    candidates = [(np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0))]
    for cell in np.unique(cell_ids):
        query_rows = np.flatnonzero(get_probe_mask(cell))
        member_rows = np.flatnonzero(cell_ids == cell)
        if not len(query_rows):
            continue
        query_idx, member_idx, distances = find_nearest_neighbours(
            queries[query_rows], bounds[query_rows], x[member_rows], ids[member_rows], k
        )
        candidates.append((query_rows[query_idx], member_rows[member_idx], distances))
        # If a query has k neighbours in this cell, tighten its bound to the k-th distance for the remaining cells.
        is_kth = (
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) == k - 1
        )
        np.minimum.at(bounds, query_rows[query_idx[is_kth]], distances[is_kth])

    query_idx, member_idx, distances = map(np.concatenate, zip(*candidates))
    order = np.lexsort((ids[member_idx], distances, query_idx))
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(
        query_idx[order], query_idx[order]
    )
    top_idx = order[ranks <= k]
    return [
        query_idx[top_idx],
        member_idx[top_idx],
        distances[top_idx],
        ranks[ranks <= k].astype(np.int32),
    ]


def _encode_cell_bitmasks(probe_mask: np.ndarray, shelf_cells: int) -> np.ndarray:
    """Return one bitmask per row and shelf, with a bit set for each cell that the row probes."""
    cell_ids = np.arange(probe_mask.shape[1])
    return np.add.reduceat(
        probe_mask << cell_ids % shelf_cells, cell_ids[::shelf_cells], axis=1
    )


def _route_queries(
    block: Block, cells: CellMap, k: int, reach: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start offset, distance bounds and mask of cells to probe for each chunk of a block."""
    bounds = cells.bound(block.x, k)
    chunk_size = max(1, BLOCK_CELLS // cells.centres.size)
    for start in range(0, len(block), chunk_size):
        chunk_bounds = bounds[start : start + chunk_size]
        probe_mask = (
            cells.remoteness(block.x[start : start + chunk_size], chunk_bounds) <= reach
        )
        # Approximate search may skip the landmarks that set the bound, so it must accept neighbours beyond it.
        yield start, (
            chunk_bounds if reach >= 1 else np.full_like(chunk_bounds, np.inf)
        ), probe_mask
