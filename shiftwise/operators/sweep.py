"""Nearest-neighbour search for queries that probe so many cells that a join would heavily replicate both sides.

Queries stay in their partitions and track their current nearest neighbours, while the members (candidate rows) are
scanned one bounded chunk at a time. Each row is shuffled once, so disk and memory scale with the number of rows rather
than pairs. There are two passes: the first searches each query's home cell, giving a tight distance bound that prunes
other cells in the second. Both sides are shuffled and cached in compressed form, and shuffle files are removed as soon
as their rows are cached. Only the compressed results are retained after the search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftwise import runtime
from shiftwise.functions.distances import (
    may_have_neighbours,
    find_nearest_neighbours,
    squared_distances,
)
from shiftwise.operators.blocks import Block, Blocks, pack_by_column, unpack

# Approximate number of member values in the chunk a task scans. Both sides are transferred in batches of bounded size.
PART_VALUES = 1 << 24
BUNDLE_VALUES, BUNDLE_ROWS = 1 << 22, 1 << 16

_CELLS_PER_BATCH = 16
# Above this many cells per neighbour, most probes find nothing, so a cheap prefilter is worthwhile.
_SCREENED_CELLS = 4
_PARTS_PER_CHECKPOINT = 64


@dataclass
class QueryBatch:
    """A batch of queries and their current nearest neighbours, in rank order. Empty slots have infinite distance.

    ``radius`` is the maximum distance from a query to a cell's boundary for that cell to be searched.
    """

    block: Block
    centres: np.ndarray
    homes: np.ndarray
    radius: np.ndarray
    distances: np.ndarray
    ids: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(
        cls,
        block: Block,
        k: int,
        centres: np.ndarray,
        home_cells: np.ndarray,
        radius: np.ndarray,
    ) -> QueryBatch:
        shape = len(block), k
        empty_results = (
            np.full(shape, np.inf),
            np.zeros(shape, np.int64),
            np.zeros(shape),
        )
        return cls(block, centres, home_cells, radius, *empty_results)

    def visit(self, members: Block, at_home: bool) -> None:
        """Search each query's home cell if ``at_home``, else the other cells in range. ``members`` must be sorted by cell."""
        cells, starts = np.unique(members.column("cell"), return_index=True)
        ids = members.column("neighbour_id")
        labels = members.column("neighbour_label")
        use_prefilter = (
            not at_home and len(self.centres) > _SCREENED_CELLS * self.ids.shape[1]
        )
        query_masks = (
            (self.homes == cell for cell in cells) if at_home else self._in_reach(cells)
        )
        for mask, (start, stop) in zip(query_masks, pairwise([*starts, len(members)])):
            rows = np.flatnonzero(mask)
            x = members.x[start:stop]
            if use_prefilter and len(rows):
                rows = rows[
                    may_have_neighbours(self.block.x[rows], self.distances[rows, -1], x)
                ]
            if len(rows):
                self._admit(rows, x, ids[start:stop], labels[start:stop])

    def found(self, names: list[str]) -> pa.RecordBatch:
        """Return one row per query-neighbour pair: query keys, fit, and the neighbour's id, label, distance and rank."""
        row, rank = filled = np.nonzero(np.isfinite(self.distances))
        fit = np.full(len(row), self.block.fit, np.int32)
        labels = pa.array(self.labels[filled], from_pandas=True)
        columns = [
            fit,
            self.ids[filled],
            labels.cast(pa.int32()),
            self.distances[filled],
            rank.astype(np.int32) + 1,
        ]
        return pa.record_batch(
            [
                *self.block.rows.select(names[: -len(columns)]).take(row).columns,
                *columns,
            ],
            names,
        )

    def _in_reach(self, cells: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a mask per cell, selecting the queries from other cells that may find a closer neighbour in it."""
        residuals = self.block.x - self.centres[self.homes]
        home_sq_dist = np.einsum("ij,ij->i", residuals, residuals)
        for cell_batch in np.array_split(
            cells, math.ceil(len(cells) / _CELLS_PER_BATCH)
        ):
            centres = self.centres[cell_batch]
            min_query_sq_dist = np.vstack(
                [
                    sq_dist - tol[:, None]
                    for sq_dist, tol in squared_distances(self.block.x, centres)
                ]
            )
            max_centre_sq_dist = np.vstack(
                [
                    sq_dist + tol[:, None]
                    for sq_dist, tol in squared_distances(self.centres, centres)
                ]
            )
            lower_bounds = (min_query_sq_dist - home_sq_dist[:, None]) / (
                2 * np.sqrt(max_centre_sq_dist)
            )[self.homes]
            for cell, lower_bound in zip(
                cell_batch, np.ascontiguousarray(lower_bounds.T)
            ):
                yield (
                    lower_bound <= np.minimum(self.radius, self.distances[:, -1])
                ) & (self.homes != cell)

    def _admit(
        self, rows: np.ndarray, x: np.ndarray, ids: np.ndarray, labels: np.ndarray
    ) -> None:
        k = self.ids.shape[1]
        query_idx, member_idx, distances = find_nearest_neighbours(
            self.block.x[rows], self.distances[rows, -1], x, ids, k
        )
        matched_queries, inverse = np.unique(query_idx, return_inverse=True)
        rows, slots = rows[matched_queries], k + np.arange(
            len(query_idx)
        ) - np.searchsorted(query_idx, query_idx)
        results = self.distances, self.ids, self.labels
        merge_buffers = [np.hstack([result[rows], result[rows]]) for result in results]
        merge_buffers[0][:, k:] = np.inf
        for buffer, values in zip(
            merge_buffers, (distances, ids[member_idx], labels[member_idx])
        ):
            buffer[inverse, slots] = values
        order = np.lexsort((merge_buffers[1], merge_buffers[0]))[:, :k]
        for result, values in zip(results, merge_buffers):
            result[rows] = np.take_along_axis(values, order, axis=1)


def search_nearest_neighbours(
    queries: Blocks,
    n_queries: int,
    members: DataFrame,
    width: int,
    k: int,
    assign_cells: Callable,
    schema: StructType,
) -> DataFrame:
    """Find the ``k`` nearest members for each query.

    ``assign_cells`` takes a block and returns the cell centres, along with each row's home cell and search radius.
    """
    spark = queries.spark
    n_cores = queries.spark.sparkContext.defaultParallelism

    def init_query_batches(blocks: Iterable[Block]) -> Iterator[tuple[int, bytes]]:
        return enumerate(
            pack_by_column(QueryBatch.of(block, k, *assign_cells(block)))
            for block in _batch_blocks(blocks)
        )

    n_tasks = n_cores * math.ceil(
        n_queries * (width + 3 * k) / (n_cores * BUNDLE_VALUES)
    )
    keys = list(queries.keys)
    read = queries.map(lambda block: replace(block, rows=block.rows.select(keys))).read
    batched_queries = replace(
        queries, read=lambda batches: _batch_blocks(read(batches))
    )

    with ExitStack() as cleanup:

        def persist_to_disk(rows: RDD) -> RDD:
            cleanup.callback(rows.unpersist)
            # Batches are large, so cache them on disk and leave the heap for the ones a task is reading.
            return rows.persist(StorageLevel.DISK_ONLY)

        member_chunks = [persist_to_disk(chunk) for chunk in _parts(members, width)]
        _materialize_caches(member_chunks)
        query_rdd = persist_to_disk(
            batched_queries.dealt(
                n_tasks, partial(_hash_partition_ids, n_tasks)
            ).mapPartitions(init_query_batches)
        )
        _materialize_caches([query_rdd])
        steps = [
            (at_home, chunk) for at_home in (True, False) for chunk in member_chunks
        ]
        for step, (at_home, chunk) in enumerate(steps, 1):
            previous_rdd, query_rdd = query_rdd, persist_to_disk(
                query_rdd.cartesian(chunk).mapPartitions(
                    partial(_search_partition, at_home)
                )
            )
            if step % _PARTS_PER_CHECKPOINT == 0:
                query_rdd.checkpoint()
            query_rdd.count()
            previous_rdd.unpersist()
        packed = query_rdd.map(
            lambda record: (pack_by_column(unpack(record[1]).found(schema.names)),)
        )
        packed = runtime.checkpoint(spark.createDataFrame(packed, "found binary"))
    return packed.mapInArrow(
        lambda batches: (
            unpack(payload) for batch in batches for payload in batch["found"]
        ),
        schema,
    )


def _materialize_caches(cached_rdds: list[RDD]) -> None:
    """Materialize cached RDDs and remove their shuffle files. Spark recomputes a shuffle if cached partitions are lost."""
    try:
        cached_rdds[0].context.union([rdd.map(bool) for rdd in cached_rdds]).count()
    finally:
        for rdd in cached_rdds:
            rdd.cleanShuffleDependencies(blocking=True)


def _parts(members: DataFrame, width: int) -> list[RDD]:
    """Split the members into single-partition chunks. A cell is split only if it exceeds the chunk size."""
    rows_per_chunk = max(1, PART_VALUES // width)
    row_offset = 0
    assignments = []
    for fit, cell, size in sorted(members.groupBy("fit", "cell").count().collect()):
        assignments.append(
            (fit, cell, row_offset // rows_per_chunk, math.ceil(size / rows_per_chunk))
        )
        row_offset += size
    columns = dict(zip(("fit", "cell", "first", "n_parts"), zip(*assignments)))
    assignments_df = runtime.create_small_dataframe(
        members.sparkSession, columns, "fit int, cell int, first int, n_parts int"
    )
    chunk_col = (F.col("first") + F.pmod(F.hash("neighbour_id"), "n_parts")).alias(
        "part"
    )
    chunked_df = members.join(F.broadcast(assignments_df), ["fit", "cell"]).select(
        *members.columns, chunk_col
    )
    chunk_ids = sorted(
        {
            first_chunk + i
            for _, _, first_chunk, n_chunks in assignments
            for i in range(n_chunks)
        }
    )
    chunks = (
        Blocks.from_rows(chunked_df.where(F.col("part") == chunk_id), ())
        for chunk_id in chunk_ids
    )
    return [
        chunk.dealt(1, lambda block: np.zeros(len(block), int)).mapPartitions(
            _pack_members_by_cell
        )
        for chunk in chunks
    ]


def _pack_members_by_cell(blocks: Iterable[Block]) -> Iterator[tuple[int, bytes]]:
    """Sort a chunk's members by cell within each fit and yield ``(fit, serialized batch)`` pairs."""
    for fit, fit_blocks in groupby(blocks, attrgetter("fit")):
        members = Block.joined(list(fit_blocks))
        order = np.argsort(members.column("cell"), kind="stable")
        for rows in np.array_split(
            order, math.ceil(len(order) / _rows_per_batch(members))
        ):
            yield fit, pack_by_column(
                Block(fit, members.rows.take(rows), members.x[rows])
            )


def _hash_partition_ids(n_tasks: int, block: Block) -> np.ndarray:
    """Hash each row to a partition id using only its fit and key columns, so that task retries are deterministic."""
    key_strings = (
        column.cast(pa.string()).fill_null("").to_numpy(zero_copy_only=False)
        for column in block.rows.columns
    )
    return (
        sum(
            map(pd.util.hash_array, key_strings),
            np.full(len(block), block.fit, np.uint64),
        )
        % n_tasks
    )


def _rows_per_batch(block: Block) -> int:
    return min(BUNDLE_ROWS, math.ceil(BUNDLE_VALUES / block.x.shape[1]))


def _batch_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Concatenate consecutive blocks of the same fit until they reach the target batch size."""
    for _, fit_blocks in groupby(blocks, attrgetter("fit")):
        buffer, n_rows = [], 0
        for block in fit_blocks:
            buffer.append(block)
            n_rows += len(block)
            if n_rows >= _rows_per_batch(block):
                yield Block.joined(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield Block.joined(buffer)


def _search_partition(
    at_home: bool, pairs: Iterable[tuple[tuple[int, bytes], tuple[int, bytes]]]
) -> Iterator[tuple[int, bytes]]:
    """Search one member chunk for every query batch in a partition and return the updated batches with their ids."""
    query_batches: dict[int, QueryBatch] = {}
    for (batch_id, packed_queries), (fit, packed_members) in pairs:
        if batch_id not in query_batches:
            query_batches[batch_id] = unpack(packed_queries)
        if fit == query_batches[batch_id].block.fit:
            query_batches[batch_id].visit(unpack(packed_members), at_home)
    return (
        (batch_id, pack_by_column(batch)) for batch_id, batch in query_batches.items()
    )
