"""Dense matrix blocks of feature rows, the input format for all model fitting.

Catalyst has no matrix multiplication, and its code generator cannot handle thousands of scalar columns. Models
therefore read a DataFrame as a stream of size-limited NumPy blocks built from its Arrow batches. They train on
aggregates (moments, gradients, histograms) whose size is bounded regardless of the row count.

Each block is tagged with the ID of its *fit*. Training has one fit; cross-validation has one per fold. All fits
run in the same Spark job, so fifty folds need no more scans than one.
"""

from __future__ import annotations

import io
import pickle
import struct
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from shiftwise import runtime
from shiftwise.errors import FitError
from shiftwise.functions.arrays import hashed_uniform, to_list_array, to_matrix
from shiftwise.operators import aggregation
from shiftwise.operators.aggregation import Key, Step

DEFAULT_FIT_ID = 0
UNLABELLED = -1

# Maximum number of feature values per block.
BLOCK_CELLS = 1 << 22

# Minimum ratio for caching a block compressed. Smaller savings do not justify decompressing it on every scan.
_MIN_COMPRESSION_RATIO = 3

_PAYLOAD_SCHEMA = "payload binary"
_UNPACKED_SIZE = struct.Struct("<Q")
_SAMPLE_STREAM = 1 << 40

RowFunction = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Block:
    """A batch of rows from one fit: the feature matrix ``x`` and the passthrough columns in ``rows``."""

    fit: int
    rows: pa.RecordBatch
    x: np.ndarray

    @classmethod
    def joined(cls, blocks: Sequence[Block]) -> Block:
        """Concatenate blocks that belong to the same fit."""
        return cls(
            blocks[0].fit,
            pa.concat_batches([b.rows for b in blocks]),
            np.vstack([b.x for b in blocks]),
        )

    def __len__(self) -> int:
        return len(self.x)

    def column(self, name: str) -> np.ndarray:
        return self.rows.column(name).to_numpy(zero_copy_only=False)

    @property
    def ids(self) -> np.ndarray:
        return self.column("sample_id")

    @property
    def labels(self) -> np.ndarray:
        return (
            self.column("label")
            if "label" in self.rows.schema.names
            else np.full(len(self), UNLABELLED)
        )

    def where(self, mask: np.ndarray) -> Block:
        return (
            self
            if mask.all()
            else Block(self.fit, self.rows.filter(mask), self.x.compress(mask, axis=0))
        )

    def sample(self, fraction: float, seed: int) -> Block:
        """Deterministically sample about ``fraction`` of the rows by hashing their IDs."""
        return self.where(hashed_uniform(self.ids, seed, _SAMPLE_STREAM)[0] < fraction)


@dataclass(frozen=True)
class FitShape:
    """The row count, class sizes and feature count of one fit."""

    n_rows: int
    class_sizes: tuple[int, int]
    width: int

    @classmethod
    def of(cls, block: Block) -> FitShape:
        labels = block.labels
        return cls(
            len(block),
            (int(np.sum(labels == 0)), int(np.sum(labels == 1))),
            block.x.shape[1],
        )

    def __add__(self, other: FitShape) -> FitShape:
        sizes = (
            self.class_sizes[0] + other.class_sizes[0],
            self.class_sizes[1] + other.class_sizes[1],
        )
        return FitShape(self.n_rows + other.n_rows, sizes, self.width)


class IterationState(Protocol):
    """The state of an iterative algorithm. It is serialized with standard pickle, so it must not contain lambdas."""

    @property
    def done(self) -> bool: ...

    @property
    def result(self) -> Any: ...

    @property
    def nbytes(self) -> int:
        """An upper bound on the size of the next aggregate, in bytes."""

    def measure(self, block: Block) -> Any:
        """Compute the block's partial aggregate for the next step."""

    def advance(self, total: Any) -> IterationState:
        """Return the next state, given the merged aggregate."""


def pack_by_column(value: Any) -> bytes:
    """Serialize and compress a value with column-major matrices, as scaled values repeat only within a column."""
    buffer = io.BytesIO()
    _ColumnPickler(buffer, pickle.HIGHEST_PROTOCOL).dump(value)
    return _compress_payload(buffer.getbuffer(), min_ratio=1)


def unpack(payload: bytes | pa.BinaryScalar) -> Any:
    """Deserialize a packed payload, decompressing it if necessary."""
    view = memoryview(payload)
    (size,), body = _UNPACKED_SIZE.unpack_from(view), view[_UNPACKED_SIZE.size :]
    return pickle.loads(pa.Codec("zstd").decompress(body, size) if size else body)


def run_on_block(block: Block, state: IterationState) -> Any:
    """Run ``state`` to completion on a single block holding all its rows, with no partial aggregates to merge."""
    while not state.done:
        state = state.advance(state.measure(block))
    return state.result


def iterate_over(
    blocks: RDD, states: Mapping[Key, IterationState], cached: bool = False
) -> dict[Key, Any]:
    """Run all states to completion and return their results. Each scan advances every unfinished state."""
    states = dict(states)
    while active_states := {
        key: state for key, state in states.items() if not state.done
    }:
        nbytes = max(state.nbytes for state in active_states.values())
        next_states = aggregation.aggregate(
            blocks, _measure, active_states, _advance, nbytes, cached
        )
        states |= {key: next_states[key] for key in active_states}
    return {key: state.result for key, state in states.items()}


@dataclass(frozen=True)
class Blocks:
    """A DataFrame read as blocks. Transformations are lazy and are fused into one ``mapInArrow`` call.

    ``carried`` is the schema of the passthrough columns in ``Block.rows``. ``keys`` names the columns that
    uniquely identify a row within its fit.
    """

    frame: DataFrame
    read: Callable[[Iterator[pa.RecordBatch]], Iterator[Block]]
    carried: StructType
    keys: tuple[str, ...]
    fits: tuple[int, ...] = (DEFAULT_FIT_ID,)
    derive_shapes: Callable[[], dict[int, FitShape]] | None = None

    @classmethod
    def from_rows(
        cls, df: DataFrame, keys: Sequence[str], fits: Sequence[int] = (DEFAULT_FIT_ID,)
    ) -> Blocks:
        """Read a DataFrame with a ``features`` array of finite values and, for multiple fits, a ``fit`` column."""
        runtime.ship_package(df.sparkSession)
        runtime.limit_arrow_batch_size(df.sparkSession)
        passthrough_schema = StructType(
            [field for field in df.schema if field.name not in ("fit", "features")]
        )
        return cls(
            df, _read_batches, passthrough_schema.toNullable(), tuple(keys), tuple(fits)
        )

    @classmethod
    def for_many_scans(cls, df: DataFrame, keys: Sequence[str]) -> Blocks:
        """Read a DataFrame for repeated scans, repartitioning it first if it has fewer partitions than cores."""
        cores = df.sparkSession.sparkContext.defaultParallelism
        if runtime.partition_count(df) < cores:
            df = runtime.checkpoint(
                df.repartition(cores, *keys).sortWithinPartitions(*keys)
            )
        return cls.from_rows(df, keys)

    @property
    def spark(self) -> SparkSession:
        return self.frame.sparkSession

    @property
    def from_cache(self) -> bool:
        """Whether these blocks derive from blocks persisted by ``cached``."""
        return self.frame.columns == ["payload"]

    @cached_property
    def rdd(self) -> RDD:
        """The blocks as an RDD for reductions, which avoids replanning a DataFrame query on every scan."""
        read = self.read
        if self.from_cache:
            return self.frame.rdd.mapPartitions(
                lambda rows: read({"payload": row} for row in rows)
            )
        payload_df = self.frame.mapInArrow(
            lambda batches: map(_to_payload_batch, batches), _PAYLOAD_SCHEMA
        )
        return payload_df.rdd.mapPartitions(
            lambda rows: read(pickle.loads(row.payload) for row in rows)
        )

    def flat_map(self, function: Callable[[Block], Iterable[Block]]) -> Blocks:
        """Map each block to zero or more blocks, dropping empty ones."""
        read = self.read

        def read_mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            return (
                mapped
                for block in read(batches)
                for mapped in function(block)
                if mapped
            )

        return replace(self, read=read_mapped, derive_shapes=None)

    def shaped_like(
        self, source: Blocks, shape_fn: Callable[[int, FitShape], FitShape]
    ) -> Blocks:
        """Return these blocks with ``shapes`` derived from ``source`` to avoid a scan."""
        return replace(
            self,
            derive_shapes=lambda: {
                fit_id: shape_fn(fit_id, shape)
                for fit_id, shape in source.shapes.items()
            },
        )

    def map(self, function: Callable[[Block], Block]) -> Blocks:
        """Map each block to another block, or to any object with a ``fit`` attribute."""
        return self.flat_map(lambda block: (function(block),))

    def map_with(
        self, params_by_fit: Mapping[int, Any], function: Callable[[Block, Any], Block]
    ) -> Blocks:
        """Apply ``function`` to each block and its fit's entry in ``params_by_fit``.

        ``params_by_fit`` is sent to every task, so it should hold only fitted parameters whose size depends on
        the features and configuration, never data that grows with the row count.
        """
        shared_params = runtime.SharedParams(self.spark.sparkContext, params_by_fit)
        return self.map(lambda block: function(block, shared_params[block.fit]))

    def map_features(self, function: RowFunction) -> Blocks:
        """Apply the same function to the features of every fit."""
        return self.map(lambda block: replace(block, x=function(block.x)))

    def labelled(self) -> Blocks:
        """Filter out unlabelled rows."""
        labelled = self.map(lambda block: block.where(block.labels != UNLABELLED))
        return labelled.shaped_like(
            self, lambda _, shape: replace(shape, n_rows=sum(shape.class_sizes))
        )

    def with_column(
        self,
        name: str,
        params_by_fit: Mapping[int, Any],
        values: Callable[[Block, Any], np.ndarray],
    ) -> Blocks:
        """Append a passthrough column of doubles."""

        def append_column(block: Block, params: Any) -> Block:
            column = pa.array(values(block, params), pa.float64())
            return replace(block, rows=block.rows.append_column(name, column))

        passthrough_schema = StructType(
            [*self.carried, StructField(name, DoubleType())]
        )
        return replace(
            self.map_with(params_by_fit, append_column), carried=passthrough_schema
        )

    def emit(
        self,
        function: Callable[[Block], Iterable[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Build a DataFrame from the record batches that ``function`` produces for each block."""
        read = self.read

        def emit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (batch for block in read(batches) for batch in function(block))

        return self.frame.mapInArrow(emit_batches, schema)

    def to_rows(self, features: bool = True) -> DataFrame:
        """Convert to one row per sample, with the passthrough columns, ``fit`` and optionally ``features``."""

        def to_record_batches(block: Block) -> Iterator[pa.RecordBatch]:
            batch = block.rows.append_column(
                "fit", pa.array(np.full(len(block), block.fit, np.int32))
            )
            batch = (
                batch.append_column("features", to_list_array(block.x))
                if features
                else batch
            )
            yield pa.record_batch(batch.columns, names=batch.schema.names)

        schema = StructType([*self.carried, StructField("fit", IntegerType())])
        return self.emit(
            to_record_batches,
            schema.add("features", ArrayType(DoubleType())) if features else schema,
        )

    def join(self, values: DataFrame) -> Blocks:
        """Inner join with ``values``, which has one row per fit and key and may replace ``features``."""
        # Truncate lineage: ``values`` derives from these blocks, so each chained join would double the query plan.
        values = runtime.checkpoint(values)
        joined_df = self.to_rows(features="features" not in values.columns).join(
            values, ["fit", *self.keys]
        )
        return Blocks.from_rows(
            joined_df.sortWithinPartitions("fit"), self.keys, self.fits
        )

    def dealt(
        self, n_partitions: int, partitioner: Callable[[Block], np.ndarray]
    ) -> RDD:
        """Shuffle rows to their assigned partitions as compressed blocks, sorted by fit within each partition."""

        def split_by_partition(block: Block) -> Iterator[pa.RecordBatch]:
            partition_ids = partitioner(block)
            for partition_id in np.unique(partition_ids):
                shuffle_keys = {
                    "task": np.int32([partition_id]),
                    "fit": np.int32([block.fit]),
                }
                yield pa.record_batch(
                    shuffle_keys
                    | {
                        "payload": [
                            pack_by_column(block.where(partition_ids == partition_id))
                        ]
                    }
                )

        shuffled_df = self.emit(
            split_by_partition, f"task int, fit int, {_PAYLOAD_SCHEMA}"
        ).repartitionById(n_partitions, "task")
        return shuffled_df.sortWithinPartitions("fit").rdd.map(
            lambda row: unpack(row.payload)
        )

    @contextmanager
    def cached(self) -> Iterator[Blocks]:
        """Persist the blocks on the executors during iterative training. Lost blocks are recomputed from lineage.

        Spark splits input by compressed size, so blocks are also compressed to keep a split from growing to gigabytes.
        """
        payload_df = self.emit(
            lambda block: (_to_packed_batch(block),), _PAYLOAD_SCHEMA
        )
        payload_df.persist()
        try:
            yield replace(self, frame=payload_df, read=_read_packed, derive_shapes=None)
        finally:
            payload_df.unpersist()

    @contextmanager
    def narrowed(
        self, width: int, features: Callable[[Block], np.ndarray]
    ) -> Iterator[Blocks]:
        """Cache the rows with a smaller set of derived features, so scans need not recompute the full rows."""
        with self.map(
            lambda block: replace(block, x=features(block))
        ).cached() as cached:
            yield cached.shaped_like(self, lambda _, shape: replace(shape, width=width))

    @cached_property
    def shapes(self) -> dict[int, FitShape]:
        """The shape of each fit. Raises ``FitError`` if any fit has no rows."""
        shapes = (
            self.derive_shapes()
            if self.derive_shapes
            else self.aggregate(lambda block, _: FitShape.of(block))
        )
        if len(shapes) < len(self.fits):
            raise FitError("There are no usable rows to learn from")
        return shapes

    @property
    def width(self) -> int:
        """The largest number of features in any fit."""
        return max(shape.width for shape in self.shapes.values())

    @property
    def n_rows(self) -> int:
        """The largest number of rows in any fit."""
        return max(shape.n_rows for shape in self.shapes.values())

    def aggregate(
        self,
        map_fn: Step,
        requests: Mapping[Key, Any] | None = None,
        finish: Step | None = None,
        nbytes: int = 0,
    ) -> dict[Key, Any]:
        """For each request, compute ``finish(sum of map_fn(block, argument) over its fit's blocks, argument)``.

        ``requests`` maps keys to arguments and defaults to one request per fit. Partial aggregates are merged
        with ``+``. ``nbytes`` is an upper bound on the size of one aggregate and determines where the merge runs.
        Fits with no rows are omitted from the result.
        """
        requests = dict.fromkeys(self.fits) if requests is None else requests
        return aggregation.aggregate(
            self.rdd, map_fn, requests, finish or _identity, nbytes, self.from_cache
        )

    def iterate(
        self, states: Mapping[Key, IterationState], value_bytes: int = 8
    ) -> dict[Key, Any]:
        """Run all states to completion and return their results. ``value_bytes`` is the size of one feature value."""
        if self.smaller_than_summaries(states, value_bytes):
            return self.solve_by_fit(run_on_block, states)
        return iterate_over(self.rdd, states, self.from_cache)

    def smaller_than_summaries(
        self, states: Mapping[Key, IterationState], value_bytes: int
    ) -> bool:
        """Return whether there are multiple fits, each with no more row data than one scan's partial aggregates.

        This is typical of thousands of models with a few hundred rows each. Shuffling the rows once is then cheaper
        than shuffling aggregates at every step, and no task receives more data than it would have had to merge.
        """
        if len(self.fits) == 1 or not states:
            return False
        bytes_by_fit = Counter()
        for key, state in states.items():
            bytes_by_fit[aggregation.get_fit_id(key)] += state.nbytes
        merge_bytes = min(self.rdd.getNumPartitions(), aggregation.MERGE_FAN_IN) * min(
            bytes_by_fit.values()
        )
        return value_bytes * self.n_rows * max(self.width, 1) <= min(
            merge_bytes, aggregation.TASK_BYTES
        )

    def solve_by_fit(self, solve: Step, requests: Mapping[Key, Any]) -> dict[Key, Any]:
        """For each request, call ``solve(block, argument)`` with all of its fit's rows in one block.

        Use only when ``smaller_than_summaries`` is true.
        """
        return aggregation.solve_by_fit(
            self.rdd, Block.joined, solve, requests, self.from_cache
        )


@dataclass(frozen=True)
class PerFitTransform:
    """A fitted row-wise transformation, with one function of the feature matrix per fit."""

    functions: dict[int, RowFunction]

    @property
    def only(self) -> RowFunction:
        """The function of a transformation that has a single fit."""
        return self.functions[DEFAULT_FIT_ID]

    def transform(self, blocks: Blocks) -> Blocks:
        """Replace the features with the function's output."""

        def infer_output_shape(fit_id: int, shape: FitShape) -> FitShape:
            return replace(
                shape, width=self.functions[fit_id](np.zeros((0, shape.width))).shape[1]
            )

        mapped = blocks.map_with(
            self.functions, lambda block, function: replace(block, x=function(block.x))
        )
        return mapped.shaped_like(blocks, infer_output_shape)

    def score(self, blocks: Blocks, output_col: str) -> Blocks:
        """Append the function's output, one value per row, as the column ``output_col``."""
        return blocks.with_column(
            output_col, self.functions, lambda block, function: function(block.x)
        )


def _identity(total: Any, _: Any) -> Any:
    return total


def _measure(block: Block, state: IterationState) -> Any:
    return state.measure(block)


def _advance(total: Any, state: IterationState) -> IterationState:
    return state.advance(total)


def _split_by_fit(batch: pa.RecordBatch) -> Iterator[Block]:
    if "fit" not in batch.schema.names:
        yield Block(
            DEFAULT_FIT_ID,
            batch.drop_columns(["features"]),
            to_matrix(batch.column("features")),
        )
        return
    fit_ids = batch.column("fit").to_numpy()
    for fit_id in np.unique(fit_ids):
        fit_batch = batch.filter(fit_ids == fit_id)
        yield Block(
            int(fit_id),
            fit_batch.drop_columns(["fit", "features"]),
            to_matrix(fit_batch.column("features")),
        )


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in filter(len, batches):
        rows_per_block = max(1, BLOCK_CELLS // max(1, len(batch.column("features")[0])))
        for start in range(0, len(batch), rows_per_block):
            yield from _split_by_fit(batch.slice(start, rows_per_block))


def _to_payload_batch(value: Any) -> pa.RecordBatch:
    return pa.record_batch({"payload": [pickle.dumps(value, pickle.HIGHEST_PROTOCOL)]})


class _ColumnPickler(pickle.Pickler):
    def reducer_override(self, value: Any) -> Any:
        if type(value) is np.ndarray and value.ndim == 2:
            return _from_column_major, (value.ravel("F"), value.shape)
        return NotImplemented


def _from_column_major(values: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    return values.reshape(shape, order="F").copy("C")


def _compress_payload(raw_bytes: bytes | memoryview, min_ratio: int) -> bytes:
    """Compress the bytes if that achieves ``min_ratio``. The header holds the original size, or 0 if uncompressed."""
    compressed = pa.Codec("zstd", compression_level=1).compress(raw_bytes, asbytes=True)
    size, body = (
        (len(raw_bytes), compressed)
        if min_ratio * len(compressed) <= len(raw_bytes)
        else (0, raw_bytes)
    )
    return _UNPACKED_SIZE.pack(size) + body


def _to_packed_batch(value: Any) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "payload": [
                _compress_payload(
                    pickle.dumps(value, pickle.HIGHEST_PROTOCOL), _MIN_COMPRESSION_RATIO
                )
            ]
        }
    )


def _read_packed(batches: Iterable[pa.RecordBatch | Mapping]) -> Iterator[Any]:
    return (unpack(payload) for batch in batches for payload in batch["payload"])
