"""Arrow batches inside tasks: mapping over them, cutting them to a bounded size, and viewing them in NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftwise import runtime
from shiftwise.llm import arrays

Batches = Iterable[pa.RecordBatch]

# Text is worked on in slices of this size, so that the arrays derived from it stay in the processor's caches.
SLICE_BYTES = 1 << 19


def map_batches(
    frame: DataFrame, function: Callable[[Batches], Iterable[list]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function that yields lists of columns, which are converted to the types of ``schema``."""
    runtime.ship_package(frame.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def typed(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)
        # The worker may now idle through stages that need the memory.
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(typed, struct)


def map_groups(
    frame: DataFrame, key: str, function: Callable[[pa.Table], list], schema: str
) -> DataFrame:
    """Apply a function that returns a list of columns to each of few, large groups, which the caller bounds."""
    runtime.ship_package(frame.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)
    return frame.groupBy(key).applyInArrow(
        lambda rows: pa.table(function(rows), schema=arrow_schema), struct
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], list],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, for the groups of two frames that have the same key."""
    runtime.ship_package(left.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)
    pairs = left.groupBy(key).cogroup(right.groupBy(key))
    return pairs.applyInArrow(
        lambda first, second: pa.table(function(first, second), schema=arrow_schema),
        struct,
    )


def map_small_groups(
    frame: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch, np.ndarray], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Stream many small groups through a function, which gets a batch of whole groups and their offsets at a time."""

    def whole_groups(batches: Batches) -> Iterator[pa.RecordBatch]:
        unfinished: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*unfinished, batch])
            last_start = arrays.run_offsets(rows[key].to_numpy())[-2]
            if last_start:
                yield rows.slice(0, last_start)
            unfinished = [rows.slice(last_start)]
        yield from unfinished

    def apply(batches: Batches) -> Iterator[list]:
        for rows in whole_groups(batches):
            yield from function(rows, arrays.run_offsets(rows[key].to_numpy()))

    return map_batches(frame.repartition(key).sortWithinPartitions(key), apply, schema)


def slice_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with at most ``max_bytes`` of ``text``; a longer text is a slice of its own."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in arrays.split_by_size(sizes, max_bytes):
            yield batch.slice(start, stop - start)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """A column with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), values)


def flatten_list(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The inverse of ``list_array``; a null list is an empty one."""
    return lists.flatten(), arrays.lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of each text, A to Z lower-cased, and the texts' offsets among them."""
    data, offsets = flatten_binary(pc.ascii_lower(texts))
    starts, ends = arrays.find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    return arrays.hash_spans(data, starts, ends - starts), np.searchsorted(
        starts, offsets
    )
