"""Shuffle hashed keys in compressed packs, for jobs that emit a key for every few bytes of text.

One Spark row per key would be larger than the corpus itself. Instead, each task sorts a batch of keys, merges
duplicates, and emits one row per shard (a range of the hash space). A hot key therefore reaches its shard once per
batch, not once per occurrence. When there are so many shards that a batch has only a few keys for each,
``find_shared_key_entries`` shuffles in multiple stages.

A *table* here is a 2-D array of unsigned 64-bit integers with one row per field; its first row holds the keys.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shiftwise import runtime
from shiftwise.llm import arrays
from shiftwise.llm.batches import Batches, map_batches, map_cogroups, map_groups

# Approximate bytes of input text per shard.
SHARD_BYTES = 8 << 20

# Approximate limit on the shards a batch is split across in one shuffle stage. Keeps 100 or more keys in each pack.
FAN_OUT = 4096

PACKS_SCHEMA = "shard long, block long, pack binary"

_BATCH_ENTRIES = 1 << 19
_SHAPE_HEADER = struct.Struct("<II")


def shard_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the number of shards needed to fit the keys of ``n_bytes`` of text in memory and use the whole cluster."""
    return max(runtime.shuffle_partitions(spark), n_bytes // SHARD_BYTES + 1)


def make_table(*fields: np.ndarray) -> np.ndarray:
    """Stack integer fields into a table. Negative values wrap around."""
    return np.stack(fields, dtype=np.uint64, casting="unsafe")


def pack(table: np.ndarray, offsets: Sequence[int]) -> list[bytes]:
    """Compress each slice of entries into a pack. Bytes are grouped by significance so unused ones compress away."""
    codec = pa.Codec("zstd", compression_level=1)
    byte_planes = (
        np.ascontiguousarray(table)
        .view(np.uint8)
        .reshape(*table.shape, 8)
        .transpose(0, 2, 1)
    )
    return [
        _SHAPE_HEADER.pack(len(table), stop - start)
        + codec.compress(byte_planes[..., start:stop].flatten(), asbytes=True)
        for start, stop in pairwise(offsets)
    ]


def unpack(packs: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decompress one or more packs into a single table and return it with the pack offsets. Inverse of ``pack``."""
    codec = pa.Codec("zstd")
    shapes = [_SHAPE_HEADER.unpack_from(packed) for packed in packs]
    offsets = arrays.lengths_to_offsets([size for _, size in shapes])
    table = np.empty((shapes[0][0], offsets[-1]), dtype=np.uint64)
    byte_planes = np.empty((len(table), 8, offsets[-1]), dtype=np.uint8)
    for packed, (n_fields, size), start in zip(packs, shapes, offsets):
        data = codec.decompress(
            memoryview(packed)[_SHAPE_HEADER.size :], 8 * n_fields * size, asbytes=True
        )
        byte_planes[..., start : start + size] = np.frombuffer(
            data, dtype=np.uint8
        ).reshape(n_fields, 8, size)
    for byte_idx in range(8):
        table.view(np.uint8)[:, byte_idx::8] = byte_planes[:, byte_idx]
    return table, offsets


def deal(table: np.ndarray, n_shards: int) -> tuple[np.ndarray, list[bytes]]:
    """Range-partition a table sorted by key. Return the non-empty shard ids and their packs, with keys delta-encoded."""
    keys = table[0]
    shards = ((keys >> 32) * np.uint64(n_shards) >> 32).view(np.int64)
    offsets = arrays.run_offsets(shards)
    encoded = table.copy()
    encoded[0, 1:] -= keys[:-1]
    encoded[0, offsets[:-1]] = keys[offsets[:-1]]
    return shards[offsets[:-1]], pack(encoded, offsets.tolist())


def concat_packs(packs: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decode packs produced by ``deal`` into a single table and return it with the pack offsets."""
    table, offsets = unpack(packs)
    for start, stop in pairwise(offsets):
        np.cumsum(table[0, start:stop], out=table[0, start:stop])
    return table, offsets


def totals(keys: np.ndarray, *counts: np.ndarray) -> np.ndarray:
    """Sum each array in ``counts`` by key and return a table sorted by key."""
    order = np.argsort(keys)
    offsets = arrays.run_offsets(keys[order])
    return make_table(
        keys[order[offsets[:-1]]],
        *(arrays.sums(field[order], offsets) for field in counts),
    )


def _sort_by_key(table: np.ndarray) -> np.ndarray:
    return table.take(np.argsort(table[0]), axis=1)


def _drop_singleton_keys(table: np.ndarray) -> np.ndarray:
    run_lengths = np.diff(arrays.run_offsets(table[0]))
    return table.compress(np.repeat(run_lengths > 1, run_lengths), axis=1)


def _filter_shared_keys(table: np.ndarray) -> np.ndarray:
    """Deduplicate a table sorted by key and keep the entries whose key still occurs more than once."""
    table = _drop_singleton_keys(table)
    table = table.take(np.lexsort(table[::-1]), axis=1)
    return _drop_singleton_keys(table.compress(arrays.run_start_mask(*table), axis=1))


def _coalesce_tables(tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_entries = [], 0
    for table in tables:
        buffer.append(table)
        n_entries += table.shape[1]
        if n_entries >= _BATCH_ENTRIES:
            yield np.hstack(buffer)
            buffer, n_entries = [], 0
    if n_entries:
        yield np.hstack(buffer)


def _read_packed_tables(batches: Batches) -> Iterator[np.ndarray]:
    return (
        concat_packs([packed])[0]
        for batch in batches
        for packed in batch["pack"].to_pylist()
    )


def _shuffle_to_shards(
    frame: DataFrame, entries: Callable[[Batches], Iterable[np.ndarray]], n_shards: int
) -> DataFrame:
    """Partition each batch of entries into (``shard``, ``pack``) rows, via coarser shards when above ``FAN_OUT``."""
    if n_shards > FAN_OUT:
        n_coarse_shards = max(FAN_OUT, -(-n_shards // FAN_OUT))
        frame, entries = (
            _shuffle_to_shards(frame, entries, n_coarse_shards).repartition("shard"),
            _read_packed_tables,
        )

    def partition_entries(batches: Batches) -> Iterator[list]:
        for table in map(_sort_by_key, _coalesce_tables(entries(batches))):
            yield list(
                deal(table.compress(arrays.run_start_mask(table[0]), axis=1), n_shards)
            )
            shards, packs = deal(_filter_shared_keys(table), n_shards)
            yield [(shards + int(table.sum() % np.uint64(n_shards))) % n_shards, packs]

    return map_batches(
        frame.sortWithinPartitions(frame.columns),
        partition_entries,
        "shard long, pack binary",
    )


def find_shared_key_entries(
    frame: DataFrame,
    entries: Callable[[Batches], Iterable[np.ndarray]],
    names: Sequence[str],
    n_shards: int,
) -> DataFrame:
    """Apply ``entries`` to ``frame`` and return the entries that share their key with a different entry.

    The result has long columns named by ``names`` and may contain duplicates. To avoid skew from hot keys, only the
    first entry per key in a batch goes to that key's shard; the full group goes to a shard chosen with a per-batch
    salt. Partitions are sorted first so that a retried task produces the same batches.
    """

    def filter_shard(shard: pa.Table) -> list:
        return list(
            _filter_shared_keys(
                _sort_by_key(concat_packs(shard["pack"].to_pylist())[0])
            ).view(np.int64)
        )

    packs_df = _shuffle_to_shards(frame, entries, n_shards)
    return map_groups(
        packs_df, "shard", filter_shard, ", ".join(f"{name} long" for name in names)
    )


def lookup_in_shards(
    rows: DataFrame,
    build_requests: Callable[[pa.Table], tuple[np.ndarray, list[bytes]]],
    lookup: Callable[[int, np.ndarray, list[bytes]], np.ndarray],
    finish: Callable[[pa.Table, np.ndarray], list],
    schema: str,
    stored_df: DataFrame | None = None,
) -> DataFrame:
    """Run a sharded key lookup for each ``block`` of ``rows``, then compute the block's output.

    ``build_requests`` partitions a block's lookup requests by shard and must produce at least one. ``lookup`` takes a
    shard id, a table of all its requests, and its packs from ``stored_df`` (``shard``, ``pack``); it returns a table
    with one entry per request. ``finish`` takes the original block and its lookup results, ordered by shard.
    """

    def send_requests(block: pa.Table) -> list:
        shards, packs = build_requests(block)
        return [shards, pa.repeat(block["block"][0], len(packs)), packs]

    def handle_requests(shard: pa.Table) -> list:
        request_rows = shard.filter(shard["block"].is_valid())
        stored_rows = shard.filter(shard["block"].is_null())
        if not request_rows.num_rows:
            return request_rows.columns
        requests, offsets = concat_packs(request_rows["pack"].to_pylist())
        results = lookup(
            shard["shard"][0].as_py(), requests, stored_rows["pack"].to_pylist()
        )
        return [
            request_rows["shard"],
            request_rows["block"],
            pack(results, offsets.tolist()),
        ]

    def finish_block(block: pa.Table, responses: pa.Table) -> list:
        return finish(block, unpack(responses.sort_by("shard")["pack"].to_pylist())[0])

    packs_df = map_groups(rows, "block", send_requests, PACKS_SCHEMA)
    if stored_df is not None:
        packs_df = packs_df.unionByName(
            stored_df.select("shard", "pack"), allowMissingColumns=True
        )
    return map_cogroups(
        rows,
        map_groups(packs_df, "shard", handle_requests, PACKS_SCHEMA),
        "block",
        finish_block,
        schema,
    )
