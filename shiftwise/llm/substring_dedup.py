"""Remove long duplicate substrings from a corpus using Burrows-Wheeler transforms (BWT) of size-bounded blocks.

A *window* is a substring of the minimum length. A single task cannot index the whole corpus, so windows are
partitioned by content:

1. A window's *anchor* is its minimizer (the substring with the smallest hash), so identical windows share an anchor.
   Consecutive windows with the same anchor form a *segment*. A segment with a unique anchor contains no duplicates.
2. Every other anchor is assigned a *bucket* (the ``home`` column). Rare anchors are co-located with their neighbours
   in the first text containing them, so that segments merge into long *pieces*. Pieces are deduplicated and counted.
3. Pieces from several buckets are packed into a block. Interval expansion on its BWT, stopped at the minimum length,
   finds the duplicate windows. Only skewed buckets too large for one task are split further, by window hash.

The result is exact except for 64-bit hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise import runtime
from shiftwise.llm import arrays, bwt, packs
from shiftwise.llm.batches import (
    SLICE_BYTES,
    Batches,
    binary_array,
    flatten_binary,
    flatten_list,
    list_array,
    map_batches,
    map_small_groups,
    slice_batches,
)
from shiftwise.llm.columns import (
    KEY_COLUMNS,
    key_columns,
    aggregate_by_key,
    total_text_bytes,
    text_or_empty,
)

# An anchor whose segments total more bytes than this is flagged as skewed (the ``crowded`` column).
MAX_BUCKET_BYTES = 1 << 20

_RARE_ANCHOR_BYTES = 1 << 14
_STRETCH_BITS = 12
_BLOCK_BYTES = 1 << 17
_PIECE_SPANS_SCHEMA = "home long, digest long, bounds array<long>"


def _anchor_positions(data: np.ndarray, length: int, anchor_length: int) -> np.ndarray:
    """Return each window's anchor offset: the leftmost position with the smallest hash of up to eight bytes."""
    count = len(data) - anchor_length + 1
    prefixes = arrays.sliding_uint64(data)[:count] << np.uint64(
        8 * max(8 - anchor_length, 0)
    )
    minima = (prefixes * arrays.GOLDEN_GAMMA).view(np.int64) & ~0xFFFFFFFF | np.arange(
        count
    )
    width = 1
    n_candidates = length - anchor_length + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima & 0xFFFFFFFF


def _extract_segments(batch: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    """Yield tables of the batch's segments: anchor, text key columns, first window offset and window count."""
    data, offsets = flatten_binary(batch["text"])
    anchor_length = max(length // 3, 1)
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    for chunk_start in range(0, len(data) - length + 1, SLICE_BYTES):
        chunk = data[chunk_start : chunk_start + SLICE_BYTES + length - 1]
        positions = _anchor_positions(chunk, length, anchor_length)
        text_bounds = np.clip(
            np.concatenate([offsets, window_ends]) - chunk_start, 0, len(positions)
        )
        bounds = np.union1d(arrays.run_offsets(positions), text_bounds)
        text_idx = np.searchsorted(offsets, chunk_start + bounds[:-1], side="right") - 1
        in_text = chunk_start + bounds[:-1] < window_ends[text_idx]
        text_idx, starts, sizes = (
            text_idx[in_text],
            bounds[:-1][in_text],
            np.diff(bounds)[in_text],
        )
        anchors = arrays.hash_spans(
            chunk, positions[starts], np.full(len(starts), anchor_length)
        )

        # Periodic text repeats the same anchor many times; two segments are enough to mark it as duplicated.
        is_start = arrays.run_start_mask(text_idx, anchors)
        is_start[1:] |= is_start[:-1].copy()
        first = np.flatnonzero(is_start)
        keys = (batch[name].to_numpy()[text_idx[first]] for name in KEY_COLUMNS)
        n_windows = arrays.sums(sizes, np.append(first, len(sizes)))
        yield packs.make_table(
            anchors[first],
            *keys,
            (chunk_start + starts - offsets[text_idx])[first],
            n_windows,
        )


def _assign_segment_buckets(
    texts: DataFrame, length: int, n_shards: int, max_home_bytes: int
) -> DataFrame:
    """Assign buckets to segments with duplicated anchors. Return sorted ``segments`` for each text that has any."""

    def extract_entries(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches):
            yield from _extract_segments(batch, length)

    candidates = packs.find_shared_key_entries(
        texts, extract_entries, ["anchor", *KEY_COLUMNS, "start", "n_windows"], n_shards
    )
    candidates = runtime.checkpoint_and_release(candidates)
    region = F.shiftleft(F.xxhash64(*KEY_COLUMNS), 31 - _STRETCH_BITS).bitwiseOR(
        F.shiftright("start", _STRETCH_BITS)
    )
    n_bytes = F.sum(F.col("n_windows") + length)
    bucket = F.when(
        n_bytes <= min(_RARE_ANCHOR_BYTES, max_home_bytes), F.min(region)
    ).otherwise(F.col("anchor"))
    buckets = aggregate_by_key(
        candidates,
        ["anchor"],
        bucket.alias("home"),
        (n_bytes > max_home_bytes).alias("crowded"),
    )
    segments = F.sort_array(
        F.collect_set(F.struct("start", "n_windows", "home", "crowded"))
    ).alias("segments")
    bucketed = candidates.join(buckets, "anchor").withColumn(
        "text_key", F.col("text_key").cast("int")
    )
    return bucketed.groupBy(KEY_COLUMNS).agg(segments)


def _pieces(segmented_texts: DataFrame, length: int) -> DataFrame:
    """Extract one piece for each run of adjacent segments in the same bucket."""

    def extract_pieces(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            data, offsets = flatten_binary(batch["text"])
            segments, segment_offsets = flatten_list(batch["segments"])
            start, n_windows, bucket, skewed = (
                field.to_numpy(zero_copy_only=False) for field in segments.flatten()
            )
            text_idx = arrays.parent_indices(segment_offsets)
            is_start = arrays.run_start_mask(text_idx, bucket)
            is_start[1:] |= start[1:] != (start + n_windows)[:-1]
            first = np.flatnonzero(is_start)
            piece_starts = offsets[text_idx[first]] + start[first]
            sizes = arrays.sums(n_windows, np.append(first, len(is_start))) + length - 1
            buffer = data.tobytes()
            pieces = [
                buffer[offset : offset + size]
                for offset, size in zip(piece_starts.tolist(), sizes.tolist())
            ]
            keys = batch.select(KEY_COLUMNS).take(text_idx[first]).columns
            yield [
                *keys,
                start[first],
                bucket[first],
                skewed[first],
                _digests(data, piece_starts, sizes),
                pieces,
            ]

    schema = "doc_key long, text_key int, start long, home long, crowded boolean, digest long, text binary"
    return map_batches(segmented_texts, extract_pieces, schema)


def _digests(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return arrays.hash_spans(data, starts, sizes).view(np.int64)


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Deduplicate pieces within each bucket. ``weight`` is 2 for pieces found at multiple locations, otherwise 1."""
    location_hash = F.xxhash64(*KEY_COLUMNS, "start")
    return pieces.groupBy("home", "digest").agg(
        F.first("text").alias("text"),
        F.max("crowded").alias("crowded"),
        ((F.min(location_hash) < F.max(location_hash)).cast("int") + 1).alias("weight"),
    )


class _Block:
    """Concatenated distinct pieces, with the offsets of the windows that fit within a single piece."""

    def __init__(self, pieces: pa.RecordBatch, length: int):
        self._pieces, self._length = pieces, length
        self.data, self._offsets = flatten_binary(pieces["text"])
        n_windows = np.diff(self._offsets) - length + 1
        self.windows = arrays.concat_ranges(self._offsets[:-1], n_windows)
        self.weights = np.repeat(pieces["weight"].to_numpy().astype(np.int8), n_windows)

    def repeats(self) -> np.ndarray:
        """Return the offsets of windows that occur more than once in the block, counting piece weights."""
        weights = np.zeros(len(self.data), dtype=np.int8)
        weights[self.windows] = self.weights
        return bwt.find_repeated_windows(self.data, weights, self._length)

    def window_hashes(self) -> np.ndarray:
        """Hash each window using prefix doubling."""
        hashes, width = self.data.astype(np.uint64), 1
        while width < self._length:
            step = min(width, self._length - width)
            hashes = arrays.mix64(hashes[:-step]) + hashes[step:] * arrays.GOLDEN_GAMMA
            width = width + step
        return arrays.mix64(hashes[self.windows])

    def spans(self, window_starts: np.ndarray) -> list:
        """Return each piece's bucket, digest and interleaved start/end offsets of the spans the given windows cover."""
        removal_mask = arrays.spans_to_mask(
            window_starts, window_starts + self._length, len(self.data)
        )
        starts, ends, span_offsets = _spans_by_text(removal_mask, self._offsets)
        bounds = list_array(np.column_stack([starts, ends]).ravel(), 2 * span_offsets)
        return [self._pieces["home"], self._pieces["digest"], bounds]


def _spans_by_text(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text-relative starts and ends of true runs in ``mask``, and the offsets that group them by text."""
    starts, ends = arrays.find_true_runs(mask, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = offsets[arrays.parent_indices(span_offsets)]
    return starts - text_starts, ends - text_starts, span_offsets


def _find_spans_in_buckets(pieces: DataFrame, length: int) -> DataFrame:
    def find_spans(rows: pa.RecordBatch, bucket_offsets: np.ndarray) -> Iterator[list]:
        sizes = arrays.sums(pc.binary_length(rows["text"]).to_numpy(), bucket_offsets)
        for start, stop in arrays.split_by_size(sizes, _BLOCK_BYTES):
            block = _Block(rows[bucket_offsets[start] : bucket_offsets[stop]], length)
            yield block.spans(block.repeats())

    return map_small_groups(pieces, "home", find_spans, _PIECE_SPANS_SCHEMA)


def _find_spans_in_skewed_buckets(
    pieces: DataFrame, length: int, n_shards: int
) -> DataFrame:
    """Partition pieces by digest, then find duplicates by sharding windows by hash and summing their weights."""

    def build_block(rows: pa.Table) -> _Block:
        return _Block(pa.concat_batches(rows.to_batches()), length)

    def build_requests(rows: pa.Table) -> tuple[np.ndarray, list[bytes]]:
        block = build_block(rows)
        return packs.deal(
            packs.totals(block.window_hashes(), block.weights.astype(np.int64)),
            n_shards,
        )

    def flag_duplicates(
        _shard: int, requests: np.ndarray, _shard_data: list[bytes]
    ) -> np.ndarray:
        return packs.make_table(
            arrays.lookup_sorted(*packs.totals(*requests), requests[0]) > 1
        )

    def build_spans(rows: pa.Table, responses: np.ndarray) -> list:
        block = build_block(rows)
        _, request_idx = np.unique(block.window_hashes(), return_inverse=True)
        return block.spans(block.windows[responses[0, request_idx] > 0])

    sharded = pieces.withColumn("block", F.pmod("digest", F.lit(n_shards)))
    return packs.lookup_in_shards(
        sharded, build_requests, flag_duplicates, build_spans, _PIECE_SPANS_SCHEMA
    )


def _remove_spans(batches: Batches) -> Iterator[list]:
    for batch in slice_batches(batches):
        data, offsets = flatten_binary(batch["text"])
        bounds, bound_offsets = flatten_list(batch["bounds"])
        bounds = bounds.to_numpy() + offsets[arrays.parent_indices(bound_offsets)]
        removal_mask = arrays.spans_to_mask(bounds[0::2], bounds[1::2], len(data))
        starts, ends, span_offsets = _spans_by_text(removal_mask, offsets)
        spans = list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
        )
        remaining = binary_array(
            data[~removal_mask],
            offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
        )
        yield [batch["doc_id"], np.diff(offsets), spans, remaining]


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, max_home_bytes: int = MAX_BUCKET_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal removed byte ``spans`` and remaining bytes (``kept``).

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs at another position, in
    the same document (overlaps included) or a different one. All occurrences are removed, so no tie-breaking is
    needed. Substrings do not cross document boundaries, and a span may end inside a multi-byte character.

    Null text is treated as empty. IDs may be null or duplicated; rows with the same ID and text count as one document,
    and each gets an output row. Other columns are ignored, and empty input produces an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    n_shards = packs.shard_count(docs.sparkSession, total_text_bytes(docs))
    texts = docs.select(
        *key_columns(docs), "doc_id", text_or_empty().cast("binary").alias("text")
    )
    pieces = _pieces(
        texts.join(
            _assign_segment_buckets(texts, min_bytes, n_shards, max_home_bytes),
            KEY_COLUMNS,
        ),
        min_bytes,
    )

    distinct_pieces = _deduplicate_pieces(pieces)
    spans = _find_spans_in_buckets(distinct_pieces.where("not crowded"), min_bytes)
    spans = spans.union(
        _find_spans_in_skewed_buckets(
            distinct_pieces.where("crowded"), min_bytes, n_shards
        )
    )
    matches = pieces.join(spans.where(F.size("bounds") > 0), ["home", "digest"])
    matches = matches.select(
        *KEY_COLUMNS,
        F.transform("bounds", lambda bound: bound + F.col("start")).alias("bounds"),
    )
    bounds_by_text = matches.groupBy(KEY_COLUMNS).agg(
        F.flatten(F.collect_list("bounds")).alias("bounds")
    )

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        texts.join(bounds_by_text, KEY_COLUMNS, "left"), _remove_spans, schema
    )
