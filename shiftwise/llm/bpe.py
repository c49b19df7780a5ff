"""Byte-level BPE encoding and decoding with a two-tier lookup.

Pre-tokens that are already in the vocabulary are looked up in batches with a minimal perfect hash. The rest go through
BPE merging, using a linked list of their bytes and a heap of candidate pairs.

All jobs are map-only, with no shuffle. Rows are processed independently, regardless of id. Null text is treated as an
empty string and produces no tokens. Extra columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, partial
from heapq import heapify, heappop, heappush
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm import arrays
from shiftwise.llm.batches import (
    Batches,
    binary_array,
    flatten_binary,
    flatten_list,
    list_array,
    map_batches,
    slice_batches,
)
from shiftwise.llm.columns import text_or_empty
from shiftwise.llm.memo import BoundedBytesCache
from shiftwise.llm.perfect_hash import PerfectHash

# Pre-tokenization regex for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters, followed by numbers, added after Unicode 16. They are treated as unassigned code points when splitting, to
# match tiktoken, so that upgrading the ``regex`` package does not change token ids.
NEWER_UNICODE_PATTERN = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2\U00016ff3"
    "\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    "\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5"
    "\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    "\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
    "\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ff4-\U00016ff6]"
)
_NONCHARACTER = "\uffff"

# Exclusive upper bound on ranks, which limits the size of the broadcast vocabulary.
MAX_RANK = 1 << 20

_CACHE_BYTES = 32 << 20
_SLICE_BYTES = 1 << 20
_DECODE_BATCH_ROWS = 256


def merge_bytes(rank_of: Callable[[bytes], int | None], piece: bytes) -> bytes:
    """Apply BPE merges to ``piece`` and return its token ids as little-endian 32-bit integers.

    The lowest-ranked pair is merged first, with ties going to the leftmost. Segments are indexed by their start offset.
    A heap entry is stale unless its span still covers exactly two current segments.
    """
    size = len(piece)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := rank_of(piece[pos : pos + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        if (
            start
            and (rank := rank_of(piece[(left := prev_start[start]) : end])) is not None
        ):
            heappush(heap, (rank, left, end))
        if (
            end < size
            and (rank := rank_of(piece[start : (right := next_start[end])])) is not None
        ):
            heappush(heap, (rank, start, right))

    ids, start = [], 0
    while start < size:
        ids.append(rank_of(piece[start : (end := next_start[start])]))
        start = end
    return pack(f"<{len(ids)}I", *ids)


def _hashes(pieces: pa.Array) -> np.ndarray:
    data, offsets = flatten_binary(pieces)
    return arrays.hash_spans(data, offsets[:-1], np.diff(offsets))


class Tokenizer:
    """Byte-level BPE tokenizer. Each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        ids = np.fromiter(ranks.values(), dtype=np.int64)
        if ids.min() < 0 or ids.max() >= MAX_RANK or len(np.unique(ids)) < len(ids):
            raise ValueError(f"Ranks must be distinct and lie in 0 .. {MAX_RANK - 1}")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)

        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(ids.max() + 1)],
            type=pa.large_binary(),
        )
        hashes = _hashes(self._tokens.take(ids))
        self._perfect_hash = PerfectHash(hashes)
        self._id_in_slot = np.empty(len(ids), dtype=np.int32)
        self._id_in_slot[self._perfect_hash.slots(hashes)] = ids

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a tokenizer from a file with one base64-encoded token and its rank per line."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @cached_property
    def _merge(self) -> BoundedBytesCache:
        return BoundedBytesCache(partial(merge_bytes, self._ranks.get), _CACHE_BYTES)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_merge"}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` and return the concatenated token ids with per-text offsets."""
        pieces, piece_offsets = [], [0]
        mask_flags = pc.match_substring_regex(
            pa.array(texts, type=pa.large_string()), NEWER_UNICODE_PATTERN
        ).to_pylist()
        for text, needs_mask in zip(texts, mask_flags):
            pieces += (
                self._split_masked(text) if needs_mask else self._pattern.findall(text)
            )
            piece_offsets.append(len(pieces))
        dict_encoded = pa.array(pieces, type=pa.large_string()).dictionary_encode()
        ids, starts, lengths = self._resolve(
            dict_encoded.dictionary.cast(pa.large_binary())
        )
        indices = dict_encoded.indices.to_numpy()
        return (
            ids[arrays.concat_ranges(starts[indices], lengths[indices])],
            arrays.lengths_to_offsets(lengths[indices])[piece_offsets],
        )

    def _split_masked(self, text: str) -> list[str]:
        """Pre-tokenize ``text``, treating characters in ``NEWER_UNICODE_PATTERN`` as unassigned code points."""
        masked = regex.sub(NEWER_UNICODE_PATTERN, _NONCHARACTER, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _resolve(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct pre-tokens, returning a flat array of token ids and each pre-token's start and length."""
        hashes = _hashes(pieces)
        candidate_ids = self._id_in_slot[self._perfect_hash.slots(hashes)]
        misses = np.flatnonzero(
            pc.not_equal(self._tokens.take(candidate_ids), pieces).to_numpy(
                zero_copy_only=False
            )
        )
        data, offsets = flatten_binary(self._merge(pieces.take(misses), hashes[misses]))

        starts = np.arange(len(pieces))
        lengths = np.ones(len(pieces), dtype=np.int64)
        starts[misses], lengths[misses] = (
            len(pieces) + offsets[:-1] // 4,
            np.diff(offsets) // 4,
        )
        return np.concatenate([candidate_ids, data.view("<i4")]), starts, lengths

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes. Raise ``ValueError`` for out-of-vocabulary ids."""
        all_in_range = ((ids >= 0) & (ids < len(self._tokens))).all()
        if not all_in_range or (tokens := self._tokens.take(ids)).null_count:
            raise ValueError("Some token ids are not in the vocabulary")
        data, byte_offsets = flatten_binary(tokens)
        return binary_array(data, byte_offsets[offsets])


def _map_encoded(
    docs: DataFrame,
    tokenizer: Tokenizer,
    build_columns: Callable[..., list],
    schema: str,
) -> DataFrame:
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_slices(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, offsets = tokenizer_broadcast.value.encode(batch["text"].to_pylist())
            yield [
                batch["doc_id"],
                np.diff(offsets),
                *build_columns(tokenizer_broadcast.value, ids, offsets),
            ]

    texts_df = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    return map_batches(texts_df, encode_slices, f"doc_id long, n_tokens long, {schema}")


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``n_tokens`` and ``token_ids``. Special tokens are treated as plain text."""
    return _map_encoded(
        docs,
        tokenizer,
        lambda _, ids, offsets: [list_array(ids, offsets)],
        "token_ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``decoded`` bytes. Null arrays and elements produce no bytes."""
    tokenizer_broadcast = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_slices(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODE_BATCH_ROWS):
                doc_ids, token_id_lists = batch.slice(start, _DECODE_BATCH_ROWS).columns
                ids, offsets = flatten_list(token_id_lists)
                yield [
                    doc_ids,
                    tokenizer_broadcast.value.decode(ids.to_numpy(), offsets),
                ]

    token_ids_df = encoded_df.select(
        "doc_id", F.array_compact("token_ids").alias("token_ids")
    )
    return map_batches(token_ids_df, decode_slices, "doc_id long, decoded binary")


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``n_tokens``, ``packed_ids`` and the ``decoded`` bytes.

    ``packed_ids`` holds little-endian unsigned 32-bit integers, the format that training jobs memory-map.
    """

    def build_columns(
        worker_tokenizer: Tokenizer, ids: np.ndarray, offsets: np.ndarray
    ) -> list:
        return [
            binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets),
            worker_tokenizer.decode(ids, offsets),
        ]

    return _map_encoded(
        docs, tokenizer, build_columns, "packed_ids binary, decoded binary"
    )
