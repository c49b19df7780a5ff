"""Detect benchmark contamination in a corpus using word-level approximate matching.

To allow up to ``k`` word edits, an item is split into ``k + 1`` pieces, so every match must contain at least one piece
unchanged. Exact piece matches are found by hashing, and the surrounding text is verified with the bit-parallel edit
distance algorithm of Myers (1999).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm import arrays
from shiftwise.llm.batches import Batches, flatten_binary, map_batches, slice_batches
from shiftwise.llm.columns import (
    KEY_COLUMNS,
    key_columns,
    keyed_rows,
    total_text_bytes,
    text_or_empty,
)

# Approximate text size of each broadcast benchmark block. Every block requires a full scan of the corpus.
BLOCK_BYTES = 64 << 20

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# UTF-8 lead bytes for punctuation and symbols (U+0080-U+00BF and U+2000-U+2FFF), mapped to their encoded lengths,
# and the lead byte range for scripts written without spaces (U+3000-U+9FFF).
_SYMBOL_LEAD_BYTES = {0xC2: 2, 0xE2: 3}
_IDEOGRAPH_LEAD_BYTES = 0xE3, 0xE9

_MATCHES_SCHEMA = "doc_id long, doc_key long, text_key int, item_id long, item_words long, distance long, start long, end long"


class _TokenizedTexts:
    """A batch of texts tokenized into lowercase words, each an alphanumeric run or a single ideograph."""

    def __init__(self, texts: pa.Array):
        self._data, self._byte_offsets = data, offsets = flatten_binary(
            pc.utf8_lower(texts)
        )
        word_mask = _IS_WORD_BYTE.take(data)
        for lead_byte, size in _SYMBOL_LEAD_BYTES.items():
            word_mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = (
                False
            )
        ideographs = np.flatnonzero(
            (data >= _IDEOGRAPH_LEAD_BYTES[0]) & (data <= _IDEOGRAPH_LEAD_BYTES[1])
        )
        self._starts, self._ends = arrays.find_true_runs(
            word_mask, np.concatenate([offsets, ideographs, ideographs + 3])
        )
        self.hashes = arrays.hash_spans(data, self._starts, self._ends - self._starts)
        self.offsets = np.searchsorted(self._starts, offsets)

    def characters(self, text_idx: int, start: int, stop: int) -> tuple[int, int]:
        """Convert the word range ``[start, stop)`` to character offsets within the text at ``text_idx``."""
        text_start = self._byte_offsets[text_idx]
        is_char_start = (self._data[text_start : self._ends[stop - 1]] & 0xC0) != 0x80
        return np.count_nonzero(
            is_char_start[: self._starts[start] - text_start]
        ), np.count_nonzero(is_char_start)


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``text`` closest to ``pattern``, the first on ties.

    Bit ``i`` of ``vert_pos`` or ``vert_neg`` marks a vertical delta of +1 or -1 at row ``i`` in the current column of
    the distance matrix. Python's arbitrary-precision integers allow patterns of any length.
    """
    symbol_masks: dict[int, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class _PieceIndex:
    """Sorted index of piece hashes for one block of benchmark items."""

    def __init__(self, items: pa.Table, error_percent: int, min_words: int):
        words = _TokenizedTexts(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self.sizes = np.diff(words.offsets)
        self._words = words.hashes
        self._offsets = words.offsets
        self._budgets = self.sizes * error_percent // 100

        n_pieces = np.where(self.sizes >= min_words, self._budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
        widths = self.sizes[item_idx] // n_pieces[item_idx]
        piece_offsets = arrays.concat_ranges(0, n_pieces) * widths
        hashes = np.zeros(len(item_idx), dtype=np.uint64)
        self._widths = np.unique(widths).tolist()
        for width in self._widths:
            mask = widths == width
            hashes[mask] = arrays.hash_windows(words.hashes, width)[
                (words.offsets[item_idx] + piece_offsets)[mask]
            ]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._item = item_idx[order]
        self._lead = piece_offsets[order]

        # Prefilter on the leading bits of the piece hashes so that most windows skip the binary search.
        self._shift = 64 - min(len(hashes).bit_length() + 8, 26)
        self._occupied = np.zeros(1 << 64 - self._shift, dtype=bool)
        self._occupied[hashes >> self._shift] = True

    def _hits(self, words: _TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the word positions and piece indices of all exact piece matches."""
        positions = [np.zeros(0, dtype=np.int64)]
        pieces = [np.zeros(0, dtype=np.int64)]
        for width in self._widths:
            window_hashes = arrays.hash_windows(words.hashes, width)
            candidates = np.flatnonzero(
                self._occupied.take((window_hashes >> self._shift).view(np.int64))
            )
            start, stop = (
                np.searchsorted(self._hashes, window_hashes[candidates], side)
                for side in ("left", "right")
            )
            positions.append(np.repeat(candidates, stop - start))
            pieces.append(arrays.concat_ranges(start, stop - start))
        return np.concatenate(positions), np.concatenate(pieces)

    def _stretches(self, words: _TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Return candidate word ranges around piece matches as ``(text_idx, item_idx, start, stop)`` tuples.

        Overlapping ranges for the same text and item are merged.
        """
        positions, pieces = self._hits(words)
        text_idx = np.searchsorted(words.offsets, positions, side="right") - 1
        item_idx = self._item[pieces]
        aligned_start = positions - self._lead[pieces]
        order = np.lexsort((aligned_start, item_idx, text_idx))
        text_idx = text_idx[order]
        item_idx = item_idx[order]
        aligned_start = aligned_start[order]
        start = np.maximum(
            aligned_start - self._budgets[item_idx], words.offsets[text_idx]
        )
        stop = np.minimum(
            aligned_start + self.sizes[item_idx] + self._budgets[item_idx],
            words.offsets[text_idx + 1],
        )
        is_start = arrays.run_start_mask(text_idx, item_idx)
        is_start[1:] |= start[1:] > stop[:-1]
        is_end = np.roll(is_start, -1)
        return zip(
            text_idx[is_start].tolist(),
            item_idx[is_start].tolist(),
            start[is_start].tolist(),
            stop[is_end].tolist(),
        )

    def matches(self, words: _TokenizedTexts) -> np.ndarray:
        """Return the best match per text and item as rows of text index, item index, distance and character span."""
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text_idx, item_idx, start, stop in self._stretches(words):
            pattern = self._words[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ].tolist()
            candidate = words.hashes[start:stop].tolist()
            distance, end = find_best_match(pattern, candidate)
            if (
                distance
                < best.get((text_idx, item_idx), (self._budgets[item_idx] + 1,))[0]
            ):
                _, length = find_best_match(pattern[::-1], candidate[:end][::-1])
                best[text_idx, item_idx] = distance, *words.characters(
                    text_idx, start + end - length, start + end
                )
        return np.array(
            [(*pair, *match) for pair, match in best.items()], dtype=np.int64
        ).reshape(-1, 5)


def _search_index(texts_df: DataFrame, index: _PieceIndex) -> DataFrame:
    index_broadcast = texts_df.sparkSession.sparkContext.broadcast(index)

    def search_batches(batches: Batches) -> Iterator[list]:
        worker_index = index_broadcast.value
        for batch in slice_batches(batches):
            text_idx, item_idx, *match_columns = worker_index.matches(
                _TokenizedTexts(batch["text"])
            ).T
            if len(text_idx):
                doc_columns = batch.drop_columns("text").take(text_idx).columns
                yield [
                    *doc_columns,
                    worker_index.item_ids.take(item_idx),
                    worker_index.sizes[item_idx],
                    *match_columns,
                ]

    return map_batches(texts_df, search_batches, _MATCHES_SCHEMA)


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int,
    min_words: int,
    block_bytes: int,
) -> DataFrame:
    if not 0 <= error_percent < 100 or min_words < 1:
        raise ValueError(
            "error_percent must lie in 0 .. 99, and min_words be at least 1"
        )
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    texts_df = docs.select("doc_id", *key_columns(docs), text)
    items_df = benchmark.select("item_id", text).distinct()
    n_blocks = total_text_bytes(items_df) // block_bytes + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    blocks = (items_df.where(block_id == i).toArrow() for i in range(n_blocks))
    return reduce(
        DataFrame.union,
        (
            _search_index(texts_df, _PieceIndex(block, error_percent, min_words))
            for block in blocks
        ),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    min_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    A document span matches an item if their word-level edit distance (insertions, deletions and substitutions) is at
    most ``error_percent`` percent of the item's word count. Case, whitespace and punctuation are ignored. Each row has
    ``doc_id``, ``item_id``, ``item_words``, and the ``distance`` and zero-based character offsets ``start`` (inclusive)
    and ``end`` (exclusive) of the closest match. Ties go to the first match. The corpus is not shuffled.

    Items with fewer than ``min_words`` words, including null items, are too short to indicate contamination and never
    match. Null or empty documents never match either. Benchmark rows are deduplicated. Document rows are searched
    independently, regardless of id. Extra columns are ignored, and the result is empty if either input is empty.
    """
    return _find_matches(docs, benchmark, error_percent, min_words, block_bytes).drop(
        *KEY_COLUMNS
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    min_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` matches to a benchmark item, preserving all columns."""
    contaminated_df = _find_matches(
        docs, benchmark, error_percent, min_words, block_bytes
    ).select(*KEY_COLUMNS)
    return (
        keyed_rows(docs).join(contaminated_df, KEY_COLUMNS, "left_anti").select("row.*")
    )
