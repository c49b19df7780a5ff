"""NumPy helpers for ragged arrays (concatenated variable-length sequences).

A ragged array is stored as a flat array with ``offsets``: sequence ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values, so that every input bit affects every output bit."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges whose ``sizes`` sum to at most ``max_size``; an oversized item gets its own range."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
            start + 1,
        )
        yield start, stop
        start = stop


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or zero for an empty sequence."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), dtype=values.dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column; the first row is always true."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values, splitting runs at ``boundaries``."""
    padded = np.concatenate([[False], mask, [False]])
    is_boundary = ~(padded[:-1] & padded[1:])
    is_boundary[boundaries] = True
    return np.flatnonzero(is_boundary & padded[1:]), np.flatnonzero(
        is_boundary & padded[:-1]
    )


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any span. Spans may overlap."""
    deltas = np.zeros(size + 1, dtype=np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset of ``data``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span of ``data``, based only on the span's content."""
    windows = sliding_uint64(data)
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_idx = np.flatnonzero(lengths > 8)
    n_chunks = (lengths[long_idx] - 1) // 8
    byte_offsets = 8 * concat_ranges(1, n_chunks)
    chunks = windows[np.repeat(starts[long_idx], n_chunks) + byte_offsets]
    chunks &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths[long_idx], n_chunks) - byte_offsets, 8)
    ]
    hashes[long_idx] += sums(
        mix64(chunks ^ (byte_offsets.view(np.uint64) * GOLDEN_GAMMA)),
        lengths_to_offsets(n_chunks),
    )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash of each sliding window of ``window_size`` hashes, indexed by start position."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + n_windows]
    return window_hashes


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray, default: float = 0
) -> np.ndarray:
    """Look up the ``values`` for ``keys`` along the last axis, returning ``default`` for missing keys."""
    if not len(sorted_keys):
        return np.full((*values.shape[:-1], len(keys)), default, dtype=values.dtype)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(
        sorted_keys[indices] == keys, values.take(indices, axis=-1), default
    )
