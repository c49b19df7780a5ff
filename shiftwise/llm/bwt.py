"""Longest common prefix (LCP) arrays from a Burrows-Wheeler transform (Beller, Gog, Ohlebusch and Schnattinger 2013).

The text is treated as cyclic, so no end sentinel is needed. A *row* is an index into its sorted rotations.
"""

from __future__ import annotations

import numpy as np

from shiftwise.llm import arrays


def _sort_with_indices(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    When a key and its index fit in one integer, sorting the packed values is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a cyclic suffix array by prefix doubling, sorting rotations by at least their first ``depth`` bytes."""
    keys = data.astype(np.int64)
    key_bits = 8
    length = 1
    while length < 4:
        keys = keys << key_bits | np.roll(keys, -length)
        key_bits = 2 * key_bits
        length = 2 * length
    while True:
        sorted_keys, order = _sort_with_indices(keys, key_bits)
        ranks = np.cumsum(arrays.run_start_mask(sorted_keys))
        if length >= depth or ranks[-1] == len(data):
            return order
        keys[order] = ranks
        rank_bits = int(ranks[-1]).bit_length()
        keys = keys << rank_bits | np.roll(keys, -length)
        key_bits = 2 * rank_bits
        length = 2 * length


def bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the length of the common prefix of each row and the previous row, capped at ``max_lcp``.

    Rows that share a prefix form an interval. Extending all prefixes of length ``n`` one byte to the left gives the
    intervals for length ``n + 1``. If one of these ends at an unvisited boundary, the LCP at that boundary is ``n``.
    Only those intervals are extended further, in a breadth-first search that stops at ``max_lcp``.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    first_column = bwt[order]
    lf_mapping = np.empty(size, dtype=np.int64)
    lf_mapping[order] = np.arange(size)

    lcp = np.full(size + 1, max_lcp, dtype=np.int32)
    bounds = arrays.run_offsets(first_column)
    lcp[bounds] = 0
    starts, ends = bounds[:-1], bounds[1:]
    for length in range(1, max_lcp):
        if not len(starts):
            break
        widths = ends - starts
        extended = lf_mapping[arrays.concat_ranges(starts, widths)] << 32 | np.repeat(
            starts, widths
        )
        extended.sort()
        rows = extended >> 32
        child_offsets = arrays.run_offsets(extended & 0xFFFFFFFF, first_column[rows])
        ends = rows[child_offsets[1:] - 1] + 1
        unvisited = np.flatnonzero(lcp[ends] == max_lcp)
        starts = rows[child_offsets[unvisited]]
        ends = ends[unvisited]
        lcp[ends] = length
    return lcp[:-1]


def find_repeated_windows(
    data: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Return the unordered start positions of all windows of ``length`` bytes that occur at least twice.

    ``weights`` gives the occurrence count of each position. Zero-weight positions are neither counted nor returned.
    """
    order = suffix_array(data, length)
    lcp = bounded_lcp(data[order - 1], length)
    intervals = np.append(np.flatnonzero(lcp < length), len(data))
    weights = weights[order].astype(np.int32)
    return order[
        np.repeat(arrays.sums(weights, intervals) > 1, np.diff(intervals))
        & (weights > 0)
    ]
