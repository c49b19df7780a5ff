"""A size-bounded memoization cache with batched lookups, for functions of byte strings.

Python workers are reused across tasks, so cached data adds to the memory footprint of every later stage. Entries are
therefore stored in Arrow arrays, which take a fraction of the space of Python objects.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shiftwise.llm import arrays


class BoundedBytesCache:
    """Cache up to about ``max_bytes`` of results. When full, evict entries with no hits since the last eviction."""

    def __init__(self, function: Callable[[bytes], bytes], max_bytes: int):
        self._function = function
        self._max_bytes = max_bytes
        self._keys = self._values = pa.array([], type=pa.binary())
        self._reused = np.zeros(0, dtype=bool)
        # Key hashes in ascending order, and the entry index for each hash.
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._entries = np.zeros(0, dtype=np.int32)

    @property
    def nbytes(self) -> int:
        """The total size of the cache in bytes."""
        return sum(
            array.nbytes
            for array in (
                self._keys,
                self._values,
                self._reused,
                self._hashes,
                self._entries,
            )
        )

    def __call__(self, keys: pa.Array, hashes: np.ndarray) -> pa.Array:
        """Return the function's value for each key. Keys are compared in full, so hash collisions only cost time."""
        keys = keys.cast(pa.binary())
        order = np.argsort(hashes)
        entries = np.empty(len(keys), dtype=np.int32)
        entries[order] = arrays.lookup_sorted(
            self._hashes, self._entries, hashes[order], default=-1
        )
        cached_keys = self._keys.take(pa.array(entries, mask=entries < 0))
        is_hit = (
            pc.equal(cached_keys, keys).fill_null(False).to_numpy(zero_copy_only=False)
        )
        self._reused[entries[is_hit]] = True

        misses = order[~is_hit[order]]
        entries[misses] = self._add(keys.take(misses), hashes[misses])
        values = self._values.take(entries)
        while self.nbytes > self._max_bytes and len(self._keys):
            self._forget_unused()
        return values

    def _add(self, keys: pa.Array, sorted_hashes: np.ndarray) -> np.ndarray:
        values = pa.array(
            list(map(self._function, keys.to_numpy(zero_copy_only=False))),
            type=pa.binary(),
        )
        entries = len(self._keys) + np.arange(len(keys))
        insert_positions = np.searchsorted(self._hashes, sorted_hashes)
        self._keys, self._values = pa.concat_arrays(
            [self._keys, keys]
        ), pa.concat_arrays([self._values, values])
        self._reused = np.append(self._reused, np.zeros(len(keys), dtype=bool))
        self._hashes = np.insert(self._hashes, insert_positions, sorted_hashes)
        self._entries = np.insert(self._entries, insert_positions, entries)
        return entries

    def _forget_unused(self) -> None:
        new_indices = np.cumsum(self._reused, dtype=np.int32) - 1
        keep_mask = self._reused[self._entries]
        self._hashes, self._entries = (
            self._hashes[keep_mask],
            new_indices[self._entries[keep_mask]],
        )
        self._keys, self._values = self._keys.filter(self._reused), self._values.filter(
            self._reused
        )
        self._reused = np.zeros(len(self._keys), dtype=bool)
