"""Minimal perfect hashing with the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger 2009)."""

from __future__ import annotations

from itertools import count

import numpy as np

from shiftwise.llm import arrays


class PerfectHash:
    """Maps ``n`` distinct 64-bit hashes one-to-one onto slots ``0 .. n - 1``. Unknown hashes get an arbitrary slot.

    Hashes are assigned to ``n`` buckets. A bucket with multiple hashes stores a pilot value that displaces them to
    free slots; a singleton bucket stores its slot directly, encoded as a negative number.
    """

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        if not self.size or len(np.unique(hashes)) < self.size:
            raise ValueError("A perfect hash needs at least one key, and no key twice")
        self._pilots = np.zeros(self.size, dtype=np.int32)

        hashes = hashes[np.argsort(self._buckets(hashes), kind="stable")]
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        occupied = np.zeros(self.size, dtype=bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            self._place(
                hashes[bucket_sizes == bucket_size].reshape(-1, bucket_size), occupied
            )
        self._pilots[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)

    def _place(self, pending: np.ndarray, occupied: np.ndarray) -> None:
        """Try successive pilots on equal-sized buckets (one per row) until every bucket maps to free slots."""
        for pilot in count():
            if not len(pending):
                return
            slots = self._scatter(pending, np.full(1, pilot))
            is_first_occurrence = np.zeros(slots.size, dtype=bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            collision_free = (
                is_first_occurrence.reshape(slots.shape) & ~occupied[slots]
            ).all(axis=1)
            occupied[slots[collision_free]] = True
            self._pilots[self._buckets(pending[collision_free, 0])] = pilot
            pending = pending[~collision_free]

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self.size).astype(np.int64)

    def _scatter(self, hashes: np.ndarray, pilots: np.ndarray) -> np.ndarray:
        return self._buckets(arrays.mix64(hashes + pilots.astype(np.uint64)))

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot for each hash."""
        pilots = self._pilots[self._buckets(hashes)]
        return np.where(pilots < 0, ~pilots, self._scatter(hashes, pilots))
