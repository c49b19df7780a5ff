"""Parity sketches of shingle sets.

Each shingle flips one bit, selected by its hash. Shingles common to two sets flip the same bits in both sketches, so
the Hamming distance between the sketches is a lower bound on the size of the sets' symmetric difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shiftwise.llm import arrays
from shiftwise.llm.batches import word_hashes
from shiftwise.llm.packs import make_table

# The largest set size in each size band.
_BAND_UPPER_BOUNDS = np.ceil(8 * 1.5 ** np.arange(50)).astype(np.int64)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of 64-bit shingle hashes, stored as one flat array with offsets."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, ngram: int) -> ShingleSets:
        """Build the set of ``ngram``-word shingles for each text. A text with 1 to ``ngram`` words has one shingle."""
        words, word_offsets = word_hashes(texts)
        n_words = np.diff(word_offsets)
        starts = word_offsets[:-1] + (ngram - 1) * np.arange(len(texts))
        padded = np.zeros(len(words) + (ngram - 1) * len(texts), dtype=np.uint64)
        padded[arrays.concat_ranges(starts, n_words)] = words

        n_windows = np.maximum(n_words - ngram + 1, n_words > 0)
        shingles = arrays.mix64(
            arrays.hash_windows(padded, ngram)[arrays.concat_ranges(starts, n_windows)]
        )
        offsets = arrays.lengths_to_offsets(n_windows)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        distinct_idx = np.flatnonzero(
            arrays.run_start_mask(shingles, arrays.parent_indices(offsets))
        )
        return cls(shingles[distinct_idx], np.searchsorted(distinct_idx, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    @property
    def ids(self) -> np.ndarray:
        """A signed 64-bit hash of each set."""
        return arrays.mix64(arrays.sums(self.shingles, self.offsets)).view(np.int64)

    def block_keys(self, threshold: Fraction) -> np.ndarray:
        """Return a table of sketch blocks: join key, set id, size band, and number of keys a similar set must share.

        Two sets are compared in the size band of the smaller one, where both sketches are split into the same blocks.
        At most ``max_diff`` blocks can differ, the largest symmetric difference that ``threshold`` allows. Each set
        emits its ``max_diff + min_matches`` most populated blocks, so similar sets share at least ``min_matches``
        keys. A block is a sparse vector of 2**32 bits; its key is the XOR of the hashed positions of its set bits.
        """
        num = threshold.numerator
        denom = threshold.denominator
        sizes = self.sizes
        first_band = np.searchsorted(_BAND_UPPER_BOUNDS, -(-sizes * num // denom))
        n_bands = np.where(
            sizes * (denom - num) >= num,
            np.searchsorted(_BAND_UPPER_BOUNDS, sizes) - first_band + 1,
            0,
        )
        set_idx = np.repeat(np.arange(len(sizes)), n_bands)
        band = arrays.concat_ranges(first_band, n_bands)
        max_diff = (
            np.minimum(sizes[set_idx], _BAND_UPPER_BOUNDS[band]) * (denom - num) // num
        )
        band_max_diff = _BAND_UPPER_BOUNDS[band] * (denom - num) // num
        min_matches = band_max_diff // 5 + 2
        n_blocks = band_max_diff * 3 // 2 + 8

        # The upper 32 bits of a hash select the block, so a sorted set is already grouped by block.
        shingles = self.shingles[
            arrays.concat_ranges(self.offsets[set_idx], sizes[set_idx])
        ]
        block_offsets = arrays.lengths_to_offsets(n_blocks)
        block_idx = (shingles >> 32).view(np.int64) * np.repeat(
            n_blocks, sizes[set_idx]
        ) >> 32
        block_sizes = np.bincount(
            block_idx + np.repeat(block_offsets[:-1], sizes[set_idx]),
            minlength=block_offsets[-1],
        )
        prefix_xor = np.bitwise_xor.accumulate(
            np.append(np.uint64(0), arrays.mix64(shingles & _LOW_32_MASK))
        )
        boundary_xor = prefix_xor[arrays.lengths_to_offsets(block_sizes)]

        ranking = np.sort(
            arrays.parent_indices(block_offsets) << 40
            | np.maximum(255 - block_sizes, 0) << 32
            | np.arange(len(block_sizes))
        )
        top_blocks = ranking[
            arrays.concat_ranges(block_offsets[:-1], max_diff + min_matches)
        ]
        sketch_idx = top_blocks >> 40
        top_idx = top_blocks & 0xFFFFFFFF
        block_meta = (
            (top_idx - block_offsets[sketch_idx]) << 32
            | block_sizes[top_idx] << 8
            | band[sketch_idx]
        )
        keys = arrays.mix64(
            boundary_xor[top_idx]
            ^ boundary_xor[top_idx + 1]
            ^ block_meta.view(np.uint64)
        )
        return make_table(
            keys,
            self.ids[set_idx][sketch_idx],
            band[sketch_idx],
            min_matches[sketch_idx],
        )

    def folded_sketches(self) -> np.ndarray:
        """Return each set's sketch as a row of 64-bit words, XOR-folded to at least four bits per shingle."""
        width = max(64, 1 << int(4 * self.sizes.max()).bit_length())
        flip_counts = np.zeros(len(self.sizes) * width, dtype=np.uint8)
        bit_idx = (self.shingles & np.uint64(width - 1)).view(np.int64)
        np.add.at(
            flip_counts,
            arrays.parent_indices(self.offsets) * width + bit_idx,
            np.uint8(1),
        )
        return np.packbits(flip_counts & 1).view(np.uint64).reshape(-1, width // 64)

    def similar(self, left_idx: int, right_idx: int, threshold: Fraction) -> bool:
        """Return whether the Jaccard similarity of two sets is at least ``threshold``."""
        left, right = (
            self.shingles[self.offsets[idx] : self.offsets[idx + 1]]
            for idx in (left_idx, right_idx)
        )
        n_common = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return (
            n_common * threshold.denominator
            >= (len(left) + len(right) - n_common) * threshold.numerator
        )

    def spanning_links(
        self, components: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, int]]:
        """Yield verified edges of a spanning forest of the similarity graph, given already connected ``components``."""
        components = components.copy()
        for idx, candidates in self._close_sketches(components, threshold):
            for candidate in candidates.tolist():
                if components[candidate] != components[idx] and self.similar(
                    idx, candidate, threshold
                ):
                    components[components == components[candidate]] = components[idx]
                    yield idx, candidate

    def partner_weights(
        self, weights: np.ndarray, groups: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """For each set, sum the ``weights`` of the similar sets in other ``groups``."""
        sizes, totals = self.sizes, np.zeros_like(weights)
        for idx, candidates in self._close_sketches(groups, threshold):
            shingles = self.shingles[self.offsets[idx] : self.offsets[idx + 1]]
            candidate_shingles = self.shingles[
                arrays.concat_ranges(self.offsets[candidates], sizes[candidates])
            ]
            is_common = (
                shingles.take(shingles.searchsorted(candidate_shingles), mode="clip")
                == candidate_shingles
            )
            n_common = arrays.sums(
                is_common.astype(np.int64), arrays.lengths_to_offsets(sizes[candidates])
            )
            n_union = len(shingles) + sizes[candidates] - n_common
            matches = candidates[
                n_common * threshold.denominator >= n_union * threshold.numerator
            ]
            totals[idx] += weights[matches].sum()
            totals[matches] += weights[idx]
        return totals

    def _close_sketches(
        self, labels: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's index and candidates: later sets within the Hamming bound whose current label differs."""
        sketches = self.folded_sketches()
        sizes = self.sizes
        max_ratio = (1 - threshold) / (1 + threshold)
        for idx in range(len(sizes) - 1):
            candidates = idx + 1 + np.flatnonzero(labels[idx + 1 :] != labels[idx])
            distances = np.bitwise_count(sketches[candidates] ^ sketches[idx]).sum(
                axis=1, dtype=np.int64
            )
            yield idx, candidates[
                distances * max_ratio.denominator
                <= (sizes[candidates] + sizes[idx]) * max_ratio.numerator
            ]
