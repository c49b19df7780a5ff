"""An interpolated Kneser-Ney character model (Chen and Goodman 1998), stored in sorted arrays of hashes."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from shiftwise.llm import arrays

_UNIFORM_PROBABILITY = 1 / (sys.maxunicode + 1)


def suffix_hashes(grams: np.ndarray) -> list[np.ndarray]:
    """Return hashes of the last 0, 1, 2, ... code points of each row of ``grams``."""
    hashes = [np.zeros(len(grams), dtype=np.uint64)]
    for column in grams.T[::-1]:
        hashes.append(arrays.mix64(hashes[-1] + column))
    return hashes


class NgramLevel(NamedTuple):
    """N-grams of one order. Context ``totals`` and the ``once`` and ``twice`` counts are computed before pruning."""

    grams: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    once: int
    twice: int

    @property
    def discount(self) -> float:
        """The standard discount estimate from the numbers of n-grams seen once and twice, clipped to [0.1, 0.9]."""
        return float(np.clip(self.once / max(self.once + 2 * self.twice, 1), 0.1, 0.9))


def _build_unpruned_levels(
    grams: np.ndarray, counts: np.ndarray
) -> Iterator[NgramLevel]:
    while grams.shape[1]:
        _, context_ids = np.unique(
            suffix_hashes(grams[:, :-1])[-1], return_inverse=True
        )
        totals = np.bincount(context_ids, counts)[context_ids]
        yield NgramLevel(
            grams,
            counts,
            totals,
            np.count_nonzero(counts == 1),
            np.count_nonzero(counts == 2),
        )
        _, first_idx, counts = np.unique(
            suffix_hashes(grams)[-2], return_index=True, return_counts=True
        )
        grams = grams[first_idx, 1:]


def _sort_by_key(
    keys: list[np.ndarray], values: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate(keys)
    values = np.concatenate(values)
    order = np.argsort(keys)
    return keys[order], values[order]


class CharacterModel:
    """Character model where P(char | context) = discounted probability + backoff weight * P(char | shorter context)."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        """Build the model from distinct highest-order n-grams (one row of code points each) and their counts.

        Lower-order n-grams use continuation counts: the number of distinct characters that precede them.
        """
        self._store(_build_unpruned_levels(grams, counts))

    def _store(self, levels: Iterable[NgramLevel]) -> None:
        gram_keys = []
        discounted_probs = []
        context_keys = []
        backoff_weights = []
        for level in levels:
            hashes = suffix_hashes(level.grams[:, :-1])[-1]
            contexts, first_idx, context_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            pruned_mass = level.totals[first_idx] - np.bincount(
                context_ids, level.counts
            )
            gram_keys.append(suffix_hashes(level.grams)[-1])
            discounted_probs.append((level.counts - level.discount) / level.totals)
            context_keys.append(contexts)
            backoff_weights.append(
                (pruned_mass + level.discount * np.bincount(context_ids))
                / level.totals[first_idx]
            )
        self._shares = _sort_by_key(gram_keys, discounted_probs)
        self._weights = _sort_by_key(context_keys, backoff_weights)

    def probabilities(
        self, gram_hashes: list[np.ndarray], context_hashes: list[np.ndarray]
    ) -> np.ndarray:
        """Return the probability of each n-gram's last character, given n-gram and context ``suffix_hashes``."""
        probability = _UNIFORM_PROBABILITY
        for gram, context in zip(gram_hashes[1:], context_hashes):
            backoff_weight = arrays.lookup_sorted(*self._weights, context, default=1)
            probability = (
                arrays.lookup_sorted(*self._shares, gram) + backoff_weight * probability
            )
        return probability


class PrunedModel(CharacterModel):
    """A model whose retained n-grams keep their discounted probabilities; pruned mass backs off to shorter contexts."""

    def __init__(self, levels: Iterable[NgramLevel]):
        self._store(levels)
