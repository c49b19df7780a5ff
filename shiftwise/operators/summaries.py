"""Mergeable summary statistics for feature blocks. Their size is bounded regardless of row count."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np

_CACHED_CELLS = 1 << 17
# Once a product exists, buffering factors saves no memory. This many rows is enough for a full-speed matrix multiply.
_MAX_BUFFERED_ROWS = 768
# Number of rows per panel when processing a symmetric product.
_PANEL_ROWS = 256


@dataclass(frozen=True)
class Moments:
    """Count, mean, sum of squared deviations and range of every feature (Chan, Golub and LeVeque, 1983).

    ``count`` is the row count or, for data with missing values, an array of per-feature counts.
    The mean of a constant feature is its exact value, so its variance is exactly zero.
    """

    count: int | np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> Moments:
        low = x.min(axis=0, initial=np.inf)
        high = x.max(axis=0, initial=-np.inf)
        mean = np.where(low == high, low, x.sum(axis=0) / max(len(x), 1))
        centred_chunks = (
            rows - mean for rows in np.array_split(x, x.size // _CACHED_CELLS + 1)
        )
        return cls(
            len(x),
            mean,
            sum(np.einsum("ij,ij->j", chunk, chunk) for chunk in centred_chunks),
            low,
            high,
        )

    @classmethod
    def of_finite(cls, x: np.ndarray) -> Moments:
        """Compute each feature's moments, ignoring NaN and infinite values."""
        finite = np.isfinite(x)
        count = finite.sum(axis=0)
        masked = np.where(finite, x, np.nan)
        low = np.fmin.reduce(masked, initial=np.inf)
        high = np.fmax.reduce(masked, initial=-np.inf)
        mean = np.where(
            low == high, low, np.where(finite, x, 0).sum(axis=0) / np.maximum(count, 1)
        )
        deviations = np.where(finite, x, mean) - mean
        return cls(
            count, mean, np.einsum("ij,ij->j", deviations, deviations), low, high
        )

    @classmethod
    def empty(cls, width: int) -> Moments:
        return cls.of(np.zeros((0, width)))

    @staticmethod
    def nbytes(width: int) -> int:
        return 5 * 8 * width

    def __add__(self, other: Moments) -> Moments:
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = other.count / np.maximum(count, 1)
        return Moments(
            count,
            self.mean + delta * weight,
            self.squares + other.squares + (delta * weight) * (delta * self.count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    @property
    def varies(self) -> np.ndarray:
        return self.high > self.low

    @property
    def variance(self) -> np.ndarray:
        """The population variance."""
        return self.squares / np.maximum(self.count, 1)

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(self.variance)


@dataclass(frozen=True)
class PairMoments:
    """Moments and centred cross-product sums for every column pair, over the rows where both are finite.

    Entry ``[i, j]`` of ``moments`` describes column ``j`` over the rows where column ``i`` is also finite.
    """

    moments: Moments
    products: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> PairMoments:
        finite = np.isfinite(x)
        column_stats = [
            vars(Moments.of_finite(x[row_mask])).values() for row_mask in finite.T
        ]
        moments = Moments(*map(np.array, zip(*column_stats)))
        x, products = np.where(finite, x, 0.0), np.empty_like(moments.mean)
        for i, row_mask in enumerate(finite.T):
            centred_i = x[row_mask, i, None] - moments.mean[:, i]
            centred_j = x[row_mask] - moments.mean[i]
            products[i] = np.einsum("ij,ij->j", centred_i * finite[row_mask], centred_j)
        return cls(moments, products)

    def __add__(self, other: PairMoments) -> PairMoments:
        merged = self.moments + other.moments
        delta = other.moments.mean - self.moments.mean
        correction = (
            delta
            * delta.T
            * self.moments.count
            * (other.moments.count / np.maximum(merged.count, 1))
        )
        return PairMoments(merged, self.products + other.products + correction)

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN where either column is constant over the shared rows."""
        norms = np.where(self.moments.varies, np.sqrt(self.moments.squares), np.nan)
        with np.errstate(divide="ignore", invalid="ignore"):
            corr = self.products / (norms * norms.T)
        return np.where(
            np.isfinite(corr),
            np.where(np.eye(len(corr)), 1.0, corr.clip(-1, 1)),
            np.nan,
        )


@dataclass(frozen=True)
class Gram:
    """A sum of Gram matrices ``R'R``, stored as an accumulated ``product`` plus buffered ``factors``.

    Factors are multiplied out once they have as many rows as columns. Until then they are cheaper to
    transfer, and batching them makes the matrix multiplications efficient. ``product`` stores only the lower
    triangle, packed in row-major order, so aggregation tasks never hold the full square matrix of a wide table.
    """

    product: np.ndarray | None
    factors: tuple[np.ndarray, ...]

    @classmethod
    def of(cls, factor: np.ndarray) -> Gram:
        return cls(None, (factor,))._bounded()

    @classmethod
    def of_dense(cls, symmetric: np.ndarray) -> Gram:
        return cls(symmetric[np.tri(len(symmetric), dtype=bool)], ())

    @staticmethod
    def nbytes(n_rows: int, width: int) -> int:
        return 8 * min(n_rows, width) * width

    def __add__(self, other: Gram) -> Gram:
        products = [gram.product for gram in (self, other) if not gram.factored]
        return Gram(
            reduce(np.add, products) if products else None, self.factors + other.factors
        )._bounded()

    def __reduce__(self) -> tuple:
        """Serialize the sum as either its factors or its packed lower triangle, never both."""
        return Gram, (None, self.factors) if self.factored else (self._triangle(), ())

    @property
    def factored(self) -> bool:
        return self.product is None

    def dense(self) -> np.ndarray:
        """Return the full sum as a new dense matrix."""
        if self.factored:
            stacked = self._stacked()
            return stacked.T @ stacked
        triangle = self._triangle()
        matrix = np.empty((math.isqrt(2 * len(triangle)),) * 2)
        for rows, packed_slice, lower_mask in _iter_triangle_panels(len(matrix)):
            matrix[rows, : rows.stop][lower_mask] = matrix.T[rows, : rows.stop][
                lower_mask
            ] = triangle[packed_slice]
        return matrix

    def root(self) -> np.ndarray:
        """Return a factor ``R`` of the full sum. A small ridge term lets Cholesky succeed on collinear features."""
        if self.factored:
            return self._stacked()
        dense = self.dense()
        return np.linalg.cholesky(
            dense + np.diag(1e-11 * dense.diagonal() + 1e-300), upper=True
        )

    def _stacked(self) -> np.ndarray:
        return self.factors[0] if len(self.factors) == 1 else np.vstack(self.factors)

    def _triangle(self) -> np.ndarray:
        if not self.factors:
            return self.product
        stacked = self._stacked()
        triangle = np.empty(math.comb(stacked.shape[1] + 1, 2))
        for rows, packed_slice, lower_mask in _iter_triangle_panels(stacked.shape[1]):
            triangle[packed_slice] = (stacked[:, rows].T @ stacked[:, : rows.stop])[
                lower_mask
            ]
        return (
            triangle if self.factored else np.add(triangle, self.product, out=triangle)
        )

    def _bounded(self) -> Gram:
        n_rows = sum(map(len, self.factors))
        buffer_full = self.factors and (
            n_rows >= self.factors[0].shape[1]
            or (n_rows >= _MAX_BUFFERED_ROWS and not self.factored)
        )
        return Gram(self._triangle(), ()) if buffer_full else self


def _iter_triangle_panels(width: int) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield the row slice, packed-array slice and lower-triangular mask for each row panel of a square matrix."""
    for start in range(0, width, _PANEL_ROWS):
        stop = min(start + _PANEL_ROWS, width)
        packed_slice = slice(math.comb(start + 1, 2), math.comb(stop + 1, 2))
        yield slice(start, stop), packed_slice, np.tri(
            stop - start, stop, start, dtype=bool
        )


@dataclass(frozen=True)
class Scatter:
    """Count, mean and centred cross-products of the features."""

    count: int
    mean: np.ndarray
    products: Gram

    @classmethod
    def of(cls, x: np.ndarray) -> Scatter:
        mean = x.sum(axis=0) / max(len(x), 1)
        return cls(len(x), mean, Gram.of(x - mean))

    def __add__(self, other: Scatter) -> Scatter:
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        correction = Gram.of(delta[None, :] * np.sqrt(self.count * other.count / count))
        return Scatter(
            count,
            self.mean + delta * (other.count / count),
            self.products + (other.products + correction),
        )

    def covariance(self) -> np.ndarray:
        """Return the sample covariance matrix."""
        return self.products.dense() / (self.count - 1)
