"""Linear dimensionality reduction (exact PCA, randomized PCA and factor analysis) and quadratic feature expansion."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from shiftwise.errors import ConvergenceError, FitError
from shiftwise.functions.arrays import deterministic_matmul
from shiftwise.operators.alignment import feature_moments
from shiftwise.operators.blocks import Block, Blocks, PerFitTransform
from shiftwise.operators.summaries import Gram, Moments, Scatter

# Axes with less than this fraction of the first axis's variance are treated as numerical noise.
MIN_VARIANCE_RATIO = 1e-9
MIN_NOISE = 1e-12
# Above this size the Gram matrix is not materialized, and PCA falls back to subspace iteration.
MAX_GRAM_BYTES = 400 << 20

MAX_AXIS_SCANS = 2_000
MAX_FACTOR_UPDATES = 100_000

_KRYLOV_BLOCK_SIZE = 24
_MAX_NOISE_STEP = 0.1
# Accelerated steps can overshoot, so acceleration is disabled after this many updates.
_ACCELERATED_UPDATES = 300


@dataclass(frozen=True)
class Projection:
    """A centred, unwhitened projection onto principal axes, with the sample variance along each axis."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return deterministic_matmul(x - self.mean, self.axes)

    @property
    def variance_ratios(self) -> np.ndarray:
        return self.variances / self.total_variance

    def first(self, n_components: int) -> Projection:
        return replace(
            self,
            axes=np.ascontiguousarray(self.axes[:, :n_components]),
            variances=self.variances[:n_components],
        )


@dataclass(frozen=True)
class FactorModel:
    """A Gaussian factor model with covariance ``W'W + diag(noise)`` that maps rows to their posterior mean factors."""

    mean: np.ndarray
    loadings: np.ndarray
    noise: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        weighted_loadings = self.loadings / self.noise
        posterior = np.linalg.solve(
            np.eye(len(weighted_loadings)) + weighted_loadings @ self.loadings.T,
            weighted_loadings,
        )
        return deterministic_matmul(x - self.mean, posterior.T)


@dataclass(frozen=True)
class QuadraticFeatures:
    """Appends all products ``x[i] * x[j]`` with ``i <= j`` to the features, ordered by ``i`` and then ``j``."""

    def __call__(self, x: np.ndarray) -> np.ndarray:
        left_idx, right_idx = np.triu_indices(x.shape[1])
        return np.hstack([x, x.take(left_idx, axis=1) * x.take(right_idx, axis=1)])


def fit_pca(blocks: Blocks, n_components: int, seed: int = 42) -> PerFitTransform:
    """Compute the top ``n_components`` principal axes for each fit, or fewer if its rank is lower.

    The Gram matrix is computed in one scan. If it would exceed ``MAX_GRAM_BYTES`` (about 7,200 features),
    subspace iteration computes the same axes to full precision instead.
    """
    nbytes = Gram.nbytes(blocks.n_rows, blocks.width)
    if nbytes > MAX_GRAM_BYTES:
        estimates = estimate_pca(blocks, n_components, seed, tolerance=1e-14).functions
        return PerFitTransform(
            {
                fit: estimate.first(_numerical_rank(estimate.variances))
                for fit, estimate in estimates.items()
            }
        )
    return PerFitTransform(
        blocks.aggregate(
            _scatter,
            finish=lambda scatter, _: _pca_from_scatter(scatter, n_components),
            nbytes=nbytes,
        )
    )


def estimate_pca(
    blocks: Blocks, n_components: int, seed: int = 42, tolerance: float = 0.02
) -> PerFitTransform:
    """Estimate the top principal axes by randomized subspace iteration (Halko, Martinsson and Tropp, 2011).

    Time and memory are linear rather than quadratic in the number of features. Iteration stops when the relative gain
    in cumulative explained variance is at most ``tolerance`` at every component. The reported variances are exact.
    """
    solvers = {
        fit: _SubspaceIteration.start(m, n_components, seed, tolerance)
        for fit, m in feature_moments(blocks).items()
    }
    return PerFitTransform(blocks.iterate(solvers))


def fit_factors(
    blocks: Blocks, n_factors: int, tolerance: float = 1e-6
) -> PerFitTransform:
    """Fit maximum-likelihood factor analysis from the scatter matrix in one scan, for up to about 7,200 features.

    Iteration stops when no feature's noise variance changes by more than ``tolerance`` times that feature's variance.
    """
    nbytes = Gram.nbytes(blocks.n_rows, blocks.width)
    if nbytes > MAX_GRAM_BYTES:
        raise FitError(
            f"{blocks.width} features are too many for factor analysis; select fewer first"
        )
    models = blocks.aggregate(
        _scatter,
        finish=lambda scatter, _: _fit_factor_model(scatter, n_factors, tolerance),
        nbytes=nbytes,
    )
    return PerFitTransform(models)


def _scatter(block: Block, _: None) -> Scatter:
    return Scatter.of(block.x)


@dataclass(frozen=True)
class _SubspaceIteration:
    """Subspace iteration state.

    ``basis`` converges to the principal subspace. ``result`` is the best projection within the previous basis.
    """

    moments: Moments
    n_axes: int
    tolerance: float
    basis: np.ndarray
    result: Projection | None = None
    n_scans: int = 0
    done: bool = False

    @classmethod
    def start(
        cls, moments: Moments, n_components: int, seed: int, tolerance: float
    ) -> _SubspaceIteration:
        if moments.count < 2:
            raise FitError("Principal axes need at least two rows")
        n_features = len(moments.mean)
        n_components = min(n_components, moments.count - 1, n_features)
        initial_basis = np.random.default_rng(seed).standard_normal(
            (n_features, min(2 * n_components + 10, n_features))
        )
        return cls(moments, n_components, tolerance, initial_basis)

    @property
    def nbytes(self) -> int:
        return self.basis.nbytes

    def measure(self, block: Block) -> np.ndarray:
        centred = block.x - self.moments.mean
        return centred.T @ (centred @ self.basis)

    def advance(self, scatter_product: np.ndarray) -> _SubspaceIteration:
        if self.n_scans >= MAX_AXIS_SCANS:
            raise ConvergenceError(
                f"The principal axes had not settled after {self.n_scans} scans"
            )
        basis, dof = self.basis, self.moments.count - 1
        if self.result is None:
            basis, r_factor = np.linalg.qr(basis)
            scatter_product = np.linalg.solve(r_factor.T, scatter_product.T).T
        eigvals, rotation = _top_eigenpairs_dense(
            basis.T @ scatter_product, self.n_axes
        )
        axes = _normalize_signs(basis @ rotation)
        variances = np.maximum(eigvals, 0) / dof
        variance_gain = (
            np.cumsum(variances - self.result.variances) if self.result else np.inf
        )
        return replace(
            self,
            basis=np.linalg.qr(scatter_product)[0],
            result=Projection(
                self.moments.mean, axes, variances, self.moments.squares.sum() / dof
            ),
            n_scans=self.n_scans + 1,
            done=not np.any(variance_gain > self.tolerance * np.cumsum(variances)),
        )


def _numerical_rank(variances: np.ndarray) -> int:
    if not variances[0] > 0:
        raise FitError("The rows do not vary, so they have no principal axes")
    return int(np.count_nonzero(variances >= MIN_VARIANCE_RATIO * variances[0]))


def _normalize_signs(axes: np.ndarray) -> np.ndarray:
    dominant_entries = axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])]
    return np.ascontiguousarray(axes * np.where(dominant_entries < 0, -1.0, 1.0))


def _pca_from_scatter(scatter: Scatter, n_components: int) -> Projection:
    # With fewer rows than columns, factor @ factor.T is smaller and has the same nonzero eigenvalues.
    factor = scatter.products.root() if scatter.products.factored else None
    gram = scatter.products.dense() if factor is None else factor @ factor.T
    eigvals, eigvecs = _top_eigenpairs(gram, n_components)
    rank = _numerical_rank(eigvals)
    eigvals = eigvals[:rank]
    eigvecs = eigvecs[:, :rank]
    axes = eigvecs if factor is None else factor.T @ (eigvecs / np.sqrt(eigvals))
    dof = scatter.count - 1
    return Projection(
        scatter.mean, _normalize_signs(axes), eigvals / dof, gram.trace() / dof
    )


def _top_eigenpairs_dense(
    matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    eigvals, eigvecs = np.linalg.eigh(matrix)
    return eigvals[::-1][:count], np.ascontiguousarray(eigvecs[:, ::-1][:, :count])


def _top_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenpairs of a symmetric matrix to full precision.

    Uses a block Krylov method when the matrix is large and only a few eigenpairs are needed.
    """
    size = len(matrix)
    basis = np.empty((size, size))
    products = np.empty((size, size))
    krylov_block = np.random.default_rng(0).standard_normal((_KRYLOV_BLOCK_SIZE, size))
    basis_size = 0
    target_size = 5 * count + 10 * _KRYLOV_BLOCK_SIZE
    while 3 * target_size < 2 * size:
        while basis_size < target_size:
            for _ in range(2):
                krylov_block = np.linalg.qr(
                    (
                        krylov_block
                        - (krylov_block @ basis[:basis_size].T) @ basis[:basis_size]
                    ).T
                )[0].T
            new_rows = slice(basis_size, basis_size + _KRYLOV_BLOCK_SIZE)
            basis[new_rows], products[new_rows] = krylov_block, krylov_block @ matrix
            krylov_block = products[new_rows]
            basis_size = new_rows.stop
        eigvals, rotation = _top_eigenpairs_dense(
            products[:basis_size] @ basis[:basis_size].T, count
        )
        eigvecs = basis[:basis_size].T @ rotation
        if (
            np.linalg.norm(
                products[:basis_size].T @ rotation - eigvecs * eigvals, axis=0
            ).max()
            <= 1e-13 * eigvals[0]
        ):
            return eigvals, eigvecs
        target_size = basis_size * 6 // 5
    return _top_eigenpairs_dense(matrix, count)


def _fit_factor_model(
    scatter: Scatter, n_factors: int, tolerance: float
) -> FactorModel:
    """Fit a factor model by alternately updating the loadings and the noise variances (Barber, 2012, ch. 21).

    The loadings come from the leading singular vectors of the noise-whitened covariance square root, tracked with one
    step of subspace iteration per update. The step size grows while a noise variance makes small moves in one direction.
    """
    cov_root = scatter.products.root() / np.sqrt(scatter.count)
    variance, (rank, n_features) = np.square(cov_root).sum(axis=0), cov_root.shape
    subspace = np.random.default_rng(0).standard_normal(
        (rank, min(rank, n_factors + 32))
    )
    noise = np.ones(n_features)
    prev_step = np.zeros(n_features)
    step_size = np.ones(n_features)
    for iteration in range(MAX_FACTOR_UPDATES):
        basis = np.linalg.qr(subspace)[0]
        projected = basis.T @ cov_root
        subspace = cov_root @ (projected / noise).T
        eigvals, rotation = _top_eigenpairs_dense(basis.T @ subspace, len(projected))
        subspace = subspace @ rotation
        eigvals = np.maximum(eigvals[:n_factors], 1)
        loadings = (rotation[:, :n_factors] * np.sqrt(1 - 1 / eigvals)).T @ projected
        residual_variance = np.maximum(
            variance - np.einsum("ij,ij->j", loadings, loadings), MIN_NOISE
        )
        if np.all(np.abs(residual_variance - noise) <= tolerance * variance):
            return FactorModel(scatter.mean, _normalize_signs(loadings.T).T, noise)
        step = np.log(residual_variance / noise)
        accelerate = (
            (step * prev_step > 0)
            & (np.abs(step_size * step) < _MAX_NOISE_STEP)
            & (iteration < _ACCELERATED_UPDATES)
        )
        step_size = np.where(accelerate, 1.5 * step_size, 1.0)
        prev_step = step
        noise = np.maximum(noise * np.exp(step_size * step), MIN_NOISE)
    raise ConvergenceError(
        f"Factor analysis had not converged after {MAX_FACTOR_UPDATES} updates"
    )
