"""Align source and target domains: drop constant features, standardize, and optionally match covariances."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shiftwise.errors import FitError
from shiftwise.functions.arrays import deterministic_matmul
from shiftwise.operators.blocks import (
    DEFAULT_FIT_ID,
    UNLABELLED,
    Block,
    Blocks,
    PerFitTransform,
)
from shiftwise.operators.summaries import Gram, Moments, Scatter

CORAL_RIDGE = 1e-5


@dataclass(frozen=True)
class FeatureSubset:
    """Select the features at ``indices``, in that order."""

    indices: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return x.take(self.indices, axis=1)


@dataclass(frozen=True)
class Scaler:
    """Select the features indexed by ``kept`` and standardize them to zero mean and unit population variance."""

    kept: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def of(cls, moments: Moments, drop_constants: bool = True) -> Scaler:
        """Build a scaler from moments. Constant features are dropped if ``drop_constants``, otherwise only centred."""
        indices = np.flatnonzero(moments.varies | (not drop_constants))
        if not len(indices):
            raise FitError("Every feature is constant")
        std = moments.deviation[indices]
        return cls(indices, moments.mean[indices], np.where(std > 0, std, 1.0))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        # Bounds-checking the indices once is much faster than letting NumPy check them for every row.
        scaled = x.take(
            self.kept, axis=1, mode="clip" if self.kept.max() < x.shape[1] else "raise"
        )
        scaled -= self.mean
        scaled /= self.deviation
        return scaled


@dataclass(frozen=True)
class CoralTransform:
    """Whiten rows with the source covariance and recolour with the target covariance (Sun, Feng and Saenko, 2016)."""

    matrix: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return deterministic_matmul(x, self.matrix)


def feature_moments(blocks: Blocks) -> dict[int, Moments]:
    """Compute the moments of every feature for each fit."""
    return blocks.aggregate(
        lambda block, _: Moments.of(block.x), nbytes=Moments.nbytes(blocks.width)
    )


def domain_moments(blocks: Blocks) -> tuple[Moments, Moments]:
    """Compute feature moments separately for the source (labelled) and target (unlabelled) rows."""
    return blocks.aggregate(
        lambda block, _: tuple(map(Moments.of, _split_by_domain(block))),
        nbytes=2 * Moments.nbytes(blocks.width),
    )[DEFAULT_FIT_ID]


def fit_scaler(blocks: Blocks, drop_constants: bool = True) -> PerFitTransform:
    """Fit one scaler per fit ID, using both labelled and unlabelled rows."""
    return PerFitTransform(
        {
            fit: Scaler.of(moments, drop_constants)
            for fit, moments in feature_moments(blocks).items()
        }
    )


def fit_coral(
    blocks: Blocks, ridge: float = CORAL_RIDGE
) -> tuple[PerFitTransform, PerFitTransform]:
    """Fit a CORAL transform that aligns the labelled rows' covariance with the unlabelled rows'. Means are not aligned.

    Returns two stages. The first applies to all rows and selects the features that vary in both domains, since
    constant features have no variance to match. The second applies CORAL to those features, for labelled rows only.
    """
    source, target = domain_moments(blocks)
    shared_features = np.flatnonzero(source.varies & target.varies)
    if not len(shared_features):
        raise FitError("No feature varies within both domains")
    selector = PerFitTransform({DEFAULT_FIT_ID: FeatureSubset(shared_features)})

    def build_transform(scatters: tuple[Scatter, Scatter], _) -> CoralTransform:
        source_covariance, target_covariance = (
            s.covariance() + ridge * np.eye(len(shared_features)) for s in scatters
        )
        return CoralTransform(
            _symmetric_matrix_power(source_covariance, -0.5)
            @ _symmetric_matrix_power(target_covariance, 0.5)
        )

    transforms = selector.transform(blocks).aggregate(
        lambda block, _: tuple(map(Scatter.of, _split_by_domain(block))),
        finish=build_transform,
        nbytes=2 * Gram.nbytes(blocks.n_rows, len(shared_features)),
    )
    return selector, PerFitTransform(transforms)


def _split_by_domain(block: Block) -> tuple[np.ndarray, np.ndarray]:
    is_unlabelled = block.labels == UNLABELLED
    return block.x[~is_unlabelled], block.x[is_unlabelled]


def _symmetric_matrix_power(matrix: np.ndarray, exponent: float) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return (eigenvectors * eigenvalues**exponent) @ eigenvectors.T
