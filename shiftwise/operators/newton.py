"""Fit penalized linear models with Newton's method, sharing each scan across any number of models.

MLlib cannot penalize the intercept, has no squared hinge loss, and needs one scan per gradient per model.
Here each scan aggregates the loss, gradient and Hessian for every unconverged model, and about six scans
reach full precision. An L1 penalty is handled by proximal Newton steps (Lee, Sun and Saunders, 2014).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

from shiftwise.errors import ConvergenceError
from shiftwise.functions.arrays import sigmoid
from shiftwise.operators.blocks import Block
from shiftwise.operators.summaries import Gram

MAX_SCANS = 200
# The Hessian covers at most this many features per scan; wider models update a subset at a time.
MAX_WORKING_SET = 6144
# Initial working set size for L1 models. The set starts with the highest-priority features and grows as needed.
FIRST_WORKING_SET = 1024

_STEP_TOLERANCE = 1e-5
_SMALL_PROBLEM_SIZE = 256
_MAX_SHRINKAGE_STEPS = 2000

Design = Callable[[Block], tuple[np.ndarray, np.ndarray, np.ndarray]]


def log_loss(margin: np.ndarray, target: np.ndarray):
    """Return the logistic loss and its first two derivatives. Targets may be soft labels between 0 and 1."""
    probability = sigmoid(margin)
    softplus = np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin)))
    return (
        softplus - target * margin,
        probability - target,
        probability * (1 - probability),
    )


def squared_hinge(margin: np.ndarray, target: np.ndarray):
    """Return ``max(0, 1 - t * margin)**2`` and its first two derivatives, where ``t = 2 * target - 1``."""
    sign = 2.0 * target - 1
    slack = np.maximum(0, 1 - sign * margin)
    return slack**2, -2 * sign * slack, 2.0 * (slack > 0)


def squared_error(margin: np.ndarray, target: np.ndarray):
    """Return ``(t - margin)**2`` and its first two derivatives, where ``t = 2 * target - 1``."""
    residual = margin - (2.0 * target - 1)
    return residual**2, 2 * residual, np.full(len(margin), 2.0)


@dataclass(frozen=True)
class Objective:
    """The objective ``cost * sum(weight * loss) + l1 * |w|_1 + l2 * |w|**2 / 2``; ``w`` may include the intercept."""

    loss: Callable = log_loss
    cost: float = 1.0
    l1: float = 0.0
    l2: float = 0.0
    penalize_intercept: bool = False

    def penalties(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        penalty_mask = np.ones(size)
        penalty_mask[-1] = self.penalize_intercept
        return self.l1 * penalty_mask, self.l2 * penalty_mask


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model that computes the margin ``x @ weights + intercept``."""

    weights: np.ndarray
    intercept: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        # Unlike a BLAS product, a row-wise sum guarantees identical margins for identical rows.
        return np.multiply(x, self.weights, order="C").sum(axis=1) + self.intercept


@dataclass(frozen=True)
class NewtonSolver:
    """Newton solver state for one model, driven by ``Blocks.iterate``.

    ``design`` maps a block to features, targets and sample weights. ``point`` holds the weights followed by
    the intercept. ``working`` is the working set of features that the next step may update; ``None`` means all.
    """

    objective: Objective
    design: Design
    n_rows: int
    point: np.ndarray
    working: np.ndarray | None = None
    last_point: np.ndarray | None = None
    last_value: float = math.inf
    n_scans: int = 0
    converged: bool = False

    @classmethod
    def start(
        cls,
        objective: Objective,
        design: Design,
        n_rows: int,
        width: int,
        intercept: float = 0.0,
    ) -> NewtonSolver:
        use_working_set = width > (
            FIRST_WORKING_SET if objective.l1 else MAX_WORKING_SET
        )
        return cls(
            objective,
            design,
            n_rows,
            np.append(np.zeros(width), intercept),
            np.arange(0) if use_working_set else None,
        )

    @property
    def done(self) -> bool:
        return self.converged or self.n_scans >= MAX_SCANS

    @property
    def result(self) -> LinearModel:
        if not self.converged:
            raise ConvergenceError(
                f"A linear model had not converged after {self.n_scans} scans"
            )
        return LinearModel(self.point[:-1], float(self.point[-1]))

    @property
    def nbytes(self) -> int:
        return Gram.nbytes(self.n_rows, len(self.moving)) + self.point.nbytes

    @property
    def moving(self) -> np.ndarray:
        """The indices in ``point`` of the working set and the intercept."""
        intercept_idx = len(self.point) - 1
        return (
            np.arange(intercept_idx + 1)
            if self.working is None
            else np.append(self.working, intercept_idx)
        )

    def measure(self, block: Block) -> tuple[float, np.ndarray, Gram]:
        """Compute the block's contribution to the loss, the gradient and the working set's Hessian."""
        x, target, sample_weight = self.design(block)
        sample_weight = sample_weight * self.objective.cost
        loss, grad, hess = self.objective.loss(
            x @ self.point[:-1] + self.point[-1], target
        )
        grad = grad * sample_weight
        sqrt_hess = np.sqrt(hess * sample_weight)
        rows = np.flatnonzero(sqrt_hess)
        x_working = x if self.working is None else x.take(self.working, axis=1)
        factor = np.empty((len(rows), x_working.shape[1] + 1))
        factor[:, -1] = sqrt_hess[rows]
        np.multiply(
            x_working if len(rows) == len(x) else x_working[rows],
            sqrt_hess[rows, None],
            out=factor[:, :-1],
        )
        return (
            float(sample_weight @ loss),
            np.append(grad @ x, grad.sum()),
            Gram.of(factor),
        )

    def advance(self, totals: tuple[float, np.ndarray, Gram]) -> NewtonSolver:
        """Take a Newton step, or backtrack by halving the previous step if it increased the objective."""
        loss, gradient, hessian = totals
        point, working_idx = self.point, self.moving
        l1, l2 = self.objective.penalties(len(point))
        objective_value = loss + l1 @ np.abs(point) + l2 @ point**2 / 2
        if (
            self.last_point is not None
            and not objective_value <= self.last_value + 1e-11 * abs(self.last_value)
        ):
            return replace(
                self, point=(point + self.last_point) / 2, n_scans=self.n_scans + 1
            )

        gradient = gradient + l2 * point
        if self.objective.l1:
            step = _proximal_step(
                _damped_hessian(hessian, l2[working_idx]),
                gradient[working_idx],
                point[working_idx],
                l1[working_idx],
            )
        else:
            step = _newton_step(hessian, gradient[working_idx], l2[working_idx])
        next_point = point.copy()
        next_point[working_idx] += step

        violations = _kkt_violation(point, gradient, l1)
        violations[working_idx] = 0
        return replace(
            self,
            point=next_point,
            working=(
                None
                if self.working is None
                else _select_working_set(
                    next_point[:-1], gradient[:-1], violations[:-1], l1[0]
                )
            ),
            last_point=point,
            last_value=objective_value,
            n_scans=self.n_scans + 1,
            converged=max(np.abs(step).max(), violations.max()) <= _STEP_TOLERANCE,
        )


def _kkt_violation(
    point: np.ndarray, gradient: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return each coordinate's violation of the KKT optimality conditions."""
    return np.where(
        point == 0,
        np.maximum(np.abs(gradient) - l1, 0),
        np.abs(gradient + l1 * np.sign(point)),
    )


def _select_working_set(
    weights: np.ndarray, gradient: np.ndarray, violations: np.ndarray, l1: float
) -> np.ndarray:
    """Select the features with nonzero weights, then those with the largest absolute gradients.

    If there are too many, or there is no L1 penalty, select by largest KKT violation instead.
    """
    priority = np.where(weights != 0, np.inf, np.abs(gradient))
    size = min(
        np.count_nonzero(priority >= 0.8 * l1),
        max(FIRST_WORKING_SET, 3 * np.count_nonzero(weights) // 2),
    )
    if size > MAX_WORKING_SET or not l1:
        priority, size = violations, MAX_WORKING_SET
    return np.sort(np.argsort(-priority, kind="stable")[:size])


def _damped_hessian(gram: Gram, l2: np.ndarray) -> np.ndarray:
    """Return the Hessian, slightly damped to be positive definite so that flat directions are not updated."""
    hessian = gram.dense()
    hessian[np.diag_indices_from(hessian)] += l2 + 1e-13 * hessian.diagonal() + 1e-30
    return hessian


def _newton_step(hessian: Gram, gradient: np.ndarray, l2: np.ndarray) -> np.ndarray:
    if not hessian.factored or len(gradient) <= _SMALL_PROBLEM_SIZE:
        return np.linalg.solve(_damped_hessian(hessian, l2), -gradient)
    # With fewer rows than features, the Woodbury identity reduces the system to one equation per row.
    sqrt_l2 = np.sqrt(np.maximum(l2, 1e-6))
    factor = hessian.root() / sqrt_l2
    scaled_grad = gradient / sqrt_l2
    dual = np.linalg.solve(
        factor @ factor.T + np.eye(len(factor)), factor @ scaled_grad
    )
    return (dual @ factor - scaled_grad) / sqrt_l2


def _proximal_step(
    hessian: np.ndarray, gradient: np.ndarray, point: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimize the L1-penalized quadratic model: exactly if it is small and no sign changes, otherwise iteratively."""
    if len(point) > _SMALL_PROBLEM_SIZE:
        return _shrinkage_step(hessian, gradient, point, l1, precision=1e-2)
    active = np.flatnonzero((point != 0) | (l1 == 0))
    step = np.zeros(len(point))
    step[active] = np.linalg.solve(
        hessian[np.ix_(active, active)], -(gradient + l1 * np.sign(point))[active]
    )
    satisfies_kkt = np.where(
        point == 0, np.abs(gradient + hessian @ step) <= l1, point * (point + step) > 0
    )
    if np.all(satisfies_kkt | (l1 == 0)):
        return step
    return _shrinkage_step(hessian, gradient, point, l1, precision=1e-4)


def _shrinkage_step(hessian, gradient, point, l1, precision: float) -> np.ndarray:
    """Compute the step using FISTA (Beck and Teboulle, 2009) with restarts and diagonal preconditioning."""
    tolerance = precision * _kkt_violation(point, gradient, l1).max()
    scale = 1 / np.sqrt(hessian.diagonal())
    scaled_hessian = np.empty(hessian.shape, np.float32)
    for start in range(0, len(scaled_hessian), _SMALL_PROBLEM_SIZE):
        rows = slice(start, start + _SMALL_PROBLEM_SIZE)
        scaled_hessian[rows] = hessian[rows] * scale * scale[rows, None]
    step_size = 1 / _largest_eigenvalue_bound(scaled_hessian)
    initial = point / scale
    scaled_grad = gradient * scale
    threshold = l1 * scale * step_size
    current = initial
    lookahead = initial
    momentum_steps = 0
    for _ in range(_MAX_SHRINKAGE_STEPS):
        prox_input = lookahead - step_size * (
            scaled_grad + scaled_hessian @ (lookahead - initial).astype(np.float32)
        )
        updated = prox_input - np.clip(prox_input, -threshold, threshold)
        if np.abs((updated - lookahead) / scale).max() <= tolerance * step_size:
            break
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - current) > 0 else momentum_steps + 1
        )
        current, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - current)
    return updated * scale - point


def _largest_eigenvalue_bound(matrix: np.ndarray) -> float:
    vector = np.random.default_rng(0).standard_normal(len(matrix), dtype=np.float32)
    for _ in range(20):
        vector = matrix @ (vector / np.linalg.norm(vector))
    return 1.1 * float(np.linalg.norm(vector))
