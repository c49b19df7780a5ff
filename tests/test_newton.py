"""Test that the Newton solver satisfies the optimality conditions, including with more features than rows."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from shiftwise.operators import newton
from shiftwise.operators.blocks import run_on_block
from shiftwise.operators.newton import Objective, NewtonSolver
from shiftwise.plans.recipe import LEARNERS
from tests import brute, made_up

OBJECTIVES = {
    name: LEARNERS[name].objective
    for name in ("lr", "lr_elastic", "svm_calib", "ridge")
}
OBJECTIVES["l1"] = Objective(l1=1.0, penalize_intercept=True)


def solve(objective, x, y):
    return run_on_block(
        None,
        NewtonSolver.start(objective, lambda _: (x, y, brute.balanced(y)), *x.shape),
    )


def assert_optimal(objective, x, y, tolerance):
    model = solve(objective, x, y)
    coefs = np.append(model.weights, model.intercept)
    l1, l2 = objective.penalties(len(coefs))
    loss_derivatives = (
        objective.loss(model(x) + 1e-6, y)[0] - objective.loss(model(x) - 1e-6, y)[0]
    ) / 2e-6
    gradient = (
        objective.cost
        * (brute.balanced(y) * loss_derivatives)
        @ brute.add_intercept_column(x)
        + l2 * coefs
    )
    assert np.all(
        np.where(
            coefs == 0, np.abs(gradient) - l1, np.abs(gradient + l1 * np.sign(coefs))
        )
        < tolerance
    )


@pytest.mark.parametrize("name", OBJECTIVES)
@pytest.mark.parametrize("shape", [(300, 8), (80, 1500)], ids=["tall", "wide"])
def test_solution_is_optimal_with_duplicate_and_constant_features(name, shape):
    x, y = made_up.planted(*shape)
    x[:, 4], x[:, 5], x[:, 6] = x[:, 0], -0.4, 0
    assert_optimal(OBJECTIVES[name], x, y, 1e-5)


@pytest.mark.parametrize("name", ["lr", "l1"])
def test_solution_is_optimal_when_features_exceed_working_set(monkeypatch, name):
    monkeypatch.setattr(newton, "MAX_WORKING_SET", 12)
    monkeypatch.setattr(newton, "FIRST_WORKING_SET", 4)
    assert_optimal(OBJECTIVES[name], *made_up.planted(600, 30), 1e-4)


def test_intercept_is_penalized_in_a_worked_example():
    raw = np.array(
        [
            [0, 0, 0, 0, 0, 0, 1, 2, 0],
            [-9, -1, 0, 1, 9, 99, 3, 999, -3],
            [1, 4, 2, 5, 3, 6, 8, 7, 12],
        ]
    ).T
    model = solve(
        OBJECTIVES["lr"],
        brute.align(raw, slice(None))[:6],
        np.array([0, 0, 0, 0, 1, 1]),
    )
    assert_allclose(
        [*model.weights, model.intercept],
        [-0.001401, 0.192130, 0.079680, 0.002707],
        atol=1e-6,
    )
