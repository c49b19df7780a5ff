"""Tests for exact PCA, approximate PCA, and factor analysis."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from shiftwise.operators import projection
from shiftwise.operators.blocks import Blocks
from tests import brute, made_up


def coordinates(df):
    return brute.to_matrix(df, ["split", "sample_id"], "component", "coordinate")


def selected(rows, z, k):
    return z[:, brute.select_top_k_by_f_score(z[rows.train], rows.y[rows.train], k)]


@pytest.mark.parametrize("shape", [(700, 500), (500, 700)])
def test_top_components_of_large_matrix_match_reference(spark, shape):
    x, y = made_up.planted(*shape)
    x = x * 0.98 ** np.arange(shape[1]) + 100
    model = projection.fit_pca(
        Blocks.for_many_scans(made_up.frame(spark, x, y), ["sample_id"]), 6
    ).only
    assert_allclose(model(x), brute.project_pca(x, slice(None), 6)[0], atol=1e-9)


def test_pca_uses_iterative_solver_when_gram_matrix_is_too_large(spark, monkeypatch):
    monkeypatch.setattr(projection, "MAX_GRAM_BYTES", 0)
    x, y = made_up.planted(100, 40)
    x *= 0.8 ** np.arange(40)
    model = projection.fit_pca(
        Blocks.for_many_scans(made_up.frame(spark, x, y), ["sample_id"]), 3
    ).only
    assert_allclose(model(x), brute.project_pca(x, slice(None), 3)[0], atol=1e-7)


def test_components_beyond_matrix_rank_are_dropped(spark):
    x, y = made_up.planted(30, 3)
    blocks = Blocks.for_many_scans(
        made_up.frame(spark, np.hstack([x, 2 * x]), y), ["sample_id"]
    )
    assert projection.fit_pca(blocks, 5).only.axes.shape == (6, 3)
