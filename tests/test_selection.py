"""Tests for feature scoring and selection."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from shiftwise.operators import information, selection
from shiftwise.operators.blocks import DEFAULT_FIT_ID, Blocks
from shiftwise.operators.summaries import Moments
from tests import made_up


def reference_mutual_information(values, y):
    def digamma(counts):
        return (
            np.append(0, np.cumsum(1 / np.arange(1, len(y) + 1)))[
                np.asarray(counts) - 1
            ]
            - np.euler_gamma
        )

    class_sizes = np.bincount(y)[y]
    neighbor_counts = []
    k_per_row = np.minimum(3, class_sizes - 1)
    for value, label, k in zip(values, y, k_per_row):
        distances = np.abs(values - value)
        neighbor_counts.append(
            np.sum(distances < np.partition(distances[y == label], k)[k])
        )
    return max(
        0,
        digamma(len(y))
        + np.mean(digamma(k_per_row) - digamma(class_sizes) - digamma(neighbor_counts)),
    )


def estimate_mutual_information(spark, x, y):
    with Blocks.for_many_scans(
        made_up.frame(spark, x, y), ["sample_id"]
    ).cached() as train:
        return information.mutual_information(train)[DEFAULT_FIT_ID]


def test_normalized_ranks_average_ties():
    assert list(selection.normalized_ranks(np.array([0, 0, 0, 2, 5.0]))) == [
        0.25,
        0.25,
        0.25,
        0.75,
        1,
    ]
    assert list(selection.normalized_ranks(np.array([3.0]))) == [0]


def test_best_sorts_nan_last_and_breaks_ties_by_higher_index():
    scores = np.array([1, np.nan, np.inf, 1, 0])
    assert list(selection.best(scores, 2)) == [2, 3]
    assert (
        list(selection.best(scores, "all"))
        == list(selection.best(scores, 99))
        == [2, 3, 0, 4, 1]
    )


def test_f_statistic_of_degenerate_features():
    negative = np.array([[0.3, 0.1, 1], [0.3, 0.1, 3]] * 3)
    positive = np.array([[0.3, 0.7, 2], [0.3, 0.7, 6]] * 3)
    assert_allclose(
        selection.f_statistic(Moments.of(negative), Moments.of(positive)),
        [np.nan, np.inf, 4],
    )
    assert np.isnan(selection.f_statistic(Moments.of(negative), Moments.empty(3))).all()


@pytest.mark.parametrize("range_rows", [1000, 40, 3])
@pytest.mark.parametrize("n_positive", [50, 3])
def test_mutual_information_matches_reference_for_any_range_partitioning(
    spark, monkeypatch, range_rows, n_positive
):
    monkeypatch.setattr(information, "RANGE_ROWS", range_rows)
    x = made_up.planted(160, 5)[0]
    y = (np.arange(160) < n_positive).astype(int)
    x[:, 0], x[:, 1], x[:, 2] = x[:, 0] + y, x[:, 1] + 100 * y, x[:, 2] * (1 + 30 * y)
    assert_allclose(
        estimate_mutual_information(spark, x, y),
        [reference_mutual_information(column, y) for column in x.T],
        atol=1e-12,
    )


def test_mutual_information_is_unchanged_when_skewed_value_spans_ranges(
    spark, monkeypatch
):
    x, y = made_up.planted(300, 3)
    x = np.floor(np.maximum(x, 0))
    expected = estimate_mutual_information(spark, x, y)
    monkeypatch.setattr(information, "RANGE_ROWS", 30)
    assert_allclose(estimate_mutual_information(spark, x, y), expected, atol=1e-12)


def test_mutual_information_is_zero_for_singleton_class(spark):
    assert not estimate_mutual_information(
        spark, made_up.planted(20, 3)[0], np.arange(20) == 4
    ).any()
