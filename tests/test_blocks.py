"""Tests for block aggregation strategies, mergeable summaries, and distributed ranking."""

import pickle
from contextlib import nullcontext
from functools import partial
from operator import attrgetter

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark import TaskContext
from pyspark.sql import functions as F

from shiftwise import runtime
from shiftwise.functions.arrays import digamma, deterministic_matmul
from shiftwise.operators import aggregation
from shiftwise.operators.blocks import DEFAULT_FIT_ID, Blocks
from shiftwise.operators.ranks import (
    HIGHEST,
    LOWEST,
    OrderStatistics,
    with_row_number,
    with_prefix_sums,
)
from shiftwise.operators.summaries import Moments, Scatter
from tests import brute, made_up


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"COLLECT_BYTES": 0},
        {"MERGE_FAN_IN": 2},
        {"COLLECT_BYTES": 0, "MERGE_FAN_IN": 2},
        {"TASK_BYTES": 1},
    ],
    ids=["collected", "shuffled", "tree", "shuffled twice", "one request per job"],
)
def test_aggregation_strategies_return_same_totals(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(aggregation, name, value)
    x, y = made_up.planted(90, 6)
    df = made_up.frame(spark, x, y).withColumn("fit", F.col("label")).repartition(7)
    totals = Blocks.from_rows(df, ["sample_id"], fits=[0, 1, 2]).aggregate(
        lambda block, factor: Scatter.of(block.x * factor),
        {(fit, factor): factor for fit in range(3) for factor in (1, 2)},
        lambda scatter, _: scatter.covariance(),
        nbytes=400,
    )
    assert sorted(totals) == [(0, 1), (0, 2), (1, 1), (1, 2)]
    for (fit, factor), covariance in totals.items():
        assert_allclose(covariance, np.cov(factor * x[y == fit].T))


@pytest.mark.parametrize("cache", [False, True])
def test_concurrent_iterations_over_shuffled_dataframe_do_not_share_state(spark, cache):
    x, y = made_up.planted(200, 3)
    blocks = Blocks.from_rows(
        made_up.frame(spark, x, y, np.arange(200) ** 5).repartition(3), ["sample_id"]
    )
    with blocks.cached() if cache else nullcontext(blocks) as source:
        searches = [
            {DEFAULT_FIT_ID: OrderStatistics.at([rank], attrgetter("ids"))}
            for rank in (3, 150)
        ]
        results = runtime.run_concurrently(
            spark, [partial(source.iterate, search) for search in searches]
        )
    assert results == [{DEFAULT_FIT_ID: [3**5]}, {DEFAULT_FIT_ID: [150**5]}]


def test_task_retries_and_cache_eviction_do_not_change_results(spark):
    def fail_once(block, _):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")
        return block.x.sum(axis=0)

    x, y = made_up.planted(50, 3)
    with Blocks.for_many_scans(
        made_up.frame(spark, x, y), ["sample_id"]
    ).cached() as cached:
        expected = cached.aggregate(lambda block, _: block.x.sum(axis=0))[
            DEFAULT_FIT_ID
        ]
        spark.catalog.clearCache()
        assert_array_equal(cached.aggregate(fail_once)[DEFAULT_FIT_ID], expected)


def test_shared_params_are_readable_in_tasks_up_to_broadcast_limit(spark, monkeypatch):
    for size in (1, 100_000):
        with runtime.SharedParams(
            spark.sparkContext, {0: np.ones(size), 1: np.ones(2)}
        ) as shared:
            assert spark.sparkContext.parallelize([0, 1]).map(shared.__getitem__).map(
                len
            ).collect() == [size, 2]
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1000)
    with pytest.raises(ValueError, match="too many to broadcast"):
        runtime.SharedParams(spark.sparkContext, {0: np.ones(1000)})


def test_moments_merge_exactly_for_constants_and_stably_for_offsets():
    x = np.column_stack([np.full(99, 0.3), 1e9 + np.arange(99) % 7])
    merged = sum(map(Moments.of, np.split(x, [0, 1, 40, 40])), Moments.empty(2))
    assert (merged.count, merged.mean[0], merged.variance[0]) == (99, 0.3, 0)
    assert merged.variance[1] == pytest.approx(np.var(np.arange(99) % 7), rel=1e-7)


@pytest.mark.parametrize("width, outputs", [(31, 8), (700, 121), (5, 1)])
def test_deterministic_matmul_is_independent_of_row_position(spark, width, outputs):
    x = made_up.planted(7, width)[0]
    matrix = np.random.default_rng(1).standard_normal((width, outputs))
    blocks = Blocks.from_rows(
        made_up.frame(spark, np.tile(x, (130, 1)), np.zeros(910)), ["sample_id"]
    )
    result = brute.ordered(
        blocks.map_features(
            lambda block: deterministic_matmul(block, matrix)
        ).to_rows(),
        "sample_id",
    )
    products = np.stack(result["features"])
    assert_allclose(products[:7], x @ matrix, atol=1e-11)
    assert_array_equal(products, np.tile(products[:7], (130, 1)))


def test_digamma_matches_harmonic_number_identity():
    counts = np.array([1, 2, 1023, 1024, 5000])
    assert_allclose(
        digamma(counts),
        [np.sum(1 / np.arange(1, n)) - np.euler_gamma for n in counts],
        rtol=1e-13,
    )


def test_order_statistics_support_full_int64_range(spark):
    random_ids = np.random.default_rng(0).integers(LOWEST, HIGHEST, 300)
    ids = np.concatenate([[LOWEST, HIGHEST, 0, -1], np.full(200, 7), random_ids])
    blocks = Blocks.for_many_scans(
        made_up.frame(spark, np.zeros((len(ids), 1)), np.zeros(len(ids)), ids),
        ["sample_id"],
    )
    ranks = [0, 1, 100, 250, 251, 502, 503]
    assert blocks.iterate(
        {DEFAULT_FIT_ID: OrderStatistics.at(ranks, attrgetter("ids"))}
    )[DEFAULT_FIT_ID] == list(np.sort(ids)[ranks])


def test_prefix_sums_span_partitions_of_skewed_key(spark, many_partitions):
    df = spark.range(3000).selectExpr(
        "if(id % 10 < 8, 5, id % 13) AS key", "hash(id) AS value", "id % 4 AS amount"
    )
    result = brute.ordered(
        with_prefix_sums(df, ["key"], ["value"], {"before": F.col("amount")}),
        "key",
        "value",
    )
    assert_array_equal(
        result["before"], result.groupby("key")["amount"].cumsum() - result["amount"]
    )
    assert_array_equal(
        brute.ordered(with_row_number(df, [], ["value"]), "value")["position"],
        range(3000),
    )


def test_gram_matrix_row_buffer_is_bounded():
    x = np.random.default_rng(0).standard_normal((2300, 1200))
    scatter = sum(map(Scatter.of, np.split(x[100:], 22)), Scatter.of(x[:100]))
    assert sum(map(len, scatter.products.factors)) < 768
    serialized = pickle.dumps(scatter)
    assert len(serialized) < 1.01 * 8 * 1200**2
    assert_allclose(pickle.loads(serialized).covariance(), np.cov(x.T), atol=1e-12)


def test_gram_matrix_serializes_losslessly_as_packed_triangle():
    gram = Scatter.of(np.random.default_rng(0).standard_normal((400, 300))).products
    serialized = pickle.dumps(gram)
    assert len(serialized) < 0.51 * 8 * 300**2
    assert_array_equal(pickle.loads(serialized).dense(), gram.dense())
