"""Tests for resource usage: disk footprint, peak memory, and per-task input size."""

import pickle
import time
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import RDD, SparkFiles, TaskContext

from shiftwise import runtime
from shiftwise.operators import aggregation, information, neighbours
from shiftwise.operators.blocks import DEFAULT_FIT_ID, Blocks, pack_by_column, unpack
from shiftwise.operators.folds import FoldConfig
from shiftwise.operators.newton import Objective, NewtonSolver
from shiftwise.operators.subsets import full_subsets
from shiftwise.operators.summaries import Gram
from shiftwise.plans.recipe import LEARNERS, Recipe
from shiftwise.plans.validation import predict_out_of_fold
from shiftwise.queries.tables import wide
from shiftwise.sources.samples import CsvFiles
from tests import brute, made_up


def list_shuffle_files():
    """Return the shuffle data files in the session's local directory."""
    return set(
        Path(SparkFiles.getRootDirectory())
        .parents[1]
        .glob("blockmgr-*/*/shuffle_*.data")
    )


def test_scans_of_cached_blocks_leave_no_shuffle_files(spark):
    x, y = made_up.planted(60, 3)
    with Blocks.from_rows(
        made_up.frame(spark, x, y).repartition(3), ["sample_id"]
    ).cached() as cached:
        assert cached.n_rows == 60
        files_before = list_shuffle_files()
        for _ in range(3):
            total = cached.aggregate(
                lambda block, _: block.x.sum(axis=0), nbytes=aggregation.COLLECT_BYTES
            )
            assert np.allclose(total[DEFAULT_FIT_ID], x.sum(axis=0))
            assert files_before and list_shuffle_files() <= files_before


def test_cached_count_features_are_compressed(spark):
    x = np.random.default_rng(0).poisson(1, (200, 400)) * 1.0
    with Blocks.from_rows(
        made_up.frame(spark, x, np.zeros(200), np.arange(200)), ["sample_id"]
    ).cached() as cached:
        assert cached.frame.selectExpr("sum(length(payload))").first()[0] < x.nbytes / 3
        assert np.array_equal(
            [row.features for row in cached.to_rows().orderBy("sample_id").collect()], x
        )
        assert np.array_equal(
            cached.aggregate(lambda block, _: block.x.sum(axis=0))[DEFAULT_FIT_ID],
            x.sum(axis=0),
        )


def test_python_batch_size_is_bounded_for_wide_rows(spark):
    df = spark.range(0, 2000, 1, 1).selectExpr(
        "array_repeat(double(id), 2000) AS features"
    )
    sizes = Blocks.from_rows(df, ()).aggregate(lambda block, _: [block.x.nbytes])[
        DEFAULT_FIT_ID
    ]
    assert sum(sizes) == 8 * 2000 * 2000 and max(sizes) < 5 << 20


def test_medium_summaries_do_not_coalesce_input_partitions(spark):
    blocks = Blocks.from_rows(
        spark.range(0, 24, 1, 12).selectExpr("array(double(id)) AS features"), ()
    )
    partition_ids = blocks.aggregate(
        lambda *_: [TaskContext.get().partitionId()],
        nbytes=aggregation.COLLECT_BYTES // 2,
    )
    assert sorted(partition_ids[DEFAULT_FIT_ID]) == list(range(12))


@pytest.mark.parametrize("range_rows", [1000, 30])
def test_mutual_information_is_independent_of_pass_count_and_cleans_up_shuffles(
    spark, monkeypatch, range_rows
):
    monkeypatch.setattr(information, "RANGE_ROWS", range_rows)
    df = made_up.frame(spark, *made_up.planted(160, 3)).selectExpr(
        "*", "int(pmod(sample_id, 2)) AS fit"
    )
    with Blocks.from_rows(df, ["sample_id"], [0, 1]).cached() as train:
        files_before = list_shuffle_files()
        single_pass = information.mutual_information(train)
        if range_rows > train.n_rows:
            assert list_shuffle_files() <= files_before
        monkeypatch.setattr(information, "PASS_VALUES_PER_CORE", 40)
        assert [
            list(batch)
            for batch in information._plan_passes(
                dict(sorted(train.shapes.items())), 1, 4
            )
        ][1] == [0, 1]
        for fit, scores in information.mutual_information(train).items():
            assert scores.any() and np.allclose(
                scores, single_pass[fit], rtol=0, atol=1e-12
            )


def test_pack_by_column_compresses_scaled_counts_losslessly():
    counts = np.random.default_rng(0).poisson(1, (300, 3000))
    x = (counts - counts.mean(axis=0)) / counts.std(axis=0)
    payload = pack_by_column(x)
    assert (
        len(payload) < x.nbytes / 4
        and np.array_equal(unpack(payload), x)
        and unpack(payload).flags.c_contiguous
    )


def make_count_blocks(spark, n_rows, n_features):
    x = np.log1p(np.random.default_rng(0).poisson(1, (n_rows, n_features)))
    return Blocks.from_rows(
        made_up.frame(spark, x, np.arange(n_rows) % 2, np.arange(n_rows)), ["sample_id"]
    )


def test_sweep_leaves_no_input_copy_in_shuffle_files(spark, monkeypatch):
    for limit in ("MAX_BROADCAST_MEMBER_BYTES", "SMALL_JOIN_BYTES", "MAX_JOIN_COPIES"):
        monkeypatch.setattr(neighbours, limit, 0)
    blocks = make_count_blocks(spark, 400, 500)
    index = neighbours.NeighbourIndex.build(blocks, 3)
    files_before = list_shuffle_files()
    neighbours_df = index.search(blocks)
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - files_before)
        < 20_000
    )
    assert (
        neighbours_df.where(
            "place = 1 AND neighbour_id = sample_id AND distance = 0"
        ).count()
        == 400
    )


def list_shared_files(spark):
    return {
        path
        for path in Path(runtime.shared_folder(spark)).rglob("part-*")
        if path.is_file()
    }


def test_cross_validation_cleans_up_neighbour_indexes_of_completed_folds(spark):
    df = make_count_blocks(spark, 300, 500).frame
    files_before = list_shared_files(spark)
    scores_df = predict_out_of_fold(df, Recipe("none", "knn"), FoldConfig(n_repeats=2))
    assert (
        sum(path.stat().st_size for path in list_shared_files(spark) - files_before)
        < 8 * 300 * 500
    )
    assert scores_df.dropna().count() == 600


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_index_caps_duplicate_rows_at_k_even_with_duplicate_ids(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_SURPLUS", most_broadcast)
    df = made_up.frame(spark, np.ones((20, 2)), np.zeros(20), np.arange(20) % 10)
    members = neighbours.NeighbourIndex.build(
        Blocks.from_rows(df, ["sample_id"]), 3
    ).members
    assert sorted(row.neighbour_id for row in members.collect()) == [0, 0, 1]


def test_concurrent_job_broadcasts_are_destroyed_on_scratch_exit(spark):
    with runtime.scratch():
        params = runtime.run_concurrently(
            spark,
            [lambda: runtime.SharedParams(spark.sparkContext, {0: np.ones(100_000)})]
            * 2,
        )
        files = [Path(shared._broadcast._path) for shared in params]
        assert all(map(Path.exists, files))
    assert not any(map(Path.exists, files))


def test_at_most_two_jobs_shuffle_large_summaries_concurrently(spark, monkeypatch):
    active_jobs, active_counts = [], []

    def fake_collect(*_):
        active_jobs.append(None)
        time.sleep(1)
        active_counts.append(len(active_jobs))
        active_jobs.pop()
        return {}

    monkeypatch.setattr(aggregation, "_collect", fake_collect)
    blocks = spark.sparkContext.parallelize([], 2)
    nbytes = 2 * aggregation.COLLECT_BYTES
    runtime.run_concurrently(
        spark, [lambda: aggregation.aggregate(blocks, max, {0: None}, max, nbytes)] * 4
    )
    assert len(active_counts) == 4 and max(active_counts) <= 2


@pytest.mark.parametrize("own, expected", [(None, "256"), ("2000", "2000")])
def test_wide_tables_use_small_parquet_batch_size_unless_overridden(
    spark, data_dir, own, expected
):
    session = spark.newSession()
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    if own:
        session.conf.set(config_key, own)
    assert wide(session, data_dir, "train").usable().count()
    assert session.conf.get(config_key) == expected


def test_parsed_count_data_is_smaller_than_source_csv(spark, tmp_path):
    x = np.random.default_rng(0).poisson(1, (500, 401))
    files_before = list_shared_files(spark)
    header = ",".join([*(f"f{i}" for i in range(400)), "y"])
    np.savetxt(tmp_path / "train.csv", x, "%d", ",", header=header, comments="")
    parsed_df = CsvFiles(spark, str(tmp_path)).parsed("train")
    assert (
        sum(path.stat().st_size for path in list_shared_files(spark) - files_before)
        < x.size
    )
    assert np.array_equal(
        [row.features for row in parsed_df.orderBy("sample_id").collect()], x[:, :-1]
    )


@pytest.fixture
def always_sweep(monkeypatch):
    for limit in ("MAX_BROADCAST_MEMBER_BYTES", "SMALL_JOIN_BYTES", "MAX_JOIN_COPIES"):
        monkeypatch.setattr(neighbours, limit, 0)


def test_sweep_cleans_up_shuffles_before_cartesian_product(
    spark, monkeypatch, always_sweep
):
    blocks = make_count_blocks(spark, 400, 500)
    original_cartesian = RDD.cartesian
    shuffle_bytes = []
    index = neighbours.NeighbourIndex.build(blocks, 3)
    files_before = list_shuffle_files()

    def cartesian_spy(queries_rdd, other_rdd):
        shuffle_bytes.append(
            sum(path.stat().st_size for path in list_shuffle_files() - files_before)
        )
        return original_cartesian(queries_rdd, other_rdd)

    monkeypatch.setattr(RDD, "cartesian", cartesian_spy)
    assert index.search(blocks).count() == 1200
    assert shuffle_bytes and max(shuffle_bytes) < 20_000


def test_sweep_checkpoints_under_16_bytes_per_neighbour(spark, always_sweep):
    blocks = Blocks.from_rows(
        made_up.frame(spark, *made_up.planted(2000, 4)), ["split", "sample_id"]
    )
    index = neighbours.NeighbourIndex.build(blocks, 7)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    assert index.search(blocks).count() == 14_000
    assert (
        0
        < sum(
            path.stat().st_size
            for path in set(checkpoint_dir.rglob("part-*")) - files_before
        )
        < 16 * 14_000
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_wide_gram_sum_peak_memory_is_below_two_square_matrices():
    x = np.random.default_rng(0).standard_normal((3800, 2100))
    initial = Gram.of(x[:2100])
    reduced, peak = measure_peak_memory(
        lambda: sum(map(Gram.of, np.split(x[2100:], 17)), initial).__reduce__()
    )
    assert peak < 1.8 * 8 * 2100**2
    constructor, args = pickle.loads(pickle.dumps(reduced))
    assert np.allclose(constructor(*args).dense(), x.T @ x)


def test_wide_l1_newton_step_peak_memory_is_below_two_square_matrices():
    x, y = made_up.planted(2100, 2000)
    solver = NewtonSolver(
        Objective(l1=1.0), lambda _: (x, y, np.ones(len(y))), len(y), np.zeros(2001)
    )
    total = solver.measure(None)
    updated, peak = measure_peak_memory(lambda: solver.advance(total))
    assert peak < 2 * 8 * 2001**2 and updated.measure(None)[0] < total[0]


def test_task_keeps_one_copy_of_each_summary_in_memory(spark):
    def measure(block, _):
        if not tracemalloc.is_tracing():
            tracemalloc.start()
        peak = tracemalloc.get_traced_memory()[1]
        if block.fit:
            tracemalloc.stop()
        return np.ones(10_000), [peak]

    blocks = spark.sparkContext.parallelize(
        [SimpleNamespace(fit=fit) for fit in (0, 0, 0, 1)], 1
    )
    requests = dict.fromkeys([*((0, i) for i in range(40)), 1])
    totals = aggregation.aggregate(
        blocks, measure, requests, lambda total, _: total, 80_000
    )
    assert np.all(totals[0, 39][0] == 3) and max(totals[1][1]) < 1.5 * 40 * 80_000


def test_calibration_transforms_features_once_for_folds_and_once_for_sigmoids(spark):
    (x, y), n_transformed = made_up.planted(300, 4), spark.sparkContext.accumulator(0)

    def count_rows(features):
        n_transformed.add(len(features))
        return features

    with Blocks.from_rows(made_up.frame(spark, x, y), ["sample_id"]).cached() as train:
        (ridge,) = LEARNERS["ridge"].fit(
            train.map_features(count_rows), full_subsets(train)
        )
    # Of the other three scans, one counts the rows and two compute the margins.
    assert n_transformed.value == 5 * 300
    assert np.allclose(ridge.only(x), brute.ridge(x, y, x))
