"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from shiftwise.operators import neighbours
from shiftwise.queries import experiments, ingest, profiling


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query, spreader",
    [
        (experiments.roc_auc, "slice"),
        (experiments.prior_threshold, "_slice"),
        (experiments.balanced_weights, "_salt"),
        (profiling.duplicate_rows, "_salt"),
        (ingest.infer_csv_types, "_salt"),
    ],
)
def test_plan_splits_skewed_keys_and_avoids_single_partition(
    spark, data_dir, capsys, monkeypatch, query, spreader
):
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_MEMBER_BYTES", 0)
    plan = get_query_plan(query(spark, data_dir), capsys)
    assert re.search(rf"Exchange hashpartitioning\(.*\b{spreader}#", plan)
    assert not re.search(
        "SinglePartition|CartesianProduct|BroadcastNestedLoopJoin", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        experiments.leaderboard,
        experiments.upsert_grid_results,
        profiling.top_categories,
    ],
)
def test_top_k_limit_is_applied_before_shuffle(spark, data_dir, capsys, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_query_plan(query(spark, data_dir), capsys)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    experiments.threshold_sweep(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        re.search(r"PushedFilters: .*In\(label, \[0,1\]\)", plan)
        and "scored_at" not in plan
    )
