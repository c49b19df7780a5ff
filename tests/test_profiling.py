"""Tests for the data profiling and PCA view jobs."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from shiftwise import cli
from shiftwise.plans.profiling import compute_pca_view, read_input
from shiftwise.queries import profiling
from tests import brute


@pytest.fixture(scope="module")
def records(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/mixed_records.parquet")
        .set_index("row_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def numeric(records):
    return (
        records.drop(columns="label")
        .select_dtypes("number")
        .replace([np.inf, -np.inf], np.nan)
    )


@pytest.fixture(scope="module")
def view(numeric):
    x = (
        numeric.dropna(axis=1, how="all")
        .pipe(lambda table: table.fillna(table.median()))
        .to_numpy()
    )
    x = x[:, brute.nonconstant_indices(x)]
    return brute.project_pca((x - x.mean(axis=0)) / x.std(axis=0), slice(None), 2)


def test_profile_counts_missing_values_and_duplicates(spark, data_dir, records):
    result = brute.ordered(
        profiling.profile_report(spark, data_dir), "column_no"
    ).set_index("column_name")
    assert_array_equal(result.index, records.columns)
    assert_array_equal(result["n_missing"], records.isna().sum())
    assert_allclose(result["missing_pct"], 100 * records.isna().mean())
    assert set(zip(result["n_rows"], result["n_duplicate_rows"])) == {
        (len(records), records.duplicated().sum())
    }
    types = (
        result.loc[["grade", "verified", "pulses", "label"], ["data_type", "kind"]]
        .to_numpy()
        .tolist()
    )
    assert types == [
        ["string", "categorical"],
        ["boolean", "categorical"],
        ["bigint", "numeric"],
        ["int", "numeric"],
    ]


def test_pca_2d_view_matches_reference(spark, data_dir, records, view):
    result = brute.ordered(profiling.pca_2d_view(spark, data_dir), "row_id")
    assert_array_equal(result["label"], records["label"])
    assert_allclose(result[["pc1", "pc2"]], view[0], atol=1e-8)
    assert_allclose(result[["ratio1", "ratio2"]].drop_duplicates(), [view[1]])


def test_class_ellipses_match_reference(spark, data_dir, records, view):
    targets = records["label"].astype("Int64").astype(str).to_numpy()
    expected = []
    for points in (view[0][targets == target] for target in sorted(set(targets))):
        if len(points) >= 3:
            eigenvalues, eigenvectors = np.linalg.eigh(np.cov(points.T))
            angle = np.degrees(np.arctan2(*eigenvectors[::-1, 1])) % 180
            expected.append(
                [
                    len(points),
                    *points.mean(axis=0),
                    *4 * np.sqrt(np.abs(eigenvalues[::-1])),
                    angle,
                ]
            )
    assert_allclose(
        brute.ordered(profiling.class_ellipses(spark, data_dir), "target").iloc[:, 1:],
        expected,
        atol=1e-6,
    )


def test_approx_medians_are_within_rank_error_bound(spark, data_dir, numeric):
    result = profiling.approx_medians(spark, data_dir).collect()
    assert {
        row.column_name: row.n_values for row in result
    } == numeric.count().to_dict()
    for name, n_values, estimate in result:
        assert (estimate is None) == (n_values == 0)
        if n_values:
            assert (
                max((numeric[name] < estimate).sum(), (numeric[name] > estimate).sum())
                <= 0.501 * n_values
            )


def test_sample_keeps_rows_unchanged(spark, data_dir, records):
    result = brute.ordered(profiling.sample_rows(spark, data_dir), "row_id").set_index(
        "row_id"
    )
    assert len(result) == min(1000, len(records))
    pd.testing.assert_frame_equal(
        result, records.loc[result.index, result.columns], check_dtype=False
    )


def test_cli_profile_and_view_commands_process_csv_input(spark, tmp_path):
    lines = [
        "a, b.c ,cat,label,void",
        "1,2,x,0,",
        "1,2,x,0,",
        "2,,y,1,",
        "3,5,,1,",
        ",7,x,,",
        "10,4,y,0,",
    ]
    (tmp_path / "table.csv").write_text("\n".join(lines))
    cli.main(
        [
            "profile",
            f"--input={tmp_path}/table.csv",
            f"--out-dir={tmp_path}/profile",
            "--top-k=2",
        ]
    )
    table_names = "correlations", "top_categories", "missingness"
    tables = {
        name: pd.read_parquet(tmp_path / "profile" / name) for name in table_names
    }
    assert (
        "Rows: 6\nColumns: 5\nDuplicate rows: 1"
        in (tmp_path / "profile" / "summary.txt").read_text()
    )
    correlations = tables["correlations"].set_index(["column_a", "column_b"])[
        "correlation"
    ]
    assert correlations["a", "b.c"] == pytest.approx(0.533187)
    assert tables["top_categories"][["category", "n_rows"]].to_numpy().tolist() == [
        ["x", 3],
        ["y", 2],
    ]
    assert list(tables["missingness"]["n_missing"]) == [6, 1, 1, 1, 1]

    cli.main(
        [
            "view",
            f"--input={tmp_path}/table.csv",
            f"--out-dir={tmp_path}/view",
            "--sample=5",
            "--ellipses",
        ]
    )
    assert (
        "Rows: 5\nFeatures used: 2\nDropped columns: void"
        in (tmp_path / "view" / "summary.txt").read_text()
    )
    assert len(pd.read_parquet(tmp_path / "view" / "coordinates")) == 5
