"""Tests for training, scoring and profiling from CSV files. All inputs, including malformed lines, are synthetic."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from shiftwise.errors import SchemaError
from shiftwise.queries import profiling
from shiftwise.sources.samples import CsvFiles
from tests import brute, made_up


def write_lines_table(folder, files):
    """Write the files to a shuffled ``wide_csv_lines`` table with non-contiguous IDs and return the data directory."""
    names, lines = zip(
        *((name, line) for name, file_lines in files.items() for line in file_lines)
    )
    table = pa.table(
        {"line_id": 3 * np.arange(len(lines)), "file_name": names, "line_text": lines}
    )
    shuffled = table.take(np.random.default_rng(0).permutation(len(lines)))
    return made_up.write_tables(folder, {"wide_csv_lines": shuffled})


@pytest.mark.parametrize(
    ("train", "cross", "fault"),
    [
        ("a,b", "a,b", "no column named"),
        ("a,b,y", "a", "lacks .* b"),
        ("a, a,y", "a", "repeats .* a"),
    ],
)
def test_invalid_headers_are_rejected(spark, tmp_path, train, cross, fault):
    (tmp_path / "train.csv").write_text(train)
    (tmp_path / "test_cross_domain.csv").write_text(cross)
    with pytest.raises(SchemaError, match=fault):
        CsvFiles(spark, str(tmp_path)).load("train", "cross_domain")


def test_profiles_csv_with_thousands_of_columns(spark, tmp_path):
    rng = np.random.default_rng(0)
    x = (
        rng.poisson(
            np.exp(
                rng.standard_normal((40, 2))
                @ rng.standard_normal((2, made_up.WIDTH))
                / 2
            )
        )
        * 1.0
    )
    x[:, 0], x[3, 1], x[4, 2], x[:, 3] = 7, np.nan, np.inf, np.nan
    x[-1] = x[-2]
    rows = [
        [*(f"{value:.0f}" for value in row), str(i // 20), "True", "text"]
        for i, row in enumerate(x)
    ]
    rows[-1][1], rows[-1][5], rows[-1][-2:] = (
        f"{x[-1, 1]:e}",
        f'" +{x[-1, 5]:.0f}"',
        ["TRUE", '"text"'],
    )
    header = [*(f"f {i}.x" for i in range(made_up.WIDTH)), " label", "flag", "note"]
    lines = [",".join(row) for row in (header, *rows, ['a"b'], [""])]
    result = profiling.profile_training_csv(
        spark, write_lines_table(tmp_path, {"train.csv": lines}), ellipses=True
    )

    result = brute.ordered(result, "column_no")
    assert list(result["column_name"]) == list(map(str.strip, header))
    assert set(zip(result["n_rows"], result["n_duplicate_rows"])) == {(40, 1)}
    assert list(result["n_missing"][:5]) == [0, 1, 0, 40, 0]
    assert list(result["data_type"][:4]) == ["bigint", "double", "double", "double"]
    assert list(result["data_type"][-3:]) == ["bigint", "boolean", "string"]

    finite = np.delete(np.where(np.isfinite(x), x, np.nan), 3, axis=1)
    imputed = np.where(np.isnan(finite), np.nanmedian(finite, axis=0), finite)
    z = (imputed - imputed.mean(axis=0)) / np.where(
        imputed.std(axis=0) > 0, imputed.std(axis=0), 1
    )
    _, singular_values, axes = np.linalg.svd(z, full_matrices=False)
    features = result.dropna(subset="median")
    assert_array_equal(features["median"], np.nanmedian(finite, axis=0))
    for component, axis in enumerate(axes[:2], start=1):
        assert_allclose(
            features[f"loading{component}"],
            axis * np.sign(axis[np.abs(axis).argmax()]),
            atol=1e-9,
        )
        assert_allclose(
            result[f"ratio{component}"],
            singular_values[component - 1] ** 2 / np.sum(singular_values**2),
        )
