"""Test domain union, pooled alignment and CORAL covariance matching."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from shiftwise.errors import DirtyDataError, FitError, SchemaError
from shiftwise.plans.model import Preprocessor
from shiftwise.plans.recipe import Recipe
from shiftwise.plans.training import fit_preprocessor
from shiftwise.queries import alignment, ingest, profiling
from shiftwise.sources.samples import ArrayTable, ColumnTables, Samples
from tests import brute, made_up


def reference_alignment(rows):
    """Return the aligned features that vary in both domains, and the train rows CORAL-mapped to the cross domain."""
    z = rows.aligned()
    z = z[
        :,
        np.intersect1d(
            brute.nonconstant_indices(z[rows.train]),
            brute.nonconstant_indices(z[rows.cross]),
        ),
    ]

    def covariance_sqrt(x):
        u, singular_values, _ = np.linalg.svd(np.cov(x.T) + 1e-5 * np.eye(x.shape[1]))
        return u * np.sqrt(singular_values) @ u.T

    return z, z[rows.train] @ np.linalg.solve(
        covariance_sqrt(z[rows.train]), covariance_sqrt(z[rows.cross])
    )


def test_union_preserves_rows_and_matches_features_by_name(spark, data_dir):
    union = ingest.union_domains(spark, data_dir).toArrow()
    for split in ("train", "cross_domain"):
        table = (
            pq.read_table(f"{data_dir}/{split}_samples.parquet")
            .sort_by("sample_id")
            .to_pylist()
        )
        rows = (
            union.filter(pa.compute.field("split") == split)
            .sort_by("sample_id")
            .to_pylist()
        )
        expected = [
            (
                row["sample_id"],
                row.get("label"),
                [row[name] for name in made_up.FEATURES],
            )
            for row in table
        ]
        assert repr(
            [(row["sample_id"], row["label"], row["features"]) for row in rows]
        ) == repr(expected)


def test_sources_infer_feature_names_and_width(spark, data_dir):
    assert list(ColumnTables(spark, data_dir).feature_names) == made_up.FEATURES
    assert ArrayTable(spark, data_dir).load("train").width == made_up.WIDTH


def test_union_reports_missing_feature_columns(spark, tmp_path):
    tables = made_up.make_sample_tables()
    tables["cross_domain_samples"] = tables["cross_domain_samples"].drop_columns(
        ["f03", "f17"]
    )
    with pytest.raises(SchemaError, match="cross_domain .* f03, f17"):
        ingest.union_domains(spark, made_up.write_tables(tmp_path, tables))


def test_strict_finite_check_reports_table_and_counts(spark, tmp_path):
    with pytest.raises(DirtyDataError, match="train has 2 missing and 2 infinite"):
        profiling.check_finite(
            spark,
            made_up.write_tables(tmp_path, made_up.make_sample_tables()),
            strict=True,
        )


def test_alignment_statistics_match_worked_example(spark, tmp_path):
    train = np.array(
        [
            [7, 0, -9, 1],
            [7, 0, -1, 4],
            [7, 0, 0, 2],
            [7, 0, 1, 5],
            [7, 0, 9, 3],
            [7, 0, 99, 6.0],
        ]
    )
    cross = np.array([[7, 1, 3, 8], [7, 2, 999, 7], [7, 0, -3, 12.0]])
    df = made_up.frame(spark, train, [0, 0, 0, 0, 1, 1])
    df = df.union(made_up.frame(spark, cross, [9] * 3, split="cross_domain"))
    fit_preprocessor(Samples(df, ("a", "b", "c", "d")), Recipe("none")).save(
        spark, str(tmp_path)
    )
    loaded = Preprocessor.load(spark, str(tmp_path))
    assert loaded.kept_features == ("b", "c", "d")
    assert_allclose(loaded.scaler.only.mean, [0.199084, 1.279214, 1.707420], atol=1e-6)
    assert_allclose(
        loaded.scaler.only.deviation, [0.384519, 2.780997, 0.546684], atol=1e-6
    )


@pytest.mark.parametrize(
    "value, message", [(0.3, "constant"), (np.nan, "no usable rows")]
)
def test_alignment_rejects_all_constant_or_all_nan_features(spark, value, message):
    with pytest.raises(FitError, match=message):
        df = made_up.frame(spark, np.full((9, 2), value), [0, 1, 0] * 3)
        fit_preprocessor(Samples(df, ("a", "b")), Recipe("none"))


def test_coral_matches_train_covariance_to_cross_domain(spark, data_dir, narrow_rows):
    z, expected = reference_alignment(narrow_rows)
    result = brute.to_matrix(
        alignment.coral_align(spark, data_dir), "sample_id", "feature", "coral_value"
    )
    assert_allclose(result, expected, atol=1e-8)
    assert_allclose(np.cov(result.T), np.cov(z[narrow_rows.cross].T), atol=1e-3)


def test_coral_logistic_scores_unmapped_cross_domain_rows(spark, data_dir, narrow_rows):
    (z, coral_train), y = (
        reference_alignment(narrow_rows),
        narrow_rows.y[narrow_rows.train],
    )
    result = brute.ordered(alignment.coral_logistic(spark, data_dir), "sample_id")
    assert_allclose(
        result["probability"], brute.lr(coral_train, y, z[narrow_rows.cross]), rtol=1e-8
    )
    assert_allclose(
        result["threshold"],
        brute.prior_threshold(brute.lr(coral_train, y, coral_train), y),
        rtol=1e-8,
    )
    assert_array_equal(
        result["prediction"], result["probability"] >= result["threshold"]
    )


def test_alignment_modes_differ_only_in_preprocessor_fit_rows(
    spark, data_dir, narrow_rows
):
    rows = narrow_rows
    result = brute.ordered(
        alignment.compare_alignment_modes(spark, data_dir), "sample_id"
    )
    for mode, fit_rows in {"pooled": rows.pool, "source": rows.train}.items():
        z, _ = brute.project_pca(rows.aligned(fit_rows), fit_rows, 8)
        scores = brute.lr(z[rows.train], rows.y[rows.train], z)
        threshold = brute.prior_threshold(scores[rows.train], rows.y[rows.train])
        assert_allclose(result[f"p_{mode}"], scores[rows.cross], rtol=1e-8)
        assert_array_equal(
            result[f"pred_{mode}"], scores[rows.cross] >= threshold - 1e-13
        )
