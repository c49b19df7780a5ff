"""End-to-end tests for training, saving, loading and scoring through the Python API and the CLI."""

import json

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from shiftwise import cli
from shiftwise.errors import DirtyDataError
from shiftwise.plans.training import train
from shiftwise.queries.tables import BASELINE_LOGISTIC, read_narrow_samples
from shiftwise.sources.samples import POOLED_SPLITS
from tests import brute, made_up

KEYS = ("split", "sample_id")


@pytest.fixture(scope="module")
def plain(narrow_rows):
    """Return the baseline logistic model's probabilities for all valid rows and its decision threshold."""
    z = narrow_rows.aligned()
    y = narrow_rows.y[narrow_rows.train]
    scores = brute.lr(z[narrow_rows.train], y, z)
    return scores, brute.prior_threshold(scores[narrow_rows.train], y)


def assert_predictions_match(result, probabilities, threshold):
    assert_allclose(result["probability"], probabilities, rtol=1e-7)
    assert_allclose(result["threshold"], threshold, rtol=1e-7)
    assert_array_equal(
        result["prediction"], result["probability"] >= result["threshold"]
    )


def test_training_reports_and_quarantines_or_rejects_invalid_rows(spark, tmp_path):
    folder = made_up.write_tables(tmp_path / "data", made_up.make_sample_tables())
    samples = read_narrow_samples(spark, folder, *POOLED_SPLITS)
    rows = brute.read_narrow(folder)
    with pytest.raises(DirtyDataError, match="missing"):
        train(samples, str(tmp_path / "strict"), BASELINE_LOGISTIC, strict=True)

    train(samples, str(tmp_path / "model"), BASELINE_LOGISTIC, validate=True)
    report = json.loads((tmp_path / "model" / "training_report.json").read_text())
    quarantined = pd.read_parquet(tmp_path / "model" / "set_aside")
    assert report["unusable_rows"] == quarantined["reason"].value_counts().to_dict()
    assert sum(report["unusable_rows"].values()) == 550 - rows.pool.sum()
    assert report["max_raw_variance"] == pytest.approx(
        rows.x[rows.pool].var(axis=0, ddof=1).max()
    )
    assert (
        report["predicted_share"]
        >= report["positive_share"]
        == rows.y[rows.train].mean()
    )
    assert (report["n_kept_features"], report["validation"]["n_folds"]) == (31, 50)


def test_cli_writes_predictions_from_csv_input(spark, tmp_path):
    x, y = made_up.planted(150, 4)
    table = pd.DataFrame(x, columns=["a", " b", "c.d", "e"]).assign(id=range(150), y=y)
    table[:90].to_csv(tmp_path / "train.csv", index=False)
    table[90:130].iloc[:, ::-1].to_csv(tmp_path / "test_cross_domain.csv", index=False)
    table[130:].drop(columns="y").to_csv(tmp_path / "test_in_domain.csv", index=False)
    data_arg = f"--data-dir={tmp_path}"
    model_arg = f"--model-dir={tmp_path}/model"
    out_arg = f"--out-dir={tmp_path}"

    cli.main(
        [
            "train",
            data_arg,
            model_arg,
            "--dim-method=baseline_select",
            "--spca-k=all",
            "--clf-method=lr",
            "--strict",
        ]
    )
    cli.main(["score", data_arg, model_arg, out_arg, "--single-file"])
    z = brute.align(x, slice(130))
    scores = brute.lr(z[:90], y[:90], z)
    prediction_dirs = tmp_path / "pred_cross_domain", tmp_path / "pred_in_domain"
    predictions = np.concatenate(
        [brute.read_predictions(folder) for folder in prediction_dirs]
    )
    assert_array_equal(
        predictions, scores[90:] >= brute.prior_threshold(scores[:90], y[:90])
    )

    cli.main(
        [
            "search-models",
            data_arg,
            out_arg,
            "--dim-methods=none",
            "--clf-methods=lr,gnb",
            "--repeats=1",
        ]
    )
    assert len(json.loads((tmp_path / "best_cells.json").read_text())["cells"]) == 2
