"""Single-machine reference implementations of the library's algorithms, sharing no code with it."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tests.made_up import FEATURES, WIDTH


@dataclass
class Rows:
    """Valid samples, sorted by split and ID. Labels outside the train split are -1."""

    split: np.ndarray
    ids: np.ndarray
    y: np.ndarray
    x: np.ndarray

    def __getitem__(self, mask):
        return Rows(self.split[mask], self.ids[mask], self.y[mask], self.x[mask])

    @property
    def train(self):
        return self.split == "train"

    @property
    def cross(self):
        return self.split == "cross_domain"

    @property
    def pool(self):
        return self.split != "in_domain"

    def aligned(self, fit_mask=None):
        return align(self.x, self.pool if fit_mask is None else fit_mask)


def ordered(df, *keys):
    """Convert a Spark DataFrame to a pandas DataFrame sorted by ``keys``."""
    return df.toArrow().to_pandas().sort_values(list(keys), ignore_index=True)


def to_matrix(df, row_keys, column_key, value_column):
    return (
        df.toArrow()
        .to_pandas()
        .pivot(index=row_keys, columns=column_key, values=value_column)
        .sort_index()
        .to_numpy()
    )


def read_predictions(directory):
    """Read the single prediction column from a directory of CSV part files, in filename order."""
    pdf = pd.concat(map(pd.read_csv, sorted(directory.glob("*.csv"))))
    assert list(pdf.columns) == ["y-pred"]
    return pdf["y-pred"].to_numpy(float)


def _filter_valid_rows(pdf, x):
    labelled = (
        pdf["label"].isin([0, 1]).to_numpy() & (pdf["split"] == "train").to_numpy()
    )
    y = np.where(labelled, pdf["label"], -1).astype(int)
    rows = Rows(pdf["split"].to_numpy(), pdf["sample_id"].to_numpy(), y, x)
    return rows[np.isfinite(x).all(axis=1) & (labelled | ~rows.train)]


def read_narrow(data_dir):
    splits = "train", "in_domain", "cross_domain"
    split_pdfs = [
        pd.read_parquet(f"{data_dir}/{split}_samples.parquet").assign(split=split)
        for split in splits
    ]
    pdf = pd.concat(split_pdfs).sort_values(["split", "sample_id"])
    return _filter_valid_rows(pdf, pdf[FEATURES].to_numpy(float))


def read_wide(data_dir):
    pdf = pd.read_parquet(f"{data_dir}/wide_samples.parquet").sort_values(
        ["split", "sample_id"]
    )
    pdf = pdf[
        [values is not None and len(values) == WIDTH for values in pdf["features"]]
    ]
    return _filter_valid_rows(pdf, np.stack(pdf["features"]).astype(float))


def signed_log1p(x):
    return np.sign(x) * np.log1p(np.abs(x))


def nonconstant_indices(x):
    return np.flatnonzero(np.ptp(x, axis=0) > 0)


def align(x, fit_mask):
    values = signed_log1p(x)[:, nonconstant_indices(x[fit_mask])]
    return (values - values[fit_mask].mean(axis=0)) / values[fit_mask].std(axis=0)


def f_scores(x, y):
    classes = [x[y == label] for label in (0, 1)]
    ss_between = sum(
        len(rows) * (rows.mean(axis=0) - x.mean(axis=0)) ** 2 for rows in classes
    )
    ss_within = sum(len(rows) * rows.var(axis=0) for rows in classes)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            np.ptp(x, axis=0) > 0,
            np.around(ss_between / (ss_within / (len(x) - 2)), 6),
            -1,
        )


def argsort_descending(scores):
    return np.array(
        sorted(range(len(scores)), key=lambda index: (-scores[index], -index))
    )


def select_top_k_by_f_score(x, y, k):
    return np.sort(argsort_descending(f_scores(x, y))[:k])


def project_pca(x, fit_mask, n_components):
    """Fit PCA on ``x[fit_mask]`` and return the projection of all rows and the explained variance ratios."""
    centred = x - x[fit_mask].mean(axis=0)
    _, singular_values, components = np.linalg.svd(
        centred[fit_mask], full_matrices=False
    )
    components = components[singular_values**2 >= 1e-9 * singular_values[0] ** 2][
        :n_components
    ]
    components = np.array(
        [
            component * np.sign(component[np.abs(component).argmax()])
            for component in components
        ]
    )
    return (
        centred @ components.T,
        (singular_values**2 / np.sum(singular_values**2))[: len(components)],
    )


def sigmoid(margin):
    return np.exp(-np.logaddexp(0, -margin))


def add_intercept_column(x):
    return np.column_stack([x, np.ones(len(x))])


def balanced(y):
    return len(y) / (2 * np.bincount(y)[y])


def fit_logistic(x, target, sample_weight, l1=0.0, l2=0.0, free_intercept=True):
    """Fit logistic regression by IRLS with inner coordinate descent; return the coefficients, then the intercept."""
    design = add_intercept_column(x)
    w = np.zeros(x.shape[1] + 1)
    penalty_mask = np.append(np.ones(x.shape[1]), not free_intercept)
    for _ in range(100):
        p, w_prev = sigmoid(design @ w), w.copy()
        gradient = design.T @ (sample_weight * (p - target)) + l2 * penalty_mask * w
        hessian = design.T @ (
            design * (sample_weight * p * (1 - p))[:, None]
        ) + np.diag(l2 * penalty_mask)
        if l1 == 0:
            w -= np.linalg.solve(hessian, gradient)
        for _ in range(3000 if l1 else 0):
            w_prev_sweep = w.copy()
            for j in range(len(w)):
                rho = hessian[j, j] * w[j] - gradient[j] - hessian[j] @ (w - w_prev)
                w[j] = (
                    np.sign(rho)
                    * max(abs(rho) - l1 * penalty_mask[j], 0)
                    / hessian[j, j]
                )
            if np.abs(w - w_prev_sweep).max() <= 1e-3 * np.abs(w - w_prev).max():
                break
        if np.abs(w - w_prev).max() < 1e-11:
            break
    return w


def fit_lr_weights(x, y):
    return fit_logistic(x, y, 0.1 * balanced(y), l2=1.0, free_intercept=False)


def lr(x, y, queries):
    return sigmoid((add_intercept_column(queries) * fit_lr_weights(x, y)).sum(axis=1))


def lr_elastic(x, y, queries):
    return sigmoid(
        add_intercept_column(queries) @ fit_logistic(x, y, balanced(y), l1=0.7, l2=0.3)
    )


def fit_blender(base_predictions, y):
    return fit_logistic(base_predictions, y, balanced(y), l1=0.5, l2=0.5)


def fit_platt_scaling(margins, y):
    """Return the slope and intercept that map margins to calibrated log-odds."""
    targets = np.where(
        y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2)
    )
    if np.ptp(margins) == 0 or np.ptp(y) == 0:
        return np.array([0.0, np.log(targets.mean() / (1 - targets.mean()))])
    return fit_logistic(margins[:, None], targets, np.ones(len(y)))


def assign_inner_folds(y, n_folds):
    folds = np.empty(len(y), int)
    for label in (0, 1):
        class_size = np.sum(y == label)
        folds[y == label] = n_folds * np.arange(class_size) // class_size
    return folds


def _fit_svm(x, y):
    design = add_intercept_column(x)
    signs = 2 * y - 1
    w = np.zeros(x.shape[1] + 1)
    for _ in range(20):
        active_weights = 0.01 * balanced(y) * (signs * (design @ w) < 1)
        w = np.linalg.solve(
            np.eye(len(w)) + design.T @ (design * active_weights[:, None]),
            design.T @ (active_weights * signs),
        )
    return w


def _fit_ridge(x, y):
    design = add_intercept_column(x)
    penalty = np.diag(np.append(np.ones(x.shape[1]), 0))
    weighted = design * balanced(y)[:, None]
    return np.linalg.solve(penalty + design.T @ weighted, weighted.T @ (2 * y - 1))


def _calibrated(fit, n_folds, x, y, queries):
    folds = assign_inner_folds(y, n_folds)
    fold_probabilities = []
    for holdout_mask in (folds == fold for fold in range(n_folds)):
        w = fit(x[~holdout_mask], y[~holdout_mask])
        slope, intercept = fit_platt_scaling(
            add_intercept_column(x[holdout_mask]) @ w, y[holdout_mask]
        )
        fold_probabilities.append(
            sigmoid(slope * (add_intercept_column(queries) @ w) + intercept)
        )
    return np.mean(fold_probabilities, axis=0)


def svm_calib(x, y, queries):
    return _calibrated(_fit_svm, 5, x, y, queries)


def ridge(x, y, queries):
    return _calibrated(_fit_ridge, 3, x, y, queries)


def gnb(x, y, queries):
    queries = queries[:, nonconstant_indices(x)]
    x = x[:, nonconstant_indices(x)]
    joint_log_likelihoods = []
    for rows in (x[y == 0], x[y == 1]):
        variance = rows.var(axis=0) + 1e-9 * x.var(axis=0).max()
        deviance = (queries - rows.mean(axis=0)) ** 2 / variance + np.log(variance)
        joint_log_likelihoods.append(np.log(len(rows)) - deviance.sum(axis=1) / 2)
    return sigmoid(
        (joint_log_likelihoods[1] - joint_log_likelihoods[0]).astype(np.longdouble)
    ).astype(float)


def find_nearest_neighbours(x, queries, k):
    """Return the indices and distances of each query's ``k`` nearest neighbours, breaking ties by lowest index."""
    neighbours = []
    for query in queries:
        distances = np.sqrt(((x - query) ** 2).sum(axis=1))
        candidates = np.flatnonzero(distances <= np.partition(distances, k - 1)[k - 1])
        nearest = candidates[np.argsort(distances[candidates], kind="stable")[:k]]
        neighbours.append((nearest, distances[nearest]))
    return tuple(map(np.array, zip(*neighbours)))


def knn(x, y, queries):
    indices, distances = find_nearest_neighbours(x, queries, 7)
    with np.errstate(divide="ignore"):
        weights = np.where(distances[:, :1] == 0, distances == 0, 1 / distances)
    return (weights * y[indices]).sum(axis=1) / weights.sum(axis=1)


def prior_threshold(probabilities, y):
    return np.quantile(probabilities, 1 - y.mean())


def auc(probabilities, y):
    ranks = pd.Series(probabilities).rank().to_numpy()
    n_positives = y.sum()
    return (ranks[y == 1].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(y) - n_positives)
    )


def assign_outer_folds(rows, repeat, n_folds=5):
    hashes = np.array(
        [
            hashlib.md5(f"42:{repeat}:{sample_id}".encode()).hexdigest()
            for sample_id in rows.ids
        ]
    )
    folds = np.empty(len(hashes), int)
    for label in (0, 1):
        folds[rows.y == label] = (
            np.argsort(np.argsort(hashes[rows.y == label])) % n_folds
        )
    return folds


def validate(rows, predict, n_repeats=10, n_folds=5):
    """Cross-validate and return each fold's size, accuracy and AUC; ``predict(train_mask)`` scores held-out rows."""
    results, (_, duplicate_group_ids) = [], np.unique(
        rows.x + 0.0, axis=0, return_inverse=True
    )
    for repeat in range(n_repeats):
        folds = assign_outer_folds(rows, repeat, n_folds)
        for fold in range(n_folds):
            probabilities = predict(folds != fold)
            y = rows.y[folds == fold]
            # Duplicate rows must tie, even though a matrix product may score them one ULP apart.
            tied_scores = (
                pd.Series(probabilities)
                .groupby(duplicate_group_ids[folds == fold])
                .transform("first")
            )
            results.append(
                (len(y), np.mean((probabilities > 0.5) == y), auc(tied_scores, y))
            )
    return np.array(results)


def make_refit_predictor(rows, classifier, k=None, n_components=None):
    """Build a ``predict`` callback for ``validate`` that fits alignment, feature selection and PCA on training rows."""

    def predict(train_mask):
        z = align(rows.x, train_mask)
        z = (
            z
            if k is None
            else z[:, select_top_k_by_f_score(z[train_mask], rows.y[train_mask], k)]
        )
        z = z if n_components is None else project_pca(z, train_mask, n_components)[0]
        return classifier(z[train_mask], rows.y[train_mask], z[~train_mask])

    return predict
