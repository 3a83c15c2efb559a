"""Single-machine reference implementations of the library's statistics, written for clarity and used as test oracles."""

import numpy as np
import pandas as pd

from foldmill.sources.lab import SHAPE_MEASURES
from tests.helpers import read_pandas


def numbers(pdf: pd.DataFrame, columns=SHAPE_MEASURES) -> pd.DataFrame:
    values = pdf[list(columns)].astype(float)
    return values.where(np.isfinite(values))


def fit_preprocessor(train_pdf: pd.DataFrame):
    """Return a function that imputes, clips outliers and standardizes using statistics from `train_pdf`."""
    medians = train_pdf.median().fillna(0)
    q1, q3 = (train_pdf.fillna(medians).quantile(q) for q in (0.25, 0.75))
    iqr_margin = (1.5 * (q3 - q1)).replace(0, np.inf)

    def impute_and_clip(pdf):
        return pdf.fillna(medians).clip(q1 - iqr_margin, q3 + iqr_margin, axis=1)

    has_variance = impute_and_clip(train_pdf).nunique() > 1
    mean = (
        impute_and_clip(train_pdf)
        .mean()
        .where(has_variance, impute_and_clip(train_pdf).min())
    )
    std = impute_and_clip(train_pdf).std(ddof=0).where(has_variance, 1)
    return lambda pdf: ((impute_and_clip(pdf) - mean) / std).to_numpy()


def load_labelled_specimens(data_dir) -> pd.DataFrame:
    return (
        read_pandas(data_dir, "specimens")
        .dropna(subset="variety")
        .sort_values("specimen_id", ignore_index=True)
    )


def load_preprocessed_specimens(data_dir) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Return the features and label indices, ordered by specimen ID, and the class names."""
    pdf = load_labelled_specimens(data_dir)
    class_names = sorted(set(pdf.variety))
    return (
        fit_preprocessor(numbers(pdf))(numbers(pdf)),
        pdf.variety.map(class_names.index).to_numpy(),
        class_names,
    )


def _normalize_signs(axes):
    return np.array(
        [axis * np.sign(axis[np.abs(axis).round(9).argmax()]) for axis in axes]
    )


def compute_principal_axes(features):
    """Compute PCA by SVD. Return the axes with above-average variance, and the variances of all axes."""
    _, singular_values, axes = np.linalg.svd(
        features - features.mean(axis=0), full_matrices=False
    )
    variances = singular_values**2 / (len(features) - 1)
    return (
        _normalize_signs(axes[: max(1, (variances > variances.mean()).sum())]),
        variances,
    )


def compute_discriminant_axes(features, labels, n_axes=3):
    """Compute LDA axes by whitening the within-class residuals, then taking the SVD of the whitened class means."""
    class_means = pd.DataFrame(features).groupby(labels).transform("mean").to_numpy()
    residuals = features - class_means
    n_classes = len(set(labels))
    scale = np.where(residuals.std(axis=0) > 1e-12, residuals.std(axis=0), 1)
    _, singular_values, basis = np.linalg.svd(
        residuals / scale / np.sqrt(len(labels) - n_classes), full_matrices=False
    )
    whitening = (basis[singular_values > 1e-4] / scale).T / singular_values[
        singular_values > 1e-4
    ]
    rotation = np.linalg.svd(
        (class_means - features.mean(axis=0)) @ whitening, full_matrices=False
    )[2]
    return _normalize_signs(rotation[: min(n_axes, n_classes - 1)] @ whitening.T)


def compute_naive_bayes_posteriors(train_features, labels, test_features):
    """Return the classes seen in training and each test row's Gaussian naive Bayes posteriors."""
    classes, joint_log_probs = sorted(set(labels)), []
    for label in classes:
        class_features = train_features[labels == label]
        variance = class_features.var(axis=0) + 1e-9 * train_features.var(axis=0).max()
        log_density = -0.5 * (
            np.log(2 * np.pi * variance)
            + (test_features - class_features.mean(axis=0)) ** 2 / variance
        )
        joint_log_probs.append(
            np.log(len(class_features) / len(train_features)) + log_density.sum(axis=1)
        )
    return (
        np.array(classes, dtype=object),
        np.exp(joint_log_probs - np.logaddexp.reduce(joint_log_probs, axis=0)).T,
    )


def weighted_f1(labels, predictions) -> float:
    labels = np.asarray(labels)
    predictions = np.asarray(predictions)
    weighted_sum = 0.0
    for label in set(labels):
        is_actual = labels == label
        is_predicted = predictions == label
        weighted_sum += (
            is_actual.sum()
            * 2
            * (is_actual & is_predicted).sum()
            / (is_actual.sum() + is_predicted.sum())
        )
    return weighted_sum / len(labels)
