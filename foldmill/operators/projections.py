"""Principal component analysis (PCA) and linear discriminant analysis (LDA) of a `features` array column.

Both are computed from the same small scatter matrices, so they can share a single scan.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from foldmill.functions.arrow import map_vectors
from foldmill.operators.scatter import ScatterMatrices, compute_scatter
from foldmill.operators.stages import FittedStage, Stage

log = logging.getLogger(__name__)

SCORE_PREFIXES = {"PCA": "PC", "LDA": "LD"}
DEFAULT_N_DISCRIMINANTS = 3

# Directions whose within-class variance is below this threshold after scaling features to unit variance are ignored.
MIN_WITHIN_VARIANCE = 1e-8
# Relative tolerance for floating-point error; differences within it count as ties or as zero.
NOISE_TOLERANCE = 1e-11


@dataclass(eq=False)
class Projection(FittedStage):
    """Centres `features` and projects it onto `axes`, which has one row per component."""

    method: str
    mean: np.ndarray
    axes: np.ndarray

    @property
    def columns(self) -> list[str]:
        return [
            f"{SCORE_PREFIXES[self.method]}{i}" for i in range(1, len(self.axes) + 1)
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        mean, axes = self.mean, self.axes
        return dataset.withColumn(
            "features", map_vectors(lambda batch: (batch - mean) @ axes.T, "features")
        )

    def to_dict(self) -> dict:
        return {
            "method": self.method,
            "mean": self.mean.tolist(),
            "axes": self.axes.tolist(),
        }

    @classmethod
    def from_dict(cls, data: dict) -> Projection:
        return cls(data["method"], np.array(data["mean"]), np.array(data["axes"]))


@dataclass(frozen=True)
class Spectrum:
    """All principal components and their sample variances, in descending order of variance."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    @property
    def n_selected(self) -> int:
        """The number of components with strictly above-average variance; at least 1 unless there are no components."""
        if not len(self.variances):
            return 0
        return max(
            1,
            int(
                np.count_nonzero(
                    self.variances > self.variances.mean() * (1 + NOISE_TOLERANCE)
                )
            ),
        )

    def projection(self, n_components: int | None = None) -> Projection:
        return Projection(
            "PCA", self.mean, self.axes[: n_components or self.n_selected]
        )

    def report(self) -> list[dict]:
        """Return the explained variance of each component, or an empty list if all variances are zero."""
        if not self.variances.any():
            return []
        ratios = self.variances / self.variances.sum()
        return [
            {
                "component": i + 1,
                "variance": float(self.variances[i]),
                "ratio": float(ratios[i]),
                "cumulative_ratio": float(cumulative),
                "mean_ratio": 1 / len(ratios),
                "selected": i < self.n_selected,
            }
            for i, cumulative in enumerate(np.cumsum(ratios))
        ]


def fit_pca(scatter: ScatterMatrices, standardize: bool = False) -> Spectrum:
    """Compute the principal components, optionally scaling the features to unit population variance first."""
    scale = np.ones(len(scatter.mean))
    if standardize:
        scale = _inverse_sqrt(np.diag(scatter.total) / max(scatter.n_rows, 1), 0.0)
    variances, axes = _eigenpairs(
        scatter.total * np.outer(scale, scale) / max(scatter.n_rows - 1, 1)
    )
    return Spectrum(
        scatter.mean, _normalize_signs(axes) * scale, np.maximum(variances, 0.0)
    )


def fit_lda(
    scatter: ScatterMatrices, n_components: int | None = DEFAULT_N_DISCRIMINANTS
) -> Projection:
    """Compute the linear discriminant axes, scaled to unit pooled within-class variance.

    There are at most min(features, classes - 1) axes, so none for a single class. All are returned if
    `n_components` is None or out of range. Directions with no within-class variance are ignored.
    """
    max_components = max(0, min(len(scatter.mean), scatter.n_classes - 1))
    if n_components is not None and not 0 < n_components <= max_components:
        log.warning(
            "cannot fit %d discriminants; fitting %d", n_components, max_components
        )
        n_components = None
    dof = max(scatter.n_rows - scatter.n_classes, 1)
    within_cov = scatter.within / dof
    scale = _inverse_sqrt(
        np.diag(within_cov), NOISE_TOLERANCE * np.diag(scatter.total) / dof
    )
    variances, directions = _eigenpairs(within_cov * np.outer(scale, scale))
    has_variance = variances > MIN_WITHIN_VARIANCE
    whitening = (
        directions[has_variance] * scale / np.sqrt(variances[has_variance])[:, None]
    )
    _, rotation = _eigenpairs(whitening @ scatter.between @ whitening.T)
    return Projection(
        "LDA",
        scatter.mean,
        _normalize_signs(rotation[: n_components or max_components] @ whitening),
    )


def _inverse_sqrt(variances: np.ndarray, threshold: np.ndarray | float) -> np.ndarray:
    """Return 1 / sqrt(variance) for variances above `threshold`, and 0 for the rest."""
    return np.where(variances > threshold, variances, np.inf) ** -0.5


def _eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues of a symmetric matrix in descending order, with the eigenvectors as rows."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return eigenvalues[::-1], eigenvectors.T[::-1]


def _normalize_signs(axes: np.ndarray) -> np.ndarray:
    """Flip signs so that each axis's largest-magnitude coefficient (the first, if tied) is positive."""
    if not axes.size:
        return axes
    magnitudes = np.abs(axes)
    max_indices = np.argmax(
        magnitudes >= magnitudes.max(axis=1, keepdims=True) * (1 - NOISE_TOLERANCE),
        axis=1,
    )
    return axes * np.sign(axes[np.arange(len(axes)), max_indices])[:, None]


@dataclass(eq=False)
class PrincipalComponents(Stage):
    """Fits PCA and keeps `n_components`, by default those with above-average variance. Scores are not whitened."""

    n_components: int | None = None
    standardize: bool = False

    def _fit(self, dataset: DataFrame) -> Projection:
        return fit_pca(compute_scatter(dataset), self.standardize).projection(
            self.n_components
        )


@dataclass(eq=False)
class LinearDiscriminants(Stage):
    """Fits LDA to the classes in `label` using `fit_lda`. Requires at least two classes."""

    n_components: int | None = DEFAULT_N_DISCRIMINANTS

    def _fit(self, dataset: DataFrame) -> Projection:
        scatter = compute_scatter(dataset, "label")
        if scatter.n_classes < 2:
            raise ValueError("linear discriminants need at least two classes")
        return fit_lda(scatter, self.n_components)
