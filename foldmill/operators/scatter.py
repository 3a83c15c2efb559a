"""Scatter matrices of feature vectors, computed in a single scan."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.functions.arrow import list_array_to_matrix
from foldmill.functions.frames import collect_arrow_at_most

# Maximum number of sums collected to the driver. About features * (features + classes) are needed.
MAX_SUMS = 10_000_000


@dataclass(frozen=True)
class ScatterMatrices:
    """Total and between-class scatter: summed outer products of the mean-centered rows and class means."""

    n_rows: int
    n_classes: int
    mean: np.ndarray
    total: np.ndarray
    between: np.ndarray

    @property
    def within(self) -> np.ndarray:
        return self.total - self.between


def compute_scatter(
    df: DataFrame, label_col: str | None = None, features_col: str = "features"
) -> ScatterMatrices:
    """Compute scatter matrices of equal-length, finite vectors, with classes from the integer `label_col`.

    Each task computes partial sums of outer products, which Spark adds element-wise. Vectors are
    shifted by the first row for numerical stability when features are far from zero.
    """
    vectors = df.select(
        F.col(label_col) if label_col else F.lit(0),
        F.col(features_col).cast("array<double>"),
    )
    first_row = vectors.first()
    if first_row is None:
        return ScatterMatrices(0, 0, np.zeros(0), np.zeros((0, 0)), np.zeros((0, 0)))
    shift = np.array(first_row[1])
    n_features = len(shift)

    def compute_partial_sums(batches):
        gram = np.zeros((n_features, n_features))
        for batch in batches:
            rows = list_array_to_matrix(batch.column(1)) - shift
            gram += rows.T @ rows
            classes, class_indices = np.unique(
                batch.column(0).to_numpy().astype(np.int64), return_inverse=True
            )
            class_stats = np.stack(
                [
                    np.bincount(class_indices, column)
                    for column in (np.ones(len(rows)), *rows.T)
                ],
                axis=1,
            )
            yield _cells(
                np.repeat(classes, n_features + 1),
                np.tile(np.arange(n_features + 1), len(classes)),
                class_stats,
            )
        yield _cells(pa.nulls(gram.size, pa.int64()), np.arange(gram.size), gram)

    grouped_partials = vectors.mapInArrow(
        compute_partial_sums, "class long, cell long, value double"
    ).groupBy("class", "cell")
    cell_totals = collect_arrow_at_most(
        grouped_partials.agg(F.sum("value").alias("value")),
        MAX_SUMS,
        "sums for these features and classes",
    )
    values = cell_totals.sort_by([("class", "ascending"), ("cell", "ascending")])[
        "value"
    ].to_numpy()
    class_totals = values[: -n_features * n_features].reshape(-1, n_features + 1)
    gram = values[-n_features * n_features :]
    class_counts = class_totals[:, :1]
    class_sums = class_totals[:, 1:]
    n_rows = int(class_counts.sum())
    mean = class_sums.sum(axis=0) / n_rows
    centered_means = class_sums / class_counts - mean
    total_scatter = gram.reshape(n_features, n_features) - n_rows * np.outer(mean, mean)
    return ScatterMatrices(
        n_rows,
        len(class_counts),
        shift + mean,
        total_scatter,
        (class_counts * centered_means).T @ centered_means,
    )


def _cells(classes, cell_indices: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"class": classes, "cell": cell_indices, "value": values.ravel()}
    )
