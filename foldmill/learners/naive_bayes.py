"""Gaussian naive Bayes, built from per-class moments that can be merged across folds and batches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.functions.arrow import MatrixFunction
from foldmill.functions.frames import collect_at_most, entries
from foldmill.functions.sqltext import array_of
from foldmill.learners.base import Classifier, CompactClassifier, Learner, softmax
from foldmill.learners.training import FitSpec, TrainingSet
from foldmill.sources.store import Store

# Fraction of the largest feature variance that is added to every variance.
VARIANCE_SMOOTHING = 1e-9
# Values are clipped to this magnitude so that their squares cannot overflow.
MAX_DEVIATION = 1e100
MAX_MOMENT_ROWS = 2_000_000


@dataclass(frozen=True)
class Moments:
    """The row count and per-feature mean and population variance of a group of rows."""

    n_rows: int
    mean: np.ndarray
    variance: np.ndarray

    @classmethod
    def merge(cls, parts: Iterable[Moments]) -> Moments:
        parts = list(parts)
        sizes = [part.n_rows for part in parts]
        mean = np.average([part.mean for part in parts], axis=0, weights=sizes)
        variance = np.average(
            [part.variance + (part.mean - mean) ** 2 for part in parts],
            axis=0,
            weights=sizes,
        )
        return cls(sum(sizes), mean, variance)


def aggregate_moments(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `mean` and `variance` per group and `feature` index. Supports streaming DataFrames."""
    exploded_df = entries(
        df.select(*group_cols, "features"), "features", "feature", "value"
    )
    return exploded_df.groupBy(*group_cols, "feature").agg(
        F.count("*").alias("n_rows"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
    )


def collect_moments(moments_df: DataFrame) -> dict[tuple[Hashable, ...], Moments]:
    """Collect the output of `aggregate_moments` into a dict keyed by the grouping column values."""
    groups = defaultdict(list)
    for row in sorted(
        collect_at_most(moments_df, MAX_MOMENT_ROWS, "pairs of class and feature")
    ):
        groups[row[:-4]].append(row)
    return {
        key: Moments(
            rows[0].n_rows,
            np.array([row.mean for row in rows]),
            np.array([row.variance for row in rows]),
        )
        for key, rows in groups.items()
    }


@dataclass(eq=False)
class NaiveBayesModel(CompactClassifier):
    """Per-class moments, indexed by label. A class with no training rows is stored as None and has probability 0."""

    kind = "naive_bayes"
    classes: list[Moments | None]

    def parameters(self) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
        """Return the prior, means and smoothed variances of every class seen in training."""
        observed = {
            label: moments for label, moments in enumerate(self.classes) if moments
        }
        if not observed:
            return {}
        overall = Moments.merge(observed.values())
        epsilon = VARIANCE_SMOOTHING * overall.variance.max()
        return {
            label: (m.n_rows / overall.n_rows, m.mean, m.variance + epsilon)
            for label, m in observed.items()
        }

    def predictor(self) -> MatrixFunction:
        parameters = self.parameters()
        n_classes = len(self.classes)
        if not parameters:
            raise ValueError("the model was fitted on no rows")

        def predict_proba(features: np.ndarray) -> np.ndarray:
            features = np.clip(features, -MAX_DEVIATION, MAX_DEVIATION)
            scores = np.full((n_classes, len(features)), -np.inf)
            for label, (prior, mean, variance) in parameters.items():
                scores[label] = np.log(prior)
                # Smoothed variances are 0 only if every feature is constant; in that case, use the priors alone.
                if variance.all():
                    scores[label] -= 0.5 * (
                        np.square(features - mean) @ (1 / variance)
                        + np.log(variance).sum()
                    )
            return softmax(scores).T

        return predict_proba

    def to_dict(self, store: Store) -> dict:
        return {
            "classes": [
                m and [m.n_rows, m.mean.tolist(), m.variance.tolist()]
                for m in self.classes
            ]
        }

    @classmethod
    def from_dict(cls, saved: dict, store: Store) -> NaiveBayesModel:
        return cls(
            [
                m and Moments(m[0], np.array(m[1]), np.array(m[2]))
                for m in saved["classes"]
            ]
        )


class NaiveBayes(Learner):
    """Gaussian naive Bayes learner with no hyperparameters. Fits all folds in a single aggregation."""

    name = "Naive Bayes"
    defaults = {}
    grid = {}

    def fit_table(
        self, vectors: DataFrame, keys: Sequence[str], n_classes: int, **params: object
    ) -> Classifier:
        """Fit without materializing the input first, since only one scan is needed."""
        self.check(params)
        moments_by_label = collect_moments(aggregate_moments(vectors, ["label"]))
        return NaiveBayesModel(
            [moments_by_label.get((label,)) for label in range(n_classes)]
        )

    def fit_all(self, data: TrainingSet, fits: Sequence[FitSpec]) -> list[Classifier]:
        # Aggregate rows that belong to the same training sets once, then merge the relevant groups for each fit.
        train_flags_sql = array_of(f"IF({fit.split.train}, 'y', 'n')" for fit in fits)
        flagged_df = data.rows.withColumn(
            "trains", F.expr(f"concat_ws('', {train_flags_sql})")
        )
        moments_by_group = collect_moments(
            aggregate_moments(flagged_df, ["label", "trains"])
        )
        models = []
        for fit_idx in range(len(fits)):
            parts = defaultdict(list)
            for (label, train_flags), moments in moments_by_group.items():
                if train_flags[fit_idx] == "y":
                    parts[label].append(moments)
            merged = [
                Moments.merge(parts[label]) if label in parts else None
                for label in range(data.n_classes)
            ]
            models.append(NaiveBayesModel(merged))
        return models
