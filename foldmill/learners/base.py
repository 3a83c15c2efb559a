"""Base classes for learners and fitted classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.functions.arrow import MatrixFunction, map_vectors
from foldmill.functions.columns import array_argmax
from foldmill.functions.frames import union_all
from foldmill.learners.training import FitSpec, Split, TrainingSet, build_training_set
from foldmill.operators.metrics import confusion_counts
from foldmill.operators.stages import FittedStage
from foldmill.sources.store import Store


class Classifier(FittedStage):
    """A fitted model that reads `features` arrays of finite values and adds `probability` and `prediction`."""

    kind: ClassVar[str]

    @abstractmethod
    def _with_probability(self, dataset: DataFrame) -> DataFrame:
        """Add a `probability` array column with one element per encoded class label."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._with_probability(dataset).withColumn(
            "prediction", array_argmax("probability")
        )

    @abstractmethod
    def to_dict(self, store: Store) -> dict:
        """Serialize the model to a JSON-compatible dict.

        Potentially large artifacts are written to `store` and referenced by name.
        """

    @classmethod
    @abstractmethod
    def from_dict(cls, state: dict, store: Store) -> Classifier:
        """Deserialize a model from the output of `to_dict`."""


class CompactClassifier(Classifier):
    """A model whose size does not grow with the training set, so it can be sent to every task."""

    @abstractmethod
    def predictor(self) -> MatrixFunction:
        """Return a function that maps feature rows to probability rows and captures only arrays in its closure."""

    def _with_probability(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "probability", map_vectors(self.predictor(), "features")
        )


class Learner(ABC):
    """Trainer for a classifier family. It receives all fits of a hyperparameter search so they can share work."""

    name: str
    defaults: Mapping[str, object]
    grid: Mapping[str, Sequence]

    def check(self, params: Mapping[str, object]) -> None:
        """Raise ValueError if the hyperparameters are invalid for this learner."""
        if unknown_params := sorted(set(params) - set(self.defaults)):
            raise ValueError(
                f"{self.name} has no parameter {', '.join(unknown_params)}"
            )

    @abstractmethod
    def fit_all(self, data: TrainingSet, fits: Sequence[FitSpec]) -> list[Classifier]:
        """Train one model per fit on the training rows of its split."""

    def confusions(self, data: TrainingSet, fits: Sequence[FitSpec]) -> DataFrame:
        """Compute confusion counts on each fit's test rows: `n_rows` by `fit` (its index), `label` and `prediction`."""
        predictions = (
            model.transform(data.rows.where(fit.split.test)).select(
                F.lit(fit_idx).alias("fit"), "label", "prediction"
            )
            for fit_idx, (fit, model) in enumerate(
                zip(fits, self.fit_all(data, fits), strict=True)
            )
        )
        return confusion_counts(union_all(predictions), ["fit"])

    def fit(self, data: TrainingSet, **params: object) -> Classifier:
        """Train one model on all rows, using defaults for unspecified hyperparameters."""
        params = {**self.defaults, **params}
        self.check(params)
        return self.fit_all(data, [FitSpec(Split(), params)])[0]

    def fit_table(
        self, df: DataFrame, keys: Sequence[str], n_classes: int, **params: object
    ) -> Classifier:
        """Like `fit`, but train directly on a DataFrame with the `keys`, `label` and `features` columns."""
        return self.fit(build_training_set(df, keys, n_classes=n_classes), **params)

    def signature(self) -> str:
        """Return a fingerprint that distinguishes learners that would fit different models from the same parameters."""
        return f"{self.name} {sorted(self.defaults.items())} seed={getattr(self, 'seed', None)}"


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to class probabilities, both with shape (classes, rows)."""
    probabilities = np.exp(logits - logits.max(axis=0))
    probabilities /= sum(probabilities)
    return probabilities
