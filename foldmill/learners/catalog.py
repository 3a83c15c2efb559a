"""Registry of the five standard learners, and serialization helpers for fitted classifiers."""

from __future__ import annotations

from foldmill.learners.base import Classifier, Learner
from foldmill.learners.boosting import BoostedModel, GradientBoosting
from foldmill.learners.forest import DecisionTree, ForestModel, RandomForest
from foldmill.learners.logistic import LogisticModel, LogisticRegression
from foldmill.learners.naive_bayes import NaiveBayes, NaiveBayesModel
from foldmill.learners.sparkml import SparkMLModel
from foldmill.sources.store import Store

STANDARD_LEARNERS: tuple[Learner, ...] = (
    LogisticRegression(),
    DecisionTree(),
    RandomForest(),
    GradientBoosting(),
    NaiveBayes(),
)

_MODEL_REGISTRY = {
    model.kind: model
    for model in (
        LogisticModel,
        ForestModel,
        BoostedModel,
        NaiveBayesModel,
        SparkMLModel,
    )
}


def classifier_to_dict(classifier: Classifier, store: Store) -> dict:
    return {"kind": classifier.kind, "state": classifier.to_dict(store)}


def classifier_from_dict(serialized: dict, store: Store) -> Classifier:
    return _MODEL_REGISTRY[serialized["kind"]].from_dict(serialized["state"], store)
