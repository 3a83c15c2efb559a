"""Tests for grid search and nested cross-validation: selection rules, failure handling and built-in jobs."""

import threading
from dataclasses import dataclass, field

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldmill.functions.frames import create_local_df
from foldmill.learners.base import Classifier, Learner
from foldmill.learners.naive_bayes import NaiveBayes
from foldmill.learners.training import Split, build_training_set
from foldmill.operators.folds import Folding
from tests.blobs import make_blobs, probabilities
from tests.helpers import to_pandas


@dataclass(eq=False)
class ConstantModel(Classifier):
    answer: int

    def _with_probability(self, df):
        return df.withColumn(
            "probability",
            F.lit([float(class_id == self.answer) for class_id in range(4)]),
        )

    def to_dict(self, store):
        return {"answer": self.answer}

    @classmethod
    def from_dict(cls, state, store):
        return cls(**state)


@dataclass
class Guesser(Learner):
    """Stub learner that predicts a constant class and raises if any fit spec matches the `fails` predicate."""

    name = "Guesser"
    defaults = {"answer": 2, "idle": 0}
    grid = {"answer": [1, 0], "idle": [5, 6]}
    fails: object = field(default=lambda spec: False)

    def fit_all(self, data, fit_specs):
        if any(map(self.fails, fit_specs)):
            raise RuntimeError("made to fail")
        return [ConstantModel(spec.params["answer"]) for spec in fit_specs]


@pytest.fixture(scope="module")
def data(spark):
    return build_training_set(make_blobs(spark), ["id"], Folding(2, 2))


def test_splits_do_not_leak_test_rows_into_training(data):
    for split in Split(1), Split(1, 1), Split(2, 2):
        train_ids, test_ids = (
            set(to_pandas(data.rows.where(predicate)).id)
            for predicate in (split.train, split.test)
        )
        held_out_ids = set(to_pandas(data.rows.where(f"fold = {split.outer}")).id)
        assert (len(train_ids), len(test_ids)) == data.sizes(split)
        assert not train_ids & (test_ids | held_out_ids) and (
            not split.inner or not test_ids & held_out_ids
        )


def test_naive_bayes_probabilities_sum_to_one_for_extreme_outliers(spark, data):
    outliers_df = create_local_df(
        spark, [([1e300] * 8,), ([-1e300] * 8,)], "features array<double>"
    )
    scored = NaiveBayes().fit(data).transform(outliers_df).collect()
    assert [sum(row.probability) for row in scored] == pytest.approx([1, 1])
