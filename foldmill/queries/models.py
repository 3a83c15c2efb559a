"""Train one classifier on all labelled specimens, inspect it, and classify new readings with it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldmill.functions.frames import create_local_df
from foldmill.functions.sqltext import literal
from foldmill.learners.base import Learner
from foldmill.learners.boosting import GradientBoosting
from foldmill.learners.forest import DecisionTree, RandomForest
from foldmill.learners.logistic import LogisticRegression
from foldmill.learners.naive_bayes import NaiveBayes
from foldmill.learners.training import FitSpec, Split, build_training_set
from foldmill.operators.folds import Folding
from foldmill.operators.records import class_shares, get_latest_per_key
from foldmill.plans.comparison import untuned
from foldmill.plans.deployment import Deployment, deploy_best
from foldmill.queries.inputs import (
    READING_KEYS,
    SHAPE_FEATURES,
    SPECIMEN_KEYS,
    read_distinct_readings,
    build_specimen_vectors,
    specimens,
)
from foldmill.sources.lab import SHAPE_MEASURES, TARGET, read_table
from foldmill.sources.store import Store

_PREDICTION_EXPRS = ("predicted AS predicted_variety", "probability AS probabilities")


def _train_and_save(
    spark: SparkSession, data_dir: str, store: Store, learner: Learner, **params
) -> Deployment:
    model = Deployment.train(
        specimens(spark, data_dir), SHAPE_FEATURES, learner, **params
    )
    model.save(store)
    return model


def load_or_train_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> Deployment:
    """Load the model from `model_dir`. If `model_dir` is None, train and save a naive Bayes model first."""
    store = Store(spark, model_dir)
    if model_dir is None:
        _train_and_save(spark, data_dir, store, NaiveBayes())
    return Deployment.load(store)


def naive_bayes_parameters(spark: SparkSession, model: Deployment) -> DataFrame:
    """Return a naive Bayes model's parameters, one row per variety and feature."""
    rows = [
        (
            model.preprocessor.classes[label],
            feature,
            model.classifier.classes[label].n_rows,
            prior,
            mean,
            variance,
        )
        for label, (prior, means, variances) in model.classifier.parameters().items()
        for feature, mean, variance in zip(
            model.preprocessor.features, means, variances, strict=True
        )
    ]
    schema = "variety string, feature string, n_rows long, prior double, mean double, variance double"
    return create_local_df(spark, rows, schema)


def naive_bayes_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save Gaussian naive Bayes, and return each variety's prior, feature means and variances."""
    return naive_bayes_parameters(
        spark, _train_and_save(spark, data_dir, Store(spark, out_dir), NaiveBayes())
    )


def logistic_l2_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, c: float = 1.0
) -> DataFrame:
    """Fit and save L2-regularized one-vs-rest logistic regression, and return the coefficients per variety."""
    schema = "variety string, n_positive long, intercept double, weights array<double>, objective double"
    preprocessor, vectors_df = build_specimen_vectors(spark, data_dir)
    if len(preprocessor.classes) < 2:
        return create_local_df(spark, [], schema)
    training_set = build_training_set(vectors_df, SPECIMEN_KEYS)
    model = LogisticRegression().fit(training_set, c=c, penalty="l2")
    Deployment(preprocessor, None, model).save(Store(spark, out_dir))
    rows = [
        (
            variety,
            training_set.class_sizes[label],
            model.intercepts[label],
            model.weights[label].tolist(),
            model.objectives[label],
        )
        for label, variety in enumerate(preprocessor.classes)
    ]
    return create_local_df(spark, rows, schema)


def logistic_l1_path(
    spark: SparkSession, data_dir: str, c_values: tuple[float, ...] = (0.1, 1.0, 10.0)
) -> DataFrame:
    """Fit L1-regularized one-vs-rest models for each value of c to show the features selected per variety."""
    schema = "c double, variety string, intercept double, weights array<double>, n_nonzero int, objective double"
    preprocessor, vectors_df = build_specimen_vectors(spark, data_dir)
    if len(preprocessor.classes) < 2:
        return create_local_df(spark, [], schema)
    fit_specs = [FitSpec(Split(), {"c": c, "penalty": "l1"}) for c in c_values]
    models = LogisticRegression().fit_all(
        build_training_set(vectors_df, SPECIMEN_KEYS), fit_specs
    )
    rows = [
        (c, variety, intercept, weights.tolist(), np.count_nonzero(weights), objective)
        for c, model in zip(c_values, models, strict=True)
        for variety, intercept, weights, objective in zip(
            preprocessor.classes,
            model.intercepts,
            model.weights,
            model.objectives,
            strict=True,
        )
    ]
    return create_local_df(spark, rows, schema)


def decision_tree_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a Gini decision tree with a maximum depth of 10, and return its nodes as decision rules."""
    params = {"criterion": "gini", "max_depth": 10, "min_split": 10, "min_leaf": 3}
    model = _train_and_save(
        spark, data_dir, Store(spark, out_dir), DecisionTree(), **params
    )
    return model.classifier.describe(model.preprocessor.features).drop("tree")


def random_forest_classify(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a 100-tree random forest, and predict class probabilities for each new reading."""
    model = _train_and_save(
        spark, data_dir, Store(spark, out_dir), RandomForest(), trees=100, max_depth=10
    )
    return model.transform(read_distinct_readings(spark, data_dir)).selectExpr(
        *READING_KEYS, *_PREDICTION_EXPRS
    )


def boosted_trees_classify(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save gradient-boosted trees, and predict class probabilities for each new reading."""
    params = {"rounds": 50, "max_depth": 3, "learning_rate": 0.1, "subsample": 0.8}
    model = _train_and_save(
        spark, data_dir, Store(spark, out_dir), GradientBoosting(), **params
    )
    return model.transform(read_distinct_readings(spark, data_dir)).selectExpr(
        *READING_KEYS, *_PREDICTION_EXPRS
    )


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss per boosting round on the specimens and confirmed readings to guide early stopping."""
    specimens_df = specimens(spark, data_dir)
    model = Deployment.train(
        specimens_df,
        SHAPE_FEATURES,
        GradientBoosting(),
        rounds=100,
        max_depth=3,
        learning_rate=0.1,
    )
    train_loss_df, heldout_loss_df = (
        model.classifier.loss_curve(model.vectors(df).where("label IS NOT NULL")).alias(
            name
        )
        for name, df in (
            ("train", specimens_df),
            ("heldout", read_distinct_readings(spark, data_dir, TARGET)),
        )
    )
    return train_loss_df.join(heldout_loss_df, "boosting_round", "left").selectExpr(
        "boosting_round",
        "train.n_rows AS n_train",
        "coalesce(heldout.n_rows, 0) AS n_heldout",
        "train.log_loss AS train_loss",
        "heldout.log_loss AS heldout_loss",
    )


def classify_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish each reading's predicted variety, confidence and class probabilities using `load_or_train_model`."""
    scored_df = load_or_train_model(spark, data_dir, model_dir).transform(
        read_distinct_readings(spark, data_dir)
    )
    variety_expr, probabilities_expr = _PREDICTION_EXPRS
    predictions_df = scored_df.selectExpr(
        *READING_KEYS, variety_expr, "confidence", probabilities_expr
    )
    return Store(spark, out_dir).write_table("predictions", predictions_df)


def lot_composition(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the predicted variety distribution for each incoming lot.

    Each specimen's latest reading is classified with the model from `load_or_train_model`.
    """
    order_cols = ["measured_at", *READING_KEYS]
    readings_df = read_table(spark, data_dir, "intake_readings").select(
        *SPECIMEN_KEYS, *order_cols, "lot_id", *SHAPE_MEASURES
    )
    scored_df = load_or_train_model(spark, data_dir, model_dir).transform(
        get_latest_per_key(readings_df, SPECIMEN_KEYS, order_cols)
    )
    shares_df = class_shares(scored_df, ["lot_id"], "predicted")
    return shares_df.withColumnsRenamed(
        {"predicted": "predicted_variety", "n_rows": "n_specimens"}
    )


def deploy_best_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the best untuned classifier and representation, refit and save the model, and classify the readings."""
    store = Store(spark, out_dir)
    best_result = deploy_best(
        specimens(spark, data_dir),
        SHAPE_FEATURES,
        store,
        grids=untuned(),
        folding=Folding(inner=0),
    )
    metadata_exprs = (
        f"{literal(best_result[name])} AS {name}"
        for name in ("representation", "classifier", "f1_mean")
    )
    scored_df = Deployment.load(store).transform(
        read_distinct_readings(spark, data_dir)
    )
    return scored_df.selectExpr(*READING_KEYS, *metadata_exprs, *_PREDICTION_EXPRS)
