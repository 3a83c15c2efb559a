"""Tests that logistic regression minimizes its objective, verified using the duality gap."""

import numpy as np
import pytest

from foldmill.learners.logistic import LogisticRegression
from foldmill.learners.training import FitSpec, Split, build_training_set
from foldmill.operators.folds import Folding
from foldmill.plans.deployment import Deployment
from foldmill.queries import models
from foldmill.queries.inputs import SHAPE_FEATURES, specimens
from tests import by_hand
from tests.awkward_tables import generate_edge_case_rows, write_table
from tests.blobs import make_blobs
from tests.helpers import to_pandas


def compute_objective_and_lower_bound(features, is_positive, weights, c, penalty):
    """Return the primal objective at `weights` (intercept first) and a dual lower bound on its minimum."""
    signed_x = (
        np.column_stack([np.ones(len(features)), features])
        * np.where(is_positive, 1, -1)[:, None]
    )
    regularization = np.abs(weights).sum() if penalty == "l1" else weights @ weights / 2
    objective = regularization + c * np.logaddexp(0, -signed_x @ weights).sum()

    # Any point gives a valid bound. Refining the non-zero weights with Newton steps only tightens it.
    refined_weights = weights.copy()
    active = weights != 0
    signs = np.sign(weights)
    for _ in range(4):
        dual = np.exp(-np.logaddexp(0, signed_x @ refined_weights))
        gradient = (signs if penalty == "l1" else refined_weights) - c * dual @ signed_x
        hessian = c * (signed_x.T * dual * (1 - dual)) @ signed_x + (
            penalty == "l2"
        ) * np.eye(len(refined_weights))
        refined_weights[active] -= np.linalg.lstsq(
            hessian[np.ix_(active, active)], gradient[active]
        )[0]
    neg_loss_grad = c * dual @ signed_x
    if penalty == "l1":
        dual = dual / max(1, np.abs(neg_loss_grad).max())
        neg_loss_grad = 0 * neg_loss_grad
    dual = np.clip(dual, 1e-300, 1 - 1e-16)
    return (
        objective,
        -c * (dual * np.log(dual) + (1 - dual) * np.log1p(-dual)).sum()
        - neg_loss_grad @ neg_loss_grad / 2,
    )


def assert_optimal(data_dir, rows, penalty):
    features, labels, class_names = by_hand.load_preprocessed_specimens(data_dir)
    for row in rows.itertuples():
        weights = np.append(row.intercept, row.weights)
        is_positive = labels == class_names.index(row.variety)
        objective, lower_bound = compute_objective_and_lower_bound(
            features, is_positive, weights, row.c, penalty
        )
        assert row.objective == pytest.approx(objective, rel=1e-10)
        assert objective <= lower_bound * 1.001


def test_l2_fit_is_optimal_and_saved_model_normalizes_probabilities(
    spark, data_dir, store
):
    rows = to_pandas(models.logistic_l2_fit(spark, data_dir, store.root), "variety")
    assert_optimal(data_dir, rows.assign(c=1.0), "l2")
    features, labels, _ = by_hand.load_preprocessed_specimens(data_dir)
    assert rows.n_positive.tolist() == np.bincount(labels).tolist()
    ovr_probs = 1 / (
        1 + np.exp(-features @ np.stack(rows.weights).T - rows.intercept.to_numpy())
    )
    scored = to_pandas(
        Deployment.load(store).transform(
            SHAPE_FEATURES.labelled(specimens(spark, data_dir))
        ),
        "specimen_id",
    )
    np.testing.assert_allclose(
        np.stack(scored.probability),
        ovr_probs / ovr_probs.sum(axis=1, keepdims=True),
        atol=1e-10,
    )


def test_l1_path_is_optimal_and_sparse(spark, data_dir):
    rows = to_pandas(models.logistic_l1_path(spark, data_dir), "c")
    assert_optimal(data_dir, rows, "l1")
    assert rows.n_nonzero.tolist() == [
        np.count_nonzero(weights) for weights in rows.weights
    ]
    assert (np.diff(rows.groupby("c").n_nonzero.sum()) > 0).all()


def test_single_class_produces_no_models(spark, tmp_path):
    write_table(
        tmp_path,
        "specimens",
        [row | {"variety": "only"} for row in generate_edge_case_rows()["specimens"]],
    )
    assert (
        models.logistic_l2_fit(spark, tmp_path).isEmpty()
        and models.logistic_l1_path(spark, tmp_path).isEmpty()
    )


def test_batched_fits_match_individual_fits_on_repartitioned_data(spark):
    data = build_training_set(make_blobs(spark), ["id"], Folding(3, 2))
    learner = LogisticRegression()
    specs = [
        FitSpec(Split(1), {"c": 1.0, "penalty": "l2"}),
        FitSpec(Split(2, 1), {"c": 0.1, "penalty": "l1"}),
    ]
    for spec, batched in zip(specs, learner.fit_all(data, specs), strict=True):
        individual = learner.fit_table(
            data.rows.where(spec.split.train).repartition(20), ["id"], 4, **spec.params
        )
        np.testing.assert_allclose(batched.objectives, individual.objectives, rtol=1e-8)
