"""One-vs-rest logistic regression with an L1 or L2 penalty that includes the intercept.

Each class minimizes `penalty(w) + c * sum(log(1 + exp(-y * w.x)))` by proximal Newton steps (Lee,
Sun and Saunders, 2014). One scan computes the loss, gradient and Hessian for every class of every
fit, so a full grid search needs about as many scans as a single binary model. The Hessian is quadratic in
the feature count; above roughly 200 features, use MLlib's logistic regression through `SparkMLLearner`.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from foldmill.functions.arrow import MatrixFunction
from foldmill.functions.sequences import chunks, group_indices_by
from foldmill.learners.base import Classifier, CompactClassifier, Learner, softmax
from foldmill.learners.blocks import Block, sum_over_blocks, tally, tally_test_rows
from foldmill.learners.training import FitSpec, Split, TrainingSet
from foldmill.sources.store import Store

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1_000
# A model has converged when the expected decrease of its next step is below this fraction of its objective.
TOLERANCE = 1e-5
# Backtracking line search: accept a step that achieves this fraction of its expected decrease, otherwise halve it.
SUFFICIENT_DECREASE = 0.01
# Maximum number of values that a task returns per scan and processes per batch, respectively.
MAX_SCAN_VALUES = 2_000_000
MAX_BATCH_VALUES = 200_000


@dataclass(eq=False)
class LogisticModel(CompactClassifier):
    """One binary model per class, with the probabilities normalized to sum to 1."""

    kind = "logistic"
    intercepts: np.ndarray
    weights: np.ndarray
    objectives: np.ndarray

    def predictor(self) -> MatrixFunction:
        intercepts = self.intercepts
        weights = self.weights

        def predict_proba(features: np.ndarray) -> np.ndarray:
            return softmax(
                -np.logaddexp(0, -(weights @ features.T + intercepts[:, None]))
            ).T

        return predict_proba

    def to_dict(self, store: Store) -> dict:
        return {
            name: getattr(self, name).tolist()
            for name in ("intercepts", "weights", "objectives")
        }

    @classmethod
    def from_dict(cls, saved: dict, store: Store) -> LogisticModel:
        return cls(**{name: np.array(values) for name, values in saved.items()})


class LogisticRegression(Learner):
    """Logistic regression with inverse regularization strength `c` and an 'l1' or 'l2' `penalty`."""

    name = "Logistic Regression"
    defaults = {"c": 1.0, "penalty": "l2"}
    # Default hyperparameter grid.
    grid = {"c": [0.1, 1.0, 10.0], "penalty": ["l1", "l2"]}

    def check(self, params: Mapping[str, object]) -> None:
        super().check(params)
        if params["penalty"] not in ("l1", "l2") or not 0 < params["c"] < np.inf:
            raise ValueError("c must be positive and the penalty 'l1' or 'l2'")

    def fit_all(self, data: TrainingSet, fits: Sequence[FitSpec]) -> list[Classifier]:
        fit_size = data.n_classes * (data.n_features + 1) ** 2
        return [
            model
            for batch in chunks(fits, MAX_SCAN_VALUES // fit_size)
            for model in _fit_one_vs_rest(data, batch)
        ]

    def confusions(self, data: TrainingSet, fits: Sequence[FitSpec]) -> DataFrame:
        models = [
            (model.intercepts, model.weights) for model in self.fit_all(data, fits)
        ]
        by_split = group_indices_by(fits, lambda fit: fit.split)

        def score(fit_indices: list[int], test: Block):
            for fit_idx in fit_indices:
                intercepts, weights = models[fit_idx]
                yield tally(
                    fit_idx,
                    test.labels,
                    np.argmax(test.features @ weights.T + intercepts, axis=1),
                )

        return tally_test_rows(
            data,
            {
                split: partial(score, fit_indices)
                for split, fit_indices in by_split.items()
            },
        )


def _fit_one_vs_rest(data: TrainingSet, fits: Sequence[FitSpec]) -> list[LogisticModel]:
    """Solve one binary problem per class and fit, excluding each from further iterations once it converges."""
    n_classes = data.n_classes
    splits = [fit.split for fit in fits for _ in range(n_classes)]
    classes = np.tile(np.arange(n_classes), len(fits))
    c = np.repeat([float(fit.params["c"]) for fit in fits], n_classes)
    is_l1 = np.repeat([fit.params["penalty"] == "l1" for fit in fits], n_classes)

    best_weights = np.zeros((len(c), data.n_features + 1))
    step = np.zeros_like(best_weights)
    expected_decrease = np.zeros(len(c))
    objective = np.full(len(c), np.inf)
    active = np.arange(len(c))
    for _ in range(MAX_ITERATIONS):
        trial = best_weights[active] + step[active]
        loss, gradient, hessian = _compute_loss_and_derivatives(
            data, [splits[i] for i in active], classes[active], trial
        )
        trial_objective = c[active] * loss + _penalty(trial, is_l1[active])
        improved = (
            trial_objective
            <= objective[active] - SUFFICIENT_DECREASE * expected_decrease[active]
        )
        accepted = active[improved]
        rejected = active[~improved]
        best_weights[accepted], objective[accepted] = (
            trial[improved],
            trial_objective[improved],
        )
        step[accepted], expected_decrease[accepted] = _newton_step(
            trial[improved],
            c[accepted, None] * gradient[improved],
            c[accepted, None, None] * hessian[improved],
            is_l1[accepted],
        )
        step[rejected] /= 2
        expected_decrease[rejected] /= 2
        active = active[expected_decrease[active] > TOLERANCE * objective[active]]
        if not len(active):
            break
    else:
        log.warning(
            "%d binary models did not converge in %d iterations",
            len(active),
            MAX_ITERATIONS,
        )
    solutions = zip(
        np.split(best_weights, len(fits)), np.split(objective, len(fits)), strict=True
    )
    return [
        LogisticModel(weights[:, 0], weights[:, 1:], objectives)
        for weights, objectives in solutions
    ]


def _penalty(weights: np.ndarray, is_l1: np.ndarray) -> np.ndarray:
    return np.where(
        is_l1, np.abs(weights).sum(axis=1), 0.5 * np.square(weights).sum(axis=1)
    )


def _compute_loss_and_derivatives(
    data: TrainingSet, splits: Sequence[Split], classes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the loss, gradient and Hessian of each binary problem over its training rows."""
    n_weights = weights.shape[1]
    triu_indices = np.triu_indices(n_weights)
    n_sums = 1 + n_weights + len(triu_indices[0])
    by_split = group_indices_by(splits, lambda split: split)

    def aggregate_block(block: Block) -> np.ndarray:
        sums = np.zeros((len(weights), n_sums))
        for batch in chunks(block, MAX_BATCH_VALUES // n_sums):
            design = np.column_stack([np.ones(len(batch)), batch.features])
            products = design.take(triu_indices[0], axis=1) * design.take(
                triu_indices[1], axis=1
            )
            for split, indices in by_split.items():
                train_mask, _ = split.masks(batch.fold, batch.inner_folds)
                train_rows = design[train_mask]
                signs = np.where(
                    classes[indices, None] == batch.labels[train_mask], 1.0, -1.0
                )
                margins = signs * (weights[indices] @ train_rows.T)
                odds = np.exp(-np.abs(margins))
                max_prob = 1 / (1 + odds)
                min_prob = odds * max_prob
                sums[indices, 0] -= (np.log(max_prob) + np.minimum(margins, 0)).sum(
                    axis=1
                )
                sums[indices, 1 : 1 + n_weights] -= (
                    signs * np.where(margins > 0, min_prob, max_prob)
                ) @ train_rows
                sums[indices, 1 + n_weights :] += (min_prob * max_prob) @ products[
                    train_mask
                ]
        return sums

    sums = sum_over_blocks(data, aggregate_block).reshape(len(weights), n_sums)
    hessian = np.empty((len(weights), n_weights, n_weights))
    hessian[:, triu_indices[0], triu_indices[1]] = hessian[
        :, triu_indices[1], triu_indices[0]
    ] = sums[:, 1 + n_weights :]
    return sums[:, 0], sums[:, 1 : 1 + n_weights], hessian


def _newton_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, is_l1: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the step that minimizes each penalized quadratic approximation, and its expected objective decrease."""
    identity = np.eye(weights.shape[1])
    step = -_solve_batched(hessian + identity, gradient + weights)
    if is_l1.any():
        # A small ridge term keeps the systems nonsingular when features are collinear.
        damped_hessian = (
            hessian[is_l1] + 1e-12 * (1 + np.abs(hessian[is_l1])) * identity
        )
        x0 = weights[is_l1]
        step[is_l1] = (
            _solve_lasso(
                damped_hessian, gradient[is_l1] - np.matvec(damped_hessian, x0), x0
            )
            - x0
        )
    slope = np.vecdot(gradient, step)
    return step, _penalty(weights, is_l1) - _penalty(weights + step, is_l1) - slope


def _solve_lasso(hessian: np.ndarray, linear: np.ndarray, x0: np.ndarray) -> np.ndarray:
    """Minimize `x @ hessian @ x / 2 + linear @ x + ||x||_1` for a batch of small problems with an active-set method.

    Each iteration solves for the non-zero coefficients with their signs fixed. A coefficient that would change
    sign leaves the active set; if none would, the zero coefficient with the largest absolute gradient enters it.
    """
    result, identity = x0.copy(), np.eye(x0.shape[1])
    unsolved = np.arange(len(x0))
    x = x0
    signs = np.sign(x0)
    for _ in range(10 * len(identity)):
        active = signs != 0
        system = np.where(active[:, :, None] & active[:, None, :], hessian, identity)
        target = _solve_batched(system, -(linear + signs) * active) * active
        crosses_zero = target * signs < 0
        max_steps = np.divide(x, x - target, out=np.ones_like(x), where=crosses_zero)
        step_size = max_steps.min(axis=1, keepdims=True)
        signs = np.where(crosses_zero & (max_steps == step_size), 0.0, signs)
        x = np.where(signs != 0, x + step_size * (target - x), 0.0)
        result[unsolved] = x

        gradient = np.matvec(hessian, x) + linear
        inactive_abs_gradient = np.where(signs == 0, np.abs(gradient), 0.0)
        blocked = crosses_zero.any(axis=1)
        to_expand = np.flatnonzero(
            ~blocked & (inactive_abs_gradient.max(axis=1) > 1 + 1e-7)
        )
        entering = inactive_abs_gradient[to_expand].argmax(axis=1)
        signs[to_expand, entering] = -np.sign(gradient[to_expand, entering])
        pending = np.union1d(to_expand, np.flatnonzero(blocked))
        if not len(pending):
            break
        unsolved = unsolved[pending]
        x = x[pending]
        signs = signs[pending]
        hessian = hessian[pending]
        linear = linear[pending]
    return result


def _solve_batched(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.linalg.solve(matrices, vectors[..., None])[..., 0]
