"""Resumable modelling stage that evaluates every classifier on every representation and publishes reports.

A unit of work is one representation, classifier and outer fold. A model's units are fitted together
to share scans. Predictions are written first and scores last, so the scores act as the commit
marker: a unit is complete if and only if its scores can be read.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.functions.columns import position_in
from foldmill.functions.frames import create_local_df, union_all
from foldmill.functions.jobs import (
    MAX_CONCURRENT_JOBS,
    cached,
    map_concurrently,
    run_concurrently,
)
from foldmill.functions.sqltext import literal
from foldmill.learners.base import Learner
from foldmill.learners.catalog import STANDARD_LEARNERS
from foldmill.learners.selection import Grid, heldout_predictions, nested_cv
from foldmill.learners.training import TrainingSet, build_training_set
from foldmill.operators import reports, roc
from foldmill.operators.folds import Folding, plan_folds
from foldmill.operators.probabilities import roc_coverage
from foldmill.operators.reports import MODEL_KEYS
from foldmill.plans.validation import score_folds
from foldmill.sources.scratch import shuffles_released
from foldmill.sources.store import Store

log = logging.getLogger(__name__)

# Cap on total rows across concurrent grid searches, since each has its own scratch tables. Two are always allowed.
MAX_SEARCH_ROWS = 1_000_000

_FOLD_RESULT_TYPES = {
    "representation": "string",
    "classifier": "string",
    "fold": "int",
    "n_test": "long",
    "accuracy": "double",
    "weighted_precision": "double",
    "weighted_recall": "double",
    "weighted_f1": "double",
    "inner_f1": "double",
    "params": "string",
    "status": "string",
    "reason": "string",
    "finished_in": "int",
}


def build_training_sets(
    representations: Mapping[str, DataFrame | None],
    keys: Sequence[str],
    fold_config: Folding = Folding(),
) -> dict[str, TrainingSet]:
    """Build training sets with shared folds for representations of the same rows, skipping missing or empty ones."""
    non_empty = {
        name: df
        for name, df in representations.items()
        if df is not None and not df.isEmpty()
    }
    for name in representations.keys() - non_empty.keys():
        log.warning("skipping the representation %s, which has no rows", name)
    if not non_empty:
        raise ValueError("no representation has any rows")
    first_df = next(iter(non_empty.values()))
    folds = plan_folds(first_df, keys, "label", fold_config)
    training_sets = map_concurrently(
        first_df.sparkSession,
        lambda df: build_training_set(df, keys, fold_config, folds=folds),
        non_empty.values(),
    )
    if len({data.n_rows for data in training_sets}) > 1:
        raise ValueError("the representations do not hold the same rows")
    return dict(zip(non_empty, training_sets, strict=True))


@dataclass(frozen=True)
class Comparison:
    """Nested cross-validation of `learners` on each training set in `data`, checkpointed to `progress`.

    `grids` overrides the standard parameter grid by learner name; an empty grid uses the default parameters.
    """

    data: Mapping[str, TrainingSet]
    progress: Store
    learners: Sequence[Learner] = STANDARD_LEARNERS
    grids: Mapping[str, Grid] | None = None

    def __post_init__(self) -> None:
        if len({learner.name for learner in self.learners}) < len(self.learners):
            raise ValueError("the learners must have different names")

    def run(self, max_units: int | None = None) -> int:
        """Fit the units not completed by a previous run, up to `max_units` if given.

        Returns the number of units attempted. Fails if the checkpoint was created with different data or settings.
        """
        run_number = self._register_start()
        completed = {
            (unit["representation"], unit["classifier"], unit["fold"])
            for unit in self._units()
        }
        pending = [
            (name, learner, fold)
            for name, learner in self._models()
            for fold in self.data[name].outer_folds
            if (name, learner.name, fold) not in completed
        ][:max_units]

        def fit_pending(model: tuple[str, Learner]) -> None:
            if folds := [
                fold for *unit_model, fold in pending if tuple(unit_model) == model
            ]:
                self._fit(*model, folds, run_number)

        map_concurrently(
            self.progress.spark, fit_pending, self._models(), self._models_at_once()
        )
        return len(pending)

    def scores(self) -> DataFrame:
        """Return one row per scored unit with its metrics, parameters and run number (`finished_in`)."""
        units = [
            unit | {"params": json.dumps(unit["params"])}
            for unit in self._units()
            if unit["scored"]
        ]
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in _FOLD_RESULT_TYPES.items()
        )
        return create_local_df(
            self.progress.spark,
            [[unit[name] for name in _FOLD_RESULT_TYPES] for unit in units],
            schema,
        )

    def failures(self) -> list[dict]:
        """Return the units that could not be fitted even with default parameters, each with its `reason`."""
        failed = (unit for unit in self._units() if not unit["scored"])
        return [
            {name: unit[name] for name in (*MODEL_KEYS, "fold", "reason")}
            for unit in failed
        ]

    def predictions(self, representation: str, classifier: str, fold: int) -> DataFrame:
        """Load the held-out predictions of one scored unit."""
        store = self._store_of(representation, classifier)
        (version,) = (
            unit["predictions"]
            for unit in _load_fold_results(store)
            if unit["fold"] == fold
        )
        key_exprs = (
            f"{literal(representation)} AS representation",
            f"{literal(classifier)} AS classifier",
        )
        return (
            store.read_table("predictions", [version])
            .where(f"fold = {fold}")
            .selectExpr(*key_exprs, "*")
        )

    def grid(self, learner: Learner) -> Grid:
        return (self.grids or {}).get(learner.name, learner.grid)

    def _models(self) -> list[tuple[str, Learner]]:
        return [(name, learner) for name in self.data for learner in self.learners]

    def _models_at_once(self) -> int:
        if not any(map(self.grid, self.learners)):
            return MAX_CONCURRENT_JOBS
        n_rows = max((data.n_rows for data in self.data.values()), default=1)
        return min(MAX_CONCURRENT_JOBS, max(2, MAX_SEARCH_ROWS // n_rows))

    def _store_of(self, representation: str, classifier: str) -> Store:
        model_index = [(name, learner.name) for name, learner in self._models()].index(
            (representation, classifier)
        )
        return self.progress.child(
            re.sub(
                r"\W+", "_", f"{model_index + 1:02d} {representation} {classifier}"
            ).lower()
        )

    def _units(self) -> list[dict]:
        return [
            unit
            for name, learner in self._models()
            for unit in _load_fold_results(self._store_of(name, learner.name))
        ]

    def _register_start(self) -> int:
        """Validate and record this run's data fingerprints and learner settings, and return the run number."""
        fingerprints = map_concurrently(
            self.progress.spark, TrainingSet.fingerprint, self.data.values()
        )
        manifest = {
            "data": list(zip(self.data, fingerprints, strict=True)),
            "learners": [
                [learner.signature(), repr(sorted(self.grid(learner).items()))]
                for learner in self.learners
            ],
        }
        previous_runs = self.progress.versions("starts")
        if previous_runs and self.progress.read_json("starts") != json.loads(
            json.dumps(manifest)
        ):
            raise ValueError(
                f"{self.progress.root} holds a comparison of other data or settings"
            )
        self.progress.write_json("starts", manifest)
        return len(previous_runs) + 1

    def _fit(
        self,
        representation: str,
        learner: Learner,
        folds: Sequence[int],
        run_number: int,
    ) -> None:
        data = self.data[representation]
        store = self._store_of(representation, learner.name)
        failure_reasons = dict.fromkeys(folds, "the fold has no test rows")
        fitted = nested_cv(
            learner,
            data,
            self.grid(learner),
            folds,
            on_left_out=failure_reasons.__setitem__,
        )
        heldout_df = heldout_predictions(data, fitted)
        with shuffles_released(data.spark):
            predictions = store.write_table("predictions", heldout_df)
        scores = {
            score.fold: asdict(score) for score in score_folds(predictions, fitted)
        }
        common_fields = {
            "representation": representation,
            "classifier": learner.name,
            "predictions": store.versions("predictions")[-1],
            "finished_in": run_number,
        }
        outcomes = (
            scores.get(fold, {"fold": fold, "reason": failure_reasons[fold]})
            for fold in folds
        )
        units = [
            {**common_fields, **outcome, "scored": outcome["fold"] in scores}
            for outcome in outcomes
        ]
        store.write_json("scores", units)
        log.info(
            "scored %d of %d folds of %s on %s",
            len(scores),
            len(folds),
            learner.name,
            representation,
        )


def _load_fold_results(store: Store) -> list[dict]:
    return [
        unit
        for version in store.versions("scores")
        for unit in store.read_json("scores", version)
    ]


def untuned(learners: Sequence[Learner] = STANDARD_LEARNERS) -> dict[str, Grid]:
    """Return empty parameter grids so that every learner uses its defaults."""
    return {learner.name: {} for learner in learners}


def publish_results(comparison: Comparison, store: Store) -> DataFrame:
    """Publish `fold_scores`, `failed_folds`, `comparison_table`, `best_model` and the returned `results_summary`.

    These tables have a few rows per model, so each is written as a single sorted file.
    """
    sort_exprs = [
        position_in("representation", list(comparison.data)),
        position_in("classifier", [learner.name for learner in comparison.learners]),
    ]
    scores = comparison.scores().coalesce(1)
    results = store.write_csv(
        "results_summary", reports.build_results_table(scores, []).orderBy(*sort_exprs)
    )
    pivot = reports.comparison_table(results.coalesce(1), [], list(comparison.data))
    *_, best_model = run_concurrently(
        store.spark,
        lambda: store.write_csv("fold_scores", scores.orderBy(*sort_exprs, "fold")),
        lambda: store.write_csv("comparison_table", pivot.orderBy("classifier")),
        lambda: store.write_json("failed_folds", comparison.failures()),
        lambda: reports.select_best_models(results, []).first().asDict(),
    )
    store.write_json("best_model", best_model)
    log.info("best model: %s", best_model)
    return results


def publish_best_fold_roc(
    comparison: Comparison, results: DataFrame, classes: Sequence, store: Store
) -> None:
    """Publish per-class `roc_curves` and `roc_auc`, with class names, for the best fold of each model in `results`.

    `roc_coverage` records why a model is missing curves, e.g. its classifier does not output probabilities.
    """
    best_fold_dfs = [
        comparison.predictions(*model)
        for model in results.select(*MODEL_KEYS, "best_fold").collect()
    ]
    if not best_fold_dfs:
        return
    class_name = F.expr(f"{literal([str(name) for name in classes])}[class_id]")
    predictions = union_all(best_fold_dfs)
    coverage = store.write_csv(
        "roc_coverage",
        roc_coverage(
            predictions.withColumn("n_classes", F.lit(len(classes))), MODEL_KEYS
        ),
    )
    for model in coverage.where("n_curves = 0").collect():
        log.warning(
            "%s on %s gets no ROC curve: %s",
            model.classifier,
            model.representation,
            model.status,
        )
    with cached(roc.roc_steps(predictions, MODEL_KEYS)) as steps:
        store.write_table(
            "roc_curves",
            roc.curve_points(steps, MODEL_KEYS).withColumn("class_name", class_name),
        )
        auc_df = roc.with_macro_auc(roc.class_auc(steps, MODEL_KEYS), MODEL_KEYS)
        store.write_csv("roc_auc", auc_df.withColumn("class_name", class_name))


def run_comparison(
    comparison: Comparison, classes: Sequence, store: Store
) -> DataFrame:
    """Run a comparison to completion, publish its reports, and return the results with row and feature counts."""
    comparison.run()
    results = publish_results(comparison, store)
    publish_best_fold_roc(comparison, results, classes, store)
    shapes = literal(
        {name: [data.n_rows, data.n_features] for name, data in comparison.data.items()}
    )
    return results.selectExpr(
        "*",
        f"{shapes}[representation][0] AS n_rows",
        f"CAST({shapes}[representation][1] AS INT) AS n_features",
    )
