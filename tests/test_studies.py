"""End-to-end tests for model comparisons, resuming runs, deployment and the CLI."""

import errno

import numpy as np
import pytest
from pyspark.errors import PythonException

from foldmill import cli
from foldmill.learners.forest import DecisionTree
from foldmill.learners.naive_bayes import NaiveBayes
from foldmill.operators.folds import Folding
from foldmill.plans.comparison import (
    Comparison,
    run_comparison,
    build_training_sets,
    untuned,
)
from foldmill.queries import models
from foldmill.sources.store import Store
from tests.blobs import make_blobs
from tests.by_hand import load_labelled_specimens
from tests.helpers import read_pandas, to_pandas
from tests.xlsx_files import build_workbook

LEARNERS = DecisionTree(), NaiveBayes()


@pytest.fixture(scope="module")
def data(spark):
    df = make_blobs(spark)
    return build_training_sets(
        {"Raw": df, "PCA": None, "LDA": df.limit(0)}, ["id"], Folding(3, 2)
    )


def test_resume_fits_only_incomplete_units(data, store):
    def run_new_comparison(max_units=None):
        return Comparison(
            data, Store(store.spark, store.root), LEARNERS, untuned()
        ).run(max_units)

    comparison = Comparison(data, store, LEARNERS, untuned())
    assert run_new_comparison(max_units=2) == 2
    initial_scores = comparison.scores().collect()
    assert [run_new_comparison(), run_new_comparison()] == [4, 0]
    scores = comparison.scores().collect()
    assert scores[:2] == initial_scores and [row.finished_in for row in scores] == [
        1,
        1,
        2,
        2,
        2,
        2,
    ]
    ids_by_fold = [
        to_pandas(comparison.predictions("Raw", "Decision Tree", fold)).id
        for fold in (1, 2, 3)
    ]
    assert sorted(np.concatenate(ids_by_fold)) == list(range(400))

    uninterrupted = Comparison(data, store.child("unbroken"), LEARNERS, untuned())
    uninterrupted.run()
    assert (
        uninterrupted.scores().drop("finished_in").collect()
        == comparison.scores().drop("finished_in").collect()
    )


def test_partially_written_units_are_recomputed(data, store, monkeypatch):
    comparison = Comparison(data, store, [NaiveBayes()])
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr("foldmill.plans.comparison.score_folds", lambda *_: 1 / 0)
        comparison.run()
    assert comparison.scores().isEmpty() and comparison.run() == 3
    assert (
        sum(
            comparison.predictions("Raw", "Naive Bayes", fold).count()
            for fold in (1, 2, 3)
        )
        == 400
    )


def test_resume_rejects_changed_data_or_settings(spark, data, store):
    Comparison(data, store, LEARNERS).run(max_units=0)
    for training_sets, learners, grids in [
        (
            build_training_sets(
                {"Raw": make_blobs(spark, seed=1)}, ["id"], Folding(3, 2)
            ),
            LEARNERS,
            None,
        ),
        (
            build_training_sets(
                {"Raw": make_blobs(spark)}, ["id"], Folding(3, 2, seed=1)
            ),
            LEARNERS,
            None,
        ),
        (data, LEARNERS[:1], None),
        (data, LEARNERS, untuned()),
    ]:
        with pytest.raises(ValueError, match="other data or settings"):
            Comparison(training_sets, store, learners, grids).run()


def test_comparison_records_fallbacks_and_excludes_failed_learners(data, store):
    class FailingLearner(NaiveBayes):
        name = "Broken"

        def fit_all(self, data, fits):
            raise RuntimeError("made to fail")

    comparison = Comparison(
        data,
        store,
        [DecisionTree(), FailingLearner()],
        {"Decision Tree": {"max_depth": [99]}},
    )
    (result,) = run_comparison(comparison, list("abcd"), store).collect()
    assert (result.classifier, result.num_folds, result.n_rows, result.n_features) == (
        "Decision Tree",
        3,
        400,
        8,
    )
    assert (
        to_pandas(store.read_table("fold_scores"))
        .reason.str.contains("max_depth")
        .all()
    )
    failures = [
        (unit["classifier"], unit["fold"], unit["reason"])
        for unit in store.read_json("failed_folds")
    ]
    assert failures == [
        ("Broken", fold, "RuntimeError: made to fail") for fold in (1, 2, 3)
    ]


@pytest.mark.parametrize("in_a_task", [False, True])
def test_disk_full_aborts_run_and_retry_scores_all_folds(
    data, store, monkeypatch, in_a_task
):
    def raise_disk_full(*_):
        raise OSError(errno.ENOSPC, "No space left on device")

    def raise_disk_full_in_task(*_):
        data["Raw"].rows.mapInArrow(raise_disk_full, "id long").collect()

    comparison = Comparison(data, store, [NaiveBayes()])
    with monkeypatch.context() as patched, pytest.raises(
        (OSError, PythonException), match="No space left"
    ):
        patched.setattr(
            NaiveBayes,
            "fit_all",
            raise_disk_full_in_task if in_a_task else raise_disk_full,
        )
        comparison.run()
    assert (
        comparison.run() == 3
        and comparison.scores().count() == 3
        and not comparison.failures()
    )


CLASSIFICATION_JOBS = (
    models.random_forest_classify,
    models.boosted_trees_classify,
    models.deploy_best_classifier,
)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Output store for the `finished` jobs run on the sample tables, with one directory named after each job."""
    return Store(spark, tmp_path_factory.mktemp("outputs"))


def accuracy(predictions, data_dir):
    ground_truth = (
        read_pandas(data_dir, "intake_readings")
        .dropna(subset="variety")
        .drop_duplicates("reading_id")
    )
    joined = ground_truth.merge(predictions, on="reading_id")
    return (joined.variety == joined.predicted_variety).mean()


def test_cli_generates_predictions_from_workbook(spark, tmp_path):
    rng = np.random.default_rng(0)
    rows = [
        [rng.normal(8 * (i % 2)), rng.normal(), "ab"[i % 3 == 0], 10 * (i % 2)]
        for i in range(60)
    ]
    (tmp_path / "grains.xlsx").write_bytes(
        build_workbook([["Size (mm.)", "Noise", "Tray", "Class"], *rows])
    )
    source_path = str(tmp_path / "grains.xlsx")
    fast_args = ["--classifiers", "Naive Bayes", "--folds", "2"]

    cli.main(
        [
            "study",
            source_path,
            f"{tmp_path}/study",
            *fast_args,
            "--blank",
            "Noise",
            "0.35",
            "1",
        ]
    )
    cli.main(["resume", f"{tmp_path}/study", *fast_args])
    study = Store(spark, tmp_path / "study")
    assert study.read_table("features").columns == [
        "file_name",
        "sheet_row",
        "Size (mm.)",
        "Tray_b",
        "label",
    ]
    assert study.read_json("best_model")["f1_mean"] == 1 and study.versions(
        "results_summary"
    ) == [1, 2]
    assert to_pandas(study.read_table("roc_auc")).auc.count() == 6

    cli.main(["deploy", source_path, f"{tmp_path}/model", *fast_args])
    cli.main(
        ["classify", source_path, f"{tmp_path}/scored", "--model", f"{tmp_path}/model"]
    )
    predictions = to_pandas(Store(spark, tmp_path / "scored").read_table("predictions"))
    assert len(predictions) == 60 and predictions.predicted.equals(predictions.Class)
