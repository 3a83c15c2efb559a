"""Tests for metrics and reports against worked examples, and for the error bounds of approximate ROC curves."""

import numpy as np
import pyarrow as pa
import pytest

from foldmill.functions.arrow import matrix_to_list_array
from foldmill.functions.frames import create_local_df
from foldmill.operators import metrics, reports, roc
from foldmill.operators.ranks import LargeGroups
from foldmill.queries import evaluation, evaluation_sql, reporting
from tests.awkward_tables import write_table
from tests.helpers import assert_same_rows, run_sql, to_pandas


def test_weighted_metrics_weight_classes_by_support(spark):
    df = create_local_df(
        spark,
        zip([0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 0, 1], strict=True),
        "label int, prediction int",
    )
    assert tuple(metrics.weighted_metrics(df, []).first()) == pytest.approx(
        (6, 1 / 2, 4 / 9, 1 / 2, 7 / 15)
    )


def test_tied_scores_share_one_roc_point_and_missing_class_has_null_auc(spark):
    cases = [(1, 0.9), (1, 0.6), (0, 0.6), (1, 0.4), (0, 0.2), (0, 0.1)]
    df = create_local_df(
        spark,
        [(label, [0.5, p, 0.0]) for label, p in cases],
        "label int, probability array<double>",
    )
    steps = roc.roc_steps(df, [])
    assert roc.curve_points(steps, []).where("class_id = 1").count() == 6
    auc_df = roc.class_auc(steps, [])
    assert [row.auc for row in sorted(auc_df.collect())] == [
        0.5,
        pytest.approx(5 / 6),
        None,
    ]
    assert tuple(roc.macro_auc(auc_df, []).first()) == pytest.approx((6, 2, 2 / 3))


def test_results_are_rounded_before_best_model_selection(spark):
    scores = [
        ("LDA", "Naive Bayes", 0.12345),
        ("PCA", "Random Forest", 0.12336),
        ("Raw", "Naive Bayes", 0.00015),
    ]
    schema = "representation string, classifier string, fold int, " + ", ".join(
        f"{m} double" for m in metrics.METRICS
    )
    results = reports.build_results_table(
        create_local_df(
            spark, [(*model, 1, *[f1] * 4) for *model, f1 in scores], schema
        ),
        [],
    )
    assert [(row.f1_mean, row.f1_std) for row in sorted(results.collect())] == [
        (0.1234, None)
    ] * 2 + [(0.0001, None)]
    assert reports.select_best_models(results, []).first()[:2] == (
        "PCA",
        "Random Forest",
    )


@pytest.fixture(scope="module")
def crowded(spark):
    """Return scores for three models: widely distributed, clustered within 1e-9 of 1.0, and mostly tied."""
    rng = np.random.default_rng(2)
    labels = rng.choice(3, 12_000, p=[0.9, 0.0995, 0.0005])
    base_scores = 1 / (
        1 + np.exp(-rng.normal(size=(12_000, 3)) - (labels[:, None] == np.arange(3)))
    )
    scores = np.concatenate(
        [base_scores, 1 - (1 - base_scores) * 1e-9, (base_scores * 3).round() / 3]
    )
    columns = {
        "model": np.repeat([0, 1, 2], 12_000),
        "label": np.tile(labels, 3),
        "probability": matrix_to_list_array(scores),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(5)


def test_roc_curves_are_independent_of_range_slicing(crowded):
    unsliced, sliced = (
        roc.curve_points(roc.roc_steps(crowded, ["model"], large_groups), ["model"])
        for large_groups in (None, LargeGroups.find(crowded, ["model"], max_rows=5_000))
    )
    assert_same_rows(sliced.toArrow(), unsliced.toArrow(), tolerance=0)


def assert_curves_are_close(exact, approx, keys):
    exact, approx = (
        dict(list(pdf.groupby([*keys, "class_id"]))) for pdf in (exact, approx)
    )
    assert exact.keys() == approx.keys()
    for curve_key, points in approx.items():
        rates = points[["fpr", "tpr"]].to_numpy()
        assert points.point.tolist() == list(range(len(points))) and len(points) <= 500
        assert (
            rates[0].tolist() == [0, 0]
            and rates[-1].tolist() == [1, 1]
            and (np.diff(rates, axis=0) >= 0).all()
        )
        distances = np.abs(
            exact[curve_key][["fpr", "tpr"]].to_numpy()[:, None] - rates
        ).max(axis=2)
        assert max(distances.min(axis=0).max(), distances.min(axis=1).max()) <= 0.0025


def test_sketches_stay_within_error_bounds_for_clustered_scores(crowded):
    steps = roc.roc_steps(crowded, ["model"])
    sketches = roc.sketched_steps(crowded, ["model"])
    assert sketches.count() <= 9 * 2 * roc.SKETCH_POINTS
    exact_auc = roc.class_auc(steps, ["model"]).toArrow()
    assert_same_rows(
        roc.class_auc(sketches, ["model"]).toArrow(), exact_auc, tolerance=0.005
    )
    approx_points = to_pandas(roc.downsample_curve_points(sketches, ["model"]), "point")
    assert_curves_are_close(
        to_pandas(roc.curve_points(steps, ["model"])), approx_points, ["model"]
    )


def test_approx_roc_and_auc_are_close_to_exact_results(spark, data_dir):
    exact = to_pandas(
        evaluation.roc_curves(spark, data_dir), "false_positives", "true_positives"
    )
    assert_curves_are_close(
        exact,
        to_pandas(evaluation.approx_roc_curves(spark, data_dir), "point"),
        evaluation.MODEL,
    )
    aucs = {
        key: np.trapezoid(points.tpr, points.fpr)
        for key, points in exact.groupby([*evaluation.MODEL, "class_id"])
    }
    for row in evaluation.approx_class_auc(spark, data_dir).collect():
        assert row.auc == (
            pytest.approx(aucs.pop(row[:4]), abs=0.005)
            if row.positives and row.negatives
            else None
        )
    assert not aucs


def test_rejected_predictions_and_conflicting_runs_are_published(
    spark, awkward_dir, store
):
    validated = to_pandas(
        evaluation.validate_probabilities(spark, awkward_dir, store.root)
    )
    assert validated.status.nunique() == 7
    rejected = to_pandas(store.read_table("rejected_predictions"))
    assert sorted(rejected.status) == sorted(
        validated[validated.probability.isna()].status
    )

    reported_run_ids = set(
        to_pandas(reporting.metric_pivot(spark, awkward_dir, store.root)).run_id
    )
    assert (
        set(to_pandas(store.read_table("conflicting_cells")).run_id)
        == set(range(8)) - reported_run_ids
        == {0, 1, 2}
    )


def test_best_fold_report_publishes_roc_curves_and_rejected_predictions(
    spark, awkward_dir, store
):
    report = evaluation.best_fold_roc_report(spark, awkward_dir, store.root)
    assert_same_rows(
        store.read_table("roc_curves").toArrow(),
        run_sql(awkward_dir, evaluation_sql.BEST_FOLD_ROC_CURVES),
    )
    cols = [*evaluation.FOLD_KEYS, "row_id", "status"]
    best_folds = evaluation.best_fold_rows(spark, awkward_dir).select(
        *evaluation.FOLD_KEYS
    )
    evaluation.validate_probabilities(spark, awkward_dir, store.child("all").root)
    expected = (
        store.child("all")
        .read_table("rejected_predictions")
        .join(best_folds, evaluation.FOLD_KEYS, "left_semi")
    )
    assert_same_rows(
        store.read_table("rejected_predictions").select(cols).toArrow(),
        expected.select(cols).toArrow(),
    )
    assert not report.isEmpty() and not expected.isEmpty()


def test_roc_coverage_reports_reason_for_each_missing_curve(spark, tmp_path, caplog):
    probs = [0.4, 0.3, 0.3]
    cases = {
        "no_best_fold": (1, [(0, None, probs)]),
        "unknown_study": (2, [(0, 0, probs), (1, 1, probs)]),
        "no_probabilities": (1, [(0, 0, None), (1, 1, [])]),
        "all_rejected": (1, [(0, 0, None), (1, 1, [0.5])]),
        "missing_classes": (1, [(0, 0, probs), (1, 1, probs), (2, 2, None)]),
        "ok": (
            1,
            [(0, 0, [0.8, 0.1, 0.1]), (1, None, probs), (2, 0, probs), (-1, 0, probs)],
        ),
    }
    predictions = [
        {
            "study_id": study_id,
            "representation": "Raw",
            "classifier": status,
            "fold": 3,
            "row_id": row_id,
        }
        | dict(zip(["label", "prediction", "probability"], row, strict=True))
        for status, (study_id, rows) in cases.items()
        for row_id, row in enumerate(rows)
    ]
    write_table(tmp_path, "heldout_predictions", predictions * 2, n_files=1)
    write_table(
        tmp_path,
        "studies",
        [{"study_id": 1, "n_classes": 3, "class_names": list("abc")}],
        n_files=1,
    )
    assert {
        row.classifier: row[3:]
        for row in evaluation.roc_coverage_report(spark, tmp_path).collect()
    } == {
        "no_best_fold": (None, 0, 0, 0, "no_best_fold"),
        "unknown_study": (3, 2, 0, 0, "unknown_study"),
        "no_probabilities": (3, 2, 0, 0, "no_probabilities"),
        "all_rejected": (3, 2, 0, 0, "all_rejected"),
        "missing_classes": (3, 3, 2, 2, "missing_classes"),
        "ok": (3, 4, 3, 3, "ok"),
    }
    assert (
        "no ROC curve (no_probabilities)" in caplog.text
        and "missing_classes" not in caplog.text
    )
    points = evaluation.best_fold_roc_curves(spark, tmp_path).where(
        "classifier = 'ok' AND class_name = 'a'"
    )
    assert sorted(points.select("fpr", "tpr", "threshold").collect()) == [
        (0, 0, None),
        (0, 1, 0.8),
        (1, 1, 0.4),
    ]
