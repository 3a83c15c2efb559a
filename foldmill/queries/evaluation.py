"""Evaluate every model of every study from the log of held-out predictions.

Retried writes leave duplicate rows in the log, so every job here deduplicates them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldmill.functions.jobs import run_concurrently
from foldmill.operators import metrics, probabilities, reports, roc
from foldmill.operators.encoding import decode_label
from foldmill.operators.ranks import LargeGroups
from foldmill.sources.files import checkpointed
from foldmill.sources.lab import read_table
from foldmill.sources.store import Store

log = logging.getLogger(__name__)

STUDY_KEYS = ["study_id"]
MODEL = [*STUDY_KEYS, *reports.MODEL_KEYS]
FOLD_KEYS = [*MODEL, "fold"]


def _read_distinct_predictions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read deduplicated predictions with the model keys, `row_id` and `columns`. Duplicates are exact copies."""
    return (
        read_table(spark, data_dir, "heldout_predictions")
        .select(*MODEL, "row_id", *columns)
        .distinct()
    )


def _read_scorable_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_scorable(
        _read_distinct_predictions(spark, data_dir, "fold", "label", "prediction")
    )


def _read_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "studies").select(
        *STUDY_KEYS, "n_classes", "class_names"
    )


def _read_predictions_with_n_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df = _read_distinct_predictions(
        spark, data_dir, "fold", "label", "probability"
    )
    return predictions_df.join(
        _read_studies(spark, data_dir).drop("class_names"), STUDY_KEYS, "left"
    )


def _read_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return probabilities.filter_valid(_read_predictions_with_n_classes(spark, data_dir))


def _find_large_groups(
    spark: SparkSession, data_dir: str, keys: list[str]
) -> LargeGroups:
    """Find large ROC groups from the log's key columns alone; duplicates and invalid rows have little effect."""
    return LargeGroups.find(read_table(spark, data_dir, "heldout_predictions"), keys)


def _roc_steps(spark: SparkSession, data_dir: str, keys: list[str]) -> DataFrame:
    return roc.roc_steps(
        _read_valid_predictions(spark, data_dir),
        keys,
        _find_large_groups(spark, data_dir, keys),
    )


def _sketched_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.sketched_steps(_read_valid_predictions(spark, data_dir), MODEL)


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 per model and fold."""
    return metrics.weighted_metrics(
        _read_scorable_predictions(spark, data_dir), FOLD_KEYS
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and class across folds, to show which classes are misclassified."""
    return metrics.class_report(_read_scorable_predictions(spark, data_dir), MODEL)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, both as counts and normalized by true class."""
    return metrics.confusion_matrix(_read_scorable_predictions(spark, data_dir), MODEL)


def summarize_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's unrounded cross-validation summary directly from its predictions."""
    return reports.summarize_folds(
        fold_metrics(spark, data_dir), STUDY_KEYS, reports.F1_TOLERANCE
    )


def best_fold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows of each model's best fold, with that fold's F1."""
    best_folds_df = reports.select_best_folds(fold_metrics(spark, data_dir), STUDY_KEYS)
    predictions_df = metrics.filter_scorable(
        read_table(spark, data_dir, "heldout_predictions")
    ).join(best_folds_df, FOLD_KEYS)
    return predictions_df.select(
        *MODEL, "row_id", "fold", "label", "prediction", "fold_f1"
    ).dropDuplicates([*MODEL, "row_id"])


def label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode true and predicted labels to class names, using the code if a study's dictionary is missing or stale."""
    predictions_df = _read_distinct_predictions(
        spark, data_dir, "label", "prediction"
    ).join(_read_studies(spark, data_dir), STUDY_KEYS, "left")
    decoded_columns = (
        decode_label(column).alias(f"{column}_name")
        for column in ("label", "prediction")
    )
    return predictions_df.select(*MODEL, "row_id", *decoded_columns)


def validate_probabilities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each probability array with its validation status, repaired where possible. Quarantine rejected rows."""
    predictions_df = _read_predictions_with_n_classes(spark, data_dir)
    Store(spark, out_dir).write_table(
        "rejected_predictions", probabilities.filter_invalid(predictions_df)
    )
    return probabilities.check_probabilities(predictions_df).select(
        *MODEL, "row_id", "status", "probability"
    )


def one_vs_rest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid prediction into one row per class, with a binary label and a score."""
    scores_df = probabilities.explode_one_vs_rest(
        _read_valid_predictions(spark, data_dir), [*FOLD_KEYS, "row_id"]
    )
    return scores_df.select(
        *MODEL, "row_id", "class_id", "fold", "is_positive", "score"
    )


def fold_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute multiclass log loss per model and fold, to evaluate probabilities rather than just predicted classes."""
    return probabilities.log_loss(_read_valid_predictions(spark, data_dir), FOLD_KEYS)


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full one-vs-rest ROC curve per model and class, across all folds."""
    return roc.curve_points(_roc_steps(spark, data_dir, MODEL), MODEL)


def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model, fold and class."""
    return roc.class_auc(_roc_steps(spark, data_dir, FOLD_KEYS), FOLD_KEYS)


def macro_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's macro AUC: the unweighted mean of its per-class AUCs, with all folds pooled."""
    return roc.macro_auc(
        roc.class_auc(_roc_steps(spark, data_dir, MODEL), MODEL), MODEL
    )


def approx_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's per-class AUC to within 0.005, using sketches instead of ranks."""
    return roc.class_auc(_sketched_steps(spark, data_dir), MODEL)


def approx_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each ROC curve to a few hundred points for plotting, with rates accurate to within 0.0025."""
    return roc.downsample_curve_points(_sketched_steps(spark, data_dir), MODEL)


def _best_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(
        reports.select_best_folds(fold_metrics(spark, data_dir), STUDY_KEYS).select(
            *FOLD_KEYS
        )
    )


def _best_fold_steps(
    spark: SparkSession, data_dir: str, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return each model's class names with its `best_fold`, and that fold's ROC steps. Quarantine rejected rows."""
    best_folds_df, large_groups = run_concurrently(
        spark,
        lambda: _best_folds(spark, data_dir),
        lambda: _find_large_groups(spark, data_dir, MODEL),
    )
    predictions_df = checkpointed(
        _read_predictions_with_n_classes(spark, data_dir).join(
            best_folds_df, FOLD_KEYS, "left_semi"
        )
    )
    steps_df, _ = run_concurrently(
        spark,
        lambda: checkpointed(
            roc.roc_steps(
                probabilities.filter_valid(predictions_df), MODEL, large_groups
            )
        ),
        lambda: store.write_table(
            "rejected_predictions", probabilities.filter_invalid(predictions_df)
        ),
    )
    classes_df = (
        best_folds_df.join(
            _read_studies(spark, data_dir).where("n_classes > 0"), STUDY_KEYS
        )
        .withColumn("class_id", F.expr("explode(sequence(0, n_classes - 1))"))
        .select(
            *MODEL,
            "class_id",
            decode_label("class_id").alias("class_name"),
            F.expr("fold AS best_fold"),
        )
    )
    return classes_df, steps_df


def _curve_points_with_class_names(
    classes_df: DataFrame, steps_df: DataFrame
) -> DataFrame:
    return classes_df.join(roc.curve_points(steps_df, MODEL), [*MODEL, "class_id"])


def best_fold_roc_curves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all ROC points, with class names, for each model's best fold. Quarantine that fold's rejected rows."""
    return _curve_points_with_class_names(
        *_best_fold_steps(spark, data_dir, Store(spark, out_dir))
    )


def best_fold_roc_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return per-class AUC, with class names, for each model's best fold. Write its curves and rejected rows."""
    store = Store(spark, out_dir)
    classes_df, steps_df = _best_fold_steps(spark, data_dir, store)
    store.write_table(
        "roc_curves", _curve_points_with_class_names(classes_df, steps_df)
    )
    auc_df = classes_df.join(
        roc.class_auc(steps_df, MODEL), [*MODEL, "class_id"], "left"
    )
    return roc.with_macro_auc(auc_df.fillna(0, ["positives", "negatives"]), MODEL)


def roc_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each logged model's best fold has ROC curves and, if not, why. Warn about models with none."""
    predictions_df = _read_predictions_with_n_classes(spark, data_dir).join(
        _best_folds(spark, data_dir), FOLD_KEYS, "left_semi"
    )
    coverage_df = probabilities.roc_coverage(
        predictions_df, FOLD_KEYS
    ).withColumnRenamed("fold", "best_fold")
    models_df = (
        read_table(spark, data_dir, "heldout_predictions").select(*MODEL).distinct()
    )
    defaults = {"n_rows": 0, "n_accepted": 0, "n_curves": 0, "status": "no_best_fold"}
    report_df = checkpointed(
        models_df.join(coverage_df, MODEL, "left").fillna(defaults)
    )
    reasons_df = (
        report_df.where("n_curves = 0")
        .groupBy("status")
        .agg(F.count("*"), F.min(F.concat_ws(" / ", *MODEL)))
    )
    for status, n_models, example in sorted(reasons_df.collect()):
        log.warning(
            "%d models get no ROC curve (%s), such as %s", n_models, status, example
        )
    return report_df
