"""Classification metrics for any number of models and folds in one job.

Inputs have integer `label` and `prediction` columns, and `keys` are the grouping columns.
Counts are aggregated map-side, so a very large group shuffles no more data than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldmill.functions.columns import ratio_or_zero, deterministic_sum

METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def filter_scorable(predictions: DataFrame) -> DataFrame:
    """Return the rows whose label and prediction are both non-null and non-negative."""
    return predictions.where("label >= 0 AND prediction >= 0")


def confusion_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `n_rows` for each observed (label, prediction) pair per group."""
    return predictions.groupBy(*keys, "label", "prediction").agg(
        F.count("*").alias("n_rows")
    )


def confusion_matrix(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the confusion counts with each cell's fraction of the total for its true label."""
    label_total = F.sum("n_rows").over(Window.partitionBy(*keys, "label"))
    return confusion_counts(predictions, keys).withColumn(
        "share_of_label", F.col("n_rows") / label_total
    )


def class_report(
    predictions: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute counts, precision, recall and F1 for each observed class. Undefined ratios are 0.

    `weight` names an optional column of frequency weights.
    """
    row_weight = weight or "1L"
    stack_expr = (
        f"stack(2, label, {row_weight}, 0L, IF(label = prediction, {row_weight}, 0L), prediction, 0L, {row_weight}, 0L) "
        "AS (class_id, support, n_predicted, n_correct)"
    )
    counts = (
        predictions.select(*keys, F.expr(stack_expr))
        .groupBy(*keys, "class_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("support", "n_predicted", "n_correct")
            )
        )
    )
    support = F.col("support")
    predicted = F.col("n_predicted")
    correct = F.col("n_correct")
    return counts.withColumns(
        {
            "class_precision": ratio_or_zero(correct, predicted),
            "class_recall": ratio_or_zero(correct, support),
            "class_f1": ratio_or_zero(2 * correct, support + predicted),
        }
    )


def weighted_metrics(
    predictions: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute `n_rows`, accuracy and support-weighted precision, recall and F1 per group."""
    n_rows = F.sum("support")
    accuracy = F.sum("n_correct") / n_rows

    def weighted_mean(metric_col: str) -> Column:
        return deterministic_sum(F.col("support") * F.col(metric_col)) / n_rows

    return (
        class_report(predictions, keys, weight)
        .groupBy(*keys)
        .agg(
            n_rows.alias("n_rows"),
            accuracy.alias("accuracy"),
            weighted_mean("class_precision").alias("weighted_precision"),
            # Support-weighted recall equals accuracy, because support is also the denominator of recall.
            accuracy.alias("weighted_recall"),
            weighted_mean("class_f1").alias("weighted_f1"),
        )
    )
