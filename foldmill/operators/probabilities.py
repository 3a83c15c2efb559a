"""Validate, explode and score class probability arrays.

Inputs have an integer `label` and a `probability` array with one entry per class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.functions.frames import entries

# Probabilities are clipped to this lower bound to keep the log loss finite.
MIN_PROBABILITY = 1e-16

_HAS_VALID_LABEL = "label >= 0 AND label < n_classes"
_HAS_VALID_LENGTH = (
    "(size(probability) = n_classes OR n_classes = 2 AND size(probability) > 0)"
)
# NaN sorts above every number, so it fails the upper bound.
_HAS_VALID_VALUES = (
    "forall(slice(probability, 1, greatest(n_classes, 0)), p -> p >= 0 AND p <= 1)"
)

_REPAIRED_PROBABILITY = """
    CASE WHEN size(probability) = n_classes THEN probability
         WHEN size(probability) = 1 THEN array(1 - probability[0], probability[0])
         ELSE slice(probability, 1, 2) END"""

_STATUS = f"""
    CASE WHEN n_classes IS NULL THEN 'unknown_study'
         WHEN ({_HAS_VALID_LABEL}) IS NOT TRUE THEN 'bad_label'
         WHEN probability IS NULL OR size(probability) = 0 THEN 'no_scores'
         WHEN NOT {_HAS_VALID_LENGTH} THEN 'bad_width'
         WHEN {_HAS_VALID_VALUES} IS NOT TRUE THEN 'bad_value'
         WHEN size(probability) != n_classes THEN 'adjusted'
         ELSE 'ok' END"""
_IS_VALID = f"({_HAS_VALID_LABEL} AND {_HAS_VALID_LENGTH} AND {_HAS_VALID_VALUES})"


def check_probabilities(predictions: DataFrame) -> DataFrame:
    """Validate each probability array against the row's `n_classes` (null if unknown) and add a `status`.

    With two classes, a single entry p becomes [1 - p, p] and a longer array is truncated to two
    entries. These rows are marked 'adjusted', and other valid rows 'ok'. Arrays are never
    renormalized. Any other status is a rejection reason, and the array is set to null.
    """
    probability_expr = f"IF({_IS_VALID}, {_REPAIRED_PROBABILITY}, NULL)"
    return predictions.withColumns(
        {"status": F.expr(_STATUS), "probability": F.expr(probability_expr)}
    )


def filter_valid(predictions: DataFrame) -> DataFrame:
    """Return the rows that `check_probabilities` accepts, with their probability arrays repaired."""
    return predictions.where(_IS_VALID).withColumn(
        "probability", F.expr(_REPAIRED_PROBABILITY)
    )


def filter_invalid(predictions: DataFrame) -> DataFrame:
    """Return the rows that `check_probabilities` rejects, with the reason in `status` and other columns unchanged."""
    return predictions.where(f"{_IS_VALID} IS NOT TRUE").withColumn(
        "status", F.expr(_STATUS)
    )


def roc_coverage(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `n_rows`, `n_accepted` and `n_curves` per group, with a `status` explaining any missing ROC curves.

    A class has a curve if the accepted rows include both positive and negative examples of it.
    """
    label_counts = predictions.groupBy(
        *keys, F.expr(f"IF({_IS_VALID}, label, NULL) AS accepted_label")
    ).agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(size(probability) > 0) AS n_lists"),
        F.expr("max(n_classes) AS k"),
    )
    counts = label_counts.groupBy(*keys).agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(IF(accepted_label IS NULL, 0, n)) AS n_accepted"),
        F.expr(
            "int(IF(count(accepted_label) > 1, count(accepted_label), 0)) AS n_curves"
        ),
        F.expr("sum(n_lists) AS n_lists"),
        F.expr("max(k) AS n_classes"),
    )
    status = """
        CASE WHEN n_classes IS NULL THEN 'unknown_study'
             WHEN n_lists = 0 THEN 'no_probabilities'
             WHEN n_accepted = 0 THEN 'all_rejected'
             WHEN n_curves < n_classes THEN 'missing_classes'
             ELSE 'ok' END"""
    return counts.withColumn("status", F.expr(status)).drop("n_lists", "n_classes")


def explode_one_vs_rest(predictions: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per prediction and `class_id`, with that class's `score` and a 0/1 `is_positive` flag."""
    scores = entries(predictions, "probability", "class_id", "score")
    return scores.select(
        *keep_cols,
        "class_id",
        F.expr("CAST(label = class_id AS INT) AS is_positive"),
        "score",
    )


def log_loss(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n_rows` and the mean negative log probability of the true class per group."""
    loss = -F.log(
        F.greatest(F.get("probability", F.col("label")), F.lit(MIN_PROBABILITY))
    )
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.avg(loss).alias("log_loss")
    )
