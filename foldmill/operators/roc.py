"""One-vs-rest ROC curves and AUC, computed exactly or approximated with quantile sketches.

Inputs have a `label` and a valid `probability` array; there is one curve per `keys` and class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldmill.functions.sqltext import literal
from foldmill.operators.probabilities import explode_one_vs_rest
from foldmill.operators.ranks import LargeGroups, running_totals

# The error in an approximate TPR or FPR is at most 1 / (2 * SKETCH_POINTS) + 1 / SKETCH_ACCURACY,
# which is under 0.0023 for any score distribution. The AUC error is at most twice that.
SKETCH_POINTS = 240
SKETCH_ACCURACY = 5_000


def roc_steps(
    predictions: DataFrame, keys: Sequence[str], large: LargeGroups | None = None
) -> DataFrame:
    """Count positives and negatives at each distinct score of each curve, and cumulatively at or above it.

    Large curves are ranked across multiple tasks. Pass `large` if it can be computed from a cheaper table.
    """
    return _cumulative_counts(
        explode_one_vs_rest(predictions, keys),
        [*keys, "class_id"],
        large or LargeGroups.find(predictions, keys),
    )


def _cumulative_counts(
    scores: DataFrame,
    curve_keys: Sequence[str],
    large: LargeGroups | None = None,
    weight: str = "1",
) -> DataFrame:
    measures = {
        "pos": F.expr(f"is_positive * {weight}"),
        "neg": F.expr(f"(1 - is_positive) * {weight}"),
    }
    return running_totals(
        scores, curve_keys, "score", measures, descending=True, large=large
    )


def curve_points(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all ROC points, including the origin, for curves with both positives and negatives."""
    point_sql = "struct(pos_running AS true_positives, neg_running AS false_positives, score AS threshold)"
    origin_sql = "struct(0L AS true_positives, 0L AS false_positives, CAST(NULL AS DOUBLE) AS threshold)"
    is_first = "pos = pos_running AND neg = neg_running"
    points = steps.where("pos_total > 0 AND neg_total > 0").selectExpr(
        "*",
        f"inline(IF({is_first}, array({origin_sql}, {point_sql}), array({point_sql})))",
    )
    return points.select(
        *keys,
        "class_id",
        "true_positives",
        "false_positives",
        "threshold",
        F.expr("true_positives / pos_total AS tpr"),
        F.expr("false_positives / neg_total AS fpr"),
    )


def class_auc(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `positives`, `negatives` and trapezoidal `auc` per curve. `auc` is null if either count is 0."""
    # Count positive-negative pairs as doubles, since the count can overflow a long.
    auc_sql = "try_divide(sum(neg * (pos_running - 0.5D * pos)), CAST(sum(pos) AS DOUBLE) * sum(neg))"
    return steps.groupBy(*keys, "class_id").agg(
        F.expr("CAST(round(sum(pos)) AS BIGINT) AS positives"),
        F.expr("CAST(round(sum(neg)) AS BIGINT) AS negatives"),
        F.expr(f"IF({auc_sql} > 1, 1, {auc_sql}) AS auc"),
    )


def macro_auc(auc_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean of the non-null AUCs from `class_auc`, with `n_rows` and `n_defined`."""
    return auc_df.groupBy(*keys).agg(
        F.max(F.col("positives") + F.col("negatives")).alias("n_rows"),
        F.count("auc").cast("int").alias("n_defined"),
        F.avg("auc").alias("macro_auc"),
    )


def with_macro_auc(auc_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the group's `macro_auc` to each per-class AUC row."""
    return auc_df.withColumn("macro_auc", F.avg("auc").over(Window.partitionBy(*keys)))


def sketched_steps(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate `roc_steps` without ranking all scores. Counts are returned as doubles.

    A curve's positives and negatives are each replaced by evenly spaced quantiles of equal weight, so only
    mergeable sketches are shuffled.
    """
    curve_keys = [*keys, "class_id"]
    quantile_levels = literal(
        [(point + 0.5) / SKETCH_POINTS for point in range(SKETCH_POINTS)]
    )
    weighted_quantiles = (
        explode_one_vs_rest(predictions, keys)
        .groupBy(*curve_keys, "is_positive")
        .agg(
            F.expr(
                f"percentile_approx(score, {quantile_levels}, {SKETCH_ACCURACY}) AS score"
            ),
            F.expr(f"count(*) / {SKETCH_POINTS} AS weight"),
        )
        .withColumn("score", F.explode("score"))
    )
    return _cumulative_counts(weighted_quantiles, curve_keys, weight="weight")


def downsample_curve_points(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Downsample each curve to under 500 indexed points by rounding TPR and FPR to multiples of 1 / SKETCH_POINTS."""
    select_exprs = []
    for prefix in "pos", "neg":
        current, previous = (
            f"rint(try_divide({count}, {prefix}_total) * {SKETCH_POINTS})"
            for count in (f"{prefix}_running", f"{prefix}_running - {prefix}")
        )
        select_exprs += [
            f"{current} - {previous} AS {prefix}",
            f"{current} AS {prefix}_running",
            f"{SKETCH_POINTS} AS {prefix}_total",
        ]
    quantized_steps = steps.selectExpr(*keys, "class_id", "score", *select_exprs).where(
        "pos + neg > 0"
    )
    curve_window = Window.partitionBy(*keys, "class_id").orderBy(
        F.col("true_positives") + F.col("false_positives")
    )
    return curve_points(quantized_steps, keys).select(
        *keys,
        "class_id",
        (F.row_number().over(curve_window) - 1).alias("point"),
        "fpr",
        "tpr",
    )
