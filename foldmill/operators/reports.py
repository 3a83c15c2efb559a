"""Summaries, rankings and pivots of per-fold scores.

Score tables have `representation`, `classifier`, `fold` and the four metrics. `run_keys` lists the
columns that identify a comparison run, and is empty if the table holds a single run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldmill.functions.columns import position_in, deterministic_sum, round_half_even
from foldmill.operators.metrics import METRICS

MODEL_KEYS = ("representation", "classifier")

# Model evaluation order. Ties are broken in favor of the earlier entry.
REPRESENTATIONS = ("Raw", "PCA", "LDA")
CLASSIFIERS = (
    "Logistic Regression",
    "Decision Tree",
    "Random Forest",
    "Gradient Boosting",
    "Naive Bayes",
)

# Summary columns are named `<prefix>_mean` and `<prefix>_std`, in this order.
SUMMARY_PREFIXES = {
    "f1": "weighted_f1",
    "accuracy": "accuracy",
    "precision": "weighted_precision",
    "recall": "weighted_recall",
}

# F1 scores computed from predictions tie if they differ by no more than floating-point noise.
F1_TOLERANCE = 1e-12


def get_latest_attempts(attempt_log: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Deduplicate a log containing retries and duplicates, keeping the highest `attempt` per fold."""
    fold_keys = [*run_keys, *MODEL_KEYS, "fold"]
    return attempt_log.groupBy(*fold_keys).agg(
        *(
            F.max_by(name, "attempt").alias(name)
            for name in attempt_log.columns
            if name not in fold_keys
        )
    )


def filter_successful(scores: DataFrame) -> DataFrame:
    """Keep rows where all four metrics are in [0, 1]."""
    return scores.where(" AND ".join(f"{name} BETWEEN 0 AND 1" for name in METRICS))


def _mark_best_fold_candidates(
    scores: DataFrame, group_keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Add `_contender`: the fold number if its F1 is within `tolerance` of the model's maximum, otherwise null."""
    max_f1 = F.max("weighted_f1").over(Window.partitionBy(*group_keys))
    return scores.withColumn(
        "_contender", F.when(max_f1 - F.col("weighted_f1") <= tolerance, F.col("fold"))
    )


def select_best_folds(
    scores: DataFrame, run_keys: Sequence[str], tolerance: float = F1_TOLERANCE
) -> DataFrame:
    """Return each model's highest-F1 `fold` and its `fold_f1`, breaking ties by lowest fold number."""
    group_keys = [*run_keys, *MODEL_KEYS]
    return (
        _mark_best_fold_candidates(scores, group_keys, tolerance)
        .groupBy(*group_keys)
        .agg(
            F.min("_contender").alias("fold"),
            F.min_by("weighted_f1", "_contender").alias("fold_f1"),
        )
    )


def summarize_folds(
    scores: DataFrame, run_keys: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Compute each metric's mean and sample standard deviation, the fold count and the best fold per model."""
    group_keys = [*run_keys, *MODEL_KEYS]
    agg_exprs = []
    for prefix, metric in SUMMARY_PREFIXES.items():
        agg_exprs.append(
            (deterministic_sum(F.col(metric)) / F.count("*")).alias(f"{prefix}_mean")
        )
        agg_exprs.append(F.stddev_samp(metric).alias(f"{prefix}_std"))
    return (
        _mark_best_fold_candidates(scores, group_keys, tolerance)
        .groupBy(*group_keys)
        .agg(
            *agg_exprs,
            F.count("*").cast("int").alias("num_folds"),
            F.min("_contender").alias("best_fold"),
            F.min_by("weighted_f1", "_contender").alias("best_fold_f1"),
        )
    )


def build_results_table(scores: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Build the fold summary for publishing, with scores rounded to four decimal places."""
    summary = summarize_folds(scores, run_keys)
    score_cols = [
        name
        for name, dtype in summary.dtypes
        if dtype == "double" and name not in run_keys
    ]
    return summary.withColumns(
        {name: round_half_even(F.col(name)) for name in score_cols}
    )


def select_best_models(results: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Return the model with the highest mean F1 per run, breaking ties by evaluation order."""
    sort_key = F.struct(
        -F.col("f1_mean"),
        position_in("representation", REPRESENTATIONS),
        "representation",
        position_in("classifier", CLASSIFIERS),
        "classifier",
    )
    output_struct = F.struct(
        *MODEL_KEYS, "f1_mean", "f1_std", "accuracy_mean", "accuracy_std"
    )
    return (
        results.groupBy(*run_keys)
        .agg(F.min_by(output_struct, sort_key).alias("best"))
        .select(*run_keys, "best.*")
    )


def _pivot_value(value_col: str, representation: str):
    return F.when(F.col("representation") == representation, F.col(value_col))


def comparison_table(
    results: DataFrame,
    run_keys: Sequence[str],
    representations: Sequence[str] = REPRESENTATIONS,
) -> DataFrame:
    """Pivot mean accuracy and mean F1 by representation, with one row per run and classifier."""
    pivot_exprs = (
        round_half_even(F.avg(_pivot_value(f"{prefix}_mean", name))).alias(
            f"{prefix}_{name.lower()}"
        )
        for prefix in ("accuracy", "f1")
        for name in sorted(representations)
    )
    return (
        results.where(F.col("representation").isin(*representations))
        .groupBy(*run_keys, "classifier")
        .agg(*pivot_exprs)
    )


def metric_pivot(
    attempt_log: DataFrame,
    run_keys: Sequence[str],
    metrics: Sequence[str] = ("accuracy", "weighted_f1"),
) -> tuple[DataFrame, DataFrame]:
    """Pivot fold metrics by representation, returning the pivot and the folds with multiple attempts.

    A run with any such conflict is excluded from the pivot entirely to avoid reporting an arbitrary value.
    """
    fold_metrics = (
        attempt_log.where(F.col("representation").isin(*REPRESENTATIONS))
        .groupBy(*run_keys, *MODEL_KEYS, "fold")
        .agg(
            F.min("attempt").alias("first_attempt"),
            F.max("attempt").alias("last_attempt"),
            *(
                F.max(F.when(F.col(name).between(0, 1), F.col(name))).alias(name)
                for name in metrics
            ),
        )
    )
    conflicts = fold_metrics.where("first_attempt < last_attempt").drop(*metrics)
    pivot = (
        fold_metrics.unpivot(
            [*run_keys, *MODEL_KEYS, "fold"], list(metrics), "metric", "value"
        )
        .groupBy(*run_keys, "classifier", "fold", "metric")
        .agg(
            *(
                F.max(_pivot_value("value", name)).alias(name.lower())
                for name in sorted(REPRESENTATIONS)
            )
        )
    )
    return (
        pivot.join(conflicts.select(*run_keys).distinct(), list(run_keys), "left_anti"),
        conflicts,
    )


def representation_gain(
    scores: DataFrame,
    run_keys: Sequence[str],
    baseline: str = "Raw",
    alternatives: Sequence[str] = ("PCA", "LDA"),
) -> DataFrame:
    """Summarize each classifier's F1 gain over the baseline for each alternative representation, paired by fold."""
    gain_structs = (
        F.struct(
            F.lit(name).alias("representation"),
            (
                F.max(_pivot_value("weighted_f1", name))
                - F.max(_pivot_value("weighted_f1", baseline))
            ).alias("gain"),
        )
        for name in alternatives
    )
    fold_gains = scores.groupBy(*run_keys, "classifier", "fold").agg(
        F.array(*gain_structs).alias("gains")
    )
    return (
        fold_gains.select("classifier", F.inline("gains"))
        .where("gain IS NOT NULL")
        .groupBy(*MODEL_KEYS)
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("gain").alias("mean_gain"),
            F.stddev_samp("gain").alias("std_gain"),
            F.expr("count_if(gain > 0) AS wins"),
            F.expr("count_if(gain = 0) AS ties"),
            F.expr("count_if(gain < 0) AS losses"),
        )
    )


def parameter_frequency(scores: DataFrame) -> DataFrame:
    """Count the folds that selected each hyperparameter value in `best_params`, and compute their mean F1."""
    exploded_df = scores.select(
        *MODEL_KEYS, "weighted_f1", F.inline(F.array_distinct("best_params"))
    )
    value_counts = (
        exploded_df.where("name IS NOT NULL AND setting IS NOT NULL")
        .groupBy(*MODEL_KEYS, F.col("name").alias("parameter"), "setting")
        .agg(F.count("*").alias("n_folds"), F.avg("weighted_f1").alias("f1_mean"))
    )
    # Use a join instead of a window: continuous parameters can have as many distinct values as there are folds.
    totals = value_counts.groupBy(*MODEL_KEYS, "parameter").agg(
        F.sum("n_folds").alias("n_total")
    )
    return value_counts.join(totals, [*MODEL_KEYS, "parameter"]).select(
        *MODEL_KEYS,
        "parameter",
        "setting",
        "n_folds",
        F.expr("n_folds / n_total AS share"),
        "f1_mean",
    )
