"""Report on past comparison runs from the log of fold scores.

For a retried fold, only the latest attempt is used, and only if that attempt succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldmill.operators import reports
from foldmill.sources.lab import read_table
from foldmill.sources.store import Store

RUN_KEYS = ["run_id"]


def _read_successful_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_successful(
        reports.get_latest_attempts(
            read_table(spark, data_dir, "fold_scores"), RUN_KEYS
        )
    )


def _build_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.build_results_table(
        _read_successful_folds(spark, data_dir), RUN_KEYS
    )


def publish_results_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a CSV with each model's best fold and the mean and standard deviation of its four metrics."""
    return Store(spark, out_dir).write_csv(
        "results_summary", _build_results(spark, data_dir)
    )


def publish_comparison_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a CSV with each run's mean accuracy and F1 by classifier and representation."""
    comparison_df = reports.comparison_table(_build_results(spark, data_dir), RUN_KEYS)
    return Store(spark, out_dir).write_csv("comparison_table", comparison_df)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best model by mean F1 rounded to four decimals; ties go to the model evaluated first."""
    return reports.select_best_models(_build_results(spark, data_dir), RUN_KEYS)


def metric_pivot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot fold accuracy and F1 by representation; runs with retried folds are reported as conflicts instead."""
    pivot_df, conflicts_df = reports.metric_pivot(
        read_table(spark, data_dir, "fold_scores"), RUN_KEYS
    )
    Store(spark, out_dir).write_table("conflicting_cells", conflicts_df)
    return pivot_df


def representation_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's F1 change on PCA and LDA relative to Raw, paired by fold across all runs."""
    return reports.representation_gain(
        _read_successful_folds(spark, data_dir), RUN_KEYS
    )


def best_params_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each hyperparameter value was selected, to help narrow future search grids."""
    return reports.parameter_frequency(_read_successful_folds(spark, data_dir))
