"""Streaming jobs that process all available data in their source table and then stop.

Rerunning a job with the same `out_dir` processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldmill.operators.cleaning import Cleaner
from foldmill.operators.reports import MODEL_KEYS
from foldmill.plans.deployment import Deployment
from foldmill.queries.evaluation import STUDY_KEYS
from foldmill.queries.inputs import READING_KEYS, specimens
from foldmill.queries.models import naive_bayes_parameters, load_or_train_model
from foldmill.queries.reporting import RUN_KEYS
from foldmill.sources.lab import (
    MEASURES,
    SHAPE_MEASURES,
    SHEET_LAYOUT,
    TARGET,
    table_path,
)
from foldmill.sources.store import Store
from foldmill.streaming.readings import FeedMonitor, NaiveBayesUpdater, StreamClassifier
from foldmill.streaming.runner import read_stream
from foldmill.streaming.scores import FoldScorer, ResultsAggregator
from foldmill.streaming.workbooks import WorkbookLoader

# Cap the files per micro-batch so that a restart during a backlog reprocesses little data.
FILES_PER_BATCH = 1_000


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table_name), FILES_PER_BATCH)


def stream_ingest_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each new workbook's rows exactly once and return the per-file ingestion ledger."""
    loader = WorkbookLoader(
        Store(spark, out_dir), SHEET_LAYOUT, TARGET, ["workbook_id"]
    )
    loader.start(
        _read_table_stream(spark, data_dir, "workbooks").select(
            "workbook_id", "file_name", "content"
        )
    ).awaitTermination()
    return loader.ledger.read()


def stream_classify_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify each reading once with the model from `load_or_train_model`, even if it is late or duplicated."""
    passthrough_cols = [*READING_KEYS, "specimen_id", "measured_at"]
    classifier = StreamClassifier(
        Store(spark, out_dir),
        load_or_train_model(spark, data_dir, model_dir),
        READING_KEYS,
    )
    classifier.start(
        _read_table_stream(spark, data_dir, "intake_readings").select(
            *passthrough_cols, *SHAPE_MEASURES
        )
    ).awaitTermination()
    return classifier.read().selectExpr(
        *passthrough_cols, "predicted AS predicted_variety", "confidence"
    )


def stream_intake_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile nulls, means and outliers against the training fences per day, station and measure to detect drift."""
    cleaner_model = Cleaner(MEASURES, clip=True).fit(specimens(spark, data_dir))
    monitor = FeedMonitor(
        Store(spark, out_dir), cleaner_model, READING_KEYS, ["measured_day", "station"]
    )
    readings_df = _read_table_stream(spark, data_dir, "intake_readings").withColumn(
        "measured_day", F.to_date("measured_at")
    )
    monitor.start(readings_df).awaitTermination()
    return monitor.profile.read()


def stream_naive_bayes_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the naive Bayes model with labelled readings and return its parameters."""
    store = Store(spark, out_dir).child("updated")
    updater = NaiveBayesUpdater(
        store, load_or_train_model(spark, data_dir, model_dir), READING_KEYS
    )
    updater.start(
        _read_table_stream(spark, data_dir, "intake_readings")
    ).awaitTermination()
    return naive_bayes_parameters(spark, Deployment.load(store))


def stream_fold_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return each model's fold metrics from the prediction log."""
    scorer = FoldScorer(Store(spark, out_dir), STUDY_KEYS)
    scorer.start(
        _read_table_stream(spark, data_dir, "heldout_predictions")
    ).awaitTermination()
    return scorer.scores.read()


def stream_results_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert and return each model's mean scores and best fold as folds are logged, retried or retracted."""
    aggregator = ResultsAggregator(Store(spark, out_dir), RUN_KEYS)
    aggregator.start(
        _read_table_stream(spark, data_dir, "fold_scores")
    ).awaitTermination()
    return aggregator.results.read().select(
        *RUN_KEYS, *MODEL_KEYS, "num_folds", "f1_mean", "accuracy_mean", "best_fold"
    )
