"""Incrementally update score tables as predictions and fold scores are logged.

The streaming state holds pre-aggregated counts; each micro-batch recomputes only the affected rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foldmill.functions.jobs import cached
from foldmill.operators.metrics import METRICS, filter_scorable, weighted_metrics
from foldmill.operators.reports import (
    MODEL_KEYS,
    get_latest_attempts,
    filter_successful,
    summarize_folds,
)
from foldmill.sources.store import Store
from foldmill.streaming import runner
from foldmill.streaming.tables import UpsertTable


@dataclass
class FoldScorer:
    """Maintains the `scores` table of metrics per model and fold from a log of held-out predictions."""

    store: Store
    run: Sequence[str]

    def __post_init__(self) -> None:
        self._fold = [*self.run, *MODEL_KEYS, "fold"]
        self._cells = UpsertTable(
            self.store, "confusion_cells", [*self._fold, "label", "prediction"]
        )
        self.scores = UpsertTable(self.store, "fold_metrics", self._fold)

    def start(
        self, predictions_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        confusion_df = (
            filter_scorable(
                predictions_df.select(*self._cells.keys, "row_id", "logged_at")
            )
            .dropDuplicates([*self.run, *MODEL_KEYS, "row_id"])
            .groupBy(*self._cells.keys)
            .agg(F.count("*").alias("n_rows"), F.max("logged_at").alias("logged_at"))
        )
        writer = confusion_df.writeStream.outputMode("update").foreachBatch(
            self._rescore
        )
        return runner.start(writer, self.store, "fold_metrics", trigger_interval)

    def _rescore(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = self._cells.upsert(batch_df, batch_id)
        confusion_df = self._cells.read(matching=upserted_df.select(*self._fold))
        last_logged_df = confusion_df.groupBy(*self._fold).agg(
            F.max("logged_at").alias("last_logged_at")
        )
        self.scores.upsert(
            weighted_metrics(confusion_df, self._fold, weight="n_rows").join(
                last_logged_df, self._fold
            ),
            batch_id,
        )


@dataclass
class ResultsAggregator:
    """Maintains the `results` table of per-model summaries from a fold score log that may contain retries.

    Each fold uses its highest-numbered attempt, regardless of arrival order. If that attempt failed, the fold
    is excluded, and a model with no remaining folds is deleted. The streaming state holds each model's distinct
    attempts, so a micro-batch summarizes the affected models without reading any others.
    """

    store: Store
    run: Sequence[str]

    def __post_init__(self) -> None:
        self._model = [*self.run, *MODEL_KEYS]
        self.results = UpsertTable(self.store, "results", self._model)

    def start(
        self, fold_scores_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        models_df = fold_scores_df.groupBy(*self._model).agg(
            F.collect_set(F.struct("fold", "attempt", *METRICS)).alias("attempts")
        )
        writer = models_df.writeStream.outputMode("update").foreachBatch(
            self._summarize
        )
        return runner.start(writer, self.store, "results", trigger_interval)

    def _summarize(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as models_df:
            folds_df = get_latest_attempts(
                models_df.select(*self._model, F.inline("attempts")), self.run
            )
            changes_df = models_df.drop("attempts").join(
                summarize_folds(filter_successful(folds_df), self.run),
                self._model,
                "left",
            )
            self.results.upsert(
                changes_df, batch_id, removed=F.col("num_folds").isNull()
            )
