"""Streaming jobs for classification, data quality monitoring and incremental training on labelled rows.

The source may redeliver a row at any time, so each job applies stateful deduplication on `keys`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foldmill.functions.sqltext import literal, quoted
from foldmill.learners.naive_bayes import (
    Moments,
    NaiveBayesModel,
    collect_moments,
    aggregate_moments,
)
from foldmill.operators.cleaning import CleanerModel, unpivot_with_fences
from foldmill.operators.dictionaries import Dictionary
from foldmill.operators.encoding import has_label
from foldmill.plans.deployment import Deployment
from foldmill.sources.store import Store
from foldmill.streaming import runner
from foldmill.streaming.tables import UpsertTable


@dataclass
class StreamClassifier:
    """Appends one prediction per deduplicated row to a Parquet table."""

    store: Store
    model: Deployment
    keys: Sequence[str]

    @property
    def _path(self) -> str:
        return f"{self.store.root}/streamed_predictions"

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        predictions_df = self.model.transform(stream_df.dropDuplicates(list(self.keys)))
        writer = predictions_df.writeStream.format("parquet").option("path", self._path)
        return runner.start(writer, self.store, "predictions", trigger_interval)

    def read(self) -> DataFrame:
        return self.store.spark.read.parquet(self._path)


@dataclass
class FeedMonitor:
    """Maintains counts of missing values and of outliers against the training `fences`, per group and measure."""

    store: Store
    fences: CleanerModel
    keys: Sequence[str]
    groups: Sequence[str]

    def __post_init__(self) -> None:
        self.profile = UpsertTable(
            self.store, "feed_profile", [*self.groups, "measure"]
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        selected_df = stream_df.select(
            *map(quoted, [*self.keys, *self.groups, *self.fences.columns])
        )
        profile_df = (
            unpivot_with_fences(
                selected_df.dropDuplicates(list(self.keys)),
                self.fences.rules,
                self.groups,
            )
            .groupBy(
                *self.groups,
                F.expr(f"{literal(self.fences.columns)}[series] AS measure"),
            )
            .agg(
                F.expr("count(*) AS n_readings"),
                F.expr("count_if(value IS NULL) AS n_missing"),
                F.expr("avg(value) AS mean"),
                F.expr(
                    "count_if(value < lower_fence OR value > upper_fence) AS n_outliers"
                ),
            )
        )
        writer = profile_df.writeStream.outputMode("update").foreachBatch(
            self.profile.upsert
        )
        return runner.start(writer, self.store, "feed_profile", trigger_interval)


@dataclass
class NaiveBayesUpdater:
    """Updates the `base` naive Bayes model with all labelled rows so far and publishes it after each micro-batch.

    The cleaning statistics are not refitted, and new classes are added. `store` must differ from the store
    that `base` is loaded from, since a restart has to begin from the same base model.
    """

    store: Store
    base: Deployment
    keys: Sequence[str]

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if not isinstance(self.base.classifier, NaiveBayesModel):
            raise ValueError("only a naive Bayes model can be updated")
        target_col = self.base.preprocessor.labels.target
        vectors_df = self.base.vectors(
            stream_df.where(has_label(stream_df, target_col))
        ).select(*self.keys, quoted(target_col), "features")
        moments_df = aggregate_moments(
            vectors_df.dropDuplicates(list(self.keys)), [quoted(target_col)]
        )
        writer = moments_df.writeStream.outputMode("complete").foreachBatch(
            self._publish
        )
        return runner.start(writer, self.store, "model_updates", trigger_interval)

    def _publish(self, moments_df: DataFrame, batch_id: int) -> None:
        preprocessor = self.base.preprocessor
        base_moments = zip(
            preprocessor.classes, self.base.classifier.classes, strict=True
        )
        moments_by_class = {
            class_name: [moments] for class_name, moments in base_moments if moments
        }
        for (class_name,), moments in collect_moments(moments_df).items():
            moments_by_class.setdefault(class_name, []).append(moments)
        labels = replace(
            preprocessor.labels, dictionary=Dictionary.listing(list(moments_by_class))
        )
        classifier = NaiveBayesModel(
            [
                Moments.merge(moments_by_class[class_name])
                for class_name in labels.classes
            ]
        )
        Deployment(
            replace(preprocessor, labels=labels), self.base.projection, classifier
        ).save(self.store, batch_id)
