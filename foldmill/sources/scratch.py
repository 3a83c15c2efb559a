"""Materialize intermediate tables in shared storage, with shuffle file cleanup and explicit deletion."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from foldmill.sources import files

SCOPE_FOLDER = "foldmill.scratch.scope"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchStore:
    """Writes intermediate results as Parquet under `spark.checkpoint.dir`, where they outlive any executor.

    A written table also tells Spark its true size, and lets a join against an aggregate split hot keys.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders = files.TempFolderManager(spark)
        self._paths: dict[DataFrame, str] = {}
        self._root = spark.sparkContext.getLocalProperty(
            SCOPE_FOLDER
        ) or files.get_checkpoint_dir(spark)

    def folder(self) -> str:
        """Return a new directory path that is accessible to all executors."""
        return self._folders.make(f"{self._root}/foldmill-{uuid.uuid4().hex}")

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame backed by those files."""
        path = self.folder()
        with shuffles_released(self._spark):
            df.write.parquet(path)
        materialized_df = self._spark.read.schema(df.schema).parquet(path)
        self._paths[materialized_df] = path
        return materialized_df

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Materialize `df` like `table`, but preserve partitioning and row order."""
        with shuffles_released(self._spark):
            # A DataFrame captures the shuffle cleanup setting on creation, so create a new one here.
            checkpointed_df, path = self._folders.checkpoint(df.select("*"))
        self._paths[checkpointed_df] = path
        return checkpointed_df

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables written by this instance. They must not be read afterwards."""
        for table in tables:
            self._folders.remove(self._paths.pop(table))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    # Concurrent writes share a per-session stack of previous values. The last to finish restores the original.
    lock, previous_values = vars(spark).setdefault(
        "_foldmill_writes", (threading.Lock(), [])
    )
    with lock:
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with lock:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_values.pop())
