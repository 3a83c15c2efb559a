"""Read Parquet files as a stream and start streaming queries that can resume from a checkpoint."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foldmill.sources.files import is_local
from foldmill.sources.store import Store

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A query copies the session config on startup, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


def read_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only through a glob pattern.
    parent_dir, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{basename}}}")


def start(
    writer: DataStreamWriter,
    store: Store,
    checkpoint_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint in `store`.

    Runs a micro-batch every `trigger_interval` (e.g. '1 minute'). If None, processes the available data and stops.
    """
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, _state_store_defaults(store.spark):
        return writer.option(
            "checkpointLocation", f"{store.root}/checkpoints/{checkpoint_name}"
        ).start()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for settings that the session has not configured.

    There is no watermark, so state is never evicted and is kept in RocksDB rather than on the heap.
    The state partition count is fixed on the first run, so the cluster default leaves room to scale out.
    """
    parallelism = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.shuffle.partitions": (
            parallelism if is_local(spark) else max(2 * parallelism, 200)
        ),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
