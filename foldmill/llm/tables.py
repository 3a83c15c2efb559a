"""Helpers for intermediate tables in shared cluster storage and for memory-bounded joins and aggregations."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldmill.sources import files
from foldmill.sources.scratch import SCOPE_FOLDER, ScratchStore

BROADCAST_ROWS = 200_000
ROW_KEY = ["row_high", "row_low"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables this thread created in the scope. Write results before exiting."""
    sc = spark.sparkContext
    folder_manager = files.TempFolderManager(spark)
    previous_dir = sc.getLocalProperty(SCOPE_FOLDER)
    scope_dir = folder_manager.make(
        f"{files.get_checkpoint_dir(spark)}/foldmill-{uuid.uuid4().hex}"
    )
    sc.setLocalProperty(SCOPE_FOLDER, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(SCOPE_FOLDER, previous_dir)
        folder_manager.remove(scope_dir)


def row_key(
    *columns: Column | str, names: Sequence[str] = tuple(ROW_KEY)
) -> list[Column]:
    """Return a 96-bit hash key, as two non-null columns, that identifies a row even if its id is null or duplicated."""
    return [F.xxhash64(*columns).alias(names[0]), F.hash(*columns).alias(names[1])]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized, narrow table if it has at most `BROADCAST_ROWS` rows; otherwise the join shuffles."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def group_members_into_blocks(
    entries: DataFrame,
    keys: list[str],
    scratch: ScratchStore,
    block_rows: int,
    least: int = 1,
) -> DataFrame:
    """Collect `member` values into `members` arrays for each bucket with at least `least` entries.

    Buckets are salted into blocks of roughly `block_rows` entries to keep array sizes bounded under skew.
    """
    bucket_sizes = entries.groupBy(*keys).count().where(F.col("count") >= least)
    block_counts = scratch.table(
        bucket_sizes.select(*keys, F.ceil(F.col("count") / block_rows).alias("blocks"))
    )
    # Choose the join by bucket count, since Spark underestimates the size of exploded entries and compressed counts.
    joined = entries.join(
        block_counts.hint(
            "broadcast" if block_counts.count() <= BROADCAST_ROWS else "merge"
        ),
        keys,
    )
    salted = joined.withColumn("block", F.pmod(F.xxhash64("member"), F.col("blocks")))
    grouped = salted.repartition(*keys, "block").groupBy(*keys, "block")
    return grouped.agg(F.collect_list("member").alias("members")).drop("block")
