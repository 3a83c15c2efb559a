"""Deduplication by key, upserts and per-group class distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldmill.functions.sqltext import quoted


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by `order_cols`. Each task keeps only one candidate per key."""
    row_struct = F.struct(*(quoted(name) for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(row_struct, F.struct(*order_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )


def upsert_if_newer(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Upsert `changes_df` into `target_df`, both unique by `keys`, and record each row's outcome in `action`.

    A change overwrites a row whose `time_col` is null or strictly earlier ('updated'), even with nulls.
    Columns missing from `changes_df` keep their values, or are null in new rows ('inserted'). All
    other rows are 'kept', so the upsert is idempotent.
    """
    update_cols = [
        name
        for name in target_df.columns
        if name in changes_df.columns and name not in keys
    ]
    source_df = changes_df.select(
        *keys, F.struct(*map(quoted, update_cols)).alias("_change")
    )
    action_sql = f"""
        CASE WHEN _stored IS NULL THEN 'inserted'
             WHEN _change IS NOT NULL AND ({quoted(time_col)} IS NULL OR {quoted(time_col)} < _change.{quoted(time_col)})
                 THEN 'updated'
             ELSE 'kept' END"""
    merge_exprs = {
        name: f"IF(action = 'kept', {quoted(name)}, _change.{quoted(name)}) AS {quoted(name)}"
        for name in update_cols
    }
    return (
        target_df.withColumn("_stored", F.lit(True))
        .join(source_df, list(keys), "full")
        .withColumn("action", F.expr(action_sql))
        .selectExpr(
            *(merge_exprs.get(name, quoted(name)) for name in target_df.columns),
            "action",
        )
    )


def class_shares(df: DataFrame, keys: Sequence[str], target_col: str) -> DataFrame:
    """Compute `n_rows` and `share` per group and class. `is_main` flags the most frequent class, the lowest on ties."""
    counts = df.groupBy(*keys, target_col).agg(F.count("*").alias("n_rows"))
    group_window = Window.partitionBy(*keys)
    return counts.withColumns(
        {
            "share": F.col("n_rows") / F.sum("n_rows").over(group_window),
            "is_main": F.row_number().over(
                group_window.orderBy(F.desc("n_rows"), target_col)
            )
            == 1,
        }
    )
