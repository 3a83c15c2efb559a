"""Schema validation and conversions between small Python collections and DataFrames."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class ResultTooLargeError(ValueError):
    """Raised when a result exceeds its size limit."""


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has known size statistics and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows to the driver, raising ResultTooLargeError instead of truncating if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ResultTooLargeError(f"more than {limit} {description}")
    return rows


def collect_arrow_at_most(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Like `collect_at_most`, but return an Arrow table. Use for results with many thousands of rows."""
    table = df.limit(limit + 1).toArrow()
    if len(table) > limit:
        raise ResultTooLargeError(f"more than {limit} {description}")
    return table


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    existing = set(df.columns)
    if missing := [name for name in names if name not in existing]:
        raise ValueError(f"absent columns: {', '.join(missing)}")


def make_unique_column_names(
    names: Iterable[str], existing: Iterable[str]
) -> list[str]:
    """Make column names unique by appending `_2`, `_3` and so on. Collisions are case-insensitive, as in Spark."""
    used_names = {name.lower() for name in existing}
    unique_names = []
    for name in names:
        candidates = itertools.chain(
            [name], (f"{name}_{suffix}" for suffix in itertools.count(2))
        )
        unique_names.append(
            next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        )
        used_names.add(unique_names[-1].lower())
    return unique_names


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def entries(
    df: DataFrame, array_column: str, position_column: str, value_column: str
) -> DataFrame:
    """Explode a computed array column into one row per element with its zero-based position, and drop the array.

    A plain posexplode would make Spark filter for non-empty arrays first, evaluating each array two extra times.
    """
    exploded_df = df.selectExpr(
        "*", f"posexplode_outer({array_column}) AS ({position_column}, {value_column})"
    )
    return exploded_df.where(f"{position_column} IS NOT NULL").drop(array_column)


def spread(df: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Repartition a small input evenly for CPU-bound work, by default into one partition per core.

    All its rows may be in a single row group, regardless of the number of input splits. An input with
    more than two partitions per core, as any large input has, is not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_partitions or n_cores)
        if df.rdd.getNumPartitions() <= 2 * n_cores
        else df
    )
