"""Describe a table: its column types, gaps, moments and first rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from foldmill.functions.sqltext import array_of, finite_or_null, literal, quoted


def get_type_kind(data_type: DataType) -> str:
    """'numeric', 'text' or 'other'."""
    if isinstance(data_type, NumericType):
        return "numeric"
    return "text" if isinstance(data_type, StringType) else "other"


def columns_of_kind(
    df: DataFrame, *kinds: str, exclude: Sequence[str] = ()
) -> list[str]:
    """The names of the columns of the given kinds, in table order."""
    return [
        field.name
        for field in df.schema
        if get_type_kind(field.dataType) in kinds and field.name not in exclude
    ]


def preview(df: DataFrame, keys: Sequence[str], n_rows: int = 5) -> DataFrame:
    """The rows with the lowest keys. Each task keeps only its own lowest; nothing is sorted whole."""
    return df.orderBy(*map(quoted, keys)).limit(n_rows)


def _count_non_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: `index`, `column_name`, `n_rows` and `n_present`. NaN and infinities are gaps."""
    numeric = set(columns_of_kind(df, "numeric"))
    counts = array_of(
        f"count({finite_or_null(name) if name in numeric else quoted(name)})"
        for name in columns
    )
    return (
        df.selectExpr("count(*) AS n_rows", f"{counts} AS counts")
        .selectExpr("n_rows", "posexplode(counts) AS (index, n_present)")
        .selectExpr("*", f"{literal(list(columns))}[index] AS column_name")
    )


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column with its position, type, kind and filled count, and the table's shape."""
    types = [field.dataType for field in df.schema]
    return _count_non_missing(df, df.columns).selectExpr(
        "column_name",
        "index + 1 AS position",
        f"{literal([data_type.simpleString() for data_type in types])}[index] AS data_type",
        f"{literal([get_type_kind(data_type) for data_type in types])}[index] AS kind",
        "n_rows",
        f"{len(types)} AS n_columns",
        "n_present",
    )


def missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with the number and percentage of its gaps."""
    return _count_non_missing(df, columns).selectExpr(
        "column_name",
        "n_rows - n_present AS n_missing",
        "try_divide(100D * (n_rows - n_present), n_rows) AS percent_missing",
        "n_rows > n_present AS any_missing",
    )


def missing_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    return (
        {
            row.column_name: row.n_missing
            for row in missing_values(df, columns).collect()
        }
        if columns
        else {}
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with the count, mean and sample standard deviation of its present values."""
    values = df.selectExpr(
        *(f"{finite_or_null(name)} AS {quoted(name)}" for name in columns)
    )
    moments = array_of(
        f"struct({literal(name)} AS measure, count({quoted(name)}) AS n, "
        f"avg({quoted(name)}) AS mean, stddev_samp({quoted(name)}) AS std)"
        for name in columns
    )
    return values.selectExpr(f"{moments} AS moments").select(F.inline("moments"))
