"""Test helpers for reading tables without Spark and comparing results."""

import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest


def read_pandas(data_dir, table_name) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def to_pandas(df, *sort_columns) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def run_concurrently(jobs: dict) -> dict[object, Future]:
    """Run long jobs in threads, as they mostly block on Spark. Return completed futures holding pandas DataFrames."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return {
            name: pool.submit(lambda job: to_pandas(job()), job)
            for name, job in jobs.items()
        }


def count_jobs(spark, action) -> int:
    """Return the number of Spark jobs triggered by calling `action`."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setJobGroup(job_group_id, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def run_sql(data_dir, sql) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    inexact_type_checks = pa.types.is_floating, pa.types.is_nested
    sort_columns = [
        field.name
        for field in table.schema
        if not any(check(field.type) for check in inexact_type_checks)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-12
) -> None:
    """Assert equal columns and rows, ignoring row order. The non-float, non-nested columns must form a unique key."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        for name, value in expected_row.items():
            if actual_row[name] != value:
                assert isinstance(value, float | list), (name, actual_row, expected_row)
                assert actual_row[name] == pytest.approx(
                    value, rel=1e-11, abs=tolerance, nan_ok=True
                ), (name, actual_row, expected_row)
