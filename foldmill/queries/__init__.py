"""Predefined jobs over the grading lab's tables.

Every job takes a SparkSession and the directory containing the Parquet tables, and returns a DataFrame.
Jobs that also write tables, models or reports take an `out_dir`, which defaults to a new
directory under `spark.checkpoint.dir`. The `*_sql` modules define equivalent DuckDB reference queries,
and the tests compare the results.
"""
