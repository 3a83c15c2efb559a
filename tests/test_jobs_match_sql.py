"""Compare each job that has a reference SQL query against DuckDB, on typical and edge-case data."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_same_rows, run_sql

# Posteriors need a looser tolerance because they exponentiate sums involving variances as small as 1e-9.
TOLERANCES = {"classify_intake": 1e-7, "stream_classify_intake": 1e-7}


def find_jobs_with_sql():
    for module_name in (
        "loading",
        "profiling",
        "preparation",
        "models",
        "evaluation",
        "reporting",
        "streams",
    ):
        job_module = importlib.import_module(f"foldmill.queries.{module_name}")
        sql_module = importlib.import_module(f"foldmill.queries.{module_name}_sql")
        for name, job in vars(job_module).items():
            if (
                callable(job)
                and isinstance(sql := getattr(sql_module, name.upper(), None), str)
                and name[0] != "_"
            ):
                yield pytest.param(job, sql, id=name)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Map each selected job to a future for its result. Jobs run concurrently because they mostly wait on Spark."""
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in dict.fromkeys(jobs)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "sql"), list(find_jobs_with_sql()))
def test_job_matches_sql(results, data_dir, job, sql):
    expected = run_sql(data_dir, sql)
    assert len(expected)
    assert_same_rows(
        results[job].result(), expected, TOLERANCES.get(job.__name__, 1e-12)
    )
