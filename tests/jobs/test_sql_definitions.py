"""Every job with a SQL definition must return the same rows as that query."""

import pytest

from fitloom.cli import find_jobs
from fitloom.definitions import load_sql_definition
from tests.support import assert_same_rows, run_sql

JOBS = {name: job for name, job in find_jobs().items() if load_sql_definition(job)}


def _start(request, pool, spark, data_dir: str) -> dict:
    """Submit the job for each selected test that uses the requesting fixture and return futures by job name."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    return {
        name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
        for name in job_names
    }


@pytest.fixture(scope="module")
def results_on_sample_data(request, pool, spark, data):
    return _start(request, pool, spark, data)


@pytest.fixture(scope="module")
def results_on_odd_rows(request, pool, spark_at_scale, odd_data):
    return _start(request, pool, spark_at_scale, odd_data)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_sample_data(name, results_on_sample_data, data):
    assert_same_rows(
        results_on_sample_data[name].result(),
        run_sql(load_sql_definition(JOBS[name]), data),
    )


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_edge_cases_with_salted_joins_and_partitioned_sorts(
    name, results_on_odd_rows, odd_data
):
    assert_same_rows(
        results_on_odd_rows[name].result(),
        run_sql(load_sql_definition(JOBS[name]), odd_data),
    )
