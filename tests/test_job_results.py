"""Compare each deterministic job with its equivalent SQL in DuckDB, falling back to a brute-force reference model."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tablewright.jobs import all_jobs, read_equivalent_sql
from tests.support import models
from tests.support.compare import assert_matches_sql, assert_same_rows, open_duckdb
from tests.support.tables import DATA_SETS

JOBS = {
    name: job
    for name, job in all_jobs().items()
    if read_equivalent_sql(job) or hasattr(models, name)
}


def check(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    sql = read_equivalent_sql(JOBS[name])
    if sql:
        return assert_matches_sql(result_df, sql, data_dir)
    expected = getattr(models, name)(data_dir)
    assert_same_rows(result_df, expected)
    return len(expected)


@pytest.fixture(scope="module", params=DATA_SETS)
def data_set(request):
    return request.param


@pytest.fixture(scope="module")
def checks(request, spark, data_set):
    """Submit a check for each selected job. Checks run concurrently because jobs on small tables are mostly idle."""
    data_dir = request.getfixturevalue(f"{data_set}_dir")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    job_names = [
        params["name"] for params in selected_params if params["data_set"] == data_set
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check, spark, name, data_dir) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_the_expected_rows(checks, data_set, name):
    row_count = checks[name].result()
    assert row_count > 0 or data_set != "sample"


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in JOBS.items()
        if read_equivalent_sql(job) and hasattr(models, name)
    ],
)
def test_order_dependent_job_sql_matches_reference_model(data_dir, name):
    with open_duckdb(data_dir) as connection:
        assert_same_rows(
            connection.sql(read_equivalent_sql(JOBS[name])).fetchall(),
            getattr(models, name)(data_dir),
        )


def test_only_jobs_without_exact_expected_results_lack_a_reference():
    assert set(all_jobs()) - set(JOBS) == {
        "approx_key_statistics",
        "approx_order_deciles",
        "bulk_table_generate",
        "catalog_spec_edits",
        "course_failure_risk",
        "stream_enrollment_guard",
    }
