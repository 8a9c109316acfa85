"""Test jobs against their reference SQL, and check that jobs without it handle sparse input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from halfstar.jobs import JOBS
from tests.checks import assert_matches_sql, get_reference_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]
SPARSE_DATA_FIXTURES = ["single_rating_data", "empty_data"]


@pytest.fixture(scope="module")
def started_jobs(spark, request):
    """Run the jobs for all selected tests concurrently, since each leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    data_dirs = {case["data"]: request.getfixturevalue(case["data"]) for case in cases}
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            JOBS[case["name"]], spark, data_dirs[case["data"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["awkward_data", "sample_data", *SPARSE_DATA_FIXTURES])
def test_job_matches_reference_sql(started_jobs, request, name, data):
    result_df = started_jobs[name, data].result()
    assert_matches_sql(
        result_df, get_reference_sql(JOBS[name]), request.getfixturevalue(data)
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("data", SPARSE_DATA_FIXTURES)
def test_job_returns_no_nans_on_sparse_input(started_jobs, name, data):
    rows = started_jobs[name, data].result().collect()
    assert "nan" not in {str(value) for row in rows for value in row}
