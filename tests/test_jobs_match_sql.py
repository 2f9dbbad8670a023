"""Tests that every job with a reference SQL query returns the same rows as DuckDB.

Each job runs on the sample tables with the small-data plans, and on the edge-case tables with the
large-data plans.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.statements import REFERENCE_QUERIES
from tests.support import LARGE_DATA_CONFIG, assert_same_rows, run_sql, settings


@pytest.fixture(
    scope="module",
    params=[("small_dir", {}), ("odd_dir", LARGE_DATA_CONFIG)],
    ids=["sample", "odd"],
)
def runs(request, spark):
    """Yield the data directory and a future per selected job. Small jobs are mostly idle, so they run concurrently."""
    fixture_name, config = request.param
    data_dir = request.getfixturevalue(fixture_name)
    jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if item.path == request.path
    )
    with settings(spark, config), ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            job: pool.submit(lambda job=job: job(spark, data_dir).toArrow())
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_query(runs, job):
    data_dir, futures = runs
    assert_same_rows(
        futures.pop(job).result(), run_sql(data_dir, REFERENCE_QUERIES[job])
    )
