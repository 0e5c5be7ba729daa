"""Test that every job with a DuckDB reference query returns the same result as that query."""

import pytest

from skyledger.cli import discover_jobs
from skyledger.jobs.sql import get_job_sql, list_sql_jobs
from tests.support.ahead import started_ahead
from tests.support.tables import assert_same_rows, run_sql


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def results(request, spark):
    """Yield a data directory and a future for each job's result on it."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "messy_dir":
        # Disable coalescing so that groups in small tables span partitions, as on a cluster.
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with started_ahead(
        request, lambda job: discover_jobs()[job](session, data_dir).toArrow()
    ) as futures:
        yield data_dir, futures


@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_reference_sql(results, empty_dir, job):
    data_dir, futures = results
    actual = futures[job].result()
    expected = run_sql(data_dir, get_job_sql(job))
    columns = [
        (field.name, field.type.id) for field in actual.schema if field.name != "reason"
    ]
    assert columns == [(field.name, field.type.id) for field in expected.schema]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    assert actual.num_rows > 0 or data_dir == empty_dir
