"""Each job's output, checked against its reference SQL query."""

import pytest

from realmscope.cli import discover_jobs
from tests.comparing import assert_matches_sql, load_reference_sql
from tests.running import run_checks_concurrently

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if load_reference_sql(job)
}


@pytest.fixture(scope="module")
def matching_rows(request, spark, sample_dir, awkward_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def check(name: str, data: str) -> int:
        job = JOBS_WITH_SQL[name]
        data_dir = data_dirs[data]
        return assert_matches_sql(
            job(spark, data_dir), load_reference_sql(job), data_dir
        )

    yield from run_checks_concurrently(request, check)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_matches_reference_sql(matching_rows, name, data):
    row_count = matching_rows(name=name, data=data)
    assert row_count > 0 or data == "empty", "two empty results prove nothing"
