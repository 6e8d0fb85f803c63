"""Check that every job with a reference SQL query returns the same rows as that query."""

import pytest

from parcelshift.cli import available_jobs
from parcelshift.definitions import list_query_names, build_query
from tests.comparing import assert_same_rows, run_sql

JOBS = {
    name: job for name, job in available_jobs().items() if name in list_query_names()
}


@pytest.mark.parametrize("name", ["model_table", "raw_cost_comparison"])
def test_job_matches_reference_sql_without_saved_facts(spark, dirty_dir, name):
    assert_same_rows(
        JOBS[name](spark, dirty_dir), run_sql(build_query(name), dirty_dir)
    )
