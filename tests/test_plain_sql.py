"""Tests that each job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from shoptally.catalog import all_jobs, read_reference_sql
from shoptally.plans.publishing.mart import CONTROL_COLUMNS
from tests.support.results import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if read_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, messy, no_broadcasts, name):
    job = JOBS_WITH_SQL[name]
    assert_matches_sql(job(spark, messy), read_reference_sql(job), messy)


@pytest.mark.parametrize("name", CONTROL_COLUMNS)
def test_mart_report_matches_reference_sql_on_realistic_data(spark, sample, name):
    job = JOBS_WITH_SQL[name]
    assert_matches_sql(job(spark, sample), read_reference_sql(job), sample)
