"""Compare each job that has a reference SQL query against that query, row by row."""

import pytest

from churnsift.jobs import sql
from churnsift.jobs.catalog import get_all_jobs
from tests.compare import assert_matches_sql
from tests.plans import assert_scalable

pytestmark = pytest.mark.slow

ORDERED_JOBS = {
    "churn_by_age_group",
    "churn_by_plan",
    "longest_tenure",
    "monthly_trend",
    "revenue_by_city",
    "revenue_by_product",
    "sort_rows",
    "spend_by_churn_status",
    "top_k",
    "top_spenders",
}

parametrize_jobs = pytest.mark.parametrize("name", sql.names())


def assert_job_matches_sql(spark, data_dir, name):
    assert_matches_sql(
        get_all_jobs()[name](spark, data_dir), data_dir, name, name in ORDERED_JOBS
    )


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_job_matches_sql(spark, sample_dir, name)


@parametrize_jobs
def test_matches_sql_on_edge_cases(
    spark, awkward_dir, like_a_cluster, configure, plans, name
):
    # The input timestamps span a daylight saving time transition in this time zone.
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert_job_matches_sql(spark, awkward_dir, name)
    assert_scalable(spark, name, plans)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, empty_dir, name)


@parametrize_jobs
def test_matches_sql_without_valid_values(spark, valueless_dir, name):
    assert_job_matches_sql(spark, valueless_dir, name)
