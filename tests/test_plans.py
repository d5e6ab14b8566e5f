"""Test the physical plan properties that let jobs scale to large, skewed input."""

import re

import pytest

from churnsift.jobs import cleaning, inputs, publishing, revenue, sql
from churnsift.jobs.catalog import get_all_jobs
from churnsift.plans.engagement import customer_features
from churnsift.plans.warehouse import read_warehouse_tables
from churnsift.settings import DEFAULTS
from tests.plans import assert_scalable, get_executed_plan


@pytest.mark.slow
@pytest.mark.parametrize(
    "name", [name for name in get_all_jobs() if name not in sql.names()]
)
def test_jobs_avoid_cross_joins_and_single_partitions(
    spark, awkward_dir, like_a_cluster, plans, name
):
    """Check jobs without reference SQL; the rest get this check in their SQL comparison tests."""
    result_df = get_all_jobs()[name](spark, awkward_dir)
    assert_scalable(spark, name, [*plans, get_executed_plan(result_df)])


def test_cleaning_shuffles_once_with_map_side_dedup(spark, sample_dir, plans):
    result_df = cleaning.clean_transactions(spark, sample_dir)
    dedup_plan = plans[0]
    after_shuffle, before_shuffle = dedup_plan.split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)
    assert re.search("WindowGroupLimit.*Final", after_shuffle)
    assert "Exchange" not in get_executed_plan(result_df)


def test_revenue_by_product_prunes_unused_columns(spark, sample_dir, plans):
    revenue.revenue_by_product(spark, sample_dir)
    columns = (
        "ingest_seq:bigint,transaction_id:string,amount:double,product_type:string"
    )
    assert f"ReadSchema: struct<{columns}>" in plans[0]


def test_top_spenders_avoids_global_sort(spark, sample_dir):
    plan = get_executed_plan(revenue.top_spenders(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_warehouse_scan_prunes_month_partitions(spark, worked_dir, tmp_path, plans):
    publishing.store_clean_tables(spark, worked_dir, str(tmp_path))
    stored_df = read_warehouse_tables(spark, str(tmp_path))["transactions"]
    plan = get_executed_plan(stored_df.filter("txn_month = '2022-03' AND amount > 5"))
    assert re.search(r"PartitionFilters: \[[^\]]*= 2022-03", plan)
    assert "GreaterThan(amount,5.0)" in plan


def test_monthly_trend_pushes_down_date_filter(spark, sample_dir, plans):
    plan = get_executed_plan(revenue.monthly_trend(spark, sample_dir))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(txn_date", plan)


def test_customer_features_scans_transactions_twice(
    spark, worked_dir, like_a_cluster, plans
):
    tables = inputs.load_clean_tables(spark, worked_dir, DEFAULTS, ages=True)
    transactions_dir_name = tables[1].inputFiles()[0].split("/")[-2]
    plans.clear()
    customer_features(*tables).collect()
    assert "".join(plans).count(transactions_dir_name) == 2
