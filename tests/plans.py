"""Helpers to capture a job's physical plans and check them for scalability problems."""

import re

from pyspark.sql import DataFrameWriter

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
# Allow first() on an aggregate, but not collecting an arbitrary subset of a table.
MULTI_ROW_COLLECT_LIMIT = re.compile(r"CollectLimit (?!1\b)")
UNPARTITIONED_WINDOW = re.compile(
    r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)
# These jobs need Python UDFs for Unicode normalisation of distinct names, fitting a small
# model per channel, and computing distances within bounding boxes.
JOBS_USING_PYTHON = {
    "merge_city_spellings",
    "revenue_by_canonical_city",
    "forecast_daily_revenue",
    "upgrade_offers",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def record_plans(spark, monkeypatch):
    """Patch Parquet writes and eager actions, and return a list that collects their plans."""
    plans = []

    def with_plan_capture(action, get_df):
        def wrapper(instance, *args, **kwargs):
            plans.append(get_executed_plan(get_df(instance)))
            return action(instance, *args, **kwargs)

        return wrapper

    write = with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df)
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    df_class = type(spark.range(0))
    for name in ("collect", "count", "isEmpty", "toArrow"):
        monkeypatch.setattr(
            df_class, name, with_plan_capture(getattr(df_class, name), lambda df: df)
        )
    return plans


def assert_scalable(spark, job_name, plans):
    """Assert that a job avoids patterns that do not scale.

    Rejects Cartesian and nested loop joins, unpartitioned windows, multi-row collect limits,
    unexpected Python UDFs and DataFrames left in the cache.
    """
    plan_text = "\n".join(plans)
    assert not [node for node in FORBIDDEN_OPERATORS if node in plan_text]
    assert not UNPARTITIONED_WINDOW.search(
        plan_text
    ) and not MULTI_ROW_COLLECT_LIMIT.search(plan_text)
    assert bool(re.search("EvalPython|InPandas", plan_text)) == (
        job_name in JOBS_USING_PYTHON
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
