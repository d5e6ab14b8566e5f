"""Churn by segment, behaviour and time."""

from pyspark.sql import DataFrame, SparkSession

from churnsift.jobs import inputs
from churnsift.plans import churn, intervals, recommendations
from churnsift.settings import DEFAULTS, Settings


def churn_by_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the churn rate per plan, highest first."""
    return churn.churn_by_plan(inputs.customers(spark, data_dir, settings, ages=False))


def churn_by_age_group(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the churn rate per age group."""
    return churn.churn_by_age_group(
        inputs.customers(spark, data_dir, settings, ages=True)
    )


def longest_tenure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, k: int = 10
) -> DataFrame:
    """Return the top k customers by tenure."""
    return churn.longest_tenure(
        inputs.customers(spark, data_dir, settings, ages=False), k
    )


def highest_churn_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Identify the plan and the age group with the highest churn as retention targets."""
    return churn.highest_churn_segments(
        inputs.customers(spark, data_dir, settings, ages=True)
    )


def churn_by_activity_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of each month's active customers who are flagged as churned."""
    tables = inputs.load_clean_tables(
        spark, data_dir, settings, "customer_id", "txn_date"
    )
    return churn.churn_by_activity_month(*tables)


def churn_by_frequency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute churn by transaction count, to test whether frequent buyers churn less."""
    return churn.churn_by_frequency(
        *inputs.load_clean_tables(spark, data_dir, settings, *inputs.SPEND_COLUMNS)
    )


def churn_by_spend_decile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute revenue concentration and churn by customer spend decile."""
    tables = inputs.load_clean_tables(spark, data_dir, settings, *inputs.SPEND_COLUMNS)
    return churn.churn_by_spend_decile(*tables)


def churn_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate churn and spend by plan, age group, gender and city, with all subtotals."""
    tables = inputs.load_clean_tables(
        spark, data_dir, settings, *inputs.SPEND_COLUMNS, ages=True
    )
    return churn.churn_cube(*tables)


def churn_driver_tests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test which attributes are associated with churn, before acting on segment differences."""
    tables = inputs.load_clean_tables(
        spark, data_dir, settings, *inputs.SPEND_COLUMNS, ages=True
    )
    return churn.churn_association_tests(*tables)


def survival_by_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each plan's survival curve: the share of customers retained after N days."""
    tables = inputs.load_clean_tables(
        spark, data_dir, settings, *inputs.DATED_SPEND_COLUMNS
    )
    return churn.survival_by_plan(*tables)


def churn_around_product_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare purchase activity and churn in the 30 days before and after each product change."""
    columns = ["customer_id", "txn_date", "product_type"]
    tables = inputs.load_clean_tables(spark, data_dir, settings, *columns)
    product_changes = inputs.read(spark, data_dir, "product_changes")
    return churn.churn_around_product_changes(*tables, product_changes)


def report_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, seed: int = 42
) -> DataFrame:
    """Bootstrap 95% confidence intervals for the report's churn rates and mean spend."""
    tables = inputs.load_clean_tables(
        spark, data_dir, settings, *inputs.SPEND_COLUMNS, ages=True
    )
    return intervals.bootstrap_report_intervals(*tables, seed=seed)


def retention_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Generate non-technical retention recommendations from the churn and spend results."""
    settings = inputs.resolve_settings(spark, data_dir, settings)
    tables = inputs.load_clean_tables(
        spark, data_dir, settings, *inputs.DATED_SPEND_COLUMNS, ages=True
    )
    return recommendations.retention_recommendations(*tables, settings.as_of)
