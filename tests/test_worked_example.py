"""Tests for the cleaning rules and analyses, using tables small enough to check by hand."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from churnsift import Settings
from churnsift.jobs import churn, cleaning, quality, revenue
from churnsift.sources.schemas import CLEAN_CUSTOMERS, CLEAN_TRANSACTIONS
from tests import datasets
from tests.compare import collect_rows


def purchases(tmp_path, amounts):
    rows = [
        (i, f"T{i}", "C1", "2022-01-01", x, "Addon", "Web")
        for i, x in enumerate(amounts)
    ]
    return datasets.write(tmp_path, raw_transactions=rows)


def collect_clean_amounts(spark, data_dir):
    return sorted(
        row.amount for row in cleaning.clean_transactions(spark, data_dir).collect()
    )


def test_quality_report_returns_expected_messages_in_order(spark, worked_dir):
    assert [
        row.message for row in quality.quality_report(spark, worked_dir).collect()
    ] == [
        "NULLS in customers.age: 1 rows",
        "NULLS in customers.gender: 1 rows",
        "NULLS in customers.city: 1 rows",
        "NULLS in customers.plan: 1 rows",
        "NULLS in transactions.amount: 1 rows",
        "NULLS in transactions.product_type: 1 rows",
        "DUPLICATE transaction_ids: 3 rows",
        "OUTLIERS in amount: 1 rows outside 3×IQR",
        "INVALID ages: 4 rows (null, negative, or >120)",
        "NEGATIVE amounts: 1 rows",
    ]


def test_ages_are_filtered_then_imputed_then_truncated(spark, worked_dir):
    clean_df = cleaning.clean_customers(spark, worked_dir)
    assert clean_df.schema.simpleString() == CLEAN_CUSTOMERS.simpleString()
    assert sorted(collect_rows(clean_df)) == [
        ("C1", 18, "M", "Alder", date(2021, 1, 1), "Pro", 1, 1095, "18-24"),
        ("C2", 24, "F", "Alder", date(2023, 12, 31), "Pro", 0, 1, "18-24"),
        ("C4", 24, "Other", "Unknown", date(2024, 1, 1), "Free", 0, 0, "18-24"),
        ("C5", 90, "Other", "Birch", date(2023, 1, 1), "Free", 1, 365, "55+"),
        ("C6", 24, "F", "Birch", date(2024, 1, 2), "Free", 0, -1, "18-24"),
        ("C8", 25, "F", "Cedar", date(2022, 1, 1), "Basic", 0, 730, "25-34"),
    ]


def test_deduplication_keeps_first_record_regardless_of_validity(spark, worked_dir):
    clean_df = cleaning.clean_transactions(spark, worked_dir)
    assert clean_df.schema.simpleString() == CLEAN_TRANSACTIONS.simpleString()
    amounts = {row.transaction_id: row.amount for row in clean_df.collect()}
    assert amounts == {
        "T1": 10,
        "T2": 20,
        "T3": 30,
        "T4": 40,
        "T5": 50.01,
        "T6": 0,
        "T9": 25,
    }
    assert collect_rows(cleaning.cleaning_audit(spark, worked_dir)) == [(3, 2, 6, 7)]


def test_churn_rates(spark, worked_dir):
    expected_by_plan = [("Pro", 2, 1, 50.0), ("Free", 3, 1, 33.3), ("Basic", 1, 0, 0.0)]
    expected_by_age = [
        ("18-24", 4, 1, 25.0),
        ("25-34", 1, 0, 0.0),
        ("55+", 1, 1, 100.0),
    ]
    assert collect_rows(churn.churn_by_plan(spark, worked_dir)) == expected_by_plan
    assert collect_rows(churn.churn_by_age_group(spark, worked_dir)) == expected_by_age


def test_orphan_transactions_count_toward_monthly_but_not_city_revenue(
    spark, worked_dir
):
    assert collect_rows(revenue.monthly_trend(spark, worked_dir)) == [
        ("2022-01", 2, 30.0, 1),
        ("2022-03", 2, 30.0, 1),
        ("2022-04", 2, 65.0, 2),
        ("2023-12", 1, 50.01, 1),
    ]
    assert collect_rows(revenue.revenue_by_city(spark, worked_dir)) == [
        ("Alder", 2, 60.0, 15.0),
        ("Birch", 1, 50.01, 50.01),
        ("Unknown", 1, 25.0, 25.0),
    ]
    assert collect_rows(revenue.spend_by_churn_status(spark, worked_dir)) == [
        (0, "Retained", 2, 18.33, 55.0),
        (1, "Churned", 2, 26.67, 80.01),
    ]


def test_amount_equal_to_outlier_threshold_is_kept(spark, tmp_path):
    # The quartiles are 0.1 and 0.3, and in floating point 0.3 + 3 * (0.3 - 0.1) is below 0.9.
    amounts = [0.1, 0.1, 0.1, 0.2, 0.2, 0.3, 0.3, 0.9, 0.91]
    assert collect_clean_amounts(spark, purchases(tmp_path, amounts)) == amounts[:-1]


def test_half_cent_amounts_are_imputed_and_summed_exactly(spark, tmp_path):
    data_dir = purchases(tmp_path, [1.01, 1.02, None])
    assert collect_clean_amounts(spark, data_dir) == [1.01, 1.015, 1.02]
    assert collect_rows(revenue.revenue_by_product(spark, data_dir)) == [
        ("Addon", 3, 3.05)
    ]


def test_constant_amounts_are_all_kept(spark, tmp_path):
    assert collect_clean_amounts(spark, purchases(tmp_path, [7.5] * 5)) == [7.5] * 5


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("job", [cleaning.clean_customers, cleaning.clean_transactions])
def test_cleaning_raises_on_malformed_date(spark, tmp_path, configure, ansi, job):
    configure({"spark.sql.ansi.enabled": ansi})
    data_dir = datasets.write(
        tmp_path,
        raw_customers=[("C1", "30", "M", "Alder", "2022-02-30", "Pro", 0)],
        raw_transactions=[(1, "T1", "C1", "2022-1-5", 10.0, "Addon", "Web")],
    )
    with pytest.raises(SparkRuntimeException, match="Malformed date"):
        job(spark, data_dir).collect()


def test_settings_override_default_cleaning_rules(spark, worked_dir):
    settings = Settings(as_of=date(2021, 1, 11), iqr_multiplier=0, kept_ages=(18, 20))
    tenures = {
        row.customer_id: row.tenure_days
        for row in cleaning.clean_customers(spark, worked_dir, settings).collect()
    }
    assert tenures.keys() == {"C1", "C4", "C6"} and tenures["C1"] == 10
    assert collect_rows(cleaning.cleaning_audit(spark, worked_dir, settings)) == [
        (3, 3, 3, 6)
    ]


@pytest.mark.parametrize(
    "nonsense", [{"iqr_multiplier": -1}, {"kept_ages": (90, 18)}, {"trend_months": 0}]
)
def test_invalid_settings_are_rejected(nonsense):
    with pytest.raises(ValueError):
        Settings(**nonsense)
