"""Test that recommendations reflect the data and suggest no action when evidence is weak."""

from churnsift.jobs import churn
from churnsift.plans.cleaning import clean_customers, clean_transactions
from churnsift.plans.recommendations import (
    NO_ACTION_MESSAGE,
    TOPICS,
    retention_recommendations,
)
from churnsift.plans.stand_ins import generate_synthetic_tables
from tests import datasets
from tests.compare import fetch_sql_records


def test_high_churn_plan_has_top_priority(spark, tmp_path):
    churn_flags = [("Pro", n < 60) for n in range(100)] + [
        ("Free", n < 10) for n in range(100)
    ]
    data_dir = datasets.write(
        tmp_path,
        raw_customers=[
            (
                f"C{n}",
                str(20 + n % 2 * 40),
                "F",
                "Alder",
                "2022-01-01",
                plan,
                int(churned),
            )
            for n, (plan, churned) in enumerate(churn_flags)
        ],
        raw_transactions=[
            (n, f"T{n}", f"C{n}", "2023-12-01", 50.0, "Addon", "Web")
            for n in range(200)
        ],
    )
    plan, age = churn.retention_recommendations(spark, data_dir).collect()
    assert (plan.priority, plan.topic, plan.segment, plan.evidence) == (
        1,
        "plan",
        "Pro",
        "clear",
    )
    assert plan.finding == (
        "Customers on the Pro plan: 60.0% have left, against 10.0% of everyone else. "
        "The 40 who remain have spent 2,000 so far."
    )
    assert plan.recommendation == TOPICS["plan"].action
    assert (age.topic, age.evidence, age.recommendation) == (
        "age_group",
        "weak",
        NO_ACTION_MESSAGE,
    )


def test_monthly_churn_is_compared_only_with_previous_month(spark, tmp_path):
    churn_counts = {
        "2023-01-10": 90,
        "2023-02-10": 85,
        "2023-03-10": 20,
        "2023-04-10": 70,
    }
    customers = [
        (f"{day} {n}", day, int(n < k))
        for day, k in churn_counts.items()
        for n in range(100)
    ]
    data_dir = datasets.write(
        tmp_path,
        raw_customers=[
            (
                key,
                "30",
                "F",
                "Hamlet" if n < 3 else "Alder",
                "2022-01-01",
                "Pro",
                churned,
            )
            for n, (key, _, churned) in enumerate(customers)
        ],
        raw_transactions=[
            (n, key, key, day, 50.0, "Addon", "Web")
            for n, (key, day, _) in enumerate(customers)
        ],
    )
    month, city = churn.retention_recommendations(spark, data_dir).collect()
    assert (month.segment, month.others_rate_pct, month.evidence) == (
        "2023-04",
        20,
        "clear",
    )
    assert (city.segment, city.churn_rate_pct, city.evidence) == ("Hamlet", 100, "weak")


def test_recommends_no_action_for_random_churn(spark):
    raw_customers, raw_transactions = generate_synthetic_tables(spark).values()
    recommendations_df = retention_recommendations(
        clean_customers(raw_customers), clean_transactions(raw_transactions)
    )
    assert {row.recommendation for row in recommendations_df.collect()} == {
        NO_ACTION_MESSAGE
    }


def test_recommendation_metrics_match_churn_analyses(spark, sample_dir):
    rows = churn.retention_recommendations(spark, sample_dir).collect()
    rows_by_topic = {row.topic: row for row in rows}
    assert rows_by_topic.keys() == TOPICS.keys()
    for topic, analysis in (
        ("plan", "churn_by_plan"),
        ("age_group", "churn_by_age_group"),
    ):
        row = rows_by_topic[topic]
        metrics = (row.segment, row.customers, row.churned, row.churn_rate_pct)
        assert metrics in fetch_sql_records(sample_dir, analysis)


def test_empty_input_returns_no_recommendations(spark, empty_dir):
    assert churn.retention_recommendations(spark, empty_dir).isEmpty()


def test_skips_month_when_previous_calendar_month_is_missing(spark, tmp_path):
    churn_counts = {"2022-01-10": 10, "2023-04-10": 70}
    customers = [
        (f"{day} {n}", day, int(n < k))
        for day, k in churn_counts.items()
        for n in range(100)
    ]
    data_dir = datasets.write(
        tmp_path,
        raw_customers=[
            (key, "30", "F", "Alder", "2022-01-01", "Pro", c) for key, _, c in customers
        ],
        raw_transactions=[
            (n, key, key, day, 50.0, "Addon", "Web")
            for n, (key, day, _) in enumerate(customers)
        ],
    )
    topics = {
        row.topic for row in churn.retention_recommendations(spark, data_dir).collect()
    }
    assert "last_month" not in topics
