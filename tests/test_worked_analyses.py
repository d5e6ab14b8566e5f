"""Tests for the analysis jobs, using small tables with hand-calculated expected values."""

import math
from datetime import date, datetime

from churnsift.jobs import churn, engagement, quality
from tests import datasets
from tests.compare import assert_same_rows, collect_rows


def make_customer(
    customer_id, signup_date="2023-01-01", plan="Pro", churned=0, gender="F"
):
    return customer_id, "30", gender, "Alder", signup_date, plan, churned


def purchases(*rows):
    """Build transactions from ``(customer_id, day[, amount])`` tuples; amount defaults to 10."""
    return [
        (i, f"T{i}", customer_id, day, *(amount or [10.0]), "Addon", "Web")
        for i, (customer_id, day, *amount) in enumerate(rows)
    ]


def test_survival_by_plan(spark, tmp_path):
    # On Pro, A churns after 10 days and B after 30. C is censored at 20 days and D at 365.
    data_dir = datasets.write(
        tmp_path,
        raw_customers=[
            *(make_customer(key, churned=1) for key in "AB"),
            make_customer("C", "2023-12-12"),
            make_customer("D"),
            *(make_customer(key, plan=None, churned=1) for key in "EF"),
        ],
        raw_transactions=purchases(
            ("A", "2023-01-02"),
            ("A", "2023-01-11"),
            ("B", "2023-01-31"),
            ("F", "2022-06-01"),
        ),
    )
    assert_same_rows(
        collect_rows(churn.survival_by_plan(spark, data_dir)),
        [("Pro", 10, 4, 1, 3 / 4), ("Pro", 30, 2, 1, 3 / 8), ("Free", 0, 2, 2, 0.0)],
    )


def test_churn_driver_tests(spark, tmp_path):
    # Churn splits 3:1 and 1:3 by plan, so each of the four cells adds 1/2 to the chi-square
    # statistic. Gender predicts churn perfectly.
    plan_churn_pairs = (
        [("Pro", 1)] * 3 + [("Pro", 0), ("Basic", 1)] + [("Basic", 0)] * 3
    )
    customers = [
        make_customer(f"C{i}", plan=plan, churned=churned, gender="FM"[churned])
        for i, (plan, churned) in enumerate(plan_churn_pairs)
    ]
    txns = purchases(*[("C0", "2023-02-01")] * 5, *[("C7", "2023-02-01")] * 4)
    data_dir = datasets.write(tmp_path, raw_customers=customers, raw_transactions=txns)
    assert_same_rows(
        collect_rows(churn.churn_driver_tests(spark, data_dir)),
        [
            ("plan", 2, 2.0, 1, 0.5),
            ("gender", 2, 8.0, 1, 1.0),
            ("age_group", 1, 0.0, 0, 0.0),
            ("city", 1, 0.0, 0, 0.0),
            ("frequency", 2, 8 / 7, 1, math.sqrt(1 / 7)),
        ],
    )


def test_cohort_retention(spark, tmp_path):
    data_dir = datasets.write(
        tmp_path,
        raw_customers=[
            make_customer("A", "2023-01-31"),
            make_customer("B"),
            make_customer("never buys"),
        ],
        raw_transactions=purchases(
            ("A", "2023-01-30", 5.0),
            ("A", "2023-02-01", 10.0),
            ("A", "2023-02-28", 20.0),
            ("B", "2023-02-10", 0.5),
            ("B", "2024-01-01", 30.0),
            ("unknown", "2023-02-10", 40.0),
        ),
    )
    assert_same_rows(
        collect_rows(engagement.cohort_retention(spark, data_dir)),
        [("2023-01", 1, 3, 2, 66.7, 30.5), ("2023-01", 12, 3, 1, 33.3, 30.0)],
    )


def test_monthly_customer_flow(spark, tmp_path):
    active_ids = {"2022-11": "AB", "2022-12": "AAC", "2023-01": "BC", "2023-03": "C"}
    txns = purchases(
        *((key, f"{month}-15") for month, keys in active_ids.items() for key in keys)
    )
    data_dir = datasets.write(tmp_path, raw_transactions=txns)
    assert_same_rows(
        collect_rows(engagement.monthly_customer_flow(spark, data_dir)),
        [
            ("2022-11", 2, 2, 0, 0, 0),
            ("2022-12", 2, 1, 1, 0, 1),
            ("2023-01", 2, 0, 1, 1, 1),
            ("2023-02", 0, 0, 0, 0, 2),
            ("2023-03", 1, 0, 0, 1, 0),
        ],
    )


def test_rolling_active_customers(spark, tmp_path):
    txns = purchases(
        ("A", "2023-01-01", 10.0), ("B", "2023-01-07", 20.0), ("B", "2023-01-31", 40.0)
    )
    data_dir = datasets.write(tmp_path, raw_transactions=txns)
    rows = engagement.rolling_active_customers(spark, data_dir).collect()
    metrics_by_day = {day.day: metrics for day, *metrics in rows}
    assert sorted(metrics_by_day) == list(range(1, 32))
    assert {day: metrics_by_day[day] for day in (1, 7, 8, 14, 30, 31)} == {
        1: [1, 1, 1, 10],
        7: [1, 2, 2, 30],
        8: [0, 1, 2, 30],
        14: [0, 0, 2, 30],
        30: [0, 0, 2, 30],
        31: [1, 1, 1, 60],
    }


def test_feed_drift(spark, tmp_path):
    # At amount 2, the empirical CDF is 0.5 for the history and 0 for the feed.
    history = purchases(
        *(("A", "2023-01-01", amount) for amount in (1.0, 2.0, 3.0, 4.0, math.nan))
    )
    payloads = [
        (3.0, None, "Web"),
        (3.0, None, "web"),
        (4.0, None, "Kiosk"),
        (9.0, None, "Kiosk"),
    ]
    received_at = datetime(2024, 1, 1)
    feed = [
        (i, received_at, "T", "A", "2024-01-01", *row) for i, row in enumerate(payloads)
    ]
    data_dir = datasets.write(tmp_path, raw_transactions=history, transaction_feed=feed)
    assert_same_rows(
        collect_rows(quality.feed_drift(spark, data_dir)),
        [
            ("amount", 0.2, 0.0, 0.5, 1),
            ("product_type", 0.0, 1.0, None, 0),
            ("channel", 0.0, 0.0, 0.75, 2),
        ],
    )


def test_daily_quality_alerts(spark, tmp_path):
    # On 29 January the rate is exactly three times the baseline. By 30 January, 1 January is
    # outside the baseline window.
    daily_amounts = {
        "2023-01-01": [None, -1.0, *[5.0] * 10],
        "2023-01-29": [math.nan, 5.0, 5.0, 5.0],
        "2023-01-30": [None],
    }
    txns = purchases(
        *(("A", day, x) for day, amounts in daily_amounts.items() for x in amounts)
    )
    txns.append((99, "T0", "A", "2023-03-01", None, "Addon", "Web"))
    data_dir = datasets.write(tmp_path, raw_transactions=txns)
    assert_same_rows(
        collect_rows(quality.daily_quality_alerts(spark, data_dir)),
        [
            (date(2023, 1, 1), 12, 1, 1, 0, None, False),
            (date(2023, 1, 29), 4, 1, 0, 0, 1 / 12, False),
            (date(2023, 1, 30), 1, 1, 0, 0, 1 / 4, True),
            (date(2023, 3, 1), 1, 1, 0, 1, None, False),
        ],
    )


def test_churn_around_product_changes(spark, tmp_path):
    # The pre-change window is 1 to 30 March; the post-change window is 31 March to 29 April.
    txn_dates = {
        "A": ["02-28", "03-01", "03-30"],
        "B": ["03-31"],
        "C": ["04-29", "04-30"],
        "unknown": ["03-31"],
    }
    txns = purchases(
        *((key, f"2023-{day}") for key, days in txn_dates.items() for day in days)
    )
    txns.append((99, "T99", "B", "2022-01-01", 10.0, "Refund", "Web"))
    products = ["Addon", "Refund", None, "addon"]
    data_dir = datasets.write(
        tmp_path,
        raw_customers=[make_customer(key, churned=1) for key in "ABC"],
        raw_transactions=txns,
        product_changes=[
            (i, "2023-03-31", name, "price") for i, name in enumerate(products)
        ],
    )
    assert_same_rows(
        collect_rows(churn.churn_around_product_changes(spark, data_dir)),
        [(0, 2, 2, 1, 1), (1, 0, 0, 0, 1), (2, 2, 2, 1, 1), (3, 0, 0, 0, 0)],
    )


def test_backtest_early_warning(spark, tmp_path):
    # The data covers exactly the three windows for a 1 July cutoff. The two lookback windows
    # start on 2 January and 2 April.
    txn_dates = {
        "silent": ["01-02", "01-02", "04-01"],
        "fading": ["02-01"] * 3 + ["04-02", "09-28"],
        "half": ["02-01"] * 4 + ["05-01", "06-30"],
        "unrated": ["02-01"] * 2,
    }
    data_dir = datasets.write(
        tmp_path,
        raw_customers=[
            make_customer(key, churned=int(key == "silent")) for key in txn_dates
        ],
        raw_transactions=purchases(
            *((key, f"2023-{day}") for key, days in txn_dates.items() for day in days)
        ),
    )
    assert_same_rows(
        collect_rows(engagement.backtest_early_warning(spark, data_dir)),
        [
            (date(2023, 7, 1), "silent", 1, 1, 1, 1.0, 0.5, 30.0),
            (date(2023, 7, 1), "fading", 1, 0, 0, 0.0, 0.0, 30.0),
            (date(2023, 7, 1), "none", 1, 1, 0, 1.0, 0.5, 40.0),
        ],
    )
