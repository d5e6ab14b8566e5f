"""Tests that approximate jobs stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from churnsift.jobs import cleaning, engagement
from churnsift.operators.selection import to_fraction
from tests.compare import fetch_sql_records

RANK_ERROR = 0.001


@pytest.fixture(params=["sample_dir", "awkward_dir", "valueless_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(estimate, values, probability):
    if not values:
        assert estimate is None
        return
    values, n = sorted(values), len(values)
    assert values[0] <= estimate <= values[-1]
    assert bisect_left(values, estimate) <= (probability + RANK_ERROR) * n + 1
    assert bisect_right(values, estimate) >= (probability - RANK_ERROR) * n - 1


def test_monthly_quartiles(spark, data_dir):
    amounts = defaultdict(list)
    for row in fetch_sql_records(data_dir, "drop_nulls"):
        amounts[row.txn_date[:7]].append(row.amount)
        amounts["all"].append(row.amount)
    result = cleaning.approx_iqr_fences(spark, data_dir).collect()
    assert sorted(row.period for row in result) == sorted(amounts)
    for row in result:
        assert row.n_values == len(amounts[row.period])
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert_within_rank_error(estimate, amounts[row.period], probability)
        assert row.lower_fence == pytest.approx(row.q1 - 3 * (row.q3 - row.q1))
        assert row.upper_fence == pytest.approx(row.q3 + 3 * (row.q3 - row.q1))


def test_cleaning_is_exact_given_estimated_quantiles(spark, data_dir):
    deduped = {
        row.transaction_id: row.amount
        for row in fetch_sql_records(data_dir, "dedup_keep_first")
    }
    result = cleaning.approx_clean_transactions(spark, data_dir).collect()
    [(q1, q3, fill_value)] = {(row.q1, row.q3, row.fill_value) for row in result} or [
        (None,) * 3
    ]
    non_null_amounts = [amount for amount in deduped.values() if amount is not None]
    assert_within_rank_error(q1, non_null_amounts, 0.25)
    assert_within_rank_error(q3, non_null_amounts, 0.75)
    filtered = {
        key: amount
        for key, amount in deduped.items()
        if amount is None
        or 0 <= to_fraction(amount) <= 4 * to_fraction(q3) - 3 * to_fraction(q1)
    }
    assert_within_rank_error(
        fill_value, [amount for amount in filtered.values() if amount is not None], 0.5
    )
    expected = {
        key: fill_value if amount is None else amount
        for key, amount in filtered.items()
    }
    assert {row.transaction_id: row.amount for row in result} == expected


def test_active_customers_from_stored_sketches(spark, data_dir, tmp_path):
    buyers = defaultdict(list)
    for row in fetch_sql_records(data_dir, "clean_transactions"):
        for period in (row.txn_month, row.txn_quarter, row.txn_month[:4], "all"):
            buyers[period].append(row.customer_id)
    result = engagement.approx_active_customers(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert sorted(row.period for row in result) == sorted(buyers)
    for period, txn_count, estimate in result:
        assert txn_count == len(buyers[period])
        assert estimate == pytest.approx(len(set(buyers[period])), rel=0.03, abs=1)
    sketches = spark.read.parquet(str(tmp_path / "monthly_sketches"))
    assert sketches.count() == sum("-" in period for period in buyers)
