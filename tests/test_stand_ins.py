"""Test the reproducibility and distributions of synthetic tables, injected defects and samples."""

import math
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest

from churnsift.jobs import engagement, inputs, stand_ins
from churnsift.operators.defects import Defect, inject_defects, inject_duplicates
from churnsift.plans.cleaning import first_copies
from churnsift.plans.quality import MESSAGES, quality_report
from churnsift.plans.stand_ins import generate_synthetic_tables
from churnsift.sources import synthetic
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_records,
)


def assert_matches_distribution(values, weights):
    """Assert that each value's count is within six standard deviations of its expected count."""
    counts = Counter(values)
    n = len(values)
    total_weight = sum(weights.values())
    assert counts.keys() <= weights.keys()
    for value, weight in weights.items():
        p = weight / total_weight
        assert abs(counts[value] - n * p) <= 6 * math.sqrt(n * p * (1 - p)) + 1, value


def uniform_date_weights(start, n_days):
    return Counter(str(start + timedelta(days=day)) for day in range(n_days))


def test_customer_distributions(spark):
    ids, ages, genders, cities, signup_dates, plans, churn_flags = zip(
        *synthetic.generate_customers(spark, 100_001).collect()
    )
    assert ids == tuple(f"C{n:05d}" for n in range(1, 100_002))
    valid_age_weights = {str(age): 0.96 / 53 for age in range(18, 71)}
    assert_matches_distribution(
        ages, valid_age_weights | dict.fromkeys(["-5", "200", None], 0.04 / 3)
    )
    assert_matches_distribution(genders, {"M": 2, "F": 2, "UNKNOWN": 1, None: 1})
    assert_matches_distribution(cities, Counter([*synthetic.CITIES, None]))
    assert_matches_distribution(
        signup_dates, uniform_date_weights(date(2021, 1, 1), 731)
    )
    joint_weights = {
        (plan, flag): 3 - 2 * flag for plan in synthetic.PLANS for flag in (0, 1)
    }
    assert_matches_distribution(list(zip(plans, churn_flags)), joint_weights)


def test_transaction_distributions(spark, sample_dir):
    n_customers, n_transactions = (
        df.count() for df in inputs.read_raw_tables(spark, sample_dir)
    )
    customer_weights = Counter(
        row[0] for row in stand_ins.synth_customers(spark, sample_dir).collect()
    )
    ids, customer_ids, txn_dates, amounts, products, channels, ingest_seqs = zip(
        *stand_ins.synth_transactions(spark, sample_dir).collect()
    )
    assert len(customer_weights) == n_customers
    assert list(zip(ids, ingest_seqs)) == [
        (f"TXN{i:06d}", i) for i in range(1, n_transactions + 1)
    ]
    assert_matches_distribution(customer_ids, customer_weights)
    assert_matches_distribution(txn_dates, uniform_date_weights(date(2022, 1, 1), 730))
    assert all(
        10 <= amount <= 5000 and amount == round(amount, 2) for amount in amounts
    )
    assert_matches_distribution(
        [min((amount - 10) // 499, 9) for amount in amounts], Counter(range(10))
    )
    joint_weights = Counter(
        (p, c) for p in synthetic.PRODUCT_TYPES for c in synthetic.CHANNELS
    )
    assert_matches_distribution(list(zip(products, channels)), joint_weights)


def test_generated_rows_depend_on_seed_but_not_partition_count(spark, monkeypatch):
    def generate(seed):
        return [
            Counter(collect_rows(df))
            for df in generate_synthetic_tables(spark, 500, 3000, seed).values()
        ]

    baseline = generate(1)
    monkeypatch.setattr(synthetic, "ROWS_PER_TASK", 37)
    assert generate(1) == baseline != generate(2)


def test_synthetic_tables_trigger_every_quality_check(spark):
    findings = quality_report(**generate_synthetic_tables(spark)).collect()
    assert {row.check_name for row in findings} == MESSAGES.keys()
    assert "DUPLICATE transaction_ids: 300 rows" in [row.message for row in findings]


def test_later_defects_override_earlier_defects(spark, sample_dir):
    rows = stand_ins.inject_defects(spark, sample_dir).collect()
    originals = {
        row.ingest_seq: row.amount
        for row in fetch_sql_records(sample_dir, "raw_amounts")
    }
    assert {row.ingest_seq: row.original_amount for row in rows} == originals
    assert all(
        row.amount == row.original_amount for row in rows if row.defect == "none"
    )
    outcomes = [
        row.defect if row.defect == "none" else (row.defect, row.amount) for row in rows
    ]
    sentinels = {("sentinel", value): 0.97 * 0.01 / 3 for value in (-50, 0, 999999)}
    assert_matches_distribution(
        outcomes, {"none": 0.97 * 0.99, ("nulled", None): 0.03} | sentinels
    )


def test_inject_defects_supports_type_mismatches(spark):
    df = spark.range(20).selectExpr("id", "id AS age")
    corrupted_df = inject_defects(
        df, "id", "age", [Defect("word", 1, ["forty"])], as_string=True
    )
    assert set(collect_rows(corrupted_df.drop("id"))) == {("forty", "word")}


def test_injected_duplicates_are_appended_and_removed_by_dedup(spark, awkward_dir):
    raw_by_seq = {
        row.ingest_seq: row
        for row in inputs.read_raw_tables(spark, awkward_dir)[1].collect()
    }
    result_df = stand_ins.inject_duplicates(spark, awkward_dir)
    duplicates = result_df.filter("copy_of IS NOT NULL").collect()
    assert result_df.count() == len(raw_by_seq) + 300
    assert sorted(row.ingest_seq - max(raw_by_seq) for row in duplicates) == list(
        range(1, 301)
    )
    assert_same_rows(
        [row[1:-1] for row in duplicates],
        [raw_by_seq[row.copy_of][1:] for row in duplicates],
        True,
    )
    source_seqs = {row.copy_of for row in duplicates}
    assert (
        source_seqs <= set(sorted(raw_by_seq)[:1000]) and 225 <= len(source_seqs) <= 290
    )
    assert_matches_sql(
        first_copies(result_df).drop("copy_of"), awkward_dir, "dedup_keep_first"
    )


@pytest.mark.parametrize(("size", "expected"), [(0, 0), (1, 301), (5, 305)])
def test_inject_duplicates_handles_tables_smaller_than_sample_pool(
    spark, size, expected
):
    assert inject_duplicates(spark.range(size), "id").count() == expected


def test_sample_includes_all_transactions_of_sampled_customers(
    spark, sample_dir, tmp_path
):
    population = {
        row.customer_id: row for row in fetch_sql_records(sample_dir, "customer_totals")
    }
    sample = engagement.stratified_customer_sample(
        spark, sample_dir, str(tmp_path)
    ).collect()
    stratum_sizes = Counter((row.plan, row.is_churned) for row in population.values())
    sample_sizes = Counter((row.plan, row.is_churned) for row in sample)
    assert sample_sizes == {
        stratum: math.ceil(size / 10) for stratum, size in stratum_sizes.items()
    }
    for row in sample:
        totals = population[row.customer_id]
        assert (row.txn_count, row.total_spend) == (
            totals.txn_count,
            float(totals.spend),
        )

    tenures = [row.tenure_days for row in population.values()]
    sample_mean = statistics.mean(
        population[row.customer_id].tenure_days for row in sample
    )
    standard_error = statistics.pstdev(tenures) / math.sqrt(len(sample))
    assert abs(sample_mean - statistics.mean(tenures)) < 4 * standard_error
    stored_df = spark.read.parquet(str(tmp_path / "transactions"))
    assert stored_df.count() == sum(row.txn_count for row in sample)
