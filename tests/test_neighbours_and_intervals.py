"""Test nearest neighbours and bootstrap intervals against NumPy reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from churnsift.jobs import churn, predictions
from churnsift.operators import neighbours
from tests.compare import fetch_sql_records


def test_upgrade_offers_use_exact_nearest_paid_neighbours(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(neighbours, "POINTS_PER_BOX", 40)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 50)
    txns_by_customer = defaultdict(list)
    for row in fetch_sql_records(sample_dir, "clean_transactions"):
        txns_by_customer[row.customer_id].append(
            (row.amount, row.product_type == "Subscription")
        )
    retained = [
        row
        for row in fetch_sql_records(sample_dir, "clean_customers")
        if not row.is_churned
    ]
    histories = [txns_by_customer[row.customer_id] for row in retained]
    features = np.array(
        [
            (r.age, np.log1p(len(h)), *np.mean(h or [(0, 0)], 0))
            for r, h in zip(retained, histories)
        ]
    )
    vectors = dict(
        zip((row.customer_id for row in retained), features / features.std(axis=0))
    )
    paid_vectors = np.array(
        [vectors[row.customer_id] for row in retained if row.plan != "Free"]
    )

    offers_by_customer = defaultdict(list)
    for row in sorted(predictions.upgrade_offers(spark, sample_dir).collect()):
        offers_by_customer[row.customer_id].append(row)
    assert offers_by_customer.keys() == {
        row.customer_id for row in retained if row.plan == "Free"
    }
    for customer_id, rows in offers_by_customer.items():
        expected = np.sort(np.linalg.norm(paid_vectors - vectors[customer_id], axis=1))[
            :5
        ]
        recomputed = [
            np.linalg.norm(vectors[row.neighbour_id] - vectors[customer_id])
            for row in rows
        ]
        assert [row.distance for row in rows] == pytest.approx(expected) == recomputed
        assert len({row.neighbour_id for row in rows}) == 5
        votes = Counter(row.neighbour_plan for row in rows)
        assert {row.offer_plan for row in rows} == {
            min(votes, key=lambda p: (-votes[p], p))
        }


def test_intervals_match_customer_level_bootstrap(spark, sample_dir):
    totals = fetch_sql_records(sample_dir, "customer_totals")
    resamples = np.random.default_rng(0).multinomial(
        len(totals), [1 / len(totals)] * len(totals), 4000
    )
    statuses = "Retained", "Churned"
    metrics = {
        "churn_by_plan": lambda r: (r.plan, 100 * r.is_churned, 1),
        "churn_by_age_group": lambda r: (r.age_group, 100 * r.is_churned, 1),
        "spend_by_churn_status": lambda r: (
            statuses[r.is_churned],
            r.spend,
            r.txn_count,
        ),
        "revenue_by_city": lambda r: (r.city, r.spend, r.txn_count),
    }
    segment_rows = defaultdict(list)
    for analysis, extract_terms in metrics.items():
        for index, (segment, numerator, denominator) in enumerate(
            map(extract_terms, totals)
        ):
            if denominator:
                segment_rows[analysis, segment].append(
                    (index, float(numerator), denominator)
                )

    intervals = churn.report_intervals(spark, sample_dir).collect()
    assert sorted(row[:2] for row in intervals) == sorted(segment_rows)
    for analysis, segment, estimate, low, high in intervals:
        index, numerator, denominator = map(
            np.array, zip(*segment_rows[analysis, segment])
        )
        weights = resamples[:, index][resamples[:, index].any(axis=1)]
        bounds = np.quantile(
            weights @ numerator / (weights @ denominator), [0.004, 0.07, 0.93, 0.996]
        )
        assert estimate == pytest.approx(numerator.sum() / denominator.sum())
        assert bounds[0] - 1e-9 <= low <= bounds[1] + 1e-9
        assert bounds[2] - 1e-9 <= high <= bounds[3] + 1e-9
