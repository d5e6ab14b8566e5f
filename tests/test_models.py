"""Tests that models outperform simple baselines on held-out data, without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from churnsift.jobs import inputs, predictions
from churnsift.jobs.catalog import get_module_jobs
from churnsift.models import anomalies, churn, fitting, forecast, plan, segments, spend
from churnsift.models.features import is_held_out
from churnsift.models.logistic import fit_logistic
from churnsift.settings import DEFAULTS
from churnsift.sources.tables import create_literal_df
from tests.compare import collect_rows, fetch_sql_records

QUARTER_START = date(2023, 10, 1)


@pytest.fixture(scope="module")
def totals(sample_dir):
    return {
        row.customer_id: row for row in fetch_sql_records(sample_dir, "customer_totals")
    }


@pytest.fixture(scope="module")
def clean(spark, sample_dir):
    return inputs.load_clean_tables(spark, sample_dir, DEFAULTS, ages=True)


def column_to_array(rows, column):
    return np.array([getattr(row, column) for row in rows], dtype=float)


def area_under_curve(scores, labels):
    concordance = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return (concordance.mean() + 1) / 2


def perturb_future_transactions(transactions):
    amount = when(col("txn_date") >= QUARTER_START, 1.0).otherwise(col("amount"))
    return transactions.withColumn("amount", amount).filter(
        col("txn_date") < date(2023, 11, 1)
    )


def test_odds_ratios_match_newtons_method(spark, sample_dir, totals):
    rows = list(totals.values())
    design = np.array(
        [
            [1, (row.age - 40) / 10, row.tenure_days / 365, math.log1p(row.txn_count)]
            + [row.plan == name for name in ("Basic", "Pro", "Enterprise")]
            for row in rows
        ]
    )
    penalty = np.diag([0] + [0.001] * 6)
    weights = np.zeros(7)
    for _ in range(20):
        risk = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (risk - column_to_array(rows, "is_churned")) / len(rows)
            + penalty @ weights
        )
        hessian = design.T * (risk * (1 - risk)) @ design / len(rows) + penalty
        weights -= np.linalg.solve(hessian, gradient)
    terms = [
        "intercept",
        "age",
        "tenure",
        "frequency",
        "plan_basic",
        "plan_pro",
        "plan_enterprise",
    ]
    ratios = dict(collect_rows(predictions.churn_odds_ratios(spark, sample_dir)))
    assert ratios == pytest.approx(dict(zip(terms, np.exp(weights))), rel=1e-8)


def test_coefficient_is_finite_under_perfect_separation(spark):
    rows = [(int(value > 0), float(value)) for value in (-300, -2, -1, 1, 2, 5000)]
    df = create_literal_df(spark, rows, "flag int, term double")
    weights = fit_logistic(df, "flag", ["term"], penalty=0.0005)
    design = np.array([[1, term] for _, term in rows])
    residuals = (1 + np.tanh(design @ weights / 2)) / 2 - [label for label, _ in rows]
    gradient = design.T @ residuals / len(rows) + [0, 0.001 * weights[1]]
    assert gradient == pytest.approx([0, 0], abs=1e-10)


def test_risk_model_beats_recency_and_base_rate_baselines(
    spark, sample_dir, totals, tmp_path
):
    scores = predictions.churn_risk_scores(spark, sample_dir, str(tmp_path)).collect()
    assert sorted(row.customer_id for row in scores) == sorted(totals)
    assert all(row.held_out == (row.customer_id[-1] in "05") for row in scores)
    held_out = [row for row in scores if row.held_out]
    risks = column_to_array(held_out, "risk")
    labels = column_to_array(held_out, "is_churned")
    last_purchase_dates = [
        totals[row.customer_id].last_purchase or date.min for row in held_out
    ]
    recency_scores = np.array([-day.toordinal() for day in last_purchase_dates])
    base_rate = np.mean([row.is_churned for row in scores if not row.held_out])
    assert area_under_curve(risks, labels) > area_under_curve(recency_scores, labels)
    assert np.mean((risks - labels) ** 2) < 0.9 * np.mean((base_rate - labels) ** 2)

    model_path = str(tmp_path / "risk_model")
    rescored = predictions.churn_risk_scores(
        spark, sample_dir, saved_model=model_path
    ).collect()
    assert set(rescored) == set(scores)


def test_held_out_labels_do_not_leak_into_risk_scores(clean):
    customers, transactions = clean

    def train_and_score(df):
        examples = churn.build_risk_examples(df, transactions)
        scores = churn.score_risk(examples, churn.train_risk_model(examples))
        return dict(collect_rows(scores.select("customer_id", "risk")))

    flipped_label = when(is_held_out(), 1 - col("is_churned")).otherwise(
        col("is_churned")
    )
    perturbed_df = customers.withColumn("is_churned", flipped_label)
    assert train_and_score(perturbed_df) == pytest.approx(
        train_and_score(customers), abs=2e-6
    )


def test_plan_model_beats_always_free_baseline(spark, sample_dir, totals):
    rows = predictions.predict_missing_plan(spark, sample_dir).collect()
    assert sorted(row.customer_id for row in rows) == sorted(totals)
    assert all((row.role == "missing") == (row.given_plan is None) for row in rows)
    training_plans = {row.given_plan for row in rows if row.role == "train"}
    assert {row.predicted_plan for row in rows} <= training_plans
    held_out = [row for row in rows if row.role == "held_out"]
    accuracy = np.mean([row.predicted_plan == row.given_plan for row in held_out])
    assert accuracy > np.mean([row.given_plan == "Free" for row in held_out]) + 0.1


def test_held_out_plans_do_not_leak_into_predictions(clean):
    customers, transactions = clean

    def predict_plans(given_plan):
        df = customers.withColumns({"given_plan": given_plan, "plan": given_plan})
        result = plan.predict_missing_plan(df, transactions)
        return dict(collect_rows(result.select("customer_id", "predicted_plan")))

    perturbed_plan = when(is_held_out(), "Platinum").otherwise(col("plan"))
    assert predict_plans(perturbed_plan) == predict_plans(col("plan"))


def test_plan_model_predicts_all_classes_from_rare_products(spark):
    customer_rows = [
        (f"C{n}{suffix}", f"plan {n}") for n in range(25) for suffix in range(10)
    ]
    customers = create_literal_df(
        spark, customer_rows, "customer_id string, given_plan string"
    ).withColumns(dict.fromkeys(("age", "tenure_days", "is_churned"), lit(1)))
    purchases = [
        (key, product)
        for key, plan_name in customer_rows
        for product in (*"AABBCCDDEEFFGG", plan_name)
    ]
    transactions = create_literal_df(
        spark, purchases, "customer_id string, product_type string"
    )
    transactions = transactions.withColumns({"channel": lit("Web"), "amount": lit(9.0)})
    rows = plan.predict_missing_plan(customers, transactions).collect()
    assert {row.customer_id: row.predicted_plan for row in rows} == dict(customer_rows)


def test_fit_raises_on_non_convergence(clean, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_ITERATIONS", 2)
    customers = clean[0].withColumn("given_plan", col("plan"))
    for model in (plan.predict_missing_plan, segments.customer_clusters):
        with pytest.raises(ArithmeticError, match="did not converge"):
            model(customers, clean[1])


def test_risk_drift_scores_both_snapshots_with_same_model(spark, sample_dir, totals):
    rows = predictions.churn_risk_drift(spark, sample_dir).collect()
    baseline_counts = {
        row.customer_id: row.txns_before for row in rows if row.risk_before is not None
    }
    assert baseline_counts == {key: row.txn_count for key, row in totals.items()}
    merged_counts = Counter(
        row.customer_id
        for row in fetch_sql_records(sample_dir, "merge_transaction_feed")
    )
    assert all(row.txns_after in (None, merged_counts[row.customer_id]) for row in rows)

    before = column_to_array(rows, "risk_before")
    after = column_to_array(rows, "risk_after")
    samples = [np.sort(sample[~np.isnan(sample)]) for sample in (before, after)]
    ecdfs = [
        np.searchsorted(sample, np.concatenate(samples), "right") / len(sample)
        for sample in samples
    ]
    [(drift, retrain)] = {(row.drift, row.retrain) for row in rows}
    assert drift == pytest.approx(np.abs(ecdfs[0] - ecdfs[1]).max()) and retrain == (
        drift > 0.1
    )
    has_new_txns = column_to_array(rows, "txns_after") > column_to_array(
        rows, "txns_before"
    )
    assert np.nanmean((after - before)[has_new_txns]) < np.nanmean(
        (after - before)[~has_new_txns]
    )


def test_spend_model_beats_previous_quarter_baseline(spark, sample_dir, totals):
    quarterly_spend = defaultdict(float)
    for row in fetch_sql_records(sample_dir, "clean_transactions"):
        quarterly_spend[row.customer_id, row.txn_quarter] += row.amount
    rows = predictions.predict_quarter_spend(spark, sample_dir).collect()
    assert sorted(row.customer_id for row in rows) == sorted(totals)
    for customer, previous, actual, predicted in rows:
        assert previous == pytest.approx(quarterly_spend[customer, "2023Q3"])
        assert actual == pytest.approx(quarterly_spend[customer, "2023Q4"])
        assert 0 <= predicted < math.inf

    def compute_log_error(column):
        return np.linalg.norm(
            np.log1p(column_to_array(rows, column))
            - np.log1p(column_to_array(rows, "actual_spend"))
        )

    assert compute_log_error("predicted_spend") < 0.9 * compute_log_error(
        "previous_spend"
    )


def test_spend_model_ignores_future_data_and_churn_label(clean):
    def predict_spend(customers, transactions):
        result = spend.predict_quarter_spend(customers, transactions, QUARTER_START)
        return dict(collect_rows(result.select("customer_id", "predicted_spend")))

    perturbed_predictions = predict_spend(
        clean[0].drop("is_churned"), perturb_future_transactions(clean[1])
    )
    assert perturbed_predictions == pytest.approx(predict_spend(*clean))


def test_clusters_have_lower_inertia_than_spend_quintiles(spark, sample_dir, totals):
    rows = predictions.customer_clusters(spark, sample_dir).collect()
    buyers = [row for row in totals.values() if row.txn_count]
    expected = {row.customer_id: (row.txn_count, float(row.spend)) for row in buyers}
    assert {
        row.customer_id: (row.txn_count, row.total_spend) for row in rows
    } == expected
    log_features = np.log1p(
        [(row.txn_count, row.total_spend, row.recency_days) for row in rows]
    )
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    clusters = column_to_array(rows, "cluster").astype(int)
    spend_quintiles = np.argsort(np.argsort(log_features[:, 1])) * 5 // len(rows)

    def compute_squared_distances(labels):
        centroids = np.array([points[labels == label].mean(0) for label in range(5)])
        return ((points[:, None] - centroids) ** 2).sum(2)

    def compute_inertia(labels):
        return compute_squared_distances(labels)[np.arange(len(rows)), labels].sum()

    assert set(clusters) == set(range(5))
    assert np.mean(compute_squared_distances(clusters).argmin(1) == clusters) > 0.97
    assert compute_inertia(clusters) < 0.8 * compute_inertia(spend_quintiles)
    churn_flags = column_to_array(
        [totals[row.customer_id] for row in rows], "is_churned"
    )
    churn_rates = [churn_flags[clusters == label].mean() for label in range(5)]
    assert column_to_array(rows, "cluster_churn") == pytest.approx(
        [churn_rates[c] for c in clusters]
    )


def test_forecast_beats_channel_daily_mean_baseline(spark, sample_dir):
    transactions = fetch_sql_records(sample_dir, "clean_transactions")
    history_days = (QUARTER_START - min(row.txn_date for row in transactions)).days
    daily_means, actual = Counter(), Counter()
    for row in transactions:
        actual[row.txn_date, row.channel] += row.amount
        if row.txn_date < QUARTER_START:
            daily_means[row.channel] += row.amount / history_days
    rows = predictions.forecast_daily_revenue(spark, sample_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 92 * len(daily_means)
    assert column_to_array(rows, "actual_revenue") == pytest.approx(
        [actual[row[:2]] for row in rows]
    )
    error = sum(abs(row.forecast_revenue - row.actual_revenue) for row in rows)
    assert error < 0.8 * sum(
        abs(daily_means[row.channel] - row.actual_revenue) for row in rows
    )


def test_forecast_ignores_future_data(clean):
    def run_forecast(transactions):
        rows = forecast.forecast_daily_revenue(
            transactions, QUARTER_START, DEFAULTS.as_of
        ).collect()
        return {row[:2]: row.forecast_revenue for row in rows}

    assert run_forecast(perturb_future_transactions(clean[1])) == run_forecast(clean[1])


def test_forecast_is_stable_across_history_lengths(spark):
    def simulate_revenue(day):
        return round(1000 + 300 * math.sin(2 * math.pi * day / 365.25), 2)

    rows = [
        (str(history_days), QUARTER_START + timedelta(day), simulate_revenue(day))
        for history_days in (10, 449, 450)
        for day in range(-history_days, 92)
    ]
    transactions = create_literal_df(
        spark, rows, "channel string, txn_date date, amount double"
    )
    forecasts = forecast.forecast_daily_revenue(
        transactions, QUARTER_START, DEFAULTS.as_of
    )
    mae = avg(F.abs(col("forecast_revenue") - col("actual_revenue")))
    errors = dict(collect_rows(forecasts.groupBy("channel").agg(mae)))
    assert errors["449"] == pytest.approx(errors["450"], abs=1) and errors["450"] < 10
    assert errors["10"] < 200


def test_anomaly_scores_are_relative_to_customer_baseline(spark):
    baseline_amounts = {"thrifty": 20.0, "lavish": 2000.0} | {
        f"C{n}": 200.0 for n in range(40)
    }
    rows = [
        (f"{customer} {n}", customer, amount * (1 + n % 5 / 20), "Addon", "Web")
        for customer, amount in baseline_amounts.items()
        for n in range(30)
    ]
    rows += [
        ("splurge", "thrifty", 2000.0, "Addon", "Web"),
        ("tiny", "C1", 5.0, "Addon", "Web"),
    ]
    rows += [(f"zero {n}", "lavish", 0.0, "Addon", "Web") for n in range(300)]
    transactions = create_literal_df(
        spark,
        rows,
        "transaction_id string, customer_id string, amount double, product_type string, "
        "channel string",
    )
    customers = create_literal_df(
        spark, [(c, "Pro") for c in baseline_amounts], "customer_id string, plan string"
    )
    scored = anomalies.score_transactions(customers, transactions)
    assert scored.filter("score IS NOT NULL").count() == len(rows)
    ranked = anomalies.rank_anomalies(scored).orderBy("rank").collect()
    directions = {row.transaction_id: row.direction for row in ranked[:2]}
    assert directions == {"splurge": "high", "tiny": "low"}
    assert abs(ranked[0].score) > abs(ranked[1].score)
    assert [(row.rank, row.direction) for row in ranked[2:]] == [
        (n, "zero") for n in range(3, 303)
    ]


@pytest.mark.parametrize(
    "tables", ["awkward_dir", "worked_dir", "valueless_dir", "empty_dir"]
)
@pytest.mark.parametrize("name", get_module_jobs(predictions))
def test_models_handle_small_or_empty_training_data(spark, request, name, tables):
    result = get_module_jobs(predictions)[name](spark, request.getfixturevalue(tables))
    if name == "churn_risk_drift":
        result = result.dropna(subset=["txns_before", "txns_after"])
    values = [value for row in result.drop("given_plan").collect() for value in row]
    if name == "churn_odds_ratios" and tables in ("valueless_dir", "empty_dir"):
        assert values[1::2] == [None] * 7
    else:
        assert None not in values
        assert all(math.isfinite(value) for value in values if isinstance(value, float))
