"""Test exact global and per-group quantiles against a sort-based Python reference."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnsift.operators import selection
from churnsift.operators.cleaning import Thresholds, fit_thresholds
from churnsift.operators.group_quantiles import group_quantiles
from churnsift.operators.quantiles import Fences, exact_median, iqr_fences
from churnsift.operators.selection import (
    double_at_least,
    double_at_most,
    to_fraction,
    order_statistics,
)
from churnsift.sources.tables import create_literal_df

PROBABILITIES = (0, 0.1, 0.25, 0.5, 0.75, 0.999, 1)
VALUE_GENERATORS = {
    "cents": lambda rng: round(rng.lognormvariate(6.5, 1), 2),
    "one value holds a third": lambda rng: rng.choice(
        [9.99, rng.random() * 20, rng.random()]
    ),
    "close together": lambda rng: 1e9 + rng.randrange(10**6) * 2**-23,
    "ever closer together": lambda rng: 1 + rng.random() ** 40,
    "all magnitudes": lambda rng: rng.choice([-1, 0, 1, 1])
    * 10 ** rng.uniform(-320, 300),
}


def make_values_df(spark, values):
    return create_literal_df(spark, zip(values), "value double")


def reference_quantile(values, probability):
    ordered = sorted(values)
    position = Fraction(str(probability)) * (len(ordered) - 1)
    low, high = (
        Fraction(repr(ordered[round_fn(position)]))
        for round_fn in (math.floor, math.ceil)
    )
    return low + (high - low) * (position - math.floor(position))


def all_quantiles(values):
    return [values.quantile(probability) for probability in PROBABILITIES]


@pytest.mark.parametrize("shape", VALUE_GENERATORS)
def test_quantiles_and_thresholds_are_exact(spark, shape):
    rng = random.Random(1)
    values = [float(VALUE_GENERATORS[shape](rng)) for _ in range(20_000)]
    df = make_values_df(spark, [*values, None, math.nan])
    expected = [
        reference_quantile(values, probability) for probability in PROBABILITIES
    ]
    assert order_statistics(df, "value", all_quantiles) == expected

    q1 = reference_quantile(values, 0.25)
    q3 = reference_quantile(values, 0.75)
    inliers = [
        value for value in values if 0 <= Fraction(repr(value)) <= q3 + 3 * (q3 - q1)
    ]
    thresholds = fit_thresholds(df, "value")
    assert [value for value in values if 0 <= value <= thresholds.ceiling] == inliers
    assert thresholds.fill == float(reference_quantile(inliers, 0.5))


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=40)
)
def test_quantiles_are_exact_for_arbitrary_finite_doubles(spark, values):
    expected = [
        reference_quantile(values, probability) for probability in PROBABILITIES
    ]
    assert (
        order_statistics(make_values_df(spark, values), "value", all_quantiles)
        == expected
    )


@settings(database=None, derandomize=True)
@given(st.fractions(min_value=-(10**12), max_value=10**12))
def test_limits_round_down_and_up_to_nearest_double(limit):
    lower = double_at_most(limit)
    upper = double_at_least(limit)
    assert to_fraction(lower) <= limit < to_fraction(math.nextafter(lower, math.inf))
    assert to_fraction(math.nextafter(upper, -math.inf)) < limit <= to_fraction(upper)


def test_fit_thresholds_scans_large_input_twice_and_collects_few_rows(
    spark, monkeypatch
):
    collected_bins = []
    original_count_bins = selection._count_bins

    def count_bins_spy(*args):
        collected_bins.append(original_count_bins(*args))
        return collected_bins[-1]

    monkeypatch.setattr(selection, "_count_bins", count_bins_spy)
    fit_thresholds(
        spark.range(3_000_000).selectExpr("round(exp(6.5 + randn(1)), 2) AS a"), "a"
    )
    assert len(collected_bins) == 2
    assert sum(map(len, collected_bins)) < 15_000


def test_infinite_values_are_outliers(spark):
    df = make_values_df(spark, [-math.inf, 1.0, 2.0, 3.0, math.inf])
    assert iqr_fences(df, "value") == Fences(1, 3, -5, 9)


def test_all_missing_column_has_no_statistics(spark):
    df = make_values_df(spark, [None, math.nan])
    assert exact_median(df, "value") is None
    assert fit_thresholds(df, "value") == Thresholds(0, math.inf, None)


@pytest.mark.parametrize("small_group_rows", [0, 50, 10**6])
def test_group_quantiles_are_exact_for_small_and_large_groups(
    spark, like_a_cluster, small_group_rows
):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot", None, f"key {rng.randrange(400)}"]),
            rng.choice(
                [
                    9.99,
                    0.0,
                    None,
                    rng.randrange(-500, 5000) / 100,
                    rng.randrange(99) / 8,
                ]
            ),
        )
        for _ in range(6000)
    ]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    df = create_literal_df(
        spark, [*rows, ("no values", math.nan)], "key string, value double"
    )
    probabilities = {"q1": 0.25, "median": 0.5, "p90": 0.9, "highest": 1}
    result = group_quantiles(
        df, ["key"], "value", probabilities, small_group_rows
    ).collect()
    assert len(result) == len(groups)
    for key, n_values, *quantiles in result:
        assert n_values == len(groups[key])
        assert quantiles == [
            reference_quantile(groups[key], p) for p in probabilities.values()
        ]


def test_group_quantiles_handles_large_groups_with_non_nullable_keys(spark):
    df = spark.range(10).selectExpr("id < 4 AS key", "id AS value")
    medians_df = group_quantiles(
        df, ["key"], "value", {"median": 0.5}, small_group_rows=5
    )
    assert sorted(medians_df.collect()) == [(False, 6, 6.5), (True, 4, 1.5)]


def test_dense_high_precision_values_are_rebinned_without_rounding(spark, plans):
    df = spark.range(3001).selectExpr("0 AS key", "1 + id / 1e9 AS value")
    probabilities = {"q1": 0.25, "median": 0.5}
    [row] = group_quantiles(
        df, ["key"], "value", probabilities, small_group_rows=50, scale=9
    ).collect()
    assert (float(row.q1), float(row.median)) == (1.00000075, 1.0000015)
    # Expect one pass each for the coarse bins, the refined bins, and the remaining values.
    assert sum("Window" in plan for plan in plans) == 3
    with pytest.raises(Exception, match="scale 6"):
        group_quantiles(df, ["key"], "value", probabilities).collect()
