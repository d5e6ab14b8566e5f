"""Boundary value tests for column expressions."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, transform

from churnsift.functions import csv_fields, dates, labels, money, parsing
from churnsift.plans.cleaning import AGE_EDGES, AGE_LABELS
from churnsift.sources.tables import create_literal_df


def assert_maps(spark, function, types, expected):
    """Assert that ``function`` maps each key of ``expected`` to its value.

    ``types`` is a space-separated list of the input columns' SQL types.
    """
    rows = [key if isinstance(key, tuple) else (key,) for key in expected]
    df = create_literal_df(
        spark, rows, ", ".join(f"c{i} {t}" for i, t in enumerate(types.split()))
    )
    results = [row[0] for row in df.select(function(*map(col, df.columns))).collect()]
    assert dict(zip(expected, results)) == expected


def test_try_number_accepts_only_ascii_decimals(spark):
    valid = {
        " 42 ": 42,
        "+31": 31,
        "-5": -5,
        "027": 27,
        "4.5e1": 45,
        "5.": 5,
        ".5": 0.5,
    }
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "1d",
        "1_000",
        "0x1A",
        "4,5",
        "４２",
        "42\n",
        "\t42",
        "e5",
    ]
    assert_maps(spark, parsing.try_number, "string", valid | dict.fromkeys(invalid))


def test_try_int_accepts_only_32_bit_integers(spark):
    expected = {
        " +7 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
        "": None,
    }
    assert_maps(spark, parsing.try_int, "string", expected)


def test_try_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2022-1-05",
        "2022-01",
        " 2022-01-05",
        "2022-01-05T00",
        "0000-01-01",
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert_maps(spark, parsing.try_date, "string", expected)
    assert_maps(spark, parsing.parse_date, "string", {None: None})


def test_truncate_int_rounds_towards_zero(spark):
    assert_maps(
        spark,
        parsing.truncate_int,
        "double",
        {43.5: 43, 24.9: 24, -1.9: -1, None: None},
    )


def test_bins_are_right_inclusive(spark):
    expected = {
        17: None,
        18: "18-24",
        24: "18-24",
        25: "25-34",
        54: "45-54",
        90: "55+",
        91: None,
    }
    assert_maps(
        spark, lambda age: labels.bucketize(age, AGE_EDGES, AGE_LABELS), "int", expected
    )


@pytest.mark.parametrize("edges", [(1, 2), (1, 3, 2)])
def test_bucketize_rejects_invalid_edges(spark, edges):
    with pytest.raises(ValueError):
        labels.bucketize(lit(1), edges, ["low", "high"])


def test_churn_status_defaults_to_retained(spark):
    assert_maps(
        spark,
        labels.churn_status,
        "int",
        {1: "Churned", 0: "Retained", None: "Retained"},
    )


def test_ids_are_padded_without_truncation(spark):
    expected = {7: "C00007", 1234567: "C1234567"}
    assert_maps(spark, lambda n: labels.format_text("C%05d", n), "bigint", expected)


def test_rates_round_half_up(spark):
    expected = {
        (1, 16): 6.3,
        (1, 3): 33.3,
        (0, 5): 0,
        (0, 0): None,
        (10**17, 16 * 10**17): 6.3,
    }
    assert_maps(spark, money.rate_pct, "bigint bigint", expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_are_exact_regardless_of_partitioning(spark, partitions):
    rng = random.Random(0)
    limits = [10**digits for digits in range(1, 16)] * 200
    amounts = [Decimal(rng.randrange(-limit, limit)) / 1000 for limit in limits]
    df = create_literal_df(spark, zip([*map(float, amounts), None]), "amount double")
    total = df.repartition(partitions).agg(money.exact_sum("amount")).first()[0]
    assert total == sum(amounts)


def test_mean_avoids_double_rounding(spark):
    expected = {
        (Decimal("10049996"), 10**7): 1.0,
        (Decimal("2.01"), 2): 1.01,
        (Decimal("-2.01"), 2): -1.01,
        (None, 2): None,
    }
    assert_maps(spark, money.rounded_mean, f"{money.MONEY_TYPE} bigint", expected)


def test_period_labels_use_calendar_year(spark):
    days = date(2021, 1, 1), date(2022, 3, 31), date(2024, 12, 30)
    months = ["2021-01", "2022-03", "2024-12"]
    quarters = ["2021Q1", "2022Q1", "2024Q4"]
    assert_maps(spark, dates.month_label, "date", dict(zip(days, months)))
    assert_maps(spark, dates.quarter_label, "date", dict(zip(days, quarters)))


def test_quarter_offset_crosses_year_boundary():
    assert dates.quarter_start(date(2024, 2, 29), -1) == date(2023, 10, 1)
    assert dates.quarter_start(date(2023, 12, 31), 1) == date(2024, 1, 1)


def test_csv_parsing_enforces_strict_quoting(spark):
    expected = {
        "a,,c": ["a", "", "c"],
        '"a,b","""",': ["a,b", '"', ""],
        '"",""': ["", ""],
        'a"b,c': None,
        '"a"b,c': None,
        '"open,c': None,
    }

    def parse_fields(line):
        return transform(csv_fields.split_fields(line), csv_fields.unquote)

    assert_maps(spark, parse_fields, "string", expected)
