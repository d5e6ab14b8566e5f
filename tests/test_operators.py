"""Test table operators against brute-force implementations on skewed and edge-case data."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, lit, spark_partition_id

from churnsift.functions.money import exact_sum
from churnsift.operators import (
    checks,
    cleaning,
    ordering,
    relational,
    sampling,
    skew,
    timelines,
)
from churnsift.operators.duplicates import dedup_keep_first
from churnsift.operators.profiling import profile_columns
from churnsift.sources.tables import create_literal_df
from tests.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: 30,000 rows, a third with key 7 and a sixth with a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 1000 END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, facts, how):
    lookup_df = spark.range(5, 600).selectExpr("id AS key", "id * 2 AS value")
    joined_df = skew.lookup_join(facts, lookup_df, ["key"], how, hot_key_rows=1000)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(facts.join(lookup_df, "key", how))
    )


def test_salted_join_matches_standard_join(spark, facts):
    right_df = spark.range(60).selectExpr("id % 20 AS key", "id AS value")
    joined_df = skew.salted_join(facts, right_df, ["key"], "id", hot_key_rows=1000)
    assert_same_rows(collect_rows(joined_df), collect_rows(facts.join(right_df, "key")))


def test_skew_joins_spread_hot_key_across_partitions(spark, facts):
    lookup_df = spark.range(1000).toDF("key")
    for joined_df in (
        skew.lookup_join(facts, lookup_df, ["key"], hot_key_rows=1000),
        skew.salted_join(facts, lookup_df, ["key"], "id", hot_key_rows=1000),
    ):
        sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert max(sizes) < sum(sizes) / 4


def test_lookup_join_rejects_mismatched_key_types(spark, facts):
    with pytest.raises(TypeError):
        skew.lookup_join(facts, create_literal_df(spark, [(7,)], "key int"), ["key"])


def test_row_numbers_follow_sort_order_without_gaps(facts):
    numbered_df = ordering.with_row_number(facts, [desc_nulls_last("key"), "id"])
    sorted_rows = sorted(
        collect_rows(facts), key=lambda row: (row[1] is None, -(row[1] or 0), row[0])
    )
    assert_same_rows(
        collect_rows(numbered_df), [(*row, n) for n, row in enumerate(sorted_rows, 1)]
    )


def test_running_totals_accumulate_across_partitions(spark):
    counts_df = spark.range(5000).selectExpr("-id AS value", "id % 7 AS n")
    totals_df = ordering.with_running_totals(counts_df, ["value"], {"so_far": "n"})
    expected = list(accumulate(n for _, n in sorted(collect_rows(counts_df))))
    assert [
        running_total for _, _, running_total in sorted(collect_rows(totals_df))
    ] == expected


def test_null_keys_are_treated_as_duplicates(spark):
    df = create_literal_df(
        spark, [(None, 3), (None, 1), (None, 2), ("a", 4)], "key string, n int"
    )
    assert collect_rows(checks.check_duplicate_keys(df, ["key"])) == [
        ("duplicates", "key", 2)
    ]
    assert_same_rows(
        collect_rows(dedup_keep_first(df, ["key"], ["n"])), [(None, 1), ("a", 4)]
    )


def test_operators_handle_unusual_column_names_and_types(spark):
    rows = [
        (1, "5", 2.5),
        (1, "x", math.nan),
        (2, "-3", 1.0),
        (3, None, None),
        (4, "7", 0.5),
    ]
    df = create_literal_df(
        spark, rows, "`order.id` int, `net price` string, `a``b` float"
    )
    rules = checks.CheckRules(
        ["order.id"], {"a`b": 3}, {"net price": (0, 6)}, ["net price"]
    )
    assert {
        row[:2]: row[2] for row in checks.check_table(df, rules).collect() if row[2]
    } == {
        ("nulls", "net price"): 1,
        ("nulls", "a`b"): 2,
        ("duplicates", "order.id"): 1,
        ("invalid_range", "net price"): 4,
        ("negative", "net price"): 1,
    }
    clean_df = cleaning.clean_table(
        df,
        cleaning.CleaningRules(["order.id"], ["a`b"], "net price", fills={"a`b": 0.0}),
    )
    assert sorted(collect_rows(clean_df)) == [(1, 5, 2.5), (3, 6, 0), (4, 7, 0.5)]
    distinct_counts = {
        row.column_name: row.n_distinct for row in profile_columns(df).collect()
    }
    assert distinct_counts == {"order.id": 4, "net price": 4, "a`b": 3}


def test_value_replacements_do_not_chain(spark):
    df = create_literal_df(spark, zip(["a", "b", "A", None]), "letter string")
    swapped_df = cleaning.replace_values(df, "letter", {"a": "b", "b": "a"})
    assert [row.letter for row in swapped_df.collect()] == ["b", "a", "A", None]


def test_revise_merges_only_changed_keys(spark):
    existing_df = create_literal_df(
        spark, [("a", 1), ("a", 2), ("b", 3), ("b", 4)], "key string, n bigint"
    )
    changes_df = create_literal_df(spark, [("b", 5), ("c", 6)], existing_df.schema)
    merged_df = relational.revise(
        existing_df,
        changes_df,
        ["key"],
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )
    assert sorted(collect_rows(merged_df)) == [("a", 1), ("a", 2), ("b", 12), ("c", 6)]


@pytest.mark.parametrize("change_rate", [0, 0.002, 0.5, 1])
def test_collapse_periods_handles_key_spanning_partitions(spark, change_rate):
    rng, records, state = random.Random(3), [], "on"
    for key, size in (("a", 3), ("busy", 3000), ("z", 1)):
        for time in [None, *range(size)]:
            if rng.random() < change_rate:
                state = None if state else "on"
            records.append((key, time, state))
    expected = []
    for key, key_records in groupby(records, key=lambda record: record[0]):
        starts = [
            next(run) for _, run in groupby(key_records, key=lambda record: record[2])
        ]
        ends = [start[1] for start in starts[1:]] + [None]
        expected += [
            (key, n, s[2], s[1], end) for n, (s, end) in enumerate(zip(starts, ends), 1)
        ]
    rng.shuffle(records)
    df = create_literal_df(spark, records, "key string, time int, switch string")
    periods_df = timelines.collapse_periods(df, "key", "time", ["switch"])
    assert_same_rows(collect_rows(periods_df), expected)


def test_late_arriving_day_merges_two_intervals(spark):
    def make_intervals(*specs):
        start = date(2022, 1, 1)
        return [
            ("a", start + timedelta(lo), start + timedelta(hi), n)
            for lo, hi, n in specs
        ]

    df = create_literal_df(
        spark,
        make_intervals(
            (0, 100, 5), (10, 10, 1), (130, 130, 1), (160, 170, 2), (201, 201, 1)
        ),
        "key string, first_date date, last_date date, n bigint",
    )
    merged_df = timelines.merge_intervals(df, "key", "n", max_gap_days=30)
    assert sorted(collect_rows(merged_df)) == make_intervals((0, 170, 9), (201, 201, 1))


def test_join_window_excludes_start_and_includes_end(spark):
    start = datetime(2024, 3, 9, 23, 59)
    week = timedelta(days=7)
    epsilon = timedelta(microseconds=1)
    times = [
        start - epsilon,
        start,
        start + epsilon,
        start + week,
        start + week + epsilon,
    ]
    events_df = create_literal_df(
        spark,
        [("a", *event) for event in enumerate(times)],
        "key string, id int, at timestamp_ntz",
    )
    triggers_df = create_literal_df(
        spark, [("a", start), ("b", start)], "key string, since timestamp_ntz"
    )
    joined_df = timelines.join_within_window(
        events_df, triggers_df, "key", "at", "since", week, "id"
    )
    assert sorted(row.id for row in joined_df.collect()) == [2, 3]


def test_stratified_sample_is_proportional_and_deterministic(facts):
    stratum_sizes = Counter(row.key for row in facts.collect())
    sample = sampling.stratified_sample(facts, "id", ["key"], 0.1).collect()
    quotas = {key: -(-size // 10) for key, size in stratum_sizes.items()}
    assert Counter(row.key for row in sample) == quotas
    assert all(row.weight == stratum_sizes[row.key] / quotas[row.key] for row in sample)
    repartitioned = sampling.stratified_sample(
        facts.repartition(3), "id", ["key"], 0.1
    ).collect()
    reseeded = sampling.stratified_sample(facts, "id", ["key"], 0.1, seed=1).collect()
    assert set(sample) == set(repartitioned) != set(reseeded)


def test_heavy_hitters_threshold_is_inclusive(spark):
    key_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 200 = 1 AND id > 1 THEN -2 ELSE id END AS key"
    df = spark.range(100_000).selectExpr(key_expr)
    assert collect_rows(sampling.heavy_hitters(df, "key", 0.005)) == [(-1, 500, 0.005)]


def test_group_totals_preserve_precision_or_raise(spark):
    def compute_total(value, **options):
        df = spark.range(1000).select(lit(0).alias("key"), lit(value).alias("value"))
        return relational.group_aggregate(df, ["key"], "value", **options).first().total

    assert compute_total(1.0004) == 1000.4
    assert compute_total(0.1 + 0.2) == 300
    assert compute_total(1e-12, scale=12) == 1e-9
    for value, scale in ((1.0004, 3), (math.inf, 6)):
        with pytest.raises(Exception, match=f"scale {scale}"):
            compute_total(value, scale=scale)
    with pytest.raises(Exception, match="infinite"):
        spark.range(2).agg(exact_sum(lit(math.inf))).collect()
