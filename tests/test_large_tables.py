"""Tests that large-table code paths return the same results with less memory and shuffling."""

import re

import pytest

from churnsift.jobs import cleaning
from churnsift.operators import duplicates
from churnsift.operators.profiling import profile_columns
from churnsift.sources.tables import MAX_OPEN_FILES_KEY, write_partitioned
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.plans import get_executed_plan


def test_profile_repartitions_high_cardinality_columns_before_aggregating(spark):
    df = spark.range(60_000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'busy' WHEN 1 THEN concat('C', id) END AS account",
        "CASE id % 2 WHEN 0 THEN 'Web' ELSE 'API' END AS channel",
    )
    profile = profile_columns(df, values_per_task=2000)
    plan = get_executed_plan(profile)
    exchanges = re.findall(
        r"Exchange hashpartitioning\(value#\w+, (\d+)\), REPARTITION.*\n(.*)", plan
    )
    assert len(exchanges) == 2
    assert all(
        int(num_partitions) >= 30 and "Aggregate" not in child
        for num_partitions, child in exchanges
    )
    assert "Sort [" not in plan
    assert_same_rows(
        collect_rows(profile),
        [
            ("id", 60_000, 0, 60_000, 1, None, None),
            ("account", 60_000, 20_000, 20_001, 20_000, "busy", 6),
            ("channel", 60_000, 0, 2, 30_000, "API", 3),
        ],
    )


@pytest.mark.parametrize("cell_bits", [0, duplicates.MAX_CELL_BITS])
def test_dedup_shuffles_only_candidate_duplicates(
    spark, like_large_tables, monkeypatch, plans, cell_bits
):
    monkeypatch.setattr(duplicates, "MAX_CELL_BITS", cell_bits)
    key_expr = "CASE WHEN id < 5200 THEN concat('T', id % 5000) WHEN id >= 5210 THEN 'busy' END AS key"
    df = spark.range(30_000).selectExpr("id", key_expr)
    deduped_df = duplicates.dedup_mostly_unique(df, ["key"], ["id"])
    assert "BroadcastHashJoin" in plans[-1].split("Exchange hashpartitioning")[1]
    assert "Exchange hashpartitioning" not in get_executed_plan(deduped_df)
    expected = {n: f"T{n}" for n in range(5000)} | {5200: None, 5210: "busy"}
    assert sorted(collect_rows(deduped_df)) == list(expected.items())


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_large_table_cleaning_matches_sql(spark, request, like_large_tables, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        cleaning.clean_transactions(spark, data_dir), data_dir, "clean_transactions"
    )


@pytest.mark.parametrize(("parts", "is_shuffled"), [(2, False), (20, True)])
def test_partitioned_write_shuffles_only_to_avoid_small_files(
    spark, like_large_tables, plans, tmp_path, parts, is_shuffled
):
    df = spark.range(50_000, numPartitions=2).selectExpr("id", f"id % {parts} AS part")
    written_df = write_partitioned(df, str(tmp_path), ["part"])
    assert ("Exchange" in plans[-1]) == is_shuffled
    assert sorted(collect_rows(written_df)) == [(n, n % parts) for n in range(50_000)]
    assert len(written_df.inputFiles()) == (parts if is_shuffled else 2 * parts)
    assert spark.conf.get(MAX_OPEN_FILES_KEY) == "0"
