"""Tests for scratch storage, incremental tables and CSV files."""

import math
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from churnsift.execution import run_concurrently
from churnsift.operators.cleaning import Thresholds
from churnsift.operators.deliveries import split_into_batches
from churnsift.sources import scratch
from churnsift.sources.csv_files import write_csv
from churnsift.sources.files import join_path, exists, touch
from churnsift.sources.frozen import save_statistics, load_statistics
from churnsift.sources.incremental import AppendTable, SnapshotTable
from churnsift.sources.tables import create_literal_df
from tests.compare import assert_same_rows, collect_rows


def ids(table):
    return sorted(row.id for row in table.collect())


def failing(table):
    return table.withColumn(
        "id", when(col("id") < 0, 0).otherwise(raise_error("no disk"))
    )


def mock_session_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    assert ids(materialized_df) == [0, 1, 2]
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(mock_session_without_checkpoint_dir(master))


def test_local_mode_does_not_require_checkpoint_dir():
    assert scratch.get_checkpoint_dir(mock_session_without_checkpoint_dir("local[8]"))


def test_release_scratch_preserves_files_of_other_applications(spark, monkeypatch):
    other_app_path = join_path(scratch.new_scratch_path(spark, "test"), "file")
    monkeypatch.setattr(scratch, "_own_folders", {})
    current_app_path = join_path(scratch.new_scratch_path(spark, "test"), "file")
    for path in (current_app_path, other_app_path):
        touch(spark, path)
    scratch.release_scratch(spark)
    assert exists(spark, other_app_path) and not exists(spark, current_app_path)


def test_scratch_context_deletes_intermediates_and_preserves_results(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.intermediates(spark) as materialize_result:
        [inner_df] = run_concurrently(spark, [lambda: scratch.materialize(outer_df)])
        result_df = materialize_result(inner_df)
    assert not any(exists(spark, path) for path in inner_df.inputFiles())
    assert ids(result_df) == ids(outer_df) == [0, 1, 2]


def test_append_table_overwrites_replayed_batch_and_ignores_failed_batch(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path / "with space"), "id bigint")
    assert table.read().isEmpty()
    for batch_id, start in ((0, 0), (9, 50), (9, 2), (10, 4)):
        table.write(spark.range(start, start + 2), batch_id)
    with pytest.raises(Exception, match="no disk"):
        table.write(failing(spark.range(2)), 11)
    assert table.batches() == [0, 9, 10]
    assert ids(table.read()) == [0, 1, 2, 3, 4, 5]
    assert ids(table.read(before=10)) == [0, 1, 2, 3]


def test_snapshot_table_applies_version_once_and_survives_failed_update(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.update(lambda _: spark.range(2))
    for version in (1, 1, 5, 3, 11):
        table.update(lambda df: df.selectExpr("id + 10 AS id"), version)
    with pytest.raises(Exception, match="no disk"):
        table.update(failing)
    assert (table.version(), ids(table.read())) == (11, [30, 31])
    assert len(list(tmp_path.iterdir())) == 2


@pytest.mark.parametrize(
    "thresholds", [Thresholds(0, 0.1 + 0.2, 1.015), Thresholds(0, math.inf, None)]
)
def test_saved_statistics_round_trip_exactly(spark, tmp_path, thresholds):
    save_statistics(spark, thresholds, str(tmp_path))
    assert load_statistics(spark, Thresholds, str(tmp_path)) == thresholds


@pytest.mark.parametrize("count", [1, 3, 9])
def test_batches_are_contiguous_and_cover_all_rows(spark, count):
    log_df = create_literal_df(spark, zip([-5, 0, 0, 1, 2**40, 2**62]), "id bigint")
    batches = split_into_batches(log_df, "id", count)
    assert len(batches) == count
    assert [row_id for batch in batches for row_id in ids(batch)] == ids(log_df)


def test_batches_are_equal_in_size_despite_id_gaps(spark):
    log_df = spark.range(300).selectExpr("id * id * id * id * id AS id")
    assert [batch.count() for batch in split_into_batches(log_df, "id")] == [
        100,
        100,
        100,
    ]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    # Synthetic strings chosen to exercise CSV edge cases.
    texts = [None, "", " ", " a ", '"', '""', 'a,"b"', "\\", '\\"', "\\N", "null", "#a"]
    texts += [
        "two\nlines",
        "two\r\nlines",
        "carriage\rreturn",
        "\t",
        "é\U0001f332",
        "x" * 50_000,
    ]
    amounts = [None, 1.015, 1e-7, 123456789012.34]
    rows = [(i, text, amounts[i % 4], text) for i, text in enumerate(texts)]
    df = create_literal_df(
        spark, rows, "position bigint, first string, amount double, last string"
    )
    assert_same_rows(collect_rows(write_csv(df, str(tmp_path))), rows)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
