"""Tests that lookup cost scales with batch size, not with history size or batch count."""

import re

import pytest
from pyspark.sql.functions import concat, lit

from churnsift.operators.ledger import KeyIndex
from churnsift.sources import keyed
from churnsift.sources.keyed import KeyedTable
from churnsift.sources.tables import create_literal_df
from tests.plans import get_executed_plan


@pytest.mark.parametrize("max_broadcast", [0, 2**20])
def test_small_lookup_prunes_files_and_avoids_sort(
    spark, like_a_cluster, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(keyed, "BYTES_PER_FILE", 1000)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", max_broadcast)
    table = KeyedTable(spark, str(tmp_path / "it's here"), "id string", ["id"])
    table.write(spark.range(1000, 2000).select(concat(lit('é"'), "id").alias("id")), 0)
    lookup_keys = ['é"1000', 'é"1999', 'é"1999', "a", "😀"]
    matched_df = table.lookup(create_literal_df(spark, zip(lookup_keys), "id string"))
    assert sorted(row.id for row in matched_df.collect()) == lookup_keys[:2]
    assert len(matched_df.inputFiles()) == 2 < len(table.read().inputFiles()) / 4
    assert not re.search(r"\bSort", get_executed_plan(matched_df))


@pytest.mark.slow
def test_key_index_compacts_batches_and_allows_replay_of_latest(spark, tmp_path):
    key_index = KeyIndex(spark, str(tmp_path), "id bigint", ["id"])
    with pytest.raises(FileNotFoundError, match="seed"):
        key_index.add(spark.range(1), 1)
    key_index.seed(spark.range(-9, 1))
    seed_files = set(key_index.table.read().inputFiles())
    for batch in sorted([*range(1, 31), 8, 15]):
        candidates = create_literal_df(
            spark, zip({-5, batch // 2, batch - 1, batch}), "id bigint"
        )
        assert key_index.add(candidates, 2 * batch).collect() == [(batch,)]
        files = set(key_index.table.read().inputFiles())
        assert seed_files < files and len({path.split("/")[-2] for path in files}) <= 5
    assert sorted(row.id for row in key_index.table.read().collect()) == list(
        range(-9, 31)
    )
