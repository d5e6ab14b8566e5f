"""Test that corpus operators return the same result when executor state is lost between steps."""

import pytest
from pyspark.sql import DataFrameWriter

from churnsift.llm.near_duplicates import drop_near_duplicates
from churnsift.llm.repeats import remove_repeats
from tests.llm.corpus import (
    collect_multiset,
    replace_random_words,
    generate_text,
    table,
)
from tests.test_lost_executors import simulate_executor_loss


@pytest.mark.slow
def test_result_is_unchanged_by_executor_loss_before_each_write(spark, monkeypatch):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(writer, *args, **kwargs):
        simulate_executor_loss(spark)
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    text = generate_text(0, 200)
    passage = generate_text(1, 80)
    rows = [
        (1, text),
        (2, replace_random_words(text, 0, 1)),
        (3, f"<{passage}|{passage}>"),
    ]
    result_df = remove_repeats(drop_near_duplicates(table(spark, rows)))
    simulate_executor_loss(spark)
    assert collect_multiset(result_df) == collect_multiset(
        table(spark, [(1, text), (3, "<|>")])
    )
