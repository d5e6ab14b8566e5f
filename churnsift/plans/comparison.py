"""Row-level diff of two stored runs, showing the effect of new data or different settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from churnsift.functions.labels import first_matching_label
from churnsift.plans.quality import union_table_results
from churnsift.plans.run import open_run

ROW_KEYS = {"customers": "customer_id", "transactions": "transaction_id"}


def compare_runs(spark: SparkSession, old_target: str, new_target: str) -> DataFrame:
    """Return one row per ``added``, ``removed`` or ``changed`` clean customer or transaction.

    Both runs must be complete, and neither is modified.
    """
    old = open_run(spark, old_target)
    new = open_run(spark, new_target)
    return union_table_results(
        {t: _diff_rows(old[t], new[t], key) for t, key in ROW_KEYS.items()}
    )


def _diff_rows(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    # Flat columns shuffle less data than a struct plus a second copy of the join key.
    before, after = (
        df.withColumn("_is_there", lit(True)).alias(side)
        for side, df in (("old", old_df), ("new", new_df))
    )
    is_added, is_removed = (
        col(f"{side}._is_there").isNull() for side in ("old", "new")
    )
    col_pairs = {
        name: (col(f"old.{name}"), col(f"new.{name}")) for name in old_df.columns
    }
    changed_cols = concat_ws(
        ",", *(when(~a.eqNullSafe(b), name) for name, (a, b) in col_pairs.items())
    )
    change_type = first_matching_label(
        {"added": is_added, "removed": is_removed}, "changed"
    )
    old_key, new_key = col_pairs[key]
    old_amount, new_amount = col_pairs.get("amount", [lit(None).cast("double")] * 2)
    return (
        before.join(after, old_key == new_key, "full")
        .filter(is_added | is_removed | (changed_cols != ""))
        .select(
            coalesce(old_key, new_key).alias("row_key"),
            change_type.alias("change"),
            when(change_type == "changed", changed_cols).alias("differing_columns"),
            old_amount.alias("old_amount"),
            new_amount.alias("new_amount"),
        )
    )
