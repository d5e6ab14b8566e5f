"""Deterministic defect injection for testing data quality checks and cleaning on any table."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from churnsift.functions.columns import column
from churnsift.functions.draws import KeyedRandom
from churnsift.operators.ordering import with_row_number
from churnsift.operators.relational import top_k


@dataclass(frozen=True)
class Defect:
    """Overwrite a fraction ``rate`` of a column with uniformly sampled ``values`` (None allowed)."""

    label: str
    rate: float
    values: Sequence[Any]


def inject_defects(
    df: DataFrame,
    key: str,
    col_name: str,
    defects: Sequence[Defect],
    seed: int = 42,
    as_string: bool = False,
) -> DataFrame:
    """Corrupt ``col_name`` and add ``defect``: the label of the last defect applied, or ``none``.

    Each defect samples rows independently by ``key``, and later defects overwrite earlier ones.
    ``as_string`` casts the column to string so that it can hold values of the wrong type.
    """
    rng = KeyedRandom(column(key), seed)
    data_type = "string" if as_string else df.schema[col_name].dataType
    value = column(col_name).cast(data_type)
    label = lit("none")
    for defect in defects:
        is_selected = rng.chance(f"{col_name} {defect.label} rows", defect.rate)
        bad_value = rng.choice(f"{col_name} {defect.label} values", defect.values).cast(
            data_type
        )
        value = when(is_selected, bad_value).otherwise(value)
        label = when(is_selected, defect.label).otherwise(label)
    return df.withColumns({col_name: value, "defect": label})


def inject_duplicates(
    df: DataFrame,
    sequence_col: str,
    n_copies: int = 300,
    pool_size: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Append exactly ``n_copies`` rows, sampled with replacement from the first ``pool_size`` rows.

    Duplicates get the next values of the unique ``sequence_col``, so they arrive after their source
    rows. The added ``copy_of`` column holds the source's sequence number, or null for original rows.
    """
    original_df = df.withColumn(
        "copy_of", lit(None).cast(df.schema[sequence_col].dataType)
    )
    n_rows, max_sequence = df.agg(count("*"), F.max(sequence_col)).first()
    if n_rows == 0:
        return original_df
    pool_df = with_row_number(
        top_k(df, [sequence_col], pool_size), [sequence_col], "_source"
    )
    sampled_ids_df = df.sparkSession.range(1, n_copies + 1).select(
        KeyedRandom(col("id"), seed)
        .integer("source", 1, min(pool_size, n_rows))
        .alias("_source"),
        (col("id") + max_sequence).alias("_next"),
    )
    duplicates_df = (
        pool_df.join(sampled_ids_df, "_source")
        .withColumns({"copy_of": col(sequence_col), sequence_col: col("_next")})
        .drop("_source", "_next")
    )
    return original_df.unionByName(duplicates_df)
