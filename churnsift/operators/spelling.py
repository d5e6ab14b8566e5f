"""Fuzzy matching of name variants and typos without an all-pairs comparison."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    pandas_udf,
    sequence,
    sha2,
    struct,
    substr,
    unhex,
    when,
)

from churnsift.execution import get_shuffle_partitions
from churnsift.operators.components import connected_components
from churnsift.operators.skew import lookup_join
from churnsift.sources.scratch import materialize

# Shorter names are too often one edit apart by chance.
MIN_TYPO_LENGTH = 5


def normalize_text(text: Column) -> Column:
    """Normalize non-null text to lowercase Unicode NFKC, trimming and collapsing whitespace."""

    # Spark has no built-in Unicode normalization.
    @pandas_udf("string")
    def normalize_udf(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda s: " ".join(unicodedata.normalize("NFKC", s).lower().split())
        )

    return normalize_udf(text)


def canonicalize_spellings(
    df: DataFrame, col_name: str, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Map each distinct ``spelling`` in a column to its ``canonical`` spelling.

    Spellings match if their normalized forms are equal, or are long enough and at Levenshtein
    distance 1. Each connected component forms a group whose canonical spelling is the most frequent
    one, with ties going to the lowest. ``n_rows`` and ``group_rows`` hold the row counts of the
    spelling and of its group.
    """
    spellings = materialize(
        df.groupBy(col(col_name).alias("spelling"))
        .agg(count("*").alias("n_rows"))
        .dropna(subset="spelling")
        .withColumn("form", normalize_text(col("spelling")))
    ).withColumn("node", _digest(col("form")))
    forms = (
        spellings.where(length("form") >= min_typo_length)
        .select("node", "form")
        .distinct()
    )
    components = connected_components(_build_typo_edges(forms), "node", "hub")

    members = lookup_join(spellings, components, ["node"], "left").select(
        "spelling", "n_rows", coalesce("root", "node").alias("root")
    )
    groups = members.groupBy("root").agg(
        F.min(struct(-col("n_rows"), "spelling"))["spelling"].alias("canonical"),
        F.sum("n_rows").alias("group_rows"),
    )
    return lookup_join(members, groups, ["root"]).drop("root")


def _build_typo_edges(forms: DataFrame) -> DataFrame:
    """Build enough edges to connect all normalized forms at edit distance 1.

    Each form is expanded into itself (``cut`` 0) and its single-character deletion variants. If a
    variant equals another form, the two differ by an insertion. Forms that share a variant at the
    same position differ by a substitution, and are linked to one representative, not pairwise.
    """
    form, delete_pos = col("form"), col("cut")
    variant = concat(left(form, delete_pos - 1), substr(form, delete_pos + 1))
    # Even a few megabytes of names are costly to process, so AQE must not coalesce the partitions.
    variants = (
        forms.repartition(get_shuffle_partitions(forms.sparkSession), "node")
        .withColumn("cut", explode(sequence(lit(0), length(form))))
        .select("node", "cut", _digest(variant).alias("rest"))
    )
    insertion_match = F.min(when(delete_pos == 0, col("node"))).over(
        Window.partitionBy("rest")
    )
    substitution_match = F.min("node").over(Window.partitionBy("rest", "cut"))
    return variants.select(
        "node", coalesce(insertion_match, substitution_match).alias("hub")
    )


def _digest(text: Column) -> Column:
    """Hash text to a fixed-size digest, so that long names aren't shuffled once per character."""
    return unhex(sha2(text, 256))
