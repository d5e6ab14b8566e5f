"""Column expressions that several corpus operators share."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    lit,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from churnsift.functions.columns import column

TEXT_KEY_COLUMNS = ["id_hash", "text_hash"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once.

    An expression that is merely mentioned inside ``transform`` is computed again for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case, and all other characters as they are."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sequence_from_one(last: Column) -> Column:
    """The numbers from 1 to ``last``; none if that is null or below 1."""
    return when(last >= 1, sequence(lit(1), last)).otherwise(array().cast("array<int>"))


def with_text_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`TEXT_KEY`, ``text``, and the whole row as the struct ``document``, where no name can clash.

    The key is never null, and tells different texts apart even if their ids repeat or are null.
    """
    return docs.select(
        xxhash64(column(id_col)).alias("id_hash"),
        xxhash64(column(text_col)).alias("text_hash"),
        column(text_col).cast("string").alias("text"),
        struct("*").alias("document"),
    )


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Just ``doc_id``, a long, and ``text``."""
    return docs.select(
        column(id_col).cast("long").alias("doc_id"),
        column(text_col).cast("string").alias("text"),
    )
