"""Validation of untyped input. Every row gets a ``status``; none is dropped silently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    struct,
    when,
)

from churnsift.functions.csv_fields import split_fields, unquote
from churnsift.functions.labels import first_matching_label
from churnsift.functions.parsing import trim_to_null, try_date, try_number
from churnsift.operators.skew import lookup_join
from churnsift.sources.schemas import TYPED_CUSTOMERS, TYPED_TRANSACTIONS
from churnsift.sources.scratch import materialize
from churnsift.sources.tables import write_tables

REQUIRED_FIELDS = ("transaction_id", "customer_id", "txn_date", "channel")
IMPORTED_COLUMNS = ("customer_id", "age", "city", "signup_date", "plan", "is_churned")


def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header CSV lines, casting fields where possible and assigning a ``status``.

    The status is ``bad_shape``, ``missing_field``, ``bad_date`` or ``ok``. A non-numeric amount
    becomes null and the line stays valid, since cleaning can impute it.
    """
    names = TYPED_TRANSACTIONS.names
    headers = lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    raw_fields = {
        name: trim_to_null(unquote(get("fields", i))) for i, name in enumerate(names)
    }
    status = first_matching_label(
        {
            "bad_shape": ~array_size("fields").eqNullSafe(len(names)),
            "missing_field": concat(*REQUIRED_FIELDS).isNull(),
            "bad_date": try_date(col("txn_date")).isNull(),
        },
        otherwise="ok",
    )
    return (
        lines.join(headers, "line_id", "anti")
        .withColumn("fields", split_fields(col("line_text")))
        .withColumns(raw_fields)
        .withColumn("status", status)
        .withColumn("txn_date", try_date(col("txn_date")))
        .withColumn("amount", try_number(col("amount")))
        .drop("fields")
    )


def load_transaction_lines(lines: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Overwrite the ``transactions`` and ``quarantine`` tables and return both as read back."""
    is_valid = col("status") == "ok"
    text_if_invalid = when(~is_valid, col("line_text"))
    parsed = materialize(
        parse_transaction_lines(lines).withColumn("line_text", text_if_invalid)
    )
    valid = parsed.filter(is_valid).select("line_id", *TYPED_TRANSACTIONS.names)
    invalid = parsed.filter(~is_valid).select(
        "line_id", "file_name", "line_text", "status"
    )
    return write_tables({"transactions": valid, "quarantine": invalid}, folder)


def classify_customer_imports(
    imports: DataFrame, known_customers: DataFrame
) -> DataFrame:
    """Return every import row with its parsed values, ``status`` and ``original`` values.

    Invalid rows get ``missing_id``, ``bad_date`` or ``bad_flag``. Otherwise the status is ``known``
    for an existing customer, ``conflict`` if valid rows with that id differ, or ``new``.
    """
    values = {name: trim_to_null(col(name)) for name in IMPORTED_COLUMNS}
    values |= {
        "age": try_number(values["age"]),
        "signup_date": try_date(values["signup_date"]),
        "is_churned": when(
            values["is_churned"].isin("0", "1"), values["is_churned"].cast("int")
        ),
    }
    validation_error = first_matching_label(
        {
            "missing_id": col("customer_id").isNull(),
            "bad_date": col("signup_date").isNull(),
            "bad_flag": col("is_churned").isNull(),
        }
    )
    parsed = imports.select(
        *(value.alias(name) for name, value in values.items()),
        struct("*").alias("original")
    )
    record = struct(*IMPORTED_COLUMNS)
    known_ids = known_customers.select("customer_id", lit(True).alias("is_known"))
    status = first_matching_label(
        {"known": col("is_known"), "conflict": col("disagrees")}, "new"
    )
    customer_statuses = materialize(
        parsed.filter(validation_error.isNull())
        .groupBy("customer_id")
        .agg((F.min(record) != F.max(record)).alias("disagrees"))
        .join(known_ids, "customer_id", "left")
        .select("customer_id", status.alias("verdict"))
    )
    return lookup_join(parsed, customer_statuses, ["customer_id"], "left").select(
        *IMPORTED_COLUMNS,
        coalesce(validation_error, "verdict").alias("status"),
        "original"
    )


def load_customer_imports(
    imports: DataFrame, known_customers: DataFrame, folder: str
) -> DataFrame:
    """Overwrite ``customers`` (new rows, deduplicated) and ``quarantine``; return all rows."""
    classified = materialize(classify_customer_imports(imports, known_customers))
    status = col("status")
    new_rows = classified.filter(status == "new").withColumn(
        "gender", lit(None).cast("string")
    )
    customers = new_rows.select(TYPED_CUSTOMERS.names).distinct()
    rejected = classified.filter(~status.isin("new", "known")).select(
        "original.*", "status"
    )
    write_tables({"customers": customers, "quarantine": rejected}, folder)
    return classified.drop("original")
