"""Schema definitions for the input tables and the two cleaned tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_CUSTOMER_FIELDS = {
    "customer_id": StringType(),
    "age": StringType(),
    "gender": StringType(),
    "city": StringType(),
    "signup_date": StringType(),
    "plan": StringType(),
    "is_churned": IntegerType(),
}
_TRANSACTION_FIELDS = {
    "transaction_id": StringType(),
    "customer_id": StringType(),
    "txn_date": StringType(),
    "amount": DoubleType(),
    "product_type": StringType(),
    "channel": StringType(),
}

RAW_CUSTOMERS = _build_schema(**_CUSTOMER_FIELDS)
RAW_TRANSACTIONS = _build_schema(ingest_seq=LongType(), **_TRANSACTION_FIELDS)
TRANSACTION_FEED = _build_schema(
    feed_seq=LongType(), received_at=TimestampNTZType(), **_TRANSACTION_FIELDS
)
CUSTOMER_UPDATES = _build_schema(
    update_id=LongType(), updated_at=TimestampNTZType(), **_CUSTOMER_FIELDS
)
TRANSACTION_LINES = _build_schema(
    line_id=LongType(), file_name=StringType(), line_text=StringType()
)
CUSTOMER_IMPORTS = _build_schema(
    customer_id=StringType(),
    age=StringType(),
    city=StringType(),
    signup_date=StringType(),
    plan=StringType(),
    is_churned=StringType(),
    note=StringType(),
)
PRODUCT_CHANGES = _build_schema(
    change_id=LongType(),
    change_date=StringType(),
    product_type=StringType(),
    change_kind=StringType(),
)

INPUT_SCHEMAS = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_transactions": RAW_TRANSACTIONS,
    "transaction_feed": TRANSACTION_FEED,
    "customer_updates": CUSTOMER_UPDATES,
    "transaction_lines": TRANSACTION_LINES,
    "customer_imports": CUSTOMER_IMPORTS,
    "product_changes": PRODUCT_CHANGES,
}

# Target types for casting the raw values, before any cleaning.
TYPED_CUSTOMERS = _build_schema(
    **_CUSTOMER_FIELDS | {"age": DoubleType(), "signup_date": DateType()}
)
TYPED_TRANSACTIONS = _build_schema(**_TRANSACTION_FIELDS | {"txn_date": DateType()})

CLEAN_CUSTOMERS = _build_schema(
    **_CUSTOMER_FIELDS | {"age": IntegerType(), "signup_date": DateType()},
    tenure_days=IntegerType(),
    age_group=StringType(),
)
CLEAN_TRANSACTIONS = _build_schema(
    **_TRANSACTION_FIELDS | {"txn_date": DateType()},
    txn_month=StringType(),
    txn_quarter=StringType(),
)
