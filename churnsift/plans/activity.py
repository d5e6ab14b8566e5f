"""Per-customer transaction aggregates, computed before most joins of the two tables.

Pre-aggregating makes the join one-to-one and avoids skew. Even an account with a third of all
transactions shuffles only one row per input partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from churnsift.functions.money import exact_sum, zero_if_null


def customer_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate ``txn_count`` and decimal ``total_spend`` per customer.

    Includes ``last_purchase`` if the input has ``txn_date``.
    """
    agg_exprs = [
        count("*").alias("txn_count"),
        exact_sum("amount").alias("total_spend"),
    ]
    if "txn_date" in transactions.columns:
        agg_exprs.append(F.max("txn_date").alias("last_purchase"))
    return transactions.groupBy("customer_id").agg(*agg_exprs)


def buyers(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the customers who have transactions, with their `customer_totals`."""
    return customers.join(customer_totals(transactions), "customer_id")


def with_totals(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add `customer_totals` to all customers; count and spend are 0 for non-buyers."""
    joined = customers.join(customer_totals(transactions), "customer_id", "left")
    return joined.withColumns(
        {name: zero_if_null(name) for name in ("txn_count", "total_spend")}
    )
