"""Revenue breakdowns. Refunds count as positive revenue, except in ``net_revenue``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    last_day,
    lit,
    trunc,
    when,
    year,
)

from churnsift.functions.columns import numeric_value
from churnsift.functions.dates import month_label, month_start, quarter_label
from churnsift.functions.labels import churn_status
from churnsift.functions.money import (
    exact_sum,
    ratio,
    round_money,
    rounded_mean,
    zero_if_null,
)
from churnsift.functions.parsing import parse_date
from churnsift.operators.relational import top_k, union_all
from churnsift.operators.skew import lookup_join
from churnsift.operators.spelling import canonicalize_spellings
from churnsift.plans.activity import buyers
from churnsift.plans.cleaning import fit_transactions
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources.scratch import materialize

REFUND = "Refund"


def join_transactions(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join cleaned transactions to cleaned customer attributes, dropping unmatched rows."""
    return lookup_join(transactions, customers, ["customer_id"]).select(
        "transaction_id",
        "customer_id",
        "txn_date",
        "amount",
        "product_type",
        "channel",
        "plan",
        "city",
        "age_group",
        churn_status(col("is_churned")).alias("status"),
        datediff("txn_date", "signup_date").alias("days_since_signup"),
    )


@dataclass(frozen=True)
class BuyerSpend:
    """Buyer count, transaction count and spend by churn flag and city, shared by two analyses."""

    cells: DataFrame

    @classmethod
    def of(cls, customers: DataFrame, transactions: DataFrame) -> "BuyerSpend":
        """Join and aggregate the cleaned tables, excluding non-buyers and orphan transactions."""
        totals = [F.sum(name).alias(name) for name in ("txn_count", "total_spend")]
        grouped = buyers(customers, transactions).groupBy("is_churned", "city")
        return cls(grouped.agg(count("*").alias("customers"), *totals))

    def stored(self) -> "BuyerSpend":
        """Return a materialized copy, so the aggregates are computed once for both analyses."""
        return BuyerSpend(materialize(self.cells))

    def by_churn_status(self) -> DataFrame:
        """See `spend_by_churn_status`."""
        return (
            self._by("is_churned")
            .select(
                "is_churned",
                churn_status(col("is_churned")).alias("status"),
                "customers",
                col("avg_spend").alias("avg_txn_amount"),
                col("total_revenue").alias("total_spend"),
            )
            .orderBy("is_churned")
        )

    def by_city(self) -> DataFrame:
        """See `revenue_by_city`."""
        return self._by("city").orderBy(desc("total_revenue"), "city")

    def _by(self, group_col: str) -> DataFrame:
        total = F.sum("total_spend")
        return self.cells.groupBy(group_col).agg(
            F.sum("customers").alias("customers"),
            round_money(total).alias("total_revenue"),
            rounded_mean(total, F.sum("txn_count")).alias("avg_spend"),
        )


def spend_by_churn_status(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the buyer count, mean transaction amount and total spend by churn status."""
    return BuyerSpend.of(customers, transactions).by_churn_status()


def revenue_by_city(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return buyer count, revenue and mean transaction amount by city, highest revenue first."""
    return BuyerSpend.of(customers, transactions).by_city()


def revenue_by_canonical_city(
    customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return `revenue_by_city` with city variants and typos mapped to the most common spelling."""
    city_mapping = materialize(
        canonicalize_spellings(customers, "city").select(
            col("spelling").alias("city"), "canonical"
        )
    )
    normalized = lookup_join(customers, city_mapping, ["city"]).withColumn(
        "city", col("canonical")
    )
    return revenue_by_city(normalized, transactions)


def monthly_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions by ``txn_month``.

    Returns ``transactions``, ``total_revenue`` (as a decimal) and ``active_customers``.
    """
    return (
        transactions.groupBy(month_start(col("txn_date")).alias("txn_month"))
        .agg(
            count("*").alias("transactions"),
            exact_sum("amount").alias("total_revenue"),
            count_distinct("customer_id").alias("active_customers"),
        )
        .withColumn("txn_month", month_label(col("txn_month")))
    )


def monthly_trend(
    transactions: DataFrame, months: int = DEFAULTS.trend_months
) -> DataFrame:
    """Return transaction count, revenue and active customers for the earliest ``months`` months.

    The dates are scanned first to find the cutoff, so later months are dropped before the shuffle.
    """
    month_ends = transactions.select(last_day("txn_date").alias("day")).distinct()
    cutoff_date = top_k(month_ends, ["day"], months).agg(F.max("day")).first()[0]
    return (
        monthly_totals(transactions.filter(col("txn_date") <= lit(cutoff_date)))
        .withColumn("total_revenue", round_money(col("total_revenue")))
        .orderBy("txn_month")
    )


def revenue_by_product(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and revenue by product type, highest revenue first."""
    return (
        transactions.groupBy("product_type")
        .agg(
            count("*").alias("txns"), round_money(exact_sum("amount")).alias("revenue")
        )
        .orderBy(desc("revenue"), "product_type")
    )


def top_spenders(
    customers: DataFrame, transactions: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` customers by total spend, breaking ties by lowest ``customer_id``."""
    spend = buyers(customers, transactions).select(
        "customer_id",
        "city",
        "plan",
        round_money(col("total_spend")).alias("total_spend"),
    )
    return top_k(spend, [desc("total_spend"), "customer_id"], k)


def quarterly_channel_revenue(transactions: DataFrame) -> DataFrame:
    """Return gross and net revenue, channel share and YoY growth by quarter and channel."""
    amount = col("amount")
    quarter = col("quarter")
    revenue = col("revenue")
    signed_amount = when(col("product_type") == REFUND, -amount).otherwise(amount)
    totals = transactions.groupBy(
        trunc("txn_date", "quarter").alias("quarter"), "channel"
    ).agg(
        count("*").alias("transactions"),
        count_distinct("customer_id").alias("active_customers"),
        exact_sum(amount).alias("revenue"),
        exact_sum(signed_amount).alias("net_revenue"),
    )
    quarter_index = year(quarter) * 4 + F.quarter(quarter)
    prev_year_window = (
        Window.partitionBy("channel").orderBy(quarter_index).rangeBetween(-4, -4)
    )
    return totals.select(
        quarter_label(quarter).alias("txn_quarter"),
        "channel",
        "transactions",
        "active_customers",
        revenue.cast("double"),
        col("net_revenue").cast("double"),
        ratio(revenue, F.sum(revenue).over(Window.partitionBy(quarter))).alias(
            "channel_share"
        ),
        (ratio(revenue, F.sum(revenue).over(prev_year_window)) - 1).alias(
            "yearly_growth"
        ),
    )


def revenue_reconciliation(
    customers: DataFrame, raw_transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile raw amounts to clean revenue by month, and report revenue with no customer match.

    Clean revenue is the raw amount minus duplicates, negatives and outliers, plus imputed amounts.
    """
    fitted = fit_transactions(raw_transactions, settings, ["customer_id", "txn_date"])
    month = month_start(col("txn_date")).alias("month")
    amount = col("amount")
    thresholds = fitted.thresholds
    imputed = when(amount.isNull(), lit(thresholds.fill))
    components = {
        "negative_amount": when(amount < thresholds.floor, amount),
        "outlier_amount": when(
            (amount >= thresholds.floor) & (amount > thresholds.ceiling), amount
        ),
        "imputed_amount": imputed,
        "clean_revenue": when(
            amount.between(thresholds.floor, thresholds.ceiling), amount
        ).otherwise(imputed),
    }
    parsed = raw_transactions.withColumn("txn_date", parse_date(col("txn_date")))
    raw_totals = parsed.groupBy(month).agg(
        exact_sum(numeric_value(raw_transactions, "amount")).alias("raw_amount")
    )
    deduped_totals = fitted.first_copies.groupBy(month).agg(
        exact_sum(amount).alias("first_amount"),
        *(exact_sum(expr).alias(name) for name, expr in components.items()),
    )
    unmatched_totals = (
        lookup_join(
            fitted.first_copies,
            customers.select("customer_id"),
            ["customer_id"],
            "anti",
        )
        .groupBy(month)
        .agg(exact_sum(components["clean_revenue"]).alias("unmatched_revenue"))
    )

    def sum_column(name: str) -> Column:
        return zero_if_null(F.sum(name))

    return (
        union_all([raw_totals, deduped_totals, unmatched_totals])
        .groupBy(month_label(col("month")).alias("txn_month"))
        .agg(
            sum_column("raw_amount").cast("double").alias("raw_amount"),
            (sum_column("raw_amount") - sum_column("first_amount"))
            .cast("double")
            .alias("duplicate_amount"),
            *(
                sum_column(name).cast("double").alias(name)
                for name in [*components, "unmatched_revenue"]
            ),
        )
    )
