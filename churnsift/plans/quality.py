"""Data quality checks on the tables before and after cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    elt,
    lit,
    min_by,
    when,
    xxhash64,
)

from churnsift.execution import run_concurrently
from churnsift.functions.columns import numeric_value
from churnsift.functions.labels import first_matching_label, format_text
from churnsift.functions.money import exact_sum, ratio
from churnsift.functions.parsing import parse_date
from churnsift.operators.checks import CheckRules, check_table
from churnsift.operators.relational import union_all
from churnsift.operators.skew import lookup_join
from churnsift.operators.timelines import explode_days_forward
from churnsift.plans.cleaning import clean_customers, first_copies, fit_transactions
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources.schemas import RAW_CUSTOMERS, RAW_TRANSACTIONS
from churnsift.sources.scratch import materialize

# Message templates for the five checks, in reporting order.
MESSAGES = {
    "nulls": "NULLS in {table}.{column}: {n} rows",
    "duplicates": "DUPLICATE transaction_ids: {n} rows",
    "outliers": "OUTLIERS in amount: {n} rows outside {k:g}×IQR",
    "invalid_age": "INVALID ages: {n} rows (null, negative, or >{oldest})",
    "negative": "NEGATIVE amounts: {n} rows",
}


def run_checks(
    customers: DataFrame,
    transactions: DataFrame,
    settings: Settings = DEFAULTS,
    distinct_ids: int | None = None,
) -> DataFrame:
    """Return violation counts for all five checks on raw or clean tables, including zeros.

    Pass a precomputed transaction id count as ``distinct_ids`` to avoid a shuffle.
    """
    customer_rules = CheckRules(ranges={"age": settings.plausible_ages})
    transaction_rules = CheckRules(
        keys=["transaction_id"],
        outliers={"amount": settings.iqr_multiplier},
        non_negative=["amount"],
    )
    findings = {
        "customers": check_table(customers, customer_rules),
        "transactions": check_table(transactions, transaction_rules, distinct_ids),
    }
    return union_table_results(findings).replace(
        "invalid_range", "invalid_age", "check_name"
    )


def union_table_results(results: dict[str, DataFrame]) -> DataFrame:
    """Union per-table results with the same schema, prepending a ``table_name`` column."""
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in results.items()
    )


def quality_report(
    raw_customers: DataFrame,
    raw_transactions: DataFrame,
    settings: Settings = DEFAULTS,
    distinct_ids: int | None = None,
) -> DataFrame:
    """Return one row per failed check and column, with its violation count and a message.

    The checks run before deduplication, so their quartiles differ from those used in cleaning.
    """
    fields = {"table": "%1$s", "column": "%2$s", "n": "%3$s"}
    fields |= {"k": settings.iqr_multiplier, "oldest": settings.plausible_ages[1]}
    templates = [template.format(**fields) for template in MESSAGES.values()]
    columns = ["table_name", "column_name", "n_rows"]
    check_order = array_position(lit(list(MESSAGES)), col("check_name")).cast("int")
    message = elt(
        check_order, *(format_text(template, *columns) for template in templates)
    )
    return (
        run_checks(raw_customers, raw_transactions, settings, distinct_ids)
        .filter("n_rows > 0")
        .select(
            check_order.alias("check_order"),
            "check_name",
            *columns,
            message.alias("message"),
        )
        .orderBy(*finding_order())
    )


def finding_order() -> list[Column]:
    """Return the quality report's sort keys: check, table, then column position in the schema."""
    columns = when(
        col("table_name") == "customers", lit(RAW_CUSTOMERS.names)
    ).otherwise(lit(RAW_TRANSACTIONS.names))
    column_position = array_position(columns, col("column_name"))
    return [col("check_order"), col("table_name"), column_position, col("column_name")]


def recheck_clean_tables(
    raw_customers: DataFrame, raw_transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each check's violation count before and after cleaning.

    The fences are recomputed from the clean amounts, so new outliers can appear.
    """
    fitted = fit_transactions(raw_transactions, settings)
    before, after = run_concurrently(
        raw_customers.sparkSession,
        [
            lambda: run_checks(
                raw_customers, raw_transactions, settings, fitted.count_ids()
            ),
            lambda: run_checks(
                clean_customers(raw_customers, settings), fitted.clean(), settings
            ),
        ],
    )
    counts = [
        before.withColumnRenamed("n_rows", "n_before"),
        after.withColumnRenamed("n_rows", "n_after"),
    ]
    return (
        union_all(counts)
        .groupBy("check_name")
        .agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
    )


def daily_quality_alerts(
    raw: DataFrame, baseline_days: int = 28, spike_factor: int = 3
) -> DataFrame:
    """Compute quality metrics per transaction date and flag spikes in missing amounts.

    A day is flagged if its missing-amount rate exceeds ``spike_factor`` times the rate over the
    preceding ``baseline_days`` calendar days.
    """
    amount = numeric_value(raw, "amount")
    raw_counts = raw.groupBy("txn_date").agg(
        count("*").alias("n_rows"),
        count_if(amount.isNull()).alias("n_missing"),
        count_if(amount < 0).alias("n_negative"),
    )
    dedup_counts = (
        first_copies(raw).groupBy("txn_date").agg(count("*").alias("n_first"))
    )
    daily = union_all([raw_counts, dedup_counts]).withColumn(
        "txn_date", parse_date(col("txn_date"))
    )

    def sum_day(name: str) -> Column:
        return F.sum(when(col("days_ago") == 0, col(name)))

    def sum_baseline(name: str) -> Column:
        return F.sum(when(col("days_ago") > 0, col(name))).cast("decimal(18,0)")

    is_spike = (
        sum_day("n_missing") * sum_baseline("n_rows")
        > sum_baseline("n_missing") * sum_day("n_rows") * spike_factor
    )
    return (
        explode_days_forward(daily, "txn_date", baseline_days)
        .groupBy("txn_date")
        .agg(
            *(
                sum_day(name).alias(name)
                for name in ("n_rows", "n_missing", "n_negative")
            ),
            (sum_day("n_rows") - coalesce(sum_day("n_first"), lit(0))).alias(
                "n_duplicates"
            ),
            ratio(sum_baseline("n_missing"), sum_baseline("n_rows")).alias(
                "baseline_rate"
            ),
            coalesce(is_spike, lit(False)).alias("alert"),
        )
        .dropna(subset="n_rows")
    )


def check_customer_links(
    raw_customers: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate clean transactions whose customer is unknown, was dropped, or signed up later."""
    customer_lookup = raw_customers.select(
        "customer_id",
        numeric_value(raw_customers, "age").alias("age"),
        parse_date(col("signup_date")).alias("signup_date"),
        lit(True).alias("is_known"),
    )
    problem = first_matching_label(
        {
            "unknown_customer": col("is_known").isNull(),
            "dropped_customer": ~col("age").between(*settings.kept_ages),
            "before_signup": col("txn_date") < col("signup_date"),
        }
    )
    return (
        lookup_join(transactions, customer_lookup, ["customer_id"], "left")
        .withColumn("problem", problem)
        .dropna(subset="problem")
        .groupBy("customer_id", "problem")
        .agg(
            count("*").alias("transactions"),
            exact_sum("amount").cast("double").alias("revenue"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
    )


def find_suspected_double_charges(raw: DataFrame) -> DataFrame:
    """Find transactions with the same customer, date, amount and channel but different ids.

    Each is paired only with the earliest in its group, so a group of n yields n - 1 rows. Nearly
    all purchases are unique, so candidates are prefiltered by hash count before comparing keys.
    """
    match_keys = ["customer_id", "txn_date", "amount", "channel"]
    charges = materialize(
        first_copies(raw)
        .filter("amount > 0")
        .select("transaction_id", "ingest_seq", *match_keys)
    ).withColumn("hash", xxhash64(*match_keys))
    dup_hashes = materialize(
        charges.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = materialize(lookup_join(charges, dup_hashes, ["hash"], "semi"))
    originals = candidates.groupBy(*match_keys).agg(
        min_by("transaction_id", "ingest_seq").alias("original_id")
    )
    return (
        lookup_join(candidates, originals, match_keys)
        .filter("transaction_id != original_id")
        .select("transaction_id", "original_id", *match_keys)
        .withColumn("txn_date", parse_date(col("txn_date")))
    )
