"""Churn analyses. All take the clean tables as input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    getbit,
    greatest,
    grouping_id,
    lit,
    product,
    rank,
    sequence,
    sqrt,
    when,
)

from churnsift.functions.dates import month_label, month_start
from churnsift.functions.labels import floor_to_multiple
from churnsift.functions.money import rate_pct, ratio, zero_if_null
from churnsift.functions.parsing import parse_date, to_text
from churnsift.operators.ordering import with_row_number
from churnsift.operators.relational import join_null_safe, top_k, union_all
from churnsift.operators.skew import lookup_join
from churnsift.plans.activity import with_totals
from churnsift.sources.scratch import materialize
from churnsift.sources.tables import create_literal_df

FREQUENCY_BAND_WIDTH = 5
PROFILE_DIMENSIONS = ("plan", "age_group", "gender", "city")


def churn_rates(
    customers: DataFrame,
    group_cols: Sequence[Column | str],
    *measures: Column,
    size: str = "customers",
) -> DataFrame:
    """Compute each group's size, ``churned``, ``churn_rate_pct`` and any extra ``measures``."""
    total, churned = count("*"), F.sum("is_churned")
    return customers.groupBy(*group_cols).agg(
        total.alias(size),
        churned.alias("churned"),
        rate_pct(churned, total).alias("churn_rate_pct"),
        *measures,
    )


def churn_by_segment(customers: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute `churn_rates` for every value (``segment``) of each string column (``dimension``)."""
    unpivoted = customers.unpivot(
        "is_churned", list(dimensions), "dimension", "segment"
    )
    return churn_rates(unpivoted, ["dimension", "segment"])


def churn_by_plan(customers: DataFrame) -> DataFrame:
    """Compute churn per plan, highest rate first."""
    rates = churn_rates(customers, ["plan"], size="total_customers")
    return rates.orderBy(desc("churn_rate_pct"), "plan")


def churn_by_age_group(customers: DataFrame) -> DataFrame:
    """Compute churn per age group, youngest first."""
    return churn_rates(customers, ["age_group"]).orderBy("age_group")


def longest_tenure(customers: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` customers with the longest tenure; ties go to the lower id."""
    profiles = customers.select("customer_id", "city", "plan", "tenure_days")
    return top_k(profiles, [desc("tenure_days"), "customer_id"], k)


def exact_churn_share() -> Column:
    """Return ``churned / customers`` to 25 decimal places.

    This is enough to distinguish the rates of any groups with under a trillion customers.
    """
    return col("churned").cast("decimal(37,25)") / col("customers").cast(
        "decimal(12,0)"
    )


def highest_churn_segments(
    customers: DataFrame, dimensions: Sequence[str] = ("plan", "age_group")
) -> DataFrame:
    """Return the segment with the highest unrounded churn rate per dimension, including ties."""
    rank_window = Window.partitionBy("dimension").orderBy(exact_churn_share().desc())
    return (
        churn_by_segment(customers, dimensions)
        .withColumn("rank", rank().over(rank_window))
        .filter("rank = 1")
        .select("dimension", "segment", "customers", "churn_rate_pct")
    )


def churn_by_activity_month(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the share of each month's buyers flagged as churned; the flag itself has no date."""
    months = transactions.select(
        "customer_id", month_start(col("txn_date")).alias("txn_month")
    )
    active_customers = months.distinct().join(customers, "customer_id")
    rates = churn_rates(active_customers, ["txn_month"], size="active_customers")
    return rates.withColumn("txn_month", month_label(col("txn_month")))


def churn_by_frequency(
    customers: DataFrame, transactions: DataFrame, width: int = FREQUENCY_BAND_WIDTH
) -> DataFrame:
    """Compute churn per band of ``width`` transactions; non-buyers are in the first band."""
    band = floor_to_multiple(col("txn_count"), width).alias("txn_count_from")
    return churn_rates(with_totals(customers, transactions), [band])


def churn_by_spend_decile(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute churn and revenue per exact spend decile; decile 1 holds the top spenders."""
    spend = materialize(
        with_totals(customers, transactions).select(
            "customer_id", "is_churned", "total_spend"
        )
    )
    ranked = with_row_number(spend, [desc("total_spend"), "customer_id"])
    n, total_revenue = spend.agg(count("*"), F.sum("total_spend")).first()
    decile = call_function("div", (col("position") - 1) * 10, lit(n)).cast("int") + 1
    deciles = churn_rates(
        ranked, [decile.alias("decile")], F.sum("total_spend").alias("revenue")
    )
    cumulative = (
        deciles.withColumn("decile", explode(sequence("decile", lit(10))))
        .groupBy("decile")
        .agg(ratio(F.sum("revenue"), lit(total_revenue)).alias("cumulative_share"))
    )
    return deciles.withColumn("revenue", col("revenue").cast("double")).join(
        cumulative, "decile"
    )


def churn_cube(
    customers: DataFrame,
    transactions: DataFrame,
    dimensions: Sequence[str] = PROFILE_DIMENSIONS,
) -> DataFrame:
    """Compute churn and spend for every subset of the dimensions.

    A rolled-up dimension shows ``*`` and sets its bit in ``rolled_up``. The input is pre-aggregated
    to the finest grain, so the cube expands those aggregates rather than the customer rows.
    """
    base_aggregates = churn_rates(
        with_totals(customers, transactions),
        dimensions,
        F.sum("total_spend").alias("spend"),
    )
    cube = base_aggregates.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("customers").alias("customers"),
        F.sum("churned").alias("churned"),
        rate_pct(F.sum("churned"), F.sum("customers")).alias("churn_rate_pct"),
        F.sum("spend").cast("double").alias("total_spend"),
    )
    dimension_labels = {
        name: when(getbit("rolled_up", lit(bit)) == 1, "*").otherwise(col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    return cube.withColumns(dimension_labels).select(
        "rolled_up",
        *dimensions,
        "customers",
        "churned",
        "churn_rate_pct",
        "total_spend",
    )


def churn_association_tests(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Test churn for association with each profile attribute and with purchase frequency.

    Reports Pearson's chi-square and Cramer's V.
    """
    dimensions = [*PROFILE_DIMENSIONS, "frequency"]
    banded = with_totals(customers, transactions).withColumn(
        "frequency", to_text(floor_to_multiple(col("txn_count"), FREQUENCY_BAND_WIDTH))
    )
    n, churned = customers.agg(count("*"), count_if(col("is_churned") == 1)).first()
    rate = churned / n if n else 0.0
    # With a binary outcome, a segment's two cells have equal squared residuals and sum to one term.
    segment_size = col("customers")
    term = ratio(
        (col("churned") - segment_size * rate) ** 2, segment_size * rate * (1 - rate)
    )
    test_stats = (
        churn_by_segment(banded, dimensions)
        .groupBy("dimension")
        .agg(count("*").alias("segments"), F.sum(term).alias("chi_square"))
    )
    dimensions_df = create_literal_df(
        customers.sparkSession, zip(dimensions), "dimension string"
    )
    return (
        dimensions_df.join(test_stats, "dimension", "left")
        .fillna({"segments": 0})
        .withColumn("degrees_of_freedom", col("segments") - 1)
        .withColumn("cramers_v", sqrt(ratio(col("chi_square"), lit(n))))
    )


def survival_by_plan(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Estimate each plan's Kaplan-Meier survival curve: the share of customers retained by day.

    A churned customer is assumed to have left on the day of their last purchase. A retained one is
    right-censored at their tenure. The windows operate on one row per plan and duration.
    """
    days_to_last_purchase = zero_if_null(datediff("last_purchase", "signup_date"))
    observed_days = when(col("is_churned") == 1, days_to_last_purchase).otherwise(
        col("tenure_days")
    )
    duration = greatest(observed_days, lit(0)).alias("duration_days")
    window = Window.partitionBy("plan")
    conditional_survival = 1 - col("churned") / col("at_risk")
    return (
        churn_rates(with_totals(customers, transactions), ["plan", duration])
        .withColumn(
            "at_risk", F.sum("customers").over(window.orderBy(desc("duration_days")))
        )
        .filter("churned > 0")
        .withColumn(
            "survival",
            product(conditional_survival).over(window.orderBy("duration_days")),
        )
        .select("plan", "duration_days", "at_risk", "churned", "survival")
    )


def churn_around_product_changes(
    customers: DataFrame, transactions: DataFrame, changes: DataFrame, days: int = 30
) -> DataFrame:
    """Count affected transactions and churned buyers' last purchases before and after each change.

    A change with a null product type affects all products. Each change is exploded to the days
    around it and joined to daily totals, so overlapping changes never fan out transaction rows.
    """
    offsets = explode(sequence(lit(-days), lit(days - 1)))
    change_days = changes.withColumn("offset", offsets).withColumn(
        "day", date_add(parse_date(col("change_date")), "offset")
    )
    periods = {"before": col("offset") < 0, "after": col("offset") >= 0}
    agg_exprs = [
        zero_if_null(F.sum(when(in_period, col(measure)))).alias(f"{measure}_{period}")
        for measure in ("txns", "churned")
        for period, in_period in periods.items()
    ]
    daily_activity = _daily_product_activity(customers, transactions)
    joined = join_null_safe(
        change_days, daily_activity, ["day", "product_type"], "left"
    )
    return joined.groupBy("change_id").agg(*agg_exprs)


def _daily_product_activity(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count ``txns`` and ``churned`` per day and product type; a null type means all products."""
    txn_counts = (
        lookup_join(
            transactions, customers.select("customer_id"), ["customer_id"], "semi"
        )
        .groupBy("product_type", col("txn_date").alias("day"))
        .agg(count("*").alias("txns"))
        .withColumn("product_type", explode(array("product_type", lit(None))))
    )
    churner_products = materialize(
        transactions.groupBy("customer_id", "product_type")
        .agg(F.max("txn_date").alias("last_bought"))
        .join(customers.filter("is_churned = 1"), "customer_id", "semi")
    )
    last_purchases = churner_products.groupBy("customer_id").agg(
        F.max("last_bought").alias("day")
    )
    churn_counts = (
        union_all(
            [churner_products.join(last_purchases, "customer_id"), last_purchases]
        )
        .groupBy("product_type", "day")
        .agg(count("*").alias("churned"))
    )
    return union_all([txn_counts, churn_counts])
