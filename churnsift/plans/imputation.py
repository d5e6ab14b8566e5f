"""Imputation impact analysis and per-customer median imputation of amounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from churnsift.functions.columns import numeric_value
from churnsift.functions.money import rate_pct, zero_if_null
from churnsift.operators.group_quantiles import group_quantiles
from churnsift.operators.skew import lookup_join
from churnsift.plans.cleaning import GENDER_RECODING, clean_customers, fit_transactions
from churnsift.settings import DEFAULTS, Settings
from churnsift.sources.scratch import materialize


def imputation_impact(
    raw_customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each segment's churn rate with and without customers assigned to it by imputation."""
    gender = col("gender")
    imputed_flags = {
        "plan": col("plan").isNull(),
        "city": col("city").isNull(),
        "gender": gender.isNull() | gender.isin(*GENDER_RECODING),
        "age_group": numeric_value(raw_customers, "age").isNull(),
    }
    flagged = raw_customers.withColumns(
        {f"{name}_filled": c for name, c in imputed_flags.items()}
    )
    segment_structs = [
        struct(
            lit(name).alias("dimension"),
            col(name).alias("segment"),
            col(f"{name}_filled").alias("filled"),
        )
        for name in imputed_flags
    ]
    churned = col("is_churned") == 1
    observed = ~col("filled")
    return (
        clean_customers(flagged, settings)
        .select("is_churned", inline(array(*segment_structs)))
        .groupBy("dimension", "segment")
        .agg(
            count("*").alias("customers"),
            count_if("filled").alias("imputed"),
            rate_pct(count_if(churned), count("*")).alias("churn_rate_pct"),
            rate_pct(count_if(churned & observed), count_if(observed)).alias(
                "observed_rate_pct"
            ),
        )
    )


def impute_customer_median(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return deduplicated rows with a missing amount, imputed with the customer's exact median.

    Medians use only amounts that pass cleaning. Customers without any fall back to the overall
    median, as recorded in ``fill_source``.
    """
    fitted = fit_transactions(raw, settings, ["transaction_id", "customer_id"])
    missing = fitted.first_copies.filter(isnull("amount"))
    observed = fitted.observed()
    medians = materialize(
        group_quantiles(observed, ["customer_id"], "amount", {"median": 0.5})
    )
    customer_median = col("median").cast("double")
    return lookup_join(missing, medians, ["customer_id"], "left").select(
        "transaction_id",
        "customer_id",
        coalesce(customer_median, lit(fitted.thresholds.fill)).alias("amount"),
        when(customer_median.isNull(), "overall")
        .otherwise("customer")
        .alias("fill_source"),
        zero_if_null("n_values").alias("donors"),
    )
