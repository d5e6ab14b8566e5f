"""Detect amounts within the global IQR fences but anomalous for their customer, product and channel.

The log amount is modelled as a segment baseline (plan, product type and channel) plus a
per-customer offset. Estimates from small samples are shrunk towards the parent group: segments
towards the whole table, customers towards the segment. Customer statistics are leave-one-out, so
an anomaly can't mask itself. Zero amounts are scored but excluded from fitting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    rint,
    sqrt,
    var_pop,
)

from churnsift.functions.labels import first_matching_label
from churnsift.functions.money import round_money, zero_if_null
from churnsift.operators.ordering import with_row_number
from churnsift.operators.skew import lookup_join
from churnsift.plans.customer_versions import NO_RECORD
from churnsift.sources.scratch import materialize

SEGMENT_COLUMNS = ("plan", "product_type", "channel")
# Weight of the parent group's prior, as a pseudo-count of segment or customer rows.
PRIOR_ROWS = 10
# Floor the standard deviation at 1% so scores stay finite when all amounts are equal.
MIN_STDDEV = 0.01


def score_transactions(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``expected_amount`` and ``score``, the z-score of the log amount, to every transaction.

    Amounts must be non-negative and must not be imputed.
    """
    plans = customers.select("customer_id", "plan")
    enriched = lookup_join(transactions, plans, ["customer_id"], "left").fillna(
        {"plan": NO_RECORD}
    )
    log_df = materialize(enriched).withColumn("size", log1p("amount"))
    baselined = lookup_join(
        log_df, _segment_baselines(log_df.filter("amount > 0")), SEGMENT_COLUMNS
    )
    residuals = baselined.withColumn("residual", col("size") - col("level"))
    customer_stats = _customer_residual_stats(residuals.filter("amount > 0"))

    residual = col("residual")
    own_weight = (col("amount") > 0).cast("int")
    loo_count = zero_if_null("n") - own_weight
    loo_sum = zero_if_null("sum") - own_weight * residual
    loo_sum_squares = zero_if_null("squares") - own_weight * residual * residual
    offset = _shrink_to_prior(loo_sum, loo_count, 0.0)
    sse = loo_sum_squares - 2 * offset * loo_sum + loo_count * offset * offset
    variance = greatest(
        _shrink_to_prior(sse, loo_count, col("variance")), lit(MIN_STDDEV**2)
    )
    expected = expm1(greatest(col("level") + offset, lit(0)))
    return lookup_join(residuals, customer_stats, ["customer_id"], "left").select(
        *transactions.columns,
        round_money(expected).alias("expected_amount"),
        # Round for reproducibility: trailing digits depend on the summation order across tasks.
        (rint((residual - offset) / sqrt(variance) * 10**4) / 10**4).alias("score"),
    )


def rank_anomalies(scored: DataFrame, min_score: float = 3) -> DataFrame:
    """Rank transactions with an absolute score of at least ``min_score``, most anomalous first.

    ``direction`` is ``high``, ``low`` or ``zero`` (usually a recording error). Zero amounts have
    extreme scores and can be detected without a model, so they rank last.
    """
    abs_score = F.abs("score")
    direction = first_matching_label(
        {"zero": col("amount") == 0, "high": col("score") > 0}, "low"
    )
    anomalies = scored.filter(abs_score >= min_score).withColumn("direction", direction)
    order = [col("amount") == 0, abs_score.desc(), "transaction_id"]
    ranked = with_row_number(materialize(anomalies), order, "rank")
    return ranked.select("rank", *anomalies.columns)


def _shrink_to_prior(total: Column, row_count: Column, prior: Column | float) -> Column:
    return (total + PRIOR_ROWS * prior) / (row_count + PRIOR_ROWS)


def _segment_baselines(log_df: DataFrame) -> DataFrame:
    global_mean, global_var = log_df.agg(avg("size"), var_pop("size")).fillna(0).first()
    n_rows = count("*")
    return materialize(
        log_df.groupBy(*SEGMENT_COLUMNS).agg(
            _shrink_to_prior(F.sum("size"), n_rows, global_mean).alias("level"),
            _shrink_to_prior(var_pop("size") * n_rows, n_rows, global_var).alias(
                "variance"
            ),
        )
    )


def _customer_residual_stats(residuals: DataFrame) -> DataFrame:
    return materialize(
        residuals.groupBy("customer_id").agg(
            count("*").alias("n"),
            F.sum("residual").alias("sum"),
            F.sum(col("residual") * col("residual")).alias("squares"),
        )
    )
