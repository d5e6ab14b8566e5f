"""Predict a customer's plan from the product types, channels and amounts of their purchases."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    isnull,
    lit,
    log1p,
    pmod,
    struct,
    transform,
)

from churnsift.functions.labels import first_matching_label
from churnsift.functions.money import sum_or_zero
from churnsift.models.features import feature_vector, is_held_out
from churnsift.models.fitting import fit_to_convergence
from churnsift.sources.scratch import materialize

# Input columns and bucket count for feature hashing. Amount is included because recurring amounts
# are list prices, which strongly predict the plan.
HASHED_COLUMNS = ("product_type", "channel", "amount")
HASHED_FEATURES = 2**13
# A value's share of a customer's purchases is quantized to this many levels, rounding up.
SHARE_STEPS = 8
# Pseudo-count added to each customer's purchase count to shrink their shares towards zero.
PRIOR_PURCHASES = 8
RIDGE_PENALTY = 0.02


def predict_missing_plan(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return a ``predicted_plan`` for every customer, training on rows with ``role = 'train'``.

    ``customers`` must include ``given_plan``, the original plan before nulls were filled.
    """
    role = first_matching_label(
        {"missing": isnull("given_plan"), "held_out": is_held_out()}, "train"
    )
    customers = customers.withColumn("role", role)
    indexer = StringIndexer(
        inputCol="given_plan", outputCol="label", stringOrderType="alphabetAsc"
    )
    encoder = indexer.fit(customers.filter("role = 'train'"))
    base_cols = ["customer_id", "given_plan", "role"]
    if len(encoder.labels) < 2:
        only_plan = lit(next(iter(encoder.labels), None)).cast("string")
        return customers.select(*base_cols, only_plan.alias("predicted_plan"))

    examples = materialize(
        _with_features(customers, transactions).select(*base_cols, "features")
    )
    # Standardization would amplify the many sparse features that only hold noise from amounts.
    estimator = LogisticRegression(
        family="multinomial", regParam=RIDGE_PENALTY, tol=1e-4, standardization=False
    )
    model = fit_to_convergence(
        estimator, encoder.transform(examples.filter("role = 'train'"))
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_plan", labels=encoder.labels
    )
    return decoder.transform(model.transform(examples)).select(
        *base_cols, "predicted_plan"
    )


def _with_features(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add a ``features`` vector of customer profile, typical log amount and hash bucket shares."""
    log_amount = log1p("amount")
    global_mean = round(transactions.agg(avg(log_amount)).first()[0] or 0, 3)
    buckets = [
        pmod(F.hash(lit(name), name), lit(HASHED_FEATURES)) for name in HASHED_COLUMNS
    ]
    # The collect_list is bounded: each customer has at most one entry per hash bucket.
    purchase_stats = (
        transactions.select(
            "customer_id", "amount", explode(array(*buckets)).alias("slot")
        )
        .groupBy("customer_id", "slot")
        .agg(
            count("*").alias("uses"),
            sum_or_zero(log_amount - global_mean).alias("excess"),
        )
        .groupBy("customer_id")
        .agg(
            (F.sum("uses") / len(buckets)).alias("purchases"),
            (sum_or_zero("excess") / len(buckets)).alias("excess_size"),
            collect_list(struct("slot", "uses")).alias("tallies"),
        )
    )
    smoothed_count = col("purchases") + PRIOR_PURCHASES
    profile = {
        "age": col("age") / 10,
        "tenure": col("tenure_days") / 365,
        "is_churned": col("is_churned"),
        "purchases": log1p("purchases"),
        "excess_size": SHARE_STEPS * col("excess_size") / smoothed_count,
    }
    tokens = transform(
        "tallies",
        lambda x: array_repeat(
            x.slot, ceil(SHARE_STEPS * x.uses / smoothed_count).cast("int")
        ),
    )
    enriched = (
        customers.join(purchase_stats, "customer_id", "left")
        .fillna(0)
        .withColumn("profile", feature_vector(profile))
        .withColumn("steps", coalesce(flatten(tokens), array()))
    )
    hashing_tf = HashingTF(
        numFeatures=HASHED_FEATURES, inputCol="steps", outputCol="shares"
    )
    assembler = VectorAssembler(inputCols=["profile", "shares"], outputCol="features")
    return assembler.transform(hashing_tf.transform(enriched)).withMetadata(
        "features", {}
    )
