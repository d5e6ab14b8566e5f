"""Behavioural customer segmentation with k-means."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, greatest, lit, log1p

from churnsift.functions.dates import days_until
from churnsift.functions.money import zero_if_null
from churnsift.models.features import feature_vector
from churnsift.models.fitting import fit_to_convergence
from churnsift.plans.activity import buyers
from churnsift.settings import DEFAULTS
from churnsift.sources.scratch import materialize

FEATURE_COLUMNS = ("txn_count", "total_spend", "recency_days")


def customer_clusters(
    customers: DataFrame,
    transactions: DataFrame,
    as_of: date = DEFAULTS.as_of,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster buyers by recency, frequency and spend (RFM), and add each cluster's churn rate.

    Features are log-transformed and standardized. The churn label is not used for clustering.
    """
    rfm = materialize(
        buyers(customers, transactions).select(
            "customer_id",
            "is_churned",
            "txn_count",
            zero_if_null("total_spend").cast("double").alias("total_spend"),
            greatest(days_until(col("last_purchase"), as_of), lit(0)).alias(
                "recency_days"
            ),
        )
    )
    clustered = _with_clusters(rfm, k, seed)
    churn_rates = clustered.groupBy("cluster").agg(
        avg("is_churned").alias("cluster_churn")
    )
    # Safe to broadcast: one row per cluster.
    return clustered.join(broadcast(churn_rates), "cluster").select(
        "customer_id", *FEATURE_COLUMNS, "cluster", "cluster_churn"
    )


def _with_clusters(rfm: DataFrame, k: int, seed: int) -> DataFrame:
    if rfm.isEmpty():
        return rfm.withColumn("cluster", lit(0))
    log_rfm = rfm.withColumn(
        "logs", feature_vector({name: log1p(name) for name in FEATURE_COLUMNS})
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled = scaler.fit(log_rfm).transform(log_rfm)
    kmeans = KMeans(k=k, seed=seed, tol=0.01, predictionCol="cluster")
    return fit_to_convergence(kmeans, scaled).transform(scaled)
