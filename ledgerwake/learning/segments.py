"""Behavioural customer segmentation with k-means."""

import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    expr,
    least,
    lit,
    log1p,
    struct,
)

from ledgerwake.operators.frames import held, create_literal_df

FEATURES = ("log_count", "log_inflow", "log_outflow")

_CENTROID_SCHEMA = "segment int, " + ", ".join(f"{name} double" for name in FEATURES)
_CUSTOMERS_PER_TASK = 100_000
_SEED = 20260101


def customer_features(fact_df: DataFrame) -> DataFrame:
    """Compute the log count, inflow and outflow of each customer's completed transactions."""

    def log_total(amount_expr: str) -> Column:
        return log1p(
            least(expr(f"sum(greatest({amount_expr}, 0))"), lit(sys.float_info.max))
        )

    completed = fact_df.filter("status = 'COMPLETED'").dropna(
        subset=["customer_id", "amount"]
    )
    return completed.groupBy("customer_id").agg(
        log1p(count("*")).alias("log_count"),
        log_total("amount").alias("log_inflow"),
        log_total("-amount").alias("log_outflow"),
    )


def fit_centroids(features: DataFrame, num_segments: int = 5) -> DataFrame:
    """Fit k-means and return the centroids, numbered from least to most active segment."""
    num_customers = features.count()
    centroids = []
    if num_customers:
        # K-means initialization samples per partition. Deterministic partitioning and ordering
        # make the result reproducible on any cluster.
        num_partitions = max(4, num_customers // _CUSTOMERS_PER_TASK)
        partitioned = features.repartition(
            num_partitions, "customer_id"
        ).sortWithinPartitions("customer_id")
        vectors = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(partitioned)
        with held(vectors.select("features")) as training_df:
            model = KMeans(k=num_segments, seed=_SEED, maxIter=50, tol=0.01).fit(
                training_df
            )
        centroids = sorted(
            (centroid.tolist() for centroid in model.clusterCenters()), key=sum
        )
    records = [
        {"segment": i, **dict(zip(FEATURES, centroid))}
        for i, centroid in enumerate(centroids)
    ]
    return create_literal_df(features.sparkSession, records, _CENTROID_SCHEMA)


def assign_segments(features: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest centroid, including for customers unseen in training."""
    candidates = [
        struct(
            sum((col(name) - centroid[name]) ** 2 for name in FEATURES).alias(
                "distance"
            ),
            lit(centroid.segment).alias("segment"),
        )
        for centroid in centroids.collect()
    ]
    nearest = array_min(array(*candidates))["segment"] if candidates else lit(None)
    return features.withColumn("segment", nearest.cast("int"))
