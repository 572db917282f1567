"""Customer groups by recency, frequency and spending, found by k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.sources.storage import materialize

#: Independent starts, of which the one with the closest clusters counts.
STARTS = 3


def scaled_features(metrics: DataFrame) -> DataFrame:
    """``metrics`` with ``features``: recency, log frequency and log spending, each with mean 0 and deviation 1 (all 0 if constant)."""
    raw = {
        "recency": F.col("recency").cast("double"),
        "frequency": F.ln("frequency"),
        "monetary": F.ln(1 + F.greatest(F.col("monetary").cast("double"), F.lit(0.0))),
    }
    moments = metrics.agg(*[f(x).alias(f"{n}_{k}") for n, x in raw.items() for k, f in (("mean", F.avg), ("deviation", F.stddev_pop))]).first()

    def scaled(name: str):
        mean, deviation = moments[f"{name}_mean"], moments[f"{name}_deviation"]
        return (raw[name] - mean) / deviation if deviation and deviation > 1e-9 else F.lit(0.0)

    return metrics.withColumn("features", F.array(*[scaled(n) for n in raw]))


def customer_clusters(metrics: DataFrame, k: int = 9) -> DataFrame:
    """``metrics`` with ``cluster``, from 1 for the highest mean spending to at most ``k``.

    Customers with equal metrics share a cluster. The model is fitted to distinct
    features, weighted by their customers. Rows without a customer or spending drop.
    """
    known = metrics.where("customer_id is not null and monetary is not null")
    points = materialize(scaled_features(known))
    distinct = points.groupBy("features").agg(F.count("*").cast("double").alias("customers")).select(array_to_vector("features").alias("vector"), "customers")
    distinct = materialize(distinct)
    found = distinct.limit(k + 1).count()
    if found < 2:
        return points.select(*metrics.columns, F.lit(1).alias("cluster"))
    # Distinct points drawn at random give exactly k different first centres.
    settings = KMeans(k=min(k, found), initMode="random", maxIter=200, tol=1e-7, featuresCol="vector", weightCol="customers", predictionCol="number")
    models = [settings.copy({settings.seed: seed}).fit(distinct) for seed in range(STARTS)]
    best = min(models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost))
    placed = best.transform(points.withColumn("vector", array_to_vector("features"))).select(*metrics.columns, "number")
    spending = placed.groupBy("number").agg(F.avg("monetary").alias("spending")).collect()  # a row per cluster
    order = {r["number"]: i for i, r in enumerate(sorted(spending, key=lambda r: (-r["spending"], r["number"])), start=1)}
    numbers = F.lit([order.get(i, 0) for i in range(max(order) + 1)])
    return placed.select(*metrics.columns, F.get(numbers, F.col("number")).cast("int").alias("cluster"))
