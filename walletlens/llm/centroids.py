"""Clusters of vectors around centroids, in exact integer arithmetic.

Components become integers, so results don't depend on the order in which
tasks add them up. Distances to the centroids are column expressions over literal
arrays, the nearest centroid is the least of an array of structs, and a new
centroid is a row of column sums. Only sums and counts of each cluster reach the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.llm.staging import written

#: Largest integer component. Squared distances of up to 128 components fit into a long.
LARGEST = 1 << 27


def integer_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", dimensions: int = 64, scale: int = 1024) -> DataFrame:
    """``key`` and ``point``: floor(scale * x) of each component x, held within ``LARGEST``.

    Only vectors of ``dimensions`` components, none null, NaN or infinite, stay.
    Repeated rows all stay.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * scale))))
    return rows.where((F.size(vector) == dimensions) & usable).select(F.col(key), scaled.cast("array<bigint>").alias("point"))


def first_centroids(points: DataFrame, key: str = "vec_id", clusters: int = 8, seed: int = 3) -> list[list[int]]:
    """The points whose key hashes least together with ``seed``: a draw that every run repeats."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [r["point"] for r in points.orderBy(order, "point").limit(clusters).collect()]


def _nearest(centroids: list[list[int]]) -> Column:
    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with("point", F.lit(centroid).cast("array<bigint>"), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, x: total + x)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def moved_centroids(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid moved to the floor of its points' mean; without points it stays."""
    columns = [F.sum(F.get("point", F.lit(i))).alias(f"sum_{i}") for i in range(len(centroids[0]))]
    sums = points.groupBy(_nearest(centroids)["cluster"].alias("cluster")).agg(F.count("*").alias("size"), *columns)
    moved = list(centroids)
    for number, size, *totals in sums.collect():
        moved[number] = [total // size for total in totals]
    return moved


def fitted_centroids(points: DataFrame, centroids: list[list[int]], rounds: int = 10) -> list[list[int]]:
    """``centroids`` after ``rounds`` moves, or fewer once none moves any more."""
    for _ in range(rounds if centroids else 0):
        before, centroids = centroids, moved_centroids(points, centroids)
        if centroids == before:
            break
    return centroids


def nearest_centroids(points: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``points`` with ``cluster``, the number of the nearest centroid (the smallest of several), and its squared ``distance``."""
    placed = points.withColumn("nearest", _nearest(centroids))
    return placed.select(*points.columns, "nearest.cluster", "nearest.distance")


def cluster_summary(points: DataFrame, centroids: list[list[int]], key: str = "vec_id") -> DataFrame:
    """A row per point: ``key``, ``cluster``, ``distance``, its cluster's and the whole table's summed distance, and the ``centroid``.

    Sums beyond a long are null. Without points there are no rows.
    """
    if not centroids:
        nothing = "0 as cluster, 0L as distance, 0L as cluster_inertia, 0L as inertia, array(0L) as centroid"
        return points.select(key, *[F.expr(x) for x in nothing.split(", ")]).where("false")
    placed = written(nearest_centroids(points, centroids).select(key, "cluster", "distance"))
    sums = dict(placed.groupBy("cluster").agg(F.try_sum("distance")).collect())
    total = sum(sums.values()) if None not in sums.values() else None
    by_cluster = F.lit([sums.get(i, 0) for i in range(len(centroids))]).cast("array<bigint>")
    return placed.select(
        key, "cluster", "distance",
        F.get(by_cluster, F.col("cluster")).alias("cluster_inertia"),
        F.lit(total if total is None or total < 1 << 63 else None).cast("bigint").alias("inertia"),
        F.get(F.array(*[F.lit(c).cast("array<bigint>") for c in centroids]), F.col("cluster")).alias("centroid"),
    )
