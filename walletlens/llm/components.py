"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.llm.staging import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges`` (a, b).

    Alternates two steps until nothing changes: link each node's larger neighbours
    to its smallest one, then its smaller neighbours. The number of rounds grows
    with the logarithm of the graph's size. Only two numbers a round reach the
    driver; minima are aggregated before they are joined, so hubs are no hot keys.
    """
    stars = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    )
    state = None
    while True:
        both = stars.union(stars.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("lowest"))
        larger = (
            both.join(lowest, "node")
            .where(F.col("component") > F.col("node"))
            .select(F.col("component").alias("node"), F.least("lowest", "node").alias("component"))
            .distinct()
        )
        lowest = larger.groupBy("node").agg(F.min("component").alias("lowest"))
        smaller = larger.join(lowest, "node").where(F.col("component") > F.col("lowest")).select(F.col("component").alias("node"), F.col("lowest").alias("component"))
        stars = written(smaller.union(lowest.select("node", F.col("lowest").alias("component"))).distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == state:
            return stars
        state = now
