"""Products that the same customers pay for.

Customers are first counted by their set of products. There are far fewer sets
than customers, so pairs are formed once per set, not once per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_sets(tx: DataFrame, product: str = "sub_category") -> DataFrame:
    """``customer_id`` and the sorted ``products`` each customer has paid for. Null customers and products drop."""
    known = tx.where(F.col("customer_id").isNotNull() & F.col(product).isNotNull())
    return known.groupBy("customer_id").agg(F.array_sort(F.collect_set(product)).alias("products"))


def _together(sets: DataFrame) -> DataFrame:
    """``customers`` with both ``a`` and ``b``, in both orders; where the two are one product, all its customers; where both are null, all customers."""
    everyone = F.array(F.lit(None).cast("string"))
    pairs = F.flatten(F.transform("products", lambda a: F.transform("products", lambda b: F.struct(a.alias("a"), b.alias("b")))))
    total = F.transform(everyone, lambda x: F.struct(x.alias("a"), x.alias("b")))
    counted = sets.groupBy("products").agg(F.count("*").alias("customers"))
    return counted.select("customers", F.explode(F.concat(pairs, total)).alias("pair")).groupBy("pair.a", "pair.b").agg(F.sum("customers").alias("customers"))


def product_affinity(sets: DataFrame) -> DataFrame:
    """A row per pair of products that a customer has both paid for, with its lift: above 1, more have both than by chance."""
    own = F.when(F.col("a") == F.col("b"), F.col("customers"))
    # The windows run over one row per pair of products of the hierarchy.
    found = _together(sets).select(
        "a", "b", "customers",
        F.max(own).over(Window.partitionBy("a")).alias("customers_a"),
        F.max(own).over(Window.partitionBy("b")).alias("customers_b"),
        F.max(F.when(F.col("a").isNull(), F.col("customers"))).over(Window.partitionBy()).alias("everyone"),
    )
    lift = F.col("customers").cast("double") * F.col("everyone") / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return found.where("a < b").select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), "customers_a", "customers_b", F.col("customers").alias("customers_both"), lift.alias("lift")
    )


def next_offers(sets: DataFrame, offers: int = 3) -> DataFrame:
    """The products each customer lacks that most customers of one of their own products have.

    A product's score is the largest share, over the customer's products, of those
    products' customers who have it too; ``because_of`` is the product that gives
    it. Ties go to the product with more customers, then to the smaller name. Offers
    depend on the set of products alone, so they are ranked once per set.
    """
    own = F.when(F.col("a") == F.col("b"), F.col("customers"))
    pairs = _together(sets).where("a is not null").select(
        "a", "b", "customers",
        F.max(own).over(Window.partitionBy("a")).alias("customers_a"),
        F.max(own).over(Window.partitionBy("b")).alias("customers_b"),
    )
    shares = pairs.where("a <> b").select("a", "b", "customers_a", "customers_b", (F.col("customers") / F.col("customers_a")).alias("score"))
    distinct = sets.select("products").distinct()
    offered = distinct.select("products", F.explode("products").alias("a")).join(shares, "a").where(~F.array_contains("products", F.col("b")))
    best = Window.partitionBy("products", "b").orderBy(F.desc("score"), F.desc("customers_a"), "a")
    order = Window.partitionBy("products").orderBy(F.desc("score"), F.desc("customers_b"), "b")
    ranked = (
        offered.withColumn("place", F.row_number().over(best)).where("place = 1")
        .withColumn("offer_rank", F.row_number().over(order)).where(F.col("offer_rank") <= offers)
    )
    lists = ranked.groupBy("products").agg(F.array_sort(F.collect_list(F.struct("offer_rank", F.col("b").alias("product"), "score", F.col("a").alias("because_of")))).alias("offers"))
    return sets.join(lists, "products").select("customer_id", F.inline("offers"))
