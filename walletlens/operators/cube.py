"""One summary of payments for every period, product level and platform."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.operators.prepare import broadcast_if_small
from walletlens.operators.quality import platform_label

TOTAL = ("period", "product_level", "category", "sub_category", "platform")


def payment_cube(rows: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Payments, revenue and distinct customers of ``rows`` for each combination of period, product level and platform, totals included.

    Sums need no customers. For these, rows shrink to one per customer, product,
    month and platform; all of a customer's are in one task when the 18 kinds of
    totals are worked out, so only those few rows are shuffled. Totals have a 64-bit
    hash there: two of 100,000 have the same with a probability below 1e-9.
    """
    labels = broadcast_if_small(scenarios.select("scenario_id", "category", "sub_category"))
    cell = ["scenario_id", F.date_format("transaction_time", "yyyyMM").alias("month"), platform_label().alias("platform")]
    sums = rows.groupBy(*cell).agg(F.count("transaction_id").alias("trans"), F.sum(F.col("charged_amount").cast("decimal(38,0)")).alias("charged"))
    totals = sums.join(labels, "scenario_id", "left").select("trans", "charged", F.explode(F.array(*[F.struct(*[x.alias(n) for n, x in t.items()]) for t in _totals()])).alias("total")).groupBy("total").agg(
        F.sum("trans").alias("number_trans"), F.coalesce(F.sum("charged"), F.lit(0)).cast("decimal(38,0)").alias("total_charged")
    )
    payers = rows.where("customer_id is not null").select("customer_id", *cell).distinct().repartition("customer_id").join(labels, "scenario_id", "left")
    # Sets of one customer at a time: together, the 18 totals of every row would not fit into a task's memory.
    counted = payers.groupBy("customer_id").agg(F.concat(*[F.collect_set(_hash(t)) for t in _totals()]).alias("hashes"))
    customers = counted.select(F.explode("hashes").alias("hash")).groupBy("hash").agg(F.count("*").alias("customers"))
    found = totals.withColumn("hash", _hash({c: F.col(f"total.{c}") for c in TOTAL})).join(customers, "hash", "left")
    return found.select("total.*", "number_trans", "total_charged", F.coalesce("customers", F.lit(0)).alias("customers"))


def _hash(total: dict[str, Column]) -> Column:
    """Nulls leave a hash as it is, so each field's place counts too."""
    return F.xxhash64(*[x for c in TOTAL for x in (total[c].isNull(), total[c])])


def _totals() -> list[dict[str, Column]]:
    """The 18 totals to which a row with category, sub_category, month and platform belongs."""
    nothing = F.lit(None).cast("string")
    category, sub = F.col("category"), F.col("sub_category")
    levels = [("all", nothing, nothing), ("category", category, nothing), ("sub_category", category, sub)]
    return [
        dict(zip(TOTAL, (period, F.lit(level), first, second, platform), strict=True))
        for period in (nothing, F.substring("month", 1, 4), F.col("month"))
        for level, first, second in levels
        for platform in (nothing, F.col("platform"))
    ]
