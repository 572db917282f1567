"""How customers come, stay, go and pay over the months.

Everything starts from one short set or sum per customer and month, so a
dominant account's payments collapse in the tasks that read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlens.functions.calendar import month_start, months_crossed
from walletlens.functions.formatting import rounded_ratio

STATES = ("new", "retained", "returned", "lost")


def monthly_lifecycle(tx: DataFrame) -> DataFrame:
    """Per calendar month: active customers, split into new, retained and returned ones, and those lost since the month before.

    A customer of the month before is retained, one who paid only earlier has
    returned. Months without payments are listed too. Rows without a customer drop.
    """
    months = tx.where("customer_id is not null").groupBy("customer_id").agg(F.array_sort(F.collect_set(month_start("transaction_time"))).alias("months"))

    def states(month, at):
        before = F.when(at > 0, F.get("months", at - 1))
        state = F.when(at == 0, "new").when(F.add_months(before, 1) == month, "retained").otherwise("returned")
        return F.struct(month.alias("month"), state.alias("state"))

    def losses(month):
        following = F.add_months(month, 1)
        return F.struct(F.when(~F.array_contains("months", following), following).alias("month"), F.lit("lost").alias("state"))

    events = months.select(F.explode(F.concat(F.transform("months", states), F.transform("months", losses))).alias("event"))
    counts = events.groupBy("event.month").agg(*[F.count_if(F.col("event.state") == s).alias(f"{s}_customers") for s in STATES])
    counts = counts.withColumn("active_customers", F.col("new_customers") + F.col("retained_customers") + F.col("returned_customers"))
    ends = counts.where("active_customers > 0").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = ends.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    return calendar.join(counts, "month", "left").select(
        F.year("month").alias("year"), F.month("month").alias("month"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("active_customers", *[f"{s}_customers" for s in STATES])]
    )


def cohort_value(tx: DataFrame) -> DataFrame:
    """Money charged to each acquisition cohort per month since its first payment, and its running total per customer.

    Every cohort has a row for each month up to the last one with a payment of
    any cohort. Rows without a customer drop; a missing amount counts as nothing.
    """
    monthly = (
        tx.where("customer_id is not null")
        .groupBy("customer_id", month_start("transaction_time").alias("month"))
        .agg(F.sum(F.col("charged_amount").cast("decimal(38,0)")).alias("charged"))
    )
    placed = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cells = placed.groupBy("cohort_month", months_crossed("cohort_month", "month").alias("subsequent_month")).agg(
        F.sum("charged").cast("decimal(38,0)").alias("charged"), F.count("*").alias("customers")
    )
    # From here on there is a row per pair of months.
    last = F.max(F.expr("add_months(cohort_month, subsequent_month)")).over(Window.partitionBy())
    sizes = cells.withColumn("last", last).where("subsequent_month = 0")
    grid = sizes.select("cohort_month", F.col("customers").alias("original_users"), F.explode(F.sequence(F.lit(0), months_crossed("cohort_month", "last"))).alias("subsequent_month"))
    charged = F.coalesce("charged", F.lit(0)).cast("decimal(38,0)")
    so_far = Window.partitionBy("cohort_month").orderBy("subsequent_month").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(cells.drop("customers"), ["cohort_month", "subsequent_month"], "left").select("cohort_month", "subsequent_month", "original_users", charged.alias("month_charged"))
    totals = filled.withColumn("total_charged", F.sum("month_charged").over(so_far).cast("decimal(38,0)"))
    return totals.withColumn("value_per_user", rounded_ratio("total_charged", "original_users"))
