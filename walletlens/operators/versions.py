"""Payments as last delivered: double payments, and what each month close knew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlens.functions.calendar import month_start


def latest_first(tie: Sequence[str]) -> list[Column]:
    """Ascending order of versions: the last loaded first, then by ``tie``, nulls last."""
    seconds = F.hour("loaded_at") * 3600 + F.minute("loaded_at") * 60 + F.date_part(F.lit("SECOND"), "loaded_at")
    newest = [(-F.datediff("loaded_at", F.lit("1970-01-01"))).alias("day"), (-seconds).alias("second")]
    return newest + [x for c in tie for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(f"by_{c}"))]


def last_versions(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], tie: Sequence[str]) -> DataFrame:
    """``keys`` and ``columns`` of the version loaded last for each value of ``keys``; of several, the first by ``tie``.

    A minimum over structs, so repeated deliveries shrink before the shuffle.
    """
    order = F.struct(*latest_first(tie)).alias("order")
    best = rows.groupBy(*keys).agg(F.min(F.struct(order, F.struct(*columns).alias("row"))).alias("best"))
    return best.select(*keys, "best.row.*")


def repeated_payments(payments: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Payments that repeat an earlier one of the same customer, product and amount within ``window_minutes``.

    Different merchant references tell payments apart; a missing one doesn't.
    ``repeats_id`` is the latest earlier payment that is repeated. Time is cut into
    slots as long as the window, and a payment is compared inside its own slot and
    the one before, so a busy account's payments never all meet in one task.
    """
    if window_minutes < 1:
        raise ValueError("window_minutes must be at least 1")
    minutes = F.datediff("transaction_time", F.lit("1970-01-01")) * 1440 + F.hour("transaction_time") * 60 + F.minute("transaction_time")
    slot = F.floor(minutes / window_minutes)
    rows = payments.withColumn("slot", F.explode(F.array(slot, slot + 1))).withColumn("asks", F.col("slot") == slot)
    keys = ["customer_id", "scenario_id", "charged_amount", "slot"]
    this = F.struct("transaction_time", "transaction_id")
    by_time = Window.partitionBy(*keys).orderBy("transaction_time", "transaction_id")
    earlier = by_time.rowsBetween(Window.unboundedPreceding, -1)
    same_merchant = Window.partitionBy(*keys, "merchant_ref").orderBy("transaction_time", "transaction_id")
    unnamed = F.last(F.when(F.col("merchant_ref").isNull(), this), ignorenulls=True).over(earlier)
    before = F.when(F.col("merchant_ref").isNull(), F.lag(this).over(by_time)).otherwise(F.greatest(unnamed, F.lag(this).over(same_merchant)))
    close = F.col("before.transaction_time") >= F.expr(f"transaction_time - interval {int(window_minutes)} minutes")
    return rows.withColumn("before", before).where(F.col("asks") & close).select(
        "transaction_id", F.col("before.transaction_id").alias("repeats_id"), "customer_id", "scenario_id", "transaction_time", "charged_amount"
    )


def close_restatements(deliveries: DataFrame, success: int = 1) -> DataFrame:
    """Successful payments and revenue per payment month as known at every month close, and their change since the close before.

    A close knows the last version loaded before it. Only the closes at which a
    payment's version changes touch the figures: the new version is added and
    the old one taken back, so figures are running totals of few changes.
    """
    version = ["status_id", "charged_amount", "transaction_time"]
    known = deliveries.where("transaction_id is not null").withColumn("close_date", F.add_months(month_start("loaded_at"), 1))
    versions = last_versions(known, ["transaction_id", "close_date"], version, version)
    replaced = F.lag(F.struct(*version)).over(Window.partitionBy("transaction_id").orderBy("close_date"))
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.struct(*version).alias("version")), F.struct(F.lit(-1).alias("sign"), replaced.alias("version")))
    changes = versions.select("close_date", sides.alias("sides")).select("close_date", F.inline("sides")).where(F.col("version.status_id") == success)
    amount = F.coalesce("version.charged_amount", F.lit(0)).cast("decimal(38,0)") * F.col("sign")
    sums = changes.groupBy("close_date", month_start("version.transaction_time").alias("month")).agg(
        F.sum("sign").alias("trans_change"), F.sum(amount).cast("decimal(38,0)").alias("charged_change")
    )
    # From here on there is a row per pair of months.
    last = known.agg(F.max("close_date").alias("last"))
    months = sums.groupBy("month").agg(F.min("close_date").alias("first")).join(F.broadcast(last), F.col("first") <= F.col("last"))
    grid = months.select("month", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("close_date"))
    filled = grid.join(sums, ["month", "close_date"], "left").fillna(0, ["trans_change"])
    filled = filled.withColumn("charged_change", F.coalesce("charged_change", F.lit(0)).cast("decimal(38,0)"))
    so_far = Window.partitionBy("month").orderBy("close_date")
    return filled.select(
        "close_date", F.year("month").alias("year"), F.month("month").alias("month"),
        F.sum("trans_change").over(so_far).alias("number_trans"), F.sum("charged_change").over(so_far).cast("decimal(38,0)").alias("total_charged"),
        "trans_change", "charged_change",
    )
