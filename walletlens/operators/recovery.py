"""Failed payments that customers complete after all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def recovered_attempts(failed: DataFrame, successes: DataFrame, window_hours: int = 24) -> DataFrame:
    """``failed`` with ``recovered``: a success of the same customer and product follows within ``window_hours``, both ends included.

    Time is cut into slots as long as the window. A success that recovers an
    attempt is then the last one of the attempt's own slot, or the first one of
    the slot after it, if any is. So attempts meet one row per customer, product
    and slot, and never all of a busy account's payments.
    """
    if window_hours < 1:
        raise ValueError("window_hours must be at least 1")
    hours = F.datediff("transaction_time", F.lit("1970-01-01")) * 24 + F.hour("transaction_time")
    slot = F.floor(hours / window_hours)
    keys = ["customer_id", "scenario_id", "slot"]
    roles = F.array(
        F.struct(slot.alias("slot"), F.col("transaction_time").alias("own"), F.lit(None).cast("timestamp_ntz").alias("next")),
        F.struct((slot - 1).alias("slot"), F.lit(None).cast("timestamp_ntz").alias("own"), F.col("transaction_time").alias("next")),
    )
    slots = (
        successes.select("customer_id", "scenario_id", F.explode(roles).alias("role"))
        .groupBy("customer_id", "scenario_id", F.col("role.slot").alias("slot"))
        .agg(F.max("role.own").alias("last_own"), F.min("role.next").alias("first_next"))
    )
    until = F.expr(f"transaction_time + interval {int(window_hours)} hours")
    recovered = (F.col("last_own") >= F.col("transaction_time")) | (F.col("first_next") <= until)
    matched = failed.withColumn("slot", slot).join(slots, keys, "left")
    return matched.select(*failed.columns, F.coalesce(recovered, F.lit(False)).alias("recovered"))


def recovery_by_month(attempts: DataFrame) -> DataFrame:
    """Failed and recovered attempts and the money lost, per month and status."""
    lost = F.sum(F.when(~F.col("recovered"), F.col("charged_amount")).cast("decimal(38,0)"))
    return attempts.groupBy(F.year("transaction_time").alias("year"), F.month("transaction_time").alias("month"), "status_id").agg(
        F.count("*").alias("failed_attempts"),
        F.count_if("recovered").alias("recovered_attempts"),
        F.coalesce(lost, F.lit(0)).cast("decimal(38,0)").alias("lost_amount"),
    )
