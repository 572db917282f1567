"""Reports on payments as last delivered, and stored summaries for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.operators import cube, versions
from walletlens.operators.prepare import SUCCESS_STATUS, stack_exports, successful_transactions
from walletlens.plans.jobs import job_dir, overwrite_partitions
from walletlens.sources.payments import load_tables


def double_payments(spark: SparkSession, data_dir: str, window_minutes: int = 10) -> DataFrame:
    """Payments that a customer probably made twice by mistake within ``window_minutes``."""
    deliveries = stack_exports(*load_tables(spark, data_dir).exports).where("transaction_id is not null")
    tie = ["status_id", "customer_id", "scenario_id", "charged_amount", "transaction_time", "merchant_ref"]
    current = versions.last_versions(deliveries, ["transaction_id"], tie, tie)
    kept = current.where((F.col("status_id") == SUCCESS_STATUS) & F.expr("customer_id is not null and scenario_id is not null and charged_amount > 0"))
    return versions.repeated_payments(kept, window_minutes)


def month_close_restatements(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each month's payments and revenue as known at every month close, stored by close; a rerun replaces a close's figures."""
    out = output_dir or job_dir(spark, data_dir, "month_close_restatements")
    figures = versions.close_restatements(stack_exports(*load_tables(spark, data_dir).exports))
    overwrite_partitions(figures, out, "close_date")
    return spark.read.schema(figures.schema).parquet(out).select(*figures.columns)


def payment_cube(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """A stored summary of successful payments for any period, product and platform; a rerun replaces it."""
    out = output_dir or job_dir(spark, data_dir, "payment_cube")
    t = load_tables(spark, data_dir)
    summary = cube.payment_cube(successful_transactions(*t.exports), t.scenarios)
    summary.write.mode("overwrite").parquet(out)
    return spark.read.schema(summary.schema).parquet(out)
