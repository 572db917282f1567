"""Approximate reports for fast dashboards over very large inputs.

Whole rows are de-duplicated only for the exact ``row_count``: repeats cannot
change a set of customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.functions.calendar import report_week
from walletlens.operators import sketches
from walletlens.operators.cohorts import cohort_cells, retained_counts
from walletlens.operators.prepare import UTILITY_PRODUCTS, scope_transactions, successful_transactions
from walletlens.plans.rfm import AS_OF, card_metrics
from walletlens.sources.payments import load_tables
from walletlens.sources.storage import materialize


def approx_weekly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct utility customers per year and reporting week."""
    t = load_tables(spark, data_dir)
    rows = scope_transactions(t.exports, t.scenarios, sub_categories=UTILITY_PRODUCTS, deduplicate=False).select(
        F.year("transaction_time").cast("int").alias("year"),
        report_week("transaction_time").alias("week_number"),
        "customer_id",
    )
    return rows.groupBy("year", "week_number").agg(sketches.approx_distinct("customer_id").alias("approx_customers"))


def approx_monthly_paying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact successful rows and estimated distinct paying customers per month."""
    month = [
        F.year("transaction_time").cast("int").alias("year"),
        F.month("transaction_time").cast("int").alias("month"),
    ]
    return successful_transactions(*load_tables(spark, data_dir).exports).groupBy(*month).agg(
        F.count(F.lit(1)).alias("row_count"), sketches.approx_distinct("customer_id").alias("approx_customers")
    )


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated two-year Telco Card retention counts per cohort month and offset.

    Telling a customer's first month takes one shuffle by customer, after which each
    customer stands once in a cell. Plain counts are then cheaper than sketches, and exact.
    """
    t = load_tables(spark, data_dir)
    rows = scope_transactions(t.exports, t.scenarios, sub_categories="Telco Card", deduplicate=False)
    counts = retained_counts(cohort_cells(rows.where("customer_id is not null")), "cohort_month", "subsequent_month")
    return counts.select(
        "cohort_month", "subsequent_month", F.col("retained_users").alias("approx_retained"), F.col("original_users").alias("approx_original")
    )


def approx_rfm_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telco Card RFM tiers, score and segment from approximate rank cut points."""
    metrics = materialize(card_metrics(spark, data_dir, AS_OF))
    return sketches.approx_rfm_tiers(metrics)
