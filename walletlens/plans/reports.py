"""The standard report run: trends, retention and segments in one job.

All reports read one shared, de-duplicated payment set, written once with a
flag per export, instead of each report de-duplicating the raw exports again.
Each report is written to its own folder with overwrite: a rerun replaces it,
and a failed write leaves no committed files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.operators import cohorts as co
from walletlens.operators import rfm
from walletlens.operators import timeseries as ts
from walletlens.operators.prepare import UTILITY_PRODUCTS, scope_rows
from walletlens.operators.quality import rows_with_sources
from walletlens.plans.jobs import job_dir
from walletlens.plans.rfm import AS_OF
from walletlens.sources.payments import EXPORT_YEARS, PAYMENT_COLUMNS, load_tables
from walletlens.sources.storage import materialize

STANDARD_REPORTS = (
    "monthly_billing_trend",
    "monthly_billing_breakdown",
    "billing_component_pivot",
    "billing_component_share",
    "utility_customer_index",
    "utility_weekly_running_total",
    "billing_utility_moving_average",
    "telco_card_retention_curve",
    "telco_card_retention_rate",
    "telco_card_retention_matrix",
    "rfm_segment_summary",
)


def standard_reports(shared: DataFrame, scenarios: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the standard reports over distinct rows carrying
    ``in_payments_2019``; the RFM report runs its size checks when built."""
    rows = shared.select(*PAYMENT_COLUMNS)
    billing = scope_rows(rows, scenarios, category="Billing")
    utility = scope_rows(rows, scenarios, sub_categories=UTILITY_PRODUCTS)
    billing_utility = scope_rows(rows, scenarios, category="Billing", sub_categories=UTILITY_PRODUCTS)
    card_2019 = scope_rows(shared.where(F.col("in_payments_2019")).select(*PAYMENT_COLUMNS), scenarios, sub_categories="Telco Card")
    card = scope_rows(rows, scenarios, sub_categories="Telco Card")
    weekly_billing_utility = ts.weekly_customers(billing_utility)
    retention = co.cohort_retention(card_2019)
    return {
        "monthly_billing_trend": lambda: ts.monthly_trend(billing),
        "monthly_billing_breakdown": lambda: ts.monthly_breakdown(billing),
        "billing_component_pivot": lambda: ts.component_pivot(billing, UTILITY_PRODUCTS),
        "billing_component_share": lambda: ts.component_share(billing, UTILITY_PRODUCTS),
        "utility_customer_index": lambda: ts.index_to_base(ts.monthly_customers(utility)),
        "utility_weekly_running_total": lambda: ts.running_total(ts.weekly_customers(utility)),
        "billing_utility_moving_average": lambda: ts.moving_average(weekly_billing_utility),
        "telco_card_retention_curve": lambda: co.retention_curve(card_2019),
        "telco_card_retention_rate": lambda: co.retention_rate(card_2019),
        "telco_card_retention_matrix": lambda: co.retention_matrix(retention, "acquisition_month", "subsequent_month", 12),
        "rfm_segment_summary": lambda: rfm.segment_summary(rfm.rfm_profile(materialize(rfm.rfm_metrics(card, AS_OF)))),
    }


def analysis_report_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run and store the standard reports; one row per report with the
    number of rows stored."""
    base = output_dir or job_dir(spark, data_dir, "analysis_report_run")
    t = load_tables(spark, data_dir)
    shared_path = f"{base}/_shared_payments"
    rows_with_sources({name: t.export(name).where("status_id = 1") for name in EXPORT_YEARS}).write.mode("overwrite").parquet(shared_path)
    shared = spark.read.parquet(shared_path)
    builders = standard_reports(shared, t.scenarios)
    for name in STANDARD_REPORTS:
        builders[name]().write.mode("overwrite").parquet(f"{base}/{name}")
    counts = [
        spark.read.parquet(f"{base}/{name}").select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count"))
        for name in STANDARD_REPORTS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
