"""Data-quality reports over the payment exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlens.operators import quality as q
from walletlens.operators.prepare import stack_exports, successful_transactions, union_transactions
from walletlens.sources.payments import EXPORT_YEARS, PaymentTables, load_tables


def _named_exports(t: PaymentTables) -> dict[str, DataFrame]:
    return {name: t.export(name) for name in EXPORT_YEARS}


def payment_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: repeats, missing keys, orphan scenarios, unknown statuses,
    odd amounts, re-delivered ids and rows of another year."""
    t = load_tables(spark, data_dir)
    return q.quality_counts(_named_exports(t), t.scenarios, t.statuses, EXPORT_YEARS)


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered in several distinct versions, with what changed."""
    return q.duplicate_ids(_named_exports(load_tables(spark, data_dir)))


def orphan_scenario_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario ids missing from the product hierarchy, with volume and time range."""
    t = load_tables(spark, data_dir)
    return q.orphan_scenarios(stack_exports(*t.exports), t.scenarios)


def unknown_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status codes missing from the status list (NULL included), with volume."""
    t = load_tables(spark, data_dir)
    return q.unknown_statuses(stack_exports(*t.exports), t.statuses)


def late_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction month, late loads and the greatest delay."""
    return q.late_arrivals(union_transactions(*load_tables(spark, data_dir).exports))


def yearly_table_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, distinct whole rows exported identically into both years."""
    return q.shared_rows_per_day(_named_exports(load_tables(spark, data_dir)))


def misfiled_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows filed in an export of another year."""
    return q.misfiled_rows(_named_exports(load_tables(spark, data_dir)), EXPORT_YEARS)


def scenario_label_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenarios with missing, padded or case-variant labels."""
    return q.label_anomalies(load_tables(spark, data_dir).scenarios)


def top_customers_by_payments(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The customers with most successful payments and their share."""
    return q.top_customers(successful_transactions(*load_tables(spark, data_dir).exports), k)


def monthly_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, attempts and customers by status."""
    t = load_tables(spark, data_dir)
    return q.status_mix(union_transactions(*t.exports), t.statuses)


def monthly_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, attempts, successes and the success percent."""
    return q.success_rate(union_transactions(*load_tables(spark, data_dir).exports))


def payment_week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment date with its reporting week and weekday."""
    return q.week_calendar(union_transactions(*load_tables(spark, data_dir).exports))


def latest_payment_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered version of every payment."""
    return q.latest_versions(stack_exports(*load_tables(spark, data_dir).exports))


def platform_monthly_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and app platform (case and blanks cleaned): attempts,
    successes and distinct customers over the distinct rows."""
    return q.platform_mix(union_transactions(*load_tables(spark, data_dir).exports))
