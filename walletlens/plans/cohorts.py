"""Telco Card cohort and retention reports.

The one-year reports read only ``payments_2019`` (no cross-table
de-duplication is needed there, but exact repeats inside the export still
collapse); the dated and weekly reports use both years' distinct successes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlens.operators import cohorts as co
from walletlens.operators.prepare import scope_transactions
from walletlens.sources.payments import PaymentTables, load_tables

CARD = "Telco Card"


# Retention only depends on which customers paid when: exact repeats cannot
# change it, so these reports skip the whole-row de-duplication.


def card_rows_first_year(tables: PaymentTables, product: str = CARD) -> DataFrame:
    return scope_transactions([tables.payments_2019], tables.scenarios, sub_categories=product, deduplicate=False)


def card_rows(tables: PaymentTables, product: str = CARD) -> DataFrame:
    return scope_transactions(tables.exports, tables.scenarios, sub_categories=product, deduplicate=False)


def telco_card_cohort_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition month and months since, per 2019 card payer and payment time."""
    return co.cohort_assignment(card_rows_first_year(load_tables(spark, data_dir)))


def telco_card_retention_curve(spark: SparkSession, data_dir: str, cohort: int = 1) -> DataFrame:
    """Customers of one 2019 acquisition month paying again at each offset."""
    return co.retention_curve(card_rows_first_year(load_tables(spark, data_dir)), cohort)


def telco_card_retention_rate(spark: SparkSession, data_dir: str, cohort: int = 1) -> DataFrame:
    """Retention of one 2019 cohort as users and percent of the cohort."""
    return co.retention_rate(card_rows_first_year(load_tables(spark, data_dir)), cohort)


def telco_card_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of every 2019 acquisition month at every offset."""
    return co.cohort_retention(card_rows_first_year(load_tables(spark, data_dir)))


def telco_card_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """2019 retention as a cohort-by-offset matrix of percent strings, 0-11."""
    retention = co.cohort_retention(card_rows_first_year(load_tables(spark, data_dir)))
    return co.retention_matrix(retention, "acquisition_month", "subsequent_month", 12)


def telco_card_cohort_retention_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-year retention with cohorts keyed by the first day of their month."""
    return co.dated_cohort_retention(card_rows(load_tables(spark, data_dir)), "month")


def telco_card_retention_matrix_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-year retention matrix with offsets 0-23."""
    retention = co.dated_cohort_retention(card_rows(load_tables(spark, data_dir)), "month")
    return co.retention_matrix(retention, "cohort_month", "subsequent_month", 24)


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-year retention by acquisition week (weeks start on Sunday)."""
    return co.dated_cohort_retention(card_rows(load_tables(spark, data_dir)), "week")


def quarterly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-year retention by acquisition quarter, in calendar quarters crossed
    since each customer's first payment quarter."""
    return co.dated_cohort_retention(card_rows(load_tables(spark, data_dir)), "quarter")


def customer_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last successful payment and counts per customer and product."""
    t = load_tables(spark, data_dir)
    return co.customer_acquisition(scope_transactions(t.exports, t.scenarios))


def customer_product_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers move between their favourite products (category and
    sub-category) from one calendar quarter to the next, over both years'
    distinct successful payments.  Customers who pay in only one of two
    consecutive quarters do not count for that pair."""
    t = load_tables(spark, data_dir)
    # Favourites are chosen by payment counts, which exact repeats would inflate.
    rows = scope_transactions(t.exports, t.scenarios)
    return co.product_switches(co.favourite_products(rows))
