"""Trend reports over the payment warehouse.

Each report takes a session and the folder holding the warehouse tables, and
returns a lazy DataFrame.  Scopes:

* Billing: successes whose category is exactly ``Billing``;
* utilities: successes of Electricity, Internet or Water in any category;
* Billing utilities: both at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.operators import timeseries as ts
from walletlens.operators.prepare import (
    UTILITY_PRODUCTS,
    scope_transactions,
    stack_exports,
    successful_transactions,
    union_transactions,
)
from walletlens.sources.payments import PaymentTables, load_tables


def billing_rows(tables: PaymentTables, category: str = "Billing") -> DataFrame:
    return scope_transactions(tables.exports, tables.scenarios, category=category)


def utility_rows(tables: PaymentTables, deduplicate: bool = True) -> DataFrame:
    return scope_transactions(
        tables.exports, tables.scenarios, sub_categories=UTILITY_PRODUCTS, deduplicate=deduplicate
    )


def billing_utility_rows(tables: PaymentTables, deduplicate: bool = True) -> DataFrame:
    return scope_transactions(
        tables.exports,
        tables.scenarios,
        category="Billing",
        sub_categories=UTILITY_PRODUCTS,
        deduplicate=deduplicate,
    )


# Reports below that only count distinct customers pass deduplicate=False:
# exact repeats of a row cannot change a set of customers.


def labelled_successes(tables: PaymentTables) -> DataFrame:
    return scope_transactions(tables.exports, tables.scenarios)


# --- preparation reports ----------------------------------------------------


def union_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exports stacked, exact whole-row repeats removed."""
    t = load_tables(spark, data_dir)
    return union_transactions(*t.exports)


def successful_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful attempts of both exports, exact repeats removed."""
    t = load_tables(spark, data_dir)
    return successful_transactions(*t.exports)


def billing_transactions(spark: SparkSession, data_dir: str, category: str = "Billing") -> DataFrame:
    """Successful payments of one category with their product labels."""
    return billing_rows(load_tables(spark, data_dir), category)


# --- Billing trends ---------------------------------------------------------


def monthly_billing_trend(spark: SparkSession, data_dir: str, category: str = "Billing") -> DataFrame:
    """Successful Billing payments per month with a yyyyMM label."""
    return ts.monthly_trend(billing_rows(load_tables(spark, data_dir), category))


def monthly_billing_trend_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly Billing payments, matching the category label regardless of
    letter case and trailing blanks (a leading blank still differs)."""
    t = load_tables(spark, data_dir)
    scope = F.lower(F.regexp_replace(F.col("category"), r"[ \t\n\r\f]+$", "")) == F.lit("billing")
    rows = scope_transactions(t.exports, t.scenarios, product_filter=scope)
    return ts.monthly_trend(rows)


def monthly_billing_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly Billing payments per sub-category, long form."""
    return ts.monthly_breakdown(billing_rows(load_tables(spark, data_dir)))


def billing_component_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly Billing payments split into Electricity, Internet and Water."""
    return ts.component_pivot(billing_rows(load_tables(spark, data_dir)), UTILITY_PRODUCTS)


def billing_component_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each utility's share of the three utilities' monthly Billing payments."""
    return ts.component_share(billing_rows(load_tables(spark, data_dir)), UTILITY_PRODUCTS)


def daily_billing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful Billing payments per calendar day."""
    return ts.daily_trend(billing_rows(load_tables(spark, data_dir)))


def weekly_billing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful Billing payments per year and reporting week."""
    return ts.weekly_trend(billing_rows(load_tables(spark, data_dir)))


def quarterly_billing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful Billing payments and paying customers per quarter."""
    return ts.quarterly_trend(billing_rows(load_tables(spark, data_dir)))


# --- all products -----------------------------------------------------------


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payments and paying customers of every category."""
    return ts.category_trend(labelled_successes(load_tables(spark, data_dir)))


def sub_category_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sub-category's monthly share within its own category."""
    return ts.share_within(labelled_successes(load_tables(spark, data_dir)))


def monthly_charged_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly charged total, mean and payment count per category."""
    return ts.charged_amount_trend(labelled_successes(load_tables(spark, data_dir)))


def reversal_adjusted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly charged amount per category with zero and negative (reversal)
    rows netted off: gross sales, reversed amount and net revenue."""
    return ts.net_charged_trend(labelled_successes(load_tables(spark, data_dir)))


def monthly_paying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distinct paying customers of any product, and new ones."""
    t = load_tables(spark, data_dir)
    return ts.paying_customers(stack_exports(*(e.where(F.col("status_id") == 1) for e in t.exports)))


# --- utility customers ------------------------------------------------------


def utility_customer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly utility customers indexed to the first month present."""
    return ts.index_to_base(ts.monthly_customers(utility_rows(load_tables(spark, data_dir), deduplicate=False)))


def utility_customer_index_fixed_base(
    spark: SparkSession, data_dir: str, base_year: int = 2019, base_month: int = 1
) -> DataFrame:
    """Monthly utility customers indexed to a chosen base month."""
    monthly = ts.monthly_customers(utility_rows(load_tables(spark, data_dir), deduplicate=False))
    return ts.index_to_base(monthly, base=(base_year, base_month))


def utility_weekly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct utility customers per year and reporting week."""
    return ts.weekly_customers(utility_rows(load_tables(spark, data_dir), deduplicate=False))


def utility_weekly_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly utility customers with their year-to-date running sum."""
    return ts.running_total(ts.weekly_customers(utility_rows(load_tables(spark, data_dir), deduplicate=False)))


def utility_ytd_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly utility customers with the true year-to-date distinct count."""
    return ts.year_to_date_customers(utility_rows(load_tables(spark, data_dir), deduplicate=False))


def utility_annual_paying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct utility customers and payments per year."""
    return ts.annual_customers(utility_rows(load_tables(spark, data_dir)))


def billing_utility_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly Billing-utility customers with a truncated 4-observed-week mean."""
    weekly = ts.weekly_customers(billing_utility_rows(load_tables(spark, data_dir), deduplicate=False))
    return ts.moving_average(weekly)


def moving_average_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly Billing-utility customers against their moving average."""
    weekly = ts.weekly_customers(billing_utility_rows(load_tables(spark, data_dir), deduplicate=False))
    return ts.deviation_from_average(ts.moving_average(weekly))


def weekly_customers_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly Billing-utility customers with empty weeks as 0 and a truncated
    mean over four calendar weeks."""
    weekly = ts.weekly_customers(billing_utility_rows(load_tables(spark, data_dir), deduplicate=False))
    return ts.moving_average(ts.fill_weeks(weekly))
