"""Trend operators: counts per period, component splits and shares, indexing to
a base period, weekly active customers, running totals and moving averages.

Each takes a DataFrame of prepared payment rows (see ``prepare``) and returns a
small summary DataFrame.  The heavy work is always a grouped aggregation with
map-side partial aggregation; windows only ever run over the summaries, whose
size is bounded by the number of periods, never by the number of payments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlens.functions.calendar import pay_date, report_week, weeks_in_year
from walletlens.functions.formatting import percent_string, period_label, rounded_ratio


def _year_month(time_col: str = "transaction_time"):
    return [
        F.year(time_col).cast("int").alias("year"),
        F.month(time_col).cast("int").alias("month"),
    ]


def _year_week(time_col: str = "transaction_time"):
    return [
        F.year(time_col).cast("int").alias("year"),
        report_week(time_col).alias("week_number"),
    ]


def truncated_div(numerator: str, denominator: str):
    """Integer quotient truncated toward zero (the mean of integers as an integer)."""
    return F.expr(f"`{numerator}` div `{denominator}`")


def _column_name(value: str) -> str:
    return value.strip().lower().replace(" ", "_")


# --- counts per period ------------------------------------------------------


def monthly_trend(tx: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """Non-null transaction ids per calendar month, with a ``yyyyMM`` label."""
    return (
        tx.groupBy(*_year_month())
        .agg(F.count(id_col).alias("number_trans"))
        .select("year", "month", period_label("year", "month").alias("time_calendar"), "number_trans")
    )


def monthly_breakdown(tx: DataFrame, by: str = "sub_category", id_col: str = "transaction_id") -> DataFrame:
    """Monthly non-null ids per value of ``by`` (long form, values as stored)."""
    return tx.groupBy(*_year_month(), F.col(by)).agg(F.count(id_col).alias("number_trans"))


def daily_trend(tx: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """Non-null transaction ids per calendar date."""
    return tx.groupBy(pay_date("transaction_time").alias("pay_date")).agg(
        F.count(id_col).alias("number_trans")
    )


def weekly_trend(tx: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """Non-null transaction ids per year and reporting week."""
    return tx.groupBy(*_year_week()).agg(F.count(id_col).alias("number_trans"))


def quarterly_trend(tx: DataFrame) -> DataFrame:
    """Non-null ids and distinct non-null customers per calendar quarter."""
    return tx.groupBy(
        F.year("transaction_time").cast("int").alias("year"),
        F.quarter("transaction_time").cast("int").alias("quarter"),
    ).agg(
        F.count("transaction_id").alias("number_trans"),
        F.countDistinct("customer_id").alias("number_cus"),
    )


def category_trend(tx: DataFrame, by: str = "category") -> DataFrame:
    """Monthly non-null ids and distinct customers per value of ``by``."""
    return tx.groupBy(*_year_month(), F.col(by)).agg(
        F.count("transaction_id").alias("number_trans"),
        F.countDistinct("customer_id").alias("number_cus"),
    )


def charged_amount_trend(tx: DataFrame, by: str = "category") -> DataFrame:
    """Monthly payment count, exact total and mean charged amount per ``by``."""
    summary = tx.groupBy(*_year_month(), F.col(by)).agg(
        F.count("transaction_id").alias("number_trans"),
        F.sum(F.col("charged_amount").cast("decimal(38,0)")).alias("total_charged"),
        F.count("charged_amount").alias("_amounts"),
    )
    return summary.select(
        "year",
        "month",
        by,
        "number_trans",
        F.col("total_charged").cast("decimal(38,0)").alias("total_charged"),
        rounded_ratio("total_charged", "_amounts", 2).alias("avg_charged"),
    )


def share_within(tx: DataFrame, group: str = "category", part: str = "sub_category") -> DataFrame:
    """Each ``part``'s monthly share of non-null ids within its ``group``."""
    counts = tx.groupBy(*_year_month(), F.col(group), F.col(part)).agg(
        F.count("transaction_id").alias("number_trans")
    )
    # The window runs over the monthly summary, partitioned by month and group.
    total = F.sum("number_trans").over(Window.partitionBy("year", "month", group))
    return counts.withColumn("category_trans", total).withColumn(
        "pct", percent_string("number_trans", "category_trans")
    )


# --- components -------------------------------------------------------------


def component_counts(
    tx: DataFrame,
    values: Sequence[str],
    by: str = "sub_category",
    names: Sequence[str] | None = None,
    id_col: str = "transaction_id",
) -> DataFrame:
    """One count column per listed value of ``by``, 0 when absent.

    Every month with any row gets a row, even when it holds none of the listed
    values.  Conditional counts are used instead of ``pivot`` because a pivot
    cell with no rows would be NULL, not 0.
    """
    names = list(names) if names is not None else [_column_name(v) for v in values]
    return tx.groupBy(*_year_month()).agg(
        *[F.count(F.when(F.col(by) == F.lit(v), F.col(id_col))).alias(n) for v, n in zip(values, names)]
    )


def component_pivot(tx: DataFrame, values: Sequence[str], by: str = "sub_category") -> DataFrame:
    """``component_counts`` ordered by period."""
    return component_counts(tx, values, by).orderBy("year", "month")


def component_share(tx: DataFrame, values: Sequence[str], by: str = "sub_category") -> DataFrame:
    """Counts of the listed values, their total and each one's percent of it.

    The total covers only the listed values.  A month whose total is 0 gets
    NULL shares instead of a division error.
    """
    keys = [_column_name(v) for v in values]
    counts = component_counts(tx, values, by, names=[f"{k}_trans" for k in keys])
    total = sum((F.coalesce(F.col(f"{k}_trans"), F.lit(0)) for k in keys[1:]), F.coalesce(F.col(f"{keys[0]}_trans"), F.lit(0)))
    counts = counts.withColumn("total_trans_month", total.cast("long"))
    return counts.select(
        "*", *[percent_string(f"{k}_trans", "total_trans_month").alias(f"{k}_pct") for k in keys]
    )


# --- indexing to a base period ----------------------------------------------


def monthly_customers(tx: DataFrame) -> DataFrame:
    """Distinct non-null customers per calendar month."""
    return tx.groupBy(*_year_month()).agg(F.countDistinct("customer_id").alias("number_cus"))


def index_to_base(monthly: DataFrame, base: tuple[int, int] | None = None) -> DataFrame:
    """Monthly customers as percent change from a base month, ordered by period.

    With no ``base`` the base is the earliest month present (it does not
    restart each year); otherwise it is the given (year, month), and
    ``starting_point`` is NULL when that month has no row.
    """
    # Both windows run over the monthly summary: one row per month.
    if base is None:
        first = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        indexed = monthly.withColumn("starting_point", F.first("number_cus").over(first))
    else:
        base_year, base_month = base
        is_base = (F.col("year") == base_year) & (F.col("month") == base_month)
        indexed = monthly.withColumn(
            "starting_point", F.max(F.when(is_base, F.col("number_cus"))).over(Window.partitionBy())
        )
    return indexed.select(
        "year",
        "month",
        "number_cus",
        "starting_point",
        percent_string(F.col("number_cus") - F.col("starting_point"), "starting_point").alias("diff_pct"),
    ).orderBy("year", "month")


# --- weekly active customers ------------------------------------------------


def weekly_customers(tx: DataFrame) -> DataFrame:
    """Distinct non-null customers per year and reporting week."""
    return tx.groupBy(*_year_week()).agg(F.countDistinct("customer_id").alias("number_customer"))


def annual_customers(tx: DataFrame) -> DataFrame:
    """Distinct non-null customers and non-null ids per calendar year."""
    return tx.groupBy(F.year("transaction_time").cast("int").alias("year")).agg(
        F.countDistinct("customer_id").alias("number_customer"),
        F.count("transaction_id").alias("number_trans"),
    )


def running_total(weekly: DataFrame, value: str = "number_customer", out: str = "rolling_customer_year") -> DataFrame:
    """Year-to-date sum of a weekly value; restarts each year."""
    to_date = Window.partitionBy("year").orderBy("week_number").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.withColumn(out, F.sum(value).over(to_date).cast("long"))


def moving_average(
    weekly: DataFrame,
    periods: int = 4,
    value: str = "number_customer",
    out: str = "avg_last_4_weeks",
    truncate: bool = True,
) -> DataFrame:
    """Mean of this row and up to ``periods - 1`` preceding rows of the same year.

    The frame counts rows, so weeks without a row are skipped rather than
    treated as zero, and the first rows of a year average fewer values.  With
    ``truncate`` the mean is truncated to an integer (1 and 2 give 1).
    """
    frame = Window.partitionBy("year").orderBy("week_number").rowsBetween(-(periods - 1), Window.currentRow)
    with_parts = weekly.withColumn("_sum", F.sum(value).over(frame)).withColumn("_n", F.count(value).over(frame))
    mean = truncated_div("_sum", "_n").cast("long") if truncate else (F.col("_sum") / F.col("_n"))
    return with_parts.withColumn(out, mean).drop("_sum", "_n")


def fill_weeks(weekly: DataFrame, value: str = "number_customer") -> DataFrame:
    """Every week 1 .. last week of each year present, missing weeks as 0."""
    years = weekly.select("year").distinct()
    calendar = years.select(
        "year", F.explode(F.sequence(F.lit(1), weeks_in_year("year"))).alias("week_number")
    )
    return calendar.join(weekly, ["year", "week_number"], "left").select(
        "year", "week_number", F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value)
    )


def deviation_from_average(
    averaged: DataFrame, value: str = "number_customer", average: str = "avg_last_4_weeks"
) -> DataFrame:
    """Difference of a value from its moving average, also as a percent string."""
    return averaged.withColumn("deviation", (F.col(value) - F.col(average)).cast("long")).withColumn(
        "deviation_pct", percent_string("deviation", average)
    )


def year_to_date_customers(tx: DataFrame) -> DataFrame:
    """Weekly customers and the distinct customers seen so far that year.

    Each customer is counted once per year, in the first week they pay: the
    year-to-date count is a running sum of those first appearances, which
    avoids a distinct count over a growing window.
    """
    weekly = weekly_customers(tx)
    firsts = (
        tx.where(F.col("customer_id").isNotNull())
        .groupBy(F.year("transaction_time").cast("int").alias("year"), "customer_id")
        .agg(F.min(report_week("transaction_time")).alias("week_number"))
        .groupBy("year", "week_number")
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    to_date = Window.partitionBy("year").orderBy("week_number").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        weekly.join(firsts, ["year", "week_number"], "left")
        .withColumn("ytd_customers", F.sum(F.coalesce("new_customers", F.lit(0))).over(to_date).cast("long"))
        .select("year", "week_number", "number_customer", "ytd_customers")
    )


def paying_customers(tx: DataFrame) -> DataFrame:
    """Monthly distinct customers and how many of them paid for the first time."""
    monthly = monthly_customers(tx)
    firsts = (
        tx.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("transaction_time").alias("_first"))
        .groupBy(*_year_month("_first"))
        .agg(F.count(F.lit(1)).alias("new_cus"))
    )
    return monthly.join(firsts, ["year", "month"], "left").select(
        "year", "month", "number_cus", F.coalesce("new_cus", F.lit(0)).cast("long").alias("new_cus")
    )


def net_charged_trend(tx: DataFrame, by: str = "category") -> DataFrame:
    """Monthly charged amounts per ``by`` split by the sign of the amount.

    Zero and negative amounts are reversals and corrections booked as
    successful rows; a revenue figure should net them off rather than count
    them as sales.  One grouped aggregation with conditional sums, so it
    reduces map-side like any other count.
    """
    amount = F.col("charged_amount").cast("decimal(38,0)")
    positive, negative = F.col("charged_amount") > 0, F.col("charged_amount") < 0

    def rows_where(cond):
        return F.count(F.when(cond, F.lit(1)))

    def total_where(cond):
        return F.coalesce(F.sum(F.when(cond, amount)), F.lit(0).cast("decimal(38,0)"))

    return tx.groupBy(*_year_month(), F.col(by)).agg(
        F.count("transaction_id").alias("number_trans"),
        rows_where(positive).alias("charged_rows"),
        total_where(positive).cast("decimal(38,0)").alias("gross_charged"),
        rows_where(F.col("charged_amount") == 0).alias("zero_amount_rows"),
        rows_where(negative).alias("reversal_rows"),
        (-total_where(negative)).cast("decimal(38,0)").alias("reversed_amount"),
        rows_where(F.col("charged_amount").isNull()).alias("missing_amount_rows"),
        total_where(F.col("charged_amount").isNotNull()).cast("decimal(38,0)").alias("net_charged"),
    )
