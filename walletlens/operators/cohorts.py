"""Acquisition cohorts and retention.

A customer's cohort is the period of their first payment in the input, and an
activity's offset is the number of calendar periods crossed since then.

Scale notes.  Retention needs, per customer, only the *set of active periods*,
which is bounded by the length of the history (24 months, ~105 weeks for two
years), not by the number of payments.  ``collect_set`` is aggregated
map-side, so a dominant account's millions of rows collapse to one short set
per task before the single shuffle on ``customer_id``; the cohort is the
smallest element of the set, and exploding it yields each (cohort, offset)
cell exactly once per customer.  No window runs over raw payment rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlens.functions.calendar import (
    month_start,
    months_crossed,
    quarter_start,
    quarters_crossed,
    week_start,
    weeks_crossed,
)
from walletlens.functions.formatting import percent_string

_PERIODS = {
    "month": (month_start, months_crossed),
    "week": (week_start, weeks_crossed),
    "quarter": (quarter_start, quarters_crossed),
}


def cohort_assignment(tx: DataFrame) -> DataFrame:
    """Each distinct (customer, payment time) with the acquisition month number
    and the calendar months crossed since the customer's first payment.

    A NULL customer is one customer.  The first time is found by a grouped
    minimum (partially aggregated) and joined back; adaptive execution splits
    the join partition of a dominant account.
    """
    pairs = tx.select("customer_id", "transaction_time").distinct()
    firsts = pairs.groupBy(F.col("customer_id").alias("_customer")).agg(F.min("transaction_time").alias("_first"))
    return pairs.join(firsts, F.col("customer_id").eqNullSafe(F.col("_customer"))).select(
        "customer_id",
        "transaction_time",
        F.month("_first").cast("int").alias("acquisition_month"),
        months_crossed("_first", "transaction_time").alias("subsequent_month"),
    )


def cohort_cells(tx: DataFrame, period: str = "month") -> DataFrame:
    """One row per customer and active period: ``customer_id``, ``cohort``
    (start date of the first period) and ``offset`` (periods crossed)."""
    start, crossed = _PERIODS[period]
    active = tx.groupBy("customer_id").agg(F.array_sort(F.collect_set(start("transaction_time"))).alias("_periods"))
    return active.select(
        "customer_id",
        F.element_at("_periods", 1).alias("cohort"),
        F.explode("_periods").alias("_active"),
    ).select("customer_id", "cohort", crossed("cohort", "_active").alias("offset"))


def retained_counts(cells: DataFrame, cohort_col: str, offset_col: str) -> DataFrame:
    """Distinct non-null customers per cohort and offset, with the cohort size
    (users at the smallest offset present) and the retained percent."""
    counts = cells.groupBy(F.col("cohort").alias(cohort_col), F.col("offset").alias(offset_col)).agg(
        F.count("customer_id").alias("retained_users")
    )
    return with_cohort_size(counts, cohort_col, offset_col)


def with_cohort_size(counts: DataFrame, cohort_col: str | None, offset_col: str) -> DataFrame:
    window = Window.orderBy(offset_col) if cohort_col is None else Window.partitionBy(cohort_col).orderBy(offset_col)
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.withColumn("original_users", F.first("retained_users").over(window)).withColumn(
        "pct_retained_users", percent_string("retained_users", "original_users")
    )


def monthly_cohorts_by_number(tx: DataFrame) -> DataFrame:
    """Cells keyed by the acquisition month *number* (1-12), for one-year input."""
    cells = cohort_cells(tx, "month")
    return cells.select(
        "customer_id",
        F.month("cohort").cast("int").alias("cohort"),
        "offset",
    )


def retention_curve(tx: DataFrame, cohort: int = 1) -> DataFrame:
    """Customers of one acquisition month active at each month offset."""
    cells = monthly_cohorts_by_number(tx).where(F.col("cohort") == cohort)
    return cells.groupBy(F.col("offset").alias("subsequent_month")).agg(
        F.count("customer_id").alias("retained_users")
    )


def retention_rate(tx: DataFrame, cohort: int = 1) -> DataFrame:
    """``retention_curve`` with the cohort size and the retained percent."""
    return with_cohort_size(retention_curve(tx, cohort), None, "subsequent_month")


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Retention of every acquisition month (by number) at every offset."""
    return retained_counts(monthly_cohorts_by_number(tx), "acquisition_month", "subsequent_month")


def dated_cohort_retention(tx: DataFrame, period: str = "month") -> DataFrame:
    """Retention with cohorts keyed by the first day of their period, so that
    multi-year input keeps different years apart.  NULL customers are dropped."""
    cells = cohort_cells(tx.where(F.col("customer_id").isNotNull()), period)
    names = {
        "month": ("cohort_month", "subsequent_month"),
        "week": ("cohort_week", "subsequent_week"),
        "quarter": ("cohort_quarter", "subsequent_quarter"),
    }[period]
    return retained_counts(cells, *names)


def retention_matrix(retention: DataFrame, cohort_col: str, offset_col: str, periods: int) -> DataFrame:
    """Long-form retention as one row per cohort with one percent column per
    offset 0 .. periods-1; a cell with no row is NULL.  Ordered by cohort."""
    return (
        retention.groupBy(cohort_col, "original_users")
        .pivot(offset_col, list(range(periods)))
        .agg(F.min("pct_retained_users"))
        .orderBy(cohort_col)
    )


def customer_acquisition(tx: DataFrame) -> DataFrame:
    """Per customer and product: first and last payment, payments and paying days."""
    return (
        tx.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "category", "sub_category")
        .agg(
            F.min("transaction_time").alias("first_time"),
            F.max("transaction_time").alias("last_time"),
            F.count(F.lit(1)).alias("payments"),
            F.countDistinct(F.to_date("transaction_time")).alias("paying_days"),
        )
    )


def favourite_products(tx: DataFrame, labels: tuple[str, ...] = ("category", "sub_category")) -> DataFrame:
    """Each customer's most paid product per calendar quarter.

    The favourite is the product (the ``labels`` columns, as stored) with the
    most payments in the quarter; ties go to the smallest labels, NULL first.
    Payments per (customer, quarter, product) reduce map-side first, so a
    dominant account leaves one row per quarter and product.  Those rows are
    then hash-partitioned by customer alone, so the ranking here and the
    quarter-to-quarter pairing in ``product_switches`` run without another
    exchange, over windows bounded by quarters times products.  Rows without
    a customer are left out: they cannot be followed.
    """
    quarter_index = (F.year("transaction_time") * 4 + F.quarter("transaction_time") - 1).cast("int")
    counts = (
        tx.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", quarter_index.alias("quarter_index"), *labels)
        .agg(F.count(F.lit(1)).alias("payments"))
        .repartition("customer_id")
    )
    order = [F.col("payments").desc(), *[F.col(c).asc_nulls_first() for c in labels]]
    rank = F.row_number().over(Window.partitionBy("customer_id", "quarter_index").orderBy(*order))
    return counts.withColumn("_rank", rank).where(F.col("_rank") == 1).select("customer_id", "quarter_index", *labels)


def product_switches(favourites: DataFrame, labels: tuple[str, ...] = ("category", "sub_category")) -> DataFrame:
    """Customers per (favourite this quarter, favourite next quarter) pair,
    for customers paying in both consecutive calendar quarters.

    ``lead`` over each customer's quarters pairs a quarter with the customer's
    next active one; the pair counts only when that is the following calendar
    quarter.  The window is partitioned by customer, whose rows are bounded by
    the number of quarters.  The result has one row per quarter and product
    pair present.
    """
    by_customer = Window.partitionBy("customer_id").orderBy("quarter_index")
    from_cols = [f"from_{c}" for c in labels]
    to_cols = [f"to_{c}" for c in labels]
    pairs = favourites.select(
        "quarter_index",
        F.lead("quarter_index").over(by_customer).alias("_next"),
        *[F.col(c).alias(f"from_{c}") for c in labels],
        *[F.lead(c).over(by_customer).alias(f"to_{c}") for c in labels],
    ).where(F.col("_next") == F.col("quarter_index") + 1)
    switched = F.lit(False)
    for a, b in zip(from_cols, to_cols):
        switched = switched | ~F.col(a).eqNullSafe(F.col(b))
    return (
        pairs.groupBy("quarter_index", *from_cols, *to_cols)
        .agg(F.count(F.lit(1)).alias("customers"))
        .select(
            F.expr("quarter_index div 4").cast("int").alias("year"),
            (F.col("quarter_index") % 4 + 1).cast("int").alias("quarter"),
            F.expr("(quarter_index + 1) div 4").cast("int").alias("next_year"),
            ((F.col("quarter_index") + 1) % 4 + 1).cast("int").alias("next_quarter"),
            *from_cols,
            *to_cols,
            switched.alias("switched"),
            "customers",
        )
    )
