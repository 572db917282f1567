"""Column expressions shared by the operators.

They are plain ``pyspark.sql.functions`` compositions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from walletlens.functions.calendar import (
    days_between,
    month_start,
    months_crossed,
    pay_date,
    quarter_start,
    quarters_crossed,
    report_week,
    week_start,
    weeks_crossed,
    weeks_in_year,
)
from walletlens.functions.formatting import percent_ratio, percent_string, period_label, rounded_ratio

__all__ = [
    "days_between",
    "month_start",
    "months_crossed",
    "pay_date",
    "percent_ratio",
    "percent_string",
    "period_label",
    "quarter_start",
    "quarters_crossed",
    "rounded_ratio",
    "report_week",
    "week_start",
    "weeks_crossed",
    "weeks_in_year",
]
