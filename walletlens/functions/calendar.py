"""Calendar expressions used by the reports.

All of them work on wall-clock ``TIMESTAMP_NTZ`` (or ``DATE``) values, so the
session time zone never shifts a payment into another day, week or month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pay_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def report_week(ts: Column | str) -> Column:
    """Reporting week of the year, 1 to 54.

    Week 1 holds 1 January and every Sunday starts a new week, so this is not
    the ISO week: 2019-12-31 is week 53 of 2019 and 2000-12-31 is week 54.
    """
    d = pay_date(ts)
    # dayofweek: Sunday = 1 ... Saturday = 7.
    return (
        F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7).cast("int") + 1
    )


def weeks_in_year(year: Column | str) -> Column:
    """Reporting week number of 31 December of ``year``."""
    last_day = F.make_date(_col(year), F.lit(12), F.lit(31))
    return report_week(last_day)


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(pay_date(ts), "month")


def quarter_start(ts: Column | str) -> Column:
    """First day of the calendar quarter of a timestamp, as a date."""
    return F.trunc(pay_date(ts), "quarter")


def week_start(ts: Column | str) -> Column:
    """Date of the latest Sunday on or before a timestamp."""
    d = pay_date(ts)
    return F.date_sub(d, F.dayofweek(d) - 1)


def months_crossed(start: Column | str, end: Column | str) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end``.

    31 January 23:59 to 1 February 00:01 is one month: only the calendar
    year and month of each side matter, not the elapsed time.
    """
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def quarters_crossed(start: Column | str, end: Column | str) -> Column:
    """Calendar quarter boundaries crossed from ``start`` to ``end``."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 4 + F.quarter(e) - F.quarter(s)).cast("int")


def weeks_crossed(start_week: Column | str, end_week: Column | str) -> Column:
    """Whole weeks between two week-start dates."""
    return F.floor(F.datediff(_col(end_week), _col(start_week)) / 7).cast("int")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Midnights crossed from the date of ``start`` to the date of ``end``."""
    return F.datediff(pay_date(end), pay_date(start)).cast("int")
