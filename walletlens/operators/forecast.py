"""Daily payment forecasts per product category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days ahead, and days whose mean is a category's level.
HORIZON = 28
#: Days from which weekdays and growth are learned, over all categories together.
SEASON_DAYS = 84
#: Weekdays start as equal, with the weight of this many payments each.
EQUAL_WEIGHT = 500
#: Least and greatest growth of four weeks that is carried on.
GROWTH = (0.8, 1.25)


def day_factors(totals: dict[dt.date, int], start: dt.date) -> list[float]:
    """By how much each day from ``start`` on should exceed the mean of the 28 days before it.

    ``totals`` has the payments of all categories per day. Weekdays differ as in
    the last twelve weeks, and growth goes on as between the last two spans of four weeks.
    """
    past = [start - dt.timedelta(days=i) for i in range(1, SEASON_DAYS + 1)]
    weekday = [EQUAL_WEIGHT] * 7
    for day in past:
        weekday[day.weekday()] += totals.get(day, 0)
    recent, before = (sum(totals.get(d, 0) for d in past[a : a + HORIZON]) for a in (0, HORIZON))
    growth = min(GROWTH[1], max(GROWTH[0], recent / before)) if before and recent else 1.0
    return [growth * 7 * weekday[(start + dt.timedelta(days=i)).weekday()] / sum(weekday) for i in range(HORIZON)]


def category_forecast(daily: DataFrame, start: dt.date) -> DataFrame:
    """Actual and expected payments of the 28 days from ``start`` on, for every category seen before.

    ``daily`` has ``category``, ``pay_date`` and ``payments``, a row per category
    and day with payments. A null category is one category.
    """
    past = daily.where(F.col("pay_date") < F.lit(start))
    season = past.where(F.col("pay_date") >= F.lit(start - dt.timedelta(days=SEASON_DAYS)))
    totals = dict(season.groupBy("pay_date").agg(F.sum("payments")).collect())  # a row per day of the season
    recent = F.when(F.col("pay_date") >= F.lit(start - dt.timedelta(days=HORIZON)), F.col("payments")).otherwise(0)
    levels = past.groupBy("category").agg((F.sum(recent) / HORIZON).alias("level"))
    expected = levels.select("category", F.posexplode(F.lit(day_factors(totals, start))).alias("day", "factor"), "level").select(
        "category", F.date_add(F.lit(start), F.col("day")).alias("pay_date"), (F.col("level") * F.col("factor")).alias("forecast_trans")
    )
    actual = daily.select(F.col("category").alias("_category"), F.col("pay_date").alias("_date"), "payments")
    same = F.col("category").eqNullSafe(F.col("_category")) & (F.col("pay_date") == F.col("_date"))
    return expected.join(actual, same, "left").select("category", "pay_date", F.coalesce("payments", F.lit(0)).cast("long").alias("actual_trans"), "forecast_trans")
