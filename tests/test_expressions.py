"""Exhaustive checks of the calendar, percent and segment expressions against
plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from walletlens.functions import (
    months_crossed,
    percent_string,
    quarter_start,
    quarters_crossed,
    report_week,
    rounded_ratio,
    week_start,
)
from walletlens.operators.rfm import SEGMENT_RULES, segment_of


def python_week(day: dt.date) -> int:
    week, current = 1, dt.date(day.year, 1, 1)
    while current < day:
        current += dt.timedelta(days=1)
        if current.isoweekday() == 7:
            week += 1
    return week


def test_report_week_matches_a_day_counter_for_every_day(spark):
    start, end = dt.date(1995, 1, 1), dt.date(2030, 12, 31)
    days = spark.range((end - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    got = {r["d"]: r["w"] for r in days.select("d", report_week("d").alias("w")).collect()}
    expected = {}
    for year in range(1995, 2031):
        week, day = 1, dt.date(year, 1, 1)
        while day.year == year:
            if day.isoweekday() == 7 and day != dt.date(year, 1, 1):
                week += 1
            expected[day] = week
            day += dt.timedelta(days=1)
    assert got == expected
    assert got[dt.date(2019, 12, 31)] == 53
    assert got[dt.date(2000, 12, 31)] == 54
    assert python_week(dt.date(2019, 1, 6)) == got[dt.date(2019, 1, 6)] == 2


def test_week_start_is_the_latest_sunday(spark):
    rows = spark.createDataFrame(
        [(dt.datetime(2019, 1, 5, 23, 0),), (dt.datetime(2019, 1, 6, 0, 1),), (dt.datetime(2019, 1, 12, 12, 0),)],
        "t timestamp_ntz",
    )
    got = [r[0] for r in rows.select(week_start("t")).collect()]
    assert got == [dt.date(2018, 12, 30), dt.date(2019, 1, 6), dt.date(2019, 1, 6)]


def test_months_crossed_counts_calendar_boundaries(spark):
    rows = spark.createDataFrame(
        [
            (dt.datetime(2019, 1, 31, 23, 59), dt.datetime(2019, 2, 1, 0, 1), 1),
            (dt.datetime(2019, 1, 1, 0, 0), dt.datetime(2019, 1, 31, 23, 59), 0),
            (dt.datetime(2019, 11, 15), dt.datetime(2020, 1, 2), 2),
            (dt.datetime(2019, 12, 31), dt.datetime(2020, 12, 1), 12),
        ],
        "a timestamp_ntz, b timestamp_ntz, expected int",
    )
    for row in rows.select(months_crossed("a", "b").alias("got"), "expected").collect():
        assert row["got"] == row["expected"]


def test_quarters_crossed_against_a_day_by_day_count(spark):
    days = [dt.datetime(2019, 1, 1, 23, 59) + dt.timedelta(days=i) for i in range(0, 731, 13)]
    pairs = [(a, b) for a, b in itertools.product(days, repeat=2)]
    rows = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = rows.select("a", "b", quarters_crossed("a", "b").alias("n"), quarter_start("b").alias("start")).collect()
    for r in got:
        qa, qb = r["a"].year * 4 + (r["a"].month - 1) // 3, r["b"].year * 4 + (r["b"].month - 1) // 3
        assert r["n"] == qb - qa
        assert r["start"] == dt.date(r["b"].year, (r["b"].month - 1) // 3 * 3 + 1, 1)


def python_percent(n: int, d: int) -> str | None:
    if d == 0:
        return None
    exact = Fraction(n * 100, d)
    magnitude = (abs(exact) * 100 + Fraction(1, 2)).__floor__()
    signed = -magnitude if exact < 0 else magnitude
    text = f"{Decimal(signed) / 100:,.2f}"
    return f"{text}%"


def test_percent_string_sweep_against_exact_fractions(spark):
    pairs = spark.createDataFrame([(n, d) for n in range(-150, 151) for d in range(0, 161)], "n long, d long")
    got = {(r["n"], r["d"]): r["p"] for r in pairs.select("n", "d", percent_string("n", "d").alias("p")).collect()}
    for (n, d), p in got.items():
        assert p == python_percent(n, d), (n, d, p)
    assert got[(1, 32)] == "3.13%"
    assert got[(-1, 32)] == "-3.13%"
    assert got[(23, 160)] == "14.38%"
    assert got[(125, 10)] == "1,250.00%"


def test_rounded_ratio_is_exact_for_large_denominators(spark):
    # 10^12 + 1 customers with a total just below a rounding half.
    d = 10**12 + 1
    n = (2 * d * 12345 - 1) // 200
    row = spark.range(1).select(rounded_ratio(F.lit(n), F.lit(d), 2).alias("r")).first()
    expected = (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert row["r"] == expected


def python_segment(score: str) -> str:
    for pattern, label in SEGMENT_RULES:
        if re.fullmatch(pattern, score):
            return label
    return "unknown"


def test_all_64_scores_get_the_first_matching_segment(spark):
    scores = ["".join(p) for p in itertools.product("1234", repeat=3)]
    frame = spark.createDataFrame([(s,) for s in scores], "rfm_score string")
    got = {r["rfm_score"]: r["segment"] for r in frame.select("rfm_score", segment_of("rfm_score").alias("segment")).collect()}
    assert got == {s: python_segment(s) for s in scores}
    assert got["111"] == "Best Customers"
    assert got["211"] == "Almost Lost"
    assert "unknown" not in got.values()
