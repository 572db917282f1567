"""How likely customers stop paying.

A customer who pays in one quarter churns if they don't pay in the next. Their
days with payments before a quarter, in a few ranges each, are the features.
Spark counts customers and churned customers per combination of ranges; a
logistic model is fitted to those counts, a few hundred rows at any table size.
Counts are exact, so the same payments always give the same scores.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lower ends of the ranges after the first one, per feature.
RANGES = {
    "days_since_last": (4, 8, 15, 29, 50, 71),
    "paying_days": (2, 3, 4, 6, 9, 14, 25),
    "earlier_paying_days": (1, 2, 4, 8),
    "weeks_known": (7, 13, 27, 53),
}


def following_quarter(start: dt.date) -> dt.date:
    return dt.date(start.year + start.month // 10, (start.month + 2) % 12 + 1, 1)


def preceding_quarter(start: dt.date) -> dt.date:
    return dt.date(start.year - (start.month < 4), (start.month - 4) % 12 + 1, 1)


def paying_days(tx: DataFrame) -> DataFrame:
    """The dates on which each customer paid, in order."""
    return tx.where("customer_id is not null").groupBy("customer_id").agg(F.array_sort(F.collect_set(F.to_date("transaction_time"))).alias("days"))


def _examples(days: DataFrame, quarters: list[dt.date]) -> DataFrame:
    """A row per customer and quarter after one with payments: the range of each feature, from earlier days only, and ``churned``."""
    spans = [(q, following_quarter(q), preceding_quarter(q), preceding_quarter(preceding_quarter(q))) for q in quarters]
    literal = F.array(*[F.struct(*[F.lit(d).alias(n) for n, d in zip(("start", "end", "before", "earlier"), s, strict=True)]) for s in spans])
    rows = days.select("customer_id", "days", F.explode(literal).alias("q"))

    def within(low: str, high: str) -> Column:
        return F.filter("days", lambda d: (d >= F.col(f"q.{low}")) & (d < F.col(f"q.{high}")))

    rows = rows.select("customer_id", F.col("q.start").alias("start"), F.get("days", F.lit(0)).alias("first"), within("before", "start").alias("recent"), F.size(within("earlier", "before")).alias("earlier"), (F.size(within("start", "end")) == 0).alias("churned"))
    values = {
        "days_since_last": F.datediff("start", F.array_max("recent")),
        "paying_days": F.size("recent"),
        "earlier_paying_days": F.col("earlier"),
        "weeks_known": F.floor(F.datediff("start", "first") / 7),
    }
    ranges = [sum((F.when(values[n] >= low, 1).otherwise(0) for low in lows), F.lit(0)).alias(n) for n, lows in RANGES.items()]
    return rows.where(F.size("recent") > 0).select("customer_id", "churned", *ranges)


def _weights(counts: list[tuple]) -> list[list[float]]:
    """The weight of each range of each feature, by Newton's method with a ridge. Rows are ranges, customers and churned customers."""
    sizes = [len(lows) + 1 for lows in RANGES.values()]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    x = np.zeros((len(counts), offsets[-1]))
    for i, row in enumerate(counts):
        x[i, offsets[:-1] + np.array(row[:-2])] = 1
    n, churned = np.array([r[-2:] for r in counts], dtype=float).reshape(-1, 2).T
    weights = np.zeros(offsets[-1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * p - churned) + weights
        weights -= np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(weights)), slope)
    return [weights[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def churn_scores(days: DataFrame, score_date: dt.date, first: dt.date) -> DataFrame:
    """``customer_id``, ``churned`` and ``churn_probability`` of everyone who paid in the quarter before ``score_date``.

    The model learns from the quarters from ``first`` on that end by
    ``score_date``, so later payments change no probability. Without such quarters everyone gets one half.
    """
    if score_date.day != 1 or score_date.month % 3 != 1:
        raise ValueError("score_date must be the first day of a quarter")
    quarters, q = [], preceding_quarter(score_date)
    while q > first:
        quarters.append(q)
        q = preceding_quarter(q)
    counts = []
    if quarters:
        grouped = _examples(days, quarters).groupBy(*RANGES).agg(F.count("*").alias("customers"), F.count_if("churned").alias("lost"))
        counts = sorted(tuple(r) for r in grouped.collect())
    weights = _weights(counts) if counts else [[0.0] * (len(lows) + 1) for lows in RANGES.values()]
    total = sum((F.get(F.lit(w), F.col(n)) for n, w in zip(RANGES, weights, strict=True)), F.lit(0.0))
    return _examples(days, [score_date]).select("customer_id", "churned", (1 / (1 + F.exp(-total))).alias("churn_probability"))
