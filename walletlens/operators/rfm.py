"""Recency, frequency, monetary (RFM) scoring and segmentation.

Metrics are one grouped aggregation per customer.  Ranking uses the exact
distributed percent rank of ``ranking``; tiers, scores and segments are plain
projections with no exchange.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlens.functions.formatting import percent_string, rounded_ratio
from walletlens.operators.ranking import percent_ranks

# Tier cut points: a tier is 1 plus the number of cuts the rank strictly exceeds.
TIER_CUTS = (0.25, 0.5, 0.75)

# Segment rules in priority order: (score pattern, segment label).  A
# pattern lists, per position of the three-digit R-F-M score, the allowed
# digits; the first matching rule wins.
SEGMENT_RULES = (
    ("111", "Best Customers"),
    ("[3-4][3-4][1-4]", "Lost Bad Customer"),
    ("[3-4]2[1-4]", "Lost Customers"),
    ("21[1-4]", "Almost Lost"),
    ("11[2-4]", "Loyal Customers"),
    ("[1-2][1-3]1", "Big Spenders"),
    ("[1-2]4[1-4]", "New Customers"),
    ("[3-4]1[1-4]", "Hibernating"),
    ("[1-2][2-3][2-4]", "Potential Loyalists"),
)
UNMATCHED_SEGMENT = "unknown"

RANK_SPECS = (
    ("recency", False, "r_percent_rank"),
    ("frequency", True, "f_percent_rank"),
    ("monetary", True, "m_percent_rank"),
)

PROFILE_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "r_percent_rank",
    "f_percent_rank",
    "m_percent_rank",
    "r_tier",
    "f_tier",
    "m_tier",
    "rfm_score",
    "segment",
)


def rfm_metrics(tx: DataFrame, as_of: dt.date, partition_by: Sequence[str] = ()) -> DataFrame:
    """Per customer: days from the last payment date to ``as_of``, distinct
    payment days, and the exact total charged (NULL when no amount is known).

    A NULL customer is one customer.  ``as_of`` may also be a column, such as
    a snapshot date carried in ``partition_by``.
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of)
    keys = [*partition_by, "customer_id"]
    grouped = tx.groupBy(*keys).agg(
        F.max("transaction_time").alias("_last"),
        F.countDistinct(F.to_date("transaction_time")).alias("frequency"),
        F.sum(F.col("charged_amount").cast("decimal(20,1)")).alias("_monetary"),
    )
    return grouped.select(
        *keys,
        F.datediff(as_of_col, F.to_date("_last")).cast("int").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("_monetary").cast("decimal(38,1)").alias("monetary"),
    )


def rfm_ranks(metrics: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Percent ranks with 0 best: recency ascending, frequency and monetary
    descending; ties share the lowest rank; NULL monetary ranks last."""
    return percent_ranks(metrics, RANK_SPECS, partition_by)


def tier(rank: Column | str, cuts: Sequence[float] = TIER_CUTS) -> Column:
    rank = F.col(rank) if isinstance(rank, str) else rank
    expr = F.lit(1)
    for position, cut in enumerate(sorted(cuts), start=2):
        expr = F.when(rank > F.lit(cut), F.lit(position)).otherwise(expr)
    return expr.cast("int")


def rfm_tiers(ranks: DataFrame, cuts: Sequence[float] = TIER_CUTS) -> DataFrame:
    """Tier 1-4 per metric: 1 plus the cuts strictly exceeded (0.25 is tier 1)."""
    return ranks.withColumns(
        {
            "r_tier": tier("r_percent_rank", cuts),
            "f_tier": tier("f_percent_rank", cuts),
            "m_tier": tier("m_percent_rank", cuts),
        }
    )


def rfm_scores(tiers: DataFrame) -> DataFrame:
    """Three-digit score in R, F, M order, e.g. '212'."""
    return tiers.withColumn("rfm_score", F.concat_ws("", "r_tier", "f_tier", "m_tier"))


def segment_of(score: Column | str, rules: Sequence[tuple[str, str]] = SEGMENT_RULES) -> Column:
    """Label of the first rule whose pattern matches the whole score."""
    score = F.col(score) if isinstance(score, str) else score
    expr = F.lit(UNMATCHED_SEGMENT)
    for pattern, label in reversed(rules):
        expr = F.when(score.rlike(f"^{pattern}$"), F.lit(label)).otherwise(expr)
    return expr


def rfm_segments(scores: DataFrame, rules: Sequence[tuple[str, str]] = SEGMENT_RULES) -> DataFrame:
    return scores.withColumn("segment", segment_of("rfm_score", rules))


def rfm_profile(metrics: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Metrics, ranks, tiers, score and segment for every customer."""
    return rfm_segments(rfm_scores(rfm_tiers(rfm_ranks(metrics, partition_by))))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Size and share of each non-empty segment, largest first."""
    counts = segments.groupBy("segment").agg(F.count("customer_id").alias("number_users"))
    # The window runs over at most one row per segment.
    total = F.sum("number_users").over(Window.partitionBy())
    return (
        counts.withColumn("total_users", total.cast("long"))
        .withColumn("pct", percent_string("number_users", "total_users"))
        .orderBy(F.desc("number_users"), "segment")
    )


def segment_values(segments: DataFrame) -> DataFrame:
    """Per segment: customers, exact total spend, mean recency and frequency."""
    grouped = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("_monetary"),
        F.sum("recency").alias("_recency"),
        F.sum("frequency").alias("_frequency"),
    )
    return grouped.select(
        "segment",
        "customers",
        F.col("_monetary").cast("decimal(38,1)").alias("total_monetary"),
        rounded_ratio("_recency", "customers", 2).cast("decimal(20,2)").alias("avg_recency"),
        rounded_ratio("_frequency", "customers", 2).cast("decimal(20,2)").alias("avg_frequency"),
    )


def top_spenders(metrics: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-spending known customers, numbered 1..k.

    ``orderBy().limit()`` is planned as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so no task sees all customers.
    """
    top = (
        metrics.where(F.col("customer_id").isNotNull() & F.col("monetary").isNotNull())
        .orderBy(F.desc("monetary"), F.desc("frequency"), F.asc("customer_id"))
        .limit(k)
    )
    numbered = Window.orderBy(F.desc("monetary"), F.desc("frequency"), F.asc("customer_id"))
    return top.select(
        F.row_number().over(numbered).cast("int").alias("rank_no"),
        "customer_id",
        "recency",
        "frequency",
        "monetary",
    )


def _snapshot_index(day: Column, as_of_dates: Sequence[dt.date]) -> Column:
    """Number of snapshot dates strictly before ``day``: the first snapshot
    that includes the day.  A balanced tree of date comparisons."""

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(day <= F.lit(as_of_dates[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(as_of_dates))


def snapshot_metrics(tx: DataFrame, as_of_dates: Sequence[dt.date]) -> DataFrame:
    """RFM metrics of every customer at each snapshot date, in one pass.

    A snapshot at date E covers payments dated on or before E.  Payments are
    first reduced to one row per customer and *snapshot period* (the days
    after the previous snapshot up to E): last day, distinct days, amount.
    Each customer is then expanded over the snapshots from their first
    period on, and running sums over at most ``len(as_of_dates)`` rows per
    customer give the cumulative metrics.  Distinct days add up across
    periods because periods do not overlap.  NULL customers are dropped.
    Returns ``as_of, customer_id, recency, frequency, monetary``.
    """
    dates = sorted(set(as_of_dates))
    last = len(dates) - 1
    day = F.to_date("transaction_time")
    periods = (
        tx.where(F.col("customer_id").isNotNull())
        .withColumn("_period", _snapshot_index(day, dates))
        .where(F.col("_period") <= last)
        .groupBy("customer_id", "_period")
        .agg(
            F.max(day).alias("_last_day"),
            F.countDistinct(day).alias("_days"),
            F.sum(F.col("charged_amount").cast("decimal(20,1)")).alias("_amount"),
        )
    )
    grid = (
        periods.groupBy("customer_id")
        .agg(F.min("_period").alias("_first"))
        .select("customer_id", F.explode(F.sequence(F.col("_first"), F.lit(last))).alias("_period"))
    )
    running = Window.partitionBy("customer_id").orderBy("_period").rowsBetween(Window.unboundedPreceding, 0)
    as_of = F.element_at(F.array(*[F.lit(d) for d in dates]), F.col("_period") + 1)
    return (
        grid.join(periods, ["customer_id", "_period"], "left")
        .select(
            as_of.alias("as_of"),
            "customer_id",
            F.max("_last_day").over(running).alias("_last_day"),
            F.sum("_days").over(running).alias("_days"),
            F.sum("_amount").over(running).alias("_amount"),
        )
        .select(
            "as_of",
            "customer_id",
            F.datediff("as_of", "_last_day").cast("int").alias("recency"),
            F.col("_days").cast("long").alias("frequency"),
            F.col("_amount").cast("decimal(38,1)").alias("monetary"),
        )
    )


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last day of every month from the month of ``first`` to that of ``last``."""
    out = []
    year, month = first.year, first.month
    while (year, month) <= (last.year, last.month):
        nxt = dt.date(year + month // 12, month % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        year, month = nxt.year, nxt.month
    return out
