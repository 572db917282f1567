"""Approximate operators for very large inputs.

* Distinct counts use theta sketches: the smallest hashes of each group, merged
  map-side. A group with fewer values than the sketch has room for is counted
  exactly; larger counts carry a relative standard deviation below 1%.
* RFM tiers come from approximate quantiles: each tier boundary becomes a value
  threshold, so no rank is ever computed and no table is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.operators.rfm import RANK_SPECS, TIER_CUTS, segment_of

#: Binary logarithm of the hashes that a sketch keeps: up to 16,384 values are counted exactly.
SKETCH_SIZE = 14


def approx_distinct(value: str, size: int = SKETCH_SIZE) -> Column:
    """Estimated distinct non-null values of a group, exact up to ``2 ** size``. One pass, with at most ``8 * 2 ** size`` bytes a group."""
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(value, size)), F.lit(0)).cast("long")


def _kth_smallest_level(k: int, m: int) -> float:
    """Quantile level that selects the k-th smallest of m values."""
    return (k - 0.5) / m


def approx_rfm_tiers(metrics: DataFrame, cuts: Sequence[float] = TIER_CUTS, accuracy: int = 10_000) -> DataFrame:
    """Tiers, score and segment from approximate quantile thresholds.

    For ``n`` customers, a rank exceeds cut ``c`` exactly when at least
    ``k = floor(c (n - 1)) + 1`` customers are strictly better, i.e. when the
    value lies beyond the k-th best value.  Each k-th best value is read from
    ``percentile_approx``, whose rank error is at most ``n / accuracy``; with
    fewer than ``accuracy`` customers the thresholds are exact.  NULL values
    rank below every value.
    """
    stats = metrics.agg(
        F.count(F.lit(1)).alias("n"), *[F.count(v).alias(f"m_{v}") for v, _, _ in RANK_SPECS]
    ).first()
    n = int(stats["n"])
    levels: dict[str, list[tuple[float, int]]] = {}
    for value, descending, _ in RANK_SPECS:
        m = int(stats[f"m_{value}"])
        nulls = n - m
        wanted = []
        for c in sorted(cuts):
            k = int(c * (n - 1)) + 1 if n > 1 else n + 1
            if descending:
                position = m + 1 - k  # k-th largest non-null value
            else:
                position = k - nulls  # NULLs are the smallest values
            wanted.append((c, position))
        levels[value] = wanted
    quantile_cols = []
    for value, _, _ in RANK_SPECS:
        m = int(stats[f"m_{value}"])
        points = [_kth_smallest_level(pos, m) for _, pos in levels[value] if 1 <= pos <= m]
        if points:
            quantile_cols.append(
                F.percentile_approx(F.col(value).cast("double"), points, accuracy).alias(f"q_{value}")
            )
    thresholds = metrics.agg(*quantile_cols).first().asDict() if quantile_cols else {}

    tiers = {}
    for value, descending, rank_name in RANK_SPECS:
        m = int(stats[f"m_{value}"])
        qs = list(thresholds[f"q_{value}"]) if f"q_{value}" in thresholds else []
        v = F.col(value).cast("double")
        tier = F.lit(1)
        qi = 0
        for c, pos in levels[value]:
            if pos < 1:
                # Ascending: enough NULLs are better on their own; descending: impossible.
                beyond = F.lit(not descending)
            elif pos > m:
                beyond = F.lit(False)
            else:
                threshold = F.lit(qs[qi])
                qi += 1
                beyond = (v < threshold) if descending else (v > threshold)
            null_exceeds = descending and n > 1 and m / (n - 1) > c
            exceeds = F.when(F.col(value).isNull(), F.lit(null_exceeds)).otherwise(beyond)
            tier = tier + F.when(exceeds, 1).otherwise(0)
        tiers[rank_name[0] + "_tier"] = tier.cast("int")
    scored = metrics.withColumns(tiers).withColumn("rfm_score", F.concat_ws("", "r_tier", "f_tier", "m_tier"))
    return scored.withColumn("segment", segment_of("rfm_score")).select(
        "customer_id", "r_tier", "f_tier", "m_tier", "rfm_score", "segment"
    )
