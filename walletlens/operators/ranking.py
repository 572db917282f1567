"""Exact percent rank without a single-partition window.

``percent_rank() OVER (ORDER BY v)`` has no partition key, so Spark sends every
row to one task.  The same value is computed here as

    (rows with a strictly better value) / (n - 1),      0 when n = 1,

in distributed steps:

1. count rows per distinct value (partially aggregated, so a value shared by
   a third of all customers is one row);
2. put the distinct values into ordered buckets.  With few distinct values
   there is one bucket; otherwise bucket bounds are approximate quantiles,
   taken once and fixed as literals so every branch sees the same buckets.
   Bounds only affect balance, never the result;
3. inside each bucket, a window over distinct values sums the counts of the
   strictly better values before each one;
4. the per-bucket totals (one row per bucket) are prefix-summed and added;
5. the ranks (one row per distinct value) are joined back on the value,
   broadcast when their number is at most ``SINGLE_BUCKET_VALUES``.

NULL is below every value: first when ascending, last when descending, as in
Spark's and SQL's default null ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Up to this many distinct values are ranked in a single bucket and the
# value-to-rank table is broadcast for the join back.
SINGLE_BUCKET_VALUES = 200_000
# Target number of distinct values per bucket beyond that, and a ceiling on
# the number of buckets (the bounds are fetched to the driver as literals).
VALUES_PER_BUCKET = 500_000
MAX_BUCKETS = 1024


def _bucket_expr(value: Column, bounds: list[float]) -> Column:
    """Index of the bucket of ``value``: number of bounds <= value, as a
    balanced tree of comparisons (depth log2 of the bucket count)."""

    def build(lo: int, hi: int) -> Column:
        # Buckets lo..hi; bound i separates bucket i from bucket i + 1.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value < F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds))


def _bucket_bounds(counts: DataFrame, value: str, rows: int) -> tuple[list[float], int]:
    """Bucket bounds for the distinct values in ``counts`` and their number.

    ``rows`` (the ranked frame's row count) bounds the number of distinct
    values; only above ``SINGLE_BUCKET_VALUES`` are they counted exactly, in the
    same job that takes quantiles for a fine bucketing (2,000 levels), which is
    then thinned to the bucket count the distinct values call for.
    """
    if rows <= SINGLE_BUCKET_VALUES:
        return [], rows
    fine = 2_000
    probs = [i / fine for i in range(1, fine)]
    row = counts.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), probs, 10_000).alias("q"),
    ).first()
    distinct_values = int(row["n"])
    if distinct_values <= SINGLE_BUCKET_VALUES:
        return [], distinct_values
    buckets = min(MAX_BUCKETS, max(2, distinct_values // VALUES_PER_BUCKET + 1))
    quantiles = row["q"] or []
    step = max(1, len(quantiles) // buckets)
    return sorted(set(quantiles[step - 1 :: step])), distinct_values


def percent_ranks(
    df: DataFrame,
    specs: Sequence[tuple[str, bool, str]],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add exact percent ranks to ``df``.

    ``specs`` holds ``(value column, descending, output column)``.  Ranks are
    taken within each combination of ``partition_by`` (globally when empty).
    ``df`` is read several times, so pass a checkpointed or persisted frame
    when it is expensive to recompute.
    """
    parts = list(partition_by)
    # The row count bounds every metric's number of distinct values.  Below
    # the single-bucket limit no further measurement is needed; above it each
    # metric counts its distinct values while taking its bucket bounds.
    rows = df.count()
    result = df
    for value, descending, out in specs:
        ranks, bounded = _rank_table(df, value, descending, out, parts, rows)
        if bounded:
            ranks = F.broadcast(ranks)
        cond = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in parts + [value]]
        keys = [f"_key_{c}" for c in parts + [value]]
        result = result.join(ranks, cond, "left").drop(*keys)
    return result


def _rank_table(
    df: DataFrame, value: str, descending: bool, out: str, parts: list[str], rows: int
) -> tuple[DataFrame, bool]:
    """Rank per distinct value, and whether the table is small enough to broadcast."""
    counts = df.groupBy(*parts, value).agg(F.count(F.lit(1)).alias("_cnt"))
    bounds, distinct_values = _bucket_bounds(counts, value, rows)
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    if not bounds:
        # At most SINGLE_BUCKET_VALUES distinct values: one window over them.
        before = Window.partitionBy(*parts).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        joined = counts.select(
            *parts,
            value,
            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_better"),
            F.sum("_cnt").over(Window.partitionBy(*parts)).alias("_n"),
        )
    else:
        # NULL sorts below every value, so it takes bucket -1.
        bucket = _bucket_expr(F.col(value).cast("double"), bounds)
        counts = counts.withColumn("_bucket", F.when(F.col(value).isNull(), F.lit(-1)).otherwise(bucket))
        bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
        before = Window.partitionBy(*parts, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        within = counts.withColumn("_within", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
        # One row per (partition, bucket): bounded by the bucket count.
        totals = counts.groupBy(*parts, "_bucket").agg(F.sum("_cnt").alias("_total"))
        earlier = Window.partitionBy(*parts).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(
            *parts,
            "_bucket",
            F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"),
            F.sum("_total").over(Window.partitionBy(*parts)).alias("_n"),
        )
        joined = within.join(F.broadcast(offsets), [*parts, "_bucket"]).withColumn(
            "_better", F.col("_offset") + F.col("_within")
        )
    better = F.col("_better")
    rank = F.when(F.col("_n") > 1, better.cast("double") / (F.col("_n") - 1).cast("double")).otherwise(F.lit(0.0))
    # Keys are renamed so that joining back to ``df`` never compares a column
    # with itself.
    table = joined.select(*[F.col(c).alias(f"_key_{c}") for c in [*parts, value]], rank.alias(out))
    return table, distinct_values <= SINGLE_BUCKET_VALUES
