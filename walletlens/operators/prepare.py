"""Preparing payment rows: stacking the yearly exports, removing exact repeats,
keeping successes and attaching the product hierarchy.

Exact-repeat removal is the widest shuffle in every report, so the helpers
shrink its input first: status filters reach the Parquet scans, and the product
scope is applied as a broadcast semi-join *before* the whole-row ``distinct``.
That is safe because ``scenario_dim`` holds one row per ``scenario_id``, so the
labels are a function of a column that is part of the row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.sources.payments import PAYMENT_COLUMNS

SUCCESS_STATUS = 1

# Largest dimension, in rows, that is shipped to every task instead of shuffled.
DIMENSION_BROADCAST_ROWS = 1_000_000

# The three utility products of the trend reports.
UTILITY_PRODUCTS = ("Electricity", "Internet", "Water")

LABEL_COLUMNS = ("category", "sub_category")


_SIZE_CHECKS: dict[tuple[str, int, int], bool] = {}


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned
    unmarked, so the planner falls back to a shuffled join.  The outcome is
    remembered per application and plan (``semanticHash``), so reports that
    share a dimension check it once.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows)
    small = _SIZE_CHECKS.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _SIZE_CHECKS[key] = small
    return F.broadcast(df) if small else df


def stack_exports(*exports: DataFrame) -> DataFrame:
    """All rows of the exports, repeats kept, matched by column name."""
    if not exports:
        raise ValueError("at least one export is required")
    return reduce(lambda a, b: a.unionByName(b), (e.select(*PAYMENT_COLUMNS) for e in exports))


def union_transactions(*exports: DataFrame) -> DataFrame:
    """One row per distinct whole row of the exports together.

    Rows are equal when all nine columns are equal, NULLs included.  Rows that
    share a transaction id but differ elsewhere (re-deliveries) all stay.
    """
    return stack_exports(*exports).distinct()


def successful_transactions(*exports: DataFrame, status: int = SUCCESS_STATUS) -> DataFrame:
    """Distinct whole rows of the exports whose status is ``status``."""
    return union_transactions(*(e.where(F.col("status_id") == status) for e in exports))


def scope_filter(
    category: str | None = None,
    sub_categories: Sequence[str] | str | None = None,
) -> Column | None:
    """Exact-label predicate on the product hierarchy; None keeps every product."""
    parts = []
    if category is not None:
        parts.append(F.col("category") == F.lit(category))
    if sub_categories is not None:
        values = [sub_categories] if isinstance(sub_categories, str) else list(sub_categories)
        parts.append(F.col("sub_category").isin(values))
    return reduce(lambda a, b: a & b, parts) if parts else None


def _scoped_labels(
    scenarios: DataFrame,
    category: str | None,
    sub_categories: Sequence[str] | str | None,
    product_filter: Column | None,
) -> DataFrame:
    labels = scenarios.select("scenario_id", *LABEL_COLUMNS)
    predicate = scope_filter(category, sub_categories)
    if product_filter is not None:
        predicate = product_filter if predicate is None else predicate & product_filter
    if predicate is not None:
        labels = labels.where(predicate)
    return broadcast_if_small(labels)


def scope_transactions(
    exports: Iterable[DataFrame],
    scenarios: DataFrame,
    *,
    category: str | None = None,
    sub_categories: Sequence[str] | str | None = None,
    product_filter: Column | None = None,
    status: int | None = SUCCESS_STATUS,
    deduplicate: bool = True,
) -> DataFrame:
    """Distinct payment rows of a product scope, with their labels attached.

    Keeps rows of ``status`` (all rows when None) whose scenario is in the
    hierarchy and passes the scope: ``category`` and ``sub_categories`` compare
    exactly, and ``product_filter`` is any further predicate on the hierarchy's
    columns.  A NULL or unknown ``scenario_id`` drops the row.  Returns the nine
    payment columns plus ``category`` and ``sub_category`` as stored.

    ``deduplicate=False`` skips the whole-row ``distinct``, the widest shuffle
    of the pipeline.  Use it only for results that exact repeats cannot
    change: distinct counts, minima and maxima, set membership.  Row counts
    and sums need the default.
    """
    exports = list(exports)
    labels = _scoped_labels(scenarios, category, sub_categories, product_filter)
    if status is not None:
        exports = [e.where(F.col("status_id") == status) for e in exports]
    stacked = stack_exports(*exports)
    if not deduplicate:
        return stacked.join(labels, "scenario_id", "inner").select(*PAYMENT_COLUMNS, *LABEL_COLUMNS)
    in_scope = stacked.join(labels.select("scenario_id"), "scenario_id", "left_semi")
    return (
        in_scope.select(*PAYMENT_COLUMNS)
        .distinct()
        .join(labels, "scenario_id", "inner")
        .select(*PAYMENT_COLUMNS, *LABEL_COLUMNS)
    )


def scope_rows(
    rows: DataFrame,
    scenarios: DataFrame,
    *,
    category: str | None = None,
    sub_categories: Sequence[str] | str | None = None,
    product_filter: Column | None = None,
    status: int | None = SUCCESS_STATUS,
) -> DataFrame:
    """``scope_transactions`` for rows that are already distinct (such as a
    stored, de-duplicated payment table): filter and attach labels only."""
    labels = _scoped_labels(scenarios, category, sub_categories, product_filter)
    if status is not None:
        rows = rows.where(F.col("status_id") == status)
    return rows.select(*PAYMENT_COLUMNS).join(labels, "scenario_id", "inner").select(*PAYMENT_COLUMNS, *LABEL_COLUMNS)
