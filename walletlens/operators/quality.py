"""Data-quality operators for the payment exports: repeats, re-deliveries,
orphan keys, late loads, misfiled rows and dirty labels.

Whole-row comparisons (repeats, overlap between exports) are a single grouped
aggregation on all nine columns, carrying per-export flags, instead of
``intersect``/``except`` joins that would shuffle both sides.  Key checks
against the dimensions are broadcast anti-joins applied *before* any
de-duplication, so only the offending rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlens.functions.calendar import pay_date, report_week
from walletlens.functions.formatting import percent_string, rounded_ratio
from walletlens.operators.prepare import broadcast_if_small
from walletlens.sources.payments import PAYMENT_COLUMNS

REQUIRED_KEYS = ("transaction_id", "customer_id", "scenario_id", "status_id")
MICROS_PER_SECOND = 1_000_000
LATE_AFTER_SECONDS = 24 * 3600
VERY_LATE_AFTER_SECONDS = 7 * 24 * 3600


def tagged_exports(exports: Mapping[str, DataFrame]) -> DataFrame:
    """All raw rows of the named exports with a ``source_table`` column."""
    frames = [df.select(*PAYMENT_COLUMNS, F.lit(name).alias("source_table")) for name, df in exports.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rows_with_sources(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct whole rows with one boolean per export telling where they occur."""
    flags = [F.max(F.col("source_table") == F.lit(name)).alias(f"in_{name}") for name in exports]
    return tagged_exports(exports).groupBy(*PAYMENT_COLUMNS).agg(*flags)


def changed(col: str) -> Column:
    """True when a group holds more than one value of ``col``, NULL counting as a value."""
    non_null = F.count(col)
    differs = F.coalesce(F.min(col) != F.max(col), F.lit(False))
    return differs | ((non_null > 0) & (non_null < F.count(F.lit(1))))


def duplicate_ids(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Transaction ids delivered in more than one distinct version."""
    names = list(exports)
    rows = rows_with_sources(exports).where(F.col("transaction_id").isNotNull())
    both = F.lit(True)
    for name in names:
        both = both & F.max(f"in_{name}")
    return (
        rows.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            changed("status_id").alias("status_changed"),
            changed("charged_amount").alias("amount_changed"),
            both.alias("in_both_tables"),
        )
        .where(F.col("versions") > 1)
    )


def shared_rows_per_day(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Per date, distinct whole rows present in every export."""
    rows = rows_with_sources(exports)
    everywhere = F.lit(True)
    for name in exports:
        everywhere = everywhere & F.col(f"in_{name}")
    return rows.where(everywhere).groupBy(pay_date("transaction_time").alias("pay_date")).agg(
        F.count(F.lit(1)).alias("shared_rows")
    )


def misfiled_rows(exports: Mapping[str, DataFrame], years: Mapping[str, int]) -> DataFrame:
    """Distinct rows of each export whose transaction year is not the export's year."""
    frames = [
        df.where(F.year("transaction_time") != F.lit(years[name]))
        .select(*PAYMENT_COLUMNS)
        .distinct()
        .select(F.lit(name).alias("source_table"), *PAYMENT_COLUMNS)
        for name, df in exports.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quality_counts(
    exports: Mapping[str, DataFrame], scenarios: DataFrame, statuses: DataFrame, years: Mapping[str, int]
) -> DataFrame:
    """Per export: raw rows, repeats, missing keys, orphan and unknown codes,
    odd amounts, ids in several distinct rows, rows of another year.

    Raw rows are grouped into distinct rows carrying their number of copies
    (combined map-side), these into one narrow row of sums per id, and those into one
    row per export. An export without rows has zeros.
    """
    known_scenarios = broadcast_if_small(scenarios.select(F.col("scenario_id").alias("_known_scenario")).distinct())
    known_statuses = broadcast_if_small(statuses.select(F.col("status_id").alias("_known_status")).distinct())
    year_of = F.lit(None).cast("int")
    for name, year in years.items():
        year_of = F.when(F.col("source_table") == F.lit(name), F.lit(year)).otherwise(year_of)
    flagged = (
        tagged_exports(exports)
        .join(known_scenarios, F.col("scenario_id") == F.col("_known_scenario"), "left")
        .join(known_statuses, F.col("status_id") == F.col("_known_status"), "left")
        .withColumns(
            {
                "_orphan": F.col("scenario_id").isNotNull() & F.col("_known_scenario").isNull(),
                "_unknown": F.col("status_id").isNotNull() & F.col("_known_status").isNull(),
                "_wrong_year": F.year("transaction_time") != year_of,
            }
        )
    )
    # The flags are functions of the row, so grouping by them keeps one row
    # per distinct whole row.
    distinct_rows = flagged.groupBy("source_table", *PAYMENT_COLUMNS, "_orphan", "_unknown", "_wrong_year").agg(
        F.count(F.lit(1)).alias("_copies")
    )

    def copies_where(cond):
        return F.sum(F.when(cond, F.col("_copies")).otherwise(0)).cast("long")

    counts = {
        "total_rows": F.sum("_copies"),
        "repeat_rows": F.sum(F.col("_copies") - 1),
        **{f"null_{c}": copies_where(F.col(c).isNull()) for c in (*REQUIRED_KEYS, "charged_amount")},
        "orphan_scenario_rows": copies_where(F.col("_orphan")),
        "unknown_status_rows": copies_where(F.col("_unknown")),
        "nonpositive_amount_rows": copies_where(F.col("charged_amount") <= 0),
        "repeated_ids": F.when(F.col("transaction_id").isNotNull() & (F.count("*") > 1), 1).otherwise(0),
        "wrong_year_rows": copies_where(F.col("_wrong_year")),
    }
    per_id = distinct_rows.groupBy("source_table", "transaction_id").agg(*[c.alias(n) for n, c in counts.items()])
    per_table = per_id.groupBy("source_table").agg(*[F.sum(n).alias(n) for n in counts])
    names = scenarios.sparkSession.range(1).select(F.explode(F.lit(list(exports))).alias("source_table"))
    return names.join(per_table, "source_table", "left").select("source_table", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in counts])


def orphan_scenarios(stacked: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Scenario ids used by payments but missing from the hierarchy."""
    known = broadcast_if_small(scenarios.select("scenario_id"))
    orphans = stacked.where(F.col("scenario_id").isNotNull()).join(known, "scenario_id", "left_anti").distinct()
    return orphans.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("status_id") == 1, 1)).alias("successful_rows"),
        F.countDistinct("customer_id").alias("customers"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
    )


def unknown_statuses(stacked: DataFrame, statuses: DataFrame) -> DataFrame:
    """Status codes used by payments but missing from the list; NULL is one more row."""
    known = broadcast_if_small(statuses.select("status_id"))
    unknown = stacked.join(known, "status_id", "left_anti").distinct()
    return unknown.groupBy("status_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
    )


def delay_micros() -> Column:
    """Wall-clock microseconds from payment to load, independent of any time zone."""
    gap = F.col("loaded_at") - F.col("transaction_time")
    seconds = F.extract(F.lit("DAY"), gap) * 86_400 + F.extract(F.lit("HOUR"), gap) * 3600 + F.extract(F.lit("MINUTE"), gap) * 60
    return ((seconds + F.extract(F.lit("SECOND"), gap)) * MICROS_PER_SECOND).cast("long")


def late_arrivals(rows: DataFrame) -> DataFrame:
    """Per transaction month: rows, rows landing over a day and over a week
    late, and the greatest delay in whole seconds (rounded down)."""
    delay = delay_micros()
    return rows.groupBy(
        F.year("transaction_time").cast("int").alias("year"),
        F.month("transaction_time").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(delay > LATE_AFTER_SECONDS * MICROS_PER_SECOND, 1)).alias("late_rows"),
        F.count(F.when(delay > VERY_LATE_AFTER_SECONDS * MICROS_PER_SECOND, 1)).alias("very_late_rows"),
        F.floor(F.max(delay) / F.lit(MICROS_PER_SECOND)).cast("long").alias("max_delay_seconds"),
    )


def status_mix(rows: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per month and status: attempts, customers and the status description."""
    names = broadcast_if_small(statuses.select("status_id", "status_name"))
    counts = rows.groupBy(
        F.year("transaction_time").cast("int").alias("year"),
        F.month("transaction_time").cast("int").alias("month"),
        "status_id",
    ).agg(F.count(F.lit(1)).alias("attempts"), F.countDistinct("customer_id").alias("customers"))
    return counts.join(names, "status_id", "left").select(
        "year", "month", "status_id", "status_name", "attempts", "customers"
    )


def success_rate(rows: DataFrame, success: int = 1) -> DataFrame:
    """Per month: attempts, successes and the success percent."""
    counts = rows.groupBy(
        F.year("transaction_time").cast("int").alias("year"),
        F.month("transaction_time").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status_id") == success, 1)).alias("successes"),
    )
    return counts.withColumn("success_pct", percent_string("successes", "attempts"))


def week_calendar(rows: DataFrame) -> DataFrame:
    """Every payment date with its year, reporting week, weekday and rows."""
    day = pay_date("transaction_time")
    return rows.groupBy(day.alias("pay_date")).agg(F.count(F.lit(1)).alias("row_count")).select(
        "pay_date",
        F.year("pay_date").cast("int").alias("year"),
        report_week("pay_date").alias("week_number"),
        F.dayofweek("pay_date").cast("int").alias("day_of_week"),
        "row_count",
    )


def top_customers(rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` known customers with most rows, and their share of all rows.

    The grand total is a scalar subquery; the top ``k`` come from a
    per-partition top-k merge, so no task holds all customers.
    """
    counts = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("payments"))
    total = counts.agg(F.sum("payments")).scalar()
    order = [F.desc("payments"), F.asc("customer_id")]
    top = counts.where(F.col("customer_id").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "customer_id",
        "payments",
        rounded_ratio("payments", total, 6).cast("decimal(12,6)").alias("share"),
    )


def latest_versions(stacked: DataFrame) -> DataFrame:
    """One row per non-null transaction id: the version with the greatest
    ``loaded_at``.  Among versions loaded at the same instant, the greatest
    row (comparing columns in order) is kept, so reruns give the same row.

    ``max`` over a struct is partially aggregated, so an id delivered
    millions of times is reduced map-side before the shuffle.
    """
    others = [c for c in PAYMENT_COLUMNS if c not in ("transaction_id", "loaded_at")]
    latest = (
        stacked.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max(F.struct("loaded_at", *others)).alias("_v"))
    )
    return latest.select("transaction_id", *[F.col(f"_v.{c}").alias(c) for c in PAYMENT_COLUMNS if c != "transaction_id"]).select(
        *PAYMENT_COLUMNS
    )


_WS = r"^[ \t\n\r\f]+|[ \t\n\r\f]+$"


def label_anomalies(scenarios: DataFrame, columns: tuple[str, ...] = ("category", "sub_category")) -> DataFrame:
    """Scenarios whose labels are missing, padded with blanks, or a case
    variant of another label in the same column.

    The canonical spelling of a case-insensitive label is the trimmed spelling
    carried by most rows (ties: the smallest by code point); other spellings
    are case variants.
    """
    out = scenarios.select("scenario_id", *columns)
    issue_cols = []
    for c in columns:
        trimmed = F.regexp_replace(F.col(c), _WS, "")
        spellings = (
            scenarios.where(F.col(c).isNotNull())
            .groupBy(F.regexp_replace(F.col(c), _WS, "").alias("_spelling"))
            .agg(F.count(F.lit(1)).alias("_rows"))
            .withColumn("_folded", F.lower("_spelling"))
        )
        best = Window.partitionBy("_folded").orderBy(F.desc("_rows"), F.asc("_spelling"))
        canonical = spellings.withColumn("_pick", F.row_number().over(best)).where(F.col("_pick") == 1).select(
            F.col("_folded").alias(f"_folded_{c}"), F.col("_spelling").alias(f"_canonical_{c}")
        )
        out = out.join(broadcast_if_small(canonical), F.lower(trimmed) == F.col(f"_folded_{c}"), "left")
        issue_cols += [
            F.when(F.col(c).isNull(), F.lit(f"{c}:null")),
            F.when(F.col(c) != trimmed, F.lit(f"{c}:blank")),
            F.when(trimmed != F.col(f"_canonical_{c}"), F.lit(f"{c}:case")),
        ]
    issues = F.concat_ws(",", F.array_compact(F.array(*issue_cols)))
    return out.select("scenario_id", *columns, issues.alias("issues")).where(F.col("issues") != "")


def platform_label() -> Column:
    """Client platform with case and surrounding blanks removed; 'unknown' when missing."""
    cleaned = F.lower(F.regexp_replace(F.col("platform"), _WS, ""))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit("unknown")).otherwise(cleaned)


def platform_mix(rows: DataFrame, success: int = 1) -> DataFrame:
    """Per month and cleaned platform: attempts, successes and customers."""
    return rows.groupBy(
        F.year("transaction_time").cast("int").alias("year"),
        F.month("transaction_time").cast("int").alias("month"),
        platform_label().alias("platform"),
    ).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status_id") == success, 1)).alias("successes"),
        F.countDistinct("customer_id").alias("customers"),
    )
