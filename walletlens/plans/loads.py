"""Loading yearly payment exports into one history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.operators.quality import REQUIRED_KEYS
from walletlens.plans.jobs import job_dir
from walletlens.sources.payments import EXPORT_YEARS, PAYMENT_COLUMNS, read_payments
from walletlens.sources.storage import materialize


def load_yearly_exports(spark: SparkSession, data_dir: str, exports: Sequence[str] = tuple(EXPORT_YEARS), output_dir: str | None = None) -> DataFrame:
    """Load any number of yearly exports into one payment history, and account for every row read.

    ``exports`` names the tables in load order. Each distinct row belongs to the
    first export that holds it. Rows without a required key go to ``rejected``, all
    others to ``history``, by month of payment. Both are written anew from what the
    exports hold now, so a rerun also follows changed and removed rows.
    Returns a row per export: rows read, repeated, already read before, rejected and loaded.
    """
    if not exports:
        raise ValueError("at least one export is required")
    out = output_dir or job_dir(spark, data_dir, "yearly_exports")
    stacked = None
    for order, name in enumerate(exports):
        rows = read_payments(spark, f"{data_dir.rstrip('/')}/{name}.parquet").select(*PAYMENT_COLUMNS, F.lit(order).alias("_export"))
        stacked = rows if stacked is None else stacked.union(rows)
    orders = range(len(exports))
    copies = F.array(*[F.count_if(F.col("_export") == i) for i in orders])
    missing = F.lit(False)
    for key in REQUIRED_KEYS:
        missing = missing | F.col(key).isNull()
    # Equal rows meet in one shuffle; their copies are counted before it.
    distinct = materialize(stacked.groupBy(*PAYMENT_COLUMNS).agg(copies.alias("_copies")).withColumn("_rejected", missing))
    history = distinct.where("not _rejected").select(*PAYMENT_COLUMNS, F.date_format("transaction_time", "yyyy-MM").alias("txn_month"))
    history.hint("rebalance", "txn_month").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("txn_month").parquet(f"{out}/history")
    distinct.where("_rejected").select(*PAYMENT_COLUMNS).write.mode("overwrite").parquet(f"{out}/rejected")

    def counts(order: int):
        here = F.get("_copies", F.lit(order)) > 0
        first = F.lit(True)
        for i in range(order):
            first = first & (F.get("_copies", F.lit(i)) == 0)
        return F.struct(
            F.lit(order + 1).alias("load_order"),
            F.lit(exports[order]).alias("source_table"),
            F.coalesce(F.sum(F.get("_copies", F.lit(order))), F.lit(0)).alias("rows_read"),
            F.count_if(here).alias("distinct_rows"),
            F.count_if(here & ~first).alias("already_read_rows"),
            F.count_if(here & first & F.col("_rejected")).alias("rejected_rows"),
            F.count_if(here & first & ~F.col("_rejected")).alias("loaded_rows"),
        )

    report = distinct.agg(F.array(*[counts(i) for i in orders]).alias("exports")).select(F.inline("exports"))
    return report.select(
        "load_order", "source_table", "rows_read", (F.col("rows_read") - F.col("distinct_rows")).alias("repeated_rows"), "already_read_rows", "rejected_rows", "loaded_rows"
    )


def payment_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The history as last loaded, with the payment month of each row."""
    out = output_dir or job_dir(spark, data_dir, "yearly_exports")
    columns = ", ".join(f"{c} {t}" for c, t in read_payments(spark, f"{out}/rejected").dtypes)
    return spark.read.schema(f"{columns}, txn_month string").parquet(f"{out}/history")
