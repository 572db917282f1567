"""The payment history without the identity of customers who left."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from walletlens.operators.prepare import union_transactions
from walletlens.operators.privacy import customer_expiry, stand_ins_clash, without_identities
from walletlens.plans.jobs import job_dir
from walletlens.sources.payments import load_tables


def anonymize_inactive_customers(
    spark: SparkSession, data_dir: str, expiry_date: dt.date = dt.date(2020, 1, 1), output_dir: str | None = None
) -> DataFrame:
    """Store the history with stand-ins for customers who made no attempt since ``expiry_date``.

    Counts of distinct customers stay the same. Each run draws a new secret key, which
    is stored nowhere, so no one can lead the stand-ins back to customers.
    """
    out = output_dir or job_dir(spark, data_dir, "anonymous_history")
    exports = load_tables(spark, data_dir).exports
    history = union_transactions(*exports)
    customers = customer_expiry(exports[0].unionByName(exports[1]), expiry_date)
    key = secrets.token_bytes(32)
    while stand_ins_clash(customers, key):
        key = secrets.token_bytes(32)
    without_identities(history, customers, expiry_date, key).write.mode("overwrite").parquet(out)
    return spark.read.schema(history.schema).parquet(out)
