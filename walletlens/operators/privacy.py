"""Removing the identity of customers who no longer pay."""

from __future__ import annotations

import datetime as dt
import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stand_in(customer: Column, key: bytes) -> Column:
    """A customer id that only someone with ``key`` can work out from the old one.

    A task that runs again gives the same ids. The key is in no query plan or log,
    as it goes to the tasks inside the function.
    """

    @F.pandas_udf("long")
    def keyed(ids: pd.Series) -> pd.Series:
        known = {i: int.from_bytes(hashlib.blake2b(i.to_bytes(8, "little", signed=True), digest_size=8, key=key).digest(), "little", signed=True) for i in map(int, ids.dropna().unique())}
        return pd.Series([None if pd.isna(i) else known[int(i)] for i in ids], dtype="Int64")

    return keyed(customer)


def customer_expiry(payments: DataFrame, expiry_date: dt.date) -> DataFrame:
    """Every customer, and whether they have no payment attempt on or after ``expiry_date``."""
    active = F.max(F.col("transaction_time") >= F.lit(expiry_date))
    return payments.where("customer_id is not null").groupBy("customer_id").agg((~F.coalesce(active, F.lit(False))).alias("expired"))


def stand_ins_clash(customers: DataFrame, key: bytes) -> bool:
    """Whether two expired customers share a stand-in, or one equals a customer's id."""
    new = customers.where("expired").select(stand_in(F.col("customer_id"), key).alias("id"))
    return not new.union(customers.select("customer_id")).groupBy("id").count().where("count > 1").isEmpty()


def without_identities(payments: DataFrame, customers: DataFrame, expiry_date: dt.date, key: bytes) -> DataFrame:
    """``payments`` with stand-ins for expired ``customers``, and without their free-text references.

    References of attempts without a customer go too, if they are from before ``expiry_date``.
    """
    marked = payments.join(customers.where("expired"), "customer_id", "left")
    expired = F.coalesce("expired", F.lit(False))
    # Only ids of expired customers reach the function; it keeps nulls.
    new = stand_in(F.when(expired, F.col("customer_id")), key)
    unnamed = F.col("customer_id").isNull() & (F.col("transaction_time") < F.lit(expiry_date))
    changed = marked.withColumns({"customer_id": F.coalesce(new, "customer_id"), "merchant_ref": F.when(~(expired | unnamed), F.col("merchant_ref"))})
    return changed.select(*payments.columns)
