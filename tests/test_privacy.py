"""Anonymous payment histories. All payments here are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from walletlens.operators.prepare import union_transactions
from walletlens.operators.privacy import customer_expiry, stand_ins_clash, without_identities
from walletlens.plans.privacy import anonymize_inactive_customers
from walletlens.sources.payments import PAYMENT_SCHEMA, load_tables

EXPIRY = dt.date(2020, 1, 1)


def test_only_customers_without_later_attempts_lose_their_identity(spark):
    before, after = dt.datetime(2019, 12, 31, 23, 59, 59, 999999), dt.datetime(2020, 1, 1)
    rows = [(1, 5, before), (2, 5, before), (3, 6, before), (4, 6, after), (5, None, before), (6, None, after), (7, 9, before)]
    payments = spark.createDataFrame([(i, c, 1, 2, t, 1, None, "Jo", t) for i, c, t in rows], PAYMENT_SCHEMA)
    customers = customer_expiry(payments, EXPIRY)
    found = {r["transaction_id"]: (r["customer_id"], r["merchant_ref"]) for r in without_identities(payments, customers, EXPIRY, b"k").collect()}
    assert found[1] == found[2] and found[1][1] is None and found[7][1] is None
    assert len({found[1][0], found[7][0], 5, 6, 9}) == 5
    assert [found[i] for i in (3, 4, 5, 6)] == [(6, "Jo"), (6, "Jo"), (None, None), (None, "Jo")]
    assert found[1] != {r["transaction_id"]: r["customer_id"] for r in without_identities(payments, customers, EXPIRY, b"other").collect()}[1]


def test_a_stand_in_that_is_someones_id_is_noticed(spark):
    payments = spark.createDataFrame([(5, dt.datetime(2019, 1, 1))], "customer_id long, transaction_time timestamp_ntz")
    customers = customer_expiry(payments, EXPIRY)
    taken = without_identities(payments.withColumn("merchant_ref", F.lit("")), customers, EXPIRY, b"k").select("customer_id", F.lit(False))
    assert not stand_ins_clash(customers, b"k")
    assert stand_ins_clash(customers.union(taken), b"k")


def test_all_counts_of_customers_stay(spark, odd, scratch_dir):
    history = union_transactions(*load_tables(spark, odd).exports)
    stored = anonymize_inactive_customers(spark, odd, output_dir=scratch_dir)
    kept = [c for c in history.columns if c not in ("customer_id", "merchant_ref")]
    rows = lambda df: Counter(map(tuple, df.select(*kept).collect()))
    assert stored.dtypes == history.dtypes and rows(stored) == rows(history)
    groups = [F.trunc("transaction_time", "month").alias("month"), "scenario_id"]
    counts = lambda df: {tuple(r) for r in df.cube(*groups).agg(F.count_distinct("customer_id")).collect()}
    assert counts(stored) == counts(history)
    gone = history.groupBy("customer_id").agg(F.max("transaction_time").alias("last")).where("last < '2020-01-01' and customer_id is not null")
    assert gone.count() > 0 and stored.join(gone, "customer_id", "left_semi").isEmpty()
