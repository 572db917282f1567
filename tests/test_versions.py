"""Double payments and month closes worked out by hand. All payments here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from walletlens.operators import cube
from walletlens.operators.prepare import successful_transactions
from walletlens.operators.versions import close_restatements, repeated_payments
from walletlens.plans import versions
from walletlens.sources.payments import PAYMENT_SCHEMA, load_tables

START = dt.datetime(2020, 3, 1, 9, 5)


def _pay(spark, rows):
    """Rows of (id, minutes after the start, merchant)."""
    full = [(i, 1, 1, 1, START + dt.timedelta(minutes=m), 5, None, ref, START) for i, m, ref in rows]
    return spark.createDataFrame(full, PAYMENT_SCHEMA)


@pytest.mark.parametrize("window", [3, 10])
def test_repeats_hold_at_the_end_of_the_window(spark, window):
    tick = 1 / 60_000_000
    rows = [(1, 0, "a"), (2, window, "a"), (3, 2 * window + tick, "a"), (4, 2 * window + tick, "b"), (5, 2 * window + tick, None), (9, 500, "a"), (8, 500, "a")]
    found = {r["transaction_id"]: r["repeats_id"] for r in repeated_payments(_pay(spark, rows), window).collect()}
    assert found == {2: 1, 5: 4, 9: 8}


def test_a_busy_account_equals_comparing_all_pairs(spark):
    rows = [(i, (i * i * 7) % 400 / 3, [None, "a", "b"][i * 5 % 3]) for i in range(150)]
    expected = {}
    for i, m, ref in rows:
        before = [(n, j) for j, n, other in rows if (n, j) < (m, i) and m - n <= 10 + 1e-9 and (ref is None or other is None or ref == other)]
        if before:
            expected[i] = max(before)[1]
    found = {r["transaction_id"]: r["repeats_id"] for r in repeated_payments(_pay(spark, rows)).collect()}
    assert found == expected


def test_a_correction_is_taken_back_at_the_close_that_knows_it(spark, scratch_dir):
    def version(paid, loaded, amount, status=1):
        return (1, 1, 1, status, dt.datetime.fromisoformat(paid), amount, None, None, dt.datetime.fromisoformat(loaded))

    rows = [version("2020-01-31", "2020-01-31 23:59:59", 10), version("2020-01-31", "2020-02-01", 12), version("2020-02-01", "2020-04-10", 12), version("2020-02-01", "2020-04-11", 12, 2)]
    deliveries = spark.createDataFrame(rows * 2, PAYMENT_SCHEMA)
    found = close_restatements(deliveries).orderBy("close_date", "month").collect()
    assert [(r[0].month, r[2], r[3], int(r[4]), r[5], int(r[6])) for r in found] == [(2, 1, 1, 10, 1, 10), (3, 1, 1, 12, 0, 2), (4, 1, 1, 12, 0, 0), (5, 1, 0, 0, -1, -12)]
    assert close_restatements(deliveries.limit(0)).collect() == []


def test_cube_shuffles_customers_before_they_are_counted_for_all_totals(spark, small):
    tables = load_tables(spark, small)
    plan = cube.payment_cube(successful_transactions(*tables.exports), tables.scenarios)._jdf.queryExecution().executedPlan().toString()
    by_customer = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "customer_id" in line.split("hashpartitioning(")[1]]
    assert by_customer and not any("period" in line or "hash#" in line for line in by_customer)


def test_cube_finds_the_totals_of_one_customer_at_a_time(spark, small):
    tables = load_tables(spark, small)
    plan = cube.payment_cube(successful_transactions(*tables.exports), tables.scenarios)._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("keys=[")[1].split("]")[0] for line in plan.splitlines() if "Aggregate(keys=[" in line]
    # A table of customers and totals would hold 18 entries for each row of a task.
    assert any("customer_id" in k for k in keys) and not any("customer_id" in k and "hash#" in k for k in keys)


def test_cube_counts_each_customer_once_in_every_total(spark):
    # Made-up payments: customers, products, platforms and amounts are missing, and one row comes twice.
    rows = [(i, [None, 1, 2, 3][i % 4], [None, 1, 2, 9][i * i % 7 % 4], 1, START + dt.timedelta(days=i * 40), [None, 5][i % 2], [None, "", " IOS", "ios"][i % 5 % 4], None, START) for i in range(20)]
    rows.append(rows[1])
    labels = {1: ("Bills", "Water"), 2: ("Bills", None)}
    scenarios = spark.createDataFrame([(i, *x) for i, x in labels.items()], "scenario_id int, category string, sub_category string")
    expected = {}
    for _, customer, scenario, _, at, amount, platform, *_ in rows:
        category, sub = labels.get(scenario, (None, None))
        for period in (None, f"{at:%Y}", f"{at:%Y%m}"):
            for product in (("all", None, None), ("category", category, None), ("sub_category", category, sub)):
                for where in (None, (platform or "").strip().lower() or "unknown"):
                    expected.setdefault((period, *product, where), []).append((customer, amount or 0))
    found = {tuple(r)[:5]: tuple(r)[5:] for r in cube.payment_cube(spark.createDataFrame(rows, PAYMENT_SCHEMA), scenarios).collect()}
    assert found == {k: (len(v), sum(a for _, a in v), len({c for c, _ in v} - {None})) for k, v in expected.items()}


def test_stored_summaries_are_replaced(spark, small, scratch_dir):
    for job in (versions.month_close_restatements, versions.payment_cube):
        out = f"{scratch_dir}/{job.__name__}"
        first = job(spark, small, out).count()
        assert first == job(spark, small, out).count() == spark.read.parquet(out).count() > 0
    cube = spark.read.parquet(f"{scratch_dir}/payment_cube")
    total = cube.where("period is null and product_level = 'all' and platform is null").first()
    parts = cube.where("length(period) = 6 and product_level = 'sub_category' and platform is not null")
    assert parts.agg(F.sum("number_trans")).first()[0] == total["number_trans"]
