"""Failure streaks over made-up deliveries that come late, twice, or correct earlier ones."""

from __future__ import annotations

import datetime as dt

import pytest
from walletlens.streaming import failures

START = dt.datetime(2020, 5, 1, 23, 0)


def _row(payment, customer, minute, status, loaded):
    return (payment, customer, 1, status, START + dt.timedelta(minutes=minute), 5, None, None, START + dt.timedelta(days=loaded))


# Statuses: 1 success, 2 failure, 3 pending.
FIRST = [_row(1, 7, 0, 2, 0), _row(2, 7, 50, 2, 0), _row(3, 7, 70, 3, 0), _row(4, 7, 90, 2, 0), _row(5, 8, 0, 2, 0), _row(6, 8, 1, 2, 0)]
# A success between, a third failure for customer 8, and a repeated row.
SECOND = [_row(9, 7, 200, 1, 1), _row(7, 8, 1, 2, 1), FIRST[0], _row(None, 8, 5, 1, 1)]
# Payment 4 succeeded after all; payment 6 belonged to customer 7; payment 7 is delivered again in an older version.
THIRD = [_row(4, 7, 90, 1, 2), _row(6, 7, 2, 2, 2), _row(7, 8, 1, 1, 0)]


def _expected(after):
    at = lambda m: START + dt.timedelta(minutes=m)
    return [
        {(7, at(0), at(90), 3, False)},
        {(7, at(0), at(90), 3, True), (8, at(0), at(1), 3, False)},
        {(7, at(0), at(50), 3, True)},
    ][after]


@pytest.mark.parametrize("longest_list", [0, 10])
def test_payments_of_other_customers_are_left_out_before_a_shuffle(spark, monkeypatch, longest_list):
    monkeypatch.setattr(failures, "DIMENSION_BROADCAST_ROWS", longest_list)
    # Made-up outcomes: payment 1 was corrected, payment 2 was taken from customer 7, and one has no customer.
    rows = [(7, 1, START, True, 0), (7, 1, START, False, 1), (7, 2, START, True, 0), (7, 2, START, None, 2), (7, 3, None, True, 1), (8, 4, START, True, 0), (None, 5, START, True, 0), (None, 6, START, True, 0)]
    stored = spark.createDataFrame(rows, "customer_id long, transaction_id long, transaction_time timestamp_ntz, failed boolean, batch long")
    often = failures._often_failing(stored, stored.select("customer_id").distinct(), 2)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        current = failures._current_outcomes(stored, often.localCheckpoint())
        plan = current._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in current.collect()} == {(7, START, False), (7, None, True)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Without a list in every task, both sides of the join are shuffled, but nothing after it.
    assert ("SortMergeJoin" in plan, plan.count("Exchange hashpartitioning(")) == ((False, 1) if longest_list else (True, 2))


@pytest.mark.parametrize("least", [1, 3])
def test_streaks_equal_a_plain_walk(spark, least):
    rows = [(i % 3, START + dt.timedelta(minutes=i * 37 % 400 // 2), i * i % 7 < 4) for i in range(200)]
    expected = set()
    for customer in range(3):
        run = []
        own = sorted((t, failed) for c, t, failed in rows if c == customer)
        for t, failed in [*own, (None, False)]:
            if failed:
                run.append(t)
            elif run:
                if len(run) >= least:
                    expected.add((customer, run[0], run[-1], len(run), t is not None))
                run = []
    outcomes = spark.createDataFrame(rows, "customer_id long, transaction_time timestamp_ntz, failed boolean")
    assert {tuple(r) for r in failures.failure_streaks(outcomes, least).collect()} == expected
