"""Favourite products and quarter-to-quarter switches on hand-built rows,
checked against a plain Python count of the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from walletlens.operators import cohorts as co
from walletlens.operators import timeseries as ts

SCHEMA = "customer_id long, transaction_time timestamp_ntz, category string, sub_category string"


def _t(y, m, d=1):
    return dt.datetime(y, m, d, 12)


# Customer 1 ties Water and Internet in 2019 Q1 (Internet wins, smaller
# label), then pays Water in Q2.  Customer 2 has a NULL category in Q4 2019
# and pays again in Q1 2020 (a year boundary).  Customer 3 skips Q2.  A row
# without a customer is left out.
ROWS = [
    (1, _t(2019, 1), "Billing", "Water"),
    (1, _t(2019, 2), "Billing", "Internet"),
    (1, _t(2019, 4), "Billing", "Water"),
    (1, _t(2019, 5), "Billing", "Water"),
    (1, _t(2019, 6), "Billing", "Internet"),
    (2, _t(2019, 10), None, "Internet"),
    (2, _t(2020, 1), "Billing", "Internet"),
    (3, _t(2019, 1), "Billing", "Water"),
    (3, _t(2019, 7), "Billing", "Water"),
    (None, _t(2019, 2), "Billing", "Water"),
]


def _brute_force(rows):
    per = Counter()
    for c, t, cat, sub in rows:
        if c is not None:
            per[(c, t.year * 4 + (t.month - 1) // 3, cat, sub)] += 1
    fav = {}
    for (c, q, cat, sub), n in per.items():
        key = (-n, (cat is not None, cat or ""), (sub is not None, sub or ""))
        if (c, q) not in fav or key < fav[(c, q)][0]:
            fav[(c, q)] = (key, (cat, sub))
    out = Counter()
    for (c, q), (_, a) in fav.items():
        if (c, q + 1) in fav:
            b = fav[(c, q + 1)][1]
            out[(q // 4, q % 4 + 1, (q + 1) // 4, (q + 1) % 4 + 1, *a, *b, a != b)] += 1
    return out


def test_switches_match_a_plain_count(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    got = Counter()
    for r in co.product_switches(co.favourite_products(rows)).collect():
        got[tuple(r)[:-1]] += r["customers"]
    assert got == _brute_force(ROWS)
    assert got[(2019, 1, 2019, 2, "Billing", "Internet", "Billing", "Water", True)] == 1
    assert got[(2019, 4, 2020, 1, None, "Internet", "Billing", "Internet", True)] == 1
    # Customer 3 skipped 2019 Q2, so its Q1 favourite (Water) pairs with nothing.
    assert not any(k[:2] == (2019, 1) and k[5] == "Water" for k in got)


def test_net_charged_trend_nets_reversals(spark):
    rows = spark.createDataFrame(
        [
            (1, _t(2019, 1), 100, "Billing"),
            (2, _t(2019, 1), -40, "Billing"),
            (3, _t(2019, 1), 0, "Billing"),
            (4, _t(2019, 1), None, "Billing"),
            (None, _t(2019, 1), 5, "Billing"),
        ],
        "transaction_id long, transaction_time timestamp_ntz, charged_amount long, category string",
    )
    (r,) = ts.net_charged_trend(rows).collect()
    assert (r["number_trans"], r["charged_rows"], r["zero_amount_rows"], r["reversal_rows"]) == (4, 2, 1, 1)
    assert (int(r["gross_charged"]), int(r["reversed_amount"]), int(r["net_charged"])) == (105, 40, 65)
    assert r["missing_amount_rows"] == 1
