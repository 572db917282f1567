"""A tiny hand-made warehouse whose report values are worked out by hand.

The payments are made up for the tests.  Each row is there for one edge
case: week boundaries, a zero denominator, an unknown scenario, a failed
payment, a last-minute month change, repeated rows and a re-delivered id.
"""

from __future__ import annotations

import datetime as dt

SCENARIOS = [
    (1, "Billing", "Electricity"),
    (2, "Billing", "Internet"),
    (3, "Billing", "Water"),
    (4, "Billing", "Other"),
    (5, "Telco", "Telco Card"),
    (6, "Shopping", "Internet"),
]

LOADED = dt.datetime(2021, 1, 1)


def _t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# (table, transaction_id, customer_id, scenario_id, time, amount, status)
PAYMENTS = [
    (2019, 1, 1, 1, "2019-01-05 10:00:00", 100, 1),
    (2019, 1, 1, 1, "2019-01-05 10:00:00", 100, 1),
    (2019, 2, 1, 2, "2019-01-06 10:00:00", 200, 1),
    (2019, 3, 2, 3, "2019-01-06 11:00:00", 300, 1),
    (2019, 4, 3, 1, "2019-01-07 09:00:00", 100, 0),
    (2019, 5, 3, 6, "2019-02-10 09:00:00", 150, 1),
    (2019, 6, 2, 4, "2019-03-15 09:00:00", 120, 1),
    (2019, 7, 4, 99, "2019-03-16 09:00:00", 500, 1),
    (2019, 8, 1, 1, "2019-12-31 09:00:00", 100, 1),
    (2019, 9, 1, 5, "2019-01-31 23:59:00", 50, 1),
    (2019, 10, 1, 5, "2019-02-01 00:01:00", 50, 1),
    (2019, 11, 2, 5, "2019-01-10 08:00:00", 20, 1),
    (2019, 12, 2, 5, "2019-01-10 18:00:00", 20, 1),
    (2019, 13, 2, 5, "2019-04-02 09:00:00", 20, 1),
    (2019, 14, 3, 5, "2019-01-20 09:00:00", 30, 0),
    (2019, 15, 3, 5, "2019-02-14 09:00:00", 500, 1),
    (2019, 16, 4, 5, "2019-01-15 09:00:00", 10, 1),
    (2020, 17, 2, 1, "2020-01-01 09:00:00", 100, 1),
    (2020, 18, 1, 5, "2020-12-31 23:00:00", 400, 1),
    (2020, 19, 5, 5, "2020-12-01 09:00:00", 10, 1),
    (2020, 19, 5, 5, "2020-12-01 09:00:00", 15, 1),
]


def write_warehouse(spark, folder: str) -> str:
    """Write the four tables as Parquet under ``folder`` and return it."""
    from walletlens.sources.payments import PAYMENT_SCHEMA, SCENARIO_SCHEMA, STATUS_SCHEMA

    for year in (2019, 2020):
        rows = [
            (tid, cid, sid, status, _t(ts), amount, "web", None, LOADED)
            for table, tid, cid, sid, ts, amount, status in PAYMENTS
            if table == year
        ]
        spark.createDataFrame(rows, PAYMENT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/payments_{year}.parquet"
        )
    scenarios = [(sid, cat, sub, "Payment", f"{sub} #{sid}", dt.datetime(2018, 1, 1)) for sid, cat, sub in SCENARIOS]
    spark.createDataFrame(scenarios, SCENARIO_SCHEMA).write.mode("overwrite").parquet(f"{folder}/scenario_dim.parquet")
    statuses = [(1, "Success", "success"), (0, "Failed", "failure")]
    spark.createDataFrame(statuses, STATUS_SCHEMA).write.mode("overwrite").parquet(f"{folder}/status_dim.parquet")
    return folder
