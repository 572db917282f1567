"""Loading yearly exports: a further year, changed exports and reruns. The payments are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from walletlens.plans.loads import load_yearly_exports, payment_history
from walletlens.sources.payments import PAYMENT_COLUMNS, PAYMENT_SCHEMA


def _write(spark, folder: str, name: str, ids: list) -> None:
    moment = dt.datetime(2021, 5, 1)
    rows = [(i, 7, 1, 1, moment, 5, None, None, moment) for i in ids]
    spark.createDataFrame(rows, PAYMENT_SCHEMA).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def _counts(report) -> list[tuple]:
    return [tuple(r) for r in report.orderBy("load_order").collect()]


def _history(spark, folder: str, out: str) -> list[int]:
    return sorted(r["transaction_id"] for r in payment_history(spark, folder, out).collect())


def test_a_third_year_needs_only_its_name(spark, scratch_dir):
    folder, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    for name, ids in {"payments_2019": [1, 1, 2, None, None], "payments_2020": [2, 3, None], "payments_2021": []}.items():
        _write(spark, folder, name, ids)
    years = ["payments_2019", "payments_2020", "payments_2021"]
    expected = [(1, "payments_2019", 5, 2, 0, 1, 2), (2, "payments_2020", 3, 0, 2, 0, 1), (3, "payments_2021", 0, 0, 0, 0, 0)]
    assert _counts(load_yearly_exports(spark, folder, years, out)) == expected
    assert _history(spark, folder, out) == [1, 2, 3]
    assert spark.read.parquet(f"{out}/rejected").columns == list(PAYMENT_COLUMNS)

    _write(spark, folder, "payments_2020", [4])
    _write(spark, folder, "payments_2021", [4, 5])
    assert _counts(load_yearly_exports(spark, folder, years, out))[1:] == [(2, "payments_2020", 1, 0, 0, 0, 1), (3, "payments_2021", 2, 0, 1, 0, 1)]
    assert _history(spark, folder, out) == [1, 2, 4, 5]

    reversed_order = _counts(load_yearly_exports(spark, folder, years[::-1], out))
    assert reversed_order[0] == (1, "payments_2021", 2, 0, 0, 0, 2) and reversed_order[1] == (2, "payments_2020", 1, 0, 1, 0, 0)


def test_empty_exports_leave_an_empty_history(spark, scratch_dir):
    _write(spark, scratch_dir, "payments_2019", [])
    report = load_yearly_exports(spark, scratch_dir, ["payments_2019"], f"{scratch_dir}/out")
    assert _counts(report) == [(1, "payments_2019", 0, 0, 0, 0, 0)]
    assert _history(spark, scratch_dir, f"{scratch_dir}/out") == []
    with pytest.raises(ValueError):
        load_yearly_exports(spark, scratch_dir, [])
