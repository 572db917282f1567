"""The distributed exact percent rank against Spark's single-partition
``percent_rank`` window, with ties, NULLs, partitions and forced bucketing."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from walletlens.operators import ranking

SPECS = [("a", False, "ra"), ("b", True, "rb"), ("c", True, "rc")]


def brute_force(df, parts):
    out = df
    for value, descending, name in SPECS:
        order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
        window = Window.partitionBy(*parts).orderBy(order) if parts else Window.orderBy(order)
        out = out.withColumn(name, F.percent_rank().over(window))
    return out


def frame(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        c = None if rng.random() < 0.05 else Decimal(rng.choice([10, 20, 20, 35, 1000])) + Decimal(rng.randint(0, 30)) / 10
        rows.append((i, rng.choice(["x", "y"]), rng.randint(0, 40), rng.choice([1, 1, 1, 2, 3, 7]), c))
    return spark.createDataFrame(rows, "id long, part string, a int, b long, c decimal(38,1)")


@pytest.mark.parametrize("parts", [[], ["part"]])
@pytest.mark.parametrize("force_buckets", [False, True])
def test_matches_percent_rank(spark, monkeypatch, parts, force_buckets):
    if force_buckets:
        monkeypatch.setattr(ranking, "SINGLE_BUCKET_VALUES", 5)
        monkeypatch.setattr(ranking, "VALUES_PER_BUCKET", 4)
    df = frame(spark, 400, seed=7)
    got = {r["id"]: (r["ra"], r["rb"], r["rc"]) for r in ranking.percent_ranks(df, SPECS, parts).collect()}
    want = {r["id"]: (r["ra"], r["rb"], r["rc"]) for r in brute_force(df, parts).collect()}
    assert got.keys() == want.keys()
    for key in want:
        assert got[key] == pytest.approx(want[key], abs=1e-12), key


def test_single_row_and_all_tied(spark):
    one = spark.createDataFrame([(1, 5, 5, Decimal("1.0"))], "id long, a int, b long, c decimal(38,1)")
    assert ranking.percent_ranks(one, SPECS).select("ra", "rb", "rc").first() == (0.0, 0.0, 0.0)
    tied = spark.createDataFrame([(i, 3, 3, Decimal("2.0")) for i in range(6)], "id long, a int, b long, c decimal(38,1)")
    assert {tuple(r) for r in ranking.percent_ranks(tied, SPECS).select("ra", "rb", "rc").collect()} == {(0.0, 0.0, 0.0)}


def test_plan_has_no_percent_rank_window(spark):
    df = frame(spark, 50, seed=3)
    plan = ranking.percent_ranks(df, SPECS)._jdf.queryExecution().executedPlan().toString()
    assert "percent_rank" not in plan.lower()
