"""Customer reports against values worked out by hand and bounds on their errors. All payments here are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from walletlens.operators.affinity import next_offers, product_affinity, product_sets
from walletlens.operators.clusters import customer_clusters
from walletlens.operators.forecast import category_forecast, day_factors
from walletlens.operators.lifecycle import cohort_value, monthly_lifecycle
from walletlens.operators.recovery import recovered_attempts
from walletlens.plans import customers
from walletlens.plans.rfm import card_metrics
from walletlens.sources.payments import PAYMENT_COLUMNS, PAYMENT_SCHEMA

LOADED = dt.datetime(2022, 1, 1)


def payments(spark, rows):
    """Rows of (customer, product, time, amount, status)."""
    full = [(i, c, s, status, dt.datetime.fromisoformat(t), amount, "web", None, LOADED) for i, (c, s, t, amount, status) in enumerate(rows)]
    return spark.createDataFrame(full, PAYMENT_SCHEMA)


def test_lifecycle_lists_quiet_months(spark):
    times = [(1, "2020-01-31 23:59:59"), (1, "2020-02-01"), (2, "2020-01-05"), (2, "2020-05-01"), (3, "2020-05-02"), (None, "2020-07-01")]
    found = monthly_lifecycle(payments(spark, [(c, 1, t, 1, 1) for c, t in times] * 2)).orderBy("year", "month").collect()
    assert [tuple(r) for r in found] == [(2020, 1, 2, 2, 0, 0, 0), (2020, 2, 1, 0, 1, 0, 1), (2020, 3, 0, 0, 0, 0, 1), (2020, 4, 0, 0, 0, 0, 0), (2020, 5, 2, 1, 0, 1, 0)]


def test_cohort_value_fills_months_and_rounds_away_from_zero(spark):
    rows = [(1, 1, "2020-01-10", 100, 1), (2, 1, "2020-01-11", None, 1), (3, 1, "2020-01-12", 0, 1), (1, 1, "2020-03-01", -115, 1), (4, 1, "2020-02-01", 7, 1)]
    found = cohort_value(payments(spark, rows)).orderBy("cohort_month", "subsequent_month").collect()
    assert [(r[0].month, *r[1:3], int(r[3]), int(r[4]), float(r[5])) for r in found] == [(1, 0, 3, 100, 100, 33.33), (1, 1, 3, 0, 100, 33.33), (1, 2, 3, -115, -15, -5.0), (2, 0, 1, 7, 7, 7.0), (2, 1, 1, 0, 7, 7.0)]


@pytest.mark.parametrize("hours", [1, 7, 24])
def test_recovery_holds_at_both_ends_of_the_window(spark, hours):
    start = dt.datetime(2020, 3, 1, 5, 30)
    length = dt.timedelta(hours=hours)
    tick = dt.timedelta(microseconds=1)
    gaps = {1: dt.timedelta(0), 2: length, 3: length + tick, 4: -tick, 5: length / 2}
    failed = payments(spark, [(c, 1, start.isoformat(), 1, 2) for c in [*gaps, 6]])
    done = payments(spark, [(c, 1, (start + g).isoformat(), 1, 1) for c, g in gaps.items()] + [(6, 2, start.isoformat(), 1, 1), (3, 1, (start - length).isoformat(), 1, 1)])
    found = {r["customer_id"]: r["recovered"] for r in recovered_attempts(failed, done, hours).collect()}
    assert found == {1: True, 2: True, 3: False, 4: False, 5: True, 6: False}


def test_lift_and_offers_by_hand(spark):
    # Five customers: two have a and b, one has a alone, one b and c, one d alone.
    owned = {1: "ab", 2: "aab", 3: "a", 4: "bc", 5: "d", None: "ad"}
    rows = [(c, p) for c, products in owned.items() for p in products] + [(5, None)]
    sets = product_sets(spark.createDataFrame(rows, "customer_id long, sub_category string"))
    found = {(r[0], r[1]): tuple(r)[2:] for r in product_affinity(sets).collect()}
    assert found == {("a", "b"): (3, 3, 2, pytest.approx(2 * 5 / 9)), ("b", "c"): (3, 1, 1, pytest.approx(5 / 3))}
    offers = sorted(tuple(r) for r in next_offers(sets).collect())
    third = pytest.approx(1 / 3)
    assert offers == [(1, 1, "c", third, "b"), (2, 1, "c", third, "b"), (3, 1, "b", pytest.approx(2 / 3), "a"), (4, 1, "a", pytest.approx(2 / 3), "b")]


def test_clusters_keep_the_rules_of_k_means(spark, sf001):
    rows = customers.rfm_clusters(spark, sf001).toPandas()
    expected = card_metrics(spark, sf001).where("customer_id is not null and monetary is not null").toPandas()
    assert len(rows) == len(expected) >= 500 and set(rows["customer_id"]) == set(expected["customer_id"])
    money = rows["monetary"].astype(float)
    x = np.stack([rows["recency"], np.log(rows["frequency"]), np.log1p(money.clip(lower=0))], axis=1).astype(float)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    labels = rows["cluster"].to_numpy()
    assert sorted(set(labels)) == list(range(1, 10))
    centres = np.stack([x[labels == c].mean(axis=0) for c in range(1, 10)])
    distances = ((x[:, None] - centres) ** 2).sum(axis=2)
    own = distances[np.arange(len(x)), labels - 1]
    assert (distances.min(axis=1) < own - 1e-9).mean() <= 0.01
    assert own.sum() <= (x**2).sum() / 4
    assert money.groupby(labels).mean().is_monotonic_decreasing
    assert rows.groupby(["recency", "frequency", "monetary"])["cluster"].nunique().max() == 1


def test_clusters_of_few_or_equal_customers(spark):
    schema = "customer_id long, recency int, frequency long, monetary decimal(38,1)"
    assert customer_clusters(spark.createDataFrame([], schema)).collect() == []
    same = spark.createDataFrame([(i, 3, 1, None if i == 9 else -5) for i in range(3)] + [(None, 1, 1, 1), (9, 1, 1, None)], "customer_id long, recency int, frequency long, monetary int")
    assert {r["cluster"] for r in customer_clusters(same).collect()} == {1}


def test_forecast_beats_the_last_four_weeks_and_ignores_later_payments(spark, sf001):
    start = dt.date(2020, 12, 4)
    rows = customers.daily_payment_forecast(spark, sf001, start).toPandas().fillna({"category": "(none)"})
    assert set(Counter(rows["category"]).values()) == {28} and (rows["forecast_trans"] >= 0).all()
    before = customers.daily_payment_forecast(spark, sf001, start - dt.timedelta(days=28)).toPandas().fillna({"category": "(none)"})
    before["pay_date"] += dt.timedelta(days=28)
    both = rows.merge(before, on=["category", "pay_date"], how="left", suffixes=("", "_before")).fillna({"actual_trans_before": 0})
    repeated = (both["actual_trans_before"] - both["actual_trans"]).abs().sum()
    assert rows["actual_trans"].sum() >= 1000
    assert (rows["forecast_trans"] - rows["actual_trans"]).abs().sum() < 0.9 * repeated

    daily = spark.createDataFrame([("a", start - dt.timedelta(days=i), 7) for i in range(1, 90)] + [(None, start - dt.timedelta(days=60), 1)], "category string, pay_date date, payments long")
    later = daily.union(spark.createDataFrame([("a", start, 900), ("new", start, 5)], daily.schema))
    first, second = ({(r[0], r[1]): r[3] for r in category_forecast(d, start).collect()} for d in (daily, later))
    assert first == second and {c for c, _ in first} == {"a", None}


def test_day_factors_follow_weekdays_and_growth():
    start = dt.date(2020, 6, 1)  # a Monday
    past = [start - dt.timedelta(days=i) for i in range(1, 85)]
    flat = day_factors({d: 1000 for d in past}, start)
    assert flat == pytest.approx([1.0] * 28)
    mondays = day_factors({d: 20000 if d.weekday() == 0 else 10000 for d in past}, start)
    assert mondays[0] == mondays[7] > 1.6 > mondays[1] == mondays[6]
    growing = day_factors({d: 1100 if i < 28 else 1000 for i, d in enumerate(past)}, start)
    assert growing == pytest.approx([1.1] * 28)
    assert day_factors({}, start) == pytest.approx([1.0] * 28)


@pytest.fixture(scope="module")
def altered(spark, sf001, tmp_path_factory):
    """The tables without any payment after the scored quarter began, and with every other one twice."""
    folder = str(tmp_path_factory.mktemp("altered"))
    for name in ("payments_2019", "payments_2020"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet").select(*PAYMENT_COLUMNS).where(F.col("transaction_time") < F.lit(dt.datetime(2020, 10, 1)))
        rows.union(rows).write.parquet(f"{folder}/{name}.parquet")
    for name in ("scenario_dim", "status_dim"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_churn_scores_know_only_the_past_and_beat_the_overall_share(spark, sf001, altered, scratch_dir):
    rows = customers.customer_churn_scores(spark, sf001, output_dir=scratch_dir).toPandas()
    assert len(rows) >= 500 and rows["customer_id"].is_unique
    churned = rows["churned"].astype(float)
    assert ((rows["churn_probability"] - churned) ** 2).mean() <= 0.9 * churned.var(ddof=0)
    again = customers.customer_churn_scores(spark, altered, output_dir=f"{scratch_dir}/altered").toPandas()
    assert again["churned"].all()
    assert dict(zip(rows["customer_id"], rows["churn_probability"])) == dict(zip(again["customer_id"], again["churn_probability"]))


def test_churn_scores_are_stored_by_date(spark, small, scratch_dir):
    dates = [dt.date(2020, 10, 1), dt.date(2020, 7, 1), dt.date(2020, 10, 1)]
    counts = [customers.customer_churn_scores(spark, small, d, scratch_dir).count() for d in dates]
    stored = {r["score_date"]: r["count"] for r in spark.read.parquet(scratch_dir).groupBy("score_date").count().collect()}
    assert stored == dict(zip(dates, counts)) and counts[0] == counts[2]
    assert {r["churn_probability"] for r in customers.customer_churn_scores(spark, small, dt.date(2019, 4, 1), scratch_dir).collect()} == {0.5}
    with pytest.raises(ValueError):
        customers.customer_churn_scores(spark, small, dt.date(2020, 11, 1), scratch_dir)
