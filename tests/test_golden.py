"""Reports over the hand-made warehouse, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from golden import write_warehouse
from walletlens.plans import cohorts, rfm, trends


@pytest.fixture(scope="module")
def golden(spark):
    return write_warehouse(spark, tempfile.mkdtemp(prefix="walletlens-golden-"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_union_keeps_rows_that_share_an_id(spark, golden):
    assert trends.union_transactions_report(spark, golden).count() == 20
    assert trends.successful_transactions_report(spark, golden).count() == 18


def test_monthly_trend_pivot_and_share(spark, golden):
    assert rows(trends.monthly_billing_trend(spark, golden), "time_calendar", "number_trans") == [
        ("201901", 3),
        ("201903", 1),
        ("201912", 1),
        ("202001", 1),
    ]
    share = {r["month"] + 100 * r["year"]: r for r in trends.billing_component_share(spark, golden).collect()}
    assert (share[201901]["electricity_pct"], share[201901]["internet_pct"]) == ("33.33%", "33.33%")
    assert share[201903]["total_trans_month"] == 0 and share[201903]["water_pct"] is None
    assert (share[201912]["electricity_pct"], share[201912]["internet_pct"]) == ("100.00%", "0.00%")
    pivot = trends.billing_component_pivot(spark, golden).collect()
    assert [(r["year"], r["month"]) for r in pivot] == [(2019, 1), (2019, 3), (2019, 12), (2020, 1)]
    assert pivot[1]["electricity"] == pivot[1]["internet"] == pivot[1]["water"] == 0


def test_customer_index_uses_the_first_month(spark, golden):
    got = rows(trends.utility_customer_index(spark, golden), "year", "month", "number_cus", "starting_point", "diff_pct")
    assert got == [
        (2019, 1, 2, 2, "0.00%"),
        (2019, 2, 1, 2, "-50.00%"),
        (2019, 12, 1, 2, "-50.00%"),
        (2020, 1, 1, 2, "-50.00%"),
    ]


def test_weekly_running_total_and_moving_average(spark, golden):
    running = rows(trends.utility_weekly_running_total(spark, golden), "year", "week_number", "number_customer", "rolling_customer_year")
    assert running == [(2019, 1, 1, 1), (2019, 2, 2, 3), (2019, 7, 1, 4), (2019, 53, 1, 5), (2020, 1, 1, 1)]
    average = rows(trends.billing_utility_moving_average(spark, golden), "year", "week_number", "avg_last_4_weeks")
    assert average == [(2019, 1, 1), (2019, 2, 1), (2019, 53, 1), (2020, 1, 1)]


def test_cohort_retention(spark, golden):
    got = rows(
        cohorts.telco_card_cohort_retention(spark, golden),
        "acquisition_month",
        "subsequent_month",
        "retained_users",
        "original_users",
        "pct_retained_users",
    )
    assert got == [(1, 0, 3, 3, "100.00%"), (1, 1, 1, 3, "33.33%"), (1, 3, 1, 3, "33.33%"), (2, 0, 1, 1, "100.00%")]
    matrix = cohorts.telco_card_retention_matrix(spark, golden).collect()
    assert [r["acquisition_month"] for r in matrix] == [1, 2]
    assert matrix[0]["2"] is None and matrix[0]["3"] == "33.33%"
    assert cohorts.telco_card_cohort_assignment(spark, golden).count() == 7


def test_rfm_profile_lands_on_tier_boundaries(spark, golden):
    got = {
        r["customer_id"]: r
        for r in rfm.rfm_segments(spark, golden, as_of=dt.date(2020, 12, 31)).collect()
    }
    expected = {
        1: (0, 3, 500, 0.0, 0.0, 0.0, "111", "Best Customers"),
        2: (639, 2, 60, 0.5, 0.25, 0.5, "212", "Almost Lost"),
        3: (686, 1, 500, 0.75, 0.5, 0.0, "321", "Lost Customers"),
        4: (716, 1, 10, 1.0, 0.5, 1.0, "424", "Lost Customers"),
        5: (30, 1, 25, 0.25, 0.5, 0.75, "123", "Potential Loyalists"),
    }
    for customer, (rec, freq, mon, r, f, m, score, segment) in expected.items():
        row = got[customer]
        assert (row["recency"], row["frequency"], int(row["monetary"])) == (rec, freq, mon)
        assert (row["r_percent_rank"], row["f_percent_rank"], row["m_percent_rank"]) == (r, f, m)
        assert (row["rfm_score"], row["segment"]) == (score, segment)
    summary = rfm.rfm_segment_summary(spark, golden).collect()
    assert (summary[0]["segment"], summary[0]["number_users"], summary[0]["pct"]) == ("Lost Customers", 2, "40.00%")
    assert sorted(r["pct"] for r in summary[1:]) == ["20.00%"] * 3
