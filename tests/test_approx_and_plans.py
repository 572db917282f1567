"""Approximate reports within their stated error, and the shape of the plans:
filters reach the scans, no Python runs in batch reports, and RFM ranks use
no single-partition window over customers."""

from __future__ import annotations

from walletlens.operators.sketches import approx_distinct
from walletlens.plans import approx, cohorts, rfm, trends


def within(estimate, exact):
    return estimate == exact if exact <= 100 else abs(estimate - exact) <= 0.05 * exact


def test_approximate_distinct_counts(spark, odd):
    est = {(r[0], r[1]): r[2] for r in approx.approx_weekly_active_customers(spark, odd).collect()}
    exact = {(r[0], r[1]): r[2] for r in trends.utility_weekly_customers(spark, odd).collect()}
    assert est.keys() == exact.keys() and all(within(est[k], exact[k]) for k in exact)
    monthly = {(r[0], r[1]): r[3] for r in approx.approx_monthly_paying_customers(spark, odd).collect()}
    exact = {(r[0], r[1]): r[2] for r in trends.monthly_paying_customers(spark, odd).collect()}
    assert monthly.keys() == exact.keys() and all(within(monthly[k], exact[k]) for k in exact)


def test_approximate_cohorts(spark, odd):
    est = {(r[0], r[1]): (r[2], r[3]) for r in approx.approx_cohort_retention(spark, odd).collect()}
    exact = {(r[0], r[1]): (r[2], r[3]) for r in cohorts.telco_card_cohort_retention_dated(spark, odd).collect()}
    assert est.keys() == exact.keys()
    assert all(within(est[k][0], exact[k][0]) and within(est[k][1], exact[k][1]) for k in exact)


def test_approximate_tiers_differ_only_near_cuts(spark, odd):
    est = {r["customer_id"]: r for r in approx.approx_rfm_tiers(spark, odd).collect()}
    exact = {r["customer_id"]: r for r in rfm.rfm_segments(spark, odd).collect()}
    assert est.keys() == exact.keys()
    for key, row in exact.items():
        for tier, rank in (("r_tier", "r_percent_rank"), ("f_tier", "f_percent_rank"), ("m_tier", "m_percent_rank")):
            if est[key][tier] != row[tier]:
                assert min(abs(row[rank] - c) for c in (0.25, 0.5, 0.75)) <= 0.01
        assert est[key]["rfm_score"] == f"{est[key]['r_tier']}{est[key]['f_tier']}{est[key]['m_tier']}"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_and_scope_reach_the_scan(spark, small):
    plan = _plan(trends.monthly_billing_trend(spark, small))
    assert "PushedFilters: [IsNotNull(status_id), EqualTo(status_id,1), IsNotNull(scenario_id)]" in plan
    assert "LeftSemi" in plan


def test_batch_reports_run_no_python(spark, small):
    for report in (trends.billing_component_share, cohorts.telco_card_retention_matrix_dated, rfm.rfm_segment_summary):
        plan = _plan(report(spark, small))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_distinct_customer_reports_skip_the_whole_row_distinct(spark, small):
    plan = _plan(trends.utility_weekly_customers(spark, small))
    schemas = [part.split("]")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all("merchant_ref" not in s for s in schemas)
    deduplicated = _plan(trends.monthly_billing_trend(spark, small))
    assert any("merchant_ref" in part for part in deduplicated.split("ReadSchema: ")[1:])


def test_dominant_account_join_is_split_at_run_time(spark, sf001):
    """The cohort assignment joins each (customer, time) pair back to the
    customer's first time; adaptive execution must split the partition of the
    dominant account.  Thresholds are lowered so that the small tables count
    as skewed, and broadcasting is turned off so the shuffled join is kept."""
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = cohorts.telco_card_cohort_assignment(spark, sf001)
        assert len(df.collect()) > 0
        assert "SortMergeJoin(skew=true)" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_sketches_are_exact_for_small_groups_and_close_for_large_ones(spark):
    rows = spark.range(200_000).selectExpr("id % 2 as big", "if(id % 2 = 1, id, id % 9000) as customer", "cast(null as long) as nobody")
    found = {r[0]: r[1:] for r in rows.union(rows).groupBy("big").agg(approx_distinct("customer"), approx_distinct("nobody")).collect()}
    assert found[0] == (4500, 0) and abs(found[1][0] - 100_000) < 4000
