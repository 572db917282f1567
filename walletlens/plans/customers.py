"""Reports on what customers do next: stay or leave, try again, pay for other products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.operators import affinity, churn, clusters, forecast, lifecycle, recovery
from walletlens.operators.prepare import SUCCESS_STATUS, broadcast_if_small, scope_transactions, stack_exports, union_transactions
from walletlens.plans.jobs import job_dir
from walletlens.plans.rfm import AS_OF, card_metrics, card_successes
from walletlens.sources.payments import load_tables
from walletlens.sources.storage import materialize


def _successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful payments of any product, repeats kept: for results that repeats can't change."""
    return stack_exports(*load_tables(spark, data_dir).exports).where(F.col("status_id") == SUCCESS_STATUS)


def monthly_customer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, retained, returned and lost paying customers of every month."""
    return lifecycle.monthly_lifecycle(_successes(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What Telco Card customers of each acquisition month have paid so far, by months since."""
    return lifecycle.cohort_value(card_successes(load_tables(spark, data_dir)))


def failed_payment_recovery(spark: SparkSession, data_dir: str, window_hours: int = 24) -> DataFrame:
    """Failed payments that the customer completed within ``window_hours``, and the money lost on the others."""
    t = load_tables(spark, data_dir)
    failures = broadcast_if_small(t.statuses.where("status_group = 'failure'").select("status_id"))
    keyed = [e.where("customer_id is not null and scenario_id is not null") for e in t.exports]
    failed = union_transactions(*[e.join(failures, "status_id", "left_semi") for e in keyed])
    successes = stack_exports(*keyed).where(F.col("status_id") == SUCCESS_STATUS)
    return recovery.recovery_by_month(recovery.recovered_attempts(failed, successes, window_hours))


def _product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return affinity.product_sets(scope_transactions(t.exports, t.scenarios, deduplicate=False))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products with more common customers than chance would give, or fewer."""
    return affinity.product_affinity(_product_sets(spark, data_dir))


def next_product_offers(spark: SparkSession, data_dir: str, offers: int = 3) -> DataFrame:
    """The products to offer every paying customer next."""
    return affinity.next_offers(materialize(_product_sets(spark, data_dir)), offers)


def daily_payment_forecast(spark: SparkSession, data_dir: str, start_date: dt.date = dt.date(2020, 12, 4)) -> DataFrame:
    """Expected and actual successful payments per category on the 28 days from ``start_date`` on."""
    t = load_tables(spark, data_dir)
    rows = scope_transactions(t.exports, t.scenarios)
    daily = rows.groupBy("category", F.to_date("transaction_time").alias("pay_date")).agg(F.count("transaction_id").alias("payments"))
    return forecast.category_forecast(materialize(daily), start_date)


def rfm_clusters(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, k: int = 9) -> DataFrame:
    """Telco Card customers grouped by similar recency, frequency and spending."""
    return clusters.customer_clusters(card_metrics(spark, data_dir, as_of), k)


def customer_churn_scores(spark: SparkSession, data_dir: str, score_date: dt.date = dt.date(2020, 10, 1), output_dir: str | None = None) -> DataFrame:
    """Each active customer's risk of not paying in the quarter from ``score_date`` on.

    Scores are stored under their ``score_date``; a rerun replaces those of its own date.
    """
    out = output_dir or job_dir(spark, data_dir, "customer_churn_scores")
    paid = _successes(spark, data_dir).where(F.col("transaction_time") < F.lit(churn.following_quarter(score_date)))
    days = materialize(churn.paying_days(paid))
    first = days.agg(F.min(F.get("days", F.lit(0)))).first()[0] or score_date
    scores = churn.churn_scores(days, score_date, first)
    path = f"{out}/score_date={score_date.isoformat()}"
    scores.write.mode("overwrite").parquet(path)
    return spark.read.schema(scores.schema).parquet(path)
