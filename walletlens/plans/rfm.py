"""RFM reports over Telco Card customers (and one over all products)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.operators import rfm
from walletlens.operators.prepare import scope_transactions, successful_transactions
from walletlens.sources.payments import PaymentTables, load_tables
from walletlens.sources.storage import materialize

CARD = "Telco Card"
AS_OF = dt.date(2020, 12, 31)


def card_successes(tables: PaymentTables, product: str = CARD) -> DataFrame:
    return scope_transactions(tables.exports, tables.scenarios, sub_categories=product)


def card_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return rfm.rfm_metrics(card_successes(load_tables(spark, data_dir)), as_of)


def _card_profile(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    # The metrics feed a size check and three rank tables: run them once.
    return rfm.rfm_profile(materialize(card_metrics(spark, data_dir, as_of)))


def telco_card_rfm_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per Telco Card customer."""
    return card_metrics(spark, data_dir, as_of)


def rfm_percent_ranks(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Exact global percent ranks of the three metrics, 0 best."""
    return rfm.rfm_ranks(materialize(card_metrics(spark, data_dir, as_of)))


def rfm_tiers(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Tiers 1-4 per metric from the percent ranks."""
    return rfm.rfm_tiers(rfm_percent_ranks(spark, data_dir, as_of))


def rfm_scores(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Three-digit RFM score per customer."""
    return rfm.rfm_scores(rfm_tiers(spark, data_dir, as_of))


def rfm_segments(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Named segment per customer from ordered score rules."""
    return _card_profile(spark, data_dir, as_of).select(*rfm.PROFILE_COLUMNS)


def rfm_segment_summary(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Size and share of each segment, largest first."""
    return rfm.segment_summary(_card_profile(spark, data_dir, as_of))


def segment_value_summary(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per segment: customers, total spend, mean recency and frequency."""
    return rfm.segment_values(_card_profile(spark, data_dir, as_of))


def all_products_rfm_summary(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Segment sizes over successful payments of every product."""
    t = load_tables(spark, data_dir)
    metrics = materialize(rfm.rfm_metrics(successful_transactions(*t.exports), as_of))
    return rfm.segment_summary(rfm.rfm_profile(metrics))


def top_telco_card_customers(spark: SparkSession, data_dir: str, k: int = 100, as_of: dt.date = AS_OF) -> DataFrame:
    """The ``k`` highest-spending Telco Card customers."""
    return rfm.top_spenders(card_metrics(spark, data_dir, as_of), k)


def snapshot_profiles(tx: DataFrame, as_of_dates: list[dt.date]) -> DataFrame:
    """RFM profile of every known customer at each snapshot, ranked within it."""
    metrics = materialize(rfm.snapshot_metrics(tx, as_of_dates))
    return rfm.rfm_profile(metrics, partition_by=["as_of"])


def rfm_segment_migration(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2019, 12, 31),
    end: dt.date = AS_OF,
) -> DataFrame:
    """Customers moving from their segment at ``start`` to their segment at ``end``."""
    profiles = snapshot_profiles(card_successes(load_tables(spark, data_dir)), [start, end])
    before = profiles.where(F.col("as_of") == F.lit(start)).select("customer_id", F.col("segment").alias("segment_from"))
    after = profiles.where(F.col("as_of") == F.lit(end)).select("customer_id", F.col("segment").alias("segment_to"))
    moved = after.join(before, "customer_id", "left").select(
        F.coalesce("segment_from", F.lit("none")).alias("segment_from"), "segment_to"
    )
    return moved.groupBy("segment_from", "segment_to").agg(F.count(F.lit(1)).alias("customers"))
