"""A current list of customers whose payments keep failing, from deliveries in any order.

A micro-batch compares its payments with their stored versions, stores the outcomes
that it changed and works out anew the streaks of the customers who had, or now have,
one of these payments. Both tables have a folder per micro-batch, so a replayed batch
replaces its own rows. Nothing is kept in memory between micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from walletlens.operators.prepare import DIMENSION_BROADCAST_ROWS, SUCCESS_STATUS, broadcast_if_small
from walletlens.operators.versions import latest_first
from walletlens.streaming.payments import read_table

#: A payment's last version as of a micro-batch, once for every customer (``booked_to``) it was ever booked to.
VERSIONS = "booked_to bigint, transaction_id bigint, customer_id bigint, status_id int, transaction_time timestamp_ntz, loaded_at timestamp_ntz"
OUTCOMES = f"{VERSIONS}, failed boolean, batch bigint"
STREAKS = "customer_id bigint, first_failure timestamp_ntz, last_failure timestamp_ntz, failures bigint, resolved boolean, batch bigint"


def failure_streaks(outcomes: DataFrame, min_failures: int = 3) -> DataFrame:
    """Runs of at least ``min_failures`` failures of one customer without a success between them.

    ``outcomes`` has customer_id, transaction_time and failed. At equal times successes
    come first. A streak is named by the successes before it. These are counted per
    hour and then within the hour, so a busy account is spread over many tasks.
    """
    hour = F.struct(F.to_date("transaction_time").alias("day"), F.hour("transaction_time").alias("hour"))
    rows = outcomes.withColumn("slot", hour)
    slots = rows.groupBy("customer_id", "slot").agg(F.count_if(~F.col("failed")).alias("here"), F.count_if("failed").alias("failed_here"))
    by_slot = Window.partitionBy("customer_id").orderBy("slot")
    before = F.sum("here").over(by_slot) - F.col("here")
    total = F.sum("here").over(Window.partitionBy("customer_id"))
    slots = slots.select("customer_id", "slot", before.alias("before"), total.alias("total"), "failed_here").where("failed_here > 0")
    within = F.sum(F.when(F.col("failed"), 0).otherwise(1)).over(Window.partitionBy("customer_id", "slot").orderBy("transaction_time"))
    failed = rows.withColumn("within", within).where("failed").join(slots, ["customer_id", "slot"])
    streaks = failed.groupBy("customer_id", (F.col("before") + F.col("within")).alias("successes"), "total").agg(
        F.min("transaction_time").alias("first_failure"), F.max("transaction_time").alias("last_failure"), F.count("*").alias("failures")
    )
    return streaks.where(F.col("failures") >= min_failures).select(
        "customer_id", "first_failure", "last_failure", "failures", (F.col("total") > F.col("successes")).alias("resolved")
    )


def start_failure_streaks(stream: DataFrame, statuses: DataFrame, table: str, checkpoint: str, min_failures: int = 3) -> StreamingQuery:
    """Keep the failure streaks of all customers current under ``table``.

    A success has status 1, a failure another status of the group ``failure``; other
    payments, and those without an id or customer in their last version, don't count.
    """
    tie = ["status_id", "customer_id", "transaction_time"]
    version = F.struct(F.struct(*latest_first(tie)).alias("order"), *tie, "loaded_at")
    payments = stream.where("transaction_id is not null").select(F.col("customer_id").alias("booked_to"), "transaction_id", *tie, "loaded_at")
    failing = broadcast_if_small(statuses.where(F.col("status_group") == "failure").select("status_id").distinct().withColumn("failing", F.lit(True)))

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = read_table(batch.sparkSession, f"{table}/outcomes", OUTCOMES)
        earlier = stored.where(F.col("batch") < batch_id).join(batch.select("transaction_id"), "transaction_id", "left_semi")
        # A correction may take a payment from a customer, so all it was ever booked to count.
        last = batch.unionByName(earlier.select(*batch.columns)).groupBy("transaction_id").agg(F.min(version).alias("last"), F.collect_set("booked_to").alias("customers"))
        failed = F.when(F.col("status_id") == SUCCESS_STATUS, False).when(F.col("failing"), True)
        changed = last.select(F.explode("customers").alias("booked_to"), "transaction_id", "last.*").drop("order").join(failing, "status_id", "left")
        changed = changed.withColumn("failed", F.when(F.col("customer_id") == F.col("booked_to"), failed)).drop("failing")
        changed.write.mode("overwrite").parquet(f"{table}/outcomes/batch={batch_id}")

        stored = read_table(batch.sparkSession, f"{table}/outcomes", OUTCOMES).where(F.col("batch") <= batch_id)
        stored = stored.select(F.col("booked_to").alias("customer_id"), "transaction_id", "transaction_time", "failed", "batch")
        customers = stored.where(F.col("batch") == batch_id).select("customer_id").distinct()
        often = _often_failing(stored, customers, min_failures).persist()
        try:
            streaks = failure_streaks(_current_outcomes(stored, often), min_failures)
            # A customer without streaks has one row that says so.
            customers.join(streaks, "customer_id", "left").write.mode("overwrite").parquet(f"{table}/streaks/batch={batch_id}")
        finally:
            often.unpersist()

    return payments.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def _often_failing(stored: DataFrame, customers: DataFrame, min_failures: int) -> DataFrame:
    """Those of ``customers`` who ever had enough failures for a streak."""
    failures = stored.where("failed").groupBy("customer_id").count().where(F.col("count") >= min_failures)
    return failures.join(customers, "customer_id", "left_semi").select("customer_id")


def _current_outcomes(stored: DataFrame, often: DataFrame) -> DataFrame:
    """The last outcome of every payment of the customers in ``often``.

    Payments of all others are left out before any are shuffled or sorted, as long as
    the list is short enough to be sent to every task.
    """
    if often.count() <= DIMENSION_BROADCAST_ROWS:
        often = F.broadcast(often)
    # One shuffle by customer serves all that follows.
    own = stored.join(often, "customer_id", "left_semi").repartition("customer_id")
    current = own.groupBy("customer_id", "transaction_id").agg(
        *[F.max_by(c, "batch").alias(c) for c in ("transaction_time", "failed")]
    )
    return current.drop("transaction_id").where("failed is not null")


def read_failure_streaks(spark: SparkSession, table: str) -> DataFrame:
    """The streaks of every customer as of the last micro-batch that changed them."""
    stored = read_table(spark, f"{table}/streaks", STREAKS)
    latest = stored.groupBy("customer_id").agg(F.max("batch").alias("batch"))
    return stored.join(latest, ["customer_id", "batch"], "left_semi").where("failures is not null").drop("batch")
