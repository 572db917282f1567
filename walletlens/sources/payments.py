"""Readers for the payment warehouse: two yearly fact exports and two dimensions.

Every reader applies a declared schema, so a file with drifted types fails at
read time instead of silently changing results, and Spark never has to infer
anything from the files.  Paths are always arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("scenario_id", T.LongType()),
        T.StructField("status_id", T.IntegerType()),
        T.StructField("transaction_time", T.TimestampNTZType()),
        T.StructField("charged_amount", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("merchant_ref", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PAYMENT_COLUMNS = tuple(PAYMENT_SCHEMA.fieldNames())

SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("scenario_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("status_id", T.IntegerType()),
        T.StructField("status_name", T.StringType()),
        T.StructField("status_group", T.StringType()),
    ]
)

# The yearly exports and the year each one is meant to hold.
EXPORT_YEARS = {"payments_2019": 2019, "payments_2020": 2020}


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """One yearly payment export, with the nine declared columns."""
    return spark.read.schema(PAYMENT_SCHEMA).parquet(path)


def read_scenarios(spark: SparkSession, path: str) -> DataFrame:
    """The product (scenario) hierarchy, one row per scenario_id."""
    return spark.read.schema(SCENARIO_SCHEMA).parquet(path)


def read_statuses(spark: SparkSession, path: str) -> DataFrame:
    """The status code list, one row per status_id."""
    return spark.read.schema(STATUS_SCHEMA).parquet(path)


@dataclass(frozen=True)
class PaymentTables:
    """The warehouse tables as lazy DataFrames."""

    payments_2019: DataFrame
    payments_2020: DataFrame
    scenarios: DataFrame
    statuses: DataFrame

    @property
    def exports(self) -> tuple[DataFrame, DataFrame]:
        return (self.payments_2019, self.payments_2020)

    def export(self, name: str) -> DataFrame:
        return {"payments_2019": self.payments_2019, "payments_2020": self.payments_2020}[name]


def load_tables(spark: SparkSession, data_dir: str) -> PaymentTables:
    """Read the four warehouse tables stored as ``<data_dir>/<name>.parquet``."""
    base = data_dir.rstrip("/")
    return PaymentTables(
        payments_2019=read_payments(spark, f"{base}/payments_2019.parquet"),
        payments_2020=read_payments(spark, f"{base}/payments_2020.parquet"),
        scenarios=read_scenarios(spark, f"{base}/scenario_dim.parquet"),
        statuses=read_statuses(spark, f"{base}/status_dim.parquet"),
    )
