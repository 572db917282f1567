"""Intermediate tables on storage that every executor reaches."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from walletlens.sources.storage import checkpoint_root


def written(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet below the session's checkpoint folder, and read back.

    Work that several later steps read runs once, and a lost executor re-reads
    the files instead of repeating it. The folder is new for every call; it
    stays until the owner of the checkpoint folder clears it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
