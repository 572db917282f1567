"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is
written before the next stage reads it. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.llm.language import UNDETERMINED, language_of, reference_texts
from walletlens.llm.line_spread import without_boilerplate
from walletlens.llm.near_duplicates import near_duplicate_groups
from walletlens.llm.packing import packed_sequences
from walletlens.llm.pieces import tokenizer_bytes
from walletlens.llm.quality import fit_quality, quality_score
from walletlens.llm.queries import BYTE_VOCABULARY
from walletlens.llm.staging import written


def in_a_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; those without any letter go.

    If no document has a language to learn from, all texts with a letter stay.
    """
    references = reference_texts(docs)
    if not references:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_of(F.col("text"), references)
    return docs.withColumn("_found", found).where(F.col("_found.lang_pred") != UNDETERMINED).select(*docs.columns)


def well_written(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return docs.where(quality_score(F.col("text"), fit_quality(docs)) >= 0.5)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that recur across sources."""
    size = F.char_length("text").cast("long")
    return without_boilerplate(docs, count="_removed").withColumn("n_chars", size).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates. Rows without an id all stay."""
    keyed = docs.where("doc_id is not null")
    first = near_duplicate_groups(keyed).where("doc_id = component_id").select("doc_id").distinct()
    kept = keyed.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).union(docs.where("doc_id is null"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of similar documents."""
    return packed_sequences(docs, tokenizer_bytes(None, BYTE_VOCABULARY))


STAGES = [
    ("language", in_a_known_language),
    ("quality", well_written),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
