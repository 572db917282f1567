"""Corpus queries over a folder of Parquet tables."""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletlens.llm.centroids import cluster_summary, first_centroids, fitted_centroids, integer_vectors
from walletlens.llm.chat import training_windows, window_digests
from walletlens.llm.language import language_of, reference_texts
from walletlens.llm.licence_scan import licence_scan
from walletlens.llm.line_spread import without_boilerplate
from walletlens.llm.near_duplicates import near_duplicate_groups
from walletlens.llm.neighbour_graph import nearest_vectors, neighbour_index
from walletlens.llm.packing import packed_sequences
from walletlens.llm.periodic_runs import periodic_runs
from walletlens.llm.piece_codec import checked_pieces
from walletlens.llm.pieces import tokenizer_bytes
from walletlens.llm.quality import fit_quality, quality_score
from walletlens.llm.staging import written
from walletlens.llm.token_counts import token_budget

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and how much of it fits into ``limit`` tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = _documents(spark, folder).select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_budget(text, tokenizer_bytes(tokenizers, PIECE_MODEL), limit).alias("budget"),
    )
    return counted.select(
        "doc_id", "n_bytes", "budget.n_tokens", (F.col("budget.n_tokens") > limit).alias("over_limit"), "budget.fitting_chars"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _documents(spark, folder)
    references = reference_texts(docs.where(~F.coalesce(held_out, F.lit(False))))
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language_of(F.col("text"), references).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    pieces = checked_pieces(F.col("text"), tokenizer_bytes(tokenizers, PIECE_MODEL))
    encoded = _documents(spark, folder).select("doc_id", pieces.alias("pieces"))
    return encoded.select("doc_id", F.size("pieces.ids").cast("long").alias("n_pieces"), F.col("pieces.ids").alias("piece_ids"), "pieces.restored")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across sources."""
    return without_boilerplate(_documents(spark, folder)).select("doc_id", "text", "removed_lines")


@F.pandas_udf(T.LongType())
def _ids_crc32(ids: pd.Series) -> pd.Series:
    """Checksum of token ids as unsigned little-endian 32-bit integers."""
    return ids.map(lambda x: zlib.crc32(x.astype("<u4").tobytes()))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every piece of every document in sequences of at most 1,024 tokens."""
    pieces = packed_sequences(_documents(spark, folder), tokenizer_bytes(tokenizers, BYTE_VOCABULARY))
    return pieces.select(
        "doc_id", "start", "length", _ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def conversation_digests(turns: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """What the training windows of every conversation hold: a check that they lose and repeat nothing."""
    return window_digests(training_windows(turns, tokenizer_bytes(tokenizers, BYTE_VOCABULARY)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is well written, and whether to keep it."""
    docs = _documents(spark, folder)
    scored = docs.select("doc_id", quality_score(F.col("text"), fit_quality(docs)).alias("quality"))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("keep"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word runs are at least 85% the same."""
    return near_duplicate_groups(_documents(spark, folder), words=4, percent=85)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    index = neighbour_index(rows)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return nearest_vectors(index, rows.where("vec_id % 20 = 0"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding of 64 usable components in one of eight clusters, with how close the clusters are."""
    points = written(integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")))
    found = cluster_summary(points, fitted_centroids(points, first_centroids(points)))
    return found.select(*[c for c in found.columns if c != "centroid"], F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))


def run_digests(texts: DataFrame) -> DataFrame:
    """The periodic runs of every text: their number, the one that repeats most often, and digests of all runs and of the text without repeats."""

    def closer(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    found = texts.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.collapsed")
    best = found.withColumn("best", F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), closer))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


#: Phrases that mark a licence wherever they stand, and its label.
LICENCE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences of every document, and the places of the phrases that always mark one."""
    found = licence_scan(_documents(spark, folder), phrases=LICENCE_PHRASES)
    at = F.transform("phrase_places", lambda p: p["word"].cast("long"))
    own = F.array_distinct(F.transform("phrase_places", lambda p: p["label"]))
    labels = F.array_union(own, F.transform("licences", lambda x: x["label"]))
    sure = F.array_max(F.transform("licences", lambda x: x["certainty"]))
    return found.select(
        "doc_id", "n_words", F.size("phrase_places").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        F.array_join(F.array_sort(own), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.greatest(F.coalesce(sure, F.lit(0.0)), F.when(F.size("phrase_places") > 0, 0.9).otherwise(0.0)).alias("score"),
    )
