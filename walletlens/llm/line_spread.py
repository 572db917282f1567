"""Removal of boilerplate lines that recur across sites.

A line's spread is the number of distinct sites that hold it, where each distinct
text counts for one site only, however often it was copied. HyperLogLog sketches
per line merge in one aggregation; only lines whose estimate reaches the
threshold are counted exactly. Copies with small changes spread their lines too,
so a line is boilerplate only if what else stands in its texts differs: the other
lines have a sketch that most copies of a text share, and these sketches must vary.
The line itself is left out of them, however much of a page it fills.
All of it are built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line on this many distinct sites is boilerplate.
MIN_SITES = 5
#: An estimate this far below the threshold, as a share of it, is counted exactly.
MARGIN = 0.4
#: Boilerplate has at least this many further sketches per distinct text, after the first.
MIN_VARIETY = 0.3


def _lines(docs: DataFrame, key: str, site: str, text: str) -> DataFrame:
    """A row per non-blank line: document, site and line hash."""
    lines = docs.select(F.col(key).alias("key"), F.col(site).alias("site"), F.explode(F.split(text, "\n")).alias("line"))
    return lines.where(F.trim("line") != "").select("key", "site", F.xxhash64(F.trim("line")).alias("line"))


def _surroundings(docs: DataFrame, site: str, text: str) -> DataFrame:
    """A row per line of each text: site, text hash, line hash, and the sketch of the text's other lines, their least hash of three words."""

    def least(words: Column) -> Column:
        return F.array_min(F.transform(words, lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2))))

    sketched = F.zip_with("lines", "words", lambda line, words: F.struct(least(words).alias("hash"), line.alias("line")))
    lines = F.filter(F.transform(F.split("text", "\n"), lambda x: F.trim(x)), lambda x: x != "")
    other = F.when(F.col("lowest")[0]["line"] == F.col("line"), F.get("lowest", F.lit(1))["hash"]).otherwise(F.col("lowest")[0]["hash"])
    return (
        docs.select(F.col(site).alias("site"), F.xxhash64(text).alias("whole"), F.col(text).alias("text"))
        .where("site is not null")
        .select("site", "whole", lines.alias("texts"))
        .select("site", "whole", F.transform("texts", lambda x: F.xxhash64(x)).alias("lines"), F.transform("texts", lambda x: F.split(x, " ")).alias("words"))
        .select("site", "whole", "lines", F.slice(F.array_sort(F.array_distinct(sketched)), 1, 2).alias("lowest"))
        .select("site", "whole", "lowest", F.explode("lines").alias("line"))
        .select("site", "whole", "line", F.coalesce(other, F.lit(0)).alias("sketch"))
    )


def boilerplate_lines(lines: DataFrame, surroundings: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines on at least ``min_sites`` sites in texts that differ.

    A text on several sites counts for the one whose hash with the text is least,
    so that texts with the same sites don't all count for the same one.
    """
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(8))).alias("sites"))
    wide = spread.where(F.col("sites") >= min_sites * (1 - MARGIN)).select("line")
    chosen = F.min(F.struct(F.xxhash64("site", "whole").alias("order"), "site"))["site"]
    texts = surroundings.join(wide, "line", "left_semi").groupBy("line", "sketch", "whole").agg(chosen.alias("site"))
    counted = texts.groupBy("line").agg(
        F.countDistinct("site").alias("sites"), F.countDistinct("sketch").alias("sketches"), F.count("*").alias("texts")
    )
    return counted.where((F.col("sites") >= min_sites) & (F.col("sketches") - 1 >= MIN_VARIETY * F.col("texts"))).select("line")


def without_boilerplate(docs: DataFrame, key: str = "doc_id", site: str = "source", text: str = "text", min_sites: int = MIN_SITES, count: str = "removed_lines") -> DataFrame:
    """``docs`` with boilerplate lines cut out of ``text``, and their number in ``count``, in place of any column of that name.

    Every row stays, also one that loses all its lines; null texts stay null and
    rows without a site don't add to a line's spread. Lines that always come together and
    make up most of their texts can't be told from a copied text, and stay. Lines are compared
    without surrounding blanks; blank lines stay.
    """
    lines = _lines(docs, key, site, text)
    cut = (
        lines.select("key", "line")
        .join(boilerplate_lines(lines, _surroundings(docs, site, text), min_sites), "line", "left_semi")
        .groupBy(F.col("key").alias("_key"))
        .agg(F.collect_set("line").alias("_cut"))
    )
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("_cut", F.xxhash64(F.trim(line))) | (F.trim(line) == ""))
    joined = docs.join(cut, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn("_kept", F.when(F.col("_cut").isNotNull(), kept))
    removed = F.size(F.split(text, "\n")) - F.size("_kept")
    return joined.select(
        *[F.when(F.col("_kept").isNotNull(), F.array_join("_kept", "\n")).otherwise(F.col(c)).alias(c) if c == text else F.col(c) for c in docs.columns if c != count],
        F.when(F.col("_kept").isNotNull(), removed).otherwise(0).cast("long").alias(count),
    )
