"""Homomorphic fingerprints of texts as multisets of paragraphs.

Every paragraph is hashed to a wide vector, and a text's fingerprint is the sum of
its paragraphs' vectors. Sums don't depend on order, and adding or subtracting
a paragraph's vector inserts or deletes it without reading the rest.

The vector has two parts. Eight lanes modulo 2^32, from the paragraph's SHA-256,
tell texts apart. 64 lanes modulo 2^16 count the hash bits of the word triples
inside the paragraph: how far two fingerprints differ there tells how alike the
texts are. All of it are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WIDE, _PAIRS = 8, 32
#: Lowest bits of two counters in one long: 64 counters take 32 sums.
_TWO_BITS = (1 << 32) | 1


def text_fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys``, ``fingerprint`` (hexadecimal) and ``lanes`` for every distinct value of ``keys``.

    Rows with equal keys are parts of one text, in any order. A null text counts
    as an empty one. Paragraphs end at line feeds. A paragraph without a space is
    compared by runs of eight characters in place of words.
    """
    paragraph = F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("_paragraph")
    spaced = (F.instr("_paragraph", " ") > 0) | (F.length("_paragraph") <= 8)
    runs = F.regexp_extract_all("_paragraph", F.lit("(?s).{1,8}"), F.lit(0))
    words = (
        texts.select(*keys, paragraph)
        .select(*keys, F.sha2("_paragraph", 256).alias("_digest"), F.when(spaced, F.split("_paragraph", " ")).otherwise(runs).alias("_words"))
        .select(*keys, "_digest", "_words", F.posexplode("_words").alias("_at", "_word"))
        .select(
            *keys,
            F.when(F.col("_at") == 0, F.col("_digest")).alias("_digest"),
            F.xxhash64("_word", F.get("_words", F.col("_at") + 1), F.get("_words", F.col("_at") + 2)).alias("_bits"),
        )
    )
    wide = [
        F.sum(F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long")).alias(f"_w{i}") for i in range(_WIDE)
    ]
    narrow = [F.sum(F.shiftrightunsigned("_bits", i).bitwiseAND(F.lit(_TWO_BITS))).alias(f"_n{i}") for i in range(_PAIRS)]
    sums = words.groupBy(*keys).agg(F.count("_bits").alias("_count"), *wide, *narrow)
    lanes = F.array(
        F.col("_count"),
        *[F.col(f"_n{i}").bitwiseAND(F.lit(0xFFFFFFFF)) for i in range(_PAIRS)],
        *[F.shiftrightunsigned(f"_n{i}", 32) for i in range(_PAIRS)],
    )
    parts = [F.lpad(F.hex(F.col(f"_w{i}") % (1 << 32)), 8, "0") for i in range(_WIDE)]
    folded = F.transform("lanes", lambda x: F.lpad(F.hex(x % (1 << 16)), 4, "0"))
    return sums.select(*keys, *[f"_w{i}" for i in range(_WIDE)], lanes.alias("lanes")).select(
        *keys, F.lower(F.concat(*parts, F.array_join(folded, ""))).alias("fingerprint"), "lanes"
    )


def likeness(left: Column, right: Column) -> Column:
    """How alike two texts are by the ``lanes`` of their fingerprints, from 0 to 1.

    Each lane's surplus of ones is a random signed sum of the text's word triples,
    so products of surpluses estimate how many triples two texts share.
    """

    def product(a: Column, b: Column) -> Column:
        surplus = F.zip_with(a, b, lambda x, y: (2 * x - a[0]).cast("double") * (2 * y - b[0]).cast("double"))
        return F.aggregate(F.slice(surplus, 2, 2 * _PAIRS), F.lit(0.0), lambda total, x: total + x)

    both = product(left, left) + product(right, right)
    shared = 2 * product(left, right) / F.nullif(both, F.lit(0.0))
    return F.when(left == right, 1.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(shared, F.lit(0.0)))))
