"""A quality classifier learned without labels.

Simple rules each vote on whether a text is well written. Expectation
maximisation over how often each combination of votes occurs estimates how
accurate every rule is, and so how likely each combination marks a good text.
Those probabilities are the targets of a linear scorer over hashed word shapes.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletlens.llm.text_groups import strings
from walletlens.llm.worker_memory import kept

FEATURES = 512
#: Expected number of distinct texts that the scorer is fitted to.
SAMPLE = 4000
_SHAPES = ((re.compile(r"[^\W\d_a-zà-öø-ÿ]+"), "A"), (re.compile(r"[^\W\dA_]+"), "a"), (re.compile(r"\d+"), "9"))
_PLACES = 1 << 31
#: Words; longer ones count as several, so that texts without blanks are read to their end.
_WORDS = re.compile(r"\S{1,64}")


def _share(pattern: str, text: Column) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.greatest(F.lit(1), F.length(text))


def votes(text: Column) -> list[Column]:
    """1 for a good text, 0 for a bad one, null where a rule has too little to judge."""
    words = F.regexp_count(text, F.lit(r"\S+"))
    return [
        F.when(_share(r"[^\p{L}\p{N}\s.,;:'\"()-]", text) > 0.04, 0).otherwise(1),
        F.when(_share(r"\p{Lu}", text) > 0.3, 0).otherwise(1),
        F.when(F.regexp_count(text, F.lit(r"\b(\w+) \1 \1\b")) * 20 > words, 0).otherwise(1),
        F.when(F.regexp_count(text, F.lit(r"[!?#$%&*|]{2,}|\s\|\s")) * 10 > words, 0).otherwise(1),
        F.when(words < 40, None).when(F.regexp_count(text, F.lit(r"[.?!…](\s|$)")) * 100 < words, 0).otherwise(1),
    ]


def good_given_votes(patterns: list[tuple[int | None, ...]], counts: list[int], rounds: int = 50) -> np.ndarray:
    """The probability of a good text for each combination of votes, by expectation maximisation.

    A rule is right on good and on bad texts at a rate of its own, and rules err
    independently. The first guess is the share of votes for good.
    """
    table = np.array([[np.nan if v is None else v for v in p] for p in patterns], dtype=float)
    weight, cast = np.array(counts, dtype=float), ~np.isnan(table)
    yes = np.nan_to_num(table)
    good = (yes.sum(axis=1) + 1) / (cast.sum(axis=1) + 1.5)
    for _ in range(rounds):
        rates = []
        for belief in (good, 1 - good):
            mass = (weight * belief)[:, None] * cast
            rates.append(((mass * yes).sum(axis=0) + 1) / (mass.sum(axis=0) + 2))
        prior = ((weight * good).sum() + 1) / (weight.sum() + 2)
        logs = [np.log(p) + np.where(cast, yes * np.log(r) + (1 - yes) * np.log(1 - r), 0).sum(axis=1) for p, r in zip((prior, 1 - prior), rates, strict=True)]
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return good


class _Places(dict):
    """The feature of each word met: its shape, hashed."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        shape = word
        for pattern, mark in _SHAPES:
            shape = pattern.sub(mark, shape)
        self[word] = place = crc32(shape.encode()) % (FEATURES - 1)
        return place


def _features(text: str) -> np.ndarray:
    """Share of words with each hashed shape; the last one is the share of words that repeat the one before."""
    words = _WORDS.findall(text)
    found = np.bincount(np.fromiter(map(kept("word shapes", _Places).__getitem__, words), np.int64, len(words)), minlength=FEATURES).astype(float)
    found[-1] = sum(map(str.__eq__, words[1:], words))
    return found / max(1, len(words))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _feature_column(text: pd.Series) -> pd.Series:
    return text.map(_features)


def fit_quality(docs: DataFrame, text: str = "text") -> tuple[float, ...]:
    """Weights of the linear scorer, the last one its constant. No text at all gives zeros."""
    rows = docs.select(F.col(text).alias("text")).where(F.col("text").rlike(r"\S"))
    voted = rows.select("text", F.struct(*[v.cast("int").alias(f"v{i}") for i, v in enumerate(votes(F.col("text")))]).alias("votes"))
    counted = [(tuple(r["votes"]), r["count"]) for r in voted.groupBy("votes").count().collect()]
    if not counted:
        return (0.0,) * (FEATURES + 1)
    good = dict(zip((p for p, _ in counted), good_given_votes(*map(list, zip(*counted, strict=True))), strict=True))
    rate = min(1.0, SAMPLE / sum(n for _, n in counted))
    drawn = voted.where(F.pmod(F.xxhash64("text"), F.lit(_PLACES)) <= rate * _PLACES).dropDuplicates(["text"])
    sample = drawn.select("votes", _feature_column("text").alias("features")).collect()
    if not sample:
        return (0.0,) * FEATURES + (1.0,)
    x = np.array([[*r["features"], 1.0] for r in sample])
    target, weights = np.array([good[tuple(r["votes"])] for r in sample]), np.zeros(FEATURES + 1)
    for _ in range(25):  # Newton's method with a ridge
        found = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (found - target) + 0.01 * weights
        weights -= np.linalg.solve((x * (found * (1 - found))[:, None]).T @ x + 0.01 * np.eye(len(weights)), slope)
    return tuple(weights.tolist())


def quality_score(text: Column, weights: tuple[float, ...]) -> Column:
    """How likely a text is well written, from 0 to 1; 0 for null and blank texts."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        w = np.array(weights)
        found = (1 / (1 + np.exp(-np.clip(_features(t) @ w[:-1] + w[-1], -30, 30))) if t and not t.isspace() else 0.0 for t in strings(column))
        return pa.array(np.fromiter(found, float, len(column)))

    return score(text)
