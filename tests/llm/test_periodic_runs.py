"""Periodic runs against a search that tries every period at every place. The texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from walletlens.llm.periodic_runs import periodic_runs


def _runs(words: list[str], least: int, repeats: int) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // repeats + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least, repeats * q):
                found.setdefault((start, end - start), q)
            start = max(start + 1, end - q + 1)
    smallest = {}
    for (start, size), q in found.items():
        if not any(s <= start and start + size <= s + n and p < q and q % p == 0 for (s, n), p in found.items()):
            smallest[start, size] = q
    return sorted((s, n, q) for (s, n), q in smallest.items())


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize(("least", "repeats"), [(24, 3), (3, 3), (6, 4)])
def test_runs_equal_brute_force(spark, least, repeats):
    rng = random.Random(least * repeats)
    texts = [None, "", " \n", "a", "a " * 30, "a\x1cb " * 30, "one two " * 20 + "one", "é日本\t\U0001f600\r\n" * 25]
    for size in (1, 2, 3):
        for _ in range(60):
            piece = [rng.choice("abcd"[: size + 1]) for _ in range(rng.randint(1, 12))]
            texts.append(" ".join([rng.choice("abc") for _ in range(rng.randint(0, 9))] + piece * rng.randint(1, 9) + piece[: rng.randint(0, 5)] + [rng.choice("abc") for _ in range(rng.randint(0, 30))]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = docs.select("doc_id", periodic_runs(F.col("text"), least, repeats).alias("found")).select("doc_id", "found.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = [w for w in (texts[r["doc_id"]] or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if w]
        expected = _runs(words, least, repeats)
        assert [(x["start"], x["length"], x["period"]) for x in r["runs"]] == expected, words
        assert r["collapsed"] == _collapsed(words, expected)


def test_a_very_long_text_and_an_empty_table(spark):
    long = spark.createDataFrame([("w " * 500_000 + " ".join(map(str, range(200_000))) + " end of it" * 1000,)], "text string")
    found = long.select(periodic_runs(F.col("text")).alias("found")).first()["found"]
    assert [tuple(x) for x in found["runs"]] == [(0, 500_000, 1), (700_000, 3000, 3)]
    assert long.limit(0).select(periodic_runs(F.col("text"))).collect() == []


def test_two_repeats_are_refused():
    with pytest.raises(ValueError):
        periodic_runs(F.lit(""), min_repeats=2)
