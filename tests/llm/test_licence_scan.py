"""The licence scan against a plain search for every signature. The texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from walletlens.llm.licence_rules import CERTAINTY, signature_rules, stem
from walletlens.llm.licence_scan import licence_scan

PHRASES = {"under the mit license": "mit", "cc by nc": "cc-by-nc"}
PARTS = [
    "Licensed under the Apache License, Version 2.0.", "GNU Lesser General Public License v2.1", "(CC BY-NC-SA 4.0)", "CC-BY-NC CC-BY-NC", "under the MIT License",
    "SPDX-License-Identifier: GPL-3.0", "All rights reserved", "İstanbul Kelvin ÉCOLE", "plain words", "public domain", "under\nthe\tMIT--license", "underthe mit license", "mit licensed",
    "Redistributions of source code must retain the above copyright notice", "released under GPLv3", "Creative Commons Attribution-ShareAlike 4.0",
]


def _expected(text: str):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    base = sorted((i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
    line = " ".join(words)
    places = []
    for r in signature_rules():
        for m in re.finditer(f"(?<![^ ])(?:{r.pattern})(?![^ ])", line):
            start = line[: m.start()].count(" ")
            places.append((start, start + m[0].count(" ") + 1, r.priority, r.label))
    kept = {}
    for start, end, priority, label in places:
        inside = any(s <= start and end <= e and p <= priority and (s, -e, p, x) < (start, -end, priority, label) for s, e, p, x in places)
        if not inside:
            kept.setdefault(label, []).append((start, priority))
    licences = {k: (CERTAINTY[min(p for _, p in v)], min(s for s, _ in v), len(v)) for k, v in kept.items()}
    return len(words), base, licences


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(5)
    texts = [None, "", "...", *PARTS, *[" ".join(rng.choice(PARTS) for _ in range(rng.randint(1, 9))) for _ in range(80)]]
    texts.append("Some words. " * 50_000 + "Under the MIT License. " * 2000)
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, words string, places string")
    return [(texts[r["doc_id"]] or "", r) for r in licence_scan(docs, phrases=PHRASES).collect()]


def test_places_and_labels_equal_a_plain_search(found):
    assert len(found) == len(PARTS) + 84
    for text, r in found:
        if len(text) > 100_000:
            assert (len(r["phrase_places"]), r["phrase_places"][0]["word"], r["n_words"]) == (2000, 100_000, 108_000)
            continue
        n_words, base, licences = _expected(text)
        assert r["n_words"] == n_words
        assert [(p["word"], p["label"]) for p in r["phrase_places"]] == base
        assert {x["label"]: (x["certainty"], x["first_word"], x["places"]) for x in r["licences"]} == licences, text


def test_an_inner_name_is_no_licence_of_its_own(found):
    labels = {text: {x["label"] for x in r["licences"]} for text, r in found}
    assert labels["GNU Lesser General Public License v2.1"] == {"lgpl-2.1"}
    assert labels["(CC BY-NC-SA 4.0)"] == {"cc-by-nc-sa"}
    assert labels["plain words"] == labels["underthe mit license"] - {"mit"} == set()


def test_every_rule_can_be_met():
    rules = signature_rules()
    assert len(rules) > 250 and all(len(r.keyword) > 2 for r in rules)
    assert all(stem(r) in r.pattern and r.keyword in r.pattern.replace("?", "") for r in rules)


def test_an_empty_table(spark):
    assert licence_scan(spark.createDataFrame([], "doc_id long, text string")).collect() == []
