"""Which licences a text names, grants or quotes.

Ordered signatures, each behind a keyword, are looked for in the text's words. A
place found inside the span of another that is at least as certain is dropped,
so "GNU Lesser General Public License" is no sign of the GPL. All of it are
built-in column functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.llm.licence_rules import CERTAINTY, Rule, signature_rules, stem

#: Everything but ASCII letters, digits and characters beyond ASCII stands between words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_OPEN, _CLOSE = "\x01", "\x02"
_RULES = "array<struct<stem: string, rules: array<struct<priority: int, label: string, keyword: string, pattern: string>>>>"
_FOUND = "array<struct<label: string, certainty: double, first_word: int, places: int>>"


def _candidates(words: Column, rules: list[Rule]) -> Column:
    """The rules whose keyword is in ``words``. Rules of one stem are passed over at once."""

    def row(rule: Rule) -> Column:
        return F.struct(*[F.lit(x).alias(n) for n, x in rule._asdict().items()])

    groups: dict[str, list[Rule]] = {}
    for r in rules:
        groups.setdefault(stem(r), []).append(r)
    table = F.array(*[F.struct(F.lit(s).alias("stem"), F.array(*map(row, g)).alias("rules")) for s, g in groups.items()]).cast(_RULES)
    met = F.filter(table, lambda g: F.contains(words, g["stem"]))
    return F.filter(F.flatten(F.transform(met, lambda g: g["rules"])), lambda r: F.contains(words, r["keyword"]))


def _places(words: Column, rules: list[Rule]) -> Column:
    """Every place of every rule: start, -end (words), priority and label, in this order."""

    def of_rule(rule: Column) -> Column:
        whole = F.concat(F.lit("(?<![^ ])(?:"), rule["pattern"], F.lit(")(?![^ ])"))
        marked = F.split(F.regexp_replace(words, whole, F.lit(f"{_OPEN}$0{_CLOSE}")), " ")
        starts = F.filter(F.transform(marked, lambda w, i: F.when(w.startswith(_OPEN), i)), lambda i: i.isNotNull())
        ends = F.filter(F.transform(marked, lambda w, i: F.when(w.endswith(_CLOSE), i + 1)), lambda i: i.isNotNull())
        return F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), (-b).alias("end"), rule["priority"].alias("priority"), rule["label"].alias("label")))

    return F.array_sort(F.flatten(F.transform(_candidates(words, rules), of_rule)))


def _outermost(places: Column) -> Column:
    """A row per label that holds a place outside all places that are as certain.

    ``places`` come by start, the longest first, so a place lies inside an earlier
    one if that ends no sooner. ``reach`` has the furthest end so far of each priority and those above it.
    """
    certainty = F.lit(list(CERTAINTY))

    def step(state: Column, p: Column) -> Column:
        end = -p["end"]
        reach = F.transform(state["reach"], lambda r, i: F.when(i >= p["priority"], F.greatest(r, end)).otherwise(r))
        sure = F.get(certainty, p["priority"])
        new = F.struct(p["label"].alias("label"), sure.alias("certainty"), p["start"].alias("first_word"), F.lit(1).alias("places"))
        more = F.transform(
            state["found"],
            lambda f: F.when(f["label"] != p["label"], f).otherwise(
                F.struct(f["label"].alias("label"), F.greatest(f["certainty"], sure).alias("certainty"), f["first_word"].alias("first_word"), (f["places"] + 1).alias("places"))
            ),
        )
        known = F.exists(state["found"], lambda f: f["label"] == p["label"])
        found = F.when(F.get(state["reach"], p["priority"]) >= end, state["found"]).when(known, more).otherwise(F.concat(state["found"], F.array(new)))
        return F.struct(reach.alias("reach"), found.cast(_FOUND).alias("found"))

    start = F.struct(F.lit([0] * len(CERTAINTY)).alias("reach"), F.array().cast(_FOUND).alias("found"))
    return F.aggregate(places, start, step, lambda state: state["found"])


def licence_scan(texts: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] | None = None) -> DataFrame:
    """``key``, ``n_words``, ``phrase_places`` and ``licences`` for every row.

    ``licences`` has each label found once, with how certain it is (1 for a passage
    of the licence or a file tag, 0.9 for a grant by name, 0.5 for a name alone),
    its first word, and its number of places. ``phrases`` maps further phrases, in
    lower-case words with single blanks, to labels. All their places are in
    ``phrase_places``, inside other places too. Words count from 0. A null text is an empty one.
    """
    own = [Rule(1, label, phrase, re.escape(phrase).replace("\\ ", " ")) for phrase, label in (phrases or {}).items()]
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN_WORDS, " "))
    read = texts.select(F.col(key), words.alias("words"))
    blanks = F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" "), F.lit("")))
    found = read.select(
        key,
        F.when(F.col("words") == "", 0).otherwise(blanks + 1).cast("long").alias("n_words"),
        _places(F.col("words"), own).alias("phrase_places"),
        _places(F.col("words"), signature_rules()).alias("places"),
    )
    return found.select(key, "n_words", F.transform("phrase_places", lambda p: F.struct(p["start"].alias("word"), p["label"].alias("label"))).alias("phrase_places"), _outermost(F.col("places")).alias("licences"))
