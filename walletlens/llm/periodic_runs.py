"""Stretches of a text that repeat the same words over and over.

Factors of 1, 2, 4, ... words get numbers (a dictionary of basic factors): equal
numbers mean equal words. Where a factor of L words occurs again at most L words
further on, both occurrences lie within twice its length and the distance is a
period. Neighbouring places with one distance form an arithmetic progression of
occurrences that spans the whole run. Every period belongs to one length only, so
no run is found twice.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from walletlens.llm.text_groups import text_groups

MIN_WORDS = 24
#: A run holds its period at least this many times. The search finds none below 3.
MIN_REPEATS = 3
_WORDS = re.compile(r"[^ \t-\r]+")
_FOUND = "starts array<long>, lengths array<long>, periods array<long>, collapsed string"


def find_runs(words: np.ndarray, ends: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> tuple[np.ndarray, ...]:
    """Starts, lengths and periods of all runs, by start and period.

    ``words`` holds the numbers of the words of several texts, none in two texts.
    ``ends`` has the end of each word's text. Only places whose factor occurs
    again stay in the search, so plain prose leaves it after a few lengths.
    """
    found: list[np.ndarray] = []
    at, names, length = np.arange(len(words)), words, 1
    whole = np.full(len(words), -1, dtype=np.int64)
    while len(at):
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        again = np.zeros(len(at), dtype=np.int64)
        again[order[:-1]] = np.where(same, at[order[1:]] - at[order[:-1]], 0)
        near = np.flatnonzero((again > length // 2) & (again <= length))
        if len(near):
            places, periods = at[near], again[near]
            breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(periods) != 0))
            first, last = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(near) - 1]])
            sizes = places[last] - places[first] + periods[first] + length
            long = sizes >= np.maximum(min_words, min_repeats * periods[first])
            found.append(np.stack([places[first], sizes, periods[first]])[:, long])
        recurs = np.zeros(len(at), dtype=bool)
        recurs[order[1:]] |= same
        recurs[order[:-1]] |= same
        numbers = np.empty(len(at), dtype=np.int64)
        numbers[order] = np.concatenate([[0], np.cumsum(~same)]) if len(order) else order
        at, numbers = at[recurs], numbers[recurs]
        whole[at] = numbers
        inside = at + 2 * length <= ends[at]
        kept, left = at[inside], numbers[inside]
        right = whole[kept + length]
        whole[at] = -1
        at, names = kept[right >= 0], left[right >= 0] * (len(words) + 1) + right[right >= 0]
        length *= 2
    starts, sizes, periods = np.concatenate(found, axis=1) if found else np.zeros((3, 0), dtype=np.int64)
    order = np.lexsort((periods, starts))
    return starts[order], sizes[order], periods[order]


def _runs_of(texts: list[str], min_words: int, min_repeats: int) -> list[tuple]:
    lists = [_WORDS.findall(t) for t in texts]
    sizes = np.array([len(x) for x in lists])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    every = [w for words in lists for w in words]
    of_word, known = pd.factorize(np.array(every, dtype=object)) if every else (np.zeros(0, dtype=np.int64), [])
    of_text = np.repeat(np.arange(len(texts)), sizes)
    starts, lengths, periods = find_runs(of_word + of_text * (len(known) + 1), np.repeat(bounds[1:], sizes), min_words, min_repeats)
    change = np.zeros(len(every) + 1, dtype=np.int64)
    np.add.at(change, starts + periods, 1)
    np.add.at(change, starts + lengths, -1)
    repeated = np.cumsum(change) > 0
    parts, rows = np.searchsorted(starts, bounds), []
    for i, words in enumerate(lists):
        low, a, b = bounds[i], parts[i], parts[i + 1]
        if a < b:
            words = [w for w, gone in zip(words, repeated[low : bounds[i + 1]].tolist(), strict=True) if not gone]
        rows.append((starts[a:b] - low, lengths[a:b], periods[a:b], " ".join(words)))
    return rows


def periodic_runs(text: Column, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Column:
    """``runs`` (start, length and period in words) and ``collapsed``, the text with each run cut down to its first period.

    Words are what stands between spaces, tabs and line ends. A run is as long as it
    can be, has at least ``min_words`` words and holds its smallest period at least
    ``min_repeats`` (3 or more) times. ``collapsed`` has single spaces between words.
    A null or blank text has no runs and collapses to an empty one.
    """
    if min_repeats < 3:
        raise ValueError("Runs of fewer than three periods can't be found")

    @F.pandas_udf(_FOUND)
    def found(column: pd.Series) -> pd.DataFrame:
        rows = [r for group in text_groups(column.fillna("")) for r in _runs_of(group, min_words, min_repeats)]
        return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])

    result = found(text)
    runs = F.transform(
        F.arrays_zip(result["starts"], result["lengths"], result["periods"]),
        lambda r: F.struct(r["starts"].alias("start"), r["lengths"].alias("length"), r["periods"].alias("period")),
    )
    return F.struct(runs.alias("runs"), result["collapsed"].alias("collapsed"))
