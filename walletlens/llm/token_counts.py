"""Exact token counts of texts and of all their prefixes.

The token count of a prefix follows from a shorter prefix: one more than where
its last piece starts. Words repeat, so each worker keeps the counts of the words
it has met. With them, "how many tokens", "what fits into a budget" and "where
to cut" need no further encoding.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from walletlens.llm.pieces import PieceRules, piece_rules, segments, word_memory
from walletlens.llm.text_groups import text_groups


def _counts(parts: list[bytes]) -> np.ndarray:
    """Token count of every prefix of a text, from the counts of its segments."""
    flat = np.frombuffer(b"".join(parts), dtype=np.uint32).astype(np.int64)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    totals = flat[np.cumsum(sizes) - 1]
    return (flat + np.repeat(np.cumsum(totals) - totals, sizes))[1:]


def prefix_token_counts(text: Column, model: bytes) -> Column:
    """Array with the token count of every non-empty prefix of ``text``, by code points.

    Null and empty texts have an empty array.
    """

    @F.pandas_udf("array<bigint>")
    def count(column: pd.Series) -> pd.Series:
        out, memory = [], word_memory(model, "prefix_counts")
        for texts in text_groups(column.fillna("")):
            split = [segments(t) if t else [] for t in texts]
            known = memory.learn(split)
            out += [_counts([known[w] for w in s]) if s else np.zeros(0, np.int64) for s in split]
        return pd.Series(out, dtype=object)

    return count(text)


def _fitting(words: list[str], before: np.ndarray, limit: int, rules: PieceRules) -> int:
    """Length of the longest prefix with at most ``limit`` tokens, from the tokens before each segment.

    Only the segment in which the prefix ends needs the counts of its own prefixes.
    """
    for i in range(int(np.searchsorted(before, limit)) - 1, -1, -1):
        _, counts = next(rules.prefix_counts([words[i]]))
        within = np.flatnonzero(np.frombuffer(counts, np.uint32) <= limit - before[i])
        if len(within):
            return sum(map(len, words[:i])) + i + int(within[-1])
    return 0


def token_budget(text: Column, model: bytes, limit: int) -> Column:
    """Struct of ``n_tokens`` and ``fitting_chars``, the length of the longest prefix with at most ``limit`` tokens.

    Null and empty texts have no tokens. Begin and end marks are not counted.
    """

    @F.pandas_udf("n_tokens bigint, fitting_chars bigint")
    def measure(column: pd.Series) -> pd.DataFrame:
        rules = piece_rules(model)
        rows, memory = [], word_memory(model, "token_totals")
        for texts in text_groups(column.fillna("")):
            split = [segments(t) if t else [] for t in texts]
            known, starts = memory.learn(split), np.cumsum([0, *map(len, split)])
            sums = np.cumsum(np.fromiter(chain([0], map(known.__getitem__, chain.from_iterable(split))), np.int64, starts[-1] + 1))
            for t, s, at, end in zip(texts, split, starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                n = int(sums[end] - sums[at])
                rows.append((n, len(t) if n <= limit else _fitting(s, sums[at:end] - sums[at], limit, rules)))
        return pd.DataFrame(rows, columns=["n_tokens", "fitting_chars"])

    return measure(text)
