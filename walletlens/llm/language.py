"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a reference text
of a language. The closer the text is to the language, the longer the phrases
and the fewer of them per character, so the language that needs the fewest
phrases wins. A suffix automaton of each reference text finds the phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.llm.text_groups import strings, text_groups
from walletlens.llm.worker_memory import kept

UNDETERMINED = "und"
#: Characters of reference text over all languages; bounds the model's memory.
REFERENCE_CHARS = 160_000
#: A phrase never crosses a block of this many characters.
BLOCK = 256
#: Characters that one text can add to a reference text.
PIECE = 2000
#: Largest number of states times letters that is stored as a table (4 bytes each).
TABLE = 6_000_000
_OTHER, _GAP = 0, 1
_LETTER = re.compile(r"[^\W\d_]")


def reference_texts(
    labelled: DataFrame, text: str = "text", lang: str = "lang", total_chars: int = REFERENCE_CHARS
) -> tuple[tuple[str, str], ...]:
    """A reference text for every language of ``labelled``, sorted by language.

    The ``total_chars`` are divided evenly among the languages. Each is filled with
    pieces of distinct texts, in the order of the texts' hashes, so the sample is
    bounded whatever the table's size, the same on every run, and every language
    with a text has one. A piece starts at a text's first letter. Rows without text,
    letters or language teach nothing; without any other row the result is empty.
    """
    place = F.shiftrightunsigned(F.xxhash64(text), 1)
    piece = F.regexp_extract(text, rf"(?s)\p{{L}}.{{0,{PIECE - 1}}}", 0)
    rows = labelled.select(F.col(lang).alias("lang"), place.alias("place"), piece.alias("piece")).where("lang is not null and piece != ''")
    bits = F.length(F.bin("place"))
    sizes = rows.groupBy("lang", "place").agg(F.max(F.length("piece")).alias("size"))
    chars: dict[str, dict[int, int]] = {}
    for r in sizes.groupBy("lang", bits.alias("bits")).agg(F.sum("size").alias("size")).collect():
        chars.setdefault(r["lang"], {})[r["bits"]] = r["size"]
    if not chars:
        return ()
    share = max(1, total_chars // len(chars))
    enough = {}  # hashes of up to so many bits fill a language's share
    for k, by_bits in chars.items():
        left = share
        for n in sorted(by_bits):
            if left > 0:
                enough[k], left = n, left - by_bits[n]
    drawn = rows.where(bits <= F.create_map(*[F.lit(x) for pair in enough.items() for x in pair])[F.col("lang")]).distinct()
    found: dict[str, list[tuple[int, str]]] = {k: [] for k in chars}
    for r in drawn.toLocalIterator():
        found[r["lang"]].append((r["place"], r["piece"]))
    return tuple((k, "\n".join(t for _, t in sorted(found[k]))[:share]) for k in sorted(found))


class Moves:
    """Transitions of a suffix automaton, for whole arrays of states at once.

    With few letters they lie in a table of states and letters. A large alphabet
    would leave that nearly empty, so its transitions are hashed.
    """

    _MIX = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, rows: list[dict[int, int]], letters: int) -> None:
        """``rows`` has the next state by letter for every state. A state's number is its place times ``letters``."""
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        codes = np.fromiter((c for r in rows for c in r), np.int64, int(sizes.sum()))
        keys = np.repeat(np.arange(len(rows)) * letters, sizes) + codes
        targets = np.fromiter((t for r in rows for t in r.values()), np.int64, len(keys)) * letters
        self.first = np.zeros(letters, dtype=np.int64)
        self.first[list(rows[0])] = np.fromiter(rows[0].values(), np.int64, len(rows[0])) * letters
        self._table = None
        if len(rows) * letters <= TABLE:
            self._table = np.full(len(rows) * letters, -1, dtype=np.int32)
            self._table[keys] = targets
            return
        bits = max(4, (2 * len(keys)).bit_length())
        self._shift, self._last = np.uint64(64 - bits), (1 << bits) - 1
        self._keys, self._targets = np.full(1 << bits, -1, dtype=np.int64), np.full(1 << bits, -1, dtype=np.int64)
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = left[self._keys[slots[left]] < 0]
            self._keys[slots[free]], self._targets[slots[free]] = keys[free], targets[free]
            left = left[self._keys[slots[left]] != keys[left]]
            slots[left] = (slots[left] + 1) & self._last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * self._MIX) >> self._shift).astype(np.int64)

    def after(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The state behind each state and letter, or -1."""
        keys = states + codes
        if self._table is not None:
            return self._table[keys]
        slots = self._slots(keys)
        held = self._keys[slots]
        found = self._targets[slots]
        left = np.flatnonzero(held != keys)
        while len(left):
            left = left[held[left] >= 0]  # an empty slot ends the search
            slots[left] = (slots[left] + 1) & self._last
            held[left], found[left] = self._keys[slots[left]], self._targets[slots[left]]
            left = left[held[left] != keys[left]]
        found[held != keys] = -1
        return found


def _automaton(codes: list[int], letters: int) -> Moves:
    """The suffix automaton of ``codes``."""
    moves: list[dict[int, int]] = [{}]
    links, longest, last = [-1], [0], 0
    for code in codes:
        state = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        links.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = links[at]
        if at >= 0:
            target = moves[at][code]
            if longest[target] == longest[at] + 1:
                links[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                longest.append(longest[at] + 1)
                links.append(links[target])
                links[target] = links[state] = copy
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = links[at]
        last = state
    return Moves(moves, letters)


def _model(references: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[Moves]]:
    """The code of every character, and each language's automaton."""
    texts = [t.lower() for _, t in references]
    alphabet = sorted({c for t in texts for c in t if c.isalpha()})
    code_of = np.fromiter((_OTHER if chr(i).isalpha() else _GAP for i in range(0x110000)), np.int32, 0x110000)
    code_of[[ord(c) for c in alphabet]] = np.arange(len(alphabet)) + 2
    return code_of, [_automaton(_codes(t, code_of).tolist(), len(alphabet) + 2) for t in texts]


def _codes(text: str, code_of: np.ndarray) -> np.ndarray:
    return code_of[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]


def _phrases(columns: np.ndarray, active: list[int], moves: Moves) -> np.ndarray:
    """Phrases of every block. Row i of ``columns`` holds the i-th code of each block; ``active`` says how many blocks are that long."""
    state = np.zeros(columns.shape[1], dtype=np.int64)
    count = np.ones(columns.shape[1], dtype=np.int32)
    for codes, n in zip(columns, active, strict=True):
        codes = codes[:n]
        moved = moves.after(state[:n], codes)
        ended = np.flatnonzero(moved < 0)
        count[ended] += 1
        moved[ended] = moves.first[codes[ended]]
        state[:n] = moved
    return count


def _rates(texts: list[str], references: tuple[tuple[str, str], ...]) -> np.ndarray:
    """Phrases per character, a row for each text and a column for each language."""
    code_of, tables = kept(("languages", references), lambda: _model(references))
    codes = [_codes(t.lower(), code_of) for t in texts]
    sizes = np.array([len(c) for c in codes])
    blocks = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(len(texts)), blocks)
    padded = np.full(int(blocks.sum()) * BLOCK, _OTHER, dtype=np.int32)
    for start, c in zip((np.cumsum(blocks) - blocks) * BLOCK, codes, strict=True):
        padded[start : start + len(c)] = c
    length = np.full(len(owner), BLOCK)
    length[np.cumsum(blocks) - 1] = sizes - (blocks - 1) * BLOCK
    order = np.argsort(-length, kind="stable")
    columns = np.ascontiguousarray(padded.reshape(-1, BLOCK)[order].T)
    active = np.searchsorted(-length[order], -np.arange(BLOCK), side="left").tolist()
    found = [np.bincount(owner[order], _phrases(columns, active, t), len(texts)) for t in tables]
    return np.stack(found, axis=1) / sizes[:, None]


def language_of(text: Column, references: tuple[tuple[str, str], ...]) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column.

    ``score`` is the share of phrases that the best language saves against the
    second best, from 0 to 1 (1 if only one language is known). Ties go to the
    language that sorts first. A text that is null or has no letter, and any
    text when nothing was learned, is ``und`` with score 0.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(column: pa.Array) -> pa.Array:
        lang, score, where = [UNDETERMINED] * len(column), np.zeros(len(column)), []

        def readable() -> Iterator[str]:
            for i, t in enumerate(strings(column)):
                if t is not None and references and _LETTER.search(t):
                    where.append(i)
                    yield t

        done = 0
        for texts in text_groups(readable(), 1_000_000):
            rates = _rates(texts, references)
            rows, done = where[done : done + len(texts)], done + len(texts)
            two = np.sort(rates, axis=1)[:, :2]
            score[rows] = 1 - two[:, 0] / two[:, 1] if two.shape[1] > 1 else 1.0
            for i, best in zip(rows, rates.argmin(axis=1).tolist(), strict=True):
                lang[i] = references[best][0]
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang_pred", "score"])

    return predict(text)
