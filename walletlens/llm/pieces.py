"""Byte-pair segmentation rules of a SentencePiece model.

The merges of such a model have one outcome for every text. A segmentation is
that outcome exactly if every two neighbouring pieces, merged on their own,
stay as they are. So the last piece of every prefix can be found from the last
pieces of shorter prefixes, and no text needs to be encoded twice.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import compress, filterfalse

import numpy as np
from sentencepiece import SentencePieceProcessor

from walletlens.llm.worker_memory import Remembered, kept

SPACE = "▁"
_SPACED = re.compile(r" ( *[^ ]+| *$)")
#: Pairs of pieces of which a worker remembers whether they stay apart.
PAIRS = 150_000
#: Bytes in which a worker remembers words. Rare words are many: with less room, most are found again and again.
WORDS = 200_000_000
#: Fewer words than this of one length are cheaper one by one.
_FEW = 40
_BASE, _MIX, _HIGH = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(44)


def tokenizer_bytes(path: str | None, name: str) -> bytes:
    """The tokenizer file ``name`` in the folder ``path``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(path or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def segments(text: str) -> list[str]:
    """``text`` cut before each space that follows another character, without that space.

    No piece holds a space behind another character, so segments are encoded
    independently. The first one follows the space that the model puts in front.
    """
    text = text.replace(SPACE, " ")
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return _SPACED.findall(f" {text}")
    return text.split(" ")


class PieceRules:
    """Pieces, their merge order, and which neighbours stay apart."""

    def __init__(self, model: bytes) -> None:
        sp = SentencePieceProcessor(model_proto=model)
        if sp.normalize(" a  ﬁ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}ﬁ":
            raise ValueError("the model changes its input; only models without normalisation are supported")
        size = sp.get_piece_size()
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) for i in range(size)]
        self.pieces = [sp.id_to_piece(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        self.score = {p: sp.get_score(i) for p, i in self.ids.items()}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("a piece holds a space behind another character; segments would depend on each other")
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        self._apart: dict[tuple[str, str], bool] = {}
        self._powers = np.array([pow(int(_BASE), k, 1 << 64) for k in range(self.longest + 1)], dtype=np.uint64)
        keys = np.array([self._hash(p) for p in self.ids], dtype=np.uint64)
        order = np.argsort(keys)
        self._keys, self._key_ids = keys[order], np.array(list(self.ids.values()))[order]
        self._filter = np.zeros(1 << 20, dtype=bool)
        self._filter[(keys >> _HIGH).astype(np.int64)] = True
        self._pairs, self._answers = np.full(1 << 20, -1, dtype=np.int64), np.zeros(1 << 20, dtype=bool)

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for c in piece:
            value = (value * int(_BASE) + ord(c)) % (1 << 64)
        return value

    def merged(self, text: str) -> list[str]:
        """The pieces of a short ``text``, by merging the best pair until none is left."""
        parts = list(text)
        while True:
            ranked = [(-self.score[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.score]
            if not ranked:
                return parts
            _, i = min(ranked)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def apart(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` can be neighbours; with an empty ``left``, whether ``right`` can come first."""
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) > PAIRS:
                self._apart.clear()
            known = self._apart[left, right] = self.merged(left + right) == [x for x in (left, right) if x]
        return known

    def _one(self, word: str) -> tuple[list[int], list[int]]:
        """``_table`` for a single word."""
        last, lengths = [""], []
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                if (piece in self.ids or start == end - 1) and self.apart(last[start], piece):
                    break
            last.append(piece)
            lengths.append(end - start)
        return [self._code(p) for p in last[1:]], lengths

    def _code(self, piece: str) -> int:
        """The id of a piece; of a character that is no piece, its code point behind all ids."""
        return self.ids[piece] if piece in self.ids else len(self.pieces) + ord(piece)

    def _text(self, code: int) -> str:
        size = len(self.pieces)
        return "" if code < 0 else self.pieces[code] if code < size else chr(code - size)

    def _lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes, or -1."""
        found = np.full(len(hashes), -1, dtype=np.int64)
        likely = np.flatnonzero(self._filter[(hashes >> _HIGH).astype(np.int64)])
        at = np.searchsorted(self._keys, hashes[likely])
        at[at == len(self._keys)] = 0
        same = self._keys[at] == hashes[likely]
        found[likely[same]] = self._key_ids[at[same]]
        return found

    def _all_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``apart`` for arrays of codes. A table that overwrites itself remembers most answers."""
        pairs = (left + 1) << 22 | right
        slots = ((pairs.astype(np.uint64) * _MIX) >> _HIGH).astype(np.int64)
        answers = self._answers[slots]
        new = np.flatnonzero(self._pairs[slots] != pairs)
        if len(new):
            distinct, where = np.unique(pairs[new], return_inverse=True)
            told = np.array([self.apart(self._text((p >> 22) - 1), self._text(p & 0x3FFFFF)) for p in distinct.tolist()])
            answers[new] = told[where]
            self._pairs[slots[new]] = pairs[new]
            self._answers[slots[new]] = answers[new]
            # Two pairs of one call may share a slot; keep one of them whole.
            mixed = new[self._pairs[slots[new]] != pairs[new]]
            self._pairs[slots[mixed]] = -1
        return answers

    def _table(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For words of one length: the code and the length of the last piece of every prefix, a row for each prefix.

        All words advance together. For each prefix the longest piece wins that
        can stand behind the pieces of the rest.
        """
        size, width = len(words), len(words[0])
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(size, width).T.astype(np.uint64)
        hashes = np.zeros((width + 1, size), dtype=np.uint64)
        last = np.full((width + 1, size), -1, dtype=np.int64)
        lengths = np.zeros((width + 1, size), dtype=np.int64)
        for end in range(1, width + 1):
            hashes[end] = hashes[end - 1] * _BASE + points[end - 1]
            open_ = np.arange(size)
            for start in range(max(0, end - self.longest), end):
                codes = self._lookup(hashes[end, open_] - hashes[start, open_] * self._powers[end - start])
                if start == end - 1:
                    codes = np.where(codes < 0, points[start, open_].astype(np.int64) + len(self.pieces), codes)
                hit = np.flatnonzero(codes >= 0)
                if not len(hit):
                    continue
                hit = hit[self._all_apart(last[start, open_[hit]], codes[hit])]
                last[end, open_[hit]] = codes[hit]
                lengths[end, open_[hit]] = end - start
                open_ = np.delete(open_, hit)
                if not len(open_):
                    break
        return last[1:], lengths[1:]

    def _tables(self, words: Iterable[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """``_table`` for words of any lengths, with a space in front of each, in groups of one length."""
        by_length: dict[int, list[str]] = {}
        for w in words:
            by_length.setdefault(len(w), []).append(w)
        for group in by_length.values():
            for at in range(0, len(group), 50_000):
                part = group[at : at + 50_000]
                spaced = [f"{SPACE}{w}".replace(" ", SPACE) for w in part]
                if len(part) >= _FEW:
                    yield part, *self._table(spaced)
                else:
                    for w, s in zip(part, spaced, strict=True):
                        yield [w], *(np.array(x)[:, None] for x in self._one(s))

    def _counts(self, words: Iterable[str]) -> Iterator[tuple[list[str], np.ndarray]]:
        """Words of one length and the token count of their every prefix, a row for each prefix."""
        for part, last, lengths in self._tables(words):
            points = last - len(self.pieces)
            tokens = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
            counts = np.zeros((len(last) + 1, len(part)), dtype=np.uint32)
            for end in range(1, len(last) + 1):
                counts[end] = counts[end - lengths[end - 1], np.arange(len(part))] + tokens[end - 1]
            yield part, counts[1:]

    def prefix_counts(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with the token count of its every prefix, as unsigned 32-bit integers."""
        for part, counts in self._counts(words):
            yield from _rows(part, counts)

    def token_totals(self, words: Iterable[str]) -> Iterator[tuple[str, int]]:
        """Each word with its token count."""
        for part, counts in self._counts(words):
            yield from zip(part, counts[-1].tolist(), strict=True)

    def encoded(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its token ids, as 32-bit integers, read back along the last pieces."""
        size = len(self.pieces)
        for part, last, lengths in self._tables(words):
            end, every, steps = np.full(len(part), len(last)), np.arange(len(part)), []
            while end.any():
                steps.append(np.where(end > 0, last[end - 1, every], -1))
                end = np.where(end > 0, end - lengths[end - 1, every], 0)
            codes = np.array(steps[::-1])
            plain = codes.max(axis=0) < size
            sizes = (4 * (codes[:, plain] >= 0).sum(axis=0)).tolist()
            for (word, ids), n in zip(_rows(list(compress(part, plain)), codes[:, plain].astype(np.int32)), sizes, strict=True):
                yield word, ids[len(ids) - n :]
            for word, row in zip(compress(part, ~plain), codes[:, ~plain].T.tolist(), strict=True):
                ids = [i for c in row if c >= 0 for i in ([c] if c < size else [self.byte_ids[b] for b in chr(c - size).encode()])]
                yield word, array("i", ids).tobytes()


def _rows(words: list[str], columns: np.ndarray) -> Iterator[tuple[str, bytes]]:
    """Each word with its column as bytes."""
    data, step = np.ascontiguousarray(columns.T).tobytes(), columns.itemsize * len(columns)
    return ((w, data[i * step : (i + 1) * step]) for i, w in enumerate(words))


class WordMemory:
    """What a worker has found for words."""

    def __init__(self, find: Callable[[Iterable[str]], Iterator[tuple[str, bytes | int]]]) -> None:
        self._find, self.found = find, Remembered(WORDS)

    def learn(self, texts: Iterable[list[str]]) -> dict[str, bytes | int]:
        """Values of all segments of ``texts``, by segment."""
        self.found.make_room()
        for w, value in self._find(filterfalse(self.found.__contains__, set().union(*texts))):
            self.found.add(w, value)
        return self.found


def piece_rules(model: bytes) -> PieceRules:
    return kept(("pieces", model), lambda: PieceRules(model))


def word_memory(model: bytes, kind: str) -> WordMemory:
    """This worker's memory of ``prefix_counts``, ``token_totals`` or ``encoded``."""
    rules = piece_rules(model)
    return kept((kind, model), lambda: WordMemory(getattr(rules, kind)))
