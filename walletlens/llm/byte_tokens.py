"""Token ids of a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

from walletlens.llm.worker_memory import kept

#: How byte-level vocabularies of this family cut a text before merging. Words and numbers are
#: matched without steps back, which gives the same pieces sooner.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Runs of blanks that are cut out by hand: the pattern's lookahead fails on very long ones.
LONG = 10_000
_LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG)


def _bytes_by_character() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others for the characters
    from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    def __init__(self, vocabulary: bytes) -> None:
        spec, byte_of = json.loads(vocabulary), _bytes_by_character()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self._ranks, self._special_ids, self._whole = ranks, special, None
        self._coder = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``; strings of special tokens become those tokens."""
        if len(text) >= LONG and (run := _LONG_BLANKS.search(text)):
            return self._around(text, run)
        return self._coder.encode_to_numpy(text, allowed_special="all")

    def _around(self, text: str, run: re.Match[str] | None) -> np.ndarray:
        """Ids of a text with long runs of blanks. Each is one piece, without its last blank if more text follows."""
        if self._whole is None:
            self._whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=self._ranks, special_tokens=self._special_ids)
        parts, at = [], 0
        while run:
            end = run.end() if run.end() == len(text) else run.end() - 1
            parts += [self.encode(text[at : run.start()]), np.array(self._whole.encode_ordinary(text[run.start() : end]), dtype=np.uint32)]
            at, run = end, _LONG_BLANKS.search(text, run.end())
        return np.concatenate([*parts, self.encode(text[at:])])


def byte_tokens(vocabulary: bytes) -> ByteTokens:
    return kept(("byte tokens", vocabulary), lambda: ByteTokens(vocabulary))
