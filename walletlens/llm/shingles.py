"""Sets of hashed word n-grams, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np

from walletlens.llm.worker_memory import kept

_MASK = (1 << 64) - 1
_RADIX, _MIX_A, _MIX_B = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def mixed(x: np.ndarray) -> np.ndarray:
    """A hash of each 64-bit integer."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the radix and of its inverse, modulo 2^64."""
    up, down = np.full(size, _RADIX, dtype=np.uint64), np.full(size, pow(_RADIX, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words.

    Words are what stands between blanks (space, tab, line ends), with A-Z in
    lower case. A text with fewer words has its whole sequence as one run; a text
    without words has none.
    """
    data = b" ".join(t.encode() for t in texts).translate(_LOWER) + b" "
    points = np.frombuffer(data, dtype=np.uint8)
    blank = np.concatenate([[True], (points == 32) | ((points >= 9) & (points <= 13))])
    starts, ends = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
    size = 1 << max(20, len(data).bit_length())
    up, down = kept(("powers", size), lambda: _powers(size))
    of_byte = mixed(np.arange(1, 257, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(of_byte[points] * up[: len(points)], dtype=np.uint64)])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    text_ends = np.cumsum([len(t.encode()) + 1 for t in texts])
    bounds = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    runs = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        runs = runs * np.uint64(_RADIX) + hashes[k : len(hashes) - words + 1 + k]
    runs, found = mixed(runs), []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= words:
            found.append(np.unique(runs[a : b - words + 1]))
        else:
            whole = b - a
            for h in hashes[a:b].tolist():
                whole = (whole * _RADIX + h + 1) & _MASK
            found.append(mixed(np.array([whole] if b > a else [], dtype=np.uint64)))
    return found
