"""What the operators keep in a Python worker between batches.

Spark uses a worker for many tasks, of one operator after another. Models and
remembered words stay while tasks use them, and go with the second task that doesn't.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext

T = TypeVar("T")

_held: dict[Hashable, tuple[int, object]] = {}
#: The task that runs now, and its number among this worker's tasks.
_now: dict[str, int | None] = {"task": None, "number": 0}


def kept(key: Hashable, make: Callable[[], T]) -> T:
    """``make()``, called once for ``key`` while tasks of this worker go on asking for it."""
    context = TaskContext.get()
    task = context.taskAttemptId() if context else None
    if task != _now["task"]:
        _now.update(task=task, number=_now["number"] + 1)
        for old in [k for k, (last, _) in _held.items() if last < _now["number"] - 1]:
            del _held[old]
        pa.default_memory_pool().release_unused()
    value = _held[key][1] if key in _held else make()
    _held[key] = (_now["number"], value)
    return value


class Remembered(dict):
    """Bytes or numbers found for words, up to about ``limit`` bytes of memory; then it starts anew."""

    #: Memory of an entry besides its characters and bytes.
    ENTRY = 190

    def __init__(self, limit: int = 48_000_000) -> None:
        super().__init__()
        self._limit, self._size = limit, 0

    def make_room(self) -> None:
        """Call this between texts: it never drops what a text in hand needs."""
        if self._size > self._limit:
            self.clear()
            self._size = 0

    def add(self, word: str, value: bytes | int) -> None:
        self._size += self.ENTRY + len(word) + (len(value) if isinstance(value, bytes) else 0)
        self[word] = value
