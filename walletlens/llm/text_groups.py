"""Bounded runs of texts inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa


def text_groups(texts: Iterable[str], chars: int = 4_000_000) -> Iterator[list[str]]:
    """``texts`` in runs of about ``chars`` characters, to bound what a task holds."""
    group, held = [], 0
    for t in texts:
        group.append(t)
        held += len(t)
        if held >= chars:
            yield group
            group, held = [], 0
    if group:
        yield group


def strings(column: pa.Array, rows: int = 200) -> Iterator[str | None]:
    """The strings of an Arrow column, of which only a few rows are Python objects at a time."""
    for at in range(0, len(column), rows):
        yield from column.slice(at, rows).to_pylist()


def list_column(arrays: Iterable[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow column of lists, one for each array."""
    sizes, joined = [0], []
    for group in groups_of(arrays):
        sizes += map(len, group)
        joined.append(np.concatenate(group))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(joined) if joined else [], kind))


def groups_of(items: Iterable, size: int = 500) -> Iterator[list]:
    """``items`` in lists of up to ``size``."""
    items = iter(items)
    while group := list(islice(items, size)):
        yield group
