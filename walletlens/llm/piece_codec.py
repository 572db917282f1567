"""SentencePiece encoding and decoding in numpy.

Words of one length advance together through their characters; hashes of
substrings are looked up among the sorted pieces, and the longest admissible
piece of every prefix is stored as the way back (see ``pieces``). The ids equal
the SentencePiece library's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from walletlens.llm.pieces import SPACE, piece_rules, segments, word_memory
from walletlens.llm.text_groups import list_column, strings, text_groups

#: Characters whose words a task holds at a time. New words of one length advance together, so few at a time cost more.
GROUP_CHARS = 3_000_000


def _encoded(column: pa.Array, model: bytes) -> Iterator[tuple[str, np.ndarray]]:
    """Each text, an empty one for null, with its ids."""
    memory = word_memory(model, "encoded")
    for group in text_groups((t or "" for t in strings(column)), GROUP_CHARS):
        split = [segments(t) if t else [] for t in group]
        known = memory.learn(split)
        for t, s in zip(group, split, strict=True):
            yield t, np.frombuffer(b"".join([known[w] for w in s]), dtype=np.int32)


def _piece_bytes(model: bytes) -> list[bytes]:
    """What each token id stands for."""
    rules = piece_rules(model)
    table = [p.replace(SPACE, " ").encode() for p in rules.pieces]
    for byte, i in enumerate(rules.byte_ids):
        table[i] = bytes([byte])
    return table


def _decoded(ids: np.ndarray, table: list[bytes]) -> str:
    return b"".join([table[i] for i in ids.tolist()]).decode("utf-8", "replace")[1:]


def encode_pieces(text: Column, model: bytes) -> Column:
    """Token ids of ``text`` without begin and end marks; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        return list_column((ids for _, ids in _encoded(column, model)), pa.int32())

    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of token ids; null for null.

    It equals the encoded text, but for the character that stands for a space
    inside pieces (U+2581): the model can't tell it from a space.
    """

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        table = _piece_bytes(model)
        return pd.Series([None if x is None else _decoded(x, table) for x in column], dtype=object)

    return decode(ids)


def checked_pieces(text: Column, model: bytes) -> Column:
    """Struct of ``ids``, as ``encode_pieces`` gives them, and ``restored``: decoding them gives the text back.

    Both in one pass, so no text is encoded twice.
    """

    @F.arrow_udf("ids array<int>, restored boolean")
    def check(column: pa.Array) -> pa.Array:
        table, restored = _piece_bytes(model), []

        def compared() -> Iterator[np.ndarray]:
            for t, ids in _encoded(column, model):
                restored.append(_decoded(ids, table) == t.replace(SPACE, " "))
                yield ids

        ids = list_column(compared(), pa.int32())
        return pa.StructArray.from_arrays([ids, pa.array(restored, pa.bool_())], ["ids", "restored"])

    return check(text)
