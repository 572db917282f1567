"""Conversations as training windows with a loss mask.

Each turn is written between marks; a backslash in front keeps strings inside
texts from being read as marks. Prefix sums of the turns' tokens choose the turns
that fit into a window. Every window starts with the conversation's system turn
and repeats a few turns of history; only assistant texts that no earlier window
held are under the loss mask.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.llm.byte_tokens import byte_tokens

_TURN, _TEXT, _END = "<|turn|>", "<|text|>", "<|end|>"
_READ = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
#: Turns planned at a time; bounds what a task holds of one conversation.
CHUNK = 4096
WINDOWS = "conv_id {}, window bigint, repeated_turns bigint, text string, loss_spans array<array<bigint>>, n_tokens bigint"
DIGESTS = "conv_id {}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _marked(role: str, text: str) -> str:
    return f"{_TURN}{escape(role)}{_TEXT}{escape(text)}{_END}"


def turn_tokens(role: Column, text: Column, vocabulary: bytes) -> Column:
    """Tokens of a turn as it is written into a window."""

    @F.pandas_udf("long")
    def count(roles: pd.Series, texts: pd.Series) -> pd.Series:
        tokens = byte_tokens(vocabulary)
        return pd.Series([len(tokens.encode(_marked(*turn))) for turn in zip(roles, texts, strict=True)], dtype="int64")

    return count(role, text)


def _windows(turns: Iterator[tuple[str, str, int]], budget: int, history: int) -> Iterator[tuple]:
    """Windows of one conversation, given role, text and tokens of its turns: number, repeated turns, text, loss spans, tokens."""
    system: list[tuple[str, str, int]] = []
    past: list[tuple[str, str, int]] = []
    number, more = 0, True
    while more:
        chunk = []
        for role, text, tokens in turns:
            chunk.append((role, _marked(role, text), tokens))
            if len(chunk) == CHUNK:
                break
        more = len(chunk) == CHUNK
        sums = np.cumsum([0, *(t[2] for t in chunk)])
        at = 0
        while at < len(chunk):
            room = budget - sum(t[2] for t in system)
            again = past[-history:] if history else []
            while again and sum(t[2] for t in again) + chunk[at][2] > room:
                again = again[1:]
            room -= sum(t[2] for t in again)
            end = max(at + 1, int(np.searchsorted(sums, sums[at] + room, side="right")) - 1)
            front, new = system + again, chunk[at:end]
            spans, length = [], sum(len(t[1]) for t in front)
            for role, written, _ in new:
                if role == "assistant":
                    spans.append([length + written.index(_TEXT) + len(_TEXT), length + len(written) - len(_END)])
                length += len(written)
            yield number, len(front), "".join(t[1] for t in front + new), spans, sum(t[2] for t in front + new)
            if number == 0 and new[0][0] == "system":
                system, new = [new[0]], new[1:]
            past, at, number = (past + new)[-max(1, history) :], end, number + 1


def training_windows(turns: DataFrame, vocabulary: bytes, budget: int = 1024, history: int = 2) -> DataFrame:
    """Windows of about ``budget`` tokens for every conversation of ``turns`` (conv_id, turn, role, text).

    ``repeated_turns`` counts the turns at a window's front that earlier windows held:
    the system turn, if the conversation starts with one, and up to ``history``
    others as far as they fit. ``loss_spans`` are the [start, end) offsets of new
    assistant texts. Turns are never cut: one that is longer than the budget
    has a longer window. Turns with equal numbers follow role and text; nulls count
    as empty text and come first; rows without conv_id form one conversation.
    A conversation is read as a stream, so its length isn't bounded by memory. Its turns
    are tokenised where they lie, by many tasks; one task then only puts them together.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    columns = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    counted = turns.select("conv_id", "turn", *columns).withColumn("tokens", turn_tokens(F.col("role"), F.col("text"), vocabulary))
    ordered = counted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (
            (conv, *window)
            for conv, rows in groupby(_rows(batches), key=itemgetter(0))
            for window in _windows((r[2:] for r in rows), budget, history)
        )
        integer = pa.int64()
        types = [integer, integer, integer, pa.string(), pa.list_(pa.list_(integer)), integer]
        names = ["conv_id", "window", "repeated_turns", "text", "loss_spans", "n_tokens"]
        yield from _batches(found, pa.schema(list(zip(names, types, strict=True))))

    return ordered.mapInArrow(write, WINDOWS.format(kind))


def _digest(windows: Iterator[tuple]) -> tuple:
    """Turns, loss texts and size of one conversation, read from its windows in order."""
    turns, loss = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = size = 0
    for _, _, repeated, text, spans, _ in windows:
        size += len(text)
        for role, said in _READ.findall(text)[repeated:]:
            turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
            n_turns += 1
        for start, end in spans:
            said = unescape(text[start:end])
            loss.update(said.encode())
            loss_chars += len(said)
    return n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), size


def window_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their texts and loss spans.

    ``windows`` must be as ``training_windows`` returns them: a conversation's windows together and in order.
    """
    kind = windows.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv, *_digest(rows)) for conv, rows in groupby(_rows(batches), key=itemgetter(0)))
        integer, string = pa.int64(), pa.string()
        types = [integer, integer, string, integer, string, integer]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield from _batches(found, pa.schema(list(zip(names, types, strict=True))))

    return windows.mapInArrow(read, DIGESTS.format(kind))
