"""Packing of documents into token sequences beside their lexical neighbours.

A document fills whole sequences by itself; what is left over is packed with the
leftovers most like it. Terms are weighed by how many leftovers of all documents
hold them. Leftovers are shuffled by their heaviest terms, so that those alike meet
whatever file they came from, and cut into shards of bounded size. A shard has an
inverted index with BM25 weights; the longest unused leftover is a sequence's seed,
and its unused neighbours fill the sequence, the last one cut to fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.llm.byte_tokens import byte_tokens
from walletlens.llm.staging import written
from walletlens.llm.text_groups import groups_of

#: Tokens after which a shard is closed.
SHARD_TOKENS = 2_000_000
#: Terms of a seed that are looked up: those with the greatest weight.
QUERY_TERMS = 32
_K1, _B = 1.2, 0.75
SCHEMA = "doc_id {}, start bigint, length bigint, ids array<int>, doc_tokens bigint, sequence_id bigint, offset bigint"


def _terms(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms, ascending: the text's number, the term and how often it stands there."""
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), [len(t) for t in texts])
    pairs, counts = np.unique(owner << 32 | np.concatenate(texts).astype(np.int64), return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


class _Weights:
    """BM25 weights from the number of texts that hold each term, all texts and all their tokens."""

    def __init__(self, holders: np.ndarray, texts: int, tokens: int) -> None:
        self._idf = np.log1p((texts - holders + 0.5) / (holders + 0.5)).astype(np.float32)
        self._shared, self._mean = holders > 1, tokens / max(texts, 1)

    def of(self, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._idf[terms] * counts * (_K1 + 1) / (counts + _K1 * (1 - _B + _B * sizes / self._mean))

    def heaviest(self, texts: list[np.ndarray]) -> np.ndarray:
        """The three heaviest terms of each text that other texts hold too, in one integer."""
        return np.concatenate([np.zeros(0, dtype=np.int64), *map(self._heaviest, groups_of(texts))])

    def _heaviest(self, texts: list[np.ndarray]) -> np.ndarray:
        owner, terms, counts = _terms(texts)
        weights = self.of(terms, counts, np.array([len(t) for t in texts])[owner]) * self._shared[terms]
        ranked = (weights * 2**16).astype(np.int64) << 21 | terms
        begin, found = np.searchsorted(owner, np.arange(len(texts))), np.zeros(len(texts), dtype=np.int64)
        for _ in range(3):
            best = np.maximum.reduceat(ranked, begin)
            found = found << 21 | best & (2**21 - 1)
            ranked[ranked == best[owner]] = 0
        return found


def _corpus_weights(leftovers: DataFrame) -> _Weights:
    """Counts over all leftovers. One row per term of the vocabulary reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, texts, tokens = np.zeros(1, dtype=np.int64), 0, 0
        for batch in batches:
            for ids in groups_of(x.values.to_numpy() for x in batch.column(0)):
                more = np.bincount(_terms(ids)[1], minlength=len(holders))
                more[: len(holders)] += holders
                holders, texts, tokens = more, texts + len(ids), tokens + sum(map(len, ids))
        terms = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-2, -1, terms]), pa.array(np.r_[texts, tokens, holders[terms]])], ["term", "n"])

    sums = {r["term"]: r["n"] for r in leftovers.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    texts, tokens = sums.pop(-2, 0), sums.pop(-1, 0)
    holders = np.zeros(max(sums, default=0) + 1, dtype=np.int64)
    holders[list(sums)] = list(sums.values())
    return _Weights(holders, texts, tokens)


def _topic(ids: Column, weights: _Weights) -> Column:
    @F.pandas_udf("long")
    def heaviest(texts: pd.Series) -> pd.Series:
        return pd.Series(weights.heaviest(texts), dtype="int64")

    return heaviest(ids)


class _Index:
    """BM25 weights of the terms of some token arrays, by document and by term."""

    def __init__(self, texts: list[np.ndarray], weights: _Weights) -> None:
        sizes = np.array([len(t) for t in texts])
        owner, terms, counts = _terms(texts)
        by_term = np.argsort(terms, kind="stable")
        owner, terms, counts = owner[by_term], terms[by_term], counts[by_term]
        _, begin, df = np.unique(terms, return_index=True, return_counts=True)
        self._begin = np.append(begin, len(terms))
        self._weights = weights.of(terms, counts, sizes[owner])
        self._owner = owner
        by_text = np.argsort(owner, kind="stable")
        ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
        self._of_text = np.split(np.repeat(np.arange(len(df)), df)[by_text], ends[:-1])
        self._weight_of_text = np.split(self._weights[by_text], ends[:-1])
        self._size = len(texts)

    def scores(self, seed: int) -> np.ndarray:
        """Each text's score for the heaviest terms of ``seed``."""
        heaviest = np.argsort(-self._weight_of_text[seed], kind="stable")[:QUERY_TERMS]
        where = np.concatenate([np.arange(self._begin[t], self._begin[t + 1]) for t in self._of_text[seed][heaviest]])
        return np.bincount(self._owner[where], self._weights[where], self._size)


class _Packer:
    """Sequences of one partition, as columns of pieces."""

    def __init__(self, window: int, first_id: int, weights: _Weights) -> None:
        self.window, self.next_id, self.weights, self.rows = window, first_id, weights, []

    def sequence(self, pieces: list[tuple[object, int, np.ndarray, int]]) -> None:
        """pieces: key, start, ids and the document's tokens."""
        offset = 0
        for key, start, ids, total in pieces:
            self.rows.append((key, start, len(ids), ids, total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def shard(self, tails: list[tuple[object, int, np.ndarray, int]]) -> list[tuple[object, int, np.ndarray, int]]:
        """Pack ``tails``; returns the pieces of the last sequence if it isn't full."""
        if not tails:
            return []
        index = _Index([t[2] for t in tails], self.weights)
        free, seeds = np.ones(len(tails), dtype=bool), np.argsort([-len(t[2]) for t in tails], kind="stable").tolist()
        rest: tuple[int, tuple] | None = None
        while rest or seeds:
            if rest is None:
                if not free[seeds[0]]:
                    seeds.pop(0)
                    continue
                rest = (seeds[0], tails[seeds[0]])
            seed, piece = rest
            free[seed], pieces, room, rest = False, [piece], self.window - len(piece[2]), None
            scores = np.where(free, index.scores(seed) + 1e-9, 0.0) if room else None
            while room:
                best = int(scores.argmax())
                if scores[best] == 0:
                    return pieces
                scores[best], free[best] = 0.0, False
                key, start, ids, total = tails[best]
                pieces.append((key, start, ids[:room], total))
                if len(ids) > room:
                    rest = (best, (key, start + room, ids[room:], total))
                room -= min(room, len(ids))
            self.sequence(pieces)
        return []

    def remainder(self, pieces: list[tuple[object, int, np.ndarray, int]]) -> None:
        """Sequences of descending powers of two, which need no padding."""
        left = sum(len(p[2]) for p in pieces)
        while left:
            room = 1 << (left.bit_length() - 1)
            left, taken = left - room, []
            while room:
                key, start, ids, total = pieces.pop(0)
                taken.append((key, start, ids[:room], total))
                if len(ids) > room:
                    pieces.insert(0, (key, start + room, ids[room:], total))
                room -= min(room, len(ids))
            self.sequence(taken)


def _batch(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    """Pieces as columns. ``sequence_id`` and ``offset`` are null for leftovers."""
    columns = list(zip(*rows, strict=True))
    ids = pa.ListArray.from_arrays(np.cumsum([0, *columns[2]]).astype(np.int32), np.concatenate(columns[3]).astype(np.int32))
    plain = [pa.array(c, pa.int64()) for c in (columns[1], columns[2], columns[4], columns[5], columns[6])]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], key_type), *plain[:2], ids, *plain[2:]], names)


def _cut(rows: DataFrame, schema: str, vocabulary: bytes, window: int, end_id: int) -> DataFrame:
    """Every document (key, text) as full sequences and a leftover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, next_id = byte_tokens(vocabulary), TaskContext.get().partitionId() << 40
        held, size = [], 0
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(tokens.encode(value.as_py()), np.uint32(end_id))
                for at in range(0, len(ids), window):
                    piece = ids[at : at + window]
                    full = len(piece) == window
                    held.append((name, at, len(piece), piece, len(ids), next_id if full else None, 0 if full else None))
                    next_id += full
                size += len(ids)
                if size >= SHARD_TOKENS:
                    yield _batch(held, batch.schema.field(0).type)
                    held, size = [], 0
            if held:
                yield _batch(held, batch.schema.field(0).type)
                held, size = [], 0

    return rows.mapInArrow(cut, schema)


def packed_sequences(docs: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text", window: int = 1024, end_id: int = 0) -> DataFrame:
    """The pieces of all documents in sequences of ``window`` tokens.

    Every document is its ids and then ``end_id``; a null text is an empty one.
    Each id lies in one piece: ``start`` counts the document's ids before it,
    ``offset`` those before it in its sequence. All sequences are full, but for the
    last few of each partition, whose lengths are powers of two. Repeated rows are
    packed each on their own. Texts are tokenised once, and only leftovers are shuffled;
    many leftovers with the same heaviest terms are spread over several shards.
    """
    schema = SCHEMA.format(docs.schema[key].dataType.simpleString())
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    pieces = written(_cut(rows, schema, vocabulary, window, end_id))
    leftovers = pieces.where("sequence_id is null").select("doc_id", "start", "ids", "doc_tokens")
    weights = _corpus_weights(leftovers)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(window, 1 << 62 | TaskContext.get().partitionId() << 40, weights)
        held, size, key_type = [], 0, pa.null()
        for batch in batches:
            key_type = batch.schema.field(0).type
            ids = [x.values.to_numpy() for x in batch.column("ids")]
            for name, start, piece, total in zip(*(batch.column(i).to_pylist() for i in (0, 1)), ids, batch.column("doc_tokens").to_pylist(), strict=True):
                held.append((name, start, piece, total))
                size += len(piece)
                if size >= SHARD_TOKENS:
                    held, size = packer.shard(held), 0
                    if packer.rows:
                        yield _batch(packer.rows, key_type)
                        packer.rows = []
        packer.remainder(packer.shard(held))
        if packer.rows:
            yield _batch(packer.rows, key_type)

    order = ["topic", "spread"]
    alike = leftovers.withColumns({"topic": _topic(F.col("ids"), weights), "spread": F.xxhash64("doc_id", "start")})
    packed = alike.repartitionByRange(*order).sortWithinPartitions(*order).drop(*order).mapInArrow(pack, schema)
    return pieces.where("sequence_id is not null").union(packed)
