"""Nearest neighbours by largest inner product, over a graph grown by NN-descent.

Vectors lie in blocks of about four thousand that are close to each other. Every
vector knows its nearest ones so far. A round joins these lists with the lists
of the vectors they name; the blocks that hold neighbours of most neighbours are
compared with the vector next, and its list keeps the best.
Vectors whose lists no longer change drop out. A search walks the finished
graph in the same way, from the blocks nearest to the query.

Only the sampled pivots (at most 1,024 vectors) and counts reach the driver.
Equal vectors share one place in the graph, so copies never fill a block.

Rows without an id, and vectors that are null, empty, zero or hold a null or
non-finite component, take no part; nor do vectors of another length than the
most frequent one. Of several vectors with one id, the smallest counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletlens.llm.staging import written

BLOCK_ROWS = 4000
#: Vectors compared with a block at once: their distances are held in memory.
VISITORS = 500
MOST_PIVOTS = 1024
#: Nearer than this is everything that can be compared.
ANY_DISTANCE = float(np.finfo(float).max)
FOUND = "vec_id long, near array<struct<distance: double, vec_id: long, block: long>>"


@dataclass(frozen=True)
class NeighbourIndex:
    """``places``: each distinct vector with its block and first ids; ``graph``: its nearest vectors."""

    places: DataFrame
    graph: DataFrame
    pivots: np.ndarray
    parts: np.ndarray
    copies: int


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, once for each id, of the rows that can take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return usable.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a component that makes all equally long, so that the largest product is the smallest distance."""
    return np.c_[vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))]


def _blocks(pivots: np.ndarray, parts: np.ndarray, longest: float | None, n: int) -> Column:
    """The ``n`` blocks nearest to ``vector``, its own first.

    A large cell has several blocks, dealt by hash, and all of them are as near.
    Queries (``longest`` is None) are not lifted: their nearest cells are those of the largest products.
    """

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def nearest(vectors: pd.Series, hashes: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=object)
        rows = np.stack(vectors)
        products = rows @ pivots[:, :-1].T if longest is None else _lifted(rows, longest) @ pivots.T
        cells = np.argsort(-products, axis=1, kind="stable")[:, :n]
        found = [[c << 32 | (h + i) % size for c, size in zip(near, sizes) for i in range(min(size, n))][:n]
                 for near, sizes, h in zip(cells.tolist(), parts[cells].tolist(), hashes.tolist())]
        return pd.Series(found, dtype=object)

    return nearest("vector", F.xxhash64("vector"))


@F.pandas_udf(T.ArrayType(T.LongType()))
def _most_named(named: pd.Series, seen: pd.Series, n: pd.Series) -> pd.Series:
    """The ``n`` blocks that stand most often in ``named`` and not in ``seen``."""

    def choose(blocks: np.ndarray, known: np.ndarray, most: int) -> np.ndarray:
        values, counts = np.unique(blocks, return_counts=True)
        new = ~np.isin(values, known)
        return values[new][np.argsort(-counts[new], kind="stable")[:most]]

    return pd.Series([choose(*row) for row in zip(named, seen, n)], dtype=object)


def _compare(batches: Iterator[pa.RecordBatch], keep: int, longest: float | None) -> Iterator[pa.RecordBatch]:
    """The ``keep`` nearest members of a block for each visitor, as far as they are no farther than its ``farthest``.

    Rows come by block, its members first.
    """
    current, members, names = None, [], []
    for batch in batches:
        if not batch.num_rows:
            continue
        block, ids, farthest = (batch[c].to_numpy() for c in ("block", "vec_id", "farthest"))
        visits = batch["visits"].to_numpy(zero_copy_only=False)
        vectors = batch["vector"].flatten().to_numpy().reshape(len(ids), -1)
        vectors = vectors if longest is None else _lifted(vectors, longest)
        edges = np.flatnonzero((np.diff(block) != 0) | (np.diff(visits.astype(int)) != 0)) + 1
        for start, end in zip([0, *edges], [*edges, len(ids)]):
            if block[start] != current:
                current, members, names = block[start], [], []
            if not visits[start]:
                members.append(vectors[start:end])
                names.append(ids[start:end])
                continue
            if not members:
                continue
            members, names = [np.concatenate(members)], [np.concatenate(names)]
            for at in range(start, end, VISITORS):
                last = min(at + VISITORS, end)
                distance = -(vectors[at:last] @ members[0].T)
                if longest is not None:
                    distance[ids[at:last, None] == names[0]] = np.nan
                closer = distance <= farthest[at:last, None]
                many = np.flatnonzero(np.count_nonzero(closer, axis=1) > keep)
                best = np.argpartition(distance[many], keep - 1, axis=1)[:, :keep] if len(many) else many[:, None]
                closer[many] = False
                closer[many[:, None], best] = True
                visitor, member = np.nonzero(closer)
                real = np.isfinite(distance[visitor, member])
                visitor, member = visitor[real], member[real]
                near = pa.StructArray.from_arrays(
                    [pa.array(distance[visitor, member]), pa.array(names[0][member]), pa.array(np.full(len(member), current))],
                    ["distance", "vec_id", "block"],
                )
                offsets = pa.array(np.r_[0, np.bincount(visitor, minlength=last - at).cumsum()], pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(ids[at:last]), pa.ListArray.from_arrays(offsets, near)], ["vec_id", "near"])


def _visit(visitors: DataFrame, places: DataFrame, keep: int, longest: float | None) -> DataFrame:
    """What each visitor (vec_id, vector, blocks, farthest) finds in its blocks."""
    members = places.select("block", F.lit(False).alias("visits"), "vec_id", "vector", F.lit(0.0).alias("farthest"))
    visits = visitors.select(F.explode("blocks").alias("block"), F.lit(True).alias("visits"), "vec_id", "vector", "farthest")
    ordered = members.union(visits).repartition("block").sortWithinPartitions("block", "visits")
    return ordered.mapInArrow(partial(_compare, keep=keep, longest=longest), FOUND)


def _descend(
    visitors: DataFrame, places: DataFrame, graph: DataFrame | None, keep: int,
    longest: float | None, blocks: int, settled: float, all_blocks: int,
) -> DataFrame:
    """The ``keep`` nearest vectors of every visitor (vec_id, vector, blocks).

    Neighbours of neighbours come from ``graph``, or from the growing lists
    themselves. A visitor goes on while its list changes and it hasn't seen
    ``all_blocks``, and all stop once no more than the share ``settled`` of them
    does. No block is seen twice, so no vector is found twice.
    """
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, keep)
    more = F.size("seen") < all_blocks
    farthest = F.when(F.size("near") < keep, ANY_DISTANCE).otherwise(F.element_at("near", -1)["distance"])
    # Otherwise Spark would run it once more to filter by its result.
    most_named = _most_named.asNondeterministic()
    found = _visit(visitors.withColumn("farthest", F.lit(ANY_DISTANCE)), places, keep, longest).groupBy("vec_id").agg(merged.alias("near"))
    state = written(
        visitors.select("vec_id", F.col("blocks").alias("seen")).join(found, "vec_id").withColumn("changed", more)
    )
    total, moving = state.count(), state.where("changed").count()
    while moving > settled * total:
        links = (graph or state).select(F.col("vec_id").alias("link"), F.array_distinct("near.block").alias("next"))
        asked = state.where("changed").select("vec_id", F.explode("near.vec_id").alias("link"))
        named = asked.join(links, "link").groupBy("vec_id").agg(F.flatten(F.collect_list("next")).alias("named"))
        known = state.select("vec_id", "seen", farthest.alias("farthest"))
        chosen = named.join(known, "vec_id").select("vec_id", "farthest", most_named("named", "seen", F.lit(blocks)).alias("blocks"))
        chosen = written(chosen.where(F.size("blocks") > 0))
        if chosen.isEmpty():
            break
        found = _visit(visitors.select("vec_id", "vector").join(chosen, "vec_id"), places, keep, longest)
        both = state.select("vec_id", "near", "seen", F.lit(True).alias("old")).union(
            found.select("vec_id", "near", F.lit(None), F.lit(False))
        ).union(chosen.select("vec_id", F.array().cast(state.schema["near"].dataType), "blocks", F.lit(False)))
        before = F.max(F.when(F.col("old"), F.col("near")))
        state = written(
            both.groupBy("vec_id")
            .agg(merged.alias("near"), F.flatten(F.collect_list("seen")).alias("seen"), before.alias("before"))
            .select("vec_id", "seen", "near", ((F.col("near") != F.col("before")) & more).alias("changed"))
        )
        moving = state.where("changed").count()
    return state.select("vec_id", "near")


def neighbour_index(rows: DataFrame, degree: int = 16, copies: int = 21, blocks: int = 8, settled: float = 0.1) -> NeighbourIndex | None:
    """Index all vectors of ``rows`` (vec_id, embedding); None if none is usable.

    ``degree`` neighbours are kept for each distinct vector, and its ``copies``
    smallest ids: a search can return up to ``copies - 1`` neighbours.
    """
    vectors = written(usable_vectors(rows))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    lengths = vectors.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
    common = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if common is None:
        return None
    first = Window.partitionBy("vector").orderBy("vec_id")
    alike = vectors.where(F.size("vector") == common["length"]).withColumn("place", F.row_number().over(first))
    distinct = alike.where(F.col("place") <= copies).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = written(distinct.select(F.col("ids")[0].alias("vec_id"), "vector", "ids"))
    wanted = min(MOST_PIVOTS, distinct.count() // BLOCK_ROWS + 1)
    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).select("vector").collect()
    pivots = _lifted(np.array([r["vector"] for r in sample]), common["longest"])
    parts = np.ones(len(pivots), int)
    cells = distinct.select(_blocks(pivots, parts, common["longest"], 1)[0].alias("cell")).groupBy("cell").count()
    for cell, n in cells.collect():
        parts[cell >> 32] = n // BLOCK_ROWS + 1
    nearest = _blocks(pivots, parts, common["longest"], 3)
    places = written(distinct.withColumn("blocks", nearest).withColumn("block", F.col("blocks")[0]))
    graph = _descend(places, places, None, degree, common["longest"], blocks, settled, int(parts.sum()))
    return NeighbourIndex(places, graph, pivots, parts, copies)


def nearest_vectors(index: NeighbourIndex, queries: DataFrame, k: int = 20, pool: int = 64, blocks: int = 16) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors of each query (vec_id, embedding).

    A vector with the query's own id is no neighbour. Ties go to the smaller id.
    """
    if k >= index.copies or k >= pool:
        raise ValueError("k must be smaller than the index's copies and the pool")
    length = index.pivots.shape[1] - 1
    asked = written(usable_vectors(queries).where(F.size("vector") == length))
    distinct = asked.groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
    distinct = written(distinct.withColumn("blocks", _blocks(index.pivots, index.parts, None, blocks)))
    found = _descend(distinct, index.places, index.graph, pool, None, blocks, 0.0, int(index.parts.sum()))
    best = found.select("vec_id", F.explode("near").alias("near")).select(
        F.col("vec_id").alias("asked"), F.col("near.vec_id").alias("vec_id"), (-F.col("near.distance")).alias("score")
    )
    named = best.join(index.places.select("vec_id", "ids"), "vec_id").select("asked", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    named = named.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place")
    same = asked.select(F.col("vec_id").alias("query_id"), "vector").join(
        distinct.select(F.col("vec_id").alias("asked"), "vector"), "vector"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = same.select("query_id", "asked").join(named, "asked").where("query_id <> vec_id").withColumn("rank", rank)
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
