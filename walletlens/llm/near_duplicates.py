"""Groups of near-duplicate texts by the Jaccard similarity of their word n-grams.

1. Texts with equal n-gram sets collapse into one class.
2. Classes that may be similar get a signature in common. The hash space is cut
   into more parts than two similar sets can differ in, so at least one part holds
   the same n-grams in both; a signature is the content of one part.
3. Classes with many signatures that are common everywhere, such as those of a passage
   in many texts, are compared by their rarest n-grams in place of signatures.
4. Classes that may be similar form families. In a family, sets of similar sizes are ordered
   alike and stored in a prefix tree; each set walks it once, shares the overlap
   of common prefixes, and leaves subtrees that can't reach the threshold.

Large sets use only the first parts: two similar sets then miss each other with a
probability below 1e-8.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.llm.components import connected_components
from walletlens.llm.shingles import mixed, shingle_sets
from walletlens.llm.staging import written
from walletlens.llm.text_groups import list_column, strings, text_groups
from walletlens.operators.prepare import broadcast_if_small

#: Signatures of a set for each class of sizes; larger sets use only so many parts.
PARTS = 64
#: A signature of more classes than this is common.
COMMON = 32
#: Texts and characters of a block. Larger families are compared block by block, two at a time.
BLOCK, BLOCK_CHARS = 2000, 3_000_000
#: Characters whose n-grams a task holds at a time.
GROUP_CHARS = 1_000_000


@lru_cache(maxsize=4)
def _size_classes(percent: int) -> list[int]:
    """First sizes of the classes: similar sets are in the same or in neighbouring ones."""
    first = [1]
    while first[-1] < 1 << 40:
        first.append(first[-1] * 100 // percent + 1)
    return first


def _signatures(hashes: np.ndarray, percent: int) -> list[np.ndarray | int]:
    """Signatures for comparisons inside the set's class of sizes, and with the next larger one.

    After each array follows how many common signatures a set may do without: two
    similar sets have more parts in common than that.
    """
    first = _size_classes(percent)
    own = int(np.searchsorted(first, len(hashes), side="right")) - 1
    found: list[np.ndarray | int] = []
    for group in (own, own + 1):
        largest = first[group + 1] - 1
        differ = 2 * largest * (100 - percent) // (100 + percent)
        parts = 2 * differ + 1
        part = hashes % np.uint64(parts)
        used = min(parts, PARTS)
        kept = np.flatnonzero(part < used)
        kept = kept[np.argsort(part[kept], kind="stable")]
        filled, begin = np.unique(part[kept], return_index=True)
        content = np.zeros(used, dtype=np.uint64)
        if len(kept):
            content[filled.astype(np.int64)] = mixed(np.add.reduceat(mixed(hashes[kept]), begin)) | np.uint64(1)
        spare = (differ if used == parts else PARTS // 4) - (used - len(filled))
        # Empty parts may be all that two small sets have in common.
        wanted = filled.astype(np.int64) if spare >= 0 else np.arange(used)
        values = mixed(content[wanted] + np.uint64(group << 20) + wanted.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        found += [values.view(np.int64), max(0, spare)]
    return found


def _described(text: Column, words: int, percent: int) -> Column:
    none = [np.zeros(0, np.int64), 0] * 2

    @F.arrow_udf("n_shingles bigint, content string, near array<bigint>, near_spare int, far array<bigint>, far_spare int")
    def describe(column: pa.Array) -> pa.Array:
        sizes, contents, signed = [], [], []
        for texts in text_groups((t or "" for t in strings(column)), GROUP_CHARS):
            for s in shingle_sets(texts, words):
                sizes.append(len(s))
                contents.append(hashlib.blake2b(s.tobytes(), digest_size=16).hexdigest() if len(s) else None)
                signed.append(_signatures(s, percent) if len(s) else none)
        near, near_spare, far, far_spare = zip(*signed, strict=True) if signed else [()] * 4
        columns = {
            "n_shingles": pa.array(sizes, pa.int64()), "content": pa.array(contents, pa.string()),
            "near": list_column(near, pa.int64()), "near_spare": pa.array(near_spare, pa.int32()),
            "far": list_column(far, pa.int64()), "far_spare": pa.array(far_spare, pa.int32()),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return describe(text)


def _candidates(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of classes that may be similar, and the crowded classes (``node``).

    Similar sets have more than ``spare`` signatures in common, so pairs with fewer
    are left out. Many texts may share a passage and so a few signatures: such
    common ones form no pairs. A class with more than ``spare`` of them is crowded: it
    might share only those with a similar class, which then is crowded too.
    """
    sides = [F.struct(F.col(f"{c}_spare").alias("spare"), F.col(c).alias("values")) for c in ("near", "far")]
    signed = classes.select("node", F.explode(F.array(*sides)).alias("side"))
    signed = signed.select("node", "side.spare", F.explode("side.values").alias("signature"))
    met = signed.groupBy("signature").agg(F.count("*").alias("classes")).where("classes > 1")
    shared = written(signed.join(met, "signature").select("signature", "node", "spare", (F.col("classes") > COMMON).alias("is_common")))
    # The spares of both sides may be equal; they count together then, which only keeps more.
    commons = shared.where("is_common").groupBy("node", "spare").agg(F.count("*").alias("commons"))
    rare = shared.where("not is_common").join(commons, ["node", "spare"], "left")
    rare = rare.select("signature", "node", (F.col("spare") + 1 - F.coalesce("commons", F.lit(0))).alias("need"))
    other = rare.select("signature", F.col("node").alias("b"), F.col("need").alias("need_b"))
    pairs = rare.join(other, "signature").where("node < b and (need > 0 or need_b > 0)").groupBy(F.col("node").alias("a"), "b")
    pairs = pairs.agg(F.count("*").alias("met"), F.greatest(F.min("need"), F.min("need_b")).alias("need")).where("met >= need")
    return pairs.select("a", "b"), commons.where("commons > spare").select("node").distinct()


def _counted_ngrams(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``node``, ``spare`` and ``ngram`` for each n-gram that counts in a text; ``spare`` of them are not among its first.

    Odd hashes come after all even ones: few texts need them, so half of the n-grams are counted.
    """

    @F.pandas_udf("spare int, ngrams array<bigint>")
    def counted_ones(column: pd.Series) -> pd.DataFrame:
        spare, found = [], []
        for group in text_groups(column, GROUP_CHARS):
            for s in shingle_sets(group, words):
                first = len(s) * (100 - percent) // 100 + 1
                odd = s % np.uint64(2) == 1
                even = s[~odd]
                found.append(np.concatenate([even, s[odd][: max(0, first - len(even))]]).view(np.int64))
                spare.append(len(found[-1]) - first)
        return pd.DataFrame({"spare": pd.Series(spare, dtype="int32"), "ngrams": pd.Series(found, dtype=object)})

    # Spark puts a filter for empty lists before explode. It would run a deterministic function once
    # more for it, in a second Python worker for every task.
    once = counted_ones.asNondeterministic()
    return texts.select("node", once("text").alias("set")).select("node", "set.spare", F.explode("set.ngrams").alias("ngram"))


def _crowded_links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar classes among the crowded ones.

    With all n-grams in one order, two similar sets share one among the first
    (100 - ``percent``)% of each. Those of one text only come first and frequent ones
    last, so a passage of many texts links only texts that hold little else.
    All sets with such an n-gram in common are linked with the smallest of them.
    """
    counted = _counted_ngrams(texts, words, percent)
    often = counted.groupBy("ngram").agg(F.count("*").alias("n")).where("n > 1")
    # Texts of one node with equal spares count together, which only keeps more.
    shared = counted.join(often, "ngram").groupBy("node", "spare").agg(F.sort_array(F.collect_list(F.struct("n", "ngram"))).alias("shared"))
    firsts = shared.where(F.size("shared") > F.col("spare")).select("node", F.explode(F.slice("shared.ngram", F.lit(1), F.size("shared") - F.col("spare"))).alias("ngram"))
    firsts = written(firsts)
    lowest = firsts.groupBy("ngram").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    return firsts.join(lowest, "ngram").where("a < node").select("a", F.col("node").alias("b")).distinct()


def tree_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets of sorted hashes that connect all whose similarity is at least ``percent``.

    Sets that are connected already need no further link.
    """
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int64)
    bounds = np.cumsum([0, *map(len, sets)])
    order = sorted(range(len(sets)), key=lambda i: codes[bounds[i] : bounds[i + 1]].astype(">u4").tobytes())
    rows = [codes[bounds[i] : bounds[i + 1]] for i in order]
    # The tree: each set adds only what it doesn't share with the one before it.
    shared = np.zeros(len(rows), dtype=np.int64)
    for i, (a, b) in enumerate(pairwise(rows), 1):
        size = min(len(a), len(b))
        differ = np.flatnonzero(a[:size] != b[:size])
        shared[i] = differ[0] if len(differ) else size
    sizes = np.array([len(r) for r in rows])
    tails = np.concatenate([[0], np.cumsum(sizes - shared)])
    tree = np.concatenate([r[s:] for r, s in zip(rows, shared.tolist(), strict=True)])
    # Where each set leaves the path of an earlier one, and how many such turns lead to it.
    above, turns, path = np.full(len(rows), -1), np.zeros(len(rows), dtype=np.int64), []
    for i, depth in enumerate(shared.tolist()):
        while path and shared[path[-1]] >= depth:
            path.pop()
        if depth:
            above[i], turns[i] = path[-1], turns[path[-1]] + 1
        path.append(i)
    at = tails[above] + shared - shared[above]
    last = np.array([r[s - 1] for r, s in zip(rows, shared.tolist(), strict=True)])
    levels = [np.flatnonzero(turns == n) for n in range(1, int(turns.max()) + 1)]

    group, has = np.arange(len(rows)), np.zeros(int(codes.max()) + 1, dtype=bool)
    for k, probe in enumerate(rows):
        if (group[k + 1 :] == group[k]).all():
            continue
        has[probe] = True
        hits = np.concatenate([[0], np.cumsum(has[tree])])
        has[probe] = False
        size = len(probe)
        overlap, reached = np.zeros(len(rows), dtype=np.int64), turns == 0
        for level in levels:
            here = level[reached[above[level]]]
            up = above[here]
            met = overlap[up] + hits[at[here]] - hits[tails[up]]
            passed = np.searchsorted(probe, last[here], side="right")
            overlap[here] = met
            # A similar set holds most of the probe, and little that the probe lacks.
            reached[here] = (100 * (passed - met) <= size * (100 - percent)) & (percent * (shared[here] - met) <= size * (100 - percent))
        total = overlap + hits[tails[1:]] - hits[tails[:-1]]
        linked = reached & (100 * total >= percent * (size + sizes - total)) & (group != group[k])
        linked[: k + 1] = False
        for other in np.unique(group[linked]).tolist():
            yield order[k], order[int(np.flatnonzero(linked & (group == other))[0])]
            group[group == other] = group[k]


def related_sets(sets: list[np.ndarray], percent: int) -> list[list[int]]:
    """Places of the sets that may be similar, in separate groups; sets without a possible partner are left out.

    Two similar sets share one of the rarest (100 - ``percent``)% of their hashes.
    """
    sizes = np.array([len(s) for s in sets])
    codes, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((codes, often[codes], owner))
    begin = np.cumsum(sizes) - sizes
    first = np.arange(len(codes)) - begin[owner] <= sizes[owner] * (100 - percent) // 100
    codes, owner = codes[order][first], owner[first]
    order = np.argsort(codes, kind="stable")
    same = codes[order][1:] == codes[order][:-1]
    top = list(range(len(sets)))

    def root(i: int) -> int:
        while top[i] != i:
            top[i] = i = top[top[i]]
        return i

    for a, b in np.unique(np.stack([owner[order][:-1][same], owner[order][1:][same]], axis=1), axis=0).tolist():
        top[root(a)] = root(b)
    groups: dict[int, list[int]] = {}
    for i in range(len(sets)):
        groups.setdefault(root(i), []).append(i)
    return [g for g in groups.values() if len(g) > 1]


def _family_links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) inside families; ``members`` has node, family, pool, blocks (of the pool) and text."""
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    placed = members.select("*", block.alias("block"), others.alias("other")).where((F.col("block") != F.col("other")) | (F.col("blocks") == 1))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [s for texts in text_groups(rows["text"], GROUP_CHARS) for s in shingle_sets(texts, words)]
        nodes, links = rows["node"].tolist(), []
        for group in related_sets(sets, percent):
            links += [(nodes[group[i]], nodes[group[j]]) for i, j in tree_links([sets[k] for k in group], percent)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    pair = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    return placed.select("family", "pool", *pair, "node", "text").groupBy("family", "pool", "low", "high").applyInPandas(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Each row's ``key``, ``n_shingles`` and ``component_id``, the smallest key reachable through similar texts.

    Two texts are similar if their sets of ``words``-word runs have a Jaccard
    similarity of at least ``percent`` / 100. Texts without words (or null) are
    linked with nothing. Keys are integers; rows with equal keys count as one
    document, and rows without a key get the group of their text.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    sets = written(rows.select("key", _described(F.col("text"), words, percent).alias("set")).select("key", "set.*"))
    signatures = [F.any_value(c).alias(c) for c in ("near", "near_spare", "far", "far_spare")]
    classes = written(sets.where("content is not null and key is not null").groupBy("content").agg(F.min("key").alias("node"), F.any_value("n_shingles").alias("n_shingles"), *signatures))
    pairs, crowded = map(written, _candidates(classes))
    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(crowded).distinct()
    # Rows of one key may have several texts; all of them are compared.
    spoken = rows.where(F.col("text").rlike(r"[^ \t-\r]")).withColumn("hash", F.xxhash64("text"))
    # Few texts are involved: where their ids are few enough to be sent to all tasks, only those texts are shuffled.
    texts = written(spoken.join(broadcast_if_small(written(involved)), F.col("key") == F.col("node")).dropDuplicates(["node", "hash"]).select("node", "text"))
    links = pairs.union(_crowded_links(texts.join(crowded, "node", "left_semi"), words, percent))
    families = connected_components(links)
    families = families.union(families.select("component", "component").distinct())
    # Similar sets are in one class of sizes or in two neighbouring ones: each pair of them is a pool.
    firsts = F.lit(_size_classes(percent)).cast("array<bigint>")
    own = F.size(F.filter(firsts, lambda first: first <= F.col("n_shingles")))
    classed = families.join(classes.select("node", own.alias("own")).distinct(), "node")
    placed = classed.select("node", F.col("component").alias("family"), "own", F.explode(F.array("own", F.col("own") - 1)).alias("pool"))
    chars = texts.groupBy("node").agg(F.sum(F.length("text")).alias("chars"))
    needed = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("chars") / BLOCK_CHARS), F.lit(1))
    pools = placed.join(chars, "node").groupBy("family", "pool").agg(needed.alias("blocks"), F.min("own").alias("least"), F.count("*").alias("sets"))
    members = placed.select("node", "family", "pool").distinct().join(pools.where("least = pool and sets > 1").drop("least", "sets"), ["family", "pool"])
    texts = texts.join(members, "node").select("node", "family", "pool", "blocks", "text")
    groups = connected_components(_family_links(texts, words, percent))
    grouped = classes.select("content", "node").join(groups, "node", "left").select("content", F.coalesce("component", "node").alias("component_id"))
    return sets.join(grouped, "content", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")
    )
