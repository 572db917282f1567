"""Clustering of vectors against the same rule written out in plain Python. The vectors are made up for the tests."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import pytest

from walletlens.llm.centroids import LARGEST, cluster_summary, first_centroids, fitted_centroids, integer_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, point string"


def _clustered(vectors: dict[int, list[float]], clusters: int, rounds: int):
    points = {k: [math.floor(1024 * x) for x in v] for k, v in vectors.items()}
    centroids = [points[k] for k in sorted(points, key=lambda k: sha256(f"3:{k}".encode()).hexdigest())[:clusters]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for p in points.values():
            members[nearest(p)[1]].append(p)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    return {k: nearest(p) for k, p in points.items()}, centroids


def _found(spark, rows, dimensions=4, clusters=3, rounds=4):
    points = integer_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=dimensions)
    return cluster_summary(points, fitted_centroids(points, first_centroids(points, clusters=clusters), rounds))


def test_clusters_equal_the_plain_rule(spark):
    rng = random.Random(2)
    vectors = {i: [rng.randint(-9, 9) / 8 + i % 3 for _ in range(4)] for i in range(60)}
    vectors |= {100 + i: vectors[i] for i in range(10)}
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4), (904, [1.0]), (905, [])]
    rows = _found(spark, [(k, v, "clash", "clash") for k, v in [*vectors.items(), *odd]]).collect()
    expected, centroids = _clustered(vectors, 3, 4)
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in rows} == expected
    for r in rows:
        assert r["centroid"] == centroids[r["cluster"]]
        assert r["inertia"] == sum(d for d, _ in expected.values())
        assert r["cluster_inertia"] == sum(d for d, c in expected.values() if c == r["cluster"])


def test_few_repeated_and_huge_vectors(spark):
    rows = _found(spark, [(1, [3e38, -3e38, 0.0, 0.0], "", "")] * 2).collect()
    assert [(r["cluster"], r["distance"], r["centroid"]) for r in rows] == [(0, 0, [LARGEST, -LARGEST, 0, 0])] * 2


@pytest.mark.parametrize("rows", [[], [(1, None, "", "")]])
def test_no_usable_vector_gives_no_row(spark, rows):
    found = _found(spark, rows)
    assert found.count() == 0
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
