"""Exact vector search and clustering against brute force on small invented vectors."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from tillsight.llm.centroid_clustering import cluster_vectors
from tillsight.llm.topk_search import top_k

# Extra columns whose names the operators also use for their own results.
SCHEMA = "vec_id long, embedding array<float>, id string, cluster string, score double"


def invented(seed, n, size=8):
    """Vectors with copies, ties, nulls and other odd members, made up for the test."""
    rng = random.Random(seed)
    rows = [(i, [rng.randrange(-40, 40) / 64 for _ in range(size)]) for i in range(n)]
    rows += [(n + i, list(rows[7][1])) for i in range(n // 3)]
    odd = [None, [], [None] * size, [math.nan] + [0.0] * (size - 1), [math.inf] * size, [0.0] * size, [1e-30] * size, [-1e-30] * size]
    return rows + [(2 * n + i, vector) for i, vector in enumerate(odd)]


def frame(spark, rows, parts=3):
    return spark.createDataFrame([(i, v, "x", None, 0.5) for i, v in rows], SCHEMA).repartition(parts)


def whole(rows):
    return [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]


def best(rows, queries, k):
    out = []
    for q, a in whole(queries):
        scores = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in whole(rows) if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_queries", [1000, 9])
def test_search_finds_the_best_vectors(spark, block_queries):
    rows = invented(1, 120)
    queries = [r for r in rows if r[0] % 4 == 0]
    got = top_k(frame(spark, rows), frame(spark, queries), block_queries=block_queries)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == best(rows, queries, 5)


def test_search_of_few_vectors_of_different_sizes(spark):
    rows = [(1, [0.5, 0.25, 1.0]), (2, [0.5]), (3, [-1.0, 2.0]), (None, [1.0])]
    got = top_k(frame(spark, rows), frame(spark, rows))
    assert sorted(map(tuple, got.collect())) == best(rows[:3], rows[:3], 5)
    assert top_k(frame(spark, rows), frame(spark, [])).count() == 0
    assert top_k(frame(spark, []), frame(spark, rows)).count() == 0


def test_components_too_large_to_be_exact_are_refused(spark):
    with pytest.raises(Exception, match="beyond"):
        top_k(frame(spark, [(1, [1e20]), (2, [1.0])]), frame(spark, [(2, [1.0])])).collect()


def clustered(rows, k, rounds, size):
    kept = [(i, v) for i, v in whole(rows) if len(v) == size]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, members in groups.items():
            centroids[j] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = [sum(d for _, d, j in found if j == c) for c in range(len(centroids))]
    return sorted((i, j, d, inertia[j], sum(inertia), hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()) for i, d, j in found)


@pytest.mark.parametrize(("n", "size"), [(150, 8), (5, 8), (60, 3)])
def test_clusters(spark, n, size):
    rows = invented(n, n, size) if n > 7 else invented(3, 9, size)[:n]
    got = cluster_vectors(frame(spark, rows), k=12, rounds=4, size=size)
    assert sorted(map(tuple, got.collect())) == clustered(rows, 12, 4, size)


def test_no_vector_to_cluster(spark):
    assert cluster_vectors(frame(spark, [(1, None), (2, [1.0])])).collect() == []
