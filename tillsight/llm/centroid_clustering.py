"""K-means over whole-number vectors with dictionaries of subvectors.

Each shard of vectors stores the distinct pairs of neighbouring components once per place, and every vector as the
codes of its pairs; nothing is lost. In each round, a shard works out the exact distance of every distinct
pair to every centroid once, and a vector's distance is the sum of what its codes point to. Only counts and
sums per centroid leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.vectors import integer_vectors, matrix
from tillsight.session import cut_lineage

# Vectors of one shard, so that a code fits two bytes.
SHARD_VECTORS = 1 << 16
SHARD = "ids array<long>, codes binary, pairs binary, starts array<int>"


def encode(vectors: DataFrame, size: int) -> DataFrame:
    """Shards of vectors with ``size`` components: ids, two-byte codes by place, and the distinct pairs of each place."""

    def shard(ids: list[pa.Array], rows: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(rows)
        # Two neighbouring components of four bytes are compared as one integer of eight.
        places = np.pad(values, ((0, 0), (0, size % 2))).astype(np.int32).view(np.int64)
        distinct, codes = zip(*(np.unique(column, return_inverse=True) for column in places.T), strict=True)
        starts = np.cumsum([0, *map(len, distinct)])
        return pa.RecordBatch.from_arrays([
            pa.ListArray.from_arrays([0, len(values)], pa.concat_arrays(ids)), pa.array([np.stack(codes).astype(np.uint16).tobytes()], pa.binary()),
            pa.array([np.concatenate(distinct).tobytes()], pa.binary()), pa.array([starts], pa.list_(pa.int32()))], ["ids", "codes", "pairs", "starts"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, n = [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_VECTORS // 4):
                some = batch.slice(start, SHARD_VECTORS // 4)
                if n + some.num_rows > SHARD_VECTORS:
                    yield shard(ids, rows)
                    ids, rows, n = [], [], 0
                ids.append(some.column(0))
                rows.append(matrix(some.column(1), size))
                n += some.num_rows
        if n:
            yield shard(ids, rows)

    return vectors.select("id", "vector").mapInArrow(shards, SHARD)


@dataclass
class Assigned:
    """A shard's vectors with their nearest centroids."""

    ids: pa.Array
    cluster: np.ndarray
    distance: np.ndarray
    codes: np.ndarray
    pairs: list[np.ndarray]

    def sums(self, k: int) -> np.ndarray:
        """Componentwise sums of each centroid's vectors, from how often it has each code."""
        parts = []
        for codes, pairs in zip(self.codes, self.pairs, strict=True):
            uses = np.bincount(self.cluster * len(pairs) + codes, minlength=k * len(pairs)).reshape(k, -1)
            parts.append(uses @ pairs)
        return np.concatenate(parts, 1)


def assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[Assigned]:
    """Nearest centroid of every vector of the shards, the first of those equally near."""
    goals = np.pad(centroids, ((0, 0), (0, centroids.shape[1] % 2)))
    for batch in batches:
        for row in range(batch.num_rows):
            starts = batch.column(3)[row].values.to_numpy()
            every = np.frombuffer(batch.column(2)[row].as_py(), np.int32).reshape(-1, 2).astype(np.int64)
            codes = np.frombuffer(batch.column(1)[row].as_py(), np.uint16).reshape(len(starts) - 1, -1).astype(np.int64)
            pairs = [every[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
            total = np.zeros((codes.shape[1], len(goals)), np.int64)
            for place, (code, known) in enumerate(zip(codes, pairs, strict=True)):
                gap = known[:, None, :] - goals[None, :, 2 * place:2 * place + 2]
                total += (gap * gap).sum(2)[code]
            cluster = total.argmin(1)
            yield Assigned(batch.column(0)[row].values, cluster, total[np.arange(len(total)), cluster], codes, pairs)


def moved(shards: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the rounded-down mean of its vectors, or as before if it has none."""
    k, size = centroids.shape

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)
        for part in assign(batches, centroids):
            total[:, 0] += np.bincount(part.cluster, minlength=k)
            total[:, 1:] += part.sums(k)[:, :size]
        cluster, at = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster, pa.int32()), pa.array(at, pa.int32()), pa.array(total[cluster, at])], ["cluster", "at", "total"])

    found = shards.mapInArrow(tally, "cluster int, at int, total long").groupBy("cluster", "at").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros((k, size + 1), np.int64)
    total[found.column("cluster").to_numpy(), found.column("at").to_numpy()] = found.column("total").to_numpy()
    used = total[:, 0] > 0
    after = centroids.copy()
    after[used] = total[used, 1:] // total[used, :1]
    return after


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(key.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return np.array([row.vector for row in rows], np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The nearest of ``k`` centroids for every vector of ``size`` components, after so many rounds of k-means.

    One row per vector: its id, ``cluster``, squared ``distance``, ``cluster_inertia`` and ``inertia`` (distances summed
    over its cluster and over all) and ``centroid_sha256``, a digest of the centroid's components. Components count
    as floor(scale * x), so all figures are whole and exact. Vectors that are null, of another size or hold a null or
    non-finite component are left out. Equally near centroids: the smaller number. With fewer vectors than ``k``,
    each starts a centroid. Rows that repeat an id are separate vectors, rows without one keep null, and an
    empty table gives an empty result. Other columns are ignored.
    """
    whole = integer_vectors(vectors.where(F.size(vector_col) == size), scale, id_col, vector_col)
    result = f"`{id_col}` long, cluster int, distance long"
    centroids = first_centroids(whole, k, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], result + ", cluster_inertia long, inertia long, centroid_sha256 string")
    shards = cut_lineage(encode(whole, size))
    for _ in range(rounds):
        centroids = moved(shards, centroids)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in assign(batches, centroids):
            yield pa.RecordBatch.from_arrays([part.ids, pa.array(part.cluster, pa.int32()), pa.array(part.distance)], [id_col, "cluster", "distance"])

    found = cut_lineage(shards.mapInArrow(nearest, result))
    inertia = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = vectors.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), digest[c]) for c, total in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
