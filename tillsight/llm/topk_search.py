"""Exact search for the most similar vectors with a uniform threshold, in three phases.

A score is the sum of two parts, one for each half of the components. First, every task lists its best
vectors by each part; the k-th best sum among all that are listed is a safe cutoff for the query. Second, the
cutoff is broadcast: a sum that reaches it has a part that reaches half of it, so the entries with such a part
suffice. Third, the missing parts of those entries are added, and the k best sums remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.vectors import integer_vectors, matrix
from tillsight.session import cut_lineage

# Queries searched in one pass over the vectors; they are broadcast.
BLOCK_QUERIES = 50_000
# Queries and vectors whose scores a task holds at once.
TILE_QUERIES, TILE_VECTORS = 1_000, 2_000
MOST_HITS = 1_000_000
PARTS = 2


class Queries:
    """The queries of one block, by ascending id."""

    def __init__(self, table: pa.Table):
        ids = table.column("id").to_numpy()
        order = np.argsort(ids)
        lists = table.column("vector").combine_chunks()
        self.ids = ids[order]
        self.width = max((len(v) for v in lists), default=0)
        self.vectors = matrix(lists, self.width)[order].astype(np.float64)

    def tiles(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        """For some queries and vectors at a time: the first query, the vectors' ids, and both parts of all scores.

        The score of a query's own vector is minus infinity.
        """
        for start in range(0, batch.num_rows, TILE_VECTORS):
            some = batch.slice(start, TILE_VECTORS)
            ids, vectors = some.column(0).to_numpy(), matrix(some.column(1), self.width).astype(np.float64)
            own = np.searchsorted(self.ids, ids)
            is_query = self.ids[np.minimum(own, len(self.ids) - 1)] == ids
            for first in range(0, len(self.ids), TILE_QUERIES):
                asked = self.vectors[first:first + TILE_QUERIES]
                parts = [a @ b.T for a, b in zip(np.array_split(asked, PARTS, 1), np.array_split(vectors, PARTS, 1), strict=True)]
                here = np.flatnonzero(is_query & (own >= first) & (own < first + TILE_QUERIES))
                for part in parts:
                    part[own[here] - first, here] = -np.inf
                yield first, ids, parts


def listed_sums(parts: list[np.ndarray], k: int) -> np.ndarray:
    """Per query, the sums of the vectors that are among the k best by some part; minus infinity where listed before."""
    k = min(k, parts[0].shape[1])
    best = [np.argpartition(-part, k - 1, 1)[:, :k] for part in parts]
    sums = [np.take_along_axis(sum(parts), at, 1) for at in best]
    for i in range(1, len(best)):
        for before in best[:i]:
            sums[i][(best[i][:, :, None] == before[:, None, :]).any(2)] = -np.inf
    return np.concatenate(sums, 1)


def cutoffs(vectors: DataFrame, queries: Queries, shared, k: int) -> np.ndarray:
    """First phase: for each query, a score that at least k vectors reach, or minus infinity if there are fewer."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        best = np.full((len(asked.ids), k), -np.inf)
        for batch in batches:
            for first, _, parts in asked.tiles(batch):
                rows = slice(first, first + len(parts[0]))
                best[rows] = -np.partition(-np.concatenate([best[rows], listed_sums(parts, k)], 1), k - 1, 1)[:, :k]
        query, at = np.nonzero(best > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(best[query, at])], ["query", "score"])

    lists = vectors.mapInArrow(gather, "query int, score double").groupBy("query").agg(F.sort_array(F.collect_list("score"), False).alias("scores"))
    found = lists.where(F.size("scores") >= k).select("query", F.element_at("scores", k).alias("cutoff")).toArrow()
    out = np.full(len(queries.ids), -np.inf)
    out[found.column("query").to_numpy()] = found.column("cutoff").to_numpy()
    return out


def best_of(hits: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The k highest scores of each query among (query, score, id), smaller ids first where they tie."""
    query, score, ids = (np.concatenate(column) for column in zip(*hits, strict=True))
    order = np.lexsort((ids, -score, query))
    query, score, ids = query[order], score[order], ids[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return query[keep], score[keep], ids[keep]


def search_block(vectors: DataFrame, block: DataFrame, k: int) -> DataFrame:
    """The k best vectors of each query of a block that is small enough to broadcast."""
    queries = Queries(block.toArrow())
    context = vectors.sparkSession.sparkContext
    shared = context.broadcast(queries)
    limits = context.broadcast(cutoffs(vectors, queries, shared, k))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, least = shared.value, limits.value
        hits = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
        waiting = 0
        for batch in batches:
            for first, ids, parts in asked.tiles(batch):
                limit = least[first:first + len(parts[0])]
                enough = np.logical_or.reduce([part >= limit[:, None] / PARTS for part in parts])
                query, at = np.nonzero(enough)
                score = sum(part[query, at] for part in parts)
                keep = (score >= limit[query]) & (score > -np.inf)
                hits.append((query[keep] + first, score[keep], ids[at[keep]]))
                waiting += int(keep.sum())
                if waiting > MOST_HITS:
                    hits, waiting = [best_of(hits, k)], 0
        query, score, ids = best_of(hits, k)
        yield pa.RecordBatch.from_arrays([pa.array(asked.ids[query]), pa.array(ids), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])

    found = vectors.mapInArrow(collect, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = cut_lineage(found.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= k))
    shared.unpersist()
    limits.unpersist()
    return best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
          block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The k vectors with the highest inner product with each query, never the query's own: (query_id, rank, vec_id, score).

    Both tables have the columns ``id_col`` and ``vector_col``; others are ignored. Components count as
    floor(scale * x), so scores are whole and exact. Vectors that are null or hold a null or non-finite component take
    no part, as queries or as results. Ties go to the smaller id. A shorter vector counts as ending in zeros. A query
    has fewer results if there are fewer vectors. Rows that repeat an id are separate results, but one query, with
    the smallest of their vectors. Rows without an id take no part, and empty tables give an empty result.
    """
    whole = integer_vectors(vectors.where(F.col(id_col).isNotNull()), scale, id_col, vector_col)
    asked = cut_lineage(integer_vectors(queries.where(F.col(id_col).isNotNull()), scale, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector")))
    blocks = -(-asked.count() // block_queries)
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for number in range(blocks):
        found = found.unionByName(search_block(whole, asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number), k))
    return found
