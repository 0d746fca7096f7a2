"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import cut_lineage

ROWS_A_TASK = 250_000


def gathered(rows: DataFrame, count: int) -> DataFrame:
    """Rows of a few numbers each in no more tasks than ``count`` of them need.

    Rounds over few rows otherwise write one tiny file per partition at every shuffle, which adds up to more than the data.
    """
    return rows.coalesce(1 + count // ROWS_A_TASK)


def fingerprint(links: DataFrame) -> tuple:
    """A digest of a set of links that doesn't depend on their order."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to")), F.bit_xor(F.xxhash64("to", "node"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node can reach: columns ``a`` and ``b`` to ``node`` and ``component``.

    Every round links each node's neighbours to the smallest of them and then shortens the chains, so that a
    path of length n takes about log n rounds. No round needs a node's neighbours together in one task.
    """
    links = cut_lineage(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                        .where("node != to").distinct())
    before = fingerprint(links)
    while True:
        size = 2 * before[0]
        links = gathered(links, size)
        both = links.union(links.select(F.col("to"), F.col("node"))).toDF("node", "to")
        least = gathered(both.groupBy("node").agg(F.min("to").alias("low")), size).select("node", F.least("low", "node").alias("low"))
        # Every larger neighbour, then the node itself, moves to the smallest one.
        moved = gathered(both.join(least, "node"), size).where("to > low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        own = least.where("low < node").select("node", F.col("low").alias("to"))
        large = gathered(moved.union(own).where("node != to").distinct(), size)
        root = gathered(large.groupBy("node").agg(F.min("to").alias("low")), size)
        small = gathered(large.join(root, "node"), size).select(F.when(F.col("to") == F.col("low"), F.col("node")).otherwise(F.col("to")).alias("node"),
                                                F.col("low").alias("to"))
        after = cut_lineage(gathered(small.where("node != to").distinct(), size))
        now = fingerprint(after)
        if now == before:
            break
        links, before = after, now
    return after.select("node", F.col("to").alias("component")).union(
        after.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
