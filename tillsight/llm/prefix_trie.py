"""A trie of conversations by their common first turns, for training that computes each shared prefix once.

A conversation becomes one string of bytes, with a fixed number for each turn. Sorted by it, the conversations
below a node of the trie are neighbours. Each range of them is a shard, where a ternary search tree over the shard's
own turn numbers holds the nodes, and one walk from the last node to the first sums up members, leaves and savings. Only
nodes on the edge between shards have members in several; their figures are defined so that they add up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import broadcast_if_small, whole_text
from tillsight.session import cut_lineage

# A turn: the first bytes of its digest, then its number of words.
DIGEST_BYTES, COUNT_BYTES = 16, 4
TURN_BYTES = DIGEST_BYTES + COUNT_BYTES
# Turns of a shard; small tables use smaller shards to keep all cores busy.
SHARD_TURNS, LEAST_TURNS = 500_000, 5_000
FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = ("edge binary, parent_edge binary, conv_id long, depth long, parent_conv_id long, "
         + ", ".join(f"{name} long" for name in FIGURES) + ", ends_sha256 string, ends array<long>")


def sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path): each conversation's turns in order, TURN_BYTES bytes each."""
    role, text = whole_text("role"), whole_text("text")
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST_BYTES)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    rows = turns.select("conv_id", F.struct("turn", F.concat(digest, F.lpad(F.hex(words), 2 * COUNT_BYTES, "0")).alias("code")).alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["step"].dataType).alias("step")))
    steps = F.sort_array(F.collect_list("step"))
    return rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.unhex(F.array_join(F.transform(steps, lambda s: s["code"]), "")).alias("path"))


def common_turns(a: bytes | None, b: bytes | None) -> int:
    """How many first turns two conversations share; -1 if one is missing."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b)) // TURN_BYTES
    return bisect_right(range(n), 0, key=lambda d: a[:TURN_BYTES * (d + 1)] != b[:TURN_BYTES * (d + 1)])


class TernaryTree:
    """Nodes of a trie, numbered from the root 0; the turns that follow a node are a binary tree of nodes."""

    def __init__(self):
        self.turn, self.low, self.high, self.down, self.up, self.depth = [-1], [-1], [-1], [-1], [-1], [0]

    def insert(self, turns: list[int]) -> int:
        """Add a sequence; returns its last node."""
        turn_of, low, high, down = self.turn, self.low, self.high, self.down
        node = 0
        for turn in turns:
            links, link, at = down, node, down[node]
            while at >= 0 and turn_of[at] != turn:
                links, link = (low, at) if turn < turn_of[at] else (high, at)
                at = links[link]
            if at < 0:
                at = links[link] = len(turn_of)
                turn_of.append(turn)
                for column in (low, high, down):
                    column.append(-1)
                self.up.append(node)
                self.depth.append(self.depth[node] + 1)
            node = at
        return node


def median_order(n: int) -> Iterator[int]:
    """The numbers below n, the middle of each range before its halves."""
    ranges = [(0, n)]
    while ranges:
        start, stop = ranges.pop()
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, stop)]


def ids_digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def edge_names(path: bytes, depth: int) -> list[bytes]:
    """A digest for each of the first nodes on a path, from the root to ``depth``."""
    state, names = hashlib.sha256(), []
    for d in range(depth + 1):
        names.append(state.digest())
        state.update(path[TURN_BYTES * d:TURN_BYTES * (d + 1)])
    return names


def shard_nodes(paths: list[bytes], members: list[list[int]], before: bytes | None, after: bytes | None) -> pa.RecordBatch:
    """The trie nodes of one shard, from its different paths in order and the conversations of each.

    ``before`` and ``after`` are the paths next to the shard's. A node that continues there is named by ``edge``: its first shard
    counts it as its parent's child and as existing, and its last shard tells whether it is a leaf.
    """
    codes = np.frombuffer(b"".join(paths), f"V{TURN_BYTES}")
    known, turns = np.unique(codes.view(f"S{TURN_BYTES}"), return_inverse=True)
    words = np.frombuffer(known.tobytes(), np.uint8).reshape(-1, TURN_BYTES)[:, DIGEST_BYTES:].copy().view(">u4").ravel().tolist()
    turns = turns.tolist()
    begin = np.cumsum([0, *(len(p) // TURN_BYTES for p in paths)]).tolist()
    tree = TernaryTree()
    last = [0] * len(paths)
    for i in median_order(len(paths)):
        last[i] = tree.insert(turns[begin[i]:begin[i + 1]])

    size = len(tree.turn)
    edge: list[bytes | None] = [None] * size
    old, open_end = set(), set()
    for at, other, marked in ((0, before, old), (-1, after, open_end)):
        shared = common_turns(paths[at], other)
        node = last[at]
        names = edge_names(paths[at], shared) if shared >= 0 else []
        while node >= 0:
            if tree.depth[node] <= shared:
                edge[node] = names[tree.depth[node]]
                marked.add(node)
            node = tree.up[node]

    count, first, ends = [0] * size, [None] * size, [None] * size
    for node, ids in zip(last, members, strict=True):
        count[node], first[node], ends[node] = len(ids), ids[0], ids
    inner, children, leaves, saved = ([0] * size for _ in range(4))
    for node in range(size - 1, -1, -1):
        leaves[node] += not inner[node] and node not in open_end
        if node:
            parent, is_new = tree.up[node], node not in old
            saved[node] += (count[node] - is_new) * words[tree.turn[node]]
            inner[parent] = 1
            children[parent] += is_new
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            count[parent] += count[node]
            first[parent] = first[node] if first[parent] is None else min(first[parent], first[node])
    parents = [None, *tree.up[1:]]
    return pa.RecordBatch.from_arrays([
        pa.array(edge, pa.binary()), pa.array([None if p is None else edge[p] for p in parents], pa.binary()), pa.array(first, pa.int64()),
        pa.array(tree.depth, pa.int64()), pa.array([None if p is None else first[p] for p in parents], pa.int64()),
        *(pa.array(figure, pa.int64()) for figure in (count, children, leaves, saved)),
        pa.array([None if name else ids_digest(ids or []) for name, ids in zip(edge, ends, strict=True)], pa.string()),
        pa.array([ids if name else None for name, ids in zip(edge, ends, strict=True)], pa.list_(pa.int64()))],
        ["edge", "parent_edge", "conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256", "ends"])


def digests_of_ids(ends: DataFrame) -> DataFrame:
    """(edge, ends_sha256) from (edge, id): a digest of each edge node's ids in order, read as a stream of any length."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge, state = None, None
        for batch in batches:
            names, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            start = 0
            for stop in range(1, len(names) + 1):
                if stop < len(names) and names[stop] == names[start]:
                    continue
                text = ",".join(map(str, ids[start:stop])).encode()
                if names[start] == edge:
                    state.update(b"," + text)
                else:
                    if state:
                        yield pa.RecordBatch.from_pydict({"edge": [edge], "ends_sha256": [state.hexdigest()]})
                    edge, state = names[start], hashlib.sha256(text)
                start = stop
        if state:
            yield pa.RecordBatch.from_pydict({"edge": [edge], "ends_sha256": [state.hexdigest()]})

    return ends.repartition("edge").sortWithinPartitions("edge", "id").mapInArrow(digest, "edge binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per different sequence of first turns, the empty one included, over all conversations.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further ones in conv_id that have no turns.
    A node's members are the conversations that start with its sequence. Columns: ``conv_id``, the smallest member; ``depth``,
    the number of turns; ``parent_conv_id``, that of the node one turn shorter (root: null); ``n_convs`` members;
    ``n_children``; ``n_leaves``, the nodes without children in its subtree; ``saved_tokens``, the words that its subtree saves if
    each node's last turn is computed once instead of once per member; and ``ends_sha256``, a digest of the ids, in order, of
    the members that end there.

    Turns follow their numbers, null first; equal numbers follow in a fixed order of their contents. Null roles and texts
    count as empty. Rows without a conv_id are left out, and without any conversation there is no node. A conversation's
    turns pass through one task, at 20 bytes each. Other columns are ignored.
    """
    count = turns.count()
    cores = turns.sparkSession.sparkContext.defaultParallelism
    shards = max(count // shard_turns, min(cores, count // LEAST_TURNS)) + 1
    # The ranges are found from a sample, so the sequences are read twice.
    ranges = cut_lineage(sequences(turns, conversations)).repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    ranges = cut_lineage(ranges.select("conv_id", "path", F.spark_partition_id().alias("shard")))
    # Two paths per shard.
    edges = sorted(ranges.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).collect())
    beside = {row.shard: (bytes(edges[i - 1].last) if i else None, bytes(edges[i + 1].first) if i + 1 < len(edges) else None)
              for i, row in enumerate(edges)}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, members, shard = [], [], None
        for batch in batches:
            for conv, path, shard in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if paths and paths[-1] == path:
                    members[-1].append(conv)
                else:
                    paths.append(path)
                    members.append([conv])
        if paths:
            yield shard_nodes(paths, members, *beside[shard])

    nodes = cut_lineage(ranges.mapInArrow(build, NODES))
    shared = nodes.where("edge is not null")
    digests = digests_of_ids(shared.select("edge", F.explode("ends").alias("id")))
    merged = cut_lineage(shared.groupBy("edge").agg(
        F.max("parent_edge").alias("parent_edge"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(name).alias(name) for name in FIGURES]).join(digests, "edge", "left"))
    every = merged.withColumn("parent_conv_id", F.lit(None).cast("long")).unionByName(nodes.where("edge is null").drop("edge", "ends"), allowMissingColumns=True)
    parents = broadcast_if_small(merged.select(F.col("edge").alias("parent_edge"), F.col("conv_id").alias("edge_conv_id")))
    return every.join(parents, "parent_edge", "left").select(
        "conv_id", "depth", F.coalesce("edge_conv_id", "parent_conv_id").alias("parent_conv_id"), *FIGURES,
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
