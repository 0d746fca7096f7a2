"""The conversation trie against brute force on small invented conversations."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tillsight.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, edge double"


def frame(spark, talks, parts=4):
    """One row per turn of {conv_id: [(role, text), ...]}, in no particular order."""
    rows = [(c, i, role, text, "x", 0.5) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def brute_force(talks):
    nodes = {}
    for c, turns in talks.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append((c, len(turns) == d))
    out = []
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(nodes[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c, last in sorted(members) if last)
        out.append((min(members)[0], len(node), min(nodes[node[:-1]])[0] if node else None, len(members),
                    sum(len(n) == len(node) + 1 for n in below), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def found(spark, talks, conversations=None, **options):
    return sorted(map(tuple, prefix_trie(frame(spark, talks), conversations, **options).collect()), key=repr)


@pytest.mark.parametrize("shard_turns", [10_000, 25, 3])
def test_trie(spark, shard_turns):
    # Invented chat turns: few different ones, so that prefixes are shared; one conversation is common, and one is long.
    rng = random.Random(5)
    turns = [("user", "Hi"), ("user", "Hi there"), ("bot", "Hi"), (None, "é  two\tthree x"), ("user", None), ("us", "erHi")]
    talks = {c: [rng.choice(turns) for _ in range(rng.randrange(1, 6))] for c in range(80)}
    talks |= {c: turns[:3] for c in range(100, 140)}
    talks[-7] = [rng.choice(turns) for _ in range(300)]
    assert found(spark, talks, shard_turns=shard_turns) == brute_force(talks)


def test_conversations_without_turns(spark):
    talks = {1: [("user", "a b")], 2: [], 3: []}
    ids = spark.createDataFrame([(1,), (2,), (3,)], "conv_id long")
    assert found(spark, talks, ids) == brute_force(talks)
    assert found(spark, {}, ids.where("conv_id > 1")) == brute_force({2: [], 3: []})
    assert found(spark, {}) == []


def test_order_of_turns(spark):
    rows = [(1, 2, "u", "c"), (1, None, "u", "a"), (1, 0, "u", "b"), (None, 0, "u", "b"), (2, 5, "u", "a"), (2, 9, "u", "b"), (2, 10, "u", "c")]
    trie = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.depth, r.n_convs) for r in trie) == [(0, 2), (1, 2), (2, 2), (3, 2)]
