"""Exact, near and substring deduplication against brute force on small invented texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tillsight.llm.exact_dedup import deduplicated, exact_groups
from tillsight.llm.fm_index import repeated_runs
from tillsight.llm.jaccard_join import near_duplicates, rarest, shingle_sets, unmet
from tillsight.llm.substring_dedup import passes, remove_repeats, sieve

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_groups(frame):
    rows = [(1, "Same Text"), (5, "same text"), (3, "other"), (4, None), (9, ""), (6, "É"), (7, "é"),
            (10, "ab" * 9000), (11, "AB" * 9000), (12, "ab" * 8999 + "ac"), (None, "alone"), (3, "other")]
    got = {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size, r.kept) for r in exact_groups(frame(rows), block_bytes=64).collect()}
    groups = {}
    for i, t in rows:
        groups.setdefault(lower(t), []).append(i)
    for i, t in rows:
        same = groups[lower(t)]
        keep = max((x for x in same if x is not None), default=None)
        assert got[i, hashlib.sha256(lower(t).encode()).hexdigest()] == (keep, len(same), i == keep)


def test_exact_deduplication_keeps_one_row_and_all_columns(frame):
    docs = frame([(1, "a"), (2, "A"), (2, "A"), (3, "b"), (4, None), (5, "")])
    left = deduplicated(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 5]


def test_exact_groups_read_the_texts_once_for_digests_and_once_for_blocks(frame, spark):
    docs = frame([(k, f"text {k % 30}") for k in range(60)])
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    groups = exact_groups(docs.mapInArrow(counted, docs.schema))
    assert groups.where("kept").count() == 30
    assert read.value == 2 * 60


def near_groups(rows):
    sets = {}
    for i, t in rows:
        w = WORD.findall(lower(t))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates(frame, prose):
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "One  two"), (5, "one two three four five")]
    base = prose(1, 120).split()
    for k in range(40):
        copy = list(base)
        for j in range(k % 5):
            copy[(k * 37 + j * 29) % 120] = f"new{k}{j}"
        rows.append((100 + k, " ".join(copy)))
    shared = prose(2, 60)
    rows += [(200 + k, f"{shared} {prose(300 + k, 20 + k)}") for k in range(30)]
    rows += [(300 + k, prose(3, 80 + 4 * k)) for k in range(12)]
    rows += [(400 + k, prose(4, 90)) for k in range(25)] + [(500, prose(4, 90) + " more"), (99, prose(4, 90).upper())]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(rows)).collect()}
    assert got == near_groups(rows)


def test_rewritten_copies_are_not_compared_with_a_whole_group(frame, spark, prose):
    base = prose(5, 104).split()
    rows = [(k, " ".join([*base, f"end{k}"])) for k in range(40)]
    rows += [(100 + k, " ".join([*base[:86], *(f"own{k}x{j}" for j in range(19))])) for k in range(40)]
    docs = frame(rows)
    sets = shingle_sets(docs, docs.select(F.col("doc_id").alias("doc")), "doc_id", "text")
    shared = np.unique([x for r in sets.where("doc = 0").collect() for x in r.members]).astype(np.int64).view(np.uint64)
    shared.sort()
    common = spark.sparkContext.broadcast((shared, np.arange(1, len(shared) + 1)))
    group = spark.createDataFrame([(k, 0) for k in range(40)], "node long, component long")
    assert unmet(rarest(sets, common, 80), group, 80).count() == 0


def test_repeated_runs():
    text = np.array([1, 2, 3, 4, 5, 0, 9, 2, 3, 4, 8, 0, 1, 1, 1, 1, 0])
    which, left, right = repeated_runs(text, np.array([0, 6, 12]), np.array([5, 11, 16]), 3)
    covered = {(w, i) for w, a, b in zip(which, left, right, strict=True) for i in range(a, b)}
    assert covered == {(0, 1), (0, 2), (0, 3), (1, 7), (1, 8), (1, 9), (2, 12), (2, 13), (2, 14), (2, 15)}


def test_sieve_lets_all_its_anchors_through(spark):
    rng = np.random.default_rng(1)
    own, others = (rng.integers(-2**63, 2**63, 3000, np.int64) for _ in range(2))
    words = sieve(spark.createDataFrame([(int(x),) for x in own], "anchor long"))
    assert passes(own.view(np.uint64), words).all()
    assert passes(others.view(np.uint64), words).mean() < 0.05
    assert not passes(own.view(np.uint64), sieve(spark.createDataFrame([], "anchor long"))).any()


def test_repeated_passages_are_removed(frame, prose):
    passage, line = prose(1, 50), prose(2, 34)
    rows = [(k, f"{prose(10 + k, 30)} {passage}\n{prose(50 + k, 20)}\t{line}") for k in range(8)]
    rows += [(20, None), (21, ""), (22, "a " * 60), (23, passage + " " + passage), (24, prose(9, 300)), (24, prose(9, 300)),
             (25, passage.upper()), (26, prose(8, 3000)), (None, prose(7, 40))]
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    seen = Counter(tuple(w[j:j + 35]) for _, w in words for j in range(len(w) - 34))
    want = Counter()
    for i, w in words:
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        want[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    assert Counter(tuple(r) for r in remove_repeats(frame(rows)).collect()) == want


def test_empty_tables(frame):
    nothing = frame([])
    for operator in (exact_groups, deduplicated, near_duplicates, remove_repeats):
        assert operator(nothing).collect() == []
