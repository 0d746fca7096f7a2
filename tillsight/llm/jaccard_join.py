"""Near-duplicate join on word shingles with parity sketches.

Every document is the set of its distinct runs of five words. Hashing deals the set into segments, and each
segment keeps the exclusive-or of its members: its parity. One shingle that only one of two documents has
changes one segment at most, so the number of differing segments is a lower bound of the sets' symmetric
difference. Documents similar enough to link differ in at most a quarter of the smaller set, so among one
more segments than that, one must agree (pigeonhole). Documents meet in agreeing segments, per band of
set sizes; a second, fixed sketch discards most false pairs, and the rest are verified on the sets.

Documents with equal sets are one from the start. Where too many documents share a segment for all of them to meet, each
meets those next to it in an order that puts similar ones side by side. Those that are still apart then meet by their
rarest shingles, of which two linked documents must share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components, gathered
from tillsight.llm.texts import broadcast_if_small, whole_text
from tillsight.llm.words import mix, run_hashes, slices, split_words
from tillsight.session import cut_lineage

SHINGLE_WORDS = 5
SKETCH_BITS = 1024
NEIGHBOURS = 8
OFTEN = 4
COMMON = 200_000
# The low bits of a parity hold its document's place in the order of the group.
ORDER_BITS = 16
ORDERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingles(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's distinct shingles, sorted within the row, and where each row begins."""
    words = split_words(column, lower=True)
    counts = words.counts
    each = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(each)])
    row = np.repeat(np.arange(len(column)), each)
    start = words.first[row] + np.arange(len(row)) - begin[row]
    length = np.minimum(counts, size)[row]
    value = run_hashes(words.hash, start, start + length)
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[new], np.searchsorted(row[new], np.arange(len(column) + 1))


def segments(size: np.ndarray) -> np.ndarray:
    """Segments per band of set sizes: powers of two, about one for every two shingles; more for small sets."""
    power = np.floor(np.log2(np.maximum(size, 2) / 1.2)).astype(np.int64)
    return 1 << np.where(power < 6, power + 3, power)


def reduced(how: np.ufunc, value: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Reduce each row's values to one; 0 for rows without any."""
    out = np.zeros(len(begin) - 1, np.uint64)
    some = np.diff(begin) > 0
    if some.any():
        out[some] = how.reduceat(value, begin[:-1][some])
    return out


def in_order(parity: np.ndarray, row: np.ndarray, value: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Put the least hash of the row's shingles into the low bits of its parities.

    Similar sets mostly have the same least hash. Parities take turns with several hash functions, so that similar
    documents which one order separates are side by side in another.
    """
    least = np.stack([mix(reduced(np.minimum, value * odd, begin)) >> np.uint64(64 - ORDER_BITS) for odd in ORDERS])
    group = parity >> np.uint64(ORDER_BITS)
    return (group << np.uint64(ORDER_BITS)) | least[(group % np.uint64(len(ORDERS))).astype(np.int64), row]


def parities(value: np.ndarray, begin: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parities that suffice to meet every similar document, and where each row's begin.

    A row takes part in the band of its own size and in that of its smallest possible partner. Of its
    segments, those with the most shingles that aren't ``common`` (sorted hashes) come first, then the fullest, being
    the least likely to agree by chance. All documents use this same order, so similar ones still meet.
    """
    size = np.diff(begin)
    at = np.searchsorted(common, value)
    own_words = np.append(common, np.uint64(0))[at] != value
    row = np.repeat(np.arange(len(size)), size)
    own, smaller = segments(size), segments(-(-size * 4 // 5))
    found, rows = [], []
    for band, part in ((own, size > 0), (smaller, (size > 0) & (smaller != own))):
        chosen = part[row]
        if not chosen.any():
            continue
        r, v, rare = row[chosen], value[chosen], own_words[chosen]
        segment = ((v >> np.uint64(32)) * band[r].astype(np.uint64)) >> np.uint64(32)
        edge = np.flatnonzero(np.r_[True, (r[1:] != r[:-1]) | (segment[1:] != segment[:-1])])
        parity = mix(np.bitwise_xor.reduceat(v, edge) + band[r[edge]].astype(np.uint64))
        full, rare, owner = np.diff(np.r_[edge, len(v)]), np.add.reduceat(rare.astype(np.int64), edge), r[edge]
        order = np.lexsort((parity, -full, -rare, owner))
        parity, owner = parity[order], owner[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        keep = rank <= size[owner] // 4
        found.append(parity[keep])
        rows.append(owner[keep])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(begin), np.int64)
    owner = np.concatenate(rows)
    order = np.argsort(owner, kind="stable")
    parity, owner = np.concatenate(found)[order], owner[order]
    return in_order(parity, owner, value, begin), np.searchsorted(owner, np.arange(len(begin)))


def sketches(value: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One sketch of SKETCH_BITS bits per row, in which every shingle flips one bit."""
    n = len(begin) - 1
    place = np.repeat(np.arange(n), np.diff(begin)) * SKETCH_BITS + (value % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = (np.bincount(place, minlength=n * SKETCH_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def lists(value: np.ndarray, begin: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(value.view(np.int64)))


def meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of documents that share a parity, from rows sorted by parity, and the parities with too many documents.

    Each document meets the ``NEIGHBOURS`` before it and the first of its group. In larger groups some pairs don't
    meet, so their ``parity`` follows, in rows without a pair.
    """
    parity, doc = np.zeros(0, np.int64), np.zeros(0, np.int64)
    first_parity, first_doc = None, None
    for batch in batches:
        old = len(parity)
        parity = np.concatenate([parity, batch.column(0).to_numpy() >> ORDER_BITS])
        doc = np.concatenate([doc, batch.column(1).to_numpy()])
        left, right = [], []
        for k in range(1, min(NEIGHBOURS, len(doc) - 1) + 1):
            at = np.flatnonzero(parity[k:] == parity[:-k]) + k
            at = at[at >= old]
            left.append(doc[at - k])
            right.append(doc[at])
        opens = np.r_[True, parity[1:] != parity[:-1]]
        head = doc[np.maximum.accumulate(np.where(opens, np.arange(len(doc)), 0))]
        if first_parity is not None:
            head[parity == first_parity] = first_doc
        left.append(head[old:])
        right.append(doc[old:])
        if len(doc):
            first_parity, first_doc = parity[-1], head[-1]
        a, b = np.concatenate(left), np.concatenate(right)
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1)[a != b], axis=0)
        large = np.unique(parity[NEIGHBOURS + 1:][parity[NEIGHBOURS + 1:] == parity[:-NEIGHBOURS - 1]])
        none = [pa.nulls(len(x), pa.int64()) for x in (pairs, large)]
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), none[0]], ["a", "b", "parity"])
        yield pa.RecordBatch.from_arrays([none[1], none[1], pa.array(large)], ["a", "b", "parity"])
        parity, doc = parity[-NEIGHBOURS - 1:], doc[-NEIGHBOURS - 1:]


def common_shingles(docs: DataFrame, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of at most COMMON shingles that many documents have, from counts over all of them, and their ranks.

    The most frequent one has the highest rank. They only set the order of segments and shingles, so which ones they
    are changes the work but not the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(0)):
                value, n = np.unique(shingles(batch.column(0).slice(start, stop - start))[0], return_counts=True)
                often = n >= OFTEN
                yield pa.RecordBatch.from_arrays([pa.array(value[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

    counts = docs.select(whole_text(text_col).alias("text")).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counts.orderBy(F.desc("n"), "shingle").limit(COMMON).select("shingle").toArrow()
    value = found.column(0).to_numpy().view(np.uint64)
    order = np.argsort(value)
    return value[order], len(value) - order


def sketched(docs: DataFrame, id_col: str, text_col: str, common: Broadcast) -> DataFrame:
    """Per row: its id, the size of its set, two hashes that name the set, its parities and its fixed sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                value, begin = shingles(part.column(1))
                flips = pa.array(sketches(value, begin))
                each = pa.array(np.arange(len(begin), dtype=np.int32) * (SKETCH_BITS // 64))
                names = [pa.array(reduced(np.add, mix(value * odd), begin).view(np.int64)) for odd in ORDERS[:2]]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(np.diff(begin)), *names, lists(*parities(value, begin, common.value[0])),
                    pa.ListArray.from_arrays(each, flips)], ["doc", "size", "name", "name2", "parities", "sketch"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), whole_text(text_col).alias("text"))
    return texts.mapInArrow(sketch, "doc long, size long, name long, name2 long, parities array<long>, sketch array<long>")


def shingle_sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The whole sets of the wanted documents: ``doc`` and ``members``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([part.column(0), lists(*shingles(part.column(1)))], ["doc", "members"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), whole_text(text_col).alias("text"))
    return texts.join(broadcast_if_small(wanted), "doc", "left_semi").mapInArrow(collect, "doc long, members array<long>").dropDuplicates(["doc"])


def with_both(pairs: DataFrame, side: DataFrame, *columns: str) -> DataFrame:
    """Add columns of both documents of each pair, with their letter in front."""
    for letter in "ab":
        pairs = pairs.join(side.select(F.col("doc").alias(letter), *(F.col(c).alias(f"{letter}_{c}") for c in columns)), letter)
    return pairs


def similar(common: Column, a: Column, b: Column, percent: int) -> Column:
    return common * 100 >= (a + b - common) * percent


def possible(pairs: DataFrame, sketch: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sketches differ in no more bits than the sets of linked documents can."""
    flips = F.aggregate(F.zip_with("a_sketch", "b_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    both = with_both(pairs, sketch, "size", "sketch").withColumn("most", (F.col("a_size") + F.col("b_size") - flips) / 2)
    return both.where(similar(F.least("most", "a_size", "b_size"), F.col("a_size"), F.col("b_size"), percent)).select("a", "b")


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose whole sets are similar enough."""
    both = with_both(pairs, sets, "members")
    common = F.size(F.array_intersect("a_members", "b_members"))
    return both.where(similar(common, F.size("a_members"), F.size("b_members"), percent)).select("a", "b")


def crossing(pairs: DataFrame, components: DataFrame, count: int) -> DataFrame:
    """Those of ``count`` pairs of documents that aren't in one component yet."""
    for letter in "ab":
        label = components.select(F.col("node").alias(letter), F.col("component").alias(f"{letter}_component"))
        pairs = gathered(pairs.join(label, letter, "left"), count).withColumn(f"{letter}_component", F.coalesce(f"{letter}_component", letter))
    return pairs.where("a_component != b_component").select("a", "b")


def divided(large: DataFrame, components: DataFrame) -> DataFrame:
    """Documents of the large groups that still have several components."""
    labelled = large.join(components.withColumnRenamed("node", "doc"), "doc", "left").select(
        "parity", "doc", F.coalesce("component", "doc").alias("component"))
    several = labelled.groupBy("parity").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return labelled.join(broadcast_if_small(several.select("parity")), "parity", "left_semi").select("doc").distinct()


def rarest(sets: DataFrame, common: Broadcast, percent: int) -> DataFrame:
    """The rarest shingles of each set: so many that any two linked sets share one of them.

    ``left`` counts the shingles from there on, in an order that is the same for all sets. Two sets have no more in
    common than the lesser ``left`` of the first shingle that they share.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, rank = np.append(common.value[0], np.uint64(0)), np.append(common.value[1], 0)
        for batch in batches:
            members = batch.column(1)
            value, size = members.flatten().to_numpy().view(np.uint64), pc.list_value_length(members).to_numpy()
            row = np.repeat(np.arange(len(size)), size)
            at = np.searchsorted(hashes[:-1], value)
            order = np.lexsort((value, np.where(hashes[at] == value, rank[at], 0), row))
            place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            near = place <= (size - -(-size * percent // 100))[row]
            order, place = order[near], place[near]
            of = size[row[order]]
            yield pa.RecordBatch.from_arrays([
                pa.array(value[order].view(np.int64)), batch.column(0).take(pa.array(row[order])), pa.array(of, pa.int64()),
                pa.array(of - place, pa.int64())], ["shingle", "doc", "size", "left"])

    return sets.select("doc", "members").mapInArrow(choose, "shingle long, doc long, size long, left long")


def unmet(members: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents of similar size that share a ``shingle`` but lie in different components.

    One side lies outside the largest component of those with the shingle, so that groups of copies give no pairs. Nor do
    documents with so many rarer shingles of their own that what is ``left`` can't link them to any set with the shingle.
    """
    everyone = cut_lineage(members.join(components.withColumnRenamed("node", "doc"), "doc", "left").select(
        "shingle", "doc", "size", "left", F.coalesce("component", "doc").alias("component")))
    smallest = everyone.groupBy("shingle").agg(F.min("size").alias("least"), F.count("*").alias("docs")).where("docs > 1")
    labelled = cut_lineage(everyone.join(smallest, "shingle").where(similar(F.col("left"), F.col("size"), F.col("least"), percent))
                           .select("shingle", "doc", "size", "left", "component"))
    counts = labelled.groupBy("shingle", "component").count()
    main = counts.groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("n"))
    mixed = labelled.join(main.where("n > 1"), "shingle")
    outside = mixed.where("component != main").select(
        "shingle", F.col("doc").alias("x"), F.col("size").alias("x_size"), F.col("left").alias("x_left"), F.col("component").alias("x_component"))
    near = similar(F.least("left", "x_left"), F.col("size"), F.col("x_size"), percent)
    met = outside.join(mixed, "shingle").where(near & (F.col("component") != F.col("x_component")))
    return met.select(F.least("x", "doc").alias("a"), F.greatest("x", "doc").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``percent`` or more.

    One row per document: its id (an integer), ``n_shingles`` (the size of its set) and ``component_id``, the
    smallest id that links can reach from it. A-Z are lower-cased. A text of fewer than five words is one
    shingle; null, empty and blank texts have none and link with nothing. Rows that repeat an id and its text
    are one document, in as many rows; rows without an id link with nothing. ``percent`` is 80 or more, as the
    sketches are made for that. Other columns are ignored.
    """
    if percent < 80:
        raise ValueError("the sketches find similarities of 80 percent or more")
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, text_col))
    rows = cut_lineage(sketched(docs, id_col, text_col, common))
    # Of documents with equal sets, the one with the smallest id stands for all.
    same = ["size", "name", "name2"]
    alike = cut_lineage(rows.where("doc is not null and size > 0").groupBy(*same).agg(F.min("doc").alias("doc")))
    own = rows.join(broadcast_if_small(alike.select("doc")), "doc", "left_semi")
    members = own.select(F.explode("parities").alias("parity"), "doc")
    group = F.shiftright("parity", ORDER_BITS)
    ordered = members.repartition(group).sortWithinPartitions("parity", "doc")
    met = cut_lineage(ordered.mapInArrow(meeting, "a long, b long, parity long").distinct())
    sketch = own.select("doc", "size", "sketch").dropDuplicates(["doc"])
    pairs = cut_lineage(possible(met.where("a is not null").select("a", "b"), sketch, percent))
    large = cut_lineage(members.select(group.alias("parity"), "doc").join(broadcast_if_small(met.where("parity is not null").select("parity")), "parity"))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc")).union(large.select("doc")).distinct()
    sets = cut_lineage(shingle_sets(docs, wanted, id_col, text_col))

    # Each document tries one partner at a time, in another component, until fewer pairs across components are left than documents.
    tried, n_sets, n_pairs = None, sets.count(), pairs.count()
    pairs = gathered(pairs, n_pairs)
    components = sets.select(F.col("doc").alias("node"), F.col("doc").alias("component")).limit(0)
    while True:
        left = pairs if tried is None else gathered(pairs.join(tried, ["a", "b"], "left_anti"), n_pairs)
        across = cut_lineage(crossing(left, components, n_pairs))
        one = gathered(across.groupBy("b").agg(F.min_by("a", F.xxhash64("a", "b")).alias("a")), n_pairs).select("a", "b")
        chosen = cut_lineage(one) if across.count() > n_sets else across
        components = cut_lineage(gathered(connected_components(components.union(linked(chosen, sets, percent)).toDF("a", "b")), 2 * n_sets))
        if chosen is across:
            break
        tried = chosen if tried is None else tried.union(chosen)
    apart = sets.join(broadcast_if_small(divided(large, components)), "doc", "left_semi")
    rest = possible(unmet(rarest(apart, common, percent), components, percent), sketch, percent)
    whole = connected_components(components.union(linked(rest, sets, percent)).toDF("a", "b"))
    final = alike.join(whole.withColumnRenamed("node", "doc"), "doc", "left").select(
        *same, F.coalesce("component", "doc").alias("component"))
    return rows.select("doc", *same).join(broadcast_if_small(final), same, "left").select(
        F.col("doc").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id"))
