"""Removal of passages that occur more than once in a corpus, by an FM-index per shard.

Every window of consecutive words has an anchor: the short run of words in it with the smallest hash. Equal windows have
equal anchors, so windows whose anchor occurs once need no search. The others go to shards by their anchor, as
segments of adjacent windows. A shard keeps each different segment once, indexes them all, and finds by
backward search which stretches occur elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.fm_index import repeated_runs
from tillsight.llm.texts import broadcast_if_small, whole_text
from tillsight.llm.words import Words, run_hashes, slices, split_words, window_hashes
from tillsight.session import cut_lineage

ANCHOR_WORDS = 8
SHARD_WORDS = 1_000_000
WORD_BYTES = 6
MOST_BROADCAST = 10_000_000
# A sieve has up to this many 64-bit words (32 MB).
MOST_SIEVE = 1 << 22


def anchored(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments of adjacent windows with one anchor: the anchor's hash, the first window's place and how many there are."""
    seeds = window_hashes(words.hash, min(ANCHOR_WORDS, size))
    span = size - min(ANCHOR_WORDS, size) + 1
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    # The least seed of each window, by windows of twice the length in every turn; of equal seeds the first counts.
    least, at, width = seeds, np.arange(len(seeds)), 1
    while width < span:
        step = min(width, span - width)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least, width = np.where(later, least[step:], least[:-step]), width + step
    rows = words.rows()
    whole = rows[:n] == rows[size - 1:]
    opens = np.flatnonzero(whole & np.r_[True, (at[1:n] != at[:n - 1]) | ~whole[:-1]])
    closes = np.flatnonzero(whole & np.r_[(at[1:n] != at[:n - 1]) | ~whole[1:], True])
    return least[opens], opens, closes - opens + 1


def shared_anchors(texts: DataFrame, size: int) -> DataFrame:
    """The anchors of more than one segment, in a column ``anchor``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(0)):
                anchor, n = np.unique(anchored(split_words(batch.column(0).slice(start, stop - start)), size)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(n)], ["anchor", "n"])

    every = texts.select("text").mapInArrow(find, "anchor long, n long")
    return every.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")


def sieve(anchors: DataFrame) -> np.ndarray:
    """A Bloom filter of anchors: each sets two bits of one word.

    It grows with the number of anchors up to MOST_SIEVE words. Beyond that it lets more of the others through, which
    costs work but changes no result.
    """
    n = 1 << min(max(anchors.count() // 4, 1).bit_length(), MOST_SIEVE.bit_length() - 1)
    bit = "shiftleft(1L, cast(shiftright(anchor, {}) & 63 as int))"
    words = anchors.groupBy(F.col("anchor").bitwiseAND(F.lit(n - 1)).alias("word")).agg(
        F.bit_or(F.expr(f"{bit.format(22)} | {bit.format(28)}")).alias("bits")).toArrow()
    out = np.zeros(n, np.uint64)
    out[words.column(0).to_numpy()] = words.column(1).to_numpy().view(np.uint64)
    return out


def passes(anchor: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which anchors the sieve lets through."""
    found, one = words[(anchor & np.uint64(len(words) - 1)).astype(np.int64)], np.uint64(1)
    return (found >> (anchor >> np.uint64(22) & np.uint64(63)) & found >> (anchor >> np.uint64(28) & np.uint64(63)) & one) == one


def segments(texts: DataFrame, size: int, shared: Broadcast, with_words: bool) -> DataFrame:
    """The segments whose anchors pass the sieve ``shared``, with a hash of all their words as ``name``.

    ``first`` is the place of a segment's first word in its text. ``run`` has the first WORD_BYTES bytes of each word's
    hash, or is null unless ``with_words``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(2)):
                part = batch.slice(start, stop - start)
                words = split_words(part.column(2))
                anchor, at, n = anchored(words, size)
                keep = passes(anchor, shared.value)
                anchor, at, end = anchor[keep], at[keep], (at + n + size - 1)[keep]
                row = words.rows()[at]
                runs = pa.nulls(len(at), pa.binary())
                if with_words:
                    raw = words.hash.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES].tobytes()
                    runs = pa.array([raw[WORD_BYTES * i:WORD_BYTES * j] for i, j in zip(at.tolist(), end.tolist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.array(anchor.view(np.int64)),
                    pa.array(run_hashes(words.hash, at, end).view(np.int64)), pa.array(at - words.first[row], pa.int32()), runs],
                    ["doc", "sum", "anchor", "name", "first", "run"])

    kind = texts.schema["doc"].dataType.simpleString()
    return texts.select("doc", "sum", "text").mapInArrow(
        cut, f"doc {kind}, sum long, anchor long, name long, first int, run binary")


def shard_repeats(size: int):
    """A function that indexes a partition of different segments and yields the stretches of each that repeat."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        anchor, name, uses = (np.concatenate([b.column(k).to_numpy() for b in parts]) for k in range(3))
        length = np.concatenate([pc.binary_length(b.column(3)).to_numpy() for b in parts]).astype(np.int64) // WORD_BYTES
        raw = np.frombuffer(b"".join(x for b in parts for x in b.column(3).to_pylist()), np.uint8).reshape(-1, WORD_BYTES)
        hashes = np.zeros((len(raw), 8), np.uint8)
        hashes[:, :WORD_BYTES] = raw
        begin = np.cumsum(length + 1) - length - 1
        text = np.zeros(len(raw) + len(length), np.int64)
        within = np.ones(len(text), bool)
        within[begin + length] = False
        text[within] = np.unique(hashes.view(np.uint64).ravel(), return_inverse=True)[1] + 1
        # A segment that occurs twice repeats as a whole; the others are searched for.
        once = np.flatnonzero(uses == 1)
        which, left, right = repeated_runs(text, begin[once], (begin + length)[once], size)
        which, twice = once[which], np.flatnonzero(uses > 1)
        left, right = left - begin[which], right - begin[which]
        at = np.r_[which, twice]
        yield pa.RecordBatch.from_arrays([
            pa.array(anchor[at]), pa.array(name[at]), pa.array(np.r_[left, np.zeros(len(twice), np.int64)], pa.int32()),
            pa.array(np.r_[right, length[twice]], pa.int32())], ["anchor", "name", "left", "right"])

    return search


def with_list(texts: DataFrame, lists: DataFrame, name: str) -> DataFrame:
    """Add each text's list of integers, or null; the lists are broadcast if counting shows that they are small."""
    total = lists.agg(F.sum(F.size(name) + 8)).first()[0] or 0
    side = lists.select(F.col("doc").alias("own_doc"), F.col("sum").alias("own_sum"), name)
    same = F.col("doc").eqNullSafe(F.col("own_doc")) & (F.col("sum") == F.col("own_sum"))
    return texts.join(F.broadcast(side) if total <= MOST_BROADCAST else side, same, "left").select("doc", "sum", "text", name)


def repeated_passages(texts: DataFrame, size: int, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Per text with any, its repeated stretches: from ``doc``, ``sum``, ``text`` to ``doc``, ``sum``, ``spans`` (places of words)."""
    # The texts stay where they are: only segments with a shared anchor leave them.
    shared = texts.sparkSession.sparkContext.broadcast(sieve(cut_lineage(shared_anchors(texts, size))))
    found = cut_lineage(segments(texts, size, shared, with_words=False).drop("run"))
    # Equal segments are one row from here on, so a passage with many copies is no larger than one with two.
    different = segments(texts, size, shared, with_words=True).groupBy("anchor", "name").agg(F.count("*").alias("uses"), F.first("run").alias("run"))
    shards = different.select("anchor", "name", "uses", "run").repartition(found.count() * size // shard_words + 1, "anchor")
    repeats = cut_lineage(shards.mapInArrow(shard_repeats(size), "anchor long, name long, left int, right int"))
    placed = found.select("doc", "sum", "anchor", "name", "first").join(broadcast_if_small(repeats), ["anchor", "name"])
    # Both ends of a span in one integer.
    span = F.shiftleft((F.col("first") + F.col("left")).cast("long"), 32) + F.col("first") + F.col("right")
    return placed.groupBy("doc", "sum").agg(F.collect_set(span).alias("spans"))


def remove_repeats(docs: DataFrame, size: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that a repeated window of ``size`` consecutive words covers.

    One row per row of ``docs``: its id, ``n_words``, ``n_removed`` and ``kept_text``, the other words joined by single
    spaces. Words are what white space separates, unchanged. A window repeats if its words also start anywhere
    else in the corpus, the same text included; all copies go, the first too. Null counts as the empty text. Rows
    that repeat an id and its text are copies of each other. Other columns are ignored.
    """
    text = whole_text(text_col)
    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("sum"), text.alias("text"))
    spans = cut_lineage(repeated_passages(texts, size))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                words = split_words(part.column(1))
                edge = np.zeros(len(words.start) + 1, np.int64)
                found = part.column(2)
                length = pc.fill_null(pc.list_value_length(found), 0).to_numpy(zero_copy_only=False)
                span, begin = found.flatten().to_numpy(), np.repeat(words.first[:-1], length)
                np.add.at(edge, begin + (span >> 32), 1)
                np.add.at(edge, begin + (span & 0xFFFFFFFF), -1)
                keep = np.cumsum(edge)[:-1] == 0
                raw, kept = words.data.tobytes(), []
                for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                    at = np.flatnonzero(keep[a:b]) + a
                    kept.append(b" ".join([raw[i:j] for i, j in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)]).decode())
                removed = np.r_[0, np.cumsum(~keep)]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(words.counts, pa.int64()), pa.array(removed[words.first[1:]] - removed[words.first[:-1]], pa.int64()),
                    pa.array(kept)], [id_col, "n_words", "n_removed", "kept_text"])

    joined = with_list(texts, spans, "spans").select("doc", "text", "spans")
    return joined.mapInArrow(drop, f"`{id_col}` {texts.schema['doc'].dataType.simpleString()}, n_words long, n_removed long, kept_text string")
