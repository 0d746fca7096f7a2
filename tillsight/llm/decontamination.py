"""Benchmark decontamination by spaced seeds.

A mask selects some places of a window of words. Two windows have the same seed if they agree in the
selected words, so a changed word at any other place does not hide a copy. Each shared seed is then
verified by comparing the two texts word by word along it. All work is done by Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import broadcast_if_small, whole_text
from tillsight.session import cut_lineage

# However the changed words lie, if a fifth of them at most are changed, a stretch of 12 to 20 words keeps a seed of
# MASKS and one of 10 or 11 words keeps one of SHORT_MASKS.
MASKS = ("11101111", "110110111", "111110011", "11001010111", "11010101011", "110100001111")
SHORT_MASKS = ("11111", "1101011", "11001101")
LEAST_WORDS, MASKS_FROM = 10, 12
LETTER_BREAK = r"[^\p{L}\p{N}]+"


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), LETTER_BREAK), lambda w: w != "")


def seed(mask: str) -> Column:
    """The seed of the window that starts at ``place``: its chosen words' hashes, each turned by its own number of bits."""
    turned = []
    for k, on in enumerate(mask):
        if on == "1":
            word, bits = F.get("hashes", F.col("place") + k), 5 * k + 1
            turned.append(F.shiftleft(word, bits).bitwiseOR(F.shiftrightunsigned(word, 64 - bits)))
    return reduce(Column.bitwiseXOR, turned)


def seeded(texts: DataFrame, key: str, masks: tuple[str, ...]) -> DataFrame:
    """A row per text, place of a word and mask: ``key``, ``place`` and ``seed``, null where the mask reaches beyond the text.

    The hashes are written once and read for one mask at a time: the code that Spark generates for all masks together is
    too long for the JVM to compile, and then runs eight times as long.
    """
    hashed = cut_lineage(texts.select(key, F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes")))
    places = hashed.select(key, "hashes", F.posexplode("hashes").alias("place", "hash"))
    return reduce(DataFrame.unionByName, [places.select(key, "place", seed(mask).alias("seed")) for mask in masks])


def best_window(equal: Column, span: int) -> Column:
    """The most agreements in any ``span`` adjacent places, as a share of ``span`` or of all places if fewer."""
    size = F.size(equal)
    starts = F.sequence(F.lit(0), F.greatest(size - span, F.lit(0)))
    total = F.transform(starts, lambda i: F.aggregate(F.slice(equal, i + 1, span), F.lit(0), lambda a, x: a + x))
    return F.array_max(total) / F.least(size, F.lit(span))


def contaminated(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8, span: int = 20,
                 id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark passage, even with some words replaced.

    One row per document and item: their ids, ``matched_words`` (words that agree along the best
    alignment) and ``matched_share`` (their share in the best stretch of ``span`` words, or of the whole
    item if shorter), at least ``least_share``. With the default share and span, every such passage is found; with
    lower shares, those that keep a seed. Case and punctuation don't count. Null and empty texts, and items of
    fewer than ten words, match nothing. Repeated documents and items give one row. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc"), whole_text(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), whole_text(item_text_col).alias("text")).distinct()
    length = F.size(words_of(F.col("text")))
    short = items.where(length.between(LEAST_WORDS, MASKS_FROM - 1))
    seeds = seeded(items.where(length >= MASKS_FROM), "item", MASKS).union(seeded(short, "item", SHORT_MASKS))
    wanted = broadcast_if_small(seeds.dropna().withColumnRenamed("place", "item_place").distinct())
    masks = MASKS if short.isEmpty() else MASKS + SHORT_MASKS
    hits = seeded(texts, "doc", masks).join(wanted, "seed").select(
        "doc", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct()

    passages = items.select("item", words_of(F.col("text")).alias("item_words"))
    aligned = texts.join(hits, "doc").select("doc", "item", "shift", words_of(F.col("text")).alias("words")).join(
        broadcast_if_small(passages), "item")
    equal = F.transform("item_words", lambda w, j: F.coalesce(
        F.when(F.col("shift") + j >= 0, F.get("words", F.col("shift") + j)) == w, F.lit(False)).cast("int"))
    scored = aligned.select("doc", "item", equal.alias("equal")).select(
        "doc", "item", F.aggregate("equal", F.lit(0), lambda a, x: a + x).cast("long").alias("matched"),
        best_window(F.col("equal"), span).alias("share"))
    return scored.where(F.col("share") >= least_share).groupBy("doc", "item").agg(
        F.max("matched").alias("matched_words"), F.max("share").alias("matched_share"),
    ).withColumnsRenamed({"doc": id_col, "item": item_col})
