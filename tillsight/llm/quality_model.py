"""Text quality by the perplexity of an interpolated modified Kneser-Ney model of word pairs.

The model is a set of count tables over all trusted texts, and grows with them. Scoring joins the word pairs
of every document to these tables. A document is rejected if its perplexity is above nearly all of
the trusted texts of its language that were kept out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import broadcast_if_small, whole_text
from tillsight.llm.words import slices, split_words
from tillsight.session import cut_lineage

START = 0


def word_pairs(texts: DataFrame) -> DataFrame:
    """How often each word follows another: from ``doc`` and ``text`` to ``doc``, ``before``, ``word`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                words = split_words(part.column(1))
                word, row = words.hash.view(np.int64), words.rows()
                before = np.r_[np.int64(START), word[:-1]]
                before[np.diff(row, prepend=-1) != 0] = START
                order = np.lexsort((word, before, row))
                word, before, row = word[order], before[order], row[order]
                new = np.ones(len(word), bool)
                new[1:] = (np.diff(word) != 0) | (np.diff(before) != 0) | (np.diff(row) != 0)
                at = np.flatnonzero(new)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(row[at])), pa.array(before[at]), pa.array(word[at]),
                    pa.array(np.diff(np.r_[at, len(word)]).astype(np.int32))], ["doc", "before", "word", "n"])

    kind = texts.schema["doc"].dataType.simpleString()
    return texts.select("doc", "text").mapInArrow(count, f"doc {kind}, before long, word long, n int")


def discounts(counts: DataFrame, column: str) -> list[float]:
    """What to take off counts of one, two, and three or more, from how many counts have each size."""
    n1, n2, n3, n4 = counts.agg(*(F.count_if(F.col(column) == k) for k in (1, 2, 3, 4))).first()
    if not (n1 and n2 and n3):
        return [0.5, 0.5, 0.5]
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.05), k - 0.05) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]


def taken(count: Column | str, off: list[float]) -> Column:
    """The discount of a count."""
    count = F.col(count) if isinstance(count, str) else count
    return F.when(count == 1, off[0]).when(count == 2, off[1]).otherwise(off[2])


def count_tables(texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, float]:
    """The model: the discounted share of each pair, what each first word leaves to others, and each word's own share.

    The last value is the share of a word that the trusted texts don't have.
    """
    pairs = cut_lineage(word_pairs(texts).groupBy("before", "word").agg(F.sum("n").alias("count")))
    words = cut_lineage(pairs.groupBy("word").agg(F.count("*").alias("kinds")))
    off, word_off = discounts(pairs, "count"), discounts(words, "kinds")
    total, size, left = words.agg(F.sum("kinds"), F.count("*"), F.sum(taken("kinds", word_off))).first()
    unknown = (left or 1) / (total or 1) / ((size or 0) + 1)
    first = pairs.groupBy("before").agg(F.sum("count").alias("uses"), F.sum(taken("count", off)).alias("left"))
    firsts = cut_lineage(first.select("before", "uses", (F.col("left") / F.col("uses")).alias("rest")))
    own = words.select("word", ((F.col("kinds") - taken("kinds", word_off)) / float(total or 1) + unknown).alias("own"))
    return pairs.select("before", "word", (F.col("count") - taken("count", off)).alias("above")), firsts, own, unknown


def perplexities(texts: DataFrame, model: tuple[DataFrame, DataFrame, DataFrame, float]) -> DataFrame:
    """``doc``, ``n_words`` and ``perplexity`` of every document with words."""
    pairs, firsts, own, unknown = model
    joined = word_pairs(texts).join(broadcast_if_small(firsts), "before", "left").join(
        broadcast_if_small(own), "word", "left").join(broadcast_if_small(pairs), ["before", "word"], "left")
    chance = F.coalesce(F.col("above") / F.col("uses"), F.lit(0.0)) + F.coalesce("rest", F.lit(1.0)) * F.coalesce("own", F.lit(unknown))
    return joined.groupBy("doc").agg(
        F.sum("n").alias("n_words"), F.exp(-F.sum(F.col("n") * F.log(chance)) / F.sum("n")).alias("perplexity"))


def quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, id_col: str = "doc_id",
            text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether it is kept.

    ``trusted`` lists ids. Three quarters of them, by a hash of the id, train the model; the rest set
    each language's limit, the given ``quantile`` of their perplexities. One row per id: ``n_words``,
    ``perplexity``, ``limit`` and ``kept``. Texts without words have no perplexity and are kept, as are those
    of languages without a limit. A null language is a language of its own. Rows that repeat an id count as
    one longer document. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc"), whole_text(text_col).alias("text"))
    chosen = trusted.select(F.col(id_col).alias("doc")).dropna().distinct()
    apart = F.pmod(F.xxhash64("doc"), F.lit(4)) == 0
    model = count_tables(texts.join(broadcast_if_small(chosen.where(~apart)), "doc", "left_semi"))
    scores = cut_lineage(perplexities(texts, model))
    languages = docs.groupBy(F.col(id_col).alias("own")).agg(F.coalesce(F.min(lang_col), F.lit("")).alias("lang"))
    known = cut_lineage(languages.join(scores, F.col("own").eqNullSafe(F.col("doc")), "left").select(
        F.col("own").alias("doc"), "lang", F.coalesce("n_words", F.lit(0)).alias("n_words"), "perplexity"))
    limits = known.join(broadcast_if_small(chosen.where(apart)), "doc", "left_semi").groupBy("lang").agg(
        F.percentile_approx("perplexity", quantile, 10_000).alias("limit"))
    return known.join(broadcast_if_small(limits), "lang", "left").select(
        F.col("doc").alias(id_col), "lang", "n_words", "perplexity", "limit",
        F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)).alias("kept"))
