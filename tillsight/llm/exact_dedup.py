"""Exact deduplication by naming: equal texts end with the same integer, others never do.

Texts are cut into blocks of fixed size. Sorting the distinct blocks gives each an integer name. Then
adjacent names are paired and the distinct pairs named in the same way, until one name is left per text.
Only texts whose digest occurs twice take part, since any other text has no copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import broadcast_if_small, lower_ascii, whole_text
from tillsight.session import cut_lineage

BLOCK_BYTES = 16_384


def named(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Replace ``keys`` by one integer ``name``, the same for equal keys and in their sort order."""
    ordered = rows.select(*keys).distinct().repartitionByRange(*keys).sortWithinPartitions(*keys)
    names = cut_lineage(ordered.select(*keys, F.monotonically_increasing_id().alias(name)))
    return rows.join(names, keys).drop(*keys)


def text_names(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One integer per text: from columns ``id``, ``digest``, ``text`` to ``id``, ``digest``, ``name``."""
    data = texts.select("id", "digest", F.col("text").cast("binary").alias("data"))
    starts = F.sequence(F.lit(0), F.floor(F.greatest(F.length("data") - 1, F.lit(0)) / block_bytes).cast("int"))
    # Written once, though blocks are sampled, named and joined: the texts behind them aren't shuffled for each.
    blocks = cut_lineage(data.select("id", "digest", "data", F.explode(starts).alias("place")).select(
        "id", "digest", "place", F.substring("data", F.col("place") * block_bytes + 1, F.lit(block_bytes)).alias("block")))
    level = cut_lineage(named(blocks, ["block"], "name"))
    last = level.agg(F.max("place")).first()[0] or 0

    def side(rest: int) -> Column:
        return F.coalesce(F.max(F.when(F.col("place") % 2 == rest, F.col("name"))), F.lit(-1))

    while last:
        pairs = level.groupBy("id", "digest", F.floor(F.col("place") / 2).alias("half")).agg(
            side(0).alias("left"), side(1).alias("right"))
        level = named(pairs.withColumnRenamed("half", "place"), ["left", "right"], "name")
        last //= 2
    return level.groupBy("id", "digest").agg(F.max("name").alias("name"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are equal once A-Z are lower-cased.

    One row per document: its id, ``keep_id`` (the largest id of its group), ``group_size``, ``kept`` and
    ``text_sha256`` (lowercase hex, of the lower-cased text). Null counts as the empty text, and empty
    texts equal each other. Rows that repeat an id and its text count as documents and stay or go
    together. An id of null is never the largest, unless its group has no other. Other columns are ignored.
    """
    text = lower_ascii(whole_text(text_col))
    all_texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("digest", F.sha2("text", 256))
    digests = cut_lineage(all_texts.select("id", "digest"))
    repeated = digests.groupBy("digest").count().where("count > 1").select("digest")
    chosen = digests.join(repeated, "digest").select(F.col("id").alias("own_id"), F.col("digest").alias("own_digest")).distinct()
    same = F.col("id").eqNullSafe(F.col("own_id")) & (F.col("digest") == F.col("own_digest"))
    names = cut_lineage(text_names(all_texts.join(chosen, same, "left_semi"), block_bytes))
    members = digests.join(names.select(F.col("id").alias("own_id"), F.col("digest").alias("own_digest"), "name"), same, "left")
    members = members.select("id", "digest", "name")
    groups = members.where("name is not null").groupBy("name").agg(
        F.max("id").alias("keep"), F.count(F.lit(1)).alias("size"))
    return members.join(groups, "name", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.when(F.col("size").isNull(), True).otherwise(F.col("id").eqNullSafe(F.col("keep"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def deduplicated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, less those with a copy of a larger id; of repeated rows one stays."""
    groups = exact_groups(docs, id_col, text_col).where("group_size > 1")
    copies = groups.select(F.col(id_col).alias("own_id"), F.col("text_sha256").alias("own_digest"), "kept").distinct()
    rows = docs.select(F.struct(docs.columns).alias("row"), F.col(id_col).alias("id"),
                       F.sha2(lower_ascii(whole_text(text_col)), 256).alias("digest"))
    same = F.col("id").eqNullSafe(F.col("own_id")) & (F.col("digest") == F.col("own_digest"))
    marked = rows.join(broadcast_if_small(copies), same, "left")
    return marked.where("kept is null").union(marked.where("kept").dropDuplicates(["id", "digest"])).select("row.*")
