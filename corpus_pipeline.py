"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the documents that its predecessor kept and the folder of the corpus
tables. All but the last return rows with the columns of the documents. Null and empty texts pass the
filters (of several, one stays, as they are equal), and an empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import decontamination, exact_dedup, jaccard_join, jobs, packing, tokens, toxicity
from tillsight.llm.texts import without
from tillsight.session import cut_lineage, ensure_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on those with labels, doesn't reject."""
    return toxicity.clean(docs, toxicity.train(docs, jobs.table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest id."""
    return exact_dedup.deduplicated(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    groups = jaccard_join.near_duplicates(docs)
    return without(docs, groups.where("component_id != doc_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    # Found once, though the documents to drop are first counted and then joined.
    found = cut_lineage(decontamination.contaminated(docs, jobs.table(spark, sf_dir, "benchmark")).select("doc_id"))
    return without(docs, found)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens, in pieces with their token ids."""
    return packing.pack_documents(docs, tokens.tokenizer_path(jobs.TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared checkpoint folder and read again."""
    docs = jobs.table(spark, sf_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
