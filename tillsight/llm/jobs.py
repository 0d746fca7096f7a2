"""Jobs over the corpus tables: each takes the session and the folder that holds them, and covers whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (
    centroid_clustering,
    decontamination,
    exact_dedup,
    jaccard_join,
    packing,
    quality_model,
    secrets,
    substring_dedup,
    tokens,
    topk_search,
    toxicity,
    url_filter,
)

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the items and how well they match."""
    return decontamination.contaminated(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of a fixed quarter of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = table(spark, sf_dir, "documents")
    weights = toxicity.train(docs, table(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score(docs, weights).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"),
        "sentence_start", "sentence_end", "sentence_score")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: how many of each pattern, a digest of those, and all spans in one string."""
    docs = table(spark, sf_dir, "documents")
    found = secrets.find_secrets(docs, secrets.train(docs))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    counts = [of_kind(kind).alias(f"n_{kind}") for kind, *_ in secrets.PATTERNS]
    base = F.filter("secrets", lambda s: s["kind"] != secrets.TAGGED)
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the one that stays of its group of equal texts."""
    return exact_dedup.exact_groups(table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens, with a checksum of its tokens."""
    pieces = packing.pack_documents(table(spark, sf_dir, "documents"), tokens.tokenizer_path(TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its group of near copies."""
    return jaccard_join.near_duplicates(table(spark, sf_dir, "documents"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = tokens.count_tokens(table(spark, sf_dir, "documents"), tokens.tokenizer_path(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good, and whether it is kept."""
    trusted = table(spark, sf_dir, "labels").where("quality = 1").select("doc_id")
    return quality_model.quality(table(spark, sf_dir, "documents"), trusted)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's url is blocked, by a rule or by its template."""
    return url_filter.judge_urls(table(spark, sf_dir, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document lie in repeated passages of 35 words or more, and a digest of the rest."""
    kept = substring_dedup.remove_repeats(table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five most similar vectors to each fiftieth one."""
    vectors = table(spark, sf_dir, "embeddings")
    return topk_search.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's cluster of 40, with its distance and the spread of the clusters."""
    return centroid_clustering.cluster_vectors(table(spark, sf_dir, "embeddings"))
