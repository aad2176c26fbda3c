"""The operators applied to whole tables: each function takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.decontaminate import benchmark_leaks
from lodgeflow.llm.jaccard import near_duplicates
from lodgeflow.llm.mixing import fit_rates, with_domains, with_rates
from lodgeflow.llm.repeats import without_repeats
from lodgeflow.llm.sharding import balanced_shards
from lodgeflow.llm.storage import stored
from lodgeflow.llm.surrogates import pseudonymized
from lodgeflow.llm.topk import exact_top_k
from lodgeflow.llm.toxicity import toxicity_scores
from lodgeflow.llm.vectortwins import near_duplicate_vectors
from lodgeflow.llm.wavelet import shard_documents, write_token_shards
from lodgeflow.llm.wrappers import extracted_text
from lodgeflow.session import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = balanced_shards(_table(spark, folder, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of all documents, read back from written token shards."""
    shards = fresh_folder(spark, "tokens")
    write_token_shards(_table(spark, folder, "documents"), shards, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end=2)
    return shard_documents(spark.read.parquet(shards))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return exact_top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every vector, within its label."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), 0.98).drop("label")


def quality_domains(labels: DataFrame) -> DataFrame:
    """The labels table as two domains: good and poor."""
    return labels.select("doc_id", F.col("quality").alias("good"), (1 - F.col("quality")).alias("poor"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that bring the expected tokens of good and poor documents to 95 and 5 percent."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = stored(with_domains(docs, quality_domains(_table(spark, folder, "labels")), ["good", "poor"]).drop("text"), "domains")
    rated = with_rates(scored, fit_rates(scored, [0.95, 0.05]))
    return rated.select("doc_id", "tokens", F.col("domain_p")[0].alias("p_good"), F.col("domain_p")[1].alias("p_poor"), "rate", "copies")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity probabilities of all documents; ``toxic`` is 1 from one half on."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity_scores(docs, _table(spark, folder, "labels"), ["quality", "toxic"])
    p = F.col("toxicity.toxic")
    return scored.select("doc_id", F.col("toxicity.quality").alias("p_quality"), p.alias("p_toxic"), (p > 0.5).cast("int").alias("toxic"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extracted_text(_table(spark, folder, "pages"))


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, as they are or with other values."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("text_key")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced; set SURROGATE_KEY to a secret for texts that leave the house."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymized(docs, os.environ.get("SURROGATE_KEY", "not secret"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing all repeated strings of 400 bytes takes from each document."""
    return without_repeats(_table(spark, folder, "documents"), 400).drop("kept")
