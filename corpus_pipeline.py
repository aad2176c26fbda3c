"""From raw documents to shards for training, stage by stage.

Each stage takes the session, the documents that the one before kept, and the
folder of the tables (``labels`` and ``benchmark`` are read from it). What a
stage returns is written to the shared storage and read again, so a lost
executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.decontaminate import without_leaks
from lodgeflow.llm.jaccard import one_of_each
from lodgeflow.llm.mixing import mixed
from lodgeflow.llm.queries import quality_domains
from lodgeflow.llm.sharding import with_shards
from lodgeflow.llm.storage import stored
from lodgeflow.llm.toxicity import without_toxic

SHARDS = 16
#: Shares of the tokens after mixing.
TARGETS = {"good": 0.9, "poor": 0.1}


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely toxic than not go."""
    return without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"), ["quality", "toxic"], "toxic")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return one_of_each(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the domain that falls short are repeated; none goes."""
    return mixed(docs, quality_domains(spark.read.parquet(f"{folder}/labels.parquet")), TARGETS, least=1.0)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document gets a shard; equal texts share one."""
    return with_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark", remove_benchmark),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("doc_id", F.col("doc_id").cast("long"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
