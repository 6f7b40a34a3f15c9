"""From raw documents to sharded training data.

Each stage takes what the one before it kept. Stages return the columns of the
documents; the last one adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.decontamination import find_items
from claimlens.llm.mixing import mix_sources, word_count
from claimlens.llm.sharding import ShardTree, shard_of
from claimlens.llm.similar_texts import link_similar
from claimlens.llm.tables import written
from claimlens.llm.toxicity import score_toxicity, train

SHARDS = 16


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rejected ids; they are written first, so Spark knows how few they are."""
    return docs.join(written(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, judged by sentences."""
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, score_toxicity(docs, model).where("score >= 0.5"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    return _without(docs, link_similar(docs).where("component_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mix_sources(docs, word_count(F.col("text")))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the number of the shard that each document goes to; copies share a shard."""
    return docs.withColumn("shard", shard_of(F.col("doc_id"), ShardTree.even(SHARDS)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
