"""From raw documents to training shards, stage by stage.

Each stage takes the documents that the one before kept, as written to the shared folder, and returns those
it keeps; the last adds the ``shard`` of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.llm import decontaminate, language, mixing, sharding, shingle_join
from gatewatch.llm.staging import documents, stage


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts in none of the corpus's languages."""
    return language.in_known_language(docs, language.learn_profiles(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the smallest ``doc_id``, of repeated rows one."""
    return shingle_join.one_per_group(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def balanced(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents towards even shares of sources, languages and topics."""
    return mixing.mixed(docs)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign every document to a shard of bounded size."""
    return sharding.shard(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", no_benchmark),
    ("mixture", balanced),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, folder)
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
