"""Message topics: Kafka-shaped records and a file-backed topic log.

A record is ``(topic, key, value)`` with ``value`` as UTF-8 bytes. On a cluster
with the Kafka connector, :class:`KafkaTopics` writes the same rows with
Spark's Kafka sink. :class:`TopicLog` keeps topics as parquet folders under a
shared path and makes every publish idempotent: a batch writes to its own
folder named by batch id (replacing it on retry), and a per-task producer
commits one file per partition, so a retried task replaces its earlier output
instead of adding to it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def to_records(df: DataFrame, topic: str, value: Column, key: Column | None = None,
               extra: list[str] | None = None) -> DataFrame:
    """Kafka-shaped rows: value (and key) encoded as UTF-8 bytes; no key by default."""
    k = F.encode(key, "UTF-8") if key is not None else F.lit(None).cast("binary")
    return df.select(*(extra or []), F.lit(topic).alias("topic"), k.alias("key"),
                     F.encode(value, "UTF-8").alias("value"))


def decode_values(df: DataFrame, out: str = "line") -> DataFrame:
    """Message values as strings, as a topic consumer sees them."""
    return df.withColumn(out, F.col("value").cast("string"))


class KafkaTopics:
    """The topics of a Kafka cluster, written with Spark's Kafka sink (at least once; needs the Kafka connector)."""

    def __init__(self, bootstrap_servers: str):
        self.bootstrap_servers = bootstrap_servers

    def publish(self, records: DataFrame, topic: str, batch_id: int | str = 0) -> None:
        """Send one batch of records to ``topic``; a retried batch is sent again."""
        (records.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("topic", topic).save())


class TopicLog:
    """Topics kept as parquet folders under ``root``: ``root/<topic>/batch=<id>/``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, topic: str) -> str:
        return f"{self.root}/{topic}"

    def publish(self, records: DataFrame, topic: str, batch_id: int | str = 0) -> None:
        """Write one batch of records, replacing any earlier attempt of the same batch."""
        records.write.mode("overwrite").parquet(f"{self.path(topic)}/batch={batch_id}")

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return spark.read.option("basePath", self.path(topic)).parquet(f"{self.path(topic)}/batch=*")

    def producer(self, topic: str, batch_id: int | str = 0) -> "TopicProducer":
        return TopicProducer(self, topic, batch_id)


class TopicProducer:
    """A per-task producer: buffers values and commits one file for the task's partition on close."""

    SCHEMA = pa.schema([("topic", pa.string()), ("key", pa.binary()), ("value", pa.binary())])

    def __init__(self, log: TopicLog, topic: str, batch_id: int | str = 0):
        from gatewatch.sinks.task_files import TaskFileWriter

        self.topic = topic
        self._writer = TaskFileWriter(f"{log.path(topic)}/batch={batch_id}", self.SCHEMA)

    def open(self, partition_id: int) -> None:
        self._writer.open(partition_id)

    def send(self, values: list[bytes], keys: list[bytes | None] | None = None) -> None:
        n = len(values)
        if n:
            self._writer.write(pa.table({
                "topic": pa.array([self.topic] * n, pa.string()),
                "key": pa.array(keys if keys is not None else [None] * n, pa.binary()),
                "value": pa.array(values, pa.binary()),
            }))

    def close(self, commit: bool = True) -> None:
        self._writer.close(commit)
