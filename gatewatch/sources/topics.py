"""Reading message topics: Spark's Kafka source when the connector is present, or a
file-backed :class:`gatewatch.sinks.topic.TopicLog` folder of Kafka-shaped rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.sinks.topic import TopicLog


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "latest") -> DataFrame:
    """Consume a topic as a stream of lines, with the columns of a table of reading lines.

    ``received_at`` is the time the broker stored the message. ``seq`` holds the partition above bit 47 and the
    offset below: it names a message of the topic, and grows in each partition.

    ``starting_offsets='latest'`` matches a consumer group without committed offsets.
    Offsets are kept in the query's checkpoint, so a restart resumes where it stopped.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(message_number().alias("seq"), "topic", F.col("timestamp").alias("received_at"),
                      F.col("value").cast("string").alias("line"))


def message_number(partition: str = "partition", offset: str = "offset") -> Column:
    """One number for the partition and offset of a message."""
    return F.shiftleft(F.col(partition).cast("long"), 47) + F.col(offset)


def read_topic_log(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """All records of a file-backed topic with their values decoded as strings."""
    return TopicLog(root).read(spark, topic).withColumn("line", F.col("value").cast("string"))
