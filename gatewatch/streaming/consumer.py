"""Consumer groups on message topics: each unread message is routed once, whatever stops the job.

How far a group has read is kept as the next offset of each topic partition. A consumer starts from what others of its
group have committed. Its own progress lies in the checkpoint of its query, so a batch that is tried again finds the
same messages unread and replaces what its first attempt wrote.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.functions import band
from gatewatch.functions.render import render_reading
from gatewatch.operators import parse
from gatewatch.sinks.topic import KafkaTopics, TopicLog, to_records
from gatewatch.streaming.jobs import batch_name, run_batches

PARTITION = ["topic", "partition"]
MESSAGE = [*PARTITION, "offset"]


class ConsumerGroup:
    """The committed offsets of a group, as a table under ``root``.

    Each consumer has two places of its own, written by turns: what one batch commits replaces the commit of the batch
    before last, and the last one stays whole until then. The table thus does not grow with the number of batches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame:
        schema = "topic string, partition long, next_offset long, consumer string, turn int"
        try:
            return self.spark.read.schema(schema).parquet(self.root)
        except AnalysisException as problem:  # no commit yet
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def offsets(self, apart_from: str = "") -> DataFrame:
        """The next offset to read of each partition; commits of one consumer can be left out."""
        commits = self._commits().where(F.col("consumer") != apart_from)
        return commits.groupBy(*PARTITION).agg(F.max("next_offset").alias("next_offset"))

    def commit(self, offsets: DataFrame, consumer: str, batch_id: int = 0) -> None:
        """Store the next offsets of the partitions that a batch read; those of the consumer's earlier batches stay."""
        before = self._commits().where((F.col("consumer") == consumer) & (F.col("turn") != batch_id % 2))
        both = before.select(*PARTITION, "next_offset").unionByName(offsets.select(*PARTITION, "next_offset"))
        (both.groupBy(*PARTITION).agg(F.max("next_offset").alias("next_offset")).coalesce(1)
             .write.mode("overwrite").parquet(f"{self.root}/consumer={consumer}/turn={batch_id % 2}"))


def unread(messages: DataFrame, start: DataFrame) -> DataFrame:
    """Each message once that lies at or above its partition's ``next_offset`` in ``start``.

    Messages of other partitions come too, with a null ``next_offset``. The offsets of a group are one row for each
    partition of its topics, few enough to go to every task. The numbers seen stay in the state store.
    """
    rows = messages.sparkSession.createDataFrame(start.collect(), "topic string, partition long, next_offset long")
    known = messages.join(F.broadcast(rows), PARTITION, "left")
    return known.where("next_offset IS NULL OR offset >= next_offset").dropDuplicates(MESSAGE)


def routed(messages: DataFrame) -> DataFrame:
    """Parsed messages with their ``route``: ``normal``, ``abnormal`` or ``rejected``; blank ones are dropped."""
    parsed = parse.parse_readings(messages, "value", keep=MESSAGE)
    route = F.when(F.col("reason").isNotNull(), "rejected").when(band.in_band("temperature"), "normal").otherwise("abnormal")
    return parsed.withColumn("route", route)


def consume_readings(messages: DataFrame, group: ConsumerGroup, output: str, alerts: TopicLog | KafkaTopics, topic: str,
                     checkpoint: str, trigger: dict | None = None) -> None:
    """Route the unread messages of a topic stream (``topic, partition, offset, value``).

    Each batch is parsed once into a folder of ``output``, with a part for every route: ``route=rejected`` is the quarantine,
    with the reason of each line. Its abnormal readings then go to ``topic``, keyed by the message they came from, and
    last the group's offsets are committed.

    A partition that the group has no offset for starts at its end: what it holds is not routed, but its end is committed,
    so that the next consumer goes on from there.
    """
    spark = messages.sparkSession
    source = F.concat_ws("/", *MESSAGE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(spark, checkpoint, batch_id)
        consumer = name.rsplit("-", 1)[0]
        folder = f"{output}/batch={name}"
        batch = batch.persist()
        routed(batch.where("next_offset IS NOT NULL")).write.mode("overwrite").partitionBy("route").parquet(folder)
        stored = read_routed(spark, folder)
        alerts.publish(to_records(stored.where("route = 'abnormal'"), topic, render_reading("Reading"), key=source), topic, name)
        group.commit(batch.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("next_offset")), consumer, batch_id)
        batch.unpersist()

    # A restarted query leaves its own commits aside: what they cover and it has not routed is still to do.
    own = _consumer(spark, checkpoint)
    run_batches(unread(messages, group.offsets(apart_from=own)), handle, checkpoint, trigger)


def _consumer(spark: SparkSession, checkpoint: str) -> str:
    """The name of the consumer that a checkpoint belongs to, empty before its first start."""
    try:
        return batch_name(spark, checkpoint, 0).rsplit("-", 1)[0]
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return ""


ROUTED_SCHEMA = ("topic string, partition long, offset long, value string, device_id string, temperature double, name string, "
                 "ts long, location string, reason string, route string")


def read_routed(spark: SparkSession, output: str) -> DataFrame:
    """What :func:`consume_readings` wrote: all batches of ``output``, or one batch's folder."""
    return spark.read.schema(ROUTED_SCHEMA).parquet(output)
