"""A lookup whose entries change while it is used: both the records and the changes are streams.

Records and changes share one arrival order. A record waits until the changes have reached its place in it; only then is it
known which change applies, and what is written never has to be taken back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.operators import joins, parse
from gatewatch.streaming.jobs import batch_name, run_batches

REGISTRATION = "seq long, passenger_id long, name string, gender_code int, address string"
LABELLED = f"{REGISTRATION}, label string"
UPDATE = "seq long, code int, label string"


def label_registrations(feed: DataFrame, updates: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Label the registrations of a stream of lines (``seq, line``) from a stream of code updates (``seq, code, label``).

    Each stream must bring its rows in order of ``seq``, but either may run ahead of the other. ``root`` belongs to the
    checkpoint. It holds the updates so far, the registrations as they arrived and as labelled, and those still waiting in two places used by turns,
    so that a batch that is tried again finds what the one before it left.
    """
    spark = feed.sparkSession
    lines = feed.select("seq", "line", *(F.lit(None).cast(kind).alias(c) for c, kind in (("code", "int"), ("label", "string"))))
    changes = updates.select("seq", F.lit(None).cast("string").alias("line"), "code", "label")

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(spark, checkpoint, batch_id)
        batch.where("line IS NULL").select("seq", "code", "label").write.mode("overwrite").parquet(f"{root}/updates/batch={name}")
        known = _updates(spark, root)
        reached = known.agg(F.max("seq")).first()[0]
        arrived = f"{root}/arrived/batch={name}"
        parse.accepted(parse.parse_passengers(batch.where("line IS NOT NULL"), keep=["seq"])).write.mode("overwrite").parquet(arrived)
        waiting = spark.read.schema(REGISTRATION).parquet(arrived)
        if batch_id:
            waiting = waiting.unionByName(_waiting(spark, root, batch_id - 1))
        ready = F.col("seq") <= F.lit(-1 if reached is None else reached)
        _label(waiting.where(ready), known).write.mode("overwrite").parquet(f"{root}/labelled/batch={name}")
        waiting.where(~ready).write.mode("overwrite").parquet(f"{root}/waiting/turn={batch_id % 2}")
        spark.range(batch_id, batch_id + 1).coalesce(1).write.mode("overwrite").parquet(f"{root}/turns/turn={batch_id % 2}")

    run_batches(lines.unionByName(changes), handle, checkpoint, trigger)


def read_labelled(spark: SparkSession, root: str, ended: bool = False) -> DataFrame:
    """The registrations labelled so far. If both streams have ended, no update can follow, and those that wait are labelled too."""
    done = spark.read.schema(LABELLED).parquet(f"{root}/labelled").drop("batch")
    if not ended:
        return done
    last = spark.read.parquet(f"{root}/turns").agg(F.max("id")).first()[0]
    return done.unionByName(_label(_waiting(spark, root, last), _updates(spark, root)))


def _updates(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(UPDATE).parquet(f"{root}/updates")


def _waiting(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    return spark.read.schema(REGISTRATION).parquet(f"{root}/waiting/turn={batch_id % 2}")


def _label(registrations: DataFrame, updates: DataFrame) -> DataFrame:
    return joins.lookup_as_of(registrations, updates, "gender_code", "seq", "label", "label", update_key="code")
