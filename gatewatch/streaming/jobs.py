"""Streaming jobs: sources in, checkpointed queries, exactly-once or idempotent sinks out.

Every query takes a checkpoint folder under the shared path. Bounded input is
run with ``availableNow`` (all data now, in as many micro-batches as the source
limits allow, then stop); a long-running job passes a processing-time trigger
instead, e.g. every 10 s for word counts or 2 s for the exactly-once topic job.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.functions import band
from gatewatch.functions.render import document_id, document_source, render_reading
from gatewatch.functions.text import has_content, words
from gatewatch.operators import parse
from gatewatch.sinks.clients import KeyedClient, arrow_schema, file_client_factory, write_with_client
from gatewatch.sinks.stores import AppendedTable, JdbcTable, latest_by_key
from gatewatch.sinks.topic import KafkaTopics, TopicLog, to_records


def _finish(query, trigger: dict) -> None:
    """Wait for a bounded run: ``availableNow`` stops by itself; a processing-time
    trigger (checkpointing at that interval) is stopped once it has caught up."""
    if "availableNow" in trigger or "once" in trigger:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    if query.exception():
        raise query.exception()


def run(query_df: DataFrame, sink: str, checkpoint: str, mode: str = "append",
        trigger: dict | None = None, options: dict | None = None) -> None:
    """Run a streaming query into a file sink until it has processed its available input."""
    trigger = trigger or {"availableNow": True}
    writer = (query_df.writeStream.format("parquet").outputMode(mode)
              .option("checkpointLocation", checkpoint).option("path", sink))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    _finish(writer.trigger(**trigger).start(), trigger)


def run_batches(query_df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                trigger: dict | None = None, mode: str = "append") -> None:
    """Run ``handler(batch, batch_id)`` for every micro-batch; batch ids make writes idempotent."""
    trigger = trigger or {"availableNow": True}
    query = (query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
             .foreachBatch(handler).trigger(**trigger).start())
    _finish(query, trigger)


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a micro-batch that no other query's batch has: a new checkpoint counts from 0 again,
    but has a new query id."""
    return f"{json.loads(spark.read.text(f'{checkpoint}/metadata').first()[0])['id']}-{batch_id}"


def screened(lines: DataFrame) -> DataFrame:
    """Blank lines dropped, the rest parsed, rejects dropped, out-of-band readings kept."""
    accepted = parse.accepted(parse.parse_readings(lines.filter(has_content("line")), keep=["seq"]))
    return accepted.filter(band.outside_numeric("temperature"))


def word_totals(lines: DataFrame) -> DataFrame:
    """Running totals per word of a stream of lines (emitted as ``update``s)."""
    return (lines.select(F.explode(words("line")).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_totals_to_store(spark: SparkSession, lines: DataFrame, store_root: str, checkpoint: str,
                         trigger: dict | None = None) -> AppendedTable:
    """Keep a table of word totals, to which each batch adds the totals it changed.

    A total only grows, so the largest is the latest. The table belongs to the checkpoint: a new
    checkpoint counts from zero and needs a new table.
    """
    store = AppendedTable(spark, store_root, ["word"], order="count")
    store.merge(spark.createDataFrame([], "word string, count bigint"), "empty")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch_name(spark, checkpoint, batch_id))

    run_batches(word_totals(lines), handle, checkpoint, trigger, mode="update")
    return store


def changes_to_store(changes: DataFrame, store: AppendedTable, checkpoint: str, trigger: dict | None = None) -> None:
    """Keep the latest version of each row of a stream that sends rows again when they change."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge(latest_by_key(batch, store.keys, store.order), batch_name(store.spark, checkpoint, batch_id))

    run_batches(changes, handle, checkpoint, trigger)


def publish_screened(spark: SparkSession, lines: DataFrame, log: TopicLog | KafkaTopics, topic: str, checkpoint: str,
                     trigger: dict | None = None) -> None:
    """At-least-once topic job: each kept line is published once per delivery, without a key."""
    records = to_records(screened(lines), topic, render_reading("Reading"), extra=["seq"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.publish(batch, topic, batch_name(spark, checkpoint, batch_id))

    run_batches(records, handle, checkpoint, trigger)


# Checkpoint intervals of the long-running jobs.
EXACTLY_ONCE_TRIGGER = {"processingTime": "2 seconds"}
WORD_TOTALS_TRIGGER = {"processingTime": "10 seconds"}


def publish_screened_once(lines: DataFrame, sink: str, checkpoint: str, topic: str,
                          trigger: dict | None = None) -> None:
    """Exactly-once topic job: repeats of a message (same ``seq``) are dropped however late they
    or the first delivery come, each record carries ``record_id = seq``, and the file sink commits
    each micro-batch once with the checkpoint. The ids seen stay in the state store on disk."""
    unique = lines.dropDuplicates(["seq"])
    records = to_records(screened(unique), topic, render_reading("Reading"), extra=["seq"])
    run(records.select(F.col("seq").alias("record_id"), "topic", "key", "value"), sink, checkpoint,
        trigger=trigger or EXACTLY_ONCE_TRIGGER)


def merge_screened(spark: SparkSession, lines: DataFrame, store: AppendedTable | JdbcTable,
                   to_rows: Callable[[DataFrame], DataFrame], checkpoint: str, trigger: dict | None = None) -> None:
    """Reduce each batch to the latest kept reading per key of the table, then merge it."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge(latest_by_key(to_rows(batch), store.keys), batch_name(spark, checkpoint, batch_id))

    run_batches(screened(lines), handle, checkpoint, trigger)


def write_screened(lines: DataFrame, to_rows: Callable[[DataFrame], DataFrame], keys: list[str],
                   target: str | Callable[[int], KeyedClient], checkpoint: str, trigger: dict | None = None) -> None:
    """Write the latest kept reading per store key of each batch through per-task store clients.

    ``target`` makes the client of a task from its partition number, such as a ``RedisHashClient`` or
    ``BulkIndexClient``; a path instead keeps the store as files there, in one folder per batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = latest_by_key(to_rows(batch), keys)
        files = isinstance(target, str)
        folder = f"{target}/batch={batch_name(lines.sparkSession, checkpoint, batch_id)}"
        write_with_client(rows, file_client_factory(folder, arrow_schema(rows)) if files else target)

    run_batches(screened(lines), handle, checkpoint, trigger)


def hash_entries(hash_name: str) -> Callable[[DataFrame], DataFrame]:
    def to_rows(df: DataFrame) -> DataFrame:
        return df.select(F.lit(hash_name).alias("hash"), F.concat("device_id", "name").alias("field"),
                         render_reading("Reading").alias("value"), "seq")
    return to_rows


def index_documents(index: str, doc_type: str) -> Callable[[DataFrame], DataFrame]:
    def to_rows(df: DataFrame) -> DataFrame:
        return df.select(F.lit(index).alias("index_name"), F.lit(doc_type).alias("doc_type"),
                         document_id().alias("doc_id"), document_source().alias("source"), "seq")
    return to_rows


def table_rows(df: DataFrame) -> DataFrame:
    return df.select("device_id", "name", "temperature", "ts", "location", "seq")
