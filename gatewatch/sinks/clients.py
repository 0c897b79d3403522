"""Writing keyed records to external stores through per-task clients.

:func:`write_with_client` opens one client per task, sends the task's rows in
batches of ``batch_rows`` (a Redis pipeline, an Elasticsearch bulk request) and
closes the client when the task ends. Callers reduce a batch to one row per key
first (:func:`gatewatch.sinks.stores.latest_by_key`), so each key is written
once per batch and replaying a batch writes the same values again.

Clients for Redis and Elasticsearch import their transport lazily; the
file-backed :class:`FileKeyedClient` stands in for them where no server is
reachable and keeps the same last-write-wins-by-order semantics on read.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gatewatch.functions.user import RichFunction, map_with
from gatewatch.sinks.task_files import TaskFileWriter


class KeyedClient:
    """A connection to a keyed store: ``put_many`` writes records given as dicts.

    ``close(commit=False)`` is called when the task failed; stores that write
    immediately (Redis, a search index) have nothing to undo, because every record
    is a keyed overwrite that a retry repeats with the same value.
    """

    def put_many(self, records: list[dict]) -> None:
        raise NotImplementedError

    def close(self, commit: bool = True) -> None:
        pass


class RedisHashClient(KeyedClient):
    """``HSET hash field value`` for each record, pipelined (needs the ``redis`` package)."""

    def __init__(self, host: str, port: int, hash_col: str = "hash", field_col: str = "field",
                 value_col: str = "value"):
        import redis

        self.conn = redis.Redis(host=host, port=port)
        self.cols = (hash_col, field_col, value_col)

    def put_many(self, records: list[dict]) -> None:
        pipe = self.conn.pipeline(transaction=False)
        h, f, v = self.cols
        for r in records:
            pipe.hset(r[h], r[f], r[v])
        pipe.execute()

    def close(self, commit: bool = True) -> None:
        self.conn.close()


class BulkIndexClient(KeyedClient):
    """Index documents with the Elasticsearch ``_bulk`` API over HTTP (standard library only)."""

    def __init__(self, url: str, index_col: str = "index_name", type_col: str = "doc_type",
                 id_col: str = "doc_id", source_col: str = "source"):
        self.url = url.rstrip("/") + "/_bulk"
        self.cols = (index_col, type_col, id_col, source_col)

    def put_many(self, records: list[dict]) -> None:
        import urllib.request

        idx, typ, ident, src = self.cols
        lines = []
        for r in records:
            lines.append(json.dumps({"index": {"_index": r[idx], "_type": r[typ], "_id": r[ident]}}))
            lines.append(json.dumps(dict(r[src])))
        body = ("\n".join(lines) + "\n").encode("utf-8")
        request = urllib.request.Request(self.url, data=body, headers={"Content-Type": "application/x-ndjson"})
        with urllib.request.urlopen(request) as response:
            result = json.loads(response.read())
        if result.get("errors"):
            raise RuntimeError("bulk request reported errors")


class FileKeyedClient(KeyedClient):
    """Stand-in store: one file per task under ``root``; reads resolve each key to its
    record with the largest order value."""

    def __init__(self, root: str, schema: pa.Schema, partition_id: int):
        self.writer = TaskFileWriter(root, schema)
        self.writer.open(partition_id)
        self.schema = schema

    def put_many(self, records: list[dict]) -> None:
        self.writer.write(pa.Table.from_pylist(records, schema=self.schema))

    def close(self, commit: bool = True) -> None:
        self.writer.close(commit)


def read_file_store(spark: SparkSession, root: str, keys: list[str], order: str) -> DataFrame:
    """The content of a :class:`FileKeyedClient` store: the latest record per key."""
    from gatewatch.sinks.stores import latest_by_key

    return latest_by_key(spark.read.option("recursiveFileLookup", "true").parquet(root), keys, order)


class _ClientWriter(RichFunction):
    arrow = True

    def __init__(self, factory, batch_rows: int):
        self.factory = factory
        self.batch_rows = batch_rows

    def open(self, context) -> None:
        self.client = self.factory(context.partitionId())
        self.written = 0

    def process(self, batch):
        records = batch.to_pylist()
        for start in range(0, len(records), self.batch_rows):
            self.client.put_many(records[start:start + self.batch_rows])
        self.written += len(records)
        return None

    def close(self) -> None:
        self.client.close(commit=self.succeeded)


def write_with_client(df: DataFrame, factory, batch_rows: int = 500) -> None:
    """Write every row through ``factory(partition_id) -> KeyedClient``, one client per task."""
    map_with(df, _ClientWriter(factory, batch_rows), "written long").write.format("noop").mode("overwrite").save()


def file_client_factory(root: str, schema: pa.Schema):
    def make(partition_id: int) -> FileKeyedClient:
        return FileKeyedClient(root, schema, partition_id)
    return make


def arrow_schema(df: DataFrame) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(df.schema)

