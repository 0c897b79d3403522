"""Store clients and merge statements, exercised without any server."""

import json
import sys
import types

import pytest

from gatewatch.sinks.clients import BulkIndexClient, RedisHashClient
from gatewatch.sources.topics import message_number


def test_bulk_index_request_body(monkeypatch):
    sent = {}

    class Response:
        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

        def read(self):
            return b'{"errors": false}'

    def fake_urlopen(request):
        sent["url"] = request.full_url
        sent["body"] = request.data.decode("utf-8")
        return Response()

    import urllib.request

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    client = BulkIndexClient("http://search.invalid:9200")
    client.put_many([{"index_name": "readings", "doc_type": "traveller", "doc_id": "d→ann",
                      "source": [("id", "d"), ("temperature", "39.0")]}])
    lines = sent["body"].strip().split("\n")
    assert sent["url"].endswith("/_bulk")
    assert json.loads(lines[0]) == {"index": {"_index": "readings", "_type": "traveller", "_id": "d→ann"}}
    assert json.loads(lines[1]) == {"id": "d", "temperature": "39.0"}


def test_redis_hash_client_pipelines(monkeypatch):
    calls = []

    class Pipeline:
        def hset(self, h, f, v):
            calls.append((h, f, v))

        def execute(self):
            calls.append("execute")

    class Redis:
        def __init__(self, host, port):
            pass

        def pipeline(self, transaction):
            return Pipeline()

        def close(self):
            calls.append("close")

    # A stand-in for the redis package: records the commands a client would send.
    monkeypatch.setitem(sys.modules, "redis", types.SimpleNamespace(Redis=Redis))
    client = RedisHashClient("kv.invalid", 6379)
    client.put_many([{"hash": "out_of_band", "field": "dann", "value": "Reading(d,39.0,ann,1,x)"},
                     {"hash": "out_of_band", "field": "ebo", "value": "Reading(e,35.0,bo,2,y)"}])
    client.close()
    assert calls == [("out_of_band", "dann", "Reading(d,39.0,ann,1,x)"),
                     ("out_of_band", "ebo", "Reading(e,35.0,bo,2,y)"), "execute", "close"]


def test_message_numbers_tell_partitions_apart(spark):
    df = spark.createDataFrame([(0, 7), (1, 7), (1, 8)], "partition int, offset long")
    assert [r[0] for r in df.select(message_number()).collect()] == [7, 2**47 + 7, 2**47 + 8]


def test_task_files_retry_replaces_and_failed_attempt_leaves_nothing(tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from gatewatch.sinks.task_files import TaskFileWriter

    schema = pa.schema([("seq", pa.int64()), ("value", pa.string())])
    rows = pa.table({"seq": [1, 2], "value": ["a", "b"]}, schema=schema)
    folder = str(tmp_path / "out")

    failed = TaskFileWriter(folder, schema)
    failed.open(0)
    failed.write(rows)
    failed.close(commit=False)
    assert not (tmp_path / "out").exists() or not list((tmp_path / "out").glob("part-*"))

    for _ in range(2):
        attempt = TaskFileWriter(folder, schema)
        attempt.open(0)
        attempt.write(rows)
        attempt.close()
    parts = sorted((tmp_path / "out").glob("part-*"))
    assert [p.name for p in parts] == ["part-00000.parquet"]
    assert pq.read_table(parts[0]).to_pylist() == rows.to_pylist()


def test_task_files_hold_no_more_than_a_row_group(tmp_path, monkeypatch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from gatewatch.sinks import task_files

    monkeypatch.setattr(task_files, "ROW_GROUP_BYTES", 8_000)
    schema = pa.schema([("seq", pa.int64())])
    for commit in (False, True):
        writer = task_files.TaskFileWriter(str(tmp_path / "out"), schema)
        writer.open(3)
        for start in range(0, 50_000, 500):
            writer.write(pa.table({"seq": range(start, start + 500)}, schema=schema))
            assert sum(t.nbytes for t in writer._chunks) < 8_000
        writer.close(commit)
        assert [p.name for p in (tmp_path / "out").iterdir()] == ["part-00003.parquet"] * commit
    assert pq.read_table(tmp_path / "out" / "part-00003.parquet")["seq"].to_pylist() == list(range(50_000))
