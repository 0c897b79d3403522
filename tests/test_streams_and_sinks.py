"""Restarts, replays and side outputs of streaming jobs and sinks, on small built inputs."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gatewatch.operators import alerts, routing
from gatewatch.plans import side_effects, user_functions
from gatewatch.session import local_path, scratch_path
from gatewatch.sinks.topic import TopicLog
from gatewatch.sources import readings_source
from gatewatch.streaming import jobs as stream_jobs
from gatewatch.tables import READING_SCHEMA

# Made-up readings with a null temperature, a NaN, a null name and a null location.
READING_ROWS = [
    (1, "d1", 36.5, "ann", 100, "gate", None), (2, "d1", 39.0, "ann", 101, "gate", None),
    (3, "d2", 36.5, "ann", 102, "hall", None), (4, "d2", float("nan"), "bob", 103, None, None),
    (5, "d1", None, "bob", 104, "gate", None), (6, "d3", 37.5, None, 105, "park", None),
]


def _write_readings(spark, rows, path):
    spark.createDataFrame(rows, READING_SCHEMA).coalesce(1).write.parquet(path)


def test_custom_source_batch_and_restart(spark):
    root = local_path(scratch_path(spark, "source-test"))
    os.makedirs(root)
    spark_rows = spark.createDataFrame(READING_ROWS, READING_SCHEMA)
    cols = list(zip(*READING_ROWS))
    table = pa.table({
        "seq": pa.array(cols[0], pa.int64()), "device_id": pa.array(cols[1], pa.string()),
        "temperature": pa.array(cols[2], pa.float64()), "name": pa.array(cols[3], pa.string()),
        "ts": pa.array(cols[4], pa.int64()), "location": pa.array(cols[5], pa.string()),
        "received_at": pa.array(cols[6], pa.timestamp("us", tz="UTC"))})
    for i in range(3):
        pq.write_table(table.slice(2 * i, 2), os.path.join(root, f"part-{i}.parquet"))
    readings_source.register(spark)
    batch = spark.read.format(readings_source.SOURCE_NAME).option("path", root).load()
    assert batch.rdd.getNumPartitions() == 3
    assert batch.exceptAll(spark_rows).count() == 0 and spark_rows.exceptAll(batch).count() == 0
    stream_root = scratch_path(spark, "source-stream")
    os.rename(os.path.join(root, "part-2.parquet"), os.path.join(root, "later-2.parquet.hold"))
    stream = spark.readStream.format(readings_source.SOURCE_NAME).option("path", root).load()
    stream_jobs.run(stream, f"{stream_root}/out", f"{stream_root}/cp")
    os.rename(os.path.join(root, "later-2.parquet.hold"), os.path.join(root, "part-2.parquet"))
    stream = spark.readStream.format(readings_source.SOURCE_NAME).option("path", root).load()
    stream_jobs.run(stream, f"{stream_root}/out", f"{stream_root}/cp")
    out = spark.read.parquet(f"{stream_root}/out")
    assert out.count() == 6 and out.exceptAll(spark_rows).count() == 0


def test_divert_publishes_the_rest(spark):
    df = spark.createDataFrame(READING_ROWS, READING_SCHEMA)
    log = TopicLog(scratch_path(spark, "divert-test"))
    kept = side_effects.divert(df, log, "out_of_band")
    published = log.read(spark, "out_of_band")
    assert kept.count() + published.count() == df.count()
    texts = sorted(r.value.decode() for r in published.collect())
    assert "Reading(d1,39.0,ann,101,gate)" in texts and "Reading(d1,null,bob,104,gate)" in texts
    assert "Reading(d2,NaN,bob,103,null)" in texts
    n_published = len(texts)
    side_effects.divert(df, log, "out_of_band")
    assert log.read(spark, "out_of_band").count() == n_published


def test_udtf_divert_publishes_once_per_partition(spark):
    df = spark.createDataFrame(READING_ROWS, READING_SCHEMA).repartition(3)
    root = scratch_path(spark, "udtf-test")
    kept = user_functions.divert_with_flat_map(df, root, "out_of_band")
    assert sorted(r.seq for r in kept.collect()) == [1, 3]
    kept.collect()
    published = TopicLog(root).read(spark, "out_of_band")
    assert published.count() == 4


def test_row_sink_rewrite_leaves_one_row_per_key(spark):
    df = spark.createDataFrame(READING_ROWS + READING_ROWS[:2], READING_SCHEMA)
    root = scratch_path(spark, "row-sink-test")
    abnormal = routing.filter_out_of_band(df).select(*user_functions.ROW_SINK_COLUMNS)
    user_functions.write_with_sink(abnormal, user_functions.KeyedRowSink(root))
    user_functions.write_with_sink(abnormal, user_functions.KeyedRowSink(root))
    assert sorted(r.seq for r in user_functions.read_keyed_rows(spark, root).collect()) == [2, 4, 5, 6]


def test_exactly_once_topic_restart(spark):
    # Made-up gate messages; seq 2 is delivered twice, once in each round.
    rows = [(1, "t", None, "d,39.0,ann,1,x"), (2, "t", None, "d,35.0,bob,2,y"), (3, "t", None, "   ")]
    schema = "seq long, topic string, received_at timestamp, line string"
    root = scratch_path(spark, "once-test")
    base = F.timestamp_seconds(F.col("seq") * 10)
    first = spark.createDataFrame(rows, schema).withColumn("received_at", base)
    second = spark.createDataFrame([rows[1], (4, "t", None, "d,40.5,cy,4,z")], schema).withColumn("received_at", base)
    for i, part in enumerate([first, second]):
        part.write.parquet(f"{root}/in/round-{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{root}/in")
        stream_jobs.publish_screened_once(stream, f"{root}/out", f"{root}/cp", "screened")
    got = sorted((r.record_id, bytes(r.value).decode()) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [(1, "Reading(d,39.0,ann,1,x)"), (2, "Reading(d,35.0,bob,2,y)"), (4, "Reading(d,40.5,cy,4,z)")]


@pytest.mark.parametrize("sep", ["|", ";"])
def test_delimited_round_trip_with_odd_values(spark, sep):
    from gatewatch.sinks import files

    rows = [(1, 'a|b', 1.5, 3), (2, "", None, None), (3, None, 2.0, 1), (4, 'say "hi"', 3.25, 2), (5, "x\ny", 0.0, 0)]
    df = spark.createDataFrame(rows, side_effects.SCORE_SCHEMA)
    path = scratch_path(spark, "delim-test")
    files.write_delimited(df, path, sep, "\n")
    back = files.read_delimited(spark, path, side_effects.SCORE_SCHEMA, sep, "\n")
    assert sorted(back.collect(), key=lambda r: r.entry_id) == sorted(df.collect(), key=lambda r: r.entry_id)


def test_stream_windows_match_batch_for_closed_windows(spark):
    from gatewatch.operators import windows
    from gatewatch.streaming.operators import stream_window_best

    temps = [36.5, 37.9, 36.1, 38.2, 36.6, 36.7, 39.1, 36.2]
    rows = [(i + 1, "d" if i % 3 else "e", t, "n", 1000 + 3 * i, "x", None) for i, t in enumerate(temps)]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    root = scratch_path(spark, "stream-windows")
    for i, (lo, hi) in enumerate([(1, 4), (5, 8)]):
        df.filter((F.col("seq") >= lo) & (F.col("seq") <= hi)).write.parquet(f"{root}/in/round-{i}")
        stream = spark.readStream.schema(READING_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/in")
        stream_jobs.run(stream_window_best(stream, "4 seconds", delay="0 seconds"), f"{root}/out", f"{root}/cp")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").collect())
    expected = sorted(tuple(r) for r in windows.time_window_best(df, "4 seconds").collect())
    assert got and set(got) <= set(expected)
    # Windows that ended before the last watermark are final and all present.
    closed_before = max(r.window_end for r in spark.read.parquet(f"{root}/out").collect())
    assert [r for r in expected if r[2] <= closed_before] == got


def test_stream_counters_count_each_batch_once(spark):
    from gatewatch.streaming.operators import count_screened_stream

    df = spark.createDataFrame(READING_ROWS, READING_SCHEMA)
    root = scratch_path(spark, "stream-counters")
    for i, (lo, hi) in enumerate([(1, 3), (4, 6)]):
        df.filter((F.col("seq") >= lo) & (F.col("seq") <= hi)).write.parquet(f"{root}/in/round-{i}")
        stream = spark.readStream.schema(READING_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/in")
        totals = count_screened_stream(spark, stream, f"{root}/counters", f"{root}/cp", f"{root}/passed")
    row = totals.first()
    assert (row.total, row.normal, row.abnormal) == (6, 2, 4)
    assert spark.read.parquet(f"{root}/passed/batch=*").count() == 6


def test_client_store_replay_leaves_content_unchanged(spark):
    from gatewatch.sinks.clients import read_file_store

    # Made-up gate messages; two out-of-band readings for the same field, then a replay.
    rows = [(1, "t", None, "d,39.0,ann,5,x"), (2, "t", None, "d,35.0,ann,1,y"), (3, "t", None, "d,36.5,ann,9,z"),
            (4, "t", None, "e,38.0,bo,2,w")]
    schema = "seq long, topic string, received_at timestamp, line string"
    df = spark.createDataFrame(rows, schema)
    root = scratch_path(spark, "client-store")
    df.write.parquet(f"{root}/in")
    keys = ["hash", "field"]
    for attempt in range(2):
        stream = spark.readStream.schema(schema).parquet(f"{root}/in")
        stream_jobs.write_screened(stream, stream_jobs.hash_entries("out_of_band"), keys,
                                   f"{root}/store", f"{root}/cp-{attempt}")
        got = sorted((r.field, r.value) for r in read_file_store(spark, f"{root}/store", keys, "seq").collect())
        assert got == [("dann", "Reading(d,35.0,ann,1,y)"), ("ebo", "Reading(e,38.0,bo,2,w)")]


@pytest.mark.parametrize("size,slide", [(3, 3), (5, 2)])
def test_stream_count_windows_match_batch(spark, size, slide):
    from gatewatch.operators import windows
    from gatewatch.streaming.operators import stream_count_window_best

    temps = [37.0, 37.0, 36.5, 39.0, 38.0, float("nan"), 36.1, 36.2, 36.3, None, 36.4, 36.5, 36.6]
    rows = [(i + 1, "d" if i % 4 else "e", t, "n", 100 + i, "x", None) for i, t in enumerate(temps)]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    expected = sorted(tuple(r) for r in windows.count_window_best(df, size, slide, n_buckets=2).collect())
    root = scratch_path(spark, f"count-windows-{size}")
    for i, (lo, hi) in enumerate([(1, 2), (3, 7), (8, 13)]):
        df.filter((F.col("seq") >= lo) & (F.col("seq") <= hi)).write.parquet(f"{root}/in/round-{i}")
        stream = spark.readStream.schema(READING_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/in")
        stream_jobs.run(stream_count_window_best(stream, size, slide), f"{root}/out", f"{root}/cp")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == expected


def test_stream_running_extremes_final_state(spark):
    from gatewatch.operators import running
    from gatewatch.streaming.operators import stream_running_extremes

    df = spark.createDataFrame(READING_ROWS, READING_SCHEMA)
    root = scratch_path(spark, "stream-extremes")
    df.write.parquet(f"{root}/in")
    stream = spark.readStream.schema(READING_SCHEMA).parquet(f"{root}/in")

    final = {}

    def keep(batch, batch_id):
        for r in batch.collect():
            final[r.device_id] = r

    stream_jobs.run_batches(stream_running_extremes(stream), keep, f"{root}/cp", mode="update")
    batch = running.running_extreme_per_device(df, "max", "max_temperature").collect()
    last = {}
    for r in sorted(batch, key=lambda r: r.seq):
        last[r.device_id] = r
    assert {d: (r.max_temperature, r.name, r.ts) for d, r in final.items()} == \
        {d: (r.max_temperature, r.name, r.ts) for d, r in last.items()}


def test_console_label_and_topic_log_round_trip(spark, capsys):
    from gatewatch.sinks.console import show
    from gatewatch.sinks.topic import to_records
    from gatewatch.sources.topics import read_topic_log
    from gatewatch.functions.render import render_reading

    df = spark.createDataFrame(READING_ROWS, READING_SCHEMA)
    show(df.select("seq", "device_id"), label="readings", n=2)
    printed = capsys.readouterr().out
    assert "label" in printed and "readings" in printed and "only showing top 2 rows" in printed
    log = TopicLog(scratch_path(spark, "topic-read"))
    log.publish(to_records(df, "all", render_reading("Reading")), "all", 7)
    lines = sorted(r.line for r in read_topic_log(spark, log.root, "all").collect())
    assert len(lines) == 6 and lines[0] == "Reading(d1,36.5,ann,100,gate)"


def test_dedupe_holds_across_batches_and_restart(spark):
    from gatewatch.operators.relational import drop_repeats

    base = [(i, "d", 36.5 + i / 10, "n", 100 + i, "x") for i in range(1, 7)]
    schema = "seq long, device_id string, temperature double, name string, ts long, location string"
    df = spark.createDataFrame(base, schema).withColumn("received_at", F.timestamp_seconds(F.col("ts") + 1000))
    root = scratch_path(spark, "dedupe-restart")
    cuts = [[1, 2, 3], [3, 4], [2, 5, 6, 6]]
    for i, seqs in enumerate(cuts):
        df.filter(F.col("seq").isin(seqs)).unionByName(df.filter(F.col("seq") == seqs[-1])) \
          .write.parquet(f"{root}/in/round-{i}")
        stream = spark.readStream.schema(df.schema).option("recursiveFileLookup", "true").parquet(f"{root}/in")
        stream_jobs.run(drop_repeats(stream, ["seq"]), f"{root}/out", f"{root}/cp")
    got = sorted(r.seq for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [1, 2, 3, 4, 5, 6]
