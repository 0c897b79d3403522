"""Streams over tables of several files, late and replayed messages, and files with awkward names and contents."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from gatewatch import tables
from gatewatch.session import scratch_path
from gatewatch.sinks import files
from gatewatch.sinks.clients import read_file_store
from gatewatch.sinks.topic import TopicLog
from gatewatch.sources import readings_source
from gatewatch.streaming import jobs
from gatewatch.streaming.operators import count_screened_stream

LINE_ROWS = "seq long, topic string, received_at timestamp, line string"


def lines(spark, rows):
    """Invented gate messages (seq, seconds, temperature) of one device and traveller."""
    made = spark.createDataFrame([(s, "t", at, f"d,{temp},ann,{at},gate") for s, at, temp in rows], "seq long, topic string, at long, line string")
    return made.select("seq", "topic", F.timestamp_seconds("at").alias("received_at"), "line")


def test_late_first_delivery_is_published_and_late_repeat_is_not(spark):
    root = scratch_path(spark, "late")
    for k, rows in enumerate([[(100, 90_000, 39.0)], [(5, 1_000, 39.0), (100, 180_000, 39.0)]]):
        lines(spark, rows).write.parquet(f"{root}/in/{k}")
        stream = spark.readStream.schema(LINE_ROWS).option("recursiveFileLookup", "true").parquet(f"{root}/in")
        jobs.publish_screened_once(stream, f"{root}/out", f"{root}/checkpoint", "t", trigger={"availableNow": True})
    assert sorted(r.record_id for r in spark.read.parquet(f"{root}/out").collect()) == [5, 100]


def test_custom_source_reads_each_file_once_in_any_name_order(spark, sf001):
    root = scratch_path(spark, "names")
    rows = tables.read_table(spark, sf001, tables.READINGS).limit(4).toPandas()
    os.makedirs(f"{root}/in")
    readings_source.register(spark)
    for k, name in enumerate(["m", "a", "z", "b"]):
        rows.iloc[[k]].to_parquet(f"{root}/in/{name}.parquet", coerce_timestamps="us")
        stream = spark.readStream.format(readings_source.SOURCE_NAME).option("path", f"{root}/in").load()
        query = stream.writeStream.format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint").start()
        query.processAllAvailable()
        query.stop()
    assert sorted(r.seq for r in spark.read.parquet(f"{root}/out").collect()) == sorted(rows["seq"].tolist())


def test_delimited_text_keeps_outer_blanks(spark):
    path = scratch_path(spark, "blanks")
    df = spark.createDataFrame([(1, " ann "), (2, " "), (3, "\tx"), (4, ""), (5, None)], "id long, name string")
    files.write_delimited(df, path)
    assert sorted(files.read_delimited(spark, path, df.schema).collect()) == sorted(df.collect())


def test_second_job_with_its_own_checkpoint_adds_to_what_is_stored(spark):
    root = scratch_path(spark, "second-job")
    log, keys = TopicLog(f"{root}/topics"), ["hash", "field"]
    for k, rows in enumerate([[(1, 10, 39.0)], [(2, 20, 35.0), (3, 30, 36.5)]]):
        lines(spark, rows).withColumn("line", F.concat("line", F.lit(f"-{k}"))).withColumn(
            "line", F.replace("line", F.lit("ann"), F.lit(f"ann{k}"))).write.parquet(f"{root}/in{k}")

        def stream(k=k):
            return spark.readStream.schema(LINE_ROWS).parquet(f"{root}/in{k}")

        jobs.publish_screened(spark, stream(), log, "t", f"{root}/publish{k}")
        jobs.write_screened(stream(), jobs.hash_entries("h"), keys, f"{root}/store", f"{root}/write{k}")
        counted = count_screened_stream(spark, stream().select("seq", F.lit(39.0).alias("temperature")), f"{root}/counts", f"{root}/count{k}")
    assert sorted(r.seq for r in log.read(spark, "t").collect()) == [1, 2]
    assert sorted(r.field for r in read_file_store(spark, f"{root}/store", keys, "seq").collect()) == ["dann0", "dann1"]
    assert counted.first().total == 3


def test_custom_source_streams_where_the_package_is_not_on_the_path(tmp_path, sf001):
    script = f"""
import sys
sys.path.insert(0, {os.path.dirname(os.path.dirname(os.path.abspath(__file__)))!r})
from gatewatch.session import build_session
from gatewatch.sources import readings_source
spark = build_session("elsewhere", "local[2]", {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
readings_source.register(spark)
stream = spark.readStream.format(readings_source.SOURCE_NAME).option("path", {sf001!r}).option("pattern", "thermo_readings.parquet").load()
query = stream.writeStream.format("parquet").option("path", {str(tmp_path / "out")!r}).option("checkpointLocation", {str(tmp_path / "c")!r}).start()
query.processAllAvailable()
query.stop()
print("rows", spark.read.parquet({str(tmp_path / "out")!r}).count())
"""
    clean = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=clean, capture_output=True, text=True, timeout=120)
    assert "rows " in done.stdout and "rows 0" not in done.stdout, done.stderr[-2000:]
