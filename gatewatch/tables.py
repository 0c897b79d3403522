"""Table names and schemas of the screening data, and a loader by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS = "thermo_readings"
READING_LINES = "thermo_lines"
MESSAGES = "topic_messages"
GROUP_OFFSETS = "group_offsets"
TEXT_LINES = "text_lines"
PASSENGERS = "passengers"
PASSENGER_FEED = "passenger_feed"
CODE_LABELS = "code_labels"
CODE_UPDATES = "code_updates"
SCORES = "scores"
ALERT_STORE = "alert_store"

READING_COLUMNS = ["seq", "device_id", "temperature", "name", "ts", "location", "received_at"]

READING_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

PASSENGER_FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
])

CODE_LABEL_SCHEMA = T.StructType([
    T.StructField("entry_no", T.IntegerType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("label", T.StringType()),
])

CODE_UPDATE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("label", T.StringType()),
])

SCHEMAS = {
    READINGS: READING_SCHEMA,
    READING_LINES: LINE_SCHEMA,
    MESSAGES: MESSAGE_SCHEMA,
    TEXT_LINES: TEXT_LINE_SCHEMA,
    PASSENGER_FEED: PASSENGER_FEED_SCHEMA,
    CODE_LABELS: CODE_LABEL_SCHEMA,
    CODE_UPDATES: CODE_UPDATE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one table of a data folder as a stream of its parquet files.

    A table is one file or a folder of part files. The last letter is written as a pattern because a
    stream lists files anew only for patterns and folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{table_path(folder, name)[:-1]}[t]")
