"""Jobs with side effects next to their result: counters reported when the job ends,
rows diverted to a topic, a custom partitioned source and a delimited-file round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatewatch import tables
from gatewatch.functions.render import render_reading
from gatewatch.operators import routing
from gatewatch.plans.readings import IN_BAND_SQL, READING_COLUMNS_SQL, READING_OUT, readings
from gatewatch.plans.user_functions import UDTF_DIVERT_SQL
from gatewatch.session import scratch_path
from gatewatch.sinks import files
from gatewatch.sinks.topic import TopicLog
from gatewatch.sources import readings_source

# -- counters ------------------------------------------------------------------


def screen_with_counters(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Pass every reading on with its verdict while counting total, normal and abnormal."""
    classified = routing.classify_band(df)
    counters = Observation("screening")
    observed = classified.observe(
        counters, F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("verdict") == "normal").alias("normal"),
        F.count_if(F.col("verdict") == "abnormal").alias("abnormal"))
    return observed, counters


def screening_counters(spark: SparkSession, folder: str) -> DataFrame:
    """The three counters reported when the pass-through job ends."""
    passed, counters = screen_with_counters(readings(spark, folder))
    passed.write.mode("overwrite").parquet(scratch_path(spark, "screened"))
    m = counters.get
    return spark.createDataFrame([(m["total"], m["normal"], m["abnormal"])],
                                 "total long, normal long, abnormal long")


SCREENING_COUNTERS_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE {IN_BAND_SQL}) AS normal,
       count(*) FILTER (WHERE NOT {IN_BAND_SQL}) AS abnormal FROM thermo_readings
"""

# -- divert from the middle of a job --------------------------------------------


def divert(df: DataFrame, log: TopicLog, topic: str, batch_id: int | str = 0) -> DataFrame:
    """Publish out-of-band rows to ``topic`` (idempotent per batch id) and return the in-band rows."""
    from gatewatch.sinks.topic import to_records

    log.publish(to_records(routing.filter_out_of_band(df), topic, render_reading("Reading")), topic, batch_id)
    return routing.filter_in_band(df)


def divert_out_of_band(spark: SparkSession, folder: str, topic: str = "out_of_band") -> DataFrame:
    """In-band readings passed on; the others published to a topic from the middle of the job."""
    log = TopicLog(scratch_path(spark, "topics"))
    return divert(readings(spark, folder).select(*READING_OUT), log, topic)


DIVERT_OUT_OF_BAND_SQL = UDTF_DIVERT_SQL

# -- custom source ----------------------------------------------------------------


def custom_reading_source(spark: SparkSession, folder: str) -> DataFrame:
    """The stored readings through the partitioned custom source, one partition per file."""
    readings_source.register(spark)
    return (spark.read.format(readings_source.SOURCE_NAME).option("path", folder)
            .option("pattern", f"{tables.READINGS}.parquet").load())


CUSTOM_READING_SOURCE_SQL = f"SELECT {READING_COLUMNS_SQL} FROM thermo_readings"

# -- delimited round trip ------------------------------------------------------------

SCORE_SCHEMA = T.StructType([T.StructField("entry_id", T.LongType()), T.StructField("name", T.StringType()),
                             T.StructField("score", T.DoubleType()), T.StructField("age", T.IntegerType())])


def write_delimited(spark: SparkSession, folder: str, sep: str = "|", line_sep: str = "\n") -> DataFrame:
    """Scores written as delimited text with the given separators, then read back."""
    target = scratch_path(spark, "delimited")
    files.write_delimited(tables.read_table(spark, folder, tables.SCORES).select("entry_id", "name", "score", "age"),
                          target, sep, line_sep)
    return files.read_delimited(spark, target, SCORE_SCHEMA, sep, line_sep)


WRITE_DELIMITED_SQL = "SELECT entry_id, name, score, age FROM scores"
