"""Jobs over the raw line feed: parsing with quarantine, blank-line screening and
merging the line feed with the typed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch import tables
from gatewatch.functions import band
from gatewatch.functions.text import has_content
from gatewatch.operators import parse, relational, routing
from gatewatch.operators.running import tokenize
from gatewatch.plans.readings import IN_BAND_SQL, readings


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw reading-line feed."""
    return tables.read_table(spark, folder, tables.READING_LINES)


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from the line feed; rejected lines keep their text and reason."""
    parsed = parse.parse_readings(lines(spark, folder), keep=["seq"])
    return parsed.select("seq", "line", "device_id", "temperature", "name", "ts", "location", "reason")


_STRIP = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
DECIMAL_RE = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
WHOLE_RE = "[+-]?[0-9]+"

PARSED_LINES_SQL = f"""
WITH b AS (
  SELECT seq, topic, line, string_split(line, ',') AS p FROM thermo_lines WHERE regexp_matches(line, '[^\\x00-\\x20]')),
f AS (
  SELECT seq, topic, line, len(p) AS n,
         {_STRIP.format(c='p[1]')} AS f1, {_STRIP.format(c='p[2]')} AS f2, {_STRIP.format(c='p[3]')} AS f3,
         {_STRIP.format(c='p[4]')} AS f4, {_STRIP.format(c='p[5]')} AS f5 FROM b),
t AS (
  SELECT *, CASE WHEN regexp_full_match(f2, '{DECIMAL_RE}') THEN TRY_CAST(f2 AS DOUBLE) END AS t0,
            CASE WHEN regexp_full_match(f4, '{WHOLE_RE}') THEN TRY_CAST(f4 AS BIGINT) END AS ts0 FROM f),
r AS (
  SELECT *, CASE WHEN n < 5 THEN 'too_few_fields'
                 WHEN t0 IS NULL OR isnan(t0) OR isinf(t0) THEN 'bad_temperature'
                 WHEN ts0 IS NULL THEN 'bad_timestamp' END AS reason FROM t)
SELECT seq, topic, line,
       CASE WHEN reason IS NULL THEN f1 END AS device_id, CASE WHEN reason IS NULL THEN t0 END AS temperature,
       CASE WHEN reason IS NULL THEN f3 END AS name, CASE WHEN reason IS NULL THEN ts0 END AS ts,
       CASE WHEN reason IS NULL THEN f5 END AS location, reason
FROM r
"""

PARSE_READINGS_SQL = f"""
SELECT seq, line, device_id, temperature, name, ts, location, reason FROM ({PARSED_LINES_SQL})
"""

ACCEPTED_LINES_SQL = f"""
SELECT seq, device_id, temperature, name, ts, location FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
"""


def drop_blank_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines holding at least one character above U+0020, all columns unchanged."""
    return lines(spark, folder).filter(has_content("line")).select("seq", "topic", "received_at", "line")


DROP_BLANK_LINES_SQL = """
SELECT seq, topic, timezone('UTC', received_at) AS received_at, line FROM thermo_lines
WHERE regexp_matches(line, '[^\\x00-\\x20]')
"""


def rejected_lines_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each topic lost to each parse failure."""
    parsed = parse.parse_readings(lines(spark, folder), keep=["topic"])
    return (parse.rejected(parsed).groupBy("topic", "reason")
                 .agg(F.count(F.lit(1)).alias("lines")))


REJECTED_LINES_BY_REASON_SQL = f"""
SELECT topic, reason, count(*) AS lines FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL GROUP BY topic, reason
"""


def parsed_line_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings of the line feed, blank and rejected lines dropped."""
    return parse.accepted(parse.parse_readings(lines(spark, folder), keep=["seq"]))


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The typed feed and the parsed line feed as one feed, tagged by origin."""
    cols = ["seq", "device_id", "temperature", "name", "ts", "location"]
    return relational.tagged_union({"readings": readings(spark, folder).select(*cols),
                                    "lines": parsed_line_readings(spark, folder).select(*cols)}, "feed")


UNION_FEEDS_SQL = f"""
SELECT 'readings' AS feed, seq, device_id, temperature, name, ts, location FROM thermo_readings
UNION ALL
SELECT 'lines' AS feed, * FROM ({ACCEPTED_LINES_SQL})
"""


def connect_band_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Normal readings map to (device, message), abnormal ones to (device, name, message)."""
    df = readings(spark, folder)
    normal = routing.filter_in_band(df)
    abnormal = df.filter(band.out_of_band("temperature"))
    merged = relational.connect(
        normal, abnormal,
        lambda d: d.select("seq", "device_id", F.lit("temperature is normal").alias("message")),
        lambda d: d.select("seq", "device_id", "name", routing.abnormal_message("temperature").alias("message")),
        side="side", left_name="normal", right_name="abnormal")
    return merged.select("side", "seq", "device_id", "name", "message")


CONNECT_BAND_STREAMS_SQL = f"""
SELECT 'normal' AS side, seq, device_id, CAST(NULL AS VARCHAR) AS name, 'temperature is normal' AS message
FROM thermo_readings WHERE {IN_BAND_SQL}
UNION ALL
SELECT 'abnormal', seq, device_id, name,
       CASE WHEN temperature IS NULL OR isnan(temperature) THEN 'temperature is unusable'
            ELSE 'temperature ' || CAST(temperature AS VARCHAR) || ' is out of the normal band' END
FROM thermo_readings WHERE NOT {IN_BAND_SQL}
"""


def connect_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines give one row per token; readings give one row if abnormal, else none."""
    text = tables.read_table(spark, folder, tables.TEXT_LINES)
    merged = relational.connect(
        text, readings(spark, folder),
        lambda d: tokenize(d.select("line_id", "line"), "line", ["line_id"])
                  .select(F.col("line_id").alias("ref_id"), F.col("word").alias("value")),
        lambda d: d.filter(band.out_of_band("temperature"))
                   .select(F.col("seq").alias("ref_id"), F.col("device_id").alias("value")),
        side="side", left_name="token", right_name="reading")
    return merged.select("side", "ref_id", "value")


TOKENS_SQL = """
WITH t AS (SELECT line_id, list_filter(regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]+'), lambda x: x <> '') AS w
           FROM text_lines)
SELECT line_id, CAST(unnest(range(1, len(w) + 1)) AS INTEGER) AS position, unnest(w) AS word FROM t
"""

CONNECT_FLAT_MAP_SQL = f"""
SELECT 'token' AS side, line_id AS ref_id, word AS value FROM ({TOKENS_SQL})
UNION ALL
SELECT 'reading', seq, device_id FROM thermo_readings WHERE NOT {IN_BAND_SQL}
"""
