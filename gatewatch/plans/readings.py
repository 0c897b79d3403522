"""Jobs over the typed reading feed: screening, routing, layout and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch import tables
from gatewatch.functions import band
from gatewatch.functions.render import document_id, document_source, render_reading
from gatewatch.operators import relational, reports, routing

READING_OUT = ["seq", "device_id", "temperature", "name", "ts", "location", "received_at"]

# Shared SQL fragments for the oracle statements below. Arrival times are given as
# naive UTC timestamps, the form Spark returns them in.
READING_COLUMNS_SQL = ("seq, device_id, temperature, name, ts, location, "
                       "timezone('UTC', received_at) AS received_at")
IN_BAND_SQL = "coalesce(temperature >= 36.3::DOUBLE AND temperature <= 37.2::DOUBLE AND NOT isnan(temperature), false)"
TEXT_SQL = "CASE WHEN isnan({c}) THEN 'NaN' ELSE CAST({c} AS VARCHAR) END"


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """The typed reading feed."""
    return tables.read_table(spark, folder, tables.READINGS)


def filter_device(spark: SparkSession, folder: str, device: str = "thm-hall-c-0001") -> DataFrame:
    """Readings of one device, chosen by a parameter; the filter reaches the parquet scan."""
    return routing.filter_equals(readings(spark, folder), "device_id", device).select(*READING_OUT)


FILTER_DEVICE_SQL = f"SELECT {READING_COLUMNS_SQL} FROM thermo_readings WHERE device_id = 'thm-hall-c-0001'"


def filter_out_of_band(spark: SparkSession, folder: str) -> DataFrame:
    """Readings outside the normal band, null and NaN temperatures included."""
    return routing.filter_out_of_band(readings(spark, folder)).select(*READING_OUT)


FILTER_OUT_OF_BAND_SQL = f"SELECT {READING_COLUMNS_SQL} FROM thermo_readings WHERE NOT {IN_BAND_SQL}"


def classify_band(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with a normal/abnormal verdict and a message quoting abnormal temperatures."""
    df = routing.classify_band(readings(spark, folder))
    return df.select("seq", "device_id", "name", "temperature", "verdict", "message")


CLASSIFY_BAND_SQL = f"""
SELECT seq, device_id, name, temperature,
       CASE WHEN {IN_BAND_SQL} THEN 'normal' ELSE 'abnormal' END AS verdict,
       CASE WHEN {IN_BAND_SQL} THEN 'temperature is normal'
            WHEN temperature IS NULL OR isnan(temperature) THEN 'temperature is unusable'
            ELSE 'temperature ' || CAST(temperature AS VARCHAR) || ' is out of the normal band' END AS message
FROM thermo_readings
"""


def split_by_band_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with its branch tags; ``routing.select_tag`` picks a branch."""
    return routing.tag_by_band(readings(spark, folder)).select("seq", "device_id", "temperature", "tags")


SPLIT_BY_BAND_TAGS_SQL = f"""
SELECT seq, device_id, temperature,
       [CASE WHEN {IN_BAND_SQL} THEN 'normal' ELSE 'abnormal' END] AS tags
FROM thermo_readings
"""


def side_output_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """In-band readings labelled ``main``, all others the side output ``out_of_band``."""
    return routing.side_output(readings(spark, folder).select(*READING_OUT))


SIDE_OUTPUT_BY_BAND_SQL = f"""
SELECT CASE WHEN {IN_BAND_SQL} THEN 'main' ELSE 'out_of_band' END AS output, {READING_COLUMNS_SQL}
FROM thermo_readings
"""


def partition_by_device(spark: SparkSession, folder: str, n: int = 16) -> DataFrame:
    """Hash-partition readings by device into ``n`` partitions and report each row's partition."""
    df = relational.partition_by_key(readings(spark, folder).select(*READING_OUT), n, "device_id")
    return relational.with_partition_id(df)


def sort_within_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Sort each partition by device, then arrival order, without a global sort."""
    return relational.sort_partitions(readings(spark, folder).select(*READING_OUT), "device_id", "seq")


def first_n_readings(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first ``n`` readings in arrival order (a top-n, never a full sort)."""
    df = readings(spark, folder).select("seq", "device_id", "temperature", "name", "ts", "location")
    return relational.first_n(df, n, [F.col("seq")])


FIRST_N_READINGS_SQL = """
SELECT seq, device_id, temperature, name, ts, location FROM thermo_readings ORDER BY seq LIMIT 100
"""


def distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct reading row once (nulls equal nulls, NaN equals NaN)."""
    return relational.distinct_rows(readings(spark, folder).select(*READING_OUT))


DISTINCT_READINGS_SQL = f"SELECT DISTINCT {READING_COLUMNS_SQL} FROM thermo_readings"


def render_records(spark: SparkSession, folder: str, prefix: str = "Reading") -> DataFrame:
    """Each reading as ``Prefix(device_id,temperature,name,ts,location)``."""
    return readings(spark, folder).select("seq", render_reading(prefix).alias("text"))


RENDER_RECORDS_SQL = f"""
SELECT seq, 'Reading(' || coalesce(device_id, 'null') || ',' ||
       coalesce({TEXT_SQL.format(c='temperature')}, 'null') || ',' || coalesce(name, 'null') || ',' ||
       coalesce(CAST(ts AS VARCHAR), 'null') || ',' || coalesce(location, 'null') || ')' AS text
FROM thermo_readings
"""


def to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading as a search document: an id from device and traveller, all-string fields."""
    return readings(spark, folder).select("seq", document_id().alias("doc_id"),
                                          document_source().alias("source"))


_STRIP_SQL = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _doc_entry_sql(key: str, value: str) -> str:
    return f"CASE WHEN {value} IS NULL THEN NULL ELSE {{'key': '{key}', 'value': {_STRIP_SQL.format(c=value)}}} END"


TO_DOCUMENTS_SQL = f"""
SELECT seq,
       coalesce({_STRIP_SQL.format(c='device_id')}, '') || '→' || coalesce({_STRIP_SQL.format(c='name')}, '') AS doc_id,
       map_from_entries(list_filter([
         {_doc_entry_sql('id', 'device_id')},
         {_doc_entry_sql('temperature', TEXT_SQL.format(c='temperature'))},
         {_doc_entry_sql('name', 'name')},
         {_doc_entry_sql('timestamp', 'CAST(ts AS VARCHAR)')},
         {_doc_entry_sql('location', 'location')}], lambda x: x IS NOT NULL)) AS source
FROM thermo_readings
"""


def device_sum_max_min(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: readings, and sum, highest and lowest usable temperature."""
    return reports.device_sum_max_min(readings(spark, folder))


USABLE_SQL = "CASE WHEN NOT isnan(temperature) THEN temperature END"

DEVICE_SUM_MAX_MIN_SQL = f"""
SELECT device_id, count(*) AS readings, sum({USABLE_SQL}) AS sum_temperature,
       max({USABLE_SQL}) AS max_temperature, min({USABLE_SQL}) AS min_temperature
FROM thermo_readings GROUP BY device_id
"""


def hottest_reading_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, its hottest usable reading; the later one wins ties."""
    return reports.hottest_per_device(readings(spark, folder))


HOTTEST_READING_PER_DEVICE_SQL = """
SELECT device_id, seq, temperature, name, ts, location FROM thermo_readings
WHERE temperature IS NOT NULL AND NOT isnan(temperature)
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY temperature DESC, seq DESC) = 1
"""


def device_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and UTC day: readings, normal and abnormal counts, lowest, highest and mean temperature."""
    return reports.device_daily_summary(readings(spark, folder))


DAY_SQL = "CAST(make_timestamp(ts * 1000000) AS DATE)"

DEVICE_DAILY_SUMMARY_SQL = f"""
SELECT device_id, {DAY_SQL} AS day, count(*) AS readings,
       CAST(count(*) FILTER (WHERE {IN_BAND_SQL}) AS BIGINT) AS normal,
       CAST(count(*) - count(*) FILTER (WHERE {IN_BAND_SQL}) AS BIGINT) AS abnormal,
       min({USABLE_SQL}) AS min_temperature, max({USABLE_SQL}) AS max_temperature,
       avg({USABLE_SQL}) AS avg_temperature
FROM thermo_readings GROUP BY device_id, day
"""


def late_arrival_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: readings, late arrivals (over 60 s), readings stamped after arrival, worst delay."""
    return reports.late_arrivals(readings(spark, folder))


LATE_ARRIVAL_COUNTS_SQL = """
WITH d AS (SELECT device_id, epoch_us(received_at) / 1000000.0 - ts AS delay FROM thermo_readings)
SELECT device_id, count(*) AS readings, count(*) FILTER (WHERE delay > 60) AS late,
       count(*) FILTER (WHERE delay < 0) AS ahead, max(delay) AS max_delay_seconds
FROM d GROUP BY device_id
"""


def latest_status_per_traveller(spark: SparkSession, folder: str) -> DataFrame:
    """Per traveller name, the last reading received and whether it was normal."""
    latest = reports.latest_per_key(readings(spark, folder), "name", "seq",
                                    ["seq", "device_id", "temperature", "ts", "location"])
    return latest.withColumn("normal", band.in_band("temperature"))


LATEST_STATUS_PER_TRAVELLER_SQL = f"""
SELECT name, seq, device_id, temperature, ts, location, {IN_BAND_SQL} AS normal
FROM thermo_readings WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq DESC) = 1
"""


def approx_distinct_travellers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct travellers per location and UTC day (HyperLogLog++, about 1% error)."""
    df = readings(spark, folder)
    return reports.approx_distinct(df, ["location", reports.utc_day("ts").alias("day")], "name",
                                   "travellers_approx")


def approx_temperature_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of usable temperature per device."""
    df = readings(spark, folder).filter(band.usable("temperature"))
    return reports.approx_percentiles(df, "device_id", "temperature", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
