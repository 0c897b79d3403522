"""Data-quality and operations reports over the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch import tables
from gatewatch.functions import band
from gatewatch.operators.calibration import corrected_means
from gatewatch.operators.reports import utc_hour
from gatewatch.plans.readings import IN_BAND_SQL, readings

# Temperatures a working thermometer can report for a living person, in degrees Celsius.
PLAUSIBLE_LOW = 30.0
PLAUSIBLE_HIGH = 45.0


def abnormal_rate_by_device_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and UTC hour of device time: readings, abnormal readings and their share.

    A thermometer whose abnormal share jumps while its neighbours' does not is
    more likely faulty than the travellers it screens.
    """
    df = readings(spark, folder)
    agg = df.groupBy("device_id", utc_hour("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(band.out_of_band("temperature")).alias("abnormal"))
    return agg.withColumn("abnormal_rate", F.col("abnormal") / F.col("readings"))


ABNORMAL_RATE_BY_DEVICE_HOUR_SQL = f"""
SELECT device_id, make_timestamp((ts - ((ts % 3600) + 3600) % 3600) * 1000000) AS hour_start,
       count(*) AS readings, count(*) FILTER (WHERE NOT {IN_BAND_SQL}) AS abnormal,
       count(*) FILTER (WHERE NOT {IN_BAND_SQL}) / count(*) AS abnormal_rate
FROM thermo_readings GROUP BY device_id, hour_start
"""


def replays_by_topic_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per gate topic and UTC day of arrival: lines delivered, distinct messages and replays."""
    lines = tables.read_table(spark, folder, tables.READING_LINES)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / F.lit(86400)).cast("int"))
    agg = lines.groupBy("topic", day.alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("seq").alias("messages"))
    return agg.withColumn("replays", F.col("lines") - F.col("messages"))


REPLAYS_BY_TOPIC_DAY_SQL = """
SELECT topic, DATE '1970-01-01' + CAST(floor(epoch(received_at) / 86400) AS INTEGER) AS day, count(*) AS lines, count(DISTINCT seq) AS messages,
       count(*) - count(DISTINCT seq) AS replays
FROM thermo_lines GROUP BY topic, day
"""


def implausible_readings_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: readings, unusable ones (null or NaN) and usable ones outside the
    range a working thermometer can report (below 30 or above 45 degrees)."""
    t = F.col("temperature")
    usable = band.usable("temperature")
    implausible = usable & ((t < PLAUSIBLE_LOW) | (t > PLAUSIBLE_HIGH))
    return readings(spark, folder).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(~usable).alias("unusable"),
        F.count_if(implausible).alias("implausible"))


IMPLAUSIBLE_READINGS_PER_DEVICE_SQL = """
SELECT device_id, count(*) AS readings,
       count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS unusable,
       count(*) FILTER (WHERE NOT isnan(temperature) AND (temperature < 30 OR temperature > 45)) AS implausible
FROM thermo_readings GROUP BY device_id
"""


def traveller_daily_screenings(spark: SparkSession, folder: str) -> DataFrame:
    """Per traveller name and UTC day of device time: screenings, distinct devices passed,
    abnormal screenings and the highest usable temperature — the follow-up list for
    travellers screened repeatedly or abnormally."""
    from gatewatch.operators.reports import utc_day

    df = readings(spark, folder).filter(F.col("name").isNotNull())
    return df.groupBy("name", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("screenings"), F.countDistinct("device_id").alias("devices"),
        F.count_if(band.out_of_band("temperature")).alias("abnormal"),
        F.max(band.usable_or_null("temperature")).alias("max_temperature"))


TRAVELLER_DAILY_SCREENINGS_SQL = f"""
SELECT name, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count(*) AS screenings,
       count(DISTINCT device_id) AS devices, count(*) FILTER (WHERE NOT {IN_BAND_SQL}) AS abnormal,
       max(CASE WHEN NOT isnan(temperature) THEN temperature END) AS max_temperature
FROM thermo_readings WHERE name IS NOT NULL GROUP BY name, day
"""


def compare_thermometers(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature of each device, as measured and corrected for which travellers it happened to measure."""
    return corrected_means(readings(spark, folder))
