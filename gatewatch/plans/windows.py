"""Jobs in arrival order or over windows: running aggregates, time and count windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewatch.operators import running, windows
from gatewatch.plans.readings import IN_BAND_SQL, USABLE_SQL, readings


def running_class_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of normal and abnormal readings in arrival order."""
    return running.running_class_count(readings(spark, folder))


RUNNING_CLASS_COUNT_SQL = f"""
WITH c AS (SELECT seq, CASE WHEN {IN_BAND_SQL} THEN 'normal' ELSE 'abnormal' END AS class FROM thermo_readings)
SELECT seq, class, count(*) OVER (PARTITION BY class ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count FROM c
"""


def running_max_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Highest temperature so far per device, one row per reading; other fields from the device's first reading."""
    return running.running_extreme_per_device(readings(spark, folder), "max", "max_temperature")


def _running_extreme_sql(fn: str, out: str) -> str:
    return f"""
SELECT seq, device_id,
       {fn}({USABLE_SQL}) OVER (PARTITION BY device_id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {out},
       first(name) OVER w AS name, first(ts) OVER w AS ts, first(location) OVER w AS location
FROM thermo_readings
WINDOW w AS (PARTITION BY device_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


RUNNING_MAX_PER_DEVICE_SQL = _running_extreme_sql("max", "max_temperature")


def running_min_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest temperature so far per device, one row per reading; other fields from the device's first reading."""
    return running.running_extreme_per_device(readings(spark, folder), "min", "min_temperature")


RUNNING_MIN_PER_DEVICE_SQL = _running_extreme_sql("min", "min_temperature")


def running_reduce_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, highest temperature and earliest ts so far, name and location blanked after the first reading."""
    return running.running_reduce_per_device(readings(spark, folder))


RUNNING_REDUCE_PER_DEVICE_SQL = f"""
WITH r AS (
  SELECT seq, device_id, temperature, name, ts, location,
         row_number() OVER w AS n, max({USABLE_SQL}) OVER w AS mx, min(ts) OVER w AS mn
  FROM thermo_readings
  WINDOW w AS (PARTITION BY device_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, device_id,
       CASE WHEN n = 1 THEN temperature ELSE mx END AS temperature,
       CASE WHEN n = 1 THEN name ELSE '' END AS name,
       CASE WHEN n = 1 THEN ts ELSE mn END AS ts,
       CASE WHEN n = 1 THEN location ELSE '' END AS location
FROM r
"""


def hottest_tumbling_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hottest reading per device in each 4-second event-time window."""
    return windows.time_window_best(readings(spark, folder), "4 seconds")


def hottest_sliding_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hottest reading per device in 4-second windows starting every 2 seconds."""
    return windows.time_window_best(readings(spark, folder), "4 seconds", "2 seconds")


def _window_sql(size: int, slide: int) -> str:
    return f"""
WITH u AS (SELECT * FROM thermo_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
s AS (SELECT u.*, (ts - ((ts % {slide}) + {slide}) % {slide}) - k * {slide} AS ws
      FROM u, range(0, {size // slide}) t(k))
SELECT device_id, make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + {size}) * 1000000) AS window_end, seq, temperature, name, ts, location
FROM s
QUALIFY row_number() OVER (PARTITION BY device_id, ws ORDER BY temperature DESC, seq DESC) = 1
"""


HOTTEST_TUMBLING_TIME_SQL = _window_sql(4, 4)
HOTTEST_SLIDING_TIME_SQL = _window_sql(4, 2)


def window_incremental_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, highest, lowest and sum of temperature per device and 4-second window."""
    return windows.time_window_aggregate(readings(spark, folder), "4 seconds", windows.temperature_stats())


WINDOW_INCREMENTAL_STATS_SQL = f"""
WITH s AS (SELECT *, ts - ((ts % 4) + 4) % 4 AS ws FROM thermo_readings)
SELECT device_id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 4) * 1000000) AS window_end,
       count(*) AS readings, max({USABLE_SQL}) AS max_temperature, min({USABLE_SQL}) AS min_temperature,
       sum({USABLE_SQL}) AS sum_temperature
FROM s GROUP BY device_id, ws
"""


def hottest_every_third(spark: SparkSession, folder: str) -> DataFrame:
    """Tumbling count window of 3 readings per device; an incomplete tail never fires."""
    return windows.count_window_best(readings(spark, folder), 3, 3)


def hottest_sliding_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every second reading, the hottest of the device's last five (fewer at the start)."""
    return windows.count_window_best(readings(spark, folder), 5, 2)


def _count_window_sql(size: int, slide: int) -> str:
    return f"""
WITH u AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY seq) AS pos FROM thermo_readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
f AS (SELECT device_id, pos AS fire_position FROM u WHERE pos % {slide} = 0)
SELECT f.device_id, f.fire_position, u.seq, u.temperature, u.name, u.ts, u.location
FROM f JOIN u ON u.device_id = f.device_id AND u.pos BETWEEN f.fire_position - {size - 1} AND f.fire_position
QUALIFY row_number() OVER (PARTITION BY f.device_id, f.fire_position ORDER BY u.temperature DESC, u.pos DESC) = 1
"""


HOTTEST_EVERY_THIRD_SQL = _count_window_sql(3, 3)
HOTTEST_SLIDING_COUNT_SQL = _count_window_sql(5, 2)
