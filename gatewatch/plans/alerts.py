"""Change alerts per traveller and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewatch.operators import alerts, reports
from gatewatch.plans.readings import readings


def change_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-band readings and jumps of more than 0.8 from a positive previous reading."""
    return alerts.change_alerts(readings(spark, folder))


def change_alerts_any_previous(spark: SparkSession, folder: str) -> DataFrame:
    """The same rule where a jump needs only that a previous reading exists."""
    return alerts.change_alerts(readings(spark, folder), positive_previous=False)


def _alerts_sql(positive: bool) -> str:
    cond = "previous > 0 AND " if positive else "previous IS NOT NULL AND "
    return f"""
WITH c AS (
  SELECT seq, name, device_id, temperature, ts, location,
         lag(temperature) OVER (PARTITION BY name ORDER BY seq) AS previous
  FROM thermo_readings WHERE name IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)),
r AS (
  SELECT *, CASE WHEN temperature < 36.3::DOUBLE OR temperature > 37.2::DOUBLE THEN 'out_of_band'
                 WHEN {cond}abs(temperature - previous) > 0.8::DOUBLE THEN 'jump' END AS reason
  FROM c)
SELECT seq, name, device_id, temperature, previous, abs(temperature - previous) AS delta, reason, ts, location
FROM r WHERE reason IS NOT NULL
"""


_ALERTS_WITH_PLACE_SQL = _alerts_sql(True)
CHANGE_ALERTS_SQL = ("SELECT seq, name, device_id, temperature, previous, delta, reason FROM ("
                     + _ALERTS_WITH_PLACE_SQL + ")")
CHANGE_ALERTS_ANY_PREVIOUS_SQL = ("SELECT seq, name, device_id, temperature, previous, delta, reason FROM ("
                                  + _alerts_sql(False) + ")")


def traveller_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per traveller by reason."""
    return reports.alert_counts(alerts.change_alerts(readings(spark, folder)), ["name"])


TRAVELLER_ALERT_COUNTS_SQL = f"""
SELECT name, count(*) FILTER (WHERE reason = 'out_of_band') AS out_of_band,
       count(*) FILTER (WHERE reason = 'jump') AS jump
FROM ({_ALERTS_WITH_PLACE_SQL}) GROUP BY name
"""


def location_hourly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per screening location and UTC hour, by reason."""
    found = alerts.change_alerts(readings(spark, folder), extra=("ts", "location"))
    return reports.alert_counts(found, ["location", reports.utc_hour("ts").alias("hour_start")])


LOCATION_HOURLY_ALERTS_SQL = f"""
SELECT location, make_timestamp((ts - ((ts % 3600) + 3600) % 3600) * 1000000) AS hour_start,
       count(*) FILTER (WHERE reason = 'out_of_band') AS out_of_band,
       count(*) FILTER (WHERE reason = 'jump') AS jump
FROM ({_ALERTS_WITH_PLACE_SQL}) GROUP BY location, hour_start
"""


def alert_burst_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute windows in which a location raises at least five alerts and more than twice its usual number."""
    found = alerts.change_alerts(readings(spark, folder), extra=("location", "received_at"))
    return reports.bursts(found, "location", "received_at")


ALERT_BURST_BY_LOCATION_SQL = f"""
WITH a AS (SELECT location, epoch_us(received_at) // 600000000 AS w, count(*) AS alerts
           FROM ({_ALERTS_WITH_PLACE_SQL.replace("ts, location", "ts, location, received_at")}) GROUP BY location, w),
b AS (SELECT *, sum(alerts) OVER (PARTITION BY location) / (max(w) OVER (PARTITION BY location) - min(w) OVER (PARTITION BY location) + 1) AS baseline FROM a)
SELECT location, make_timestamp(w * 600000000) AS window_start, alerts, baseline FROM b WHERE alerts >= 5 AND alerts > 2 * baseline
"""
