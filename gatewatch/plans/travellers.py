"""Contact tracing and routes of travellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewatch.operators import contacts
from gatewatch.plans.readings import readings


def exposed_travellers(spark: SparkSession, folder: str) -> DataFrame:
    """Travellers screened at the same gate within a minute of another traveller's fever reading."""
    return contacts.exposures(readings(spark, folder))


EXPOSED_TRAVELLERS_SQL = """
WITH r AS (SELECT DISTINCT seq, device_id, name, ts, temperature FROM thermo_readings WHERE name IS NOT NULL AND ts <> 0)
SELECT name, count(*) AS exposures, min(ts) AS first_ts, max(ts) AS last_ts FROM r
WHERE EXISTS (SELECT 1 FROM r f WHERE f.device_id = r.device_id AND f.name <> r.name AND f.ts BETWEEN r.ts - 60 AND r.ts + 60
                AND f.temperature > 37.2::DOUBLE AND NOT isnan(f.temperature))
GROUP BY name
"""


def traveller_route(spark: SparkSession, folder: str) -> DataFrame:
    """The gates each traveller passed in a day, in order, with the seconds between screenings."""
    return contacts.daily_routes(readings(spark, folder))


TRAVELLER_ROUTE_SQL = """
WITH r AS (SELECT DISTINCT seq, device_id, name, ts, CAST(make_timestamp(ts * 1000000) AS DATE) AS day FROM thermo_readings WHERE name IS NOT NULL),
g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY name, day ORDER BY ts, seq) AS gap FROM r)
SELECT name, day, list(device_id ORDER BY ts, seq) AS gates, coalesce(list(gap ORDER BY ts, seq) FILTER (WHERE gap IS NOT NULL), []) AS gap_seconds
FROM g GROUP BY name, day
"""
