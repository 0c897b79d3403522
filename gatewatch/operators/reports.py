"""Screening reports: per device, per day, per location and per traveller summaries.

All are grouped aggregations with partial aggregation before the shuffle, so
the shuffled volume is bounded by the number of groups per task, not by rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.functions import band


def utc_day(ts: str = "ts"):
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: str = "ts"):
    """Start of the UTC hour holding epoch seconds ``ts``, as a timestamp."""
    return F.timestamp_seconds(F.col(ts) - F.pmod(F.col(ts), F.lit(3600)))


def device_sum_max_min(df: DataFrame, device: str = "device_id", temp: str = "temperature") -> DataFrame:
    t = band.usable_or_null(temp)
    return df.groupBy(device).agg(F.count(F.lit(1)).alias("readings"), F.sum(t).alias("sum_temperature"),
                                  F.max(t).alias("max_temperature"), F.min(t).alias("min_temperature"))


def hottest_per_device(df: DataFrame, device: str = "device_id", temp: str = "temperature",
                       payload: tuple[str, ...] = ("seq", "temperature", "name", "ts", "location")) -> DataFrame:
    from gatewatch.operators.windows import hottest, spread

    best = hottest(payload, temp, "seq")
    usable = df.filter(band.usable(temp)).select(*dict.fromkeys([device, temp, *payload]))
    return (spread(usable, device, "seq").groupBy(device).agg(best.alias("_b"))
              .select(device, *[F.col(f"_b.{c}").alias(c) for c in payload]))


def device_daily_summary(df: DataFrame, device: str = "device_id", temp: str = "temperature",
                         ts: str = "ts") -> DataFrame:
    t = band.usable_or_null(temp)
    normal = F.count_if(band.in_band(temp))
    agg = df.groupBy(device, utc_day(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), normal.alias("normal"),
        F.min(t).alias("min_temperature"), F.max(t).alias("max_temperature"),
        F.avg(t).alias("avg_temperature"))
    return agg.select(device, "day", "readings", "normal",
                      (F.col("readings") - F.col("normal")).alias("abnormal"),
                      "min_temperature", "max_temperature", "avg_temperature")


def late_arrivals(df: DataFrame, device: str = "device_id", ts: str = "ts",
                  received: str = "received_at", late_after: float = 60.0) -> DataFrame:
    """Delay = arrival (epoch seconds with fraction) minus device time."""
    delay = F.unix_micros(F.col(received)) / F.lit(1_000_000.0) - F.col(ts)
    return (df.select(device, delay.alias("_d")).groupBy(device)
              .agg(F.count(F.lit(1)).alias("readings"), F.count_if(F.col("_d") > late_after).alias("late"),
                   F.count_if(F.col("_d") < 0).alias("ahead"), F.max("_d").alias("max_delay_seconds")))


def latest_per_key(df: DataFrame, key: str, order: str, payload: list[str]) -> DataFrame:
    """The row with the largest ``order`` per non-null key."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.max_by(F.struct(*payload), F.col(order)).alias("_l"))
              .select(key, *[F.col(f"_l.{c}").alias(c) for c in payload]))


def alert_counts(alerts: DataFrame, keys: list) -> DataFrame:
    return alerts.groupBy(*keys).agg(
        F.count_if(F.col("reason") == "out_of_band").alias("out_of_band"),
        F.count_if(F.col("reason") == "jump").alias("jump"))


def approx_distinct(df: DataFrame, keys: list, value: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per group; mergeable partial sketches, fixed memory per group."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(out))


def approx_percentiles(df: DataFrame, key: str, value: str, probabilities: dict[str, float],
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per key with mergeable sketches (rank error about 1/accuracy)."""
    ps = list(probabilities.values())
    agg = df.groupBy(key).agg(F.percentile_approx(value, ps, accuracy).alias("_q"))
    return agg.select(key, *[F.col("_q")[i].alias(name) for i, name in enumerate(probabilities)])


def top_n(counts: DataFrame, n: int, value: str = "count", tie: str = "word", rank: str = "rank") -> DataFrame:
    """The ``n`` largest counts (ties by ``tie`` ascending), ranked 1..n."""
    top = counts.orderBy(F.col(value).desc(), F.col(tie).asc()).limit(n)
    w = Window.orderBy(F.col(value).desc(), F.col(tie).asc())
    return top.select(F.row_number().over(w).cast("int").alias(rank), tie, value)


def bursts(events: DataFrame, group: str, time: str, minutes: int = 10, least: int = 5, times: int = 2) -> DataFrame:
    """Windows in which a group has at least ``least`` events and over ``times`` its own mean: ``window_start, alerts, baseline``.

    The mean is taken over all windows from the group's first event to its last, empty ones too. Null is a group of its own.
    """
    seconds = 60 * minutes
    window = F.floor(F.unix_micros(time) / (seconds * 1_000_000)).alias("window")
    counts = events.groupBy(group, window).agg(F.count(F.lit(1)).alias("alerts"))
    whole = Window.partitionBy(group)
    spread = F.max("window").over(whole) - F.min("window").over(whole) + 1
    told = counts.select("*", F.sum("alerts").over(whole).alias("total"), spread.alias("windows"))
    return told.where((F.col("alerts") >= least) & (F.col("alerts") * F.col("windows") > times * F.col("total"))).select(
        group, F.timestamp_seconds(F.col("window") * seconds).alias("window_start"), "alerts", (F.col("total") / F.col("windows")).alias("baseline"))
