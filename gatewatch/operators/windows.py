"""Time windows and count windows per device.

Time windows are grouped aggregations. Numbers are aggregated in part before the
shuffle; whole readings are dealt out by device and hour, so a hot device spreads
over many tasks. Count windows are taken while the bucketed ordered scan numbers
each device's readings; those that reach over the end of a bucket are put together
by a grouped aggregation over (device, firing), again with no per-key task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch.functions import band
from gatewatch.operators.ordered import positions

READING_PAYLOAD = ("seq", "temperature", "name", "ts", "location")

#: Readings of a device in one hour that only a wrong clock explains, such as one that was never set.
CROWD = 100_000


def event_time(ts: str = "ts") -> Column:
    """Epoch seconds as a timestamp (an instant, independent of the session time zone)."""
    return F.timestamp_seconds(F.col(ts))


def hour_number(time: Column) -> Column:
    """Hours from the epoch to ``time``, rounded down."""
    return F.floor(F.unix_seconds(time) / 3600)


def by_heat(payload: tuple[str, ...] = READING_PAYLOAD, temp: str = "temperature",
            tie: str = "seq") -> Column:
    """A whole reading as a struct that compares by temperature, then by ``tie``."""
    rest = [c for c in payload if c not in (temp, tie)]
    return F.struct(F.col(temp).alias(temp), F.col(tie).alias(tie), *rest)


def hottest(payload: tuple[str, ...] = READING_PAYLOAD, temp: str = "temperature",
            tie: str = "seq") -> Column:
    """The whole reading with the highest temperature; on a tie the larger ``tie`` wins.

    Structs compare field by field, so the maximum of ``(temperature, tie, payload)``
    is that reading; the result struct holds the payload fields by name.
    """
    return F.max(by_heat(payload, temp, tie))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """The same rows, dealt evenly over shuffle partitions that adaptive execution keeps small.

    A maximum of whole readings sorts the rows of a task first, which takes memory for all of them. A
    split of a compressed file holds millions of rows, a partition dealt here a bounded amount of data.
    """
    return df.repartition(*keys)


def time_window_best(df: DataFrame, size: str, slide: str | None = None, device: str = "device_id",
                     ts: str = "ts", temp: str = "temperature",
                     payload: tuple[str, ...] = READING_PAYLOAD) -> DataFrame:
    """Hottest usable reading per device and epoch-aligned window ``[start, start + size)``.

    A task finds all windows of a device that start in one hour, so each reading is sent once and copied to its windows there.
    Only readings whose windows start in two hours are sent twice. An hour with over ``CROWD`` readings of a device is too much for one
    task: those are dealt out evenly, and the hottest that each task finds are compared.
    """
    columns = dict.fromkeys([device, ts, temp, *payload])
    time, step = event_time(ts), slide or size
    length = F.expr(f"INTERVAL '{size}'")
    # Windows that hold a reading start less than their length before it.
    earliest = time - length + F.expr("INTERVAL '1 microsecond'")
    hours = F.sequence(hour_number(earliest), hour_number(time))
    usable = df.filter(band.usable(temp)).select(*columns, F.explode(hours).alias("_hour"))

    def best(rows: DataFrame) -> DataFrame:
        # With a slide longer than the windows, some readings are in none.
        latest = rows.select("*", F.window(time, step)["start"].alias("_latest")).where(F.col("_latest") >= earliest)
        starts = F.sequence("_latest", earliest, -F.expr(f"INTERVAL '{step}'"))
        members = latest.select(*columns, "_hour", F.explode(starts).alias("window_start")).where(hour_number(F.col("window_start")) == F.col("_hour"))
        return members.groupBy(device, "_hour", "window_start").agg(hottest(payload, temp).alias("_best"))

    hour = [device, "_hour"]
    crowded = F.broadcast(usable.groupBy(*hour).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > CROWD).select(*hour))
    single = best(spread(usable.join(crowded, hour, "left_anti"), *hour))
    shared = best(spread(usable.join(crowded, hour, "left_semi"), device, ts, "seq"))
    return single.unionByName(shared).select(device, "window_start", (F.col("window_start") + length).alias("window_end"),
                                             *[F.col(f"_best.{c}").alias(c) for c in payload])


def time_window_aggregate(df: DataFrame, size: str, aggs: list[Column], device: str = "device_id",
                          ts: str = "ts", slide: str | None = None) -> DataFrame:
    """Caller's aggregates per device and time window (incremental on streams)."""
    win = F.window(event_time(ts), size, slide) if slide else F.window(event_time(ts), size)
    agg = df.groupBy(device, win.alias("w")).agg(*aggs)
    return agg.select(device, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *[c for c in agg.columns if c not in (device, "w")])


def temperature_stats(temp: str = "temperature") -> list[Column]:
    t = band.usable_or_null(temp)
    return [F.count(F.lit(1)).alias("readings"), F.max(t).alias("max_temperature"),
            F.min(t).alias("min_temperature"), F.sum(t).alias("sum_temperature")]


def count_window_best(df: DataFrame, size: int, slide: int, device: str = "device_id",
                      order: str = "seq", temp: str = "temperature",
                      payload: tuple[str, ...] = READING_PAYLOAD,
                      n_buckets: int | None = None) -> DataFrame:
    """Count windows per device: at every ``slide``-th usable reading, the hottest of the
    last ``size`` (fewer at the start). A window fires only once its last reading exists.

    The hottest of the readings before it is found for each reading while they are numbered, within its bucket. The last
    readings of a bucket are also passed on to the firings ``n`` after it with ``n - size < m <= n``, ``m`` being their position.
    A firing is real when its own position ``n`` is present among its members.
    """
    numbered = positions(df.filter(band.usable(temp)), [device], [order], "_pos", n_buckets, [by_heat(payload, temp, order).alias("_own")],
                         {"_best": (F.max("_own"), 1 - size, 0), "_left": (F.count(F.lit(1)), 0, size - 1)})
    pos, left = F.col("_pos"), F.col("_left")  # rows of the bucket from this one on, up to size
    needed = numbered.where((pos % slide == 0) | (left < size))
    fires = F.filter(F.sequence(pos, pos + (size - 1)), lambda n: (n % slide == 0) & ((n == pos) | (n >= pos + left)))
    exploded = needed.select(device, "_pos", "_best", "_own", F.explode(fires).alias("fire_position"))
    member = F.when(pos == F.col("fire_position"), F.col("_best")).otherwise(F.col("_own"))
    members = exploded.select(device, "fire_position", "_pos", member.alias("_best")).select(device, "fire_position", "_pos", "_best.*")
    agg = spread(members, device, "fire_position").groupBy(device, "fire_position").agg(
        F.max("_pos").alias("_last"), hottest(payload, temp, order).alias("_best"))
    return (agg.filter(F.col("_last") == F.col("fire_position"))
               .select(device, "fire_position", *[F.col(f"_best.{c}").alias(c) for c in payload]))
