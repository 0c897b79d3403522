"""Where travellers were, and whom they met."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.functions import band

#: Seconds of a device's day that one task looks at together.
STRETCH = 3600


def exposures(df: DataFrame, seconds: int = 60, fever: float = band.NORMAL_HIGH) -> DataFrame:
    """Travellers with a reading at most ``seconds`` from another name's fever at the same device: ``name, exposures, first_ts, last_ts``.

    Nobody is paired with anybody. Of the fevers near a reading, the first and the last name in the alphabet are enough:
    if both are the reading's own name, there is no other. Each reading is sent once, to the task of its device and stretch of time, so a
    busy device spreads over many tasks; only fevers near the end of a stretch are also sent to the next one.

    Readings equal in ``seq`` are copies and count once; those without a name or device, or with a ``ts`` of 0, are left out.
    """
    rows = df.where(F.col("device_id").isNotNull() & F.col("name").isNotNull() & (F.col("ts") != 0))
    hot = F.coalesce(band.usable("temperature") & (F.col("temperature") > fever), F.lit(False))
    home, before, after = (F.floor((F.col("ts") + shift) / STRETCH) for shift in (0, -seconds, seconds))
    stretches = F.when(hot, F.array_distinct(F.array(home, before, after))).otherwise(F.array(home))
    placed = rows.select("seq", "device_id", "name", "ts", hot.alias("hot"), F.explode(stretches).alias("stretch")).repartition("device_id", "stretch")

    # Copies follow each other in this order, which also serves the frames below: rows are sorted once.
    in_order = Window.partitionBy("device_id", "stretch").orderBy("ts", "seq")
    reading = F.struct("ts", "seq")
    once = placed.withColumn("copy", F.lag(reading).over(in_order).eqNullSafe(reading)).where("NOT copy")

    near = Window.partitionBy("device_id", "stretch").orderBy("ts").rangeBetween(-seconds, seconds)
    feverish = F.when(F.col("hot"), F.col("name"))
    met = once.select("name", "ts", "stretch", F.min(feverish).over(near).alias("low"), F.max(feverish).over(near).alias("high"))
    exposed = met.where((home == F.col("stretch")) & ((F.col("low") != F.col("name")) | (F.col("high") != F.col("name"))))
    return exposed.groupBy("name").agg(F.count(F.lit(1)).alias("exposures"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def daily_routes(df: DataFrame) -> DataFrame:
    """For each name and UTC day of ``ts``, the devices passed in order and the seconds between them: ``name, day, gates, gap_seconds``.

    Screenings of one second are in order of ``seq``; readings equal in ``seq`` count once, those without a name are left out.
    """
    rows = df.where(F.col("name").isNotNull()).select("seq", "name", "device_id", "ts").dropDuplicates(["seq"])
    day = F.to_date(F.timestamp_seconds("ts"))
    stops = rows.groupBy("name", day.alias("day")).agg(F.sort_array(F.collect_list(F.struct("ts", "seq", "device_id"))).alias("stops"))
    times, others = F.col("stops.ts"), F.size("stops") - 1
    gaps = F.zip_with(F.slice(times, 2, others), F.slice(times, 1, others), lambda after, before: after - before)
    return stops.select("name", "day", F.col("stops.device_id").alias("gates"), gaps.alias("gap_seconds"))
