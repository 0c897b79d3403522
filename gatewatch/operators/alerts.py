"""Change alerts per traveller: out-of-band readings and sudden jumps.

Per key in arrival order, a reading alerts ``out_of_band`` when it is outside
the band, otherwise ``jump`` when the previous reading qualifies and the
absolute change exceeds the threshold. Every counted reading, abnormal ones
too, becomes the next previous value. Differences are plain doubles: 37.1 after
36.3 differs by 0.8000000000000043 and alerts.

The batch form uses the skew-proof "previous row" scan; the streaming form
(:mod:`gatewatch.streaming.state`) keeps the last value per key as state and
applies :func:`alert_rule` to the same columns, so both agree row for row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch.functions import band
from gatewatch.operators.ordered import previous_value

JUMP_THRESHOLD = 0.8
ALERT_COLUMNS = ["seq", "name", "device_id", "temperature", "previous", "delta", "reason"]


def alert_rule(temp: Column, previous: Column, threshold: float = JUMP_THRESHOLD,
               positive_previous: bool = True,
               low: float = band.NORMAL_LOW, high: float = band.NORMAL_HIGH) -> Column:
    """The alert reason for one reading given the previous one, or null for no alert."""
    outside = (temp < F.lit(low)) | (temp > F.lit(high))
    qualifies = previous.isNotNull()
    if positive_previous:
        qualifies = qualifies & (previous > F.lit(0.0))
    jump = qualifies & (F.abs(temp - previous) > F.lit(threshold))
    return (F.when(outside, F.lit("out_of_band"))
             .when(F.coalesce(jump, F.lit(False)), F.lit("jump")))


def change_alerts(df: DataFrame, key: str = "name", order: str = "seq", temp: str = "temperature",
                  threshold: float = JUMP_THRESHOLD, positive_previous: bool = True,
                  extra: tuple[str, ...] = (), n_buckets: int | None = None) -> DataFrame:
    """One row per alert: seq, name, device_id, temperature, previous, delta, reason (+ ``extra``).

    Rows with a null key or a null or NaN temperature are skipped and change nothing.
    """
    counted = (df.filter(F.col(key).isNotNull() & band.usable(temp))
                 .select(order, key, "device_id", temp, *extra))
    with_prev = previous_value(counted, [key], [order], temp, "previous", n_buckets)
    t, p = F.col(temp), F.col("previous")
    reasoned = with_prev.select("*", alert_rule(t, p, threshold, positive_previous).alias("reason"))
    return (reasoned.filter(F.col("reason").isNotNull())
                    .select(order, key, "device_id", temp, "previous",
                            F.abs(t - p).alias("delta"), "reason", *extra))
