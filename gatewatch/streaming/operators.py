"""Streaming forms of the windowed and counting operators.

Event-time windows on a stream need a watermark: it bounds the state kept per
open window and decides when a window is final. Rows whose event time is older
than the watermark are dropped, so a stream equals the batch result only for
rows that arrive within the allowed delay; in append mode a window is emitted
once the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.functions import band
from gatewatch.operators.windows import READING_PAYLOAD, hottest
from gatewatch.streaming.jobs import batch_name, run_batches

EVENT_TIME = "event_time"


def with_event_time(df: DataFrame, ts: str = "ts", delay: str = "10 minutes") -> DataFrame:
    """Add ``event_time`` from epoch seconds and a watermark that trails it by ``delay``."""
    return df.withColumn(EVENT_TIME, F.timestamp_seconds(F.col(ts))).withWatermark(EVENT_TIME, delay)


def stream_window_best(df: DataFrame, size: str, slide: str | None = None, delay: str = "10 minutes",
                       device: str = "device_id", temp: str = "temperature",
                       payload: tuple[str, ...] = READING_PAYLOAD) -> DataFrame:
    """Hottest reading per device and event-time window on a stream (append mode)."""
    timed = with_event_time(df.filter(band.usable(temp)), delay=delay)
    win = F.window(EVENT_TIME, size, slide) if slide else F.window(EVENT_TIME, size)
    agg = timed.groupBy(device, win.alias("w")).agg(hottest(payload, temp).alias("_best"))
    return agg.select(device, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *[F.col(f"_best.{c}").alias(c) for c in payload])


COUNTER_SCHEMA = "batch_id long, total long, normal long, abnormal long"


def count_screened_stream(spark: SparkSession, df: DataFrame, counters_root: str, checkpoint: str,
                          passed_root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Count total, normal and abnormal readings of a stream, each micro-batch exactly once.

    Every batch writes its counters (and, if given, its passed-on rows) to folders
    named by query and batch, replacing an earlier attempt of the same batch, so a retried
    batch is not counted twice. Returns the summed counters.
    """
    normal = band.in_band("temperature")

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(spark, checkpoint, batch_id)
        if passed_root:
            (batch.withColumn("verdict", band.verdict("temperature"))
                  .write.mode("overwrite").parquet(f"{passed_root}/batch={name}"))
        counts = batch.agg(F.count(F.lit(1)).alias("total"), F.count_if(normal).alias("normal"),
                           F.count_if(~normal).alias("abnormal"))
        counts.write.mode("overwrite").parquet(f"{counters_root}/batch={name}")

    run_batches(df, handle, checkpoint, trigger)
    per_batch = spark.read.parquet(f"{counters_root}/batch=*")
    return per_batch.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                           for c in ("total", "normal", "abnormal")])


COUNT_WINDOW_SCHEMA = ("device_id string, fire_position long, seq long, temperature double, name string, "
                       "ts long, location string")
COUNT_STATE_SCHEMA = ("n long, b_pos array<long>, b_seq array<long>, b_temp array<double>, "
                      "b_name array<string>, b_ts array<long>, b_loc array<string>")


def count_window_step(size: int, slide: int):
    """Per device: number usable readings in seq order across batches and fire every
    ``slide``-th one over the last ``size``; the state keeps the counter and the last
    ``size - 1`` readings."""
    import numpy as np
    import pandas as pd

    fields = ["seq", "temperature", "name", "ts", "location"]

    def step(key, chunks, state):
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values("seq", kind="stable")
        if state.exists:
            n, b_pos, *saved = state.get
            prior = pd.DataFrame({f: list(v) for f, v in zip(fields, saved)})
            prior["pos"] = list(b_pos)
        else:
            n, prior = 0, pd.DataFrame(columns=fields + ["pos"])
        pdf = pdf[fields].copy()
        pdf["pos"] = np.arange(n + 1, n + len(pdf) + 1)
        rows = pd.concat([prior, pdf], ignore_index=True) if len(prior) else pdf.reset_index(drop=True)
        # Positions are consecutive, so the window of firing p is a slice of at most ``size`` rows.
        pos = rows["pos"].to_numpy()
        temps = rows["temperature"].to_numpy(dtype="float64")
        first = int(pos[0])
        out = []
        for p in range(n + 1, n + len(pdf) + 1):
            if p % slide:
                continue
            lo, hi = max(0, p - size + 1 - first), p - first + 1
            best = lo + int(np.lexsort((pos[lo:hi], temps[lo:hi]))[-1])
            r = rows.iloc[best]
            out.append((key[0], p, int(r["seq"]), float(r["temperature"]), r["name"], int(r["ts"]), r["location"]))
        last = n + len(pdf)
        keep = rows[rows["pos"] > last - (size - 1)]
        state.update((last, [int(x) for x in keep["pos"]],
                      *[[None if pd.isna(x) else x for x in keep[f]] for f in fields]))
        if out:
            yield pd.DataFrame(out, columns=["device_id", "fire_position"] + fields)

    return step


def stream_count_window_best(df: DataFrame, size: int, slide: int) -> DataFrame:
    """Count windows per device on a stream of readings (append mode), equal to
    :func:`gatewatch.operators.windows.count_window_best` when the input arrives in seq order.

    A device's rows of one micro-batch are handled together in one Python worker, so
    the source's batch size must be bounded (``maxFilesPerTrigger``, ``maxOffsetsPerTrigger``).
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    from gatewatch.session import ship_package

    ship_package(df.sparkSession)
    usable = df.filter(band.usable("temperature")).select("device_id", "seq", "temperature", "name", "ts",
                                                          "location")
    return usable.groupBy("device_id").applyInPandasWithState(
        count_window_step(size, slide), COUNT_WINDOW_SCHEMA, COUNT_STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)


def stream_running_extremes(df: DataFrame, device: str = "device_id", temp: str = "temperature") -> DataFrame:
    """Highest and lowest usable temperature so far per device, with the fields of the
    device's first reading; in ``update`` mode each micro-batch emits one row per
    changed device (partial aggregation, no Python)."""
    t = band.usable_or_null(temp)
    first = F.min_by(F.struct("name", "ts", "location"), F.col("seq"))
    agg = df.groupBy(device).agg(F.max(t).alias("max_temperature"), F.min(t).alias("min_temperature"),
                                 F.max("seq").alias("seq"), first.alias("_first"))
    return agg.select("seq", device, "max_temperature", "min_temperature",
                      *[F.col(f"_first.{c}").alias(c) for c in ("name", "ts", "location")])
