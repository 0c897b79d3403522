"""Comparing thermometers that measured different travellers.

Each temperature is taken as the mean of its device plus a deviation of its traveller. The least-squares means solve a sparse
linear system with one unknown per device: the travellers are eliminated, as the best deviation of one is the mean of what
the devices leave over. Conjugate gradients solve it with one pass over the travellers who were at several devices a step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.functions import band
from gatewatch.session import shared_dir, ship_package

#: Range that a working thermometer can report.
PLAUSIBLE = (30.0, 45.0)
#: Degrees by which the mean residual of a device may still be off.
TOLERANCE = 1e-11


def corrected_means(df: DataFrame) -> DataFrame:
    """``device_id``, ``readings``, ``raw_mean`` and ``corrected_mean`` of each device with a plausible reading of a named traveller.

    Readings equal in ``seq`` count once. Devices are linked by travellers measured at both, directly or through others; among
    linked devices, the deviations of all readings add up to 0. A device linked to no other keeps its raw mean.
    The driver holds one number for each device, never one for each traveller.
    """
    spark = df.sparkSession
    shared_dir(spark)
    ship_package(spark)
    counted = df.where(F.col("name").isNotNull() & band.usable("temperature") & F.col("temperature").between(*PLAUSIBLE)).select(
        "seq", "device_id", "name", "temperature").dropDuplicates(["seq"])
    cells = counted.groupBy("name", "device_id").agg(F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("total")).checkpoint()
    devices = cells.groupBy("device_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("device_id").toArrow()
    out = "device_id string, readings long, raw_mean double, corrected_mean double"
    if not devices.num_rows:
        return spark.createDataFrame([], out)
    n, totals = (devices.column(c).to_numpy() for c in ("n", "total"))
    numbers = pa.table({"device_id": devices.column("device_id"), "device": np.arange(len(n))})
    shared = (cells.join(F.broadcast(spark.createDataFrame(numbers)), "device_id").groupBy("name")
              .agg(F.collect_list("device").alias("device"), F.collect_list(F.col("n").cast("double")).alias("n"), F.collect_list("total").alias("total"))
              .where(F.size("device") > 1).select("device", "n", "total").checkpoint())

    def left_over(values: np.ndarray | None) -> np.ndarray:
        """By device, what remains of ``values`` (or of the temperatures) once each traveller's mean is taken away."""
        def part(device: np.ndarray, weight: np.ndarray, total: np.ndarray, begins: np.ndarray) -> np.ndarray:
            own = total if values is None else weight * values[device]
            means = np.add.reduceat(own, begins) / np.add.reduceat(weight, begins)
            rest = own - weight * np.repeat(means, np.diff(np.append(begins, len(own))))
            return np.bincount(device, rest, minlength=len(n))
        return _by_device(shared, part, np.add, F.sum, np.zeros(len(n)))

    means = _solve(left_over, totals / n, n)
    groups = _linked(shared, len(n))
    shift = (np.bincount(groups, totals, len(n)) - np.bincount(groups, n * means, len(n))) / np.maximum(np.bincount(groups, n, len(n)), 1)
    return spark.createDataFrame(pa.table({"device_id": devices.column("device_id"), "readings": n, "raw_mean": totals / n,
                                           "corrected_mean": means + shift[groups]}), out)


def _by_device(shared: DataFrame, part: Callable, add: np.ufunc, total: Callable, empty: np.ndarray) -> np.ndarray:
    """Combine what ``part`` makes of each batch of travellers: an array with a value for each device."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = empty
        for batch in batches:
            if batch.num_rows:
                device, weight, temperature = (batch.column(c) for c in ("device", "n", "total"))
                begins = device.offsets.to_numpy()[:-1] - device.offsets[0].as_py()
                mine = add(mine, part(*(c.flatten().to_numpy() for c in (device, weight, temperature)), begins))
        some = np.flatnonzero(mine != empty)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(mine[some].astype(np.float64))], ["device", "value"])

    found = shared.mapInArrow(run, "device long, value double").groupBy("device").agg(total("value").alias("value")).toArrow()
    out = empty.astype(np.float64)
    out[found.column("device").to_numpy()] = found.column("value").to_numpy()
    return out


def _solve(left_over: Callable[[np.ndarray | None], np.ndarray], start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Conjugate gradients, each device weighted by its readings."""
    means, residual = start, left_over(None) - left_over(start)
    direction, size = residual / n, float(residual @ (residual / n))
    for _ in range(20 * len(n) + 100):
        if size <= TOLERANCE**2 * n.sum():
            return means
        along = left_over(direction)
        step = size / float(direction @ along)
        means, residual = means + step * direction, residual - step * along
        before, size = size, float(residual @ (residual / n))
        direction = residual / n + size / before * direction
    raise ArithmeticError("the means of the devices did not settle")


def _linked(shared: DataFrame, count: int) -> np.ndarray:
    """For each device, the smallest number among the devices it is linked with."""
    groups = np.arange(count)
    while True:
        def part(device: np.ndarray, _weight: np.ndarray, _total: np.ndarray, begins: np.ndarray, groups=groups) -> np.ndarray:
            least = np.repeat(np.minimum.reduceat(groups[device], begins), np.diff(np.append(begins, len(device))))
            out = np.arange(count)
            np.minimum.at(out, groups[device], least)  # the whole group moves, so long chains close fast
            np.minimum.at(out, device, least)
            return out

        found = _by_device(shared, part, np.minimum, F.min, np.arange(count)).astype(np.int64)
        found = np.minimum(found, found[groups])
        while (found != found[found]).any():
            found = found[found]
        if (found == groups).all():
            return groups
        groups = found
