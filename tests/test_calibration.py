"""Corrected device means against a dense least-squares solution, on invented readings."""

import random

import numpy as np
import pytest

from gatewatch.operators.calibration import corrected_means

SCHEMA = "seq long, device_id string, name string, temperature double"


def dense(rows):
    rows = [r for r in dict.fromkeys(rows) if r[2] is not None and r[3] is not None and 30 <= r[3] <= 45]
    devices, names = (sorted({r[i] for r in rows}) for i in (1, 2))
    group = {d: d for d in devices}
    for _ in devices:
        for name in names:
            least = min(group[r[1]] for r in rows if r[2] == name)
            group |= {r[1]: least for r in rows if r[2] == name}
    a, b = np.zeros((len(rows) + len(set(group.values())), len(devices) + len(names))), np.zeros(len(rows) + len(set(group.values())))
    for i, (_, device, name, temp) in enumerate(rows):
        a[i, devices.index(device)] = a[i, len(devices) + names.index(name)] = 1
        b[i] = temp
    for i, g in enumerate(sorted(set(group.values())), len(rows)):
        for _, device, name, _ in rows:
            a[i, len(devices) + names.index(name)] += group[device] == g
    found = np.linalg.lstsq(a, b, rcond=None)[0]
    return {d: (sum(r[1] == d for r in rows), np.mean([r[3] for r in rows if r[1] == d]), found[i]) for i, d in enumerate(devices)}


@pytest.mark.parametrize("case", ["mixed", "chain", "one"])
def test_means_equal_a_dense_solution(spark, case):
    rng = random.Random(4)
    if case == "mixed":  # two linked sets, a device on its own, odd temperatures and repeats
        rows = [(i, f"d{rng.randrange(5) + 5 * (i % 2)}", f"n{rng.randrange(9)}-{i % 2}", round(rng.gauss(36.8, 1), 2)) for i in range(150)]
        rows += [(200, "alone", "zoe", 36.0), (201, "alone", "zoe", 37.0), (202, "d1", None, 36.0), (203, "d1", "n1-0", None),
                 (204, "d1", "n1-0", float("nan")), (205, "d1", "n1-0", 99.9), (206, "broken", "n1-0", 0.0)]
        rows += rows[:40]
    elif case == "chain":  # each device shares a traveller with the next one only
        rows = [(2 * i + k, f"d{(i * 7) % 30:02}" if k == 0 else f"d{((i + 1) * 7) % 30:02}", f"n{i}", rng.gauss(36.8, 1)) for i in range(29) for k in (0, 1)]
    else:
        rows = [(1, "d", "ann", 36.5)]
    got = {r.device_id: (r.readings, r.raw_mean, r.corrected_mean) for r in corrected_means(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = dense(rows)
    assert got.keys() == want.keys()
    for device, values in want.items():
        assert got[device] == pytest.approx(values, rel=1e-8), device


def test_no_usable_readings(spark):
    assert corrected_means(spark.createDataFrame([(1, "d", None, 36.5), (2, "d", "ann", 99.9)], SCHEMA)).count() == 0
