"""Ordered scans against a brute-force fold in Python, on random small inputs."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatewatch.operators import windows
from gatewatch.operators.ordered import BUCKET, add_order_buckets, positions, previous_value, running_aggregates
from gatewatch.operators.windows import count_window_best, time_window_best

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 10_000),
              st.one_of(st.none(), st.floats(-5, 50, allow_nan=False))),
    min_size=1, max_size=40)


def _frame(spark, rows):
    # Distinct seq per row: the scan order must be total for a brute-force comparison.
    data = [(k, seq * 100 + i, v) for i, (k, seq, v) in enumerate(rows)]
    return data, spark.createDataFrame(data, "k string, seq long, v double")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, buckets=st.integers(1, 9))
def test_running_aggregates_match_fold(spark, rows, buckets):
    data, df = _frame(spark, rows)
    got = {r.seq: r for r in running_aggregates(
        df, ["k"], ["seq"], {"s": ("v", "sum"), "mx": ("v", "max"), "mn": ("v", "min"),
                             "n": ("v", "rows"), "f": ("v", "first")}, buckets).collect()}
    for k, seq, v in data:
        before = sorted((s, x) for kk, s, x in data if kk == k and s <= seq)
        vals = [x for _, x in before if x is not None]
        r = got[seq]
        assert r.n == len(before)
        assert r.f == before[0][1]
        assert r.mx == (max(vals) if vals else None) and r.mn == (min(vals) if vals else None)
        assert (r.s is None) == (not vals) and (not vals or abs(r.s - sum(vals)) < 1e-9)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, buckets=st.integers(1, 9))
def test_previous_and_positions_match_fold(spark, rows, buckets):
    data, df = _frame(spark, [(k, s, v if v is not None else 0.0) for k, s, v in rows])
    prev = {r.seq: r.previous for r in previous_value(df, ["k"], ["seq"], "v", "previous", buckets).collect()}
    pos = {r.seq: r.position for r in positions(df, ["k"], ["seq"], "position", buckets).collect()}
    for k, seq, v in data:
        earlier = sorted((s, x) for kk, s, x in data if kk == k and s < seq)
        assert prev[seq] == (earlier[-1][1] if earlier else None)
        assert pos[seq] == len(earlier) + 1


@pytest.mark.parametrize("size,slide,buckets", [(5, 2, 7), (5, 2, 40), (3, 3, 9), (4, 1, 3), (1, 1, 5), (6, 4, 1)])
def test_count_windows_match_slices(spark, size, slide, buckets):
    rng = random.Random(size)
    rows = [(i, rng.choice(["a", "a", "a", "b", "rare" if i % 9 == 0 else "a"]), rng.choice([36.1, 36.6, 37.0, 39.5, None, float("nan")]), rng.choice(["ann", None]), i, "x")
            for i in range(90)]
    rows += rows[::7]  # Repeated rows count separately.
    df = spark.createDataFrame(rows, "seq long, device_id string, temperature double, name string, ts long, location string")
    want = []
    for device in {r[1] for r in rows}:
        usable = sorted((r for r in rows if r[1] == device and r[2] and r[2] > 0), key=lambda r: r[0])
        for n in range(slide, len(usable) + 1, slide):
            best = max(usable[max(0, n - size):n], key=lambda r: (r[2], r[0]))
            want.append((device, n, best[0], best[2], best[3], best[4], best[5]))
    assert sorted(map(tuple, count_window_best(df, size, slide, n_buckets=buckets).collect()), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


@pytest.mark.parametrize("size,slide,crowd", [(4, 2, 20), (4, None, 20), (5, 2, 0), (7200, 3600, 9999), (2, 5, 20)])
def test_time_windows_match_slices(spark, monkeypatch, size, slide, crowd):
    monkeypatch.setattr(windows, "CROWD", crowd)
    rng = random.Random(size)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([36.1, 36.6, 39.5, None, float("nan")]), rng.choice(["ann", None]),
             rng.choice([None, 0, *range(-9, 9), *range(3590, 3610), 7199, 7200]), "x") for i in range(150)]
    df = spark.createDataFrame(rows + rows[::7], "seq long, device_id string, temperature double, name string, ts long, location string")
    step, want = slide or size, {}
    for r in rows:
        if r[4] is not None and r[2] and r[2] > 0:
            for start in range(r[4] // step * step, r[4] - size, -step):
                key = (r[1] or "", start, start + size)
                want[key] = max(want.get(key, r), r, key=lambda x: (x[2], x[0]))
    found = time_window_best(df, f"{size} seconds", slide and f"{slide} seconds")
    got = found.withColumns({"window_start": F.unix_seconds("window_start"), "window_end": F.unix_seconds("window_end")}).collect()
    assert {(r.device_id or "", r.window_start, r.window_end): (r.seq, r.temperature, r.name, r.ts) for r in got} == {
        k: (r[0], r[2], r[3], r[4]) for k, r in want.items()}
    assert len(got) == len(want)


def test_outlying_values_leave_ranges_even(spark):
    df = spark.range(1_000_000, 1_004_000).union(spark.createDataFrame([(0,), (2**60,), (None,)], "id long"))
    rows = add_order_buckets(df, "id", 16).collect()
    sizes = {}
    for r in rows:
        sizes[r[BUCKET]] = sizes.get(r[BUCKET], 0) + 1
    assert len(sizes) == 16 and max(sizes.values()) <= 260
    placed = [r[BUCKET] for r in sorted((r for r in rows if r.id is not None), key=lambda r: r.id)]
    assert placed == sorted(placed)
