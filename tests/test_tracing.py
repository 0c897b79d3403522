"""Exposures, routes, alert bursts, the notes index and the roster merge on small invented tables."""

import random
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from gatewatch.operators import contacts, reports, running
from gatewatch.plans import passengers
from gatewatch.session import scratch_path

READINGS = "seq long, device_id string, name string, ts long, temperature double"


@pytest.mark.parametrize("stretch", [61, 3600])
def test_exposures_equal_trying_all_pairs(spark, monkeypatch, stretch):
    monkeypatch.setattr(contacts, "STRETCH", stretch)
    rng = random.Random(stretch)
    rows = [(i, rng.choice(["hot", "hot", "hot", "d2"]), rng.choice(["ann", "bo", "cy", None]), rng.choice([0, *range(3500, 5500, 7), -30, 40]),
             rng.choice([36.5, 37.2, 37.3, 99.9, None, float("nan")] + [36.6] * 20)) for i in range(600)]
    want = defaultdict(list)
    for seq, device, name, ts, _ in rows:
        if name and ts and any(d == device and n and n != name and t and abs(t - ts) <= 60 and (temp or 0) > 37.2 for _, d, n, t, temp in rows):
            want[name].append(ts)
    got = contacts.exposures(spark.createDataFrame(rows + rows[:99], READINGS))
    assert {r.name: (r.exposures, r.first_ts, r.last_ts) for r in got.collect()} == {n: (len(t), min(t), max(t)) for n, t in want.items()}
    assert 0 < sum(map(len, want.values())) < 500


def test_exposures_leave_out_rows_without_device_name_or_time(spark):
    rows = [(1, None, "ann", 50, 36.5), (2, None, "bo", 50, 39.0), (3, "d", None, 50, 39.0), (4, "d", "ann", 50, None), (5, "d", "bo", 0, 39.0)]
    assert contacts.exposures(spark.createDataFrame(rows, READINGS)).collect() == []
    rows += [(6, "d", "", 110, 39.0), (6, "d", "", 110, 39.0), (7, "d", "ann", 50, None), (8, "d", "cy", 49, 36.5)]
    got = contacts.exposures(spark.createDataFrame(rows, READINGS)).collect()
    assert [tuple(r) for r in got] == [("ann", 2, 50, 50)]


def test_routes_by_day(spark):
    rows = [(5, "b", "ann", 90_000, 36.5), (4, "a", "ann", 90_000, None), (1, "c", "ann", 86_399, 36.5), (2, "a", "ann", 100_000, 36.5),
            (2, "a", "ann", 100_000, 36.5), (7, "a", None, 5, 36.5), (8, "z", "bo", 0, 36.5)]
    got = {(r.name, str(r.day)): (r.gates, r.gap_seconds) for r in contacts.daily_routes(spark.createDataFrame(rows, READINGS)).collect()}
    assert got == {("ann", "1970-01-01"): (["c"], []), ("ann", "1970-01-02"): (["a", "b", "a"], [0, 10_000]), ("bo", "1970-01-01"): (["z"], [])}


def test_bursts_count_empty_windows(spark):
    # Ten windows from first to last hold 12 alerts, so the baseline is 1.2; elsewhere 10 alerts in one window are usual.
    minutes = [0] * 6 + [95] * 5 + [40]
    rows = [("hall", datetime.fromtimestamp(60 * m, timezone.utc)) for m in minutes] + [(None, datetime.fromtimestamp(30, timezone.utc))] * 10
    found = reports.bursts(spark.createDataFrame(rows, "location string, at timestamp"), "location", "at").select(
        "location", "window_start", "alerts", "baseline").collect()
    assert sorted((r.location, r.window_start.minute + 60 * r.window_start.hour, r.alerts, r.baseline) for r in found) == [("hall", 0, 6, 1.2), ("hall", 90, 5, 1.2)]


def test_index_weights(spark):
    lines = spark.createDataFrame([("a", "gate gate\tGate"), ("b", "gate"), ("c", " "), ("b", "gate late")], "file string, line string")
    got = {(r.file, r.word): (r.occurrences, round(r.weight, 6)) for r in running.weighted_index(lines, "file").collect()}
    assert got == {("a", "gate"): (2, 0), ("b", "gate"): (2, 0), ("a", "Gate"): (1, 0.693147), ("b", "late"): (1, 0.693147)}


def test_roster_merge_again_changes_nothing(spark):
    roster = spark.createDataFrame([(1, "ann", 1, "1 High St, Town"), (2, "bo", 2, None), (3, "cy", None, "x")],
                                   "passenger_id long, name string, gender_code int, address string")
    lines = spark.createDataFrame([(5, "1,,2,9 Low Rd, City"), (4, "1,anna,1,z"), (6, "2,bob,3,2 New Rd"), (7, "9,new,1,here"), (7, "9,new,1,here"),
                                   (8, "x,y,1,z"), (9, " ")], "seq long, line string")
    place = scratch_path(spark, "roster-test")
    once = passengers.refresh_roster(roster, lines, place)
    want = [(1, "", 2, "1 High St, Town"), (2, "bob", 3, "2 New Rd"), (3, "cy", None, "x"), (9, "new", 1, "here")]
    assert sorted(map(tuple, once.collect())) == want
    assert sorted(map(tuple, passengers.refresh_roster(once, lines, place).collect())) == want
    assert [tuple(r) for r in spark.read.parquet(place).collect()] == [(8, "x,y,1,z", "bad_id")]
