"""Small hand-built inputs, including the cases real samples miss."""

import pytest
from pyspark.sql import functions as F

from gatewatch.operators import alerts, joins, parse, relational, routing, running, windows
from gatewatch.functions.render import render_reading
from gatewatch.tables import READING_SCHEMA

# Invented gate readings: a tie of the hottest, a late device clock, both ends of the normal band, a traveller at two gates.
T0 = 1_700_000_000  # a multiple of 4
SAMPLE = [
    (1, "arch-n", 36.8, "Odile", T0 + 2, "Pier 1"),
    (2, "arch-s", 38.4, "Bram", T0 + 1, "Pier 2"),
    (3, "arch-n", 37.6, "Yusuf", T0 + 3, "Pier 1"),
    (4, "arch-n", 36.2, "Noor", T0 + 9, "Pier 1"),
    (5, "desk", 37.2, "Odile", T0 + 5, "东门"),
    (6, "arch-s", 36.3, "Ines", T0 + 6, "Pier 2"),
    (7, "arch-n", 37.6, "Bram", T0 + 8, "Pier 1"),
]
SCHEMA = "seq long, device_id string, temperature double, name string, ts long, location string"


@pytest.fixture(scope="module")
def sample(spark):
    return spark.createDataFrame(SAMPLE, SCHEMA)


def readings(spark, temps, name="n", device="d"):
    rows = [(i + 1, device, t, name, 1000 + i, "x") for i, t in enumerate(temps)]
    return spark.createDataFrame(rows, SCHEMA)


def test_band_routing(sample):
    out = sorted(r.seq for r in routing.filter_out_of_band(sample).collect())
    assert out == [2, 3, 4, 7]
    labelled = routing.side_output(sample)
    assert sorted(r.seq for r in routing.select_output(labelled, "main").collect()) == [1, 5, 6]
    assert labelled.count() == 7


def test_band_edges(spark):
    df = readings(spark, [36.29, 36.3, 37.2, 37.21, float("nan"), None])
    verdicts = [r.verdict for r in routing.classify_band(df).orderBy("seq").collect()]
    assert verdicts == ["abnormal", "normal", "normal", "abnormal", "abnormal", "abnormal"]


def test_running_max_keeps_first_fields(sample):
    rows = running.running_extreme_per_device(sample, "max", "max_temperature", n_buckets=3).orderBy("seq").collect()
    assert [r.max_temperature for r in rows] == [36.8, 38.4, 37.6, 37.6, 37.2, 38.4, 37.6]
    assert rows[5].name == "Bram"


def test_running_reduce_final(sample):
    rows = running.running_reduce_per_device(sample, n_buckets=4).collect()
    last = {}
    for r in sorted(rows, key=lambda r: r.seq):
        last[r.device_id] = r
    assert (last["arch-s"].temperature, last["arch-s"].ts) == (38.4, T0 + 1)
    assert (last["arch-n"].temperature, last["arch-n"].ts) == (37.6, T0 + 2)
    assert last["desk"].name == "Odile" and last["arch-s"].name == ""


def test_tumbling_time_windows(sample):
    got = {(r.device_id, int(r.window_start.timestamp()) - T0, r.seq)
           for r in windows.time_window_best(sample, "4 seconds").collect()}
    assert got == {("arch-n", 0, 3), ("arch-s", 0, 2), ("desk", 4, 5), ("arch-s", 4, 6), ("arch-n", 8, 7)}


def test_count_windows(sample, spark):
    third = windows.count_window_best(sample, 3, 3, n_buckets=2).collect()
    assert [(r.device_id, r.seq) for r in third] == [("arch-n", 3)]
    sliding = sorted((r.device_id, r.fire_position, r.seq) for r in windows.count_window_best(sample, 5, 2).collect())
    assert sliding == [("arch-n", 2, 3), ("arch-n", 4, 7), ("arch-s", 2, 2)]
    tie = windows.count_window_best(readings(spark, [37.0, 37.0, 36.5]), 3, 3).collect()
    assert [r.seq for r in tie] == [2]
    evict = windows.count_window_best(readings(spark, [39.0, 38.0, 36.1, 36.2, 36.3, 36.4, 36.5, 36.6]), 5, 2)
    assert [r.temperature for r in evict.orderBy("fire_position").collect()] == [39.0, 39.0, 38.0, 36.6]


@pytest.mark.parametrize("temps,expected,positive", [
    ([36.3, 37.1], [None, "jump"], True),
    ([35.5, 36.3], ["out_of_band", None], True),
    ([39.0, 36.5], ["out_of_band", "jump"], True),
    ([0.0, 36.5], ["out_of_band", None], True),
    ([0.0, 36.5], ["out_of_band", "jump"], False),
])
def test_alert_rule_edges(spark, temps, expected, positive):
    df = readings(spark, temps)
    got = {r.seq: r.reason for r in alerts.change_alerts(df, positive_previous=positive, n_buckets=2).collect()}
    assert [got.get(i + 1) for i in range(len(temps))] == expected


def test_sample_alerts(sample):
    got = sorted((r.seq, r.reason) for r in alerts.change_alerts(sample).collect())
    assert got == [(2, "out_of_band"), (3, "out_of_band"), (4, "out_of_band"), (7, "out_of_band")]


def test_render_and_documents(sample):
    row = sample.filter("seq = 5").select(render_reading("Reading").alias("t")).first()
    assert row.t == f"Reading(desk,37.2,Odile,{T0 + 5},东门)"


def test_lookups_and_misses(spark):
    students = spark.createDataFrame([(7, "wim", 2, "Quay 4"), (9, "sofia", 5, "Hill 2"), (12, "taro", 1, "北路"),
                                      (15, "edda", 2, "Lock 1")], "id int, name string, gender_code int, address string")
    codes = spark.createDataFrame([(1, "A"), (2, "B")], "code int, label string")
    inner = joins.join_inner(students, codes, "gender_code", "code").select("id", "label").collect()
    assert sorted((r.id, r.label) for r in inner) == [(7, "B"), (12, "A"), (15, "B")]
    looked = joins.lookup(students, codes, "gender_code", "code", "label", "label").collect()
    assert {r.id: r.label for r in looked}[9] == "×"
    right = joins.join_outer(codes, students, "code", "gender_code", "right").collect()
    assert len(right) == 4


def test_changing_lookup(spark):
    facts = spark.createDataFrame([(1, 7), (3, 7), (5, 7)], "seq long, code int")
    updates = spark.createDataFrame([(2, 7, "a"), (4, 7, "b")], "seq long, code int, label string")
    got = joins.lookup_as_of(facts, updates, "code", "seq", "label", "label", n_buckets=2).orderBy("seq").collect()
    assert [r.label for r in got] == ["×", "a", "b"]


def test_parse_rejects(spark):
    # Made-up gate lines covering padding, extra fields, short lines and bad numbers.
    lines = spark.createDataFrame([
        (1, "\tdev ,\t36.5 ,\tann ,\t100 ,\tgate "), (2, "dev,36.5,ann,100,gate,extra"), (3, "dev,36.5,ann,100"),
        (4, "dev,abc,ann,100,gate"), (5, "dev,NaN,ann,100,gate"), (6, "dev,36.5,ann,1.5,gate"),
        (7, " \t "), (8, "dev,36.5,ann,100,"), (9, "dev,1e999,ann,100,x")], "seq long, line string")
    got = {r.seq: r for r in parse.parse_readings(lines, keep=["seq"]).collect()}
    assert 7 not in got
    assert (got[1].device_id, got[1].temperature, got[1].location) == ("dev", 36.5, "gate")
    assert got[2].reason is None and got[8].location == ""
    assert [got[i].reason for i in (3, 4, 5, 6, 9)] == ["too_few_fields", "bad_temperature", "bad_temperature",
                                                        "bad_timestamp", "bad_temperature"]


def test_ordered_scan_independent_of_bucket_count(spark, sf001):
    from gatewatch.tables import read_table

    df = read_table(spark, sf001, "thermo_readings")
    a = running.running_class_count(df, n_buckets=1)
    b = running.running_class_count(df, n_buckets=37)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_union_and_distinct(sample):
    both = relational.union_all(sample, sample)
    assert both.count() == 14 and relational.distinct_rows(both).count() == 7


def test_reading_schema_fields():
    assert [f.name for f in READING_SCHEMA.fields][:2] == ["seq", "device_id"]
    assert F.col("seq") is not None


def test_fold_cuts_hot_keys_and_matches_running_reduce(spark):
    from gatewatch.functions.user import fold_by_key
    from gatewatch.plans.user_functions import HottestEarliest

    temps = [36.5, 39.0, None, 35.0, 38.2, float("nan"), 37.7]
    rows = [(i + 1, "hot", t, "n", 100 - i, "x") for i, t in enumerate(temps)] + [(50, "cold", 36.6, "m", 7, "y")]
    df = spark.createDataFrame(rows, SCHEMA)
    folded = {r.device_id: r for r in fold_by_key(df, "device_id", "seq", HottestEarliest(), rows_per_group=2).collect()}
    assert (folded["hot"].temperature, folded["hot"].ts, folded["hot"].name) == (39.0, 94, "")
    assert (folded["cold"].temperature, folded["cold"].ts, folded["cold"].name) == (36.6, 7, "m")


def test_fold_keeps_nan_of_a_single_reading(spark):
    import math

    from gatewatch.functions.user import fold_by_key
    from gatewatch.plans.user_functions import HottestEarliest

    got = fold_by_key(readings(spark, [float("nan")]), "device_id", "seq", HottestEarliest()).first()
    assert math.isnan(got.temperature)
