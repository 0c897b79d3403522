"""Jobs without a SQL statement: layout laws and approximate results against exact ones."""

import math

from pyspark.sql import functions as F

from gatewatch.operators.relational import partition_by_key
from gatewatch.plans import readings, windows
from gatewatch.tables import read_table


def test_partition_by_device(spark, sf001):
    df = readings.partition_by_device(spark, sf001)
    assert df.rdd.getNumPartitions() == 16
    per_device = df.groupBy("device_id").agg(F.countDistinct("partition_id").alias("p"))
    assert per_device.filter("p > 1").count() == 0
    assert df.filter(F.col("partition_id") != F.spark_partition_id()).count() == 0
    assert df.count() == read_table(spark, sf001, "thermo_readings").count()


def test_sort_within_partitions(spark, sf001):
    df = readings.sort_within_partitions(spark, sf001)

    def sorted_part(rows):
        keys = [(r.device_id, r.seq) for r in rows]
        yield keys == sorted(keys)

    assert all(df.rdd.mapPartitions(sorted_part).collect())
    assert df.count() == read_table(spark, sf001, "thermo_readings").count()


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = readings.approx_distinct_travellers(spark, sf001)
    df = read_table(spark, sf001, "thermo_readings")
    from gatewatch.operators.reports import utc_day

    exact = df.groupBy("location", utc_day("ts").alias("day")).agg(F.countDistinct("name").alias("n"))
    joined = approx.join(exact, [approx.location.eqNullSafe(exact.location), approx.day == exact.day], "full_outer")
    for r in joined.collect():
        assert abs(r.travellers_approx - r.n) <= 0.05 * r.n + 1e-9


def test_approx_percentiles_rank_error(spark, sf001):
    got = {r.device_id: r for r in readings.approx_temperature_percentiles(spark, sf001).collect()}
    df = read_table(spark, sf001, "thermo_readings").filter(~F.isnan("temperature") & F.col("temperature").isNotNull())
    temps = {}
    for r in df.select("device_id", "temperature").collect():
        temps.setdefault(r.device_id, []).append(r.temperature)
    for device, values in temps.items():
        values.sort()
        n = len(values)
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = max(1, math.ceil(p * n))
            v = getattr(got[device], name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def _dealt_before_sorting(df):
    """Whether the rows of an input split pass an exchange before they are first sorted."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rindex("Exchange hashpartitioning") > plan.rindex("Sort [")


def test_sliding_windows_do_not_sort_whole_input_splits(spark, sf001):
    assert _dealt_before_sorting(windows.hottest_sliding_time(spark, sf001))


def test_count_windows_do_not_sort_copies_where_they_are_made(spark, sf001):
    plan = windows.hottest_sliding_count(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    later = plan[:plan.index("Generate explode")]
    assert later.rindex("Exchange hashpartitioning") > later.rindex("Sort [")


def test_hottest_readings_do_not_sort_whole_input_splits(spark, sf001):
    assert _dealt_before_sorting(windows.hottest_tumbling_time(spark, sf001))
    assert _dealt_before_sorting(readings.hottest_reading_per_device(spark, sf001))


def test_large_keys_do_not_share_a_partition(spark):
    rows = [(k, i) for k in range(8) for i in range(100)] + [(None, 0)]
    placed = partition_by_key(spark.createDataFrame(rows, "k int, i int"), 8, "k")
    assert placed.columns == ["k", "i"]
    assert sorted(placed.rdd.glom().map(len).collect()) == [100] * 7 + [101]
