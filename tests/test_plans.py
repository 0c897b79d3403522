"""Physical plan checks: broadcast lookups, JVM-only stateless operators, pushdown and pruning."""

import contextlib
import io
import re

from gatewatch.plans import feeds, passengers, readings, travellers, windows


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_lookup_is_broadcast(spark, sf001):
    plan = plan_of(passengers.lookup_codes_broadcast(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_outer_joins_never_shuffle_passengers_by_code(spark, sf001):
    for job in (passengers.join_outer_right, passengers.join_outer_full):
        plan = plan_of(job(spark, sf001))
        assert "SortMergeJoin" not in plan


def test_stateless_screening_stays_in_the_jvm(spark, sf001):
    for job in (readings.filter_out_of_band, readings.classify_band, readings.render_records,
                readings.to_documents, feeds.parse_readings, feeds.rejected_lines_by_reason):
        plan = plan_of(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_device_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_of(readings.filter_device(spark, sf001))
    assert "PushedFilters: [IsNotNull(device_id), EqualTo(device_id,thm-hall-c-0001)]" in plan
    plan = plan_of(windows.hottest_tumbling_time(spark, sf001))
    assert "received_at" not in plan.split("ReadSchema:")[1].splitlines()[0]


def test_parse_runs_once_per_line(spark, sf001):
    from gatewatch.streaming.jobs import screened

    plan = plan_of(screened(feeds.lines(spark, sf001)))
    assert "Generate" in plan
    # Filters on parsed values stay above the generator and never split the line again.
    filters = [ln for ln in plan.splitlines() if ln.startswith("Condition")]
    assert filters and all("split(" not in ln for ln in filters)


def test_running_scan_shuffles_rows_by_device_and_range(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(windows.running_max_per_device(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Rows are shuffled on (device, range), so one device spreads over many tasks;
    # no exchange partitions the rows by device alone.
    keyed = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert any("device_id" in k and "_bucket" in k for k in keyed)


def exchanges(df) -> list[str]:
    """The columns by which rows are sent between tasks, for each time that they are."""
    return [re.sub(r"#\d+L?|, \d+$", "", keys) for keys in re.findall(r"Exchange\n.*\nArguments: hashpartitioning\(([^)]*)\)", plan_of(df))]


def test_exposures_send_each_reading_once(spark, sf001):
    df = travellers.exposed_travellers(spark, sf001)
    assert sorted(exchanges(df)) == ["device_id, stretch", "name"]
    assert plan_of(df).count("ReadSchema:") == 1


def test_time_windows_send_each_reading_once(spark, sf001):
    for job in (windows.hottest_sliding_time, windows.hottest_tumbling_time):
        df = job(spark, sf001)
        df.collect()
        run = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        sent_by = {re.sub(r"#\d+L?|, \d+$", "", keys) for keys in re.findall(r"hashpartitioning\(([^)]*)\)", run)}
        assert sent_by == {"device_id, _hour"}
