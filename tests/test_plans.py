"""Physical plans: pruning reaches the scans, windows are partitioned, and
Python runs only in the sequential per-meter operators."""

import inspect
import re

import pytest

from pulsegrid.plans import hosts, power, pulses, telemetry
from pulsegrid.session import work_dir
from pulsegrid.sources import store as ST
from pulsegrid.sources.tables import read_table

PYTHON_NODES = ("FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "ArrowEvalPython",
                "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInArrow", "PythonUDF")
SEQUENTIAL = {"debounce", "pulse_windows", "pulse_capture", "pulse_intervals", "silence_alerts"}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def batch_jobs():
    for module in (power, hosts, telemetry, pulses):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params == ["spark", "root"]:
                    yield name, fn


JOBS = sorted(batch_jobs())


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_plan_shape(spark, sf001, name, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    if name not in SEQUENTIAL:
        assert not any(node in text for node in PYTHON_NODES), name
    # Rows may reach a single task only after a partial aggregate or a limit.
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            assert re.search(r"(Aggregate\(keys?=\[\], functions=\[partial_|Limit|TakeOrdered)", child), \
                (name, child)


def test_store_scan_prunes_partitions(spark, sf001):
    path = work_dir(spark, "t-plan") + "/store"
    ST.write_rows(ST.to_store_rows(read_table(spark, sf001, "telemetry")), path)
    df = ST.table_scan(spark, path, "environment", "2025-02-01 00:00:00", "2025-03-01 00:00:00")
    text = plan_text(df)
    assert re.search(r"PartitionFilters: \[.*table_name.*environment", text)
    assert re.search(r"PartitionFilters: \[.*event_day", text)


def test_pulse_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(power.history_hourly(spark, sf001))
    assert "ReadSchema: struct<meter_id:string,ts:timestamp,pulse_count:bigint,time_span:bigint>" in text
    text = plan_text(power.peak_power(spark, sf001))
    assert re.search(r"PushedFilters: \[.*Not\(EqualTo\(pulse_count,0\)\)", text)
    text = plan_text(power.power_detail(spark, sf001))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(ts,", text)
