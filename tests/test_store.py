"""The partitioned store: round trips, first-write-wins appends, rewrites."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from pulsegrid.operators import ingest as I
from pulsegrid.session import work_dir
from pulsegrid.sources import store as ST
from pulsegrid.streaming import ingest as IN

D = dt.datetime(2024, 1, 1)
COLS = ["table_name", "event_date", "data_type", "data"]


def telemetry(spark):
    rows = [("lab", D, "a", '{"load": 1.5}'), ("lab", D + dt.timedelta(days=1), "a", None),
            ("environment.sqlite", D, "s1", '{"t": 21.5, "note": "n/a"}'),
            ("events", D - dt.timedelta(days=30), "h", '{"c": 1}'),
            ("events", D, "h", '{"c": 2}')]
    return spark.createDataFrame(rows, "table_name string, event_date timestamp, data_type string, data string")


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def test_routed_write_round_trip(spark):
    path = work_dir(spark, "t-store") + "/store"
    counts = {(r.table_name, r.event_day): r.n_rows for r in ST.routed_write(telemetry(spark), path).collect()}
    assert counts[("environment", D.date())] == 1
    back = ST.read_store(spark, path)
    want = rows_of(telemetry(spark).withColumn("table_name", F.regexp_replace("table_name", r"\.sqlite$", "")))
    assert rows_of(back) == want
    env = back.filter("table_name = 'environment'").collect()[0]
    assert env.metrics == {"t": 21.5}
    scan = ST.table_scan(spark, path, "lab", "2024-01-01 00:00:00", "2024-01-02 00:00:00")
    assert rows_of(scan) == [("lab", D, "a", '{"load": 1.5}')]


def test_keyed_append_first_write_wins_and_replay(spark):
    path = work_dir(spark, "t-append") + "/store"
    ST.write_rows(ST.to_store_rows(telemetry(spark)), path)
    new = spark.createDataFrame(
        [("lab", D, "a", 9.0), ("lab", D + dt.timedelta(hours=1), "a", 5.0),
         ("lab", D + dt.timedelta(hours=1), "a", 7.0)],
        "table_name string, event_date timestamp, data_type string, v double") \
        .select("table_name", "event_date", "data_type",
                F.create_map(F.lit("v"), F.col("v")).alias("metrics"), (-F.col("v")).alias("o"))
    first = ST.keyed_append(spark, new, ST.read_store(spark, path), path, path + "-b1", F.col("o"))
    assert [(r.event_date, r.metrics) for r in first.collect()] == [(D + dt.timedelta(hours=1), {"v": 7.0})]
    again = ST.keyed_append(spark, new, ST.read_store(spark, path), path, path + "-b2", F.col("o"))
    assert again.count() == 0
    assert ST.read_store(spark, path).count() == 6


def test_compact_and_sweep_in_place(spark):
    path = work_dir(spark, "t-rewrite") + "/store"
    for part in range(3):
        ST.write_rows(ST.to_store_rows(telemetry(spark)), path)
    rows = rows_of(ST.read_store(spark, path))
    report = {(r.table_name, r.event_day): r for r in ST.compact(spark, path).collect()}
    assert sum(r.rows for r in report.values()) == 15
    assert all(r.files_after == 1 and r.bytes_after < r.bytes_before for r in report.values())
    assert rows_of(ST.read_store(spark, path)) == rows
    policy = spark.createDataFrame([("events", 14), ("unknown", 1)], "table_name string, keep_days int")
    sweep = {r.table_name: r for r in ST.retention_sweep(spark, path, policy, D + dt.timedelta(days=1)).collect()}
    assert (sweep["events"].rows_before, sweep["events"].rows_after) == (6, 3)
    assert sweep["lab"].cutoff is None and sweep["lab"].rows_after == 6
    assert ST.read_store(spark, path).count() == 12


def test_interrupted_swap_is_finished_by_the_next_write(spark, monkeypatch):
    path = work_dir(spark, "t-swap") + "/store"
    ST.write_rows(ST.to_store_rows(telemetry(spark)), path)
    renamed = []

    def stop_after_one(spark, src, dst, real=ST.rename):
        if renamed:
            raise RuntimeError("stopped by the test")
        renamed.append(src)
        real(spark, src, dst)
    monkeypatch.setattr(ST, "rename", stop_after_one)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        ST.expire(spark, path, {"events": int(D.timestamp() * 1e6), "lab": int((D + dt.timedelta(hours=1)).timestamp() * 1e6)})
    monkeypatch.undo()
    ST.write_rows(ST.to_store_rows(telemetry(spark)).limit(0), path)
    assert [r[:2] for r in rows_of(ST.read_store(spark, path))] == [
        ("environment", D), ("events", D), ("lab", D + dt.timedelta(days=1))]


def test_expired_keys_are_not_stored_again(spark):
    path = work_dir(spark, "t-expire") + "/store"
    ST.write_rows(ST.to_store_rows(telemetry(spark)), path)
    ST.expire(spark, path, {"events": int(D.timestamp() * 1e6)})
    assert ST.read_store(spark, path).filter("table_name = 'events'").count() == 1
    again = ST.keyed_append(spark, telemetry(spark), None, path, path + "-b", F.lit(0))
    assert again.isEmpty() and ST.read_store(spark, path).count() == 4


def test_expiry_reads_kept_rows_of_boundary_days_only(spark, monkeypatch):
    """Days that go as a whole are not read again for the rows to keep."""
    path = work_dir(spark, "t-boundary") + "/store"
    rows = [("events", D - dt.timedelta(days=2), "h", "{}"), ("events", D, "h", "{}"), ("events", D + dt.timedelta(hours=2), "h", None),
            ("events", D + dt.timedelta(hours=2), None, "{}"), ("events", D + dt.timedelta(days=1), "h", "{}"), ("lab-2", D, "h", "{}")]
    ST.write_rows(ST.to_store_rows(spark.createDataFrame(rows * 2, telemetry(spark).schema)), path)
    plans = []

    def swap(spark, root, partitions, kept, real=ST.swap_partitions):
        plans.append(kept._jdf.queryExecution().executedPlan().toString())
        real(spark, root, partitions, kept)
    monkeypatch.setattr(ST, "swap_partitions", swap)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    cutoff = int((D + dt.timedelta(hours=1)).timestamp() * 1e6)
    ST.expire(spark, path, {"events": cutoff, "lab-2": cutoff})
    ST.expire(spark, path, {"events": cutoff, "lab-2": cutoff})  # nothing is left to expire
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert len(plans) == 1 and re.search(r"PartitionFilters: \[.*event_day#\d+ = 2024-01-01", plans[0]) and "2023-12-30" not in plans[0]
    assert sorted(r.event_date for r in ST.read_store(spark, path).collect()) == [D + dt.timedelta(hours=2)] * 4 + [D + dt.timedelta(days=1)] * 2


def test_appends_read_only_the_partitions_they_touch(spark):
    path = work_dir(spark, "t-pruned") + "/store"
    ST.write_rows(ST.to_store_rows(telemetry(spark)), path)
    new = ST.to_store_rows(telemetry(spark)).filter("table_name = 'events'")
    fresh = I.new_keys_only(new, ST.known_keys(spark, path), I.touched_days(new))
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "PartitionFilters: [" in line]
    assert scans and all(re.search(r"PartitionFilters: \[.*table_name#\d+ = events.*event_day#\d+ IN \(2023-12-02,2024-01-01\)", s) for s in scans)


def test_retention_runs_once_a_day_of_receipt(spark):
    policy = spark.createDataFrame([("a", 1), ("b", 2)], "table_name string, keep_days int")
    hour = lambda n: D + dt.timedelta(hours=n)
    last = spark.createDataFrame([], IN._RUNS)
    seen = []
    for times in ([0, 5, 24], [24.5, 30], [48, 49, 73.2]):
        items = spark.createDataFrame([("a", hour(t)) for t in times] + [("c", hour(0))], "table_name string, received_at timestamp")
        last = IN.due_runs(items, last.select("table_name", "ran_at", "cutoff"), policy)
        seen += [(r.table_name, r.ran_at, r.cutoff) for r in last.collect()]
    micros = lambda n: int(hour(n).timestamp() * 1e6)
    assert seen == [("a", micros(0), micros(-24)), ("a", micros(24.5), micros(0.5)), ("a", micros(73.2), micros(49.2))]


def test_ingest_batch_replay_adds_nothing(spark):
    base = work_dir(spark, "t-ingest")
    store = base + "/store"
    ST.write_rows(ST.to_store_rows(telemetry(spark)), store)
    # Made-up wire messages for the test: one new item, one already stored, one bad body.
    body = '{"lab": [{"event_date": "2024-01-01 00:00:00", "event_type": "a", "event_data": {"load": 3}},' \
           ' {"event_date": "2024-01-03 00:00:00", "event_type": "a", "event_data": {"load": 4}}]}'
    msgs = spark.createDataFrame([(1, D, body), (2, D, '{"lab": ['), (3, D, body)],
                                 "message_id long, received_at timestamp, body string")
    added = ST.ingest_batch(spark, msgs, store, base + "/b0", base + "/q0")
    assert [(r.event_date, r.metrics) for r in added.collect()] == [(D + dt.timedelta(days=2), {"load": 4.0})]
    assert spark.read.parquet(base + "/q0").count() == 1
    assert ST.ingest_batch(spark, msgs, store, base + "/b1", base + "/q1").count() == 0
    # Running the first batch again finishes its own work and stores nothing twice.
    ST.ingest_batch(spark, msgs, store, base + "/b0", base + "/q0")
    assert ST.read_store(spark, store).count() == 6


def test_compact_selected_partitions(spark):
    path = work_dir(spark, "t-compact-some") + "/store"
    ST.write_rows(ST.to_store_rows(telemetry(spark)), path)
    rows = rows_of(ST.read_store(spark, path))
    report = ST.compact(spark, path, table="events", days=[D.date()])
    assert [(r.table_name, r.event_day, r.rows) for r in report.collect()] == [("events", D.date(), 1)]
    assert rows_of(ST.read_store(spark, path)) == rows
