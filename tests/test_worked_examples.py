"""Small worked examples with hand-computed results, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsegrid.operators import hosts as H
from pulsegrid.operators import logs as L
from pulsegrid.operators import power as P
from pulsegrid.operators import series as S
from pulsegrid.sources import store as ST

SEC = 1_000_000_000
D = dt.datetime(2024, 1, 1)


def at(h, m=0, s=0, day=0):
    return D + dt.timedelta(days=day, hours=h, minutes=m, seconds=s)


@pytest.fixture(scope="module")
def log(spark):
    rows = [("m", at(10, 0, 10), 64, 72 * SEC), ("m", at(10, 9, 59), 32, 144 * SEC),
            ("m", at(10, 10, 0), 192, 72 * SEC), ("m", at(11), 0, 90 * SEC),
            ("m", at(12, 30), 320, 72 * SEC), ("m", at(0, day=1), 16, 75 * SEC)]
    return spark.createDataFrame(rows, "meter_id string, ts timestamp, pulse_count long, time_span long")


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_history_grains(log):
    assert as_map(P.history(log, "1min"), "bucket_start", "watts")[at(10, 0, 10)] == 1000.0
    ten = as_map(P.history(log, "10min"), "bucket_start", "watts")
    assert ten == {at(10): 500.0, at(10, 10): 3000.0, at(11): None, at(12, 30): 5000.0,
                   at(0, day=1): 240.0}
    hourly = as_map(P.history(log, "hourly"), "bucket_start", "watts")
    assert hourly == {at(10): 1125.0, at(11): None, at(12): 5000.0, at(0, day=1): 240.0}


def test_energy_measures(log):
    metered = as_map(P.bucket_energy(log, "hourly"), "bucket_start", "wh")
    assert metered[at(10)] == pytest.approx(90.0) and metered[at(11)] is None
    daily = as_map(P.history_daily(log), "day", "wh")
    assert daily == {D.date(): 6125.0, (D + dt.timedelta(days=1)).date(): 240.0}
    assert as_map(P.peak_power(log), "meter_id", "peak") == {"m": 5001}


def test_coverage(log):
    rows = {r.day: r for r in P.coverage_report(log).collect()}
    first = rows[D.date()]
    assert (first.readings, first.pulses, first.covered_minus_day) == (5, 608, -85950.0)
    assert (first.min_span_s, first.max_span_s) == (72.0, 144.0)


def test_current_power_and_bands(log):
    row = P.current_power(log, at(0, 1, 5, day=1)).collect()[0]
    assert (row.watts, row.age_seconds, row.age_text, row.stale) == (240.0, 65, "0:01:05", False)
    assert P.current_power(log, at(0, 1, 6, day=1)).collect()[0].stale
    late = P.current_power(log, at(0, 0, 0, day=3)).collect()[0]
    assert late.age_text == "2 days, 0:00:00"
    bands = P.threshold_band(P.history(log, "1min"), "watts").collect()
    got = {r.watts: r.band for r in bands}
    assert got[1000.0] == "green" and got[3000.0] == "amber" and got[5000.0] == "red"
    assert got[None] is None


def test_time_range(log):
    got = P.time_range(log, 1440, start="2024-01-01 00:00:59").count()
    assert got == 5


def test_unweighted_usage_and_cost(spark, log):
    events = P.power_events(log).withColumn("data", F.to_json("metrics")) \
        .withColumn("event_day", F.to_date("event_date"))
    usage = as_map(S.hourly_usage(events), "bucket_start", "usage")
    assert usage[at(10)] == pytest.approx(1416.6667, rel=1e-6)
    assert usage[at(11)] == 0.0
    cost = as_map(S.hourly_cost(S.hourly_usage(events)), "bucket_start", "cost")
    assert cost[at(10)] == pytest.approx(0.360825, rel=1e-5)


def test_counter_rates(spark):
    rows = [("h", at(0, 0, s), 1.0, 2.0, 0, r, r, 0) for s, r in ((0, 1000), (60, 7000), (120, 1000))]
    rows.append(rows[1])  # an exact repeat counts once
    df = spark.createDataFrame(rows, "host string, sampled_at timestamp, cpu_pct double, mem_pct double, "
                                     "bytes_sent long, bytes_recv long, read_bytes long, write_bytes long")
    got = sorted((r.sampled_at, r.ni, r.dr, r.reset) for r in H.counter_rates(df).collect())
    assert got == [(at(0), None, None, False), (at(0, 1), 800.0, 100.0, False),
                   (at(0, 2), -800.0, -100.0, True)]


def test_session_counts(spark):
    def s(dev, idle, item, paused, vdirect, adirect):
        lad = (at(12) - dt.timedelta(seconds=idle)).strftime("%Y-%m-%dT%H:%M:%S.0000000Z")
        tinfo = None if vdirect is None and adirect is None else {"IsVideoDirect": vdirect, "IsAudioDirect": adirect}
        return {"DeviceId": dev, "ServerId": "srv", "LastActivityDate": lad, "NowPlayingItem": item,
                "PlayState": {"IsPaused": paused}, "TranscodingInfo": tinfo}
    movie = {"Name": "x"}
    sessions = [s("srv", 0, movie, False, False, False), s("1", 299, movie, False, False, True),
                s("2", 300, movie, False, None, False), s("3", 10, movie, True, False, False),
                s("4", -5, {}, False, None, None)]
    from pulsegrid.schemas import TABLES
    df = spark.createDataFrame([("m", at(12), sessions), ("m", at(12), sessions), ("m", at(13), []),
                                ("m", at(14), None)], TABLES["session_polls"])
    got = {r.sampled_at: (r.t, r.a, r.p, r.vt, r.at) for r in H.session_counts(df).collect()}
    assert got == {at(12): (4, 3, 2, 1, 1), at(13): (0, 0, 0, 0, 0), at(14): (0, 0, 0, 0, 0)}


def test_nic_and_gpu(spark):
    nic = spark.createDataFrame([("w", at(0), "eth0", 100.0, 1.0), ("w", at(0), "wifi", 50.0, 1.0),
                                 ("w", at(0), "Software LoopBack", 999.0, 1.0),
                                 ("w", at(1), "Loopback Pseudo", 5.0, 5.0)],
                                "host string, sampled_at timestamp, nic string, bytes_in_s double, bytes_out_s double")
    got = as_map(H.nic_totals(nic), "sampled_at", "bytes_in")
    assert got == {at(0): 150.0, at(1): 0.0}
    gpu = spark.createDataFrame(
        [("w", at(0), i, u) for i, u in (("pid_1_engtype_3D", 10.5), ("pid_2_engtype_3D", 4.5),
                                          ("pid_2_engtype_VideoDecode", 7.0),
                                          ("pid_3_engtype_VideoProcessing", 0.0), ("pid_3_engtype_Copy", 9.0),
                                          ("pid_4_ENGTYPE_3D", 5.0), ("pid_5_engtype_3D", None))],
        "host string, sampled_at timestamp, instance string, utilisation double")
    assert as_map(H.gpu_totals(gpu), "engine", "value") == {"g_3d": 15.0, "g_videodecode": 7.0}


def test_instance_churn(spark):
    gpu = spark.createDataFrame([("w", at(0), "x_engtype_3D", 1.0), ("w", at(0), "y_engtype_3D", 0.0),
                                 ("w", at(1), "y_engtype_3D", 1.0), ("w", at(1), "z_engtype_3D", 1.0)],
                                "host string, sampled_at timestamp, instance string, utilisation double")
    perf = spark.createDataFrame([("w", at(2), 1.0, 1.0, 1.0, 1.0, 1.0)],
                                 "host string, sampled_at timestamp, c double, am double, pfs double, dr double, dw double")
    got = sorted((r.sampled_at, r.instance, r.change) for r in H.instance_churn(gpu, perf).collect())
    assert got == [(at(0), "x_engtype_3D", "added"), (at(0), "y_engtype_3D", "added"),
                   (at(1), "x_engtype_3D", "removed"), (at(1), "z_engtype_3D", "added"),
                   (at(2), "y_engtype_3D", "removed"), (at(2), "z_engtype_3D", "removed")]


def test_pivot_and_latest(spark):
    narrow = spark.createDataFrame([("s", at(10), "t", 20.0), ("s", at(10), "t", 21.0),
                                    ("s", at(10), "rh", 55.0), ("s", at(10, 5), "t", 22.0)],
                                   "sensor_id string, sampled_at timestamp, metric string, value double")
    got = {r.sampled_at: (r.t, r.rh) for r in S.pivot_readings(narrow).collect()}
    assert got == {at(10): (21.0, 55.0), at(10, 5): (22.0, -1000.0)}
    tel = spark.createDataFrame([("environment", at(10), "s", '{"t": 21, "rh": 55}'),
                                 ("environment", at(10, 5), "s", '{"t": 22}'),
                                 ("environment", at(10, 5), "r", '{"t": "nan", "rh": 1}')],
                                "table_name string, event_date timestamp, data_type string, data string")
    latest = {r.metric: (r.data_type, r.value) for r in S.latest_metric(tel).collect()}
    assert latest["t"] == ("r", None) and latest["rh"] == ("r", 1.0)
    assert latest["ws"] == (None, None)


def test_retention(spark):
    tel = spark.createDataFrame([("events", at(0)), ("events", at(0) - dt.timedelta(seconds=1)),
                                 ("other", at(0) - dt.timedelta(days=400))],
                                "table_name string, event_date timestamp")
    pol = spark.createDataFrame([("events", 14)], "table_name string, keep_days int")
    kept = ST.retention(tel, pol, at(0, day=14)).collect()
    assert sorted((r.table_name, r.event_date) for r in kept) == [("events", at(0)),
                                                                 ("other", at(0) - dt.timedelta(days=400))]
    assert len(ST.retention(tel, pol, at(0, day=14), default_days=30).collect()) == 1


def test_log_metrics(spark):
    labels1 = {"sys": "monitor", "host": "a"}
    labels2 = {"sys": "monitor", "host": "b", "level": "info"}
    # Made-up log lines for the test, including damaged fields.
    lines = [(at(10, 0, 5), labels1, "cpu=10 mem=1"), (at(10, 0, 30), labels1, "level=info  cpu=90"),
             (at(10, 0, 40), labels1, "cpu=oops"), (at(10, 0, 10), labels2, 'msg="was cpu=99" cpu=20'),
             (at(10, 0, 50), labels2, 'msg="no field here"'), (at(10, 1, 0), {"sys": "other"}, "cpu=100")]
    df = spark.createDataFrame(lines, "ts timestamp, labels map<string,string>, line string")
    samples = L.log_metric(df)
    got = sorted((r.ts, r.stream, r.cpu) for r in samples.collect())
    assert got == [(at(10, 0, 5), '{host="a", sys="monitor"}', 10.0),
                   (at(10, 0, 10), '{host="b", level="info", sys="monitor"}', 20.0),
                   (at(10, 0, 30), '{host="a", sys="monitor"}', 90.0)]
    assert as_map(L.max_over_time(samples), "interval_end", "value") == {at(10, 1): 90.0}
    assert as_map(L.first_over_time(samples), "interval_end", "value") == {at(10, 1): 20.0}
    edge = spark.createDataFrame([(at(10, 1, 0), labels1, "cpu=5")], df.schema)
    assert as_map(L.max_over_time(L.log_metric(edge)), "interval_end", "value") == {at(10, 1): 5.0}
