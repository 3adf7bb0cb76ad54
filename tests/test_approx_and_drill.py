"""Approximate aggregates against exact answers; drill-down rules."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from pulsegrid.functions import units as U
from pulsegrid.operators import power as P
from pulsegrid.operators import series as S
from pulsegrid.sources.tables import read_table

SEC = 1_000_000_000


def test_percentiles_within_one_percent_of_rank(spark, sf001):
    log = read_table(spark, sf001, "pulse_log")
    got = {(r.meter_id, r.day): r for r in P.approx_power_percentiles(log).collect()}
    watts = (log.filter("pulse_count != 0")
             .select("meter_id", F.to_date("ts").alias("day"),
                     U.reading_watts(F.col("pulse_count"), F.col("time_span")).alias("w")).toPandas())
    for (meter, day), g in watts.groupby(["meter_id", "day"]):
        values = np.sort(g["w"].to_numpy())
        n = len(values)
        row = got[(meter, day)]
        assert row.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert values[lo - 1] <= v <= values[hi - 1], (meter, day, q)


def test_active_series_within_five_percent(spark, sf001):
    tel = read_table(spark, sf001, "telemetry")
    exact = {(r.table_name, r.event_day): (r.n, r.rows) for r in
             tel.groupBy("table_name", "event_day")
             .agg(F.countDistinct("data_type").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    for r in S.approx_active_series(tel).collect():
        n, rows = exact[(r.table_name, r.event_day)]
        assert abs(r.series - n) <= 0.05 * n and r.rows == rows


def test_drill_down_rules(spark):
    base = dt.datetime(2024, 1, 10)
    rows = [("m", base + dt.timedelta(minutes=m), 10, 60 * SEC) for m in range(-5 * 24 * 60, 5 * 24 * 60, 7)]
    log = spark.createDataFrame(rows, "meter_id string, ts timestamp, pulse_count long, time_span long")
    anchors = spark.createDataFrame([("m", "daily", base), ("m", "hourly", base), ("m", "10min", base)],
                                    "meter_id string, grain string, bucket_start timestamp")
    out = P.drill_down(log, anchors).collect()
    by = {}
    for r in out:
        by.setdefault(r.grain, []).append(r.bucket_start)
    daily, hourly, ten = sorted(by["daily"]), sorted(by["hourly"]), sorted(by["10min"])
    assert daily[0] == base - dt.timedelta(hours=72) and len(daily) == 7 * 24
    assert hourly[0] == base - dt.timedelta(hours=12) and hourly[-1] == base + dt.timedelta(hours=11, minutes=50)
    assert ten[0] >= base - dt.timedelta(minutes=90) and ten[-1] < base + dt.timedelta(minutes=90)
    hist = {r.bucket_start: r.watts for r in P.history(log, "hourly").collect()}
    assert all(r.watts == hist[r.bucket_start] for r in out if r.grain == "daily")
