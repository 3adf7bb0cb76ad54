"""Stream operators equal their batch counterparts across restarts.

Rows are fed as Parquet files in a made-up arrival order, with late rows;
the query runs to the end of the available input and stops after every
file, so each file is processed by a restarted query.
"""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsegrid.operators import hosts as H
from pulsegrid.operators import power as P
from pulsegrid.operators import pulses as PU
from pulsegrid.schemas import TABLES
from pulsegrid.session import work_dir
from pulsegrid.streaming import history as HI
from pulsegrid.streaming import sinks as SK
from pulsegrid.streaming import stateful as SF
from pulsegrid.streaming import watch as WA
from pulsegrid.streaming.series import rows_by_chunk
from tests.helpers import assert_same_rows, spark_rows

S = 1_000_000_000
D = dt.datetime(2024, 1, 1)


def feed(spark, name, chunks, build_query):
    base = work_dir(spark, f"t-stream-{name}")
    source = base + "/source"
    for rows in chunks:
        spark.createDataFrame(rows, TABLES[name]).write.mode("append").parquet(source)
        stream = spark.readStream.schema(TABLES[name]).parquet(source)
        build_query(stream, base).awaitTermination()
    return base


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def result(spark, base, keys):
    return SK.read_changelog(spark, base + "/out", keys)


def test_counter_rates_stream(spark):
    def sample(host, sec, recv, cpu=1.0):
        return (host, D + dt.timedelta(seconds=sec), cpu, 2.0, recv, recv, recv, recv)
    day = 86_400
    chunks = [[sample("h", 0, 1000), sample("h", 60, 7000), sample("h", 9 * day, 5)],
              [sample("h", 180, 9000), sample("h", 120, 1000), sample("h", 60, 7000)],  # a late row and a repeat
              [sample("h", 240, 9500), sample("h", 240, 9400), sample("i", 5, 1)],      # the same time twice
              [sample("h", 4 * day, 70), sample("h", 4 * day - 1, 60)],                 # between two days with rows
              [sample("h", -3 * day, 1), sample("h", 9 * day, 5)]]                      # before all others
    base = feed(spark, "host_counters", chunks, lambda s, b: SK.start_changelog(
        SF.counter_rates_stream(s), b + "/out", b + "/ckpt"))
    got = SF.current_rates(result(spark, base, SF.RATE_KEYS))
    batch = H.counter_rates(spark.createDataFrame([r for c in chunks for r in c], TABLES["host_counters"]))
    assert got.columns == batch.columns
    assert_same_rows(spark_rows(got)[1], spark_rows(batch)[1], 0, 0)


def made_up_edges(seed, hours=5):
    """Edges of two meters with bounce, level-1 reads and quiet hours, dealt at random over four files."""
    draw = random.Random(seed)
    edges = []
    for meter in ("m", "n"):
        now = draw.randrange(3600) * S
        while now < hours * 3600 * S:
            now += int(draw.choice([0.2, 2, 15, 61, 4000 if draw.random() < 0.05 else 1]) * S * draw.random()) + 1
            edges += [(meter, now + bounce, int(draw.random() < 0.2)) for bounce in (0, *draw.choices([3_000_000, 19_999_999, 20_000_000], k=draw.randrange(3)))]
    files = [[], [], [], []]
    for edge in edges:
        files[draw.choice([0, 0, 1, 2, 3]) if draw.random() < 0.3 else min(edge[1] // (hours * 900 * S), 3)].append(edge)
    files[3] += draw.sample(edges, 20)
    return files


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pulse_capture_stream(spark, seed):
    files = made_up_edges(seed)
    base = feed(spark, "edges", files, lambda s, b: SK.start_changelog(
        SF.pulse_capture_stream(s, chunk_ns=600 * S), b + "/out", b + "/ckpt"))
    changes = result(spark, base, SF.READING_KEYS)
    batch = PU.capture_readings(spark.createDataFrame([e for f in files for e in f], TABLES["edges"]))
    assert not changes.filter("removed").isEmpty()
    assert_same_rows(spark_rows(SF.current_readings(changes))[1], spark_rows(batch)[1], 0, 0)


def reading(sec, pulses=10, meter="m"):
    return (meter, D + dt.timedelta(seconds=sec), pulses, 60 * S)


def test_silence_alerts_stream(spark):
    chunks = [[reading(0), reading(90), reading(10**6)], [reading(400), reading(181), reading(181)],
              [reading(300), reading(5 * 10**5)], [reading(-1000)]]
    base = feed(spark, "pulse_log", chunks, lambda s, b: SK.start_changelog(
        SF.silence_alerts_stream(s), b + "/out", b + "/ckpt"))
    got = SF.closed_silences(result(spark, base, SF.GAP_KEYS))
    batch = PU.silence_alerts(spark.createDataFrame([r for c in chunks for r in c], TABLES["pulse_log"]), D + dt.timedelta(days=99))
    cols = ["meter_id", "silent_from", "silent_until", "gap_seconds"]
    assert rows_of(got, cols) == rows_of(batch.filter(~F.col("open")), cols)


def test_silence_watch(spark):
    seen = []

    def start(stream, base):
        query = WA.start_silence_watch(stream, base + "/watch", base + "/ckpt")
        query.awaitTermination()
        seen.append({(r.meter_id, r.state, r.silent_from.second) for r in WA.latest_changes(spark, base + "/watch").collect()})
        return query
    chunks = [[reading(0), reading(0, meter="n"), reading(0, meter="q")],
              [reading(90, meter="n")],                                # exactly 90 s ahead: nobody is silent
              [reading(91, meter="n")],                                # m and q are
              [reading(2), reading(300, meter="q"), reading(200, meter="n"), reading(200, meter="n")],  # n is, m still
              [reading(250, meter="n")]]
    base = feed(spark, "pulse_log", chunks, start)
    assert seen == [set(), set(), {("m", "raised", 0), ("q", "raised", 0)},
                    {("m", "raised", 2), ("n", "raised", 20), ("q", "withdrawn", 0)},
                    {("m", "standing", 2), ("n", "withdrawn", 20)}]
    got = [tuple(r) for r in WA.silent_meters(spark, base + "/watch").collect()]
    assert got == [("m", D + dt.timedelta(seconds=2), 298.0)]


def test_live_history(spark):
    chunks = [[reading(0, 64), reading(599, 32)], [reading(600, 192), reading(3600, 0)],
              [reading(300, 5), reading(3600, 0)],  # late into an earlier bucket, a repeat
              [reading(3600 * 30, 7)],
              [reading(10, 1)]]                     # a day late, and still counted

    def start(stream, base):
        updates = SF.live_history_stream(stream)
        return SK.start_changelog(updates, base + "/live", base + "/ckpt")
    base = feed(spark, "pulse_log", chunks, start)
    view = HI.live_view(SK.read_changelog(spark, base + "/live", SF.LIVE_KEYS))
    log = spark.createDataFrame([r for c in chunks for r in c], TABLES["pulse_log"])
    want = P.history(log, "10min").select("meter_id", F.lit("bucket").alias("kind"), "bucket_start", "watts") \
        .unionByName(P.current_power(log, D + dt.timedelta(days=2)).select(
            "meter_id", F.lit("current").alias("kind"), F.col("ts").alias("bucket_start"), "watts"))
    cols = ["meter_id", "kind", "bucket_start", "watts"]
    assert rows_of(view, cols) == rows_of(want, cols)


def test_live_history_keeps_rows_of_any_age_in_one_batch(spark, tmp_path):
    # Made-up readings half a year apart, in one micro-batch and then one more.
    rows = [("m", dt.datetime(2025, 6, 1, 0, 0), 9, 60), ("m", dt.datetime(2025, 1, 1, 0, 0), 5, 60)]
    schema = "meter_id string, ts timestamp, pulse_count long, time_span long"
    source = str(tmp_path / "in")
    for batch in (rows, [("m", dt.datetime(2025, 1, 1, 0, 5), 2, 30)]):
        spark.createDataFrame(batch, schema).write.mode("append").parquet(source)
        updates = SF.live_history_stream(spark.readStream.schema(schema).parquet(source))
        SK.start_changelog(updates, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    live = SK.read_changelog(spark, str(tmp_path / "out"), SF.LIVE_KEYS).collect()
    assert sorted((r.kind, r.bucket_start.month, r.pulses, r.span_ns) for r in live) == [
        ("bucket", 1, 7, 90), ("bucket", 6, 9, 60), ("current", 6, 9, 60)]


def test_rows_are_cut_into_chunks_in_one_pass():
    """A device's backlog is dealt to its chunks at once, not searched for each chunk."""
    rows = np.array([[25, 1], [-3, 2], [7, 3], [21, 4], [7, 3]])
    parts = {number: part.tolist() for number, part in rows_by_chunk(rows, 10).items()}
    assert parts == {-1: [[-3, 2]], 0: [[7, 3], [7, 3]], 2: [[25, 1], [21, 4]]}
    assert list(parts) == sorted(parts)
