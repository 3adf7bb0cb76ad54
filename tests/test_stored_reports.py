"""Strict JSON bodies, exact percentiles, hourly summaries, round trips and local-time archives.

All rows are made up for the tests.
"""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pulsegrid.functions import payload as J
from pulsegrid.operators import ingest as I
from pulsegrid.operators import power as P
from pulsegrid.operators import rollup
from pulsegrid.operators import series as S
from pulsegrid.schemas import TABLES
from pulsegrid.session import work_dir
from pulsegrid.sources import files as FI
from pulsegrid.sources import store as ST

D = dt.datetime(2025, 3, 29, 22, 30)


@pytest.mark.parametrize("text, good", [
    ('{"a": 1}', True), (' {"a": 1}\n', True), ("null", True), ("[1, 2]", True), ('{"a": 1, "a": 2}', True),
    ('{"a": 1} trailing', False), ('{"a": 1}, {"b": 2}', False), ('{"a": 1}],[1', False), ('{"a": 1', False), ("", False)])
def test_whole_json(spark, text, good):
    spark.conf.set(J.REPEATED_KEYS, "true")
    row = spark.createDataFrame([(text,)], "t string").select(F.to_json(J.whole_json(F.col("t"))).alias("j"), J.whole_json(F.col("t")).isNotNull().alias("ok")).first()
    assert row.ok == good
    if "2}" in text and good:
        assert row.j == '{"a":2}'


def test_bodies_with_repeated_keys_and_trailing_text(spark):
    item = '{"event_date": "", "event_type": "s", "event_data": {"v": 1, "v": 2}}'
    bodies = [f'{{"t": [{item}]}}', f'{{"t": [{item}]}} x', f'{{"t": [], "t": [{item}]}}']
    messages = spark.createDataFrame([(n, D, b) for n, b in enumerate(bodies)], TABLES["messages"])
    assert sorted((r.message_id, r.event_data) for r in I.envelope_decode(messages).collect()) == [(0, '{"v":2}'), (2, '{"v":2}')]
    assert [(r.message_id, r.reason) for r in I.validate_events(messages).collect()] == [(1, "bad_body")]


def test_readings_without_a_span(spark):
    log = spark.createDataFrame([("m", D, 5, 0), ("m", D, 0, 0), ("m", D, 5, 10**9)], TABLES["pulse_log"])
    assert sorted((r.pulse_count, r.time_span, r.watts) for r in P.power_detail(log).collect())[1:] == [(5, 0, None), (5, 10**9, 5625.0)]
    assert P.bucket_detail(log.filter("time_span = 0")).first().watts is None
    assert {(r.metrics["pc"], r.metrics["ts"]): r.metrics["ws"] for r in P.power_events(log).collect()} == {
        (5.0, 0.0): None, (0.0, 0.0): 0.0, (5.0, 1e9): 1.5625}


def test_lags_of_items(spark):
    item = lambda sec, kind="s": f'{{"event_date": "{D + dt.timedelta(seconds=sec)}", "event_type": "{kind}", "event_data": {{}}}}'
    body = f'{{"t.sqlite": [{item(-5)}, {item(-5)}, {item(30)}], "bad name": [{item(1)}]}}'
    blank = '{"t": [{"event_date": "", "event_type": "s", "event_data": {}}]}'
    messages = spark.createDataFrame([(1, D, body), (1, D, body), (2, D, body), (3, D, blank), (4, D, "{")], TABLES["messages"])
    assert sorted((r.table_name, r.lag) for r in I.item_lags(messages).collect()) == [("t", -30_000_000)] * 2 + [("t", 5_000_000)] * 4


def test_summaries_merge_with_each_ingest(spark):
    path = work_dir(spark, "t-rollup") + "/hourly"
    draw = random.Random(5)
    rows = [("t", D + dt.timedelta(minutes=7 * n), draw.choice("ab"), f'{{"v": {draw.random()}, "V": {n}, "x": "text"}}') for n in range(60)]
    rows += [("t", D, "c", None), ("t", D, "d", "[1]")]
    want = defaultdict(list)
    for table, time, kind, data in rows[:60]:
        for metric in "vV":
            want[table, kind, metric, time.replace(minute=0)].append((time, eval(data)[metric]))
    shape = lambda part: ST.to_store_rows(spark.createDataFrame(part, "table_name string, event_date timestamp, data_type string, data string"))
    rollup.append_summaries(shape(rows[::2]), path)
    first = {f for f in spark.read.parquet(path).inputFiles()}
    rollup.append_summaries(shape(rows[1::2]), path)
    assert first < set(spark.read.parquet(path).inputFiles())
    got = {tuple(r)[:4]: tuple(r)[4:] for r in rollup.read_summaries(spark, path).collect()}
    assert set(got) == set(want)
    for key, values in want.items():
        numbers = [v for _, v in values]
        assert got[key][:3] == (len(numbers), min(numbers), max(numbers)) and got[key][4] == max(values)[1]
        assert math.isclose(got[key][3], sum(numbers) / len(numbers))


def test_round_trip_report_finds_damage(spark):
    payloads = ['{"b": 1, "a": {"y": [1, 2.50], "x": null}}', None, "null", "{broken", '{"a": 1} x', "1e3", '"text"', '{"a": 1, "a": 2}']
    rows = [("t", D + dt.timedelta(microseconds=n), "s", p, D.date()) for n, p in enumerate(payloads)]
    telemetry = spark.createDataFrame(rows, TABLES["telemetry"])
    messages = S.envelope_encode(telemetry).select(F.lit(1).cast("long").alias("message_id"), F.lit(D).alias("received_at"), "body")
    decoded = I.envelope_decode(messages)
    assert [tuple(r) for r in S.roundtrip_report(telemetry, decoded).collect()] == [("t", D.date(), 8, 6, 2, 0)]
    damaged = decoded.withColumn("event_data", F.regexp_replace("event_data", '"b":1', '"b":3')).filter("event_data IS NULL OR event_data != '\"text\"'")
    extra = damaged.unionByName(damaged.limit(1).withColumn("data_type", F.lit("other")))
    assert [tuple(r) for r in S.roundtrip_report(telemetry, extra).collect()] == [("t", D.date(), 8, 4, 2, 3)]


def test_bodies_are_parsed_once(spark):
    """Inside a lambda function, Spark would parse a body again for every use of its value."""
    messages = spark.createDataFrame([(1, D, '{"t": [], "u": null}'), (2, D, '{"t": [1]}'), (3, D, None)], TABLES["messages"])
    parsed = I.parse_bodies(messages)
    parsing = [line for line in parsed._jdf.queryExecution().optimizedPlan().toString().splitlines() if "parseJson" in line]
    assert len(parsing) == 1 and "lambda" not in parsing[0]
    assert [r[0] for r in parsed.orderBy("message_id").select(F.size("tables")).collect()] in ([-1, 1, -1], [None, 1, None])


@pytest.mark.parametrize("text", ["[]", '[["a", 1]]', '"{}"', "1.5", "true", "null", "{broken", None])
def test_only_objects_have_entries(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(J.numeric_metrics(F.col("t")), J.as_object(F.try_parse_json("t")).isNull())
    assert tuple(row.first()) == (None, True)


def test_round_trip_report_of_odd_rows(spark):
    """Rows that share their key, or lack a part of it, can't be told apart, so they count as broken."""
    rows = [("t", D, "twice", '{"a": 1}', D.date()), ("t", D, "twice", '{"a": 1}', D.date()), ("t", D, None, '{"a": 1}', D.date()),
            ("t", D, "empty", "{}", D.date()), ("t", D, "nested", '{"b": [1.0, {"c": ""}], "a": 1e400}', D.date())]
    telemetry = spark.createDataFrame(rows, TABLES["telemetry"])
    items = telemetry.select("table_name", "data_type", F.date_format("event_date", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("event_date"),
                             F.regexp_replace("data", "1e400", '"Infinity"').alias("event_data"))
    assert [tuple(r) for r in S.roundtrip_report(telemetry, items).collect()] == [("t", D.date(), 5, 1, 0, 5)]


def test_round_trip_report_parses_each_text_once(spark):
    """Inside a lambda function, Spark would parse a text again for every use of its value."""
    telemetry = spark.createDataFrame([("t", D, "s", "{}", D.date())], TABLES["telemetry"])
    items = telemetry.select("table_name", "data_type", F.col("event_date").cast("string"), F.col("data").alias("event_data"))
    plan = S.roundtrip_report(telemetry, items)._jdf.queryExecution().optimizedPlan().toString()
    parsing = [line for line in plan.splitlines() if "parseJson" in line]
    assert len(parsing) == 2 and not any("lambda" in line for line in parsing)


def test_archive_by_local_day_gives_the_log_back(spark):
    path = work_dir(spark, "t-archive") + "/archive"
    rows = [(m, D + dt.timedelta(minutes=20 * n, microseconds=n), n, 10**9) for m in ("m", "é/n") for n in range(80)]
    log = spark.createDataFrame([*rows, rows[0]], TABLES["pulse_log"])
    FI.daily_archive(log, path, "Europe/Berlin")
    back = FI.restore_archive(spark, path)
    assert sorted(map(tuple, back.drop("day").collect())) == sorted([*rows, rows[0]])
    spans = {r.day: (r.a, r.b) for r in back.groupBy("day").agg(F.min("ts").alias("a"), F.max("ts").alias("b")).collect()}
    assert set(spans) == {dt.date(2025, 3, 29), dt.date(2025, 3, 30), dt.date(2025, 3, 31)}
    # The day on which summer time begins has 23 hours.
    assert spans[dt.date(2025, 3, 30)][0] >= dt.datetime(2025, 3, 29, 23) and spans[dt.date(2025, 3, 30)][1] < dt.datetime(2025, 3, 30, 22)
