"""Envelope decode, validation and encode on made-up messages."""

import datetime as dt
import json

from pyspark.sql import functions as F

from pulsegrid.operators import ingest as I
from pulsegrid.operators import series as S

RECEIVED = dt.datetime(2024, 1, 1, 12, 0, 0)

# Made-up wire messages for the test, including damaged ones.
BODIES = [
    json.dumps({"lab": [
        {"event_date": "2024-01-01 10:00:00", "event_type": "a", "event_data": {"load": 1.23456}},
        {"event_date": "2024-01-01 10:00:00", "event_type": "b", "event_data": {"users": 7}},
        {"event_date": "2024-01-01 10:00:00", "event_type": "a", "event_data": {"load": 9}},
        {"event_date": "not a date", "event_type": "a", "event_data": {"load": 2}}],
        "environment.sqlite": [
        {"event_date": "", "event_type": "s1", "event_data": {"t": 21.5, "rh": 40}}]}),
    '{"ev',
    "{}",
    json.dumps({"lab": []}),
    json.dumps({"power usage; drop": [{"event_date": "2024-01-01 10:00:00", "event_type": "m",
                                       "event_data": {"ws": 1}}]}),
    json.dumps({"lab": [{"event_date": "2024-01-01T10:00:00.1234567Z", "event_data": {"x": 1}},
                        {"event_date": "2024-01-01T10:00:00.1234567Z", "event_type": "t" * 257,
                         "event_data": {"x": 1}},
                        {"event_date": "2024-01-01T10:00:00.1234567Z", "event_type": "c",
                         "event_data": {"x": "nan", "y": True, "z": None, "w": 2.5}}]}),
]


def messages(spark):
    rows = [(i + 1, RECEIVED, b) for i, b in enumerate(BODIES)] + [(1, RECEIVED, BODIES[0])]
    return spark.createDataFrame(rows, "message_id long, received_at timestamp, body string")


def test_decode_counts(spark):
    rows = I.envelope_decode(messages(spark)).collect()
    # 5 items twice (repeated message), 1 bad-table item, 3 items in the last message.
    assert len(rows) == 5 * 2 + 1 + 3


def test_reasons(spark):
    got = sorted((r.message_id, r.item_pos, r.reason) for r in I.validate_events(messages(spark)).collect())
    assert (2, None, "bad_body") in got
    assert got.count((1, 3, "bad_date")) == 2
    assert (5, 0, "bad_table") in got
    assert (6, 0, "missing_field") in got and (6, 1, "long_type") in got
    assert not any(m in (3, 4) for m, _, _ in got)


def test_ingest_rows_first_wins(spark):
    existing = spark.createDataFrame([], "table_name string, event_date timestamp, data_type string, event_day date")
    rows = {(r.table_name, r.data_type): r for r in I.ingest_rows(messages(spark), existing).collect()}
    assert rows[("lab", "a")].metrics == {"load": 1.23456}
    assert rows[("environment", "s1")].event_date == RECEIVED
    assert rows[("lab", "c")].metrics == {"w": 2.5}
    assert rows[("lab", "c")].event_date == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)


def test_normalise(spark):
    got = {(r.message_id, r.item_pos): r for r in I.payload_normalise(messages(spark)).collect()}
    assert got[(1, 0)].metrics == {"load": 1.2346}
    assert got[(6, 2)].n_dropped == 3


def test_encode_decode_round_trip(spark):
    tel = spark.createDataFrame(
        [("lab", dt.datetime(2024, 1, 1, 10, 0, 0, 5), "a", '{"load": 1.5}'),
         ("lab", dt.datetime(2024, 1, 1, 9, 0, 0), "a", None),
         ("lab", dt.datetime(2024, 1, 1, 11, 0, 0), "a", "not json")],
        "table_name string, event_date timestamp, data_type string, data string") \
        .withColumn("event_day", F.to_date("event_date"))
    enc = S.envelope_encode(tel).collect()
    assert len(enc) == 1 and enc[0].n_items == 3
    items = json.loads(enc[0].body)["lab"]
    assert [i["event_date"] for i in items] == ["2024-01-01 09:00:00.000000", "2024-01-01 10:00:00.000005",
                                                 "2024-01-01 11:00:00.000000"]
    assert items[0]["event_data"] is None and items[2]["event_data"] is None
    msgs = spark.createDataFrame([(1, RECEIVED, enc[0].body)], "message_id long, received_at timestamp, body string")
    back = I.event_time(msgs).collect()
    assert sorted(r.event_time for r in back) == sorted(r.event_date for r in tel.collect())


def test_event_time_zone_and_precision(spark):
    body = json.dumps({"lab": [{"event_date": "2024-07-01 10:00:00.9", "event_type": "a", "event_data": {}},
                               {"event_date": "2024-07-01T10:00:00Z", "event_type": "a", "event_data": {}}]})
    msgs = spark.createDataFrame([(1, RECEIVED, body)], "message_id long, received_at timestamp, body string")
    got = sorted(r.event_time for r in I.event_time(msgs, tz="Europe/Berlin", precision="second").collect())
    assert got == [dt.datetime(2024, 7, 1, 8, 0, 0), dt.datetime(2024, 7, 1, 10, 0, 0)]


def test_encode_batch_key(spark):
    tel = spark.createDataFrame(
        [("lab", dt.datetime(2024, 1, 1, 10), "a", '{"x": 1}'), ("lab", dt.datetime(2024, 1, 2, 10), "a", '{"x": 2}')],
        "table_name string, event_date timestamp, data_type string, data string") \
        .withColumn("event_day", F.to_date("event_date"))
    assert S.envelope_encode(tel).count() == 2
    whole = S.envelope_encode(tel, batch_key=("table_name", "data_type")).collect()
    assert len(whole) == 1 and whole[0].n_items == 2
