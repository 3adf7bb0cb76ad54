"""Envelope operators against a plain-Python reading of the same messages.

Uses the small table with nulls, repeated rows and damaged bodies that sits
beside the scale-factor folders.
"""

import datetime as dt
import json
import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pulsegrid.operators import ingest as I
from pulsegrid.sources.tables import read_table
from tests.conftest import DATA_ROOT

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?Z?$")
NAME = re.compile(r"^[A-Za-z0-9_-]+$")


@pytest.fixture(scope="module")
def odd():
    if not DATA_ROOT:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(DATA_ROOT, "odd")


def python_items(folder):
    table = pq.read_table(os.path.join(folder, "messages.parquet")).to_pylist()
    bad, items = [], []
    for m in table:
        try:
            body = json.loads(m["body"])
        except ValueError:
            body = None
        if not isinstance(body, dict) or any(not isinstance(v, list) for v in body.values()):
            bad.append(m["message_id"])
            continue
        for name, arr in body.items():
            for pos, item in enumerate(arr):
                items.append((m, name, pos, item if isinstance(item, dict) else {}))
    return bad, items


def parse_time(text):
    m = ISO.match(text)
    if not m:
        return None
    frac = (m.group(3) or "")[:6].ljust(6, "0")
    try:
        return dt.datetime.strptime(f"{m.group(1)} {m.group(2)}.{frac}", "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return None


def naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def canonical(value):
    """JSON text with every number as a float, so 19 and 19.0 compare equal."""
    return json.dumps(json.loads(json.dumps(value), parse_int=float), sort_keys=True)


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def reason(name, item):
    stored = re.sub(r"\.sqlite$", "", name)
    if not NAME.match(stored):
        return "bad_table"
    if item.get("event_type") is None or not isinstance(item.get("event_data"), dict):
        return "missing_field"
    if len(item["event_type"]) > 256:
        return "long_type"
    text = item.get("event_date")
    if text is not None and text.strip() != "" and parse_time(text) is None:
        return "bad_date"
    return None


def test_decode_and_times(spark, odd):
    bad, items = python_items(odd)
    msgs = read_table(spark, odd, "messages")
    got = Counter((r.message_id, r.table_name, r.item_pos, r.event_date, r.data_type,
                   canonical(json.loads(r.event_data)) if r.event_data else None)
                  for r in I.envelope_decode(msgs).collect())
    want = Counter((m["message_id"], name, pos, item.get("event_date"), item.get("event_type"),
                    canonical(item["event_data"]) if item.get("event_data") is not None else None)
                   for m, name, pos, item in items)
    assert got == want
    times = Counter((r.message_id, r.table_name, r.item_pos, r.event_time, r.filled)
                    for r in I.event_time(msgs).collect())
    expected = Counter()
    for m, name, pos, item in items:
        text = item.get("event_date")
        blank = text is None or text.strip() == ""
        expected[(m["message_id"], name, pos, naive(m["received_at"]) if blank else parse_time(text), blank)] += 1
    assert times == expected


def test_reasons(spark, odd):
    bad, items = python_items(odd)
    got = Counter((r.message_id, r.table_name, r.item_pos, r.reason)
                  for r in I.validate_events(read_table(spark, odd, "messages")).collect())
    want = Counter((mid, None, None, "bad_body") for mid in bad)
    for m, name, pos, item in items:
        why = reason(name, item)
        if why:
            want[(m["message_id"], name, pos, why)] += 1
    assert got == want


def test_normalised_payloads(spark, odd):
    _, items = python_items(odd)
    got = {}
    for r in I.payload_normalise(read_table(spark, odd, "messages")).collect():
        got.setdefault((r.message_id, r.table_name, r.item_pos), []).append((r.metrics, r.n_dropped))
    for m, name, pos, item in items:
        data = item.get("event_data")
        metrics, dropped = got[(m["message_id"], name, pos)][0]
        if not isinstance(data, dict):
            assert metrics is None and dropped == 0
            continue
        numeric = {k: v for k, v in data.items() if is_number(v)}
        assert dropped == len(data) - len(numeric)
        assert set(metrics) == set(numeric)
        for k, v in numeric.items():
            assert math.isclose(metrics[k], v, abs_tol=5.1e-5, rel_tol=1e-12), (k, v, metrics[k])


def test_ingest_first_arrival_wins(spark, odd):
    _, items = python_items(odd)
    stored = {(r["table_name"], naive(r["event_date"]), r["data_type"])
              for r in pq.read_table(os.path.join(odd, "telemetry.parquet")).to_pylist()}
    first = {}
    for m, name, pos, item in items:
        if reason(name, item):
            continue
        text = item.get("event_date")
        when = naive(m["received_at"]) if text is None or text.strip() == "" else parse_time(text)
        key = (re.sub(r"\.sqlite$", "", name), when, item["event_type"])
        order = (naive(m["received_at"]), m["message_id"], pos)
        if key not in stored and (key not in first or order < first[key][0]):
            first[key] = (order, item["event_data"])
    existing = read_table(spark, odd, "telemetry")
    got = {(r.table_name, r.event_date, r.data_type): r.metrics
           for r in I.ingest_rows(read_table(spark, odd, "messages"), existing).collect()}
    assert set(got) == set(first)
    for key, (_, data) in first.items():
        assert got[key] == {k: float(v) for k, v in data.items() if is_number(v)}
