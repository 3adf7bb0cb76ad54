"""Nearest vectors, archive records and tool calls, on rows made up for the test."""

import base64
import hashlib
import json
import time

from pulsegrid.llm import neighbours, tool_calls, web_archive


def test_nearest_matches_all_products(spark):
    rows = [(i, [((i * 7 + d * 3) % 11 - 5) / 4 for d in range(4)]) for i in range(60)]
    rows += [(60, rows[3][1]), (61, None), (62, [1.0, None, 0.0, 0.0]), (63, [float("nan")] * 4), (None, rows[1][1])]
    vectors = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    units = {r.key: r.units for r in vectors.collect()}
    assert set(units) == set(range(61))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in neighbours.nearest(vectors.filter("key % 10 = 0"), vectors, 3).collect()}
    for query in range(0, 61, 10):
        scores = sorted((-sum(a * b for a, b in zip(units[query], v)), k) for k, v in units.items() if k != query)
        assert [got[query, n + 1] for n in range(3)] == [(k, -s) for s, k in scores[:3]]
    assert neighbours.nearest(vectors.limit(0), vectors, 3).isEmpty()


def test_derived_records(spark):
    page = "<html lang=en><title>A &amp; b</title><script>x<p></script><p>One<b> two</b><p>3 &lt; 4 <a href='/n'>next</a>"
    rows = [("r1", "http://a.example", "d", {"Server": "s"}, page), ("r2", None, None, None, None)]
    got = web_archive.derive_records(spark.createDataFrame(
        rows, "record_id string, target_uri string, warc_date string, headers map<string,string>, payload string"))
    by_kind = {(r.refers_to, r.warc_type): r for r in got.collect()}
    assert set(by_kind) == {("r1", "metadata"), ("r1", "conversion"), ("r2", "metadata")}
    text = by_kind["r1", "conversion"]
    assert text.block == "A & b\nOne two\n3 < 4 next" and text.source_headers == {"Server": "s"}
    assert text.block_digest == "sha1:" + base64.b32encode(hashlib.sha1(text.block.encode()).digest()).decode()
    assert by_kind["r1", "metadata"].block == "title: A & b\r\nlanguage: en\r\noutlink: /n\r\n"
    assert web_archive.record_text(got).count() == 3
    source = "sha1:" + base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
    assert [by_kind["r1", kind].source_digest for kind in ("metadata", "conversion")] == [source] * 2
    given = web_archive.derive_records(spark.createDataFrame([(*rows[0], "sha1:GIVEN")], (
        "record_id string, target_uri string, warc_date string, headers map<string,string>, payload string, payload_digest string")))
    assert all("X-Source-Payload-Digest: sha1:GIVEN\r\n" in r.record for r in web_archive.record_text(given).collect())


def test_tool_calls_in_order(spark):
    # Made-up calls: a chain, a circle, a repeated row, bad arguments and a missing result.
    calls = [(1, "a", None, 5, "f", '{"n": 1.0}'), (1, "b", "a", 2, "f", '{"n": "x"}'), (1, "c", "b", 1, "g", "{"),
             (1, "a", None, 5, "f", '{"n": 1.0}'), (2, "x", "y", 1, "f", "{}"), (2, "y", "x", 2, "f", None), (1, None, None, 1, "f", "{}")]
    results = [(1, "a", 6, "late"), (1, "a", 5, "first"), (1, "z", 1, "no call"), (1, "b", 3, None)]
    schema = {"f": {"type": "object", "required": ["n"], "properties": {"n": {"type": "number"}}}}
    got = {r.call_id: r for r in tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, parent_id string, turn long, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"), schema).collect()}
    assert {k: r.depth for k, r in got.items()} == {"a": 0, "b": 1, "c": 2, "x": None, "y": None, "z": None}
    assert got["a"].errors == [] and got["a"].json == '{"arguments":{"n":1},"id":"a","parent":null,"result":"first","tool":"f"}'
    assert got["z"].errors == ["call: missing"] and json.loads(got["z"].json)["result"] == "no call"
    assert got["b"].errors == ["$.n: not of type number"]
    assert got["c"].errors == ["arguments: not JSON", "tool: unknown", "result: missing"]
    assert "parent: on a circle" in got["x"].errors and json.loads(got["x"].json)["arguments"] == {}


def test_pages_with_unclosed_parts():
    # Made-up pages: each part that is not closed reaches to the end, and long runs of them take no longer.
    assert web_archive.plain_text("one<!-- two --> three <script>four") == "one three"
    assert web_archive.plain_text("one <!-- two") == "one" and web_archive.plain_text("<p>one <b two") == "one"
    for part in ("<!-- x", "<script>", "<a ", "<title", "<title>x", "<html ", "<p "):
        began = time.perf_counter()
        web_archive.plain_text(part * 100_000)
        web_archive.page_fields(part * 100_000)
        assert time.perf_counter() - began < 3, part


def test_tool_calls_with_values_that_json_cannot_carry(spark):
    # Made-up arguments: a number beyond all doubles, half a character pair, and very deep nesting.
    odd = {"big": '{"n": 1e999}', "half": '{"n": "\\ud800"}', "deep": "[" * 100_000, "closed": "[" * 5000 + "]" * 5000, "good": "{}"}
    calls = spark.createDataFrame([(1, k, None, 1, "f", v) for k, v in odd.items()],
                                  "conv_id long, call_id string, parent_id string, turn long, tool string, arguments string")
    results = spark.createDataFrame([], "conv_id long, call_id string, turn long, content string")
    got = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, {"f": {}}).collect()}
    assert {k for k, r in got.items() if "arguments: not JSON" in r.errors} == {"big", "half", "deep", "closed"}
    assert json.loads(got["half"].json)["arguments"] == odd["half"]
    assert tool_calls.link_tool_calls(calls.limit(0), results, {}).isEmpty()
