"""Linking tool calls with their results, in order, as canonical JSON.

Calls and results are hash-joined by identifier.  A call may name the call whose
result it builds on; its depth is the length of that chain, so ordering by depth
puts every call after all it depends on.  Depths double their reach in every
round, so a chain of a million calls takes twenty rounds and no task ever holds
a whole conversation.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.stages import written

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float),
          "null": type(None)}


def schema_errors(value, schema: dict, at: str = "$") -> list[str]:
    """Where ``value`` breaks ``schema`` (type, enum, limits, required, properties, items)."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    fits = lambda kind: isinstance(value, _TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))
    if kinds and not any(map(fits, kinds)):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    errors = [f"{at}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", -math.inf) or value > schema.get("maximum", math.inf):
            errors.append(f"{at}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{name}: missing" for name in schema.get("required", ()) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        errors += [e for i, item in enumerate(value) for e in schema_errors(item, schema["items"], f"{at}[{i}]")]
    return errors


def canonical(value) -> str:
    """JSON with sorted keys, no spaces, and whole numbers without a fraction."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{canonical(k)}:{canonical(value[k])}" for k in sorted(value, key=lambda k: k.encode("utf-16-be", "surrogatepass"))) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, float) and value.is_integer() and abs(value) < 1e21:
        value = int(value)
    return json.dumps(value, ensure_ascii=False, allow_nan=False)


def parsed(text: str | None):
    """The value of a JSON text; an error also for values that JSON cannot carry on:
    numbers beyond all doubles, halves of character pairs, nesting too deep to follow."""
    value = json.loads(text or "", parse_constant=lambda name: name)
    canonical(value).encode()
    return value


def chain_depths(calls: DataFrame) -> DataFrame:
    """``depth`` of each call: how many calls it builds on, one after the other.

    A parent that is not among the calls counts as none.  Calls on a circle, or
    that build on one, get a null depth.
    """
    ids = ["conv_id", "call_id"]
    parents = calls.select("conv_id", F.col("call_id").alias("up"))
    nodes = written(calls.select(*ids, F.col("parent_id").alias("up")).join(
        parents.withColumn("known", F.lit(1)), ["conv_id", "up"], "left")
        .select(*ids, F.when(F.col("known") == 1, F.col("up")).alias("up"), F.coalesce("known", F.lit(0)).cast("long").alias("depth")),
        "call-depths")
    for _ in range(nodes.count().bit_length() + 1):
        if nodes.filter("up IS NOT NULL").isEmpty():
            break
        above = nodes.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        nodes = written(nodes.join(above, ["conv_id", "up"], "left").select(
            *ids, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "call-depths")
    return nodes.select(*ids, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call or unasked result: depth, result, what is wrong, and both as JSON.

    ``calls`` has ``conv_id, call_id, parent_id, turn, tool, arguments`` (JSON
    text), ``results`` has ``conv_id, call_id, turn, content``.  Of calls or
    results with the same identifier the one of the earliest turn counts.  Those
    without identifier are left out.  A result that answers no call has a row
    with the error ``call: missing`` and neither depth nor turn.  Sorting a
    conversation by ``depth, turn, call_id`` puts every call after those it
    builds on.  ``errors`` is empty for a valid call with a result.
    """
    ids = ["conv_id", "call_id"]
    first = lambda table, names: table.filter("call_id IS NOT NULL AND conv_id IS NOT NULL").groupBy(*ids).agg(
        F.min(F.struct("turn", *names)).alias("first")).select(*ids, "first.*")
    calls = written(first(calls, ["parent_id", "tool", "arguments"]), "tool-calls")
    answers = first(results, ["content"]).select(*ids, F.col("turn").alias("result_turn"), F.col("content").alias("result"))
    asked = calls.join(chain_depths(calls), ids).withColumn("called", F.lit(True))
    linked = (asked.join(answers.hint("shuffle_hash"), ids, "full")
              .select("conv_id", "call_id", "depth", "turn", "parent_id", "tool", "arguments", "result_turn", "result", "called"))

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors, texts = [], []
            for row in batch.to_pylist():
                if not row["called"]:
                    errors.append(["call: missing"])
                    texts.append(canonical({"id": row["call_id"], "parent": None, "tool": None, "arguments": None,
                                            "result": row["result"]}))
                    continue
                found = []
                try:
                    arguments = parsed(row["arguments"])
                except (ValueError, RecursionError):
                    arguments, found = row["arguments"], ["arguments: not JSON"]
                if row["tool"] not in schemas:
                    found.append("tool: unknown")
                elif not found:
                    found = schema_errors(arguments, schemas[row["tool"]])
                found += ["result: missing"] * (row["result_turn"] is None) + ["parent: on a circle"] * (row["depth"] is None)
                errors.append(found)
                texts.append(canonical({"id": row["call_id"], "parent": row["parent_id"], "tool": row["tool"],
                                        "arguments": arguments, "result": row["result"]}))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(errors, pa.list_(pa.string())),
                                              pa.array(texts, pa.string())], names=[*kept, "errors", "json"])

    kept = ["conv_id", "call_id", "depth", "turn", "tool", "result_turn"]
    schema = ", ".join(f"{c} {linked.schema[c].dataType.simpleString()}" for c in kept)
    return linked.mapInArrow(check, schema + ", errors array<string>, json string")
