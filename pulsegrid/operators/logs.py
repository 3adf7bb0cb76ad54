"""Numeric metrics from labelled log lines.

Lines are logfmt-like: space-separated ``key=value`` pairs whose values may
be double-quoted (and then may hold spaces and ``=``).  Pairs are found by
one left-to-right regular expression scan on the JVM, so text inside a
quoted value is consumed with its pair and never read as a pair itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One pair: a key (no space, '=' or quote) at the start or after a space,
#: then a quoted value or a bare value.
PAIR = r'(?<![^\s])[^\s="]+=(?:"[^"]*"|[^\s]*)'
DECIMAL = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)$"


def field_value(line: Column, key: str) -> Column:
    """Value of the first top-level pair named ``key`` (quotes removed)."""
    pairs = F.regexp_extract_all(line, F.lit(PAIR), 0)
    prefix = key + "="
    hits = F.filter(pairs, lambda p: p.startswith(prefix))
    raw = F.substring(F.try_element_at(hits, F.lit(1)), len(prefix) + 1, 1 << 30)
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    return F.when(quoted, F.substring(raw, F.lit(2), F.length(raw) - 2)).otherwise(raw)


def stream_label(labels: Column) -> Column:
    """Labels as text: pairs sorted by key, ``key="value"`` joined by ', '."""
    entries = F.array_sort(F.map_entries(labels))
    parts = F.transform(entries, lambda e: F.concat(e["key"], F.lit('="'), e["value"], F.lit('"')))
    return F.concat(F.lit("{"), F.array_join(parts, ", "), F.lit("}"))


def log_metric(log_lines: DataFrame, key: str = "cpu", selector: dict[str, str] | None = None
               ) -> DataFrame:
    """Lines whose labels match ``selector`` (default ``sys="monitor"``),
    with the numeric value of field ``key``; lines where that fails are
    dropped."""
    selector = selector or {"sys": "monitor"}
    rows = log_lines
    for k, v in selector.items():
        rows = rows.filter(F.col("labels")[k] == v)
    value = field_value(F.col("line"), key)
    return (rows.select("ts", stream_label(F.col("labels")).alias("stream"), value.alias("raw"))
            .filter(F.col("raw").rlike(DECIMAL))
            .select("ts", "stream", F.col("raw").cast("double").alias(key)))


def interval_end(ts: Column, seconds: int = 60) -> Column:
    """End of the right-closed interval ``(end - seconds, end]`` holding ts."""
    micros = F.unix_micros(ts)
    width = seconds * 1_000_000
    end = (F.floor((micros - 1) / F.lit(width)) + 1) * F.lit(width)
    return F.timestamp_micros(end.cast("long"))


def max_over_time(samples: DataFrame, value: str = "cpu", seconds: int = 60) -> DataFrame:
    """Highest value per stream and interval, then across streams; the
    maximum of maxima is one grouped maximum per interval."""
    return (samples.groupBy(interval_end(F.col("ts"), seconds).alias("interval_end"))
            .agg(F.max(value).alias("value")))


def first_over_time(samples: DataFrame, value: str = "cpu", seconds: int = 60) -> DataFrame:
    """Each stream's earliest value per interval (ties: the largest value),
    then the largest of those across streams."""
    per_stream = (samples.groupBy("stream", interval_end(F.col("ts"), seconds).alias("interval_end"))
                  .agg(F.min_by(F.col(value), F.struct(F.col("ts"), (-F.col(value)).alias("neg")))
                       .alias("first")))
    return per_stream.groupBy("interval_end").agg(F.max("first").alias("value"))
