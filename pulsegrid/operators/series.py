"""Dashboard series over stored telemetry.

Payloads are JSON objects whose keys mean something only within their
series (``t`` is a temperature in one and a session total in another).  Keys
are read with :mod:`pulsegrid.functions.payload`, so only real JSON numbers
become values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions import payload as J
from pulsegrid.functions import units as U

#: Gauges of the dashboards: table, payload key and scale.
GAUGES = (("power_usage", "ws", 3600.0), ("environment", "t", 1.0),
          ("environment", "rh", 1.0), ("environment", "hpa", 1.0))

FILLER = -1000.0


def _ts(value):
    return F.to_timestamp(F.lit(value)) if isinstance(value, str) else F.lit(value)


def metric_series(telemetry: DataFrame, table: str, keys: Sequence[str], lo, hi,
                  data_type: str | None = None) -> DataFrame:
    """Named payload keys of one table as double columns, ``lo <= t <= hi``,
    in time order.  A missing or non-numeric key is NULL."""
    lo_c, hi_c = _ts(lo), _ts(hi)
    rows = telemetry.filter((F.col("table_name") == table)
                            & (F.col("event_day") >= F.to_date(lo_c))
                            & (F.col("event_day") <= F.to_date(hi_c))
                            & F.col("event_date").between(lo_c, hi_c))
    if data_type is not None:
        rows = rows.filter(F.col("data_type") == data_type)
    v = F.try_parse_json(F.col("data"))
    return (rows.select("event_date", "data_type", *[J.number_at(v, k).alias(k) for k in keys])
            .orderBy("event_date", "data_type"))


def energy_rates(telemetry: DataFrame, table: str = "power_usage", key: str = "ws") -> DataFrame:
    """Stored rows of ``table`` whose payload has a numeric ``key``."""
    return (telemetry.filter(F.col("table_name") == table)
            .select("data_type", "event_date", J.json_number(F.col("data"), key).alias(key))
            .filter(F.col(key).isNotNull()))


def hourly_usage(telemetry: DataFrame, lo=None, hi=None, data_type: str | None = None) -> DataFrame:
    """Unweighted ``avg(ws) * 3600`` per series and hour: every row weighs
    the same whatever its span."""
    rows = energy_rates(telemetry)
    if lo is not None:
        rows = rows.filter(F.col("event_date") >= _ts(lo))
    if hi is not None:
        rows = rows.filter(F.col("event_date") <= _ts(hi))
    if data_type is not None:
        rows = rows.filter(F.col("data_type") == data_type)
    return (rows.groupBy("data_type", F.date_trunc("hour", "event_date").alias("bucket_start"))
            .agg((F.avg("ws") * F.lit(3600.0)).alias("usage"), F.count(F.lit(1)).alias("n")))


def hourly_cost(usage: DataFrame, price: float = U.DASHBOARD_PRICE_PER_KWH) -> DataFrame:
    """Cost of each unweighted hourly usage at ``price`` per kWh."""
    return usage.select("data_type", "bucket_start", U.cost(F.col("usage"), price).alias("cost"))


def narrow_readings(climate_samples: DataFrame) -> DataFrame:
    """Climate samples unpivoted to one row per metric, NULL values dropped."""
    return (climate_samples.select(
        "sensor_id", "sampled_at",
        F.explode(F.array(F.struct(F.lit("t").alias("metric"), F.col("temperature").alias("value")),
                          F.struct(F.lit("rh").alias("metric"), F.col("humidity").alias("value"))))
        .alias("m"))
        .select("sensor_id", "sampled_at", "m.metric", "m.value")
        .filter(F.col("value").isNotNull()))


def pivot_readings(narrow: DataFrame, keys: Sequence[str] = ("t", "rh"),
                   missing: float | None = FILLER) -> DataFrame:
    """Fold narrow rows into one row per sensor and time.  Each key is the
    maximum of its values, where rows of other metrics count as ``missing``
    (so the filler also takes part in the maximum); ``missing=None`` gives
    NULL for an absent metric instead."""
    def fold(k):
        value = F.when(F.col("metric") == k, F.col("value"))
        if missing is not None:
            value = value.otherwise(F.lit(missing))
        return F.max(value).alias(k)
    return narrow.groupBy("sensor_id", "sampled_at").agg(*[fold(k) for k in keys])


def latest_rows(telemetry: DataFrame, by: Sequence[str]) -> DataFrame:
    """The newest row per group ``by``; ties go to the smallest ``data_type``.

    A ``min_by`` aggregate over (-time, data_type) with partial aggregation:
    a busy table or series is reduced before the shuffle.
    """
    value_cols = [c for c in ("table_name", "event_date", "data_type", "data") if c not in by]
    # Newest first, then the smallest data_type: the minimum of (-time, type).
    order = F.struct((-F.unix_micros("event_date")).alias("neg_time"), F.col("data_type"))
    picked = telemetry.groupBy(*by).agg(F.min_by(F.struct(*value_cols), order).alias("r"))
    return picked.select(*by, *[F.col(f"r.{c}").alias(c) for c in value_cols])


def latest_metric(telemetry: DataFrame, gauges=GAUGES) -> DataFrame:
    """Gauge values from each table's newest row, with no series filter.
    A key missing from that row is NULL, not an older value."""
    tables = sorted({g[0] for g in gauges})
    newest = latest_rows(telemetry.filter(F.col("table_name").isin(*tables)), ["table_name"])
    spec = F.inline(F.array(*[F.struct(F.lit(t).alias("g_table"), F.lit(k).alias("metric"),
                                       F.lit(s).alias("scale")) for t, k, s in gauges]))
    wanted = newest.sparkSession.range(1).select(spec)
    joined = wanted.join(newest, wanted["g_table"] == newest["table_name"], "left")
    v = F.try_parse_json(F.col("data"))
    value = None
    for _, k, _ in gauges:
        expr = J.number_at(v, k)
        value = F.when(F.col("metric") == k, expr) if value is None else value.when(F.col("metric") == k, expr)
    return joined.select(F.col("g_table").alias("table_name"), "metric", "event_date", "data_type",
                         (value * F.col("scale")).alias("value"))


def latest_per_series(telemetry: DataFrame, as_of) -> DataFrame:
    """Newest row of every series with its numeric payload and its age."""
    newest = latest_rows(telemetry, ["table_name", "data_type"])
    age = (F.unix_micros(_ts(as_of)) - F.unix_micros(F.col("event_date"))) / F.lit(1e6)
    return newest.select("table_name", "data_type", "event_date",
                         J.numeric_metrics(F.col("data")).alias("metrics"), age.alias("age_seconds"))


def preview(telemetry: DataFrame, table: str, key: str, n: int = 100,
            data_type: str | None = None) -> DataFrame:
    """The first ``n`` rows of one series in time order with one payload key.

    Without ``data_type`` the series is the table's smallest ``data_type``.
    The limit is the feature here: a preview of a series.
    """
    rows = telemetry.filter(F.col("table_name") == table)
    if data_type is None:
        first = rows.agg(F.min("data_type").alias("data_type"))
        rows = rows.join(first, on="data_type", how="left_semi")
    else:
        rows = rows.filter(F.col("data_type") == data_type)
    top = rows.orderBy("event_date", "data").limit(n)
    w = Window.orderBy("event_date", "data")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "event_date", "data_type",
                      "data", J.json_number(F.col("data"), key).alias("value"))


def approx_active_series(telemetry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct series per table and day (HyperLogLog++, rsd
    about 1 %), with the exact row count."""
    return (telemetry.groupBy("table_name", "event_day")
            .agg(F.approx_count_distinct("data_type", rsd).cast("double").alias("series"),
                 F.count(F.lit(1)).alias("rows")))


def pulse_log_view(telemetry: DataFrame) -> DataFrame:
    """The legacy pulse log from stored ``power_usage`` events: rows with
    numeric ``pc`` and ``ts`` give ``pulse_count`` and ``time_span``
    (fractions truncate toward zero)."""
    v = F.try_parse_json(F.col("data"))
    pc, span = J.number_at(v, "pc"), J.number_at(v, "ts")
    return (telemetry.filter(F.col("table_name") == "power_usage")
            .select(F.col("data_type").alias("meter_id"), F.col("event_date").alias("ts"),
                    pc.alias("pc"), span.alias("span"))
            .filter(F.col("pc").isNotNull() & F.col("span").isNotNull())
            .select("meter_id", "ts", F.col("pc").cast("long").alias("pulse_count"),
                    F.col("span").cast("long").alias("time_span")))


ENVELOPE_BATCH_KEY = ("table_name", "data_type", "event_day")


def envelope_encode(telemetry: DataFrame, batch_key=ENVELOPE_BATCH_KEY) -> DataFrame:
    """Pack stored rows back into wire envelopes, one message per
    ``batch_key`` group (by default table, series and day), items in time
    order.

    The batch key must bound the group size: a series-day is bounded by the
    device's sample rate, so the collected group stays small however large
    the store grows.  ``batch_key`` must include ``table_name`` and
    ``data_type``; the message is keyed by table name.
    """
    batch_key = list(batch_key)
    if "table_name" not in batch_key or "data_type" not in batch_key:
        raise ValueError("batch_key must include table_name and data_type")
    row = F.struct(F.col("event_date").alias("k"), F.col("data").alias("data"))
    grouped = (telemetry.groupBy(*batch_key)
               .agg(F.array_sort(F.collect_list(row)).alias("items")))
    arr = F.transform(F.col("items"), lambda x: F.struct(
        F.date_format(x["k"], "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("event_date"),
        F.col("data_type").alias("event_type"),
        J.whole_json(x["data"]).alias("event_data")))
    return grouped.select(*batch_key,
                          F.size("items").cast("long").alias("n_items"),
                          F.to_json(F.create_map(F.col("table_name"), arr),
                                    {"ignoreNullFields": "false"}).alias("body"))


def _comparable(variant: Column) -> Column:
    """A JSON value in a form that is equal for equal values: numbers as doubles, keys in order."""
    def plain(value: Column) -> Column:
        number, text = value.cast("double"), F.to_json(value)
        return F.when(J.is_number(value), F.struct(number.alias("number"), F.lit(None).cast("string").alias("text"))).otherwise(
            F.struct(F.lit(None).cast("double").alias("number"), text.alias("text")))
    fields = F.array_sort(F.transform(F.map_entries(J.as_object(variant)),
                                      lambda e: F.struct(e["key"], plain(e["value"]).alias("value"))))
    return F.when(variant.isNotNull() & ~F.is_variant_null(variant), F.struct(
        fields.alias("fields"),
        F.when(~J.is_object(variant), plain(variant)).alias("value")))


def roundtrip_report(telemetry: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per table and day, how stored rows came back from envelopes.

    ``decoded`` are the items of the encoded rows, with ``event_date`` as sent.
    ``same`` rows came back once with an equal payload, ``unreadable`` ones have
    a payload that is not JSON and came back once without it, and ``broken``
    counts all others, as well as items that match no row.
    """
    telemetry.sparkSession.conf.set(J.REPEATED_KEYS, "true")
    key = ["table_name", "data_type", "event_date"]
    # Payloads are columns of their own, so that each text is parsed once and not wherever its value is used.
    payload = F.col("payload")
    rows = telemetry.withColumn("payload", J.whole_json(F.col("data"))).select(
        *key, (F.col("data").isNotNull() & payload.isNull()).alias("unreadable"), _comparable(payload).alias("stored"), F.lit(1).alias("present"))
    items = decoded.withColumn("payload", J.whole_json(F.col("event_data"))).select(
        "table_name", "data_type", F.to_timestamp("event_date", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("event_date"), _comparable(payload).alias("read"))
    back = items.groupBy(*key).agg(F.count(F.lit(1)).alias("times"), F.first("read").alias("read"))
    both = rows.join(back, key, "full")
    once = F.col("present").isNotNull() & F.col("times").eqNullSafe(F.lit(1))
    same = once & ~F.coalesce("unreadable", F.lit(False)) & F.col("stored").eqNullSafe(F.col("read"))
    unreadable = once & F.coalesce("unreadable", F.lit(False)) & F.col("read").isNull()
    return both.groupBy("table_name", F.to_date("event_date").alias("event_day")).agg(
        F.count("present").alias("rows"), F.count_if(same).alias("same"), F.count_if(unreadable).alias("unreadable"),
        F.sum(F.when(F.col("present").isNull(), F.col("times")).otherwise((~same & ~unreadable).cast("long"))).alias("broken"))
