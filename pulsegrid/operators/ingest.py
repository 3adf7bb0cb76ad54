"""Envelope ingest: decode, resolve times, normalise, validate, de-duplicate.

A wire message maps table names to arrays of items
``{"event_date", "event_type", "event_data"}``.  Bodies are parsed once into
Spark VARIANT values, so every later step can tell objects, numbers, text
and nulls apart exactly.  Nothing here stops on a bad row: every item is
either a candidate row or a reject with a reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions import payload as J
from pulsegrid.functions.timeparse import is_blank, parse_event_date, resolve_event_time

MAX_TYPE_LENGTH = 256
TABLE_NAME_PATTERN = r"^[A-Za-z0-9_-]+\z"
#: Suffix that names the same table in the file-per-table layout.
TABLE_FILE_SUFFIX = ".sqlite"

#: Reject reasons, in the order items are checked (first failure wins).
REASONS = ("bad_body", "bad_table", "missing_field", "long_type", "bad_date")


def parse_bodies(messages: DataFrame) -> DataFrame:
    """Add ``tables``: the body as ``map<table, array<variant item>>``, NULL
    when the body is not a JSON object whose values are all arrays."""
    messages.sparkSession.conf.set(J.REPEATED_KEYS, "true")
    as_map = F.try_variant_get(J.whole_json(F.col("body")), "$", "map<string,array<variant>>")
    # A column of its own, so that the body is parsed once and not again inside the check.
    tables = F.col("tables")
    ok = tables.isNotNull() & ~F.exists(F.map_values(tables), lambda items: items.isNull())
    return messages.withColumn("tables", as_map).withColumn("tables", F.when(ok, tables))


def _exploded(messages: DataFrame) -> DataFrame:
    """One row per item, plus one row per bad body (``body_ok`` false).

    The outer explodes keep Spark from adding a filter in front of the
    generator that would parse each body a second time.
    """
    parsed = parse_bodies(messages).withColumn("body_ok", F.col("tables").isNotNull())
    per_table = parsed.select("message_id", "received_at", "body_ok",
                              F.posexplode_outer("tables").alias("table_pos", "table_name", "arr"))
    per_item = per_table.select("message_id", "received_at", "body_ok", "table_name", "table_pos",
                                F.posexplode_outer("arr").alias("item_pos", "item"))
    # Keep bad bodies (one row each) and real items; empty objects and
    # empty arrays of good bodies give no rows.
    return per_item.filter(~F.col("body_ok") | F.col("item_pos").isNotNull())


def _item_fields(df: DataFrame) -> DataFrame:
    item = F.col("item")
    event_data = F.try_variant_get(item, "$.event_data", "variant")
    return df.select(
        "message_id", "received_at", "body_ok", "table_name", "table_pos",
        F.col("item_pos").cast("int").alias("item_pos"),
        F.try_variant_get(item, "$.event_date", "string").alias("event_date"),
        F.try_variant_get(item, "$.event_type", "string").alias("data_type"),
        F.when(~F.is_variant_null(event_data), event_data).alias("event_data"))


def items(messages: DataFrame) -> DataFrame:
    """One row per item of every well-formed body, repeats kept.

    Columns: ``message_id, received_at, table_name`` (as sent),
    ``table_pos, item_pos, event_date`` (text), ``data_type`` (text),
    ``event_data`` (VARIANT).
    """
    rows = _item_fields(_exploded(messages))
    return rows.filter(F.col("body_ok")).drop("body_ok")


def envelope_decode(messages: DataFrame) -> DataFrame:
    """Flatten envelopes to one row per item, keeping raw text."""
    return items(messages).select(
        "message_id", "received_at", "table_name", "item_pos", "event_date", "data_type",
        F.to_json(F.col("event_data")).alias("event_data"))


def event_time(messages: DataFrame, tz: str = "UTC", precision: str = "micro") -> DataFrame:
    """Each item's event time: receipt time when blank, else the parsed
    time (wall-clock text read in ``tz``), optionally cut to seconds."""
    it = items(messages)
    return it.select("message_id", "table_name", "item_pos",
                     resolve_event_time(F.col("event_date"), F.col("received_at"), tz, precision)
                     .alias("event_time"),
                     is_blank(F.col("event_date")).alias("filled"))


def normalised_metrics(event_data: Column, digits: int | None = 4) -> Column:
    """Numeric top-level payload values, rounded half-even to ``digits``
    (kept as sent when ``digits`` is None); NULL when not an object."""
    numeric = J.numeric_entries(J.as_object(event_data))
    if digits is None:
        return numeric
    return F.transform_values(numeric, lambda k, v: F.bround(v, digits))


def payload_normalise(messages: DataFrame, digits: int | None = 4) -> DataFrame:
    """Each item's numeric payload and how many keys were left out."""
    it = items(messages)
    obj = J.as_object(F.col("event_data"))
    return it.select("message_id", "table_name", "item_pos",
                     normalised_metrics(F.col("event_data"), digits).alias("metrics"),
                     F.coalesce(J.non_numeric_count(obj), F.lit(0)).cast("int").alias("n_dropped"))


def store_table_name(table_name: Column) -> Column:
    """The stored table name: one trailing ``.sqlite`` removed."""
    return F.regexp_replace(table_name, r"\.sqlite\z", "")


def item_reject_reason(table_name: Column, data_type: Column, event_data: Column,
                       event_date: Column) -> Column:
    """First failed check of an item, or NULL when it can be stored."""
    name = store_table_name(table_name)
    return (F.when(~F.coalesce(name.rlike(TABLE_NAME_PATTERN), F.lit(False)), F.lit("bad_table"))
            .when(data_type.isNull() | ~J.is_object(event_data), F.lit("missing_field"))
            .when(F.length(data_type) > MAX_TYPE_LENGTH, F.lit("long_type"))
            .when(~is_blank(event_date) & parse_event_date(event_date).isNull(), F.lit("bad_date")))


def _reason() -> Column:
    """Reject reason of an exploded row: a bad body, or an item's first
    failed check; NULL when the item can be stored."""
    return F.when(~F.col("body_ok"), F.lit("bad_body")).otherwise(
        item_reject_reason(F.col("table_name"), F.col("data_type"), F.col("event_data"),
                           F.col("event_date")))


def validate_events(messages: DataFrame) -> DataFrame:
    """Every rejected body or item with its reason, from one parse of each
    body."""
    rows = _item_fields(_exploded(messages)).withColumn("reason", _reason())
    return rows.filter(F.col("reason").isNotNull()).select(
        "message_id", "received_at", "table_name", "item_pos", "reason")


def quarantine_summary(rejects: DataFrame) -> DataFrame:
    """Rejects per UTC day of receipt and reason, with distinct messages."""
    return (rejects.groupBy(F.to_date("received_at").alias("day"), "reason")
            .agg(F.count(F.lit(1)).alias("rejects"),
                 F.countDistinct("message_id").alias("messages")))


def item_lags(messages: DataFrame) -> DataFrame:
    """How late each storable item came: ``table_name, received_at, lag`` in microseconds.

    Items without a time of their own are left out.  Copies of a message count
    once; a body sent again under another id counts again.
    """
    rows = _item_fields(_exploded(messages.dropDuplicates(["message_id"]))).filter(_reason().isNull())
    sent = resolve_event_time(F.col("event_date"), F.col("received_at"))
    return rows.filter(~is_blank(F.col("event_date"))).select(
        store_table_name(F.col("table_name")).alias("table_name"), "received_at",
        (F.unix_micros("received_at") - F.unix_micros(sent)).alias("lag"))


KEY = ("table_name", "event_date", "data_type")


def first_per_key(rows: DataFrame, order: Column | str = "arrival") -> DataFrame:
    """Keep the earliest row per store key by ``order``.

    A ``min_by`` aggregate, so repeated deliveries collapse before the
    shuffle (partial aggregation) instead of all travelling to one task.
    """
    value_cols = [c for c in rows.columns if c not in KEY and c != order]
    picked = (rows.groupBy(*KEY)
              .agg(F.min_by(F.struct(*value_cols), F.col(order) if isinstance(order, str) else order)
                   .alias("__v")))
    return picked.select(*KEY, *[F.col(f"__v.{c}").alias(c) for c in value_cols])


def touched_days(rows: DataFrame) -> Column | None:
    """A condition that holds in the (table, day) partitions of ``rows`` only; None without rows.

    The tables and days are literals, one list of days per table, so a scan of
    the store lists no other partition.
    """
    touched = rows.groupBy("table_name").agg(F.collect_set("event_day").alias("days")).collect()
    parts = [(F.col("table_name") == r.table_name) & F.col("event_day").isin(sorted(r.days)) for r in touched]
    return reduce(Column.__or__, parts) if parts else None


def new_keys_only(rows: DataFrame, existing: DataFrame, touched: Column | None = None) -> DataFrame:
    """Rows whose store key is not in ``existing``.

    ``touched`` (see :func:`touched_days`) limits the keys read from
    ``existing`` to the partitions that the rows fall into.
    """
    keys = existing.select(*KEY, "event_day")
    return rows.join(keys if touched is None else keys.filter(touched), on=[*KEY, "event_day"], how="left_anti")


def staged_items(messages: DataFrame) -> DataFrame:
    """Every item and every bad body in one pass, ready to be written once.

    Columns: ``message_id, received_at, table_name`` (as sent),
    ``item_pos, reason`` (NULL when storable) and the candidate store row
    ``store_table, event_date, data_type, data, metrics, event_day, arrival``.
    """
    rows = _item_fields(_exploded(messages)).withColumn("reason", _reason())
    event_date = resolve_event_time(F.col("event_date"), F.col("received_at"))
    return rows.select(
        "message_id", "received_at", "table_name", "item_pos", "reason",
        store_table_name(F.col("table_name")).alias("store_table"),
        event_date.alias("event_date"), "data_type",
        F.to_json(F.col("event_data")).alias("data"),
        normalised_metrics(F.col("event_data"), None).alias("metrics"),
        F.to_date(event_date).alias("event_day"),
        F.struct("received_at", "message_id", "item_pos",
                 F.col("table_pos").cast("int").alias("table_pos")).alias("arrival"))


def whole_second_items(messages: DataFrame) -> DataFrame:
    """:func:`staged_items` for a store that keeps whole seconds and four decimals.

    Times lose their fraction, so items less than a second apart may share a key.
    If they also share their place in a message, the one whose table was named
    without the file suffix comes first.
    """
    arrival, suffixed = F.col("arrival"), F.col("table_name").endswith(TABLE_FILE_SUFFIX)
    return staged_items(messages).withColumns({
        "event_date": F.date_trunc("second", "event_date"),
        "metrics": F.transform_values("metrics", lambda _, v: F.bround(v, 4)),
        "arrival": F.struct(arrival["received_at"], arrival["message_id"], arrival["item_pos"], suffixed.alias("suffixed"),
                            arrival["table_pos"])})


def later_arrivals(candidates: DataFrame) -> DataFrame:
    """The candidates whose store key an earlier one takes; copies of that one are not among them."""
    firsts = candidates.groupBy(*KEY).agg(F.min("arrival").alias("__first"))
    return candidates.join(firsts, [*KEY]).filter(F.col("arrival") > F.col("__first")).drop("__first")


def rejects_of(staged: DataFrame) -> DataFrame:
    """The reject rows of :func:`staged_items`."""
    return staged.filter(F.col("reason").isNotNull()).select(
        "message_id", "received_at", "table_name", "item_pos", "reason")


def candidates_of(staged: DataFrame) -> DataFrame:
    """The storable rows of :func:`staged_items` as store candidates."""
    return staged.filter(F.col("reason").isNull()).select(
        F.col("store_table").alias("table_name"), "event_date", "data_type", "data", "metrics",
        "event_day", "arrival")


def ingest_rows(messages: DataFrame, existing: DataFrame) -> DataFrame:
    """New telemetry rows from ``messages``: valid, first arrival per key,
    and not already in ``existing``."""
    firsts = first_per_key(candidates_of(staged_items(messages)))
    return new_keys_only(firsts, existing).select(
        "table_name", "event_date", "data_type", "data", "metrics", "event_day")
