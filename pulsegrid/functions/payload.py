"""Typed access to JSON payloads through Spark's VARIANT type.

Payloads arrive as JSON text.  ``try_parse_json`` turns them into VARIANT
values once, on the JVM, and ``schema_of_variant`` tells numbers from text,
booleans and nulls exactly, so a value such as ``"nan"`` is never read as a
number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Session setting under which a repeated key keeps its last value instead of failing the whole text.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def whole_json(text: Column) -> Column:
    """The VARIANT of a text that is one JSON value and nothing else; NULL for any other text.

    Spark's parser stops after the first value.  Here the text is the first of
    two elements of an array; text after it, or brackets that close the array
    early, keep the second from being read.
    """
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    last = (F.try_variant_get(both, "$[1]", "long") == mark) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(last, F.try_variant_get(both, "$[0]", "variant"))


_NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def is_number(variant: Column) -> Column:
    """True when a VARIANT value holds a JSON number."""
    kind = F.schema_of_variant(variant)
    return kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")


def is_object(variant: Column) -> Column:
    """True when a VARIANT value holds a JSON object."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def as_object(variant: Column) -> Column:
    """A VARIANT object as ``map<string, variant>``; NULL for any other value."""
    return F.try_variant_get(variant, "$", "map<string,variant>")


def numeric_entries(obj_map: Column) -> Column:
    """The numeric entries of a ``map<string, variant>`` as ``map<string, double>``."""
    numeric = F.map_filter(obj_map, lambda k, v: is_number(v))
    return F.transform_values(numeric, lambda k, v: v.cast("double"))


def non_numeric_count(obj_map: Column) -> Column:
    """How many entries of a ``map<string, variant>`` are not numbers."""
    return F.size(F.map_filter(obj_map, lambda k, v: ~is_number(v)))


def numeric_metrics(json_text: Column) -> Column:
    """Numeric top-level values of a JSON object text; NULL if not an object."""
    return numeric_entries(as_object(F.try_parse_json(json_text)))


def _path(key: str) -> str:
    if key.replace("_", "a").isalnum():
        return "$." + key
    return "$['" + key.replace("'", "\\'") + "']"


def number_at(variant: Column, key: str) -> Column:
    """The top-level ``key`` of a VARIANT object as a double when it is a
    JSON number, else NULL.  Key names match exactly."""
    value = F.try_variant_get(variant, _path(key), "variant")
    return F.when(is_number(value), value.cast("double"))


def json_number(json_text: Column, key: str) -> Column:
    """``number_at`` over JSON text."""
    return number_at(F.try_parse_json(json_text), key)
