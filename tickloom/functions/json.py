"""Strict parsing of downloaded JSON using Spark's VARIANT type.

With ``from_json`` and a fixed schema, one element of the wrong type invalidates the whole array.
VARIANT preserves the type of every value, so each element can be validated independently.
"""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    get,
    get_json_object,
    isnotnull,
    lit,
    map_contains_key,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

# JSON allows duplicate keys in an object. Spark rejects them unless this setting is true.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Spark's parsers ignore trailing content after the first value. To detect it, the input is wrapped
# in an array whose second element must contain this key. It is random so inputs cannot spoof it.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys in :func:`get_array_field`; the last value is used."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")


def _append_sentinel(text: Column) -> Column:
    return concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":0}}]'))


def is_single_json_value(text: Column) -> Column:
    """Check whether ``text`` contains exactly one JSON value."""
    wrapped = _append_sentinel(text)
    return isnotnull(get_json_object(wrapped, f"$[1].{_END_SENTINEL}"))


def get_array_field(body: Column, key: Column) -> Column:
    """Return the array at ``key`` in a JSON object, or null if there is no such object or array."""

    def extract_field(objects: Column) -> Column:
        has_sentinel = map_contains_key(get(objects, 1), _END_SENTINEL)
        return when(
            has_sentinel, try_element_at(objects[0], key).try_cast("array<variant>")
        )

    parsed = try_parse_json(_append_sentinel(body)).try_cast(
        "array<map<string, variant>>"
    )
    # Bind the result to a higher-order function argument so the body is parsed only once.
    return transform(array(parsed), extract_field)[0]


def _extract_json_text(value: Column | str, path: str) -> Column:
    # Strings keep their quotes here, so "1" and true fail the casts that a VARIANT would allow.
    return to_json(try_variant_get(value, path, "variant"))


def integer_at(value: Column | str, path: str) -> Column:
    """Return the integer at a JSON path, or null if the value is missing or not an integer."""
    return _extract_json_text(value, path).try_cast("long")


def number_at(value: Column | str, path: str) -> Column:
    """Return the number at a JSON path, or null if the value is missing or not numeric."""
    return _extract_json_text(value, path).try_cast("double")
