"""Strict JSON parsing. Spark's JSON functions are lenient by default."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_replace,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from viewmill.model import build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"


def is_json_object(text: Column) -> Column:
    """Return whether `text` is exactly one valid JSON object. The result is never null.

    `from_json` ignores anything after the first value. To detect trailing content, the text is
    parsed as the first element of an array, followed by a sentinel that must parse as the second.
    The sentinel holds a hash of the text, so the input cannot forge it.
    """
    checksum = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"_seal":'), checksum.cast("string"), lit("}]")
    )
    elements = from_json(wrapped, "array<struct<_seal: bigint>>", _STRICT_JSON_OPTIONS)
    starts_with_brace = text.rlike(r"\A[ \t\r\n]*\{")
    return coalesce(
        starts_with_brace & (get(elements, 1)["_seal"] == checksum), lit(False)
    )


def extract_object_keys(text: Column) -> Column:
    """Return a JSON object's top-level keys, including duplicates, or null for any other input."""
    return when(is_json_object(text), json_object_keys(text))


def parse_tagged_fields(text: Column, schema: StructType) -> Column:
    """Parse the `schema` fields of a JSON object into a struct for `extract_typed_field`.

    `from_json` reads 7 and "7" as the same string. To distinguish them, every string literal,
    including keys, is prefixed with a tag that no other JSON value starts with. For duplicate
    keys, the last value is used.
    """
    tagged_json = regexp_replace(text, _STRING_LITERAL, f'"{_STRING_TAG}$1"')
    tagged_names = [_STRING_TAG + name for name in schema.names]
    return from_json(
        tagged_json, build_schema(**dict.fromkeys(tagged_names, StringType()))
    )


def extract_typed_field(tagged_fields: Column, field: StructField) -> Column:
    """Extract a string or integer field, returning null on a JSON type mismatch or overflow."""
    value = tagged_fields[_STRING_TAG + field.name]
    if isinstance(field.dataType, StringType):
        return when(
            value.startswith(_STRING_TAG), substr(value, lit(len(_STRING_TAG) + 1))
        )
    return when(value.rlike(r"\A-?\d+\z"), value.try_cast(field.dataType))
