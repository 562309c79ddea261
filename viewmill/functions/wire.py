"""Confluent wire format: a zero magic byte, a big-endian schema ID and the Avro payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, conv, length, lit, substr, substring, when

MAGIC = b"\x00"
HEADER_BYTES = 5


def build_frame_header(schema_id: int) -> Column:
    """Build the header for a payload written with the given schema ID."""
    return lit(MAGIC + schema_id.to_bytes(4, "big"))


def frame_header_error(value: Column) -> Column:
    """Return an error code for a missing or invalid header, or null if the header is valid."""
    return (
        when(value.isNull(), "null_value")
        .when(length(value) < HEADER_BYTES, "short_frame")
        .when(substring(value, 1, 1) != lit(MAGIC), "bad_magic")
    )


def frame_schema_id(value: Column) -> Column:
    """Return the schema ID from the header, or null if the header is missing or invalid."""
    schema_id = conv(F.hex(substring(value, 2, 4)), 16, 10).cast("long")
    return when(frame_header_error(value).isNull(), schema_id)


def strip_header(value: Column) -> Column:
    """Return the payload without validating the header."""
    return substr(value, lit(HEADER_BYTES + 1))


def byte_count(value: Column | str) -> Column:
    """Return the length of a binary value in bytes, or 0 if it is null."""
    return coalesce(length(value), lit(0)).cast("long")
