"""Load Avro writer schemas from a schema file or a schema registry table."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from viewmill.functions.wire import frame_schema_id

logger = logging.getLogger(__name__)

# Registries with at most this many schemas are collected in full to avoid scanning the messages.
SMALL_REGISTRY_THRESHOLD = 64

_INTEGER_BITS = {"int": 32, "long": 64}


class UnsupportedSchema(ValueError):
    """Raised when a schema is not a flat record of optionally nullable strings, longs and ints."""


@dataclass(frozen=True)
class WireField:
    """An Avro record field. `null_branch` is the union index of null, or None if not nullable."""

    name: str
    is_text: bool
    null_branch: int | None = None


Layout = tuple[WireField, ...]


@dataclass(frozen=True)
class WriterSchema:
    """A flat record schema: its layout, each field's non-null Avro type, and its valid defaults.

    Equality ignores the record name, documentation and whitespace.
    """

    layout: Layout
    types: Mapping[str, str]
    defaults: Mapping[str, str | int | None]

    def can_write(self, columns: StructType) -> bool:
        """Return whether all string and long `columns` match a field and the rest have defaults."""
        column_types = {column.name: column.dataType.typeName() for column in columns}
        missing_fields = self.types.keys() - column_types.keys() - self.defaults.keys()
        has_unique_names = len(self.types) == len(self.layout)
        return (
            has_unique_names
            and column_types.items() <= self.types.items()
            and not missing_fields
        )


def parse_schema(schema_json: str) -> WriterSchema:
    """Parse a flat Avro record schema from JSON."""
    try:
        schema = json.loads(schema_json)
    except ValueError as error:
        raise UnsupportedSchema("the schema is not JSON") from error
    match schema:
        case {"type": "record", "fields": [*field_defs]}:
            fields = [(*_parse_wire_field(field), field) for field in field_defs]
        case _:
            raise UnsupportedSchema("the schema is not a record")
    defaults = {
        wire_field.name: field["default"]
        for wire_field, avro_type, field in fields
        if "default" in field
        and _is_valid_value(wire_field, avro_type, field["default"])
    }
    types = {wire_field.name: avro_type for wire_field, avro_type, _ in fields}
    return WriterSchema(
        tuple(wire_field for wire_field, _, _ in fields), types, defaults
    )


def parse_layout(schema_json: str) -> Layout:
    """Return the fields of a flat Avro record in wire order."""
    return parse_schema(schema_json).layout


def load_schema(schema_file: str | None = None) -> WriterSchema:
    """Load a schema from an `.avsc` file, defaulting to the bundled product view schema."""
    bundled_file = resources.files("viewmill") / "product_view.avsc"
    return parse_schema(
        (Path(schema_file) if schema_file else bundled_file).read_text("utf-8")
    )


def load_layout(schema_file: str | None = None) -> Layout:
    """Load a schema with `load_schema` and return its layout."""
    return load_schema(schema_file).layout


def fetch_registered_layouts(
    schema_versions: DataFrame, messages: DataFrame
) -> dict[int, Layout]:
    """Return the layouts needed to decode `messages` by schema id, skipping unsupported schemas.

    The decoding plan depends on the layouts, so they are collected before it is built. For a large
    registry, only the schemas referenced by a message are fetched.
    """
    schemas = schema_versions.select("schema_id", "schema_json")
    rows = schemas.take(SMALL_REGISTRY_THRESHOLD + 1)
    if len(rows) > SMALL_REGISTRY_THRESHOLD:
        referenced_ids = messages.select(
            frame_schema_id(col("kafka_value")).alias("schema_id")
        ).distinct()
        rows = schemas.join(referenced_ids, "schema_id").toLocalIterator()
    layouts = {}
    for schema_id, schema_json in rows:
        try:
            layouts[schema_id] = parse_layout(schema_json)
        except UnsupportedSchema as error:
            logger.warning("schema %d cannot be used: %s", schema_id, error)
    return dict(sorted(layouts.items()))


def iter_schemas_newest_first(
    schema_versions: DataFrame,
) -> Iterator[tuple[int, WriterSchema]]:
    """Yield supported schemas whose id fits the message header, by descending version and id."""
    valid_versions = schema_versions.filter(col("schema_id").between(0, 2**32 - 1))
    for row in valid_versions.orderBy(
        desc("schema_version"), desc("schema_id")
    ).toLocalIterator():
        with suppress(UnsupportedSchema):
            yield row.schema_id, parse_schema(row.schema_json)


def get_registered_id(schema: WriterSchema, schema_versions: DataFrame) -> int:
    """Return the latest registered id of `schema`. Raise `ValueError` if it is not registered."""
    for schema_id, registered_schema in iter_schemas_newest_first(schema_versions):
        if registered_schema == schema:
            return schema_id
    raise ValueError("the schema is not registered")


def _is_valid_value(field: WireField, avro_type: str, value: object) -> bool:
    if value is None:
        return field.null_branch is not None
    if avro_type == "string":
        return isinstance(value, str)
    limit = 2 ** (_INTEGER_BITS[avro_type] - 1)
    return type(value) is int and -limit <= value < limit


def _parse_wire_field(field: object) -> tuple[WireField, str]:
    match field:
        case {"name": str(name), "type": [first, second]} if (
            _type_name(first) == "null"
        ):
            avro_type, null_branch = _type_name(second), 0
        case {"name": str(name), "type": [first, second]} if (
            _type_name(second) == "null"
        ):
            avro_type, null_branch = _type_name(first), 1
        case {"name": str(name), "type": type_def}:
            avro_type = _type_name(type_def)
            null_branch = None
        case _:
            raise UnsupportedSchema("a field lacks its name or type")
    if avro_type not in ("string", "long", "int"):
        raise UnsupportedSchema(f"field {name} has the type {avro_type}")
    return WireField(name, avro_type == "string", null_branch), avro_type


def _type_name(type_def: object) -> object:
    """Return the type name. Avro allows both `"string"` and `{"type": "string"}`."""
    return type_def.get("type") if isinstance(type_def, dict) else type_def
