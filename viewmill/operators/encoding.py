"""Encode events as framed Avro messages with column expressions that run in generated JVM code."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit
from pyspark.sql.types import IntegralType, StringType

from viewmill.functions import varint, wire
from viewmill.layouts import Layout, WireField, WriterSchema
from viewmill.operators.shaping import pushdown_barrier


def with_defaults(events: DataFrame, schema: WriterSchema) -> DataFrame:
    """Add default values for the `schema` fields that are missing from `events`."""
    missing = {
        name: value
        for name, value in schema.defaults.items()
        if name not in events.columns
    }
    return events.withColumns(
        {name: lit(value).cast(schema.types[name]) for name, value in missing.items()}
    )


def require_fields(events: DataFrame, layout: Layout) -> None:
    """Raise ValueError unless the columns are exactly the `layout` fields, of compatible types."""
    expected = sorted(field.name for field in layout)
    if sorted(events.columns) != expected:
        raise ValueError(
            f"expected the columns {expected}, found {sorted(events.columns)}"
        )
    for field in layout:
        actual_type = events.schema[field.name].dataType
        if not isinstance(actual_type, StringType if field.is_text else IntegralType):
            raise ValueError(
                f"column {field.name} cannot be written from {actual_type.simpleString()}"
            )


def is_encodable(layout: Layout) -> Column:
    """Return a predicate that is true when all required fields of `layout` are non-null."""
    required = (field.name for field in layout if field.null_branch is None)
    return reduce(and_, (col(name).isNotNull() for name in required), lit(True))


def encode_events(events: DataFrame, layout: Layout, schema_id: int) -> DataFrame:
    """Serialize encodable events to `kafka_key` and `kafka_value`.

    The key is the user id as a decimal string, so a user's views go to the same Kafka partition.
    """
    # Encode each field separately, or the generated method would be too large for the JIT compiler.
    for field in layout:
        varint_expr = f"octet_length({field.name})" if field.is_text else field.name
        encoded = pushdown_barrier(
            **{f"_{field.name}_bytes": expr(_encode_field_expr(field, "_lead"))}
        )
        with_zigzag = events.selectExpr(
            "*", f"{varint.zigzag_encode(varint_expr)} AS _lead"
        )
        events = with_zigzag.select(*events.columns, encoded)
    body_cols = (f"_{field.name}_bytes" for field in layout)
    return events.select(
        col("user_id").cast("string").cast("binary").alias("kafka_key"),
        concat(wire.build_frame_header(schema_id), *body_cols).alias("kafka_value"),
    )


def _encode_field_expr(field: WireField, zigzag_col: str) -> str:
    """Build SQL to encode `field`, given its zigzag-encoded value or string length in bytes."""
    if field.is_text:
        value = f"concat({varint.encode(zigzag_col, varint.MAX_INT_BYTES)}, binary({field.name}))"
    else:
        value = varint.encode(zigzag_col)
    if field.null_branch is None:
        return value
    null_tag, value_tag = (
        ("X'00'", "X'02'") if field.null_branch == 0 else ("X'02'", "X'00'")
    )
    return f"if({field.name} IS NULL, {null_tag}, concat({value_tag}, {value}))"
