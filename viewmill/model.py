"""Schemas for each layer, and the two metrics stored in gold and serving tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


LOG_PARTITION = ("topic", "kafka_partition")
LOG_POSITION = (*LOG_PARTITION, "kafka_offset")
WINDOW_BOUNDS = ("window_start", "window_end")

ENVELOPE = build_schema(
    topic=StringType(),
    kafka_partition=IntegerType(),
    kafka_offset=LongType(),
    kafka_timestamp=TimestampType(),
)
EVENT = build_schema(
    event_id=StringType(),
    user_id=LongType(),
    product_id=LongType(),
    category=StringType(),
    event_timestamp=StringType(),
)
MESSAGE = build_schema(
    ENVELOPE,
    timestamp_type=IntegerType(),
    kafka_key=BinaryType(),
    kafka_value=BinaryType(),
)
BRONZE = build_schema(ENVELOPE, EVENT, event_time=TimestampType())
TIME_WINDOW = build_schema(start_time=TimestampType(), end_time=TimestampType())
PRODUCER_RECORD = build_schema(record_id=LongType(), record_json=StringType())
SCHEMA_VERSION = build_schema(
    schema_id=LongType(), schema_version=IntegerType(), schema_json=StringType()
)


@dataclass(frozen=True)
class Metric:
    """A per-minute view count grouped by `dimensions`, stored in a gold and a serving table."""

    name: str
    dimensions: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[str, ...]:
        """The primary key of the serving table."""
        return (*WINDOW_BOUNDS, *self.dimensions)

    @property
    def gold_schema(self) -> StructType:
        """The gold table schema, with the window as a struct of start and end timestamps."""
        return self._schema(time_window=TIME_WINDOW)

    @property
    def serving_schema(self) -> StructType:
        """The serving table schema, with the window as two TIMESTAMP_NTZ columns in UTC."""
        return self._schema(
            window_start=TimestampNTZType(), window_end=TimestampNTZType()
        )

    def _schema(self, **window_columns: DataType) -> StructType:
        dimensions = dict.fromkeys(self.dimensions, StringType())
        return build_schema(**window_columns, **dimensions, event_count=LongType())


EVENTS_PER_MINUTE = Metric("events_per_minute")
CATEGORY_METRICS = Metric("category_metrics", ("category",))
METRICS = (EVENTS_PER_MINUTE, CATEGORY_METRICS)
