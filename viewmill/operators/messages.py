"""Decode Kafka messages into events, using a fixed schema or each message's writer schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from viewmill.functions import wire
from viewmill.functions.utc import parse_event_time
from viewmill.layouts import Layout, load_layout
from viewmill.model import ENVELOPE, EVENT, LOG_POSITION, build_schema
from viewmill.operators.decoding import decode_records
from viewmill.operators.joins import join_lookup
from viewmill.operators.shaping import pushdown_barrier

# The base fields plus those added in later schema versions.
EVOLVED_EVENT = build_schema(
    EVENT, referrer=StringType(), device=StringType(), dwell_seconds=LongType()
)
DEAD_LETTER = build_schema(
    ENVELOPE,
    reason=StringType(),
    schema_id=LongType(),
    kafka_key=BinaryType(),
    kafka_value=BinaryType(),
)


def project_envelope(messages: DataFrame) -> DataFrame:
    """Select each message's log position, arrival time and `body` without the frame header."""
    return messages.select(
        *ENVELOPE.names, wire.strip_header(col("kafka_value")).alias("body")
    )


def decode_to_bronze(
    messages: DataFrame, layout: Layout | None = None, strict: bool = False
) -> DataFrame:
    """Decode each message to a bronze row using a fixed `layout`, ignoring the header.

    A null or unreadable value produces null event fields. With `strict`, an unreadable value fails
    the job instead, with its log position in the error.
    """
    decoded = _decode_by_fixed_schema(messages, layout)
    checked = _assert_readable(decoded, col("readable")) if strict else decoded
    return with_event_time(checked.select(*ENVELOPE.names, *EVENT.names))


def route_by_writer_schema(
    messages: DataFrame, layouts: Mapping[int, Layout], strict: bool = False
) -> DataFrame:
    """Decode each message with its writer schema to a bronze row or a dead letter with a `reason`.

    With `strict`, a value that cannot be decoded fails the job, with its log position in the error.
    """
    decoded = decode_by_writer_schema(messages, layouts, EVENT)
    has_error = col("reason").isNotNull()
    checked = _assert_readable(decoded, ~has_error) if strict else decoded
    return with_event_time(
        checked.withColumn("kafka_value", when(has_error, col("kafka_value")))
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add `event_time`, parsed from `event_timestamp`. Invalid timestamps become null."""
    return events.select(
        "*", pushdown_barrier(event_time=parse_event_time(col("event_timestamp")))
    )


def decode_by_writer_schema(
    messages: DataFrame,
    layouts: Mapping[int, Layout],
    wanted: StructType = EVOLVED_EVENT,
) -> DataFrame:
    """Add `schema_id`, the `wanted` fields decoded with that schema, and any failure `reason`."""
    value = col("kafka_value")
    schema_id = col("schema_id")
    with_schema_id = messages.select(
        "*", pushdown_barrier(schema_id=wire.frame_schema_id(value))
    )
    decoded = decode_records(
        with_schema_id, wire.strip_header(value), schema_id, layouts, wanted
    )
    body_error = when(schema_id.isin(list(layouts)), "bad_body").otherwise(
        "unknown_schema"
    )
    reason = when(
        ~col("readable"), coalesce(wire.frame_header_error(value), body_error)
    )
    return decoded.withColumn("reason", reason).drop("readable")


def replay_messages(
    messages: DataFrame,
    layouts: Mapping[int, Layout],
    observation: Observation | None = None,
) -> DataFrame:
    """Return events that decode by writer schema. `observation` counts the rest as `skipped`."""
    decoded = decode_by_writer_schema(messages, layouts)
    is_valid = col("reason").isNull()
    if observation:
        decoded = decoded.observe(observation, count_if(~is_valid).alias("skipped"))
    return decoded.filter(is_valid).select(
        *LOG_POSITION, "schema_id", *EVOLVED_EVENT.names
    )


def dead_letters(messages: DataFrame, layouts: Mapping[int, Layout]) -> DataFrame:
    """Return the raw bytes and failure reason of messages their writer schema cannot decode."""
    checked = decode_by_writer_schema(messages, layouts, wanted=StructType())
    failed = checked.filter(col("reason").isNotNull())
    return failed.select(DEAD_LETTER.names)


def ingestion_outcomes(
    bronze: DataFrame, undecoded: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return one bronze row per ingested message, with null event fields unless it was decoded.

    `status` is `direct` (decoded on ingestion), `recovered` (decoded after its schema was
    registered), `waiting` (schema not yet registered) or `broken` (cannot be decoded).
    """
    registered_ids = registry.select("schema_id", lit(True).alias("registered"))
    failed = join_lookup(
        undecoded, registered_ids, ["schema_id"], spread_by="kafka_offset"
    )
    status = (
        when(col("reason").isNull(), "direct")
        .when(col("decoded"), "recovered")
        .when(col("schema_id").isNotNull() & col("registered").isNull(), "waiting")
        .otherwise("broken")
    )
    joined = bronze.withColumn("decoded", lit(True)).join(
        failed, ENVELOPE.names, "full"
    )
    return joined.select(*bronze.columns, status.alias("status"))


def count_fixed_schema_errors(
    messages: DataFrame, layouts: Mapping[int, Layout]
) -> DataFrame:
    """Count errors per writer schema when its valid messages are decoded with the base schema.

    A message is `lost` if decoding fails, and `garbled` if it decodes to different values.
    Appending fields causes neither; reordering fields or changing their types does.
    """
    event = struct(*EVENT.names)
    valid_messages = (
        decode_by_writer_schema(messages, layouts, EVENT)
        .filter(col("reason").isNull())
        .select("schema_id", "kafka_value", event.alias("written"))
    )
    return (
        _decode_by_fixed_schema(valid_messages)
        .groupBy("schema_id")
        .agg(
            count("*").alias("message_count"),
            count_if(~col("readable")).alias("lost_count"),
            count_if(col("readable") & (event != col("written"))).alias(
                "garbled_count"
            ),
        )
    )


def _decode_by_fixed_schema(
    messages: DataFrame, layout: Layout | None = None
) -> DataFrame:
    body = wire.strip_header(col("kafka_value"))
    return decode_records(messages, body, lit(0), {0: layout or load_layout()}, EVENT)


def _assert_readable(decoded: DataFrame, is_readable: Column) -> DataFrame:
    error_message = format_string("unreadable message at %s/%d/%d", *LOG_POSITION)
    is_valid = is_readable | col("kafka_value").isNull()
    return decoded.filter(assert_true(is_valid, error_message).isNull())
