"""Encode a table of events and publish them to the message log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from viewmill.layouts import WriterSchema, load_schema, get_registered_id
from viewmill.operators.encoding import (
    encode_events,
    is_encodable,
    require_fields,
    with_defaults,
)
from viewmill.sources.atomic import AtomicTable
from viewmill.sources.message_log import MessageLog

logger = logging.getLogger(__name__)

# Schema registry ID of the packaged product view schema.
BASE_SCHEMA_ID = 11


def publish_events(
    events: DataFrame,
    log: MessageLog,
    quarantine_table: AtomicTable,
    schema: WriterSchema | None = None,
    registry: DataFrame | None = None,
) -> int:
    """Publish `events` keyed by user, and return the number quarantined for missing values.

    The message header carries the ID of the latest registration of `schema` in `registry`. Only
    the default, packaged schema can be used without a registry. Fails before writing anything if
    the schema is unregistered, or if `events` has columns that are not in the schema or is missing
    a column that has no default.
    """
    schema = schema or load_schema()
    if registry is None and schema != load_schema():
        raise ValueError(
            "any but the packaged schema needs a registry to find its id in"
        )
    schema_id = (
        BASE_SCHEMA_ID if registry is None else get_registered_id(schema, registry)
    )
    filled_events = with_defaults(events, schema)
    require_fields(filled_events, schema.layout)
    encodable = is_encodable(schema.layout)
    num_quarantined = quarantine_table.append(filled_events.filter(~encodable))
    log.publish(
        encode_events(filled_events.filter(encodable), schema.layout, schema_id)
    )
    logger.info(
        "published to %s; %d incomplete events were set aside",
        log.topic,
        num_quarantined,
    )
    return num_quarantined
