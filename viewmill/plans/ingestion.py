"""Jobs that publish events to the message log and ingest them into tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit
from pyspark.sql.types import StringType

from viewmill.functions.wire import frame_schema_id
from viewmill.layouts import (
    WriterSchema,
    load_schema,
    iter_schemas_newest_first,
    fetch_registered_layouts,
)
from viewmill.loads.lake_repairs import recover_undecoded
from viewmill.loads.maintenance import BACKFILLED_BRONZE, backfill_bronze
from viewmill.loads.publishing import publish_events
from viewmill.model import (
    ENVELOPE,
    EVENT,
    LOG_POSITION,
    MESSAGE,
    PRODUCER_RECORD,
    build_schema,
)
from viewmill.operators import messages, records
from viewmill.operators.offsets import last_offsets, find_missing_messages
from viewmill.operators.shaping import union_by_name
from viewmill.sources.atomic import AtomicTable, overwrite_table
from viewmill.sources.inputs import input_path, input_table, read_input, stream_input
from viewmill.sources.message_log import FileLog, StartingOffsets, stream_after
from viewmill.sources.tables import empty_dataframe
from viewmill.streaming.medallion import Medallion
from viewmill.streaming.sinks import AVAILABLE_NOW_TRIGGER, AppendSink, await_all
from viewmill.workspace import cached, resolve_job_folder

logger = logging.getLogger(__name__)

QUARANTINED_RECORD = build_schema(PRODUCER_RECORD, reason=StringType())


def check_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each producer record has exactly the five event fields."""
    checked_df = records.check_fields(read_input(spark, data_dir, "producer_records"))
    return checked_df.select("record_id", "status", "missing_fields", "extra_fields")


def json_records_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load producer records into a typed event table and quarantine invalid records."""
    root = resolve_job_folder(spark, work_dir)
    is_valid = col("reason").isNull()
    with cached(
        records.parse_records(read_input(spark, data_dir, "producer_records"))
    ) as parsed_df:
        invalid_df = parsed_df.filter(~is_valid).select(QUARANTINED_RECORD.names)
        overwrite_table(invalid_df, f"{root}/quarantine")
        events_df = messages.with_event_time(
            parsed_df.filter(is_valid).select("record_id", *EVENT.names)
        )
        return overwrite_table(events_df, f"{root}/events")


def publish_view_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the outgoing views as framed Avro messages keyed by user, and return the log."""
    published_df = _publish(spark, data_dir, work_dir, load_schema())
    return published_df.select(*LOG_POSITION, *_key_value_columns())


def publish_by_registered_schema(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    schema_file: str | None = None,
) -> DataFrame:
    """Publish the outgoing views using the registry ID of the producer's schema.

    Without a `schema_file`, use the latest registered schema that is compatible with the events.
    If there is none, nothing is published.
    """
    registry_df = read_input(spark, data_dir, "schema_versions")
    compatible = (
        schema
        for _, schema in iter_schemas_newest_first(registry_df)
        if schema.can_write(EVENT)
    )
    if schema := load_schema(schema_file) if schema_file else next(compatible, None):
        published_df = _publish(spark, data_dir, work_dir, schema, registry_df)
    else:
        logger.warning("no registered schema can hold the outgoing views")
        published_df = empty_dataframe(spark, MESSAGE)
    schema_id = frame_schema_id(col("kafka_value")).alias("schema_id")
    return published_df.select("topic", schema_id, *_key_value_columns())


def bronze_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    start: StartingOffsets = "earliest",
    strict: bool = False,
    trigger: str | None = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Stream the log into the bronze table, one row per message.

    `start="latest"` skips messages that predate the first run, `strict` fails on an undecodable
    message, and `trigger=None` runs indefinitely with a ten-second trigger.
    """
    lake = Medallion(spark, resolve_job_folder(spark, work_dir), strict=strict)
    log = FileLog(spark, input_path(data_dir, "view_messages"))
    await_all(
        lake.start_bronze(log.read_stream(start, lake.bronze.checkpoint), trigger)
    )
    return lake.bronze.table.read()


def bronze_ingest_by_schema_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    trigger: str | None = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Stream the log into bronze, decoding by writer schema to avoid data loss during a rollout.

    Messages that arrived before their schema was registered are recovered at startup. The
    result has one row per message, with null fields for undecoded messages.
    """
    registry = input_table(spark, data_dir, "schema_versions")
    lake = Medallion(spark, resolve_job_folder(spark, work_dir), registry=registry)
    if lake.undecoded.exists():
        recover_undecoded(lake)
    await_all(
        lake.start_bronze(stream_input(spark, data_dir, "view_messages"), trigger)
    )
    bronze_df = lake.bronze.table.read()
    return union_by_name(
        [
            bronze_df,
            find_missing_messages(lake.undecoded.read(), bronze_df)[ENVELOPE.names],
        ]
    )


def message_stream_from_offsets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recover from a lost checkpoint by resuming the stream after the last offsets in bronze."""
    log = FileLog(spark, input_path(data_dir, "view_messages"))
    schema = messages.project_envelope(log.read()).schema
    sink = AppendSink.under(
        spark, resolve_job_folder(spark, work_dir), "resumed_messages", schema
    )
    stored_offsets = last_offsets(read_input(spark, data_dir, "bronze_views"))
    pending_df = stream_after(log, stored_offsets, sink.checkpoint)
    await_all(sink.start(messages.project_envelope(pending_df), AVAILABLE_NOW_TRIGGER))
    return sink.table.read().select(*ENVELOPE.names, F.hex("body").alias("body_hex"))


def bronze_backfill_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill a working copy of bronze with missing messages that the log still retains."""
    bronze = AtomicTable(
        spark, f"{resolve_job_folder(spark, work_dir)}/merged_bronze", BACKFILLED_BRONZE
    )
    if not bronze.exists():
        ingested_df = read_input(spark, data_dir, "bronze_views")
        bronze.replace(ingested_df.withColumn("backfilled", lit(False)))
    backfilled_count = backfill_bronze(
        read_input(spark, data_dir, "view_messages"), bronze
    )
    logger.info("backfilled %d messages", backfilled_count)
    return bronze.read()


def replay_messages_by_schema(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay all messages, decoding each with its writer schema, and log the number skipped."""
    messages_df = read_input(spark, data_dir, "view_messages")
    layouts = fetch_registered_layouts(
        read_input(spark, data_dir, "schema_versions"), messages_df
    )
    path = f"{resolve_job_folder(spark, work_dir)}/replayed_events"
    observation = Observation()
    events_df = overwrite_table(
        messages.replay_messages(messages_df, layouts, observation), path
    )
    if skipped_count := observation.get["skipped"]:
        logger.warning(
            "the replay skipped %d messages that do not decode", skipped_count
        )
    return events_df


def dead_letter_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Dead-letter messages that their writer schema cannot decode, with raw bytes and reason."""
    messages_df = read_input(spark, data_dir, "view_messages")
    layouts = fetch_registered_layouts(
        read_input(spark, data_dir, "schema_versions"), messages_df
    )
    failed_df = messages.dead_letters(messages_df, layouts)
    stored_df = overwrite_table(
        failed_df, f"{resolve_job_folder(spark, work_dir)}/dead_letters"
    )
    value_bytes = length("kafka_value").cast("long").alias("value_bytes")
    return stored_df.select(*ENVELOPE.names, "reason", "schema_id", value_bytes)


def _publish(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    schema: WriterSchema,
    registry_df: DataFrame | None = None,
) -> DataFrame:
    root = resolve_job_folder(spark, work_dir)
    # Infer the schema from the file so that unexpected columns are detected and rejected.
    events_df = spark.read.parquet(input_path(data_dir, "outgoing_views"))
    log = FileLog(spark, f"{root}/log")
    unpublished_table = AtomicTable(spark, f"{root}/unpublished", events_df.schema)
    publish_events(events_df, log, unpublished_table, schema, registry_df)
    return log.read()


def _key_value_columns() -> list[Column]:
    key = col("kafka_key").cast("string").alias("key_text")
    return [key, F.hex("kafka_value").alias("value_hex")]
