"""Tests for jobs that read raw messages, checked against a row-by-row reference decoder."""

from __future__ import annotations

from collections import Counter
from operator import itemgetter

from tests.support import datasets, plain
from tests.support.compare import assert_same_rows, parametrize_jobs
from tests.support.datasets import MINUTE
from viewmill.model import ENVELOPE, EVENT, LOG_POSITION
from viewmill.operators.messages import EVOLVED_EVENT
from viewmill.plans import ingestion, layers, monitoring, serving


def select_fields(row: dict, names) -> tuple:
    return tuple(row.get(name) for name in names)


def read_decoded_log(data_dir: str) -> list[dict]:
    return [
        plain.to_bronze_row(message)
        for message in datasets.read(data_dir, "view_messages")
    ]


def read_with_writer_schema(data_dir: str) -> list[dict]:
    """Return each message with its `schema_id`, if any, and event fields or a failure `reason`."""
    registry_rows = datasets.read(data_dir, "schema_versions")
    schemas = {
        row["schema_id"]: plain.parse_flat_fields(row["schema_json"])
        for row in registry_rows
    }

    def decode_value(value: bytes | None) -> dict:
        if value is None:
            return {"reason": "null_value"}
        if len(value) < 5 or value[0]:
            return {"reason": "short_frame" if len(value) < 5 else "bad_magic"}
        schema_id = int.from_bytes(value[1:5], "big")
        if schemas.get(schema_id) is None:
            return {"schema_id": schema_id, "reason": "unknown_schema"}
        fields = plain.decode(value, schemas[schema_id])
        return {"schema_id": schema_id} | (
            {"reason": "bad_body"} if fields is None else fields
        )

    return [
        row | decode_value(row["kafka_value"])
        for row in datasets.read(data_dir, "view_messages")
    ]


def read_failed_messages(data_dir: str) -> list[dict]:
    return [row for row in read_with_writer_schema(data_dir) if "reason" in row]


@parametrize_jobs(ingestion.bronze_ingest_stream)
def test_bronze_ingest_writes_one_row_per_message(result, data_dir):
    expected = [tuple(row.values()) for row in read_decoded_log(data_dir)]

    assert_same_rows(result, expected)


@parametrize_jobs(ingestion.bronze_ingest_by_schema_stream)
def test_bronze_ingest_by_schema_decodes_events_for_all_registered_schemas(
    result, data_dir
):
    expected = [
        (
            *select_fields(row, ENVELOPE.names + EVENT.names),
            plain.parse_time(row.get("event_timestamp")),
        )
        for row in read_with_writer_schema(data_dir)
    ]

    assert_same_rows(result, expected)


@parametrize_jobs(monitoring.fixed_schema_misreads)
def test_counts_fixed_schema_errors_against_writer_schema(result, data_dir):
    outcomes = {}
    for row in read_with_writer_schema(data_dir):
        if "reason" not in row:
            fixed_record = plain.decode(row["kafka_value"])
            outcome = fixed_record and select_fields(
                fixed_record, EVENT.names
            ) == select_fields(row, EVENT.names)
            outcomes.setdefault(row["schema_id"], Counter())[outcome] += 1
    expected = [
        (key, counts.total(), counts[None], counts[False])
        for key, counts in outcomes.items()
    ]

    assert_same_rows(result, expected)


@parametrize_jobs(ingestion.replay_messages_by_schema)
def test_replay_returns_only_decodable_messages(result, data_dir):
    columns = [*LOG_POSITION, "schema_id", *EVOLVED_EVENT.names]
    expected = [
        select_fields(row, columns)
        for row in read_with_writer_schema(data_dir)
        if "reason" not in row
    ]

    assert_same_rows(result, expected)


def test_replay_logs_skipped_message_count(spark, awkward_dir, caplog):
    ingestion.replay_messages_by_schema(spark, awkward_dir)

    assert f"skipped {len(read_failed_messages(awkward_dir))} messages" in caplog.text


@parametrize_jobs(ingestion.dead_letter_messages)
def test_dead_letters_record_first_matching_failure_reason(result, data_dir):
    columns = [*ENVELOPE.names, "reason", "schema_id"]
    expected = [
        (*select_fields(row, columns), None if value is None else len(value))
        for row in read_failed_messages(data_dir)
        for value in [row["kafka_value"]]
    ]

    assert_same_rows(result, expected)


def test_dead_letters_are_stored_with_raw_key_and_value(spark, awkward_dir):
    columns = ["kafka_key", "kafka_value", "reason"]

    report_df = ingestion.dead_letter_messages(spark, awkward_dir)

    stored_df = spark.read.parquet(*report_df.inputFiles()).select(columns)
    assert_same_rows(
        stored_df,
        [select_fields(row, columns) for row in read_failed_messages(awkward_dir)],
    )


@parametrize_jobs(ingestion.message_stream_from_offsets)
def test_stream_resumes_after_max_bronze_offsets(result, data_dir):
    max_offsets = {}
    for row in sorted(
        datasets.read(data_dir, "bronze_views"), key=lambda row: row["kafka_offset"]
    ):
        max_offsets[row["topic"], row["kafka_partition"]] = row["kafka_offset"]
    expected = [
        (
            *select_fields(row, ENVELOPE.names),
            None if value is None else value[5:].hex().upper(),
        )
        for row in datasets.read(data_dir, "view_messages")
        for value in [row["kafka_value"]]
        if row["kafka_offset"]
        > max_offsets.get((row["topic"], row["kafka_partition"]), -1)
    ]

    assert_same_rows(result, expected)


@parametrize_jobs(ingestion.bronze_backfill_merge)
def test_backfill_inserts_missing_offsets(result, data_dir):
    bronze_rows = datasets.read(data_dir, "bronze_views")
    existing_keys = {select_fields(row, LOG_POSITION) for row in bronze_rows}
    missing_rows = [
        row
        for row in read_decoded_log(data_dir)
        if select_fields(row, LOG_POSITION) not in existing_keys
    ]
    expected = [(*row.values(), False) for row in bronze_rows]
    expected += [(*row.values(), True) for row in missing_rows]

    assert_same_rows(result, expected)


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        ingestion.bronze_backfill_merge(spark, awkward_dir, str(tmp_path))
        for _ in range(2)
    )

    assert set(second_df.inputFiles()) == set(first_df.inputFiles())


@parametrize_jobs(monitoring.log_to_gold_reconciliation)
def test_reconciliation_assigns_one_outcome_per_message(result, data_dir):
    rows = read_decoded_log(data_dir)
    max_event_time = max(
        (row["event_time"] for row in rows if row["event_time"]), default=None
    )
    outcomes = {}
    for row in rows:
        if row["product_id"] is None:
            outcome = "filtered"
        elif row["event_time"] is None:
            outcome = "timeless"
        elif (
            plain.truncate_to_minute(row["event_time"]) + MINUTE
            > max_event_time - MINUTE
        ):
            outcome = "withheld"
        else:
            outcome = "gold"
        outcomes.setdefault((row["topic"], row["kafka_timestamp"].date()), Counter())[
            outcome
        ] += 1
    expected = [
        (
            *key,
            counts.total(),
            *itemgetter("filtered", "timeless", "withheld", "gold")(counts),
        )
        for key, counts in outcomes.items()
    ]

    assert_same_rows(result, expected)


@parametrize_jobs(layers.medallion_end_to_end)
def test_medallion_pipeline_aggregates_log_into_gold_counts(result, data_dir):
    expected = plain.closed_gold_rows(read_decoded_log(data_dir))

    assert_same_rows(result, expected)


@parametrize_jobs(serving.producer_to_serving_flow)
def test_serving_counts_match_produced_events(result, data_dir):
    events = [
        row | {"event_time": plain.parse_time(row["event_timestamp"])}
        for row in datasets.read(data_dir, "outgoing_views")
        if None not in row.values()
    ]
    expected = [
        (name, start.replace(tzinfo=None), end.replace(tzinfo=None), *rest)
        for name, start, end, *rest in plain.closed_gold_rows(events)
    ]

    assert_same_rows(result, expected)
