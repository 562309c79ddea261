"""Factories for small test tables and data directories. All data is synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import plain
from viewmill.model import BRONZE
from viewmill.sources.inputs import INPUT_SCHEMAS, input_path

NOON = datetime(2025, 3, 29, 12, tzinfo=UTC)
MINUTE = timedelta(minutes=1)

WRITER_FIELDS = {
    11: plain.BASE_FIELDS,
    14: plain.BASE_FIELDS
    | {"referrer": ["null", "string"], "dwell_seconds": ["int", "null"]},
    20: dict(reversed(plain.BASE_FIELDS.items())),
    21: {"category": "string", "user_id": "long", "product_id": "long"}
    | plain.BASE_FIELDS,
    2**32 - 1: {"device": "string", "user_id": "int", "category": ["string", "null"]},
}

_offsets = count()


def at(time_of_day: str, day: int = 29) -> datetime:
    """Return a UTC timestamp for the given time and day in March 2025."""
    return datetime.fromisoformat(f"2025-03-{day}T{time_of_day}Z")


def make_event(time: datetime | None = NOON, **fields) -> dict:
    """Build an event, using defaults for any of its five fields that are not provided."""
    defaults = {
        "event_id": uuid4().hex,
        "user_id": 1,
        "product_id": 10,
        "category": "rugs",
    }
    return (
        defaults | {"event_timestamp": time.isoformat() if time else "unset"} | fields
    )


def view(time: datetime | None = NOON, **overrides) -> dict:
    """Build a bronze row with a new Kafka offset."""
    return (
        _make_kafka_metadata(time or NOON)
        | make_event(time)
        | {"event_time": time}
        | overrides
    )


def make_message(value: bytes | None, **overrides) -> dict:
    """Build a Kafka message with a new offset."""
    message_fields = {"timestamp_type": 0, "kafka_key": b"1", "kafka_value": value}
    return _make_kafka_metadata(NOON) | message_fields | overrides


def make_gold_row(start: datetime, event_count: int, **dimensions) -> dict:
    window = {"start_time": start, "end_time": start + MINUTE}
    return {"time_window": window, "event_count": event_count} | dimensions


def make_serving_row(start: datetime, event_count: int | None, **dimensions) -> dict:
    naive_start = start.replace(tzinfo=None)
    bounds = {"window_start": naive_start, "window_end": naive_start + MINUTE}
    return bounds | dimensions | {"event_count": event_count}


def create_df(
    spark: SparkSession, rows: list[dict], schema: StructType = BRONZE
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_stream_file(
    source_dir: Path, rows: list[dict], schema: StructType = BRONZE
) -> None:
    """Atomically add one Parquet file to a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), source_dir / "_draft")
    (source_dir / "_draft").rename(source_dir / f"{uuid4().hex}.parquet")


def write(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            input_path(str(data_dir), name),
        )
    return str(data_dir)


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(input_path(data_dir, name)).to_pylist()


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables with low cardinality so ties and boundary cases are common."""
    rng = Random(seed)
    events = [_generate_edge_case_event(rng) for _ in range(1_200)]
    events += [
        rng.choice(events) | {"product_id": rng.choice([1, 2])} for _ in range(40)
    ]
    events += rng.sample(events, 60)
    messages = _generate_edge_case_log(rng, events)
    bronze_rows = [
        {name: message[name] for name in BRONZE.names if name in message}
        | {"event_time": plain.parse_time(message["event_timestamp"])}
        for message in messages[:-150]
        if rng.random() < 0.9
    ]
    schemas = {**WRITER_FIELDS, 99: {"price": "double"}}
    categories = [{"category": name} for name in ("rugs", "Rugs", "", None)]
    return {
        "bronze_views": bronze_rows + rng.sample(bronze_rows, 50),
        "view_messages": [
            message for message in messages[500:] if message["topic"] != "Shop"
        ]
        + [make_message(None, topic="new shop")],
        "outgoing_views": events,
        "producer_records": [
            {"record_id": -i, "record_json": json.dumps(event)[: rng.choice([60, 999])]}
            for i, event in enumerate(events[:200])
        ],
        "schema_versions": [
            {
                "schema_id": schema_id,
                "schema_version": version,
                "schema_json": plain.schema_json(fields),
            }
            for version, (schema_id, fields) in enumerate(schemas.items())
        ],
        **_generate_edge_case_counts(rng, "minute", [{}]),
        **_generate_edge_case_counts(rng, "category", categories),
    }


def _make_kafka_metadata(arrival_time: datetime) -> dict:
    position = {"topic": "shop", "kafka_partition": 0, "kafka_offset": next(_offsets)}
    return position | {"kafka_timestamp": arrival_time}


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def _generate_edge_case_event(rng: Random) -> dict:
    """Generate an event skewed towards midnight, half hours and one user (a third of views)."""
    near_boundary = rng.random() < 0.6
    event_time = at("00:00") + timedelta(
        days=rng.choice([0, 1, 1, 2, 4]),
        minutes=rng.choice([-30, -10, 0, 0, 0, 1, 10, 30, 60]) if near_boundary else 0,
        hours=0 if near_boundary else rng.randrange(24),
        microseconds=rng.choice([0, 0, 1, -1, 10**6 * rng.randrange(60)]),
    )
    event = make_event(
        event_time if rng.random() < 0.97 else None,
        event_id=rng.choice(["", *(f"e{rng.getrandbits(32)}" for _ in range(30))]),
        user_id=rng.choice(
            [7, 7, 7, 7, 0, -1, 1, 2, 3, 2**62, -(2**63), rng.randrange(99)]
        ),
        product_id=rng.choice([-1, 0, 2**63 - 1, *range(1, 14)]),
        category=rng.choice(
            ["rugs", "rugs", "rugs", "Rugs", "rugs ", "", "null", "ｙ", "🎁"]
        ),
    )
    return {
        name: value if rng.random() < 0.97 else None for name, value in event.items()
    }


def _generate_edge_case_log(rng: Random, events: list[dict]) -> list[dict]:
    """Generate Kafka messages in arrival order, each merged with its source event's fields."""
    arrivals = []
    for event in events:
        delay_seconds = rng.choice([0, 0, 0, 1, 10, 60, 61, -60, -61, 3_600, 100_000])
        event_time = plain.parse_time(event["event_timestamp"]) or NOON
        arrivals.append((event_time + timedelta(seconds=delay_seconds), event))
    messages, last_offsets = [], {}
    for arrival_time, event in sorted(arrivals, key=lambda pair: pair[0]):
        topic_partition = (
            rng.choice(["shop", "shop", "Shop"]),
            rng.choice([0, 0, 0, 11]),
        )
        last_offsets[topic_partition] = last_offsets.get(
            topic_partition, 2**32 - 100
        ) + rng.choice([*[1] * 30, 2, 70_000])
        schema_id = rng.choice([11, 11, 11, 11, 14, 14, 20, 21])
        optional_fields = {
            "referrer": rng.choice([None, "mail"]),
            "dwell_seconds": rng.choice([None, 3]),
        }
        value = None
        if None not in event.values():
            value = plain.encode(
                event | optional_fields, WRITER_FIELDS[schema_id], schema_id
            )
            value = _corrupt_payload(rng, value) if rng.random() < 0.1 else value
        key = rng.choice([None, b"", b"\xff", *[str(event["user_id"]).encode()] * 9])
        position = {
            "topic": topic_partition[0],
            "kafka_partition": topic_partition[1],
            "kafka_offset": last_offsets[topic_partition],
        }
        messages.append(
            make_message(value, kafka_key=key, kafka_timestamp=arrival_time, **position)
            | event
        )
    return messages


def _corrupt_payload(rng: Random, value: bytes) -> bytes:
    """Truncate or pad a payload, corrupt its magic byte, or give it an unsupported schema's ID."""
    wrong_schema_payload = (99).to_bytes(5, "big") + value[5:]
    return rng.choice(
        [value[:3], value[:-1], value + b"!", b"{" + value[1:], wrong_schema_payload]
    )


def _generate_edge_case_counts(
    rng: Random, grain: str, dimensions: list[dict]
) -> dict[str, list[dict]]:
    """Generate gold and serving rows that overlap the DST gap in the tests' time zone."""
    keys = [
        (at("01:50", 30) + i * MINUTE, dimension_values)
        for i in range(45)
        for dimension_values in dimensions
    ]
    gold_rows = [
        make_gold_row(start, rng.choice([1, 1, 2]), **dimension_values)
        for start, dimension_values in keys
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
    ]
    null_start_window = {
        "time_window": {"start_time": None, "end_time": at("09:00", 30)}
    }
    serving_rows = [
        make_serving_row(start, rng.choice([1, 1, 2, 0, -3, None]), **dimension_values)
        for start, dimension_values in keys[: len(keys) // 2]
        if None not in dimension_values.values() and rng.random() < 0.8
    ]
    if grain == "category":
        serving_rows.append(make_serving_row(NOON, 400, category="kites"))
    return {
        f"gold_{grain}_counts": [*gold_rows, gold_rows[0] | null_start_window],
        f"served_{grain}_counts": serving_rows,
    }
