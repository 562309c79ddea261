"""Row-by-row Python reference implementations used to verify the library's results."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from io import BytesIO

BASE_FIELDS = {
    "event_id": "string",
    "user_id": "long",
    "product_id": "long",
    "category": "string",
    "event_timestamp": "string",
}


def schema_json(fields: dict) -> str:
    avro_fields = [
        {"name": name, "type": avro_type} for name, avro_type in fields.items()
    ]
    return json.dumps({"type": "record", "name": "View", "fields": avro_fields})


def parse_flat_fields(schema_text: str) -> dict | None:
    """Return field types by name, or None unless all are (optionally nullable) string/long/int."""
    fields = {
        field["name"]: field["type"] for field in json.loads(schema_text)["fields"]
    }
    primitives = ["string", "long", "int"]
    supported_types = (
        primitives
        + [["null", t] for t in primitives]
        + [[t, "null"] for t in primitives]
    )
    return (
        fields
        if all(avro_type in supported_types for avro_type in fields.values())
        else None
    )


def encode_varint(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = bytearray()
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(128 + low_bits)
    return bytes([*encoded, zigzag])


def encode(record: dict, fields: dict = BASE_FIELDS, schema_id: int = 11) -> bytes:
    def encode_value(value, avro_type) -> bytes:
        if isinstance(avro_type, list):
            branch = (
                avro_type.index("null")
                if value is None
                else 1 - avro_type.index("null")
            )
            return encode_varint(branch) + (
                b"" if value is None else encode_value(value, avro_type[branch])
            )
        return (
            encode_varint(len(value.encode())) + value.encode()
            if avro_type == "string"
            else encode_varint(value)
        )

    body = b"".join(
        encode_value(record[name], avro_type) for name, avro_type in fields.items()
    )
    return b"\0" + schema_id.to_bytes(4, "big") + body


def decode(message: bytes | None, fields: dict = BASE_FIELDS) -> dict | None:
    """Decode the Avro record after the five-byte header, or return None if it is malformed."""
    body = BytesIO((message or b"")[5:])

    def read_bytes(count: int) -> bytes:
        if not 0 <= count <= len(body.getbuffer()) - body.tell():
            raise ValueError("out of bytes")
        return body.read(count)

    def read_varint() -> int:
        zigzag = 0
        for byte_index in range(10):
            (byte,) = read_bytes(1)
            zigzag += byte % 128 * 128**byte_index
            if byte < 128 and zigzag < 2**64:
                return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
        raise ValueError("oversized number")

    def read_value(avro_type):
        if isinstance(avro_type, list):
            return read_value(dict(enumerate(avro_type))[read_varint()])
        if avro_type == "string":
            return read_bytes(read_varint()).decode()
        return None if avro_type == "null" else read_varint()

    try:
        return {name: read_value(avro_type) for name, avro_type in fields.items()}
    except (ValueError, KeyError):
        return None


def parse_time(text: str | None) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
    if text is None or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    timestamp = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return (
        timestamp.astimezone(UTC)
        if abs(timestamp.utcoffset()) <= timedelta(hours=18)
        else None
    )


def parse_object(text: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def to_bronze_row(message: dict) -> dict:
    """Convert a Kafka message to a bronze row."""
    metadata_columns = ("topic", "kafka_partition", "kafka_offset", "kafka_timestamp")
    event = decode(message["kafka_value"]) or dict.fromkeys(BASE_FIELDS)
    event_time = parse_time(event["event_timestamp"])
    return (
        {name: message[name] for name in metadata_columns}
        | event
        | {"event_time": event_time}
    )


def truncate_to_minute(timestamp: datetime) -> datetime:
    return timestamp.replace(second=0, microsecond=0)


def closed_gold_rows(bronze_rows: list[dict]) -> list[tuple]:
    """Return both gold tables' rows for windows closed by the watermark, prefixed by table name."""
    views = [row for row in bronze_rows if row["event_time"]]
    minute = timedelta(minutes=1)
    max_event_time = max((row["event_time"] for row in views), default=None)
    counts = Counter()
    for row in views:
        start = truncate_to_minute(row["event_time"])
        if start + minute <= max_event_time - minute:
            counts["events_per_minute", start, start + minute, None] += 1
            counts["category_metrics", start, start + minute, row["category"]] += 1
    return [(*key, count) for key, count in counts.items()]


def user_views(bronze_rows: list[dict]) -> list[dict]:
    required_columns = ("user_id", "product_id", "event_time")
    return [
        row
        for row in bronze_rows
        if all(row[name] is not None for name in required_columns)
    ]


def get_product_transitions(
    bronze_rows: list[dict], reach: int
) -> list[tuple[int, int, int]]:
    """Return (user, earlier product, later product) for pairs of each user's distinct views.

    Paired views are at most `reach` positions and 30 minutes apart.
    """
    views = sorted(
        {
            (v["user_id"], v["event_time"], v["product_id"])
            for v in user_views(bronze_rows)
        }
    )
    return [
        (user, earlier_product, product)
        for i, (user, event_time, product) in enumerate(views)
        for earlier_user, earlier_time, earlier_product in views[max(i - reach, 0) : i]
        if earlier_user == user and event_time - earlier_time <= timedelta(minutes=30)
    ]
