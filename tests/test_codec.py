"""Tests for wire format encoding and decoding. All corrupt payloads here are synthetic."""

from __future__ import annotations

from itertools import cycle
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import WRITER_FIELDS, make_event, create_df, make_message
from viewmill.layouts import (
    UnsupportedSchema,
    WireField,
    load_layout,
    parse_layout,
    fetch_registered_layouts,
)
from viewmill.model import EVENT, MESSAGE
from viewmill.operators.encoding import encode_events, require_fields
from viewmill.operators.messages import (
    EVOLVED_EVENT,
    decode_to_bronze,
    decode_by_writer_schema,
)

HEADER = bytes.fromhex("000000000B")
# Positive and negative boundary values for each varint length.
EDGE_NUMBERS = [
    number
    for bits in (*range(6, 63, 7), 63)
    for number in (2**bits - 1, 2**bits, -(2**bits), -(2**bits) - 1)
    if -(2**63) <= number < 2**63
]
EDGE_TEXTS = [
    "",
    "a",
    "\0",
    "décor 🎁",
    "x" * 63,
    "x" * 64,
    "文" * 3_000,
    "x" * 1_100_000,
]


def decode_event_rows(spark, values, **options):
    bronze_df = decode_to_bronze(
        create_df(spark, [make_message(value) for value in values], MESSAGE), **options
    )
    return collect_rows(bronze_df.orderBy("kafka_offset").select(EVENT.names))


def test_encodes_and_decodes_known_bytes(spark):
    record = ("a", 1, 64, "b", "c")
    value = bytes.fromhex("00 00000007 0261 02 8001 0262 0263")
    events_df = create_df(spark, [dict(zip(EVENT.names, record, strict=True))], EVENT)

    assert collect_rows(encode_events(events_df, load_layout(), schema_id=7)) == [
        (b"1", value)
    ]
    assert decode_event_rows(spark, [value]) == [record]


def test_boundary_values_round_trip_with_minimal_encoding(spark):
    events = [
        make_event(user_id=number, product_id=~number) for number in [0, *EDGE_NUMBERS]
    ]
    events += [make_event(category=text) for text in EDGE_TEXTS]
    encoded = collect_rows(
        encode_events(create_df(spark, events, EVENT), load_layout(), schema_id=11)
    )

    assert encoded == [
        (str(event["user_id"]).encode(), plain.encode(event)) for event in events
    ]
    assert decode_event_rows(spark, [value for _, value in encoded]) == [
        tuple(event.values()) for event in events
    ]


def test_nullable_fields_are_encoded_with_union_branch_index(spark):
    events = [
        make_event(referrer=referrer, dwell_seconds=dwell)
        for referrer in (None, "", "mail")
        for dwell in (None, 0, -70)
    ]
    layout = parse_layout(plain.schema_json(WRITER_FIELDS[14]))

    encoded_df = encode_events(
        create_df(spark, events, EVOLVED_EVENT), layout, schema_id=14
    )

    assert [value for _, value in collect_rows(encoded_df)] == [
        plain.encode(event, WRITER_FIELDS[14], 14) for event in events
    ]


def test_any_malformed_field_nulls_all_event_fields(spark):
    bodies = [
        "",
        "0261 02 02 0262",
        "0261 02 02 0262 0463",
        "0261 02 02 0262 80",
        "01 02 02 0262 0263",
        "02FF 02 02 0262 0263",
        "06EDA080 02 02 0262 0263",
        "0261 80808080808080808002 02 0262 0263",
        "0261 8080808080808080808000 02 0262 0263",
        "FEFFFFFFFFFFFFFFFF01 02 02 0262 0263",
    ]
    values = [None, b"", b"\0\0", *(HEADER + bytes.fromhex(body) for body in bodies)]

    assert decode_event_rows(spark, values) == [(None,) * 5] * len(values)


def test_tolerates_invalid_header_trailing_bytes_and_overlong_varints(spark):
    value = (
        b"junk!" + bytes.fromhex("820061 82808080808080808000 02 00 00") + b"padding"
    )

    assert decode_event_rows(spark, [value]) == [("a", 1, 1, "", "")]


def test_strict_mode_raises_with_malformed_message_position_but_allows_nulls(spark):
    assert decode_event_rows(spark, [None], strict=True) == [(None,) * 5]

    malformed_df = create_df(
        spark, [make_message(HEADER + b"\x02", kafka_offset=42)], MESSAGE
    )
    with pytest.raises(SparkRuntimeException, match="unreadable message at shop/0/42"):
        decode_to_bronze(malformed_df, strict=True).select("topic").collect()


@pytest.mark.parametrize("leading_fields", [0, 120], ids=["narrow", "one very wide"])
def test_fuzzed_messages_match_reference_decoder(spark, leading_fields):
    rng = Random(3)
    field_types = [["null", "string"], ["long", "null"]]
    extra_fields = {
        f"extra_{number}": field_types[number % 2] for number in range(leading_fields)
    }
    writer_schemas = WRITER_FIELDS | {500: extra_fields | WRITER_FIELDS[14]}
    layouts = {
        key: parse_layout(plain.schema_json(fields))
        for key, fields in writer_schemas.items()
    }
    messages, expected = [], []
    for offset in range(6_000):
        schema_id, fields = rng.choice(list(writer_schemas.items()))
        record = make_event(
            event_id=rng.choice(EDGE_TEXTS[:4]),
            user_id=rng.choice(EDGE_NUMBERS),
            event_timestamp="t",
            device="tv",
            referrer=rng.choice([None, "é"]),
            dwell_seconds=rng.choice([None, 300]),
            **dict(zip(extra_fields, cycle(["text", 700, None, None]))),
        )
        value = bytearray(plain.encode(record, fields, schema_id))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(5, len(value) + 1)
            value[position : position + rng.randrange(3)] = rng.randbytes(
                rng.randrange(3)
            )
        messages.append(make_message(bytes(value), kafka_offset=offset))
        expected_record = plain.decode(bytes(value), fields)
        values = [(expected_record or {}).get(name) for name in EVOLVED_EVENT.names]
        expected.append(
            (offset, *values, "bad_body" if expected_record is None else None)
        )

    decoded_df = decode_by_writer_schema(create_df(spark, messages, MESSAGE), layouts)

    assert 1_000 < sum(row[-1] is None for row in expected) < 5_000
    assert_same_rows(
        decoded_df.select("kafka_offset", *EVOLVED_EVENT.names, "reason"), expected
    )


def test_field_with_mismatched_type_decodes_as_null(spark):
    fields = {"user_id": "string", "category": "long", "product_id": "int"}
    value = plain.encode({"user_id": "7", "category": 7, "product_id": 7}, fields, 5)
    layouts = {
        5: parse_layout(plain.schema_json(fields)),
        6: parse_layout(plain.schema_json({})),
    }
    messages_df = create_df(
        spark, [make_message(value), make_message(plain.encode({}, {}, 6))], MESSAGE
    )

    decoded_df = decode_by_writer_schema(messages_df, layouts).select(*fields, "reason")

    assert collect_rows(decoded_df) == [(None, None, 7, None), (None, None, None, None)]


def test_parse_layout_accepts_logical_types_and_null_in_either_union_branch():
    fields = {"a": {"type": "string", "logicalType": "uuid"}, "b": ["long", "null"]}

    assert parse_layout(plain.schema_json(fields)) == (
        WireField("a", is_text=True),
        WireField("b", is_text=False, null_branch=1),
    )


@pytest.mark.parametrize(
    "schema",
    [
        "not json",
        '"string"',
        '{"type": "record", "fields": [{"type": "long"}]}',
        plain.schema_json({"a": "double"}),
        plain.schema_json({"a": ["string", "long"]}),
        plain.schema_json({"a": ["null", "string", "long"]}),
        plain.schema_json({"a": {"type": "array", "items": "long"}}),
    ],
)
def test_parse_layout_rejects_unsupported_schemas(schema):
    with pytest.raises(UnsupportedSchema):
        parse_layout(schema)


def test_loads_layout_from_custom_schema_file(spark, tmp_path):
    fields = dict(reversed(plain.BASE_FIELDS.items()))
    (tmp_path / "reversed.avsc").write_text(plain.schema_json(fields))
    record = make_event()
    layout = load_layout(str(tmp_path / "reversed.avsc"))

    decoded = decode_event_rows(spark, [plain.encode(record, fields)], layout=layout)

    assert decoded == [tuple(record.values())]


def test_fetches_only_referenced_schemas_from_large_registry(spark):
    schema_json = plain.schema_json(plain.BASE_FIELDS)
    registry_df = (
        spark.range(50_000)
        .toDF("schema_id")
        .withColumn("schema_json", lit(schema_json))
    )
    messages = [
        make_message(plain.encode(make_event(), schema_id=key))
        for key in (7, 7, 49_999, 50_000)
    ]

    layouts = fetch_registered_layouts(
        registry_df, create_df(spark, [*messages, make_message(None)], MESSAGE)
    )

    assert layouts == dict.fromkeys([7, 49_999], load_layout())


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("category"),
        lambda df: df.withColumn("referrer", lit("mail")),
        lambda df: df.withColumnRenamed("category", "Category"),
        lambda df: df.withColumn("user_id", lit(1.5)),
    ],
    ids=["missing", "extra", "renamed", "retyped"],
)
def test_require_fields_rejects_schema_mismatch(spark, change):
    events_df = create_df(spark, [make_event()], EVENT)
    require_fields(events_df.select(*reversed(events_df.columns)), load_layout())

    with pytest.raises(ValueError):
        require_fields(change(events_df), load_layout())
