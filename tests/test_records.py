"""Tests for producer record validation and ingestion. The malformed JSON here is synthetic."""

from __future__ import annotations

from random import Random

import pytest

from tests.support import datasets, plain
from tests.support.compare import assert_same_rows
from viewmill.model import EVENT
from viewmill.plans.ingestion import check_event_fields, json_records_ingest

VALID_RECORD = (
    '{"event_id": "e", "user_id": 1, "product_id": 2, "category": "rugs",'
    ' "event_timestamp": "2025-03-29T12:00:00Z"}'
)
NUMBERS = [
    "-0",
    "1.0",
    "1e3",
    '"1"',
    "null",
    "true",
    "01",
    "+1",
    "1.",
    "NaN",
    "-Infinity",
    "[1]",
]
ESCAPED = r'"é \u00e9 \n \" \ud83c\udf81 \\"'
TEXTS = ["7", "null", '["rugs"]', '{"a": 1}', '""', ESCAPED, '"a\tb"', r'"\x"']
EDGE_CASE_RECORDS = [
    None,
    "",
    "null",
    "{}",
    f"[{VALID_RECORD}]",
    f" \t\r\n{VALID_RECORD}\n",
    f"\ufeff{VALID_RECORD}",
    *(
        VALID_RECORD + suffix
        for suffix in (
            " x",
            VALID_RECORD,
            f",{VALID_RECORD}",
            "]",
            "}",
            ",",
            ',{"_seal": 0}]',
            "\0",
        )
    ),
    VALID_RECORD.replace('"', "'"),
    VALID_RECORD.replace('"category"', "category"),
    VALID_RECORD.replace('"category"', r'"\u0063ategory"'),
    VALID_RECORD.replace('"category"', '"Category"'),
    VALID_RECORD.replace("}", ",}"),
    VALID_RECORD.replace("}", " /* note */}"),
    VALID_RECORD.replace(
        "}", ', "_seal": "x", "ｙ": 1, "🎁": {"a": 1, "a": 2}, "": 1, "": 2}'
    ),
    *(
        VALID_RECORD.replace("1,", f"{number},")
        for number in (*NUMBERS, 2**63 - 1, 2**63, -(2**63))
    ),
    *(VALID_RECORD.replace('"rugs"', text) for text in TEXTS),
    *(
        VALID_RECORD.replace("}", f', "user_id": {number}}}')
        for number in (5, *NUMBERS)
    ),
    *(
        VALID_RECORD.replace("{", f'{{"category": {text}, ')
        for text in (*TEXTS, '{"a": 1, "a": 2}')
    ),
    VALID_RECORD.replace("}", ', "category": {"a": 1, "a": 2}}'),
]


def generate_corrupt_records(count: int) -> list[str]:
    rng, records = Random(5), []
    for _ in range(count):
        position = rng.randrange(len(VALID_RECORD))
        noise = "".join(rng.choices('{}[]":,\\ 1e.-', k=rng.randrange(3)))
        records.append(
            VALID_RECORD[:position]
            + noise
            + VALID_RECORD[position + rng.randrange(3) :]
        )
    return records


@pytest.fixture(scope="module", params=["sample", "tricky", "empty"])
def records_dir(request, tmp_path_factory):
    if request.param != "tricky":
        return request.getfixturevalue(f"{request.param}_dir")
    records = EDGE_CASE_RECORDS + generate_corrupt_records(3_000)
    rows = [
        {"record_id": record_id, "record_json": record_json}
        for record_id, record_json in enumerate(records)
    ]
    return datasets.write(tmp_path_factory.mktemp("records"), producer_records=rows)


def validate_record_fields(record_json: str | None) -> tuple:
    parsed = plain.parse_object(record_json)
    if parsed is None:
        return "malformed", None, None
    missing = sorted(EVENT.names - parsed.keys())
    extra = sorted(parsed.keys() - EVENT.names)
    return "wrong_fields" if missing or extra else "ok", missing, extra


def matches_type(value: object, field_type: str) -> bool:
    if field_type == "string":
        return type(value) is str
    return type(value) is int and -(2**63) <= value < 2**63


def test_field_validation_matches_strict_json_parser(spark, records_dir):
    expected = [
        (row["record_id"], *validate_record_fields(row["record_json"]))
        for row in datasets.read(records_dir, "producer_records")
    ]

    assert_same_rows(check_event_fields(spark, records_dir), expected)


def test_every_record_is_ingested_or_quarantined(spark, records_dir, tmp_path):
    accepted, quarantined = [], []
    for row in datasets.read(records_dir, "producer_records"):
        status, parsed = validate_record_fields(row["record_json"])[
            0
        ], plain.parse_object(row["record_json"])
        if status != "ok":
            quarantined.append((*row.values(), status))
        elif not all(
            matches_type(parsed[name], field_type)
            for name, field_type in plain.BASE_FIELDS.items()
        ):
            quarantined.append((*row.values(), "wrong_types"))
        else:
            event_time = plain.parse_time(parsed["event_timestamp"])
            accepted.append(
                (row["record_id"], *(parsed[name] for name in EVENT.names), event_time)
            )

    events_df = json_records_ingest(spark, records_dir, str(tmp_path))

    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), quarantined)
    assert_same_rows(events_df, accepted)
