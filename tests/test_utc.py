"""Tests for UTC functions in a session time zone with DST changes on 2025-03-30 and 2025-10-26."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col

from tests.support.compare import collect_rows
from tests.support.datasets import at, create_df, view
from viewmill.functions import utc

VALID_TIMES = {
    "2025-03-30T02:30:00": at("02:30", 30),
    "2025-03-30T02:30:00Z": at("02:30", 30),
    "2025-03-30T08:00:00+05:30": at("02:30", 30),
    "2025-03-30T02:30:00-00:00": at("02:30", 30),
    "2025-03-30T18:00:00.5+18:00": at("00:00:00.500", 30),
    "2025-03-29T23:59:59.999999": at("23:59:59.999999"),
    "2024-02-29T00:00:00Z": datetime(2024, 2, 29, tzinfo=UTC),
    "1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
}
INVALID_TIMES = [
    None,
    "",
    "now",
    "1743257414244",
    "2025-03-30",
    "2025-03-30 02:30:00",
    "2025-03-30T02:30",
    "2025-3-30T02:30:00",
    " 2025-03-30T02:30:00Z",
    "2025-03-30T02:30:00Z\n",
    "2025-03-30T02:30:00z",
    "2025-03-30T02:30:00.",
    "2025-03-30T02:30:00.1234567",
    "2025-03-30T02:30:00+0530",
    "2025-03-30T02:30:00+18:01",
    "2025-03-30T02:30:00+05:60",
    "2025-03-30T24:00:00",
    "2025-03-30T23:59:60",
    "2025-02-29T00:00:00",
    "2025-13-01T00:00:00",
    "0000-01-01T00:00:00",
    "２０２５-03-30T02:30:00",
]
INSTANTS = [
    at("23:30"),
    at("02:30:00.000001", 30),
    datetime(2025, 10, 26, 0, 30, tzinfo=UTC),
    datetime(2025, 10, 26, 1, 30, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
]


def test_parse_event_time_accepts_only_strict_iso_8601(spark):
    expected = VALID_TIMES | dict.fromkeys(INVALID_TIMES)
    input_df = create_df(spark, [view(event_timestamp=text) for text in expected])

    parsed_df = input_df.select(
        "event_timestamp", utc.parse_event_time(col("event_timestamp"))
    )

    assert dict(collect_rows(parsed_df)) == expected


def test_calendar_functions_ignore_session_time_zone(spark):
    result_df = create_df(spark, [view(timestamp) for timestamp in INSTANTS]).select(
        utc.utc_date("event_time"),
        utc.hour_of_day("event_time"),
        utc.floor_time("event_time", utc.DAY),
        utc.shift("event_time", utc.DAY),
        utc.to_utc_ntz("event_time"),
        utc.from_utc_ntz(utc.to_utc_ntz("event_time")),
    )

    assert collect_rows(result_df) == [
        (
            timestamp.date(),
            timestamp.hour,
            timestamp.replace(hour=0, minute=0, second=0, microsecond=0),
            timestamp + timedelta(hours=24),
            timestamp.replace(tzinfo=None),
            timestamp,
        )
        for timestamp in INSTANTS
    ]
