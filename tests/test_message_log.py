"""Tests for publishing to a message log and resolving a stream's starting offsets."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support import datasets, plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import make_event, create_df
from viewmill.loads.publishing import publish_events
from viewmill.model import EVENT, MESSAGE
from viewmill.operators.offsets import last_offsets
from viewmill.plans.ingestion import publish_view_messages
from viewmill.sources.atomic import AtomicTable
from viewmill.sources.message_log import (
    FileLog,
    KafkaLog,
    from_kafka_columns,
    stream_after,
)
from viewmill.streaming.medallion import Medallion
from viewmill.streaming.sinks import AVAILABLE_NOW_TRIGGER, AppendSink, await_all


@pytest.fixture
def log(spark, tmp_path):
    return FileLog(spark, f"{tmp_path}/log")


@pytest.fixture
def unpublished(spark, tmp_path):
    return AtomicTable(spark, f"{tmp_path}/unpublished", EVENT)


def publish_test_event(log: FileLog, event_id: str, **kafka_metadata) -> None:
    value = plain.encode(make_event(event_id=event_id))
    datasets.write_stream_file(
        Path(log.path), [datasets.make_message(value, **kafka_metadata)], MESSAGE
    )


def assert_contiguous_offsets(messages_df) -> None:
    offsets_by_partition = defaultdict(list)
    for partition, offset in collect_rows(
        messages_df.select("kafka_partition", "kafka_offset")
    ):
        offsets_by_partition[partition].append(offset)
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_publishes_one_keyed_message_per_complete_event(spark, data_dir):
    events = [
        row
        for row in datasets.read(data_dir, "outgoing_views")
        if None not in row.values()
    ]

    messages_df = publish_view_messages(spark, data_dir)

    assert_same_rows(
        messages_df.select("topic", "key_text", "value_hex"),
        [
            ("product-views", str(row["user_id"]), plain.encode(row).hex().upper())
            for row in events
        ],
    )
    key_partition_pairs = set(
        collect_rows(messages_df.select("key_text", "kafka_partition"))
    )
    assert len(key_partition_pairs) == len({row["user_id"] for row in events})
    assert_contiguous_offsets(messages_df)


def test_partitions_are_balanced_and_offsets_contiguous_across_files_and_runs(
    spark, log, unpublished
):
    events_df = create_df(
        spark, [make_event(user_id=user) for user in range(2_400)], EVENT
    )

    publish_events(events_df.repartition(5), log, unpublished)
    publish_events(events_df.repartition(3), log, unpublished)

    partition_sizes = Counter(
        partition for (partition,) in collect_rows(log.read().select("kafka_partition"))
    )
    assert sorted(partition_sizes) == list(range(12))
    assert partition_sizes.total() == 4_800 and all(
        300 < size < 500 for size in partition_sizes.values()
    )
    assert_contiguous_offsets(log.read())


def test_incomplete_events_are_quarantined(spark, log, unpublished):
    incomplete_events = [make_event(category=None), make_event(user_id=None)]

    quarantined_count = publish_events(
        create_df(spark, [make_event(), *incomplete_events], EVENT), log, unpublished
    )

    assert (quarantined_count, log.read().count()) == (2, 1)
    assert_same_rows(
        unpublished.read(), [tuple(row.values()) for row in incomplete_events]
    )


def test_extra_column_fails_schema_validation_before_any_write(spark, tmp_path):
    events_df = create_df(spark, [make_event()], EVENT).withColumn(
        "referrer", lit("mail")
    )
    events_df.write.parquet(f"{tmp_path}/outgoing_views.parquet")

    with pytest.raises(ValueError, match="referrer"):
        publish_view_messages(spark, str(tmp_path), f"{tmp_path}/work")
    assert not (tmp_path / "work").exists()


def test_latest_offsets_are_resolved_only_on_first_start(spark, log, tmp_path):
    lake = Medallion(spark, str(tmp_path))

    for event_id in ("before the start", "while stopped", "while stopped again"):
        publish_test_event(log, event_id)
        messages_df = log.read_stream("latest", lake.bronze.checkpoint)
        await_all(lake.start_bronze(messages_df, AVAILABLE_NOW_TRIGGER))

    ingested_df = lake.bronze.table.read().select("event_id")
    assert_same_rows(ingested_df, [("while stopped",), ("while stopped again",)])


def test_stream_without_checkpoint_resumes_after_stored_offsets(spark, log, tmp_path):
    old_lake = Medallion(spark, f"{tmp_path}/old")
    new_lake = Medallion(spark, f"{tmp_path}/new")
    publish_test_event(log, "a")
    await_all(old_lake.start_bronze(log.read_stream(), AVAILABLE_NOW_TRIGGER))
    publish_test_event(log, "b")
    publish_test_event(log, "c", kafka_partition=1, kafka_offset=0)

    for _ in range(2):
        pending_df = stream_after(
            log, last_offsets(old_lake.bronze.table.read()), new_lake.bronze.checkpoint
        )
        await_all(new_lake.start_bronze(pending_df, AVAILABLE_NOW_TRIGGER))

    assert_same_rows(new_lake.bronze.table.read().select("event_id"), [("b",), ("c",)])


def test_starting_offsets_prune_earlier_files(spark, log, tmp_path):
    log_rows = [
        datasets.make_message(b"", kafka_offset=offset) for offset in range(300)
    ]
    for start in (0, 100, 200):
        datasets.write_stream_file(
            Path(log.path), log_rows[start : start + 100], MESSAGE
        )
    stored_offsets = last_offsets(create_df(spark, log_rows[:250], MESSAGE))
    sink = AppendSink.under(spark, str(tmp_path), "resumed", MESSAGE)

    query = sink.start(
        stream_after(log, stored_offsets, sink.checkpoint), AVAILABLE_NOW_TRIGGER
    )
    await_all(query)

    assert (query.lastProgress.numInputRows, sink.table.read().count()) == (100, 50)


def test_starting_offsets_apply_across_many_partitions(spark, log, tmp_path):
    old_rows, new_rows = (
        [datasets.make_message(b"", kafka_partition=n) for n in range(100)]
        for _ in range(2)
    )
    datasets.write_stream_file(Path(log.path), old_rows + new_rows, MESSAGE)
    sink = AppendSink.under(spark, str(tmp_path), "resumed", MESSAGE)

    pending_df = stream_after(
        log, last_offsets(create_df(spark, old_rows, MESSAGE)), sink.checkpoint
    )
    await_all(sink.start(pending_df, AVAILABLE_NOW_TRIGGER))

    assert_same_rows(sink.table.read(), create_df(spark, new_rows, MESSAGE))


def test_kafka_starting_offsets_follow_stored_offsets(spark):
    stored_rows = [
        datasets.view(kafka_partition=1, kafka_offset=41),
        datasets.view(topic="other"),
    ]

    offsets_json = KafkaLog(spark, "unused", "shop", partitions=3).starting_offsets(
        last_offsets(create_df(spark, stored_rows))
    )

    assert json.loads(offsets_json) == {"shop": {"0": -2, "1": 42, "2": -2}}


def test_offsets_continue_after_externally_written_files(spark, log, unpublished):
    for partition in range(log.partitions):
        publish_test_event(
            log, "imported", topic=log.topic, kafka_partition=partition, kafka_offset=0
        )

    for _ in range(2):
        publish_events(
            create_df(spark, [make_event(user_id=n) for n in range(30)], EVENT),
            log,
            unpublished,
        )

    assert log.read().count() == 72
    assert_contiguous_offsets(log.read())


def test_kafka_columns_map_to_message_columns(spark):
    kafka_df = spark.sql(
        "SELECT X'01' AS key, X'02' AS value, 'shop' AS topic, 3 AS partition, 4L AS offset,"
        " TIMESTAMP '2025-03-29 12:00:00Z' AS timestamp, 0 AS timestampType"
    )

    messages_df = from_kafka_columns(kafka_df)

    assert messages_df.schema.simpleString() == MESSAGE.simpleString()
    assert collect_rows(messages_df) == [
        ("shop", 3, 4, datasets.NOON, 0, b"\x01", b"\x02")
    ]
