"""Tests for the medallion streams: window finalization, late data, restarts and triggers."""

from __future__ import annotations

from datetime import UTC, timedelta
from itertools import accumulate
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import datasets, plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import (
    MINUTE,
    NOON,
    at,
    write_stream_file,
    make_event,
    create_df,
    make_message,
    view,
)
from tests.support.streams import delete_commits_after, count_state_rows
from viewmill.model import CATEGORY_METRICS, EVENTS_PER_MINUTE, MESSAGE
from viewmill.plans.monitoring import timed_trigger_freshness
from viewmill.sources.message_log import FileLog
from viewmill.streaming.medallion import Medallion
from viewmill.streaming.replay import count_in_arrival_order
from viewmill.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    CONTINUOUS_BATCH_TRIGGER,
    await_all,
    running,
)


@pytest.fixture
def log(spark, tmp_path):
    (tmp_path / "log").mkdir()
    return FileLog(spark, f"{tmp_path}/log")


@pytest.fixture
def lake(spark, tmp_path):
    return Medallion(spark, f"{tmp_path}/lake")


def publish_test_events(log: FileLog, *event_times: str | None) -> None:
    values = [
        plain.encode(make_event(at(event_time))) if event_time else None
        for event_time in event_times
    ]
    write_stream_file(
        Path(log.path), [make_message(value) for value in values], MESSAGE
    )


def counts(gold_df) -> dict[str, int]:
    rows = collect_rows(gold_df.select("time_window.start_time", "event_count"))
    assert len(rows) == len(dict(rows)), "a window was written twice"
    return {f"{start:%H:%M}": count for start, count in rows}


def test_window_closes_exactly_one_minute_after_window_end(log, lake):
    gold_table = lake.gold[EVENTS_PER_MINUTE].table

    publish_test_events(
        log, "12:00:00", "12:00:59.999999", "12:01:00", "12:01:59.999999"
    )
    lake.catch_up(log.read_stream())
    assert counts(gold_table.read()) == {}

    publish_test_events(log, "12:02:00")
    lake.catch_up(log.read_stream())
    assert counts(gold_table.read()) == {"12:00": 2}


def test_restart_restores_open_windows_and_drops_late_rows(log, lake, caplog):
    publish_test_events(log, "12:00:10", "12:02:10", "12:03:00", None)
    lake.catch_up(log.read_stream())
    publish_test_events(log, "12:00:20", "12:01:30", "12:02:20", "12:10:00")
    lake.catch_up(log.read_stream())
    files = {
        name: sink.table.read().inputFiles() for name, sink in lake.layers().items()
    }
    lake.catch_up(log.read_stream())

    assert (lake.bronze.table.read().count(), lake.silver.table.read().count()) == (
        8,
        7,
    )
    for sink in lake.gold.values():
        assert counts(sink.table.read()) == {"12:00": 1, "12:02": 2, "12:03": 1}
    assert {
        name: sink.table.read().inputFiles() for name, sink in lake.layers().items()
    } == files
    assert caplog.text.count("dropped 2 groups of late rows") == len(lake.gold)


def test_batch_replay_after_crash_is_idempotent(log, lake):
    publish_test_events(log, "12:00:10", "12:05:00")
    lake.catch_up(log.read_stream())
    rows_before = {
        name: collect_rows(sink.table.read()) for name, sink in lake.layers().items()
    }

    for sink in lake.layers().values():
        delete_commits_after(sink.checkpoint, batch=-1)
    lake.catch_up(log.read_stream())

    for name, sink in lake.layers().items():
        assert rows_before[name]
        assert_same_rows(sink.table.read(), rows_before[name])


def test_closed_windows_are_evicted_from_state(log, lake):
    publish_test_events(log, "12:00:10", "12:01:10", "12:02:10", "12:10:00")
    await_all(lake.start_bronze(log.read_stream(), AVAILABLE_NOW_TRIGGER))
    await_all(lake.start_silver(trigger=AVAILABLE_NOW_TRIGGER))

    query = lake.start_gold(CATEGORY_METRICS, trigger=AVAILABLE_NOW_TRIGGER)
    await_all(query)

    assert count_state_rows(query) == 1


def test_running_streams_process_new_messages(log, lake):
    with running(lake.start(log.read_stream(), CONTINUOUS_BATCH_TRIGGER)) as queries:
        for event_time in ("12:00:10", "12:05:00"):
            publish_test_events(log, event_time)
            for query in queries:
                query.processAllAvailable()

    assert not any(query.isActive for query in queries)
    assert [query.name.partition("-")[0] for query in queries] == list(lake.layers())
    assert counts(lake.gold[CATEGORY_METRICS].table.read()) == {"12:00": 1}


def test_stream_failure_stops_all_queries_and_recurs_on_restart(spark, log, tmp_path):
    lake = Medallion(spark, f"{tmp_path}/lake", strict=True)
    queries = lake.start(log.read_stream(), CONTINUOUS_BATCH_TRIGGER)
    # Synthetic message, deliberately truncated so that decoding fails.
    write_stream_file(
        Path(log.path), [make_message(plain.encode(make_event())[:-1])], MESSAGE
    )

    with pytest.raises(StreamingQueryException, match="unreadable message"):
        await_all(*queries)
    with pytest.raises(StreamingQueryException, match="unreadable message"):
        lake.run(log.read_stream())

    assert len(queries) == 4 and spark.streams.active == []
    assert lake.bronze.table.read().isEmpty()


def test_late_row_filtering_lags_by_one_micro_batch(spark, tmp_path):
    batches = [
        ["12:00:10", "12:00:59.999999", "12:01:00"],
        ["12:03:00"],
        ["12:00:30"],
        ["12:00:40", "12:02:30"],
        ["12:05:00"],
    ]
    views = [
        view(at(event_time), kafka_timestamp=NOON + timedelta(hours=batch_id))
        for batch_id, event_times in enumerate(batches)
        for event_time in event_times
    ]

    gold_df = count_in_arrival_order(
        create_df(spark, views), EVENTS_PER_MINUTE, str(tmp_path), timedelta(hours=1)
    )

    assert counts(gold_df) == {"12:00": 3, "12:01": 1, "12:02": 1, "12:03": 1}


def test_timed_triggers_process_all_messages_and_report_freshness(spark, sample_dir):
    bronze_rows = [
        plain.to_bronze_row(row) for row in datasets.read(sample_dir, "view_messages")
    ]
    sorted_rows = sorted(
        (row for row in bronze_rows if row["event_time"]),
        key=itemgetter("kafka_timestamp"),
    )
    max_event_times = accumulate((row["event_time"] for row in sorted_rows), max)
    on_time_rows = [
        row
        for row, max_time in zip(sorted_rows, max_event_times)
        if row["event_time"] > max_time - MINUTE
    ]
    all_gold_names, on_time_gold_names = (
        [name for name, *_ in plain.closed_gold_rows(rows)]
        for rows in (bronze_rows, on_time_rows)
    )

    report = {
        row.layer: row for row in timed_trigger_freshness(spark, sample_dir).collect()
    }

    assert report["bronze"].row_count == len(bronze_rows)
    assert report["bronze"].high_water_mark.astimezone(UTC) == max(
        row["kafka_timestamp"] for row in bronze_rows
    )
    assert report["silver"].row_count == sum(
        row["product_id"] is not None for row in bronze_rows
    )
    for name in ("events_per_minute", "category_metrics"):
        # Which late views a live stream drops depends on when its triggers fire.
        assert (
            on_time_gold_names.count(name)
            <= report[f"gold_{name}"].row_count
            <= all_gold_names.count(name)
        )
    assert all(row.batches >= 2 for row in report.values())
    assert all(
        0 < row.mean_lag_seconds <= row.max_lag_seconds for row in report.values()
    )
    layer_order = "bronze", "silver", "gold_category_metrics"
    lags = [report[layer].mean_lag_seconds for layer in layer_order]
    assert lags == sorted(lags)
    assert spark.streams.active == []


def test_freshness_report_handles_empty_log(spark, empty_dir):
    report_df = timed_trigger_freshness(spark, empty_dir)

    assert (
        collect_rows(report_df.select("row_count", "max_lag_seconds"))
        == [(0, None)] * 4
    )
