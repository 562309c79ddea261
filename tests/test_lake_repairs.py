"""Tests for rebuilds, backfills, schema rollouts and reports on tables written by the streams."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support import datasets, plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import (
    WRITER_FIELDS,
    at,
    write_stream_file,
    make_event,
    make_message,
)
from tests.support.streams import delete_commits_after
from viewmill.loads import lake_repairs
from viewmill.loads.serving import full_refresh, incremental_load, serving_target
from viewmill.model import CATEGORY_METRICS, EVENTS_PER_MINUTE, MESSAGE, SCHEMA_VERSION
from viewmill.operators import catalog, traffic
from viewmill.operators.gold import count_views, to_serving_rows
from viewmill.operators.messages import ingestion_outcomes
from viewmill.plans import dashboards, layers, monitoring
from viewmill.plans.ingestion import publish_by_registered_schema
from viewmill.sources.inputs import read_timed_views
from viewmill.sources.message_log import FileLog
from viewmill.sources.tables import Table
from viewmill.streaming.medallion import Medallion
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
    return Medallion(spark, str(tmp_path), metrics=[EVENTS_PER_MINUTE])


def stream(lake: Medallion, log: FileLog, *event_times: str, **envelope) -> None:
    messages = [
        make_message(plain.encode(make_event(at(time))), **envelope)
        for time in event_times
    ]
    write_stream_file(Path(log.path), messages, MESSAGE)
    lake.catch_up(log.read_stream())


def collect_minute_counts(counts_df) -> list[tuple[str, int]]:
    start_col = (
        "window_start"
        if "window_start" in counts_df.columns
        else "time_window.start_time"
    )
    return sorted(
        (f"{time:%H:%M}", n)
        for time, n in collect_rows(counts_df.select(start_col, "event_count"))
    )


def make_registry_row(schema_id: int, version: int, schema_json: str) -> dict:
    return {
        "schema_id": schema_id,
        "schema_version": version,
        "schema_json": schema_json,
    }


@pytest.mark.parametrize("only_touched_hours", [False, True])
def test_rebuild_restores_dropped_late_views_to_serving_and_stream_resumes(
    spark, lake, log, tmp_path, only_touched_hours
):
    target = serving_target(spark, str(tmp_path), EVENTS_PER_MINUTE)
    gold_sinks = lake.gold
    stream(lake, log, "09:00", "12:00", "12:05")
    stream(lake, log, "12:00:30", "12:03", kafka_timestamp=at("13:00"))
    assert collect_minute_counts(gold_sinks[EVENTS_PER_MINUTE].table.read()) == [
        ("09:00", 1),
        ("12:00", 1),
    ]

    since = lit(at("13:00")) if only_touched_hours else None
    restored_counts = [
        lake_repairs.rebuild_gold(lake, EVENTS_PER_MINUTE, since).count()
        for _ in range(2)
    ]
    full_refresh(lake_repairs.read_closed_windows(lake, EVENTS_PER_MINUTE), target)
    stream(lake, log, "12:05:30", "12:10")
    incremental_load(lake_repairs.read_closed_windows(lake, EVENTS_PER_MINUTE), target)

    expected = [("09:00", 1), ("12:00", 2), ("12:03", 1), ("12:05", 2)]
    assert restored_counts == [2, 0]
    assert collect_minute_counts(target.table.read()) == expected
    assert (
        collect_minute_counts(spark.read.parquet(f"{tmp_path}/gold_events_per_minute"))
        == expected
    )


def test_stream_replaces_open_windows_written_by_rebuild(spark, lake, log, tmp_path):
    stream(lake, log, "12:00", "12:05")
    stream(lake, log, "12:00:30")

    rebuilt_df = layers.events_per_minute_rebuild(spark, str(tmp_path), str(tmp_path))

    assert collect_minute_counts(rebuilt_df) == [("12:00", 2), ("12:05", 1)]
    assert collect_minute_counts(
        lake_repairs.read_closed_windows(lake, EVENTS_PER_MINUTE)
    ) == [("12:00", 2)]
    stream(lake, log, "12:05:30", "12:10")
    assert collect_minute_counts(lake.gold[EVENTS_PER_MINUTE].table.read()) == [
        ("12:00", 2),
        ("12:05", 2),
    ]


def test_rebuild_preserves_written_but_uncommitted_batch(lake, log):
    gold_sink = lake.gold[EVENTS_PER_MINUTE]
    stream(lake, log, "12:00", "12:05")
    delete_commits_after(gold_sink.checkpoint, batch=0)

    lake_repairs.rebuild_gold(lake, EVENTS_PER_MINUTE)
    lake.refine()

    assert collect_minute_counts(gold_sink.table.read()) == [("12:00", 1)]


def test_backfill_loads_only_messages_skipped_by_stream(spark, lake, log):
    def publish_event(event_id: str) -> None:
        write_stream_file(
            Path(log.path),
            [make_message(plain.encode(make_event(event_id=event_id)))],
            MESSAGE,
        )

    for event_id in ("passed over", "streamed"):
        publish_event(event_id)
        lake.catch_up(log.read_stream("latest", lake.bronze.checkpoint))
    publish_event("ahead")

    for _ in range(2):
        lake_repairs.backfill_gaps(lake, log.read())
    lake.catch_up(log.read_stream("latest", lake.bronze.checkpoint))

    event_ids_df = lake.silver.table.read().select("event_id")
    assert_same_rows(event_ids_df, [("passed over",), ("streamed",), ("ahead",)])


def test_reports_accept_lake_root_as_data_dir(spark, lake, log, tmp_path):
    stream(lake, log, "12:00", "12:00:30", "12:05")

    assert dashboards.business_kpis(spark, str(tmp_path)).first()[:2] == (3, 2)
    assert monitoring.consumer_lag(spark, str(tmp_path)).first().pending_messages == 0


@pytest.mark.parametrize(
    "report", [traffic.time_series, traffic.headline_figures, catalog.category_shares]
)
def test_reports_match_across_views_gold_and_serving(spark, awkward_dir, report):
    views_df = read_timed_views(spark, awkward_dir)
    gold_df = count_views(views_df, CATEGORY_METRICS)

    assert_same_rows(report(gold_df), report(views_df))
    assert_same_rows(report(to_serving_rows(gold_df)), report(views_df))


def test_silver_processes_backlog_in_batches_and_partitions_by_date(
    spark, log, tmp_path
):
    lake = Medallion(spark, str(tmp_path), files_per_batch=1, by_date=True)
    for day in (29, 30):
        write_stream_file(
            Path(log.path),
            [make_message(plain.encode(make_event(at("12:00", day))))],
            MESSAGE,
        )
        await_all(lake.start_bronze(log.read_stream(), AVAILABLE_NOW_TRIGGER))

    lake.refine()

    assert len(list(Path(lake.silver.checkpoint).glob("commits/[0-9]"))) == 2
    assert len(list((tmp_path / "silver").glob("event_date=2025-03-*"))) == 2
    assert collect_minute_counts(lake.gold[EVENTS_PER_MINUTE].table.read()) == [
        ("12:00", 1)
    ]


def test_running_stream_loads_new_schemas_and_undecoded_messages_are_recovered(
    spark, log, tmp_path
):
    def register_schema(schema_id: int) -> None:
        row = make_registry_row(
            schema_id, schema_id, plain.schema_json(WRITER_FIELDS[schema_id])
        )
        write_stream_file(tmp_path / "registry", [row], SCHEMA_VERSION)

    def publish_and_process(event_id: str, schema_id: int) -> None:
        value = plain.encode(
            make_event(event_id=event_id), WRITER_FIELDS[schema_id], schema_id
        )
        write_stream_file(Path(log.path), [make_message(value)], MESSAGE)
        query.processAllAvailable()

    register_schema(11)
    registry = Table(spark, f"{tmp_path}/registry", SCHEMA_VERSION)
    lake = Medallion(spark, str(tmp_path), registry=registry)
    with running([lake.start_bronze(log.read_stream(), CONTINUOUS_BATCH_TRIGGER)]) as (
        query,
    ):
        publish_and_process("early", 20)
        register_schema(20)
        publish_and_process("in time", 20)
        publish_and_process("unregistered", 21)
    assert collect_rows(lake.bronze.table.read().select("event_id")) == [("in time",)]

    for _ in range(2):
        lake_repairs.recover_undecoded(lake)

    outcomes_df = ingestion_outcomes(
        lake.bronze.table.read(), lake.undecoded.read(), registry.read()
    )
    expected = [("early", "recovered"), ("in time", "direct"), (None, "waiting")]
    assert_same_rows(outcomes_df.select("event_id", "status"), expected)


class TestPublishingByRegisteredSchema:
    FIELDS = {"dwell": "int", **plain.BASE_FIELDS, "user_id": ["null", "long"]}

    def schema(self, indent: int | None = None, **dwell_overrides) -> str:
        avro_schema = json.loads(plain.schema_json(self.FIELDS))
        avro_schema["fields"][0] |= dwell_overrides
        return json.dumps(avro_schema, indent=indent)

    @pytest.fixture
    def data_dir(self, tmp_path) -> str:
        self.events = [
            make_event(),
            make_event(user_id=None),
            make_event(category=None),
        ]
        registry_rows = [
            make_registry_row(11, 1, plain.schema_json(plain.BASE_FIELDS)),
            make_registry_row(12, 2, self.schema(default=7)),
            make_registry_row(5, 3, self.schema(indent=2, default=7)),
            make_registry_row(2**32, 4, self.schema(default=7)),
            make_registry_row(30, 5, self.schema(default="seven")),
            make_registry_row(31, 6, self.schema()),
        ]
        return datasets.write(
            tmp_path, outgoing_views=self.events, schema_versions=registry_rows
        )

    def test_uses_latest_compatible_schema_and_applies_defaults(self, spark, data_dir):
        values = [
            plain.encode(row | {"dwell": 7}, self.FIELDS, 5) for row in self.events[:2]
        ]

        published_df = publish_by_registered_schema(spark, data_dir)

        messages = zip(["1", None], values, strict=True)
        assert_same_rows(
            published_df,
            [("product-views", 5, k, v.hex().upper()) for k, v in messages],
        )

    def test_schema_file_lookup_ignores_whitespace(self, spark, data_dir, tmp_path):
        (schema_path := tmp_path / "view.avsc").write_text(
            self.schema(indent=8, default=7)
        )

        published_df = publish_by_registered_schema(
            spark, data_dir, schema_file=str(schema_path)
        )

        assert collect_rows(published_df.select("schema_id")) == [(5,), (5,)]

    def test_rejects_unregistered_schema_before_writing(
        self, spark, data_dir, tmp_path
    ):
        (schema_path := tmp_path / "view.avsc").write_text(
            self.schema(name="stay", default=7)
        )

        with pytest.raises(ValueError, match="not registered"):
            publish_by_registered_schema(
                spark, data_dir, f"{tmp_path}/work", schema_file=str(schema_path)
            )
        assert not (tmp_path / "work").exists()

    def test_publishes_nothing_without_compatible_schema(self, spark, empty_dir):
        assert publish_by_registered_schema(spark, empty_dir).isEmpty()
