"""Tests that windowed counts and replay sources stay cheap with many shuffle partitions."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, timestamp_micros

from tests.support import datasets
from tests.support.compare import assert_same_rows
from tests.support.datasets import at, write_stream_file, view
from viewmill.model import BRONZE, EVENTS_PER_MINUTE
from viewmill.plans import layers, live, serving
from viewmill.session import session_settings
from viewmill.sources.atomic import AtomicTable
from viewmill.sources.tables import Table
from viewmill.streaming.medallion import Medallion
from viewmill.streaming.repeat_views import REPEAT_VIEW_SCHEMA, start_repeat_views
from viewmill.streaming.replay import ReplaySource, count_in_arrival_order
from viewmill.streaming.sinks import AVAILABLE_NOW_TRIGGER, await_all

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture
def enough(spark) -> int:
    return max(spark.sparkContext.defaultParallelism, 8)


def count_state_partitions(root: Path) -> int:
    return len({folder.name for folder in root.glob("checkpoints/*/state/*/[0-9]*")})


def replay(spark, data_dir: str, work_dir: str) -> None:
    views_df = spark.read.parquet(f"{data_dir}/bronze_views.parquet")
    count_in_arrival_order(views_df, EVENTS_PER_MINUTE, work_dir, 60 * datasets.MINUTE)


@pytest.mark.parametrize(
    "stream",
    [
        layers.gold_category_metrics_stream,
        live.stream_sliding_category_counts,
        live.stream_category_surge_alerts,
        serving.serving_continuous_sync,
        replay,
    ],
)
def test_windowed_counts_use_one_state_partition_per_core(
    spark, tmp_path, enough, stream
):
    data_dir = datasets.write(
        tmp_path, bronze_views=[view(at("12:00")), view(at("12:30"))]
    )

    with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: str(3 * enough)}):
        stream(spark, data_dir, f"{tmp_path}/work")
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == str(3 * enough)

    assert count_state_partitions(tmp_path / "work") == enough


def test_checkpoint_preserves_partition_count_and_open_windows(spark, tmp_path, enough):
    (tmp_path / "arrivals").mkdir()
    source = Table(spark, f"{tmp_path}/arrivals", BRONZE)
    lake = Medallion(spark, str(tmp_path), metrics=[EVENTS_PER_MINUTE])

    for partitions, event_times in (
        (2, ["12:00"]),
        (3 * enough, ["12:00:30", "12:05"]),
    ):
        write_stream_file(
            Path(source.path), [view(at(time)) for time in event_times], BRONZE
        )
        with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: str(partitions)}):
            lake.refine(source.read_stream())

    assert count_state_partitions(tmp_path) == 2
    assert_same_rows(
        lake.gold[EVENTS_PER_MINUTE].table.read().select("event_count"), [(2,)]
    )


def test_repeat_view_state_duplicates_only_one_third_of_views(spark, tmp_path):
    write_stream_file(
        tmp_path / "bronze", [view(at(f"12:{n:02}"), product_id=n) for n in range(60)]
    )
    views_df = Table(spark, f"{tmp_path}/bronze", BRONZE).read_stream()
    signals_table = AtomicTable(spark, f"{tmp_path}/signals", REPEAT_VIEW_SCHEMA)

    query = start_repeat_views(
        views_df, signals_table, f"{tmp_path}/state", AVAILABLE_NOW_TRIGGER
    )
    await_all(query)

    assert query.recentProgress[0].stateOperators[0].numRowsUpdated == 60 + 20


@pytest.mark.parametrize("partitions", [2, 5])
def test_distinct_event_state_rows_scale_with_partitions_not_events(
    spark, tmp_path, partitions
):
    data_dir = datasets.write(
        tmp_path, bronze_views=[view(event_id=str(n)) for n in range(500)]
    )

    with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: str(partitions)}):
        live.stream_distinct_events_per_minute(spark, data_dir, data_dir)

    state_reader = spark.read.format("statestore").option("operatorId", 1)
    assert (
        state_reader.load(f"{data_dir}/checkpoints/distinct_events").count()
        == 2 * partitions
    )


def test_resent_events_are_deduplicated_after_restart_with_more_partitions(
    spark, tmp_path
):
    events = [view(event_id=str(n)) for n in range(50)]

    for partitions, views in ((2, events), (5, [*events, view(at("12:30"))])):
        write_stream_file(tmp_path / "bronze_views.parquet", views)
        with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: str(partitions)}):
            counts_df = live.stream_distinct_events_per_minute(
                spark, str(tmp_path), str(tmp_path)
            )

    assert_same_rows(counts_df, [(at("12:00"), at("12:01"), 50)])


def test_replay_source_stages_timestamps_as_int64_and_preserves_values(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.parquet.outputTimestampType")
    df = session.range(0, 40, 1, 1).withColumn("time", timestamp_micros(col("id") - 20))

    source = ReplaySource(df, col("id") % 20, str(tmp_path))
    source.deliver_through(14)

    files = tmp_path.rglob("*.parquet")
    assert {
        pq.read_metadata(file).schema.column(1).physical_type for file in files
    } == {"INT64"}
    assert_same_rows(source.table.read(), df.filter("id % 20 <= 14"))
