"""Tests for streaming jobs that read from bronze, with input split across restarts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support import datasets
from tests.support.compare import assert_same_rows, query, collect_rows
from tests.support.datasets import NOON, at, write_stream_file, create_df, view
from tests.support.streams import delete_commits_after, count_state_rows
from viewmill.model import BRONZE, CATEGORY_METRICS
from viewmill.plans import layers, live, plain_sql, serving
from viewmill.sources.inputs import INPUT_SCHEMAS
from viewmill.sources.tables import Table
from viewmill.streaming import upserts, windows
from viewmill.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    AppendSink,
    await_all,
    running,
)
from viewmill.streaming.surges import detect_surges

WATERMARKED_JOBS = [
    layers.gold_events_per_minute_stream,
    layers.gold_category_metrics_stream,
    live.stream_distinct_events_per_minute,
    live.stream_sliding_category_counts,
    live.stream_hourly_rollup,
    live.stream_user_sessions,
    live.stream_category_surge_alerts,
    live.stream_repeat_views,
    serving.serving_continuous_sync,
]
ORDER_INDEPENDENT_JOBS = [
    layers.silver_filter_stream,
    live.stream_product_totals_upsert,
    live.stream_recently_viewed,
]


def run_with_interruptions(spark, job, source_dir: str, folder: Path) -> list[tuple]:
    """Run `job` on bronze in two increments, then replay the second to simulate crash recovery."""
    rows = datasets.read(source_dir, "bronze_views")
    Random(1).shuffle(rows)
    if job in WATERMARKED_JOBS:
        rows.sort(key=lambda row: row["event_time"] or NOON)
    data_dir = folder / "data"
    work_dir = folder / "work"
    for name in ("served_minute_counts", "served_category_counts"):
        write_stream_file(
            data_dir / f"{name}.parquet",
            datasets.read(source_dir, name),
            INPUT_SCHEMAS[name],
        )

    write_stream_file(data_dir / "bronze_views.parquet", rows[:500])
    job(spark, str(data_dir), str(work_dir))
    (checkpoint,) = (work_dir / "checkpoints").iterdir()
    first_run_last_batch_id = max(
        int(entry.name) for entry in checkpoint.glob("commits/[0-9]*")
    )
    write_stream_file(data_dir / "bronze_views.parquet", rows[500:])
    job(spark, str(data_dir), str(work_dir))
    delete_commits_after(str(checkpoint), first_run_last_batch_id)
    return collect_rows(job(spark, str(data_dir), work_dir.as_uri()))


@pytest.fixture(scope="module")
def interrupted_runs(spark, awkward_dir, tmp_path_factory) -> dict:
    job_dirs = {
        job: tmp_path_factory.mktemp("runs")
        for job in WATERMARKED_JOBS + ORDER_INDEPENDENT_JOBS
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            job: pool.submit(run_with_interruptions, spark, job, awkward_dir, folder)
            for job, folder in job_dirs.items()
        }


def run_once(spark, folder: Path, transform, views: list[dict]):
    """Append `views`, run `transform` from its checkpoint, and return the query and its output."""
    write_stream_file(folder / "bronze", views)
    stream_df = transform(Table(spark, f"{folder}/bronze", BRONZE).read_stream())
    sink = AppendSink.under(spark, str(folder), "result", stream_df.schema)
    streaming_query = sink.start(stream_df, AVAILABLE_NOW_TRIGGER)
    await_all(streaming_query)
    return streaming_query, sink.table.read()


def test_deduplication_state_is_retained_until_window_closes(spark, tmp_path):
    def run(*views):
        return run_once(
            spark, tmp_path, windows.distinct_events_per_minute, list(views)
        )

    run(view(at("12:00:05"), event_id="a"), view(at("12:01:50")))
    late_views = [
        view(at("12:00:05"), event_id="a"),
        view(at("12:00:06"), event_id="a"),
    ]
    streaming_query, counts_df = run(*late_views, view(at("12:30")))

    actual_df = counts_df.select("time_window.start_time", "event_count")
    assert_same_rows(actual_df, [(at("12:00"), 2), (at("12:01"), 1)])
    assert count_state_rows(streaming_query) == 1


def test_deduplicates_on_exact_id_and_time_and_excludes_incomplete_events(
    spark, tmp_path
):
    id_variants = [
        view(event_id=event_id) for event_id in ("a", "a", "A", "a ", "", None)
    ]
    time_variants = [
        view(at(time), event_id="a") for time in ("12:00:59.999999", "12:01", "12:02")
    ]
    incomplete = [view(None), view(product_id=None), view(at("13:00"), event_id="")]
    views = [
        *id_variants,
        *time_variants,
        *incomplete,
        view(event_id="a", product_id=11),
        view(at("12:03")),
    ]
    data_dir = datasets.write(tmp_path, bronze_views=views)

    counts_df = live.stream_distinct_events_per_minute(spark, data_dir)

    assert_same_rows(
        counts_df, [(at("12:00"), at("12:01"), 4), (at("12:01"), at("12:02"), 1)]
    )


def test_session_continues_across_restart_and_gap_of_exactly_thirty_minutes(
    spark, tmp_path
):
    def run(*event_times):
        return run_once(
            spark, tmp_path, windows.closed_sessions, [view(at(t)) for t in event_times]
        )

    run("12:00")
    streaming_query, sessions_df = run("12:30", "13:00:00.000001", "18:00")

    assert_same_rows(
        sessions_df,
        [
            (1, at("12:00"), at("13:00"), 2),
            (1, at("13:00:00.000001"), at("13:30:00.000001"), 1),
        ],
    )
    assert count_state_rows(streaming_query) == 1


def test_session_closes_when_watermark_reaches_session_end(spark, tmp_path):
    views = [view(at("12:00")), view(at("12:00:00.000001"), user_id=2)]
    latest_view = view(at("12:31:00.000999"), user_id=3)

    _, sessions_df = run_once(
        spark, tmp_path, windows.closed_sessions, [*views, latest_view]
    )

    assert collect_rows(sessions_df) == [(1, at("12:00"), at("12:30"), 1)]


@pytest.mark.parametrize(
    ("table_at", "start"),
    [
        (upserts.product_totals_table, upserts.start_product_totals),
        (upserts.recently_viewed_table, upserts.start_recently_viewed),
    ],
)
def test_small_upserts_into_large_table_have_bounded_write_amplification(
    spark, tmp_path, table_at, start
):
    def count_rows_per_file() -> dict[Path, int]:
        files = (tmp_path / "tables").rglob("*.parquet")
        return {file: pq.read_metadata(file).num_rows for file in files}

    table = table_at(spark, f"{tmp_path}/tables/keyed")
    written_row_counts = {}
    write_stream_file(
        tmp_path / "bronze",
        [view(user_id=key, product_id=key) for key in range(100_000)],
    )
    stream_df = Table(spark, f"{tmp_path}/bronze", BRONZE).read_stream()
    with running([start(stream_df, table, f"{tmp_path}/state")]) as (upsert_query,):
        upsert_query.processAllAvailable()
        for batch in range(20):
            keys = range(batch, 200, 20)
            updates = [view(at("13:00"), user_id=key, product_id=key) for key in keys]
            write_stream_file(tmp_path / "bronze", updates)
            upsert_query.processAllAvailable()
            written_row_counts |= count_rows_per_file()

    assert sum(written_row_counts.values()) <= 100_000 + 3 * 200
    assert (
        sum(count_rows_per_file().values()) == 100_000 + 200
        and len(table.changes.parts()) <= 8
    )
    last_view_counts_df = table.read().groupBy("last_view").count()
    assert_same_rows(last_view_counts_df, [(NOON, 99_800), (at("13:00"), 200)])


def test_share_equal_to_threshold_triggers_surge_alert(spark):
    current_counts = {"rugs": 30, "kites": 29, "yarn": 31, None: 10}
    baseline_counts = {"rugs": 1, "kites": 1, "lamps": 8, "yarn": 0}
    gold_rows = [
        datasets.make_gold_row(NOON, count, category=name)
        for name, count in current_counts.items()
    ]
    serving_rows = [
        datasets.make_serving_row(NOON, count, category=name)
        for name, count in baseline_counts.items()
    ]

    alerts_df = detect_surges(
        create_df(spark, gold_rows, CATEGORY_METRICS.gold_schema),
        create_df(spark, serving_rows, CATEGORY_METRICS.serving_schema),
    )

    assert collect_rows(alerts_df) == [(NOON, at("12:01"), "rugs", 30, 0.3, 0.1)]


class TestRepeatViews:
    @pytest.fixture(autouse=True)
    def prepare(self, spark, tmp_path):
        self.spark, self.folder = spark, tmp_path

    def run(self, views: list[dict], **options):
        """Append `views` to bronze and run the stream from its checkpoint."""
        write_stream_file(self.folder / "bronze_views.parquet", views)
        return live.stream_repeat_views(
            self.spark, str(self.folder), str(self.folder), **options
        )

    def feed(self, *views: str | dict, **options) -> list[str]:
        signals_df = self.run(
            [view(at(v)) if isinstance(v, str) else v for v in views], **options
        )
        return sorted(f"{time:%H:%M:%S}" for *_, time in collect_rows(signals_df))

    def test_matches_ten_minute_gap_but_not_equal_timestamps(self):
        assert self.feed("12:00", "12:00") == []
        assert self.feed("12:10", "12:20:00.000001") == ["12:10:00"]

    def test_late_view_marks_previously_received_view_as_repeat(self):
        assert self.feed("12:00:30") == []
        assert self.feed("12:00:00") == ["12:00:30"]

    def test_redelivered_view_does_not_emit_duplicate_signal(self):
        assert self.feed("12:00", "12:05") == ["12:05:00"]
        assert self.feed("12:05", "12:04:30") == ["12:04:30", "12:05:00"]

    def test_matches_view_arriving_after_newer_view_from_another_user(self):
        assert self.feed("12:00", view(at("12:05"), user_id=2)) == []
        assert self.feed("12:03") == ["12:03:00"]

    def test_views_beyond_allowed_lateness_are_dropped_and_logged(self, caplog):
        short_lateness = {"allowance": timedelta(minutes=5)}
        self.feed("12:00", "12:49", "13:00", **short_lateness)

        assert self.feed("12:05", "12:52", **short_lateness) == ["12:52:00", "13:00:00"]
        assert "groups of late rows" in caplog.text

    def test_emits_one_signal_per_pair_regardless_of_window_alignment(self):
        epsilon = timedelta(microseconds=1)
        max_gap = timedelta(minutes=10)
        start_times = [
            NOON + step * max_gap + offset * epsilon
            for step in range(6)
            for offset in (-1, 0, 1)
        ]

        def make_views(gap: timedelta, user_id: int) -> list[dict]:
            return [
                view(t + gap, user_id=user_id, product_id=p)
                for p, t in enumerate(start_times)
            ]

        first_batch = make_views(timedelta(0), user_id=1) + make_views(
            timedelta(0), user_id=2
        )
        second_batch = make_views(max_gap, user_id=1) + make_views(
            max_gap + epsilon, user_id=2
        )
        for batch in (first_batch, second_batch, first_batch + second_batch):
            signals_df = self.run(batch)

        assert_same_rows(
            signals_df, [(1, p, t + max_gap) for p, t in enumerate(start_times)]
        )

    def test_ignores_views_with_null_user_product_or_event_time(self):
        null_fields = ({"user_id": None}, {"product_id": None}, {"event_time": None})
        views = [
            view(at(time), **override)
            for override in null_fields
            for time in ("12:00", "12:01")
        ]

        assert self.feed() == []
        assert self.feed(*views, "12:02") == []

    def test_matches_views_before_unix_epoch(self):
        views = [view(at(time).replace(year=1969)) for time in ("12:00", "12:01")]

        assert self.feed(*views) == ["12:01:00"]

    def test_result_is_independent_of_arrival_order_within_allowed_lateness(
        self, awkward_dir
    ):
        rows = datasets.read(awkward_dir, "bronze_views")
        Random(5).shuffle(rows)

        for batch_index in range(3):
            signals_df = self.run(rows[batch_index::3], allowance=timedelta(days=7))

        assert_same_rows(
            signals_df, query(awkward_dir, plain_sql("stream_repeat_views"))
        )
