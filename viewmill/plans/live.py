"""Streaming jobs that read from bronze.

By default, each job processes the available data and returns its output table. If `trigger` is an
interval, the job runs indefinitely.
"""

from __future__ import annotations

from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from viewmill.model import CATEGORY_METRICS
from viewmill.operators.gold import count_views, flatten_window
from viewmill.operators.silver import silver_events, timed_views, user_views
from viewmill.sources.atomic import AtomicTable
from viewmill.sources.inputs import SERVED_INPUT, read_input, stream_input
from viewmill.streaming import upserts, windows
from viewmill.streaming.repeat_views import (
    DEFAULT_ALLOWED_LATENESS,
    REPEAT_VIEW_SCHEMA,
    start_repeat_views,
)
from viewmill.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    AppendSink,
    Settings,
    await_all,
    checkpoint_path,
    get_initial_partition_count,
    small_state,
)
from viewmill.streaming.surges import SURGE_ALERT_SCHEMA, start_surge_alerts
from viewmill.workspace import resolve_job_folder


def stream_distinct_events_per_minute(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    trigger: str = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Count views per minute, deduplicating resent and replayed events."""
    root = resolve_job_folder(spark, work_dir)
    views_df = timed_views(_stream_bronze(spark, data_dir))
    name = "distinct_events"
    num_partitions = get_initial_partition_count(spark, checkpoint_path(root, name))
    counts_df = windows.distinct_events_per_minute(views_df, partitions=num_partitions)
    return flatten_window(
        _run_append_stream(counts_df, root, name, trigger, windows.DISTINCT_SETTINGS)
    )


def stream_sliding_category_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    trigger: str = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Count views per category in five-minute windows that slide every minute."""
    views_df = timed_views(_stream_bronze(spark, data_dir))
    counts_df = count_views(
        views_df, CATEGORY_METRICS, length="5 minutes", slide="1 minute"
    )
    return flatten_window(
        _run_append_stream(counts_df, work_dir, "sliding_counts", trigger)
    )


def stream_hourly_rollup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    trigger: str = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Roll up finalized per-minute category counts into hourly counts."""
    hourly_df = windows.compute_hourly_rollup(
        timed_views(_stream_bronze(spark, data_dir))
    )
    return flatten_window(
        _run_append_stream(hourly_df, work_dir, "hourly_counts", trigger)
    )


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    trigger: str = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Emit each user session after thirty minutes of inactivity."""
    sessions_df = windows.closed_sessions(user_views(_stream_bronze(spark, data_dir)))
    return _run_append_stream(
        sessions_df, work_dir, "sessions", trigger, windows.SESSION_SETTINGS
    )


def stream_product_totals_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    trigger: str = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Upsert running view totals per product."""
    root = resolve_job_folder(spark, work_dir)
    silver_df = silver_events(_stream_bronze(spark, data_dir))
    table = upserts.product_totals_table(spark, f"{root}/product_totals")
    checkpoint = checkpoint_path(root, "product_totals")
    await_all(upserts.start_product_totals(silver_df, table, checkpoint, trigger))
    return table.read()


def stream_recently_viewed(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    trigger: str = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain a table of each user's five most recently viewed products."""
    root = resolve_job_folder(spark, work_dir)
    views_df = user_views(_stream_bronze(spark, data_dir))
    table = upserts.recently_viewed_table(spark, f"{root}/recently_viewed")
    checkpoint = checkpoint_path(root, "recently_viewed")
    await_all(upserts.start_recently_viewed(views_df, table, checkpoint, trigger))
    return table.read()


def stream_category_surge_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    trigger: str = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Alert when a category's ten-minute view share is three times its serving table baseline."""
    root = resolve_job_folder(spark, work_dir)
    views_df = timed_views(_stream_bronze(spark, data_dir))
    history_df = read_input(spark, data_dir, SERVED_INPUT[CATEGORY_METRICS])
    alerts_table = AtomicTable(
        spark, f"{root}/surge_alerts", SURGE_ALERT_SCHEMA, max_parts=32
    )
    checkpoint = checkpoint_path(root, "surge_alerts")
    await_all(
        start_surge_alerts(views_df, history_df, alerts_table, checkpoint, trigger)
    )
    return alerts_table.read()


def stream_repeat_views(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    trigger: str = AVAILABLE_NOW_TRIGGER,
    allowance: timedelta = DEFAULT_ALLOWED_LATENESS,
) -> DataFrame:
    """Emit a purchase intent signal when a user views a product again within ten minutes.

    `allowance` is the allowed lateness relative to the latest view. It bounds both state retention
    and the matching of late views.
    """
    root = resolve_job_folder(spark, work_dir)
    views_df = user_views(_stream_bronze(spark, data_dir))
    signals_table = AtomicTable(spark, f"{root}/repeat_views", REPEAT_VIEW_SCHEMA)
    checkpoint = checkpoint_path(root, "repeat_views")
    await_all(
        start_repeat_views(
            views_df, signals_table, checkpoint, trigger, allowance=allowance
        )
    )
    return signals_table.read()


def _stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "bronze_views")


def _run_append_stream(
    stream_df: DataFrame,
    work_dir: str | None,
    name: str,
    trigger: str,
    large_state_settings: Settings | None = None,
) -> DataFrame:
    spark = stream_df.sparkSession
    sink = AppendSink.under(
        spark, resolve_job_folder(spark, work_dir), name, stream_df.schema
    )
    with nullcontext() if large_state_settings else small_state(spark):
        query = sink.start(stream_df, trigger, large_state_settings)
    await_all(query)
    return sink.table.read()
