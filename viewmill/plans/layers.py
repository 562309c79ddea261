"""Streaming and batch jobs that build the silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewmill.files import StoragePath
from viewmill.functions.utc import DAY, utc_date
from viewmill.loads.lake_repairs import rebuild_gold_with_open_windows
from viewmill.loads.maintenance import (
    build_repairable_gold,
    repair_late_hours,
    repairable_gold,
)
from viewmill.model import CATEGORY_METRICS, EVENTS_PER_MINUTE, Metric
from viewmill.operators.audit import date_summary
from viewmill.operators.gold import flatten_window, union_metrics
from viewmill.operators.silver import (
    clean_events,
    deduplicate_events,
    get_latest_arrival_day,
    silver_events,
    timed_views,
)
from viewmill.sources.atomic import overwrite_table
from viewmill.sources.inputs import (
    read_input,
    read_silver,
    read_timed_views,
    stream_input,
)
from viewmill.streaming.medallion import Medallion
from viewmill.streaming.replay import count_in_arrival_order
from viewmill.streaming.sinks import AVAILABLE_NOW_TRIGGER, await_all
from viewmill.workspace import resolve_job_folder, create_scratch_folder


def silver_filter_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    trigger: str | None = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Stream bronze rows that have a product ID into the silver table.

    With `trigger=None`, the query runs indefinitely with a ten-second trigger.
    """
    lake = Medallion(spark, resolve_job_folder(spark, work_dir))
    await_all(lake.start_silver(stream_input(spark, data_dir, "bronze_views"), trigger))
    return lake.silver.table.read()


def silver_preview(spark: SparkSession, data_dir: str, *, rows: int = 20) -> DataFrame:
    """Return up to `rows` silver rows, in no particular order."""
    return read_silver(spark, data_dir).limit(rows)


def silver_clean_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the cleaned silver table: complete events with a valid event time."""
    clean_df = clean_events(read_input(spark, data_dir, "bronze_views"))
    return overwrite_table(
        clean_df, f"{resolve_job_folder(spark, work_dir)}/silver_clean"
    )


def silver_dedup_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated silver table, keeping the first occurrence of each event."""
    deduplicated_df = deduplicate_events(read_silver(spark, data_dir))
    return overwrite_table(
        deduplicated_df, f"{resolve_job_folder(spark, work_dir)}/silver_unique"
    )


def silver_compact_by_date(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact silver into a table partitioned by event date, and summarize the output."""
    silver_df = read_silver(spark, data_dir)
    dated_df = silver_df.withColumn("event_date", utc_date("event_time"))
    path = f"{resolve_job_folder(spark, work_dir)}/silver_by_date"
    return date_summary(overwrite_table(dated_df, path, partition_by="event_date"))


def gold_events_per_minute_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    trigger: str | None = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Count views per minute on a stream, appending each window once it has closed.

    With `trigger=None`, the query runs indefinitely with back-to-back micro-batches.
    """
    return _stream_gold(spark, data_dir, work_dir, EVENTS_PER_MINUTE, trigger)


def gold_category_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    trigger: str | None = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Count views per minute and category on a stream, appending each window once it has closed.

    With `trigger=None`, the query runs indefinitely with a thirty-second trigger.
    """
    return _stream_gold(spark, data_dir, work_dir, CATEGORY_METRICS, trigger)


def events_per_minute_rebuild(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the per-minute gold table from all views, including late data and open windows."""
    return _rebuild_gold(spark, data_dir, work_dir, EVENTS_PER_MINUTE)


def category_metrics_rebuild(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the category gold table from all views, including late data and open windows."""
    return _rebuild_gold(spark, data_dir, work_dir, CATEGORY_METRICS)


def gold_repair_late_hours(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recompute the hours of the gold table in `work_dir` affected by the latest day's arrivals.

    If the table does not exist yet, build it from all views.
    """
    bronze_df = read_input(spark, data_dir, "bronze_views")
    views_df = timed_views(bronze_df)
    gold = repairable_gold(spark, resolve_job_folder(spark, work_dir))
    if StoragePath(spark, gold.path).exists():
        repair_late_hours(views_df, gold, get_latest_arrival_day(bronze_df))
    else:
        build_repairable_gold(views_df, gold)
    return flatten_window(gold.read()).drop("event_hour")


def late_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per minute, simulating a stream with 12 hours of arrivals per micro-batch."""
    views_df = read_timed_views(spark, data_dir)
    root = create_scratch_folder(spark).uri
    return flatten_window(
        count_in_arrival_order(views_df, EVENTS_PER_MINUTE, root, DAY / 2)
    )


def medallion_end_to_end(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the log through bronze and silver into both gold tables, and return their union."""
    lake = Medallion(spark, resolve_job_folder(spark, work_dir))
    lake.catch_up(stream_input(spark, data_dir, "view_messages"))
    return union_metrics(
        {
            metric: flatten_window(sink.table.read())
            for metric, sink in lake.gold.items()
        }
    )


def _stream_gold(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    metric: Metric,
    trigger: str | None,
) -> DataFrame:
    lake = Medallion(spark, resolve_job_folder(spark, work_dir))
    silver_df = silver_events(stream_input(spark, data_dir, "bronze_views"))
    await_all(lake.start_gold(metric, silver_df, trigger))
    return flatten_window(lake.gold[metric].table.read())


def _rebuild_gold(
    spark: SparkSession, data_dir: str, work_dir: str | None, metric: Metric
) -> DataFrame:
    lake = Medallion(spark, resolve_job_folder(spark, work_dir))
    rebuild_gold_with_open_windows(lake, metric, read_silver(spark, data_dir))
    return flatten_window(lake.gold[metric].table.read())
