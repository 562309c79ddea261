"""Jobs that load the serving tables. They write to working copies of the tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from viewmill.functions.aggregates import global_aggregate
from viewmill.loads.lake_repairs import read_closed_windows
from viewmill.loads.serving import (
    ServingTarget,
    upsert_new_view_counts,
    full_refresh,
    incremental_load,
    serving_target,
)
from viewmill.model import CATEGORY_METRICS, EVENTS_PER_MINUTE, METRICS, Metric
from viewmill.operators.gold import union_metrics
from viewmill.operators.panels import dashboard_panels
from viewmill.operators.silver import silver_events
from viewmill.plans.ingestion import publish_view_messages
from viewmill.session import run_concurrently
from viewmill.sources.inputs import (
    GOLD_INPUT,
    SERVED_INPUT,
    read_input,
    read_silver,
    stream_input,
)
from viewmill.sources.message_log import FileLog
from viewmill.streaming.medallion import Medallion
from viewmill.streaming.serving_sync import start_serving_sync
from viewmill.streaming.sinks import AVAILABLE_NOW_TRIGGER, await_all, checkpoint_path
from viewmill.workspace import resolve_job_folder


def serving_full_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite both serving tables with the contents of the gold tables."""
    gold_dfs = _read_gold_tables(spark, data_dir)
    root = resolve_job_folder(spark, work_dir)

    def refresh_metric(metric: Metric) -> tuple[Metric, DataFrame]:
        target = _init_serving_target(spark, data_dir, root, metric)
        full_refresh(gold_dfs[metric], target)
        return metric, target.table.read()

    return union_metrics(dict(run_concurrently(spark, refresh_metric, METRICS)))


def serving_incremental_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the gold windows that are past each serving table's high-water mark."""
    gold_dfs = _read_gold_tables(spark, data_dir)
    root = resolve_job_folder(spark, work_dir)

    def load_metric(metric: Metric) -> tuple[Metric, DataFrame]:
        target = _init_serving_target(spark, data_dir, root, metric)
        incremental_load(gold_dfs[metric], target)
        before_df = read_input(spark, data_dir, SERVED_INPUT[metric])
        return metric, _with_is_new(target.table.read(), before_df)

    return union_metrics(dict(run_concurrently(spark, load_metric, METRICS)))


def serving_late_count_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert counts of unprocessed bronze views into the category serving table.

    Views are tracked by log position, so a rerun adds only those that arrived since the last run.
    """
    target = _init_serving_target(
        spark, data_dir, resolve_job_folder(spark, work_dir), CATEGORY_METRICS
    )
    upsert_new_view_counts(read_silver(spark, data_dir), target)

    before_df = read_input(spark, data_dir, SERVED_INPUT[CATEGORY_METRICS]).select(
        *CATEGORY_METRICS.key, struct("event_count").alias("before")
    )
    outcome = (
        when(col("before").isNull(), "inserted")
        .when(col("before.event_count").eqNullSafe(col("event_count")), "unchanged")
        .otherwise("updated")
    )
    joined_df = target.table.read().join(before_df, list(CATEGORY_METRICS.key), "left")
    return joined_df.withColumn("outcome", outcome).drop("before")


def serving_continuous_sync(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    trigger: str = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Append each window to the per-minute serving table directly from the stream."""
    root = resolve_job_folder(spark, work_dir)
    target = _init_serving_target(spark, data_dir, root, EVENTS_PER_MINUTE)
    silver_df = silver_events(stream_input(spark, data_dir, "bronze_views"))
    await_all(
        start_serving_sync(
            silver_df, target, checkpoint_path(root, "serving_sync"), trigger
        )
    )
    before_df = read_input(spark, data_dir, SERVED_INPUT[EVENTS_PER_MINUTE])
    return _with_is_new(target.table.read(), before_df)


def producer_to_serving_flow(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process the outgoing views end to end: log, bronze, silver, gold and serving tables."""
    root = resolve_job_folder(spark, work_dir)
    publish_view_messages(spark, data_dir, root)
    lake = Medallion(spark, root)
    lake.catch_up(FileLog(spark, f"{root}/log").read_stream())
    return union_metrics(_load_new_windows(spark, lake, root))


def stream_to_dashboard_flow(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream bronze through silver and gold into serving, then build the dashboard panels."""
    root = resolve_job_folder(spark, work_dir)
    lake = Medallion(spark, root)
    lake.refine(stream_input(spark, data_dir, "bronze_views"))
    serving_dfs = _load_new_windows(spark, lake, root)
    return dashboard_panels(
        serving_dfs[EVENTS_PER_MINUTE], serving_dfs[CATEGORY_METRICS]
    )


def _load_new_windows(
    spark: SparkSession, lake: Medallion, root: str
) -> dict[Metric, DataFrame]:
    def load_metric(metric: Metric) -> tuple[Metric, DataFrame]:
        target = serving_target(spark, root, metric)
        incremental_load(read_closed_windows(lake, metric), target)
        return metric, target.table.read()

    return dict(run_concurrently(spark, load_metric, METRICS))


def _read_gold_tables(spark: SparkSession, data_dir: str) -> dict[Metric, DataFrame]:
    """Read both gold tables up front so that a missing table fails the job before any writes."""
    return {
        metric: read_input(spark, data_dir, GOLD_INPUT[metric]) for metric in METRICS
    }


def _init_serving_target(
    spark: SparkSession, data_dir: str, root: str, metric: Metric
) -> ServingTarget:
    target = serving_target(spark, root, metric)
    if not target.table.exists():
        target.table.replace(read_input(spark, data_dir, SERVED_INPUT[metric]))
    return target


def _with_is_new(after_df: DataFrame, before_df: DataFrame) -> DataFrame:
    past_high_water_mark = col("window_end") > global_aggregate(
        before_df, F.max("window_end")
    )
    return after_df.withColumn("is_new", coalesce(past_high_water_mark, lit(True)))
