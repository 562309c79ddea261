"""Windowed streaming aggregations other than the gold counts.

Each window is emitted once, when it closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    pmod,
    session_window,
    size,
    struct,
    window,
    window_time,
    xxhash64,
)

from viewmill.operators.gold import DEFAULT_DELAY, WINDOW_LENGTH, time_window_column
from viewmill.operators.silver import has_event_id
from viewmill.operators.traffic import minute_rollup_aggs
from viewmill.streaming.sinks import LARGE_STATE_SETTINGS

SESSION_SETTINGS = {
    **LARGE_STATE_SETTINGS,
    # Merge sessions before the shuffle to avoid skew from a crawler's views all going to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
DISTINCT_SETTINGS = {
    **LARGE_STATE_SETTINGS,
    # Sort-based aggregation can spill, and builds one set at a time instead of many on the heap.
    "spark.sql.execution.useObjectHashAggregateExec": "false",
}

# Sets are hash-partitioned, so spreading a busy minute evenly requires more sets than partitions.
_SETS_PER_PARTITION = 2


def distinct_events_per_minute(
    views: DataFrame, delay: str = DEFAULT_DELAY, partitions: int = 200
) -> DataFrame:
    """Count events per minute, deduplicated by event ID and event time.

    Deduplication uses an aggregation rather than `dropDuplicates`. This removes duplicates before
    the shuffle, and keeps an ID in state exactly as long as its window is open. Start the stream
    with `DISTINCT_SETTINGS`.

    Every state row costs a lookup, a write and a delete, so each minute's events are bucketed into
    sets, one per state row. The bucket count scales with the stream's shuffle `partitions` to keep
    each set small. Buckets are assigned by hash, so `partitions` must not change for the lifetime
    of a checkpoint.
    """
    dedup_cols = ["event_time", "event_id"]
    bucket = pmod(xxhash64(*dedup_cols), lit(_SETS_PER_PARTITION * partitions)).alias(
        "bucket"
    )
    return (
        views.filter(has_event_id())
        .withWatermark("event_time", delay)
        .select(*dedup_cols, window("event_time", WINDOW_LENGTH))
        .select(*dedup_cols, window_time("window").alias("minute"), bucket)
        .groupBy("minute", "bucket")
        .agg(size(collect_set(struct(*dedup_cols))).alias("events"))
        .groupBy(window("minute", WINDOW_LENGTH))
        .agg(F.sum("events").alias("event_count"))
        .select(time_window_column(), "event_count")
    )


def compute_hourly_rollup(views: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Compute total views, active minutes and peak views per minute for each hour and category."""
    return (
        views.withWatermark("event_time", delay)
        .groupBy(window("event_time", WINDOW_LENGTH), "category")
        .agg(count("*").alias("event_count"))
        .groupBy(window("window", "1 hour"), "category")
        .agg(*minute_rollup_aggs())
        .select(time_window_column(), "*")
        .drop("window")
    )


def closed_sessions(
    views: DataFrame, gap: str = "30 minutes", delay: str = DEFAULT_DELAY
) -> DataFrame:
    """Sessionize views by user, ending each session `gap` after its last view.

    Start the stream with `SESSION_SETTINGS`.
    """
    return (
        views.withWatermark("event_time", delay)
        .groupBy("user_id", session_window("event_time", gap))
        .agg(count("*").alias("event_count"))
        .select(
            "user_id",
            col("session_window.start").alias("session_start"),
            col("session_window.end").alias("session_end"),
            "event_count",
        )
    )
