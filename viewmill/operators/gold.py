"""Silver-to-gold aggregations: view counts per event-time window, in batch or streaming queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    struct,
    timestamp_micros,
    when,
    window,
)

from viewmill.functions.utc import to_utc_ntz
from viewmill.model import CATEGORY_METRICS, WINDOW_BOUNDS, Metric
from viewmill.operators.shaping import union_by_name

WINDOW_LENGTH = "1 minute"
DEFAULT_DELAY = "1 minute"


def count_views(
    silver: DataFrame,
    metric: Metric,
    watermark_delay: str = DEFAULT_DELAY,
    length: str = WINDOW_LENGTH,
    slide: str | None = None,
) -> DataFrame:
    """Count views per window and `metric` dimensions, omitting null event times and empty windows.

    In a streaming query, a window is finalized once a view `watermark_delay` past its end is seen.
    The window is then emitted, its state is evicted, and late rows for it are dropped. A batch
    query counts all rows.
    """
    return (
        silver.withWatermark("event_time", watermark_delay)
        .groupBy(window("event_time", length, slide), *metric.dimensions)
        .agg(count("*").alias("event_count"))
        .select(time_window_column(), *metric.dimensions, "event_count")
    )


def time_window_column() -> Column:
    """Convert Spark's `window` grouping column to the `time_window` struct used in gold tables."""
    start = col("window.start").alias("start_time")
    end = col("window.end").alias("end_time")
    return struct(start, end).alias("time_window")


def flatten_window(gold: DataFrame) -> DataFrame:
    """Replace `time_window` with the leading columns `window_start` and `window_end`."""
    return gold.select(
        col("time_window.start_time").alias("window_start"),
        col("time_window.end_time").alias("window_end"),
        *(name for name in gold.columns if name != "time_window"),
    )


def union_metrics(dfs_by_metric: Mapping[Metric, DataFrame]) -> DataFrame:
    """Union the flattened metrics, with `table_name` and all key columns first."""
    combined = union_by_name(
        df.withColumn("table_name", lit(metric.name))
        for metric, df in dfs_by_metric.items()
    )
    leading_cols = ["table_name", *CATEGORY_METRICS.key]
    return combined.select(
        *leading_cols, *(name for name in combined.columns if name not in leading_cols)
    )


def to_serving_rows(gold: DataFrame) -> DataFrame:
    """Convert gold rows to the serving schema: flattened window bounds as timezone-naive UTC."""
    return flatten_window(gold).withColumns(
        {bound: to_utc_ntz(bound) for bound in WINDOW_BOUNDS}
    )


def filter_new_windows(gold: DataFrame, mark: int | None) -> DataFrame:
    """Keep windows ending strictly after the high-water `mark`, a literal to allow pushdown."""
    if mark is None:
        return gold
    return gold.filter(col("time_window.end_time") > timestamp_micros(lit(mark)))


def check_keys(flat_gold: DataFrame, metric: Metric) -> DataFrame:
    """Return one row per primary key of `flat_gold`, with its `problem`, or null if it is valid.

    A `repeat` can be loaded after deduplication. A `null_key` or a `conflict` (duplicates with
    different counts) cannot be loaded.
    """
    has_null_key = expr(" OR ".join(f"{name} IS NULL" for name in metric.key))
    min_count = F.min("event_count")
    max_count = F.max("event_count")
    problem = (
        when(has_null_key, "null_key")
        .when(min_count != max_count, "conflict")
        .when(count("*") > 1, "repeat")
    )
    return flat_gold.groupBy(*metric.key).agg(
        problem.alias("problem"),
        count("*").alias("row_count"),
        min_count.alias("min_count"),
        max_count.alias("max_count"),
    )
