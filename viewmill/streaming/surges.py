"""Alerts for categories whose share of views surges above their historical baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from viewmill.functions.aggregates import global_aggregate
from viewmill.model import CATEGORY_METRICS, build_schema
from viewmill.operators.gold import DEFAULT_DELAY, count_views, flatten_window
from viewmill.sources.atomic import AtomicTable, LoadId
from viewmill.streaming.sinks import (
    CONTINUOUS_BATCH_TRIGGER,
    small_state,
    start_batch_writer,
)
from viewmill.workspace import cached

SURGE_ALERT_SCHEMA = build_schema(
    window_start=TimestampType(),
    window_end=TimestampType(),
    category=StringType(),
    event_count=LongType(),
    share=DoubleType(),
    baseline_share=DoubleType(),
)


def detect_surges(
    gold: DataFrame, history: DataFrame, factor: int = 3, min_views: int = 10
) -> DataFrame:
    """Return rows whose share of their window's views is at least `factor` times the baseline.

    `gold` must contain complete windows. The baseline is the category's share in `history`.
    Shares are compared by cross-multiplying to avoid rounding errors at the threshold.
    Categories without a positive count in `history` never alert.
    """
    event_count = col("event_count")
    baseline_counts = (
        history.filter(event_count > 0)
        .groupBy("category")
        .agg(F.sum(event_count).alias("usual"))
    )
    baseline = baseline_counts.withColumn(
        "usual_total", global_aggregate(baseline_counts, F.sum("usual"))
    )
    is_surge = (
        _multiply_counts("event_count", "usual_total")
        >= _multiply_counts("usual", "total") * factor
    )
    return (
        flatten_window(gold)
        .withColumn(
            "total", F.sum(event_count).over(Window.partitionBy("window_start"))
        )
        .join(baseline, "category")
        .filter((event_count >= min_views) & is_surge)
        .withColumn("share", event_count / col("total"))
        .withColumn("baseline_share", col("usual") / col("usual_total"))
        .select(SURGE_ALERT_SCHEMA.names)
    )


def start_surge_alerts(
    silver: DataFrame,
    history: DataFrame,
    alerts_table: AtomicTable,
    checkpoint: str,
    trigger: str = CONTINUOUS_BATCH_TRIGGER,
    window_duration: str = "10 minutes",
    delay: str = DEFAULT_DELAY,
) -> StreamingQuery:
    """Start a query that appends the output of `detect_surges` for each window as it closes.

    All categories of a window are emitted in the same micro-batch.
    """

    def write_alerts(closed_windows: DataFrame, load_id: LoadId) -> None:
        with cached(closed_windows):
            if closed_windows.count():
                alerts_table.append(detect_surges(closed_windows, history), load_id)

    counts = count_views(silver, CATEGORY_METRICS, delay, window_duration)
    with small_state(counts.sparkSession):
        return start_batch_writer(counts, write_alerts, checkpoint, trigger)


def _multiply_counts(left_col: str, right_col: str) -> Column:
    """Multiply two count columns as decimals to avoid 64-bit integer overflow."""
    return col(left_col).cast("decimal(19, 0)") * col(right_col)
