"""Detect users who view the same product again within minutes.

The state store holds the view timestamps for each user, product and sliding window. Using an
aggregation deduplicates before the shuffle and compares only consecutive views, whereas a
self-join would compare all pairs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    collect_set,
    current_timestamp,
    explode,
    get,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    window,
    window_time,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampType

from viewmill.functions.utc import DAY, MINUTE, micros, shift
from viewmill.model import build_schema
from viewmill.operators.shaping import pushdown_barrier
from viewmill.sources.atomic import AtomicTable
from viewmill.streaming.sinks import (
    CONTINUOUS_BATCH_TRIGGER,
    LARGE_STATE_SETTINGS,
    start_batch_writer,
)

REPEAT_VIEW_SCHEMA = build_schema(
    user_id=LongType(), product_id=LongType(), event_time=TimestampType()
)
DEFAULT_ALLOWED_LATENESS = 2 * DAY

# Spark's initial watermark is 1970, so shift event times until even year 1 falls after it.
_EPOCH_SHIFT = 720_000 * DAY

# Windows overlap by one span, and views in the overlap are shuffled and stored twice. A longer
# stride duplicates fewer views, but puts more views per user and product into each state row.
_SPANS_PER_STRIDE = 3


def start_repeat_views(
    views: DataFrame,
    target: AtomicTable,
    checkpoint: str,
    trigger: str = CONTINUOUS_BATCH_TRIGGER,
    max_gap: timedelta = 10 * MINUTE,
    allowance: timedelta = DEFAULT_ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append to `target` each view that repeats the same user and product within `max_gap`.

    Views are ordered by event time, so a late view can turn an already processed one into a repeat.
    State is evicted once it falls `allowance` behind the latest view. A view is dropped only if its
    state has been evicted, and the stream logs the number of dropped groups.
    """
    span = micros(max_gap)
    stride = _SPANS_PER_STRIDE * span
    # The timestamp is constant within a batch, even on retry, so it identifies the batch's views.
    batch_timestamp = current_timestamp()
    sliding_window = window(
        "at", f"{span + stride} microseconds", f"{stride} microseconds"
    )
    view_struct = struct(unix_micros("at").alias("at"), "batch")
    updated_windows = (
        views.select(
            "user_id", "product_id", shift("event_time", _EPOCH_SHIFT).alias("at")
        )
        .withColumn("batch", batch_timestamp)
        .withWatermark("at", f"{micros(allowance)} microseconds")
        .select("*", sliding_window)
        .withColumn("last_instant", window_time("window"))
        .groupBy("user_id", "product_id", "last_instant")
        .agg(collect_set(view_struct).alias("seen"))
    )

    def get_view_times(view_structs: Column) -> Column:
        return sort_array(array_distinct(view_structs["at"]))

    def find_repeats(column: str) -> Column:
        """Return the repeat view timestamps, excluding the overlap with the previous window."""
        overlap_end = unix_micros("last_instant") - stride
        return F.filter(
            column, lambda ts, i: (ts > overlap_end) & (ts - get(column, i - 1) <= span)
        )

    prior_views = F.filter("seen", lambda view: view["batch"] != col("batch"))
    new_repeats = (
        updated_windows.filter(size("seen") > 1)
        .withColumn("batch", batch_timestamp)
        .select(
            "*",
            pushdown_barrier(
                now=get_view_times(col("seen")), before=get_view_times(prior_views)
            ),
        )
        .withColumn(
            "at", explode(array_except(find_repeats("now"), find_repeats("before")))
        )
        .withColumn("event_time", timestamp_micros(col("at") - micros(_EPOCH_SHIFT)))
        .select(REPEAT_VIEW_SCHEMA.names)
    )
    return start_batch_writer(
        new_repeats, target.append, checkpoint, trigger, LARGE_STATE_SETTINGS, "update"
    )
