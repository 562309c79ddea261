"""Measure each layer's lag behind a live feed while the streams run on processing-time triggers."""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from viewmill.functions.utc import SECOND
from viewmill.operators.shaping import union_by_name
from viewmill.streaming.medallion import Medallion
from viewmill.streaming.replay import ReplaySource
from viewmill.streaming.sinks import is_running, running


def measure_freshness(
    messages: DataFrame, root: str, num_chunks: int = 15, interval: timedelta = SECOND
) -> DataFrame:
    """Replay `messages` as a live feed into a new medallion pipeline and report each layer's lag.

    The log's time range is split into `num_chunks` equal chunks, delivered one per `interval`. The
    streams run on their triggers until every layer has processed the last message. A row's lag is
    the wall-clock time from delivering its message to writing the row. For a gold window, lag is
    measured from the delivery of the chunk that covers the window end. `mean_lag_seconds` and
    `max_lag_seconds` cover all rows of all `batches`. `high_water_mark` is the layer's latest
    arrival time or window end.
    """
    arrival = unix_micros("kafka_timestamp")
    first, last = messages.agg(
        zeroifnull(F.min(arrival)), zeroifnull(F.max(arrival))
    ).first()

    def get_chunk_id(time_column: str) -> Column:
        chunk_id = floor(
            (unix_micros(time_column) - first) / (last - first + 1) * num_chunks
        )
        return least(greatest(chunk_id, lit(0)), lit(num_chunks - 1)).cast("int")

    source = ReplaySource(messages, get_chunk_id("kafka_timestamp"), f"{root}/feed")
    lake = Medallion(messages.sparkSession, root)
    delivered_at = []
    with running(lake.start(source.table.read_stream())) as queries:
        if not messages.isEmpty():
            for chunk_id in range(num_chunks):
                time.sleep(interval.total_seconds())
                delivered_at.append(time.time())
                source.deliver_through(chunk_id)
            bronze, silver, *gold = queries
            # Gold needs one trigger to count the last views and another to emit the closed windows.
            for layer_queries in ([bronze], [silver], gold, gold):
                _await_next_trigger(layer_queries)
        batch_counts = [_completed_batch_count(query) for query in queries]

    def summarize_layer(name: str, df: DataFrame, batch_count: int) -> DataFrame:
        is_gold = "time_window" in df.columns
        time_column = "time_window.end_time" if is_gold else "kafka_timestamp"
        write_time = (
            col("_metadata.file_modification_time") if df.inputFiles() else lit(None)
        )
        delivery_time = get(
            lit(delivered_at).cast("array<double>"), get_chunk_id(time_column)
        )
        # Clamp at zero, because device clock skew can close a window early.
        lag = greatest(write_time.cast("double") - delivery_time, lit(0.0))
        return df.select("*", lag.alias("lag")).agg(
            lit(name).alias("layer"),
            lit(batch_count).alias("batches"),
            F.count("*").alias("row_count"),
            (F.sum("event_count") if is_gold else F.count("*")).alias("event_total"),
            F.max(time_column).alias("high_water_mark"),
            avg("lag").alias("mean_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )

    layers = zip(lake.layers().items(), batch_counts, strict=True)
    return union_by_name(
        summarize_layer(name, sink.table.read(), count)
        for (name, sink), count in layers
    )


def _await_next_trigger(queries: Sequence[StreamingQuery]) -> None:
    """Wait until each query has finished a trigger that began after this call."""
    now = datetime.now(UTC)

    def has_fired(query: StreamingQuery) -> bool:
        progress = query.lastProgress
        return progress is not None and datetime.fromisoformat(progress.timestamp) > now

    while any(is_running(query) and not has_fired(query) for query in queries):
        time.sleep(0.2)


def _completed_batch_count(query: StreamingQuery) -> int:
    """Return the number of completed batches. An idle query reports the ID of its next batch."""
    progress = query.lastProgress
    return progress.batchId + ("addBatch" in progress.durationMs) if progress else 0
