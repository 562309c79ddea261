"""Replay stored rows to a stream in arrival order.

This uses historical data to show how a stream handles late rows and how fresh its output is.
"""

from __future__ import annotations

from collections import deque
from datetime import timedelta

from pyspark.sql import Column, DataFrame

from viewmill.files import StoragePath
from viewmill.functions.utc import period_number
from viewmill.model import Metric
from viewmill.operators.gold import DEFAULT_DELAY, count_views
from viewmill.session import session_settings
from viewmill.sources.tables import Table
from viewmill.streaming.sinks import AppendSink, running, small_state

_STAGING_SETTINGS = {
    # With only a few chunks, concurrent writers let a task skip sorting its rows by chunk.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


class ReplaySource:
    """A source table that receives `rows` in chunks, ordered by the integer `chunk_id`.

    All chunks are staged in one parallel write. A chunk is delivered by renaming its directory,
    so on file systems with atomic renames a stream sees all of its files at once.
    """

    def __init__(self, rows: DataFrame, chunk_id: Column, root: str) -> None:
        spark = rows.sparkSession
        self._staged = StoragePath(spark, f"{root}/staged")
        self._delivered = StoragePath(spark, f"{root}/delivered")
        with session_settings(spark, _STAGING_SETTINGS, unless_set=True):
            rows.withColumn("due", chunk_id).write.partitionBy("due").parquet(
                self._staged.uri
            )
        self._delivered.make_folder()
        chunk_ids = (int(name.removeprefix("due=")) for name in self._staged.names())
        self._waiting = deque(sorted(chunk_ids))
        self._no_rows = rows.limit(0)
        self.table = Table(
            spark,
            self._delivered.uri,
            rows.schema,
            options={"recursiveFileLookup": "true"},
        )

    def deliver_next(self) -> bool:
        """Deliver the next chunk, or return False if none remain."""
        if not self._waiting:
            return False
        self._deliver(f"due={self._waiting.popleft()}")
        return True

    def deliver_through(self, chunk_id: int) -> None:
        """Deliver all pending chunks up to and including `chunk_id`."""
        while self._waiting and self._waiting[0] <= chunk_id:
            self.deliver_next()

    def deliver_empty(self) -> None:
        """Deliver an empty file to trigger one more micro-batch."""
        temp_dir = self._staged.new_folder("empty-")
        self._no_rows.write.parquet(temp_dir.uri)
        self._deliver(temp_dir.name)

    def _deliver(self, name: str) -> None:
        (self._staged / name).move_to(self._delivered / name)


def count_in_arrival_order(
    views: DataFrame,
    metric: Metric,
    root: str,
    batch_interval: timedelta,
    delay: str = DEFAULT_DELAY,
) -> DataFrame:
    """Build a gold table by replaying `views` in one batch per `batch_interval` of arrival time.

    Spark drops late rows using the previous batch's watermark, so dropping lags by one batch.
    No-data batches would hide that lag, so they are disabled to match a busy stream.
    """
    spark = views.sparkSession
    input_df = views.select("kafka_timestamp", "event_time", *metric.dimensions)
    source = ReplaySource(
        input_df, period_number("kafka_timestamp", batch_interval), f"{root}/feed"
    )
    sink = AppendSink.under(spark, root, f"gold_{metric.name}", metric.gold_schema)
    replay_settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    with small_state(spark), session_settings(spark, replay_settings):
        query = sink.start(count_views(source.table.read_stream(), metric, delay))
    with running([query]):
        while source.deliver_next():
            query.processAllAvailable()
        source.deliver_empty()
        query.processAllAvailable()
    return sink.table.read()
