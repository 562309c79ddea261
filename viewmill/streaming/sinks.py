"""Helpers for starting and awaiting streaming queries with exactly-once writes."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import takewhile
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from viewmill.files import StoragePath
from viewmill.session import session_settings
from viewmill.sources.atomic import LoadId
from viewmill.sources.tables import Table

logger = logging.getLogger(__name__)

# A trigger is a processing-time interval such as "10 seconds", or one of these two constants.
CONTINUOUS_BATCH_TRIGGER = "0 seconds"
AVAILABLE_NOW_TRIGGER = "available now"

# Use RocksDB to keep state off-heap when it grows with users or events and not just with time.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A cluster has few cores during startup, and a checkpoint fixes the partition count permanently.
_MIN_STATE_PARTITIONS = 8

Settings = Mapping[str, str]


@dataclass(frozen=True)
class AppendSink:
    """The target table and checkpoint location of a single append-mode streaming query."""

    table: Table
    checkpoint: str

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType,
        table_format: str = "parquet",
    ) -> AppendSink:
        """Create a sink for the table `name` under the `root` directory."""
        table = Table(spark, f"{root}/{name}", schema, table_format)
        return cls(table, checkpoint_path(root, name))

    def start(
        self,
        stream: DataFrame,
        trigger: str = CONTINUOUS_BATCH_TRIGGER,
        settings: Settings | None = None,
        partition_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Start appending `stream` to the table, resuming from the checkpoint if it exists."""
        with _configure_writer(stream, self.checkpoint, trigger, settings) as writer:
            partition_cols = list(partition_by) or None
            return writer.start(
                self.table.path, self.table.table_format, partitionBy=partition_cols
            )


def checkpoint_path(root: str, name: str) -> str:
    """Return the checkpoint location of the query that writes the table `name` under `root`."""
    return f"{root}/checkpoints/{name}"


@contextmanager
def small_state(spark: SparkSession) -> Iterator[None]:
    """Cap the shuffle partitions of queries started within the block.

    Use this for state that grows with time and categories rather than with the number of views.
    Every batch writes a state file and an output file per shuffle partition, and Spark never
    coalesces the partitions of a stateful stream. One per core is enough, as tasks pre-aggregate
    views before the shuffle. A resumed query keeps the partition count stored in its checkpoint.
    """
    conf_key = "spark.sql.shuffle.partitions"
    max_partitions = max(spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS)
    with session_settings(
        spark, {conf_key: str(min(int(spark.conf.get(conf_key)), max_partitions))}
    ):
        yield


def get_initial_partition_count(spark: SparkSession, checkpoint: str) -> int:
    """Return a query's initial shuffle partition count, saved in its checkpoint on first use."""
    checkpoint_dir = StoragePath(spark, checkpoint)
    filename = "partitions"
    if not (checkpoint_dir / filename).exists():
        checkpoint_dir.publish_text(
            filename, spark.conf.get("spark.sql.shuffle.partitions")
        )
    return int((checkpoint_dir / filename).read_text())


def start_batch_writer(
    stream: DataFrame,
    write: Callable[[DataFrame, LoadId], object],
    checkpoint: str,
    trigger: str = CONTINUOUS_BATCH_TRIGGER,
    settings: Settings | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write` for each micro-batch.

    A batch that is replayed after a failure has the same `LoadId`, which lets the table detect the
    duplicate. Never reset a table without resetting its checkpoint, or vice versa.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write(
            batch_df,
            _get_batch_load(StoragePath(batch_df.sparkSession, checkpoint), batch_id),
        )

    with _configure_writer(stream, checkpoint, trigger, settings) as writer:
        return writer.outputMode(output_mode).foreachBatch(write_batch).start()


def get_last_written_watermark(
    checkpoint: StoragePath, is_written: Callable[[LoadId], bool]
) -> int | None:
    """Return the watermark of the last written batch in milliseconds, or None if there is none.

    A query that stopped mid-batch may or may not have written that batch to its table, so
    uncommitted batches are checked with `is_written`.
    """
    planned_batch_ids = [
        int(name) for name in (checkpoint / "offsets").names() if name.isdecimal()
    ]
    for batch_id in sorted(planned_batch_ids, reverse=True):
        if (checkpoint / f"commits/{batch_id}").exists() or is_written(
            _get_batch_load(checkpoint, batch_id)
        ):
            _, metadata, *_ = (
                (checkpoint / f"offsets/{batch_id}").read_text().splitlines()
            )
            return json.loads(metadata)["batchWatermarkMs"]
    return None


def start_all(
    start_fns: Iterable[Callable[[], StreamingQuery]],
) -> list[StreamingQuery]:
    """Start queries in order. If one fails to start, stop those already started."""
    queries = []
    with ExitStack() as cleanup_stack:
        for start_query in start_fns:
            queries.append(start_query())
            cleanup_stack.callback(queries[-1].stop)
        cleanup_stack.pop_all()
    return queries


@contextmanager
def running(queries: Sequence[StreamingQuery]) -> Iterator[Sequence[StreamingQuery]]:
    """Stop `queries` when the block exits."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def is_running(query: StreamingQuery) -> bool:
    """Return whether `query` is still active, or raise its exception if it has failed."""
    is_active = query.isActive
    if error := query.exception():
        raise error
    return is_active


def await_first_trigger(query: StreamingQuery) -> StreamingQuery:
    """Wait for the initial trigger, which every query fires on startup, and return the query."""
    while is_running(query) and query.lastProgress is None:
        time.sleep(0.05)
    return query


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all `queries` to terminate. On the first failure, stop the others and raise it.

    While waiting, log a warning for every batch that drops late rows.
    """
    last_timestamps = dict.fromkeys(queries, "")
    with running(queries) as active_queries:
        while active_queries:
            still_active = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
            for query in active_queries:
                last_timestamps[query] = _log_late_rows(
                    query, since=last_timestamps[query]
                )
            active_queries = still_active


def _get_batch_load(checkpoint: StoragePath, batch_id: int) -> LoadId:
    """Build a batch's `LoadId` from the query ID stored in the checkpoint.

    Unlike the checkpoint path, the query ID is the same however the directory is addressed.
    """
    return LoadId(json.loads((checkpoint / "metadata").read_text())["id"], batch_id)


def _log_late_rows(query: StreamingQuery, since: str) -> str:
    """Log dropped late rows from progress reports after `since`, and return the latest timestamp.

    Spark counts late rows after each task has pre-aggregated them by window and key.
    """
    newest_first = (
        json.loads(report.json()) for report in reversed(query._jsq.recentProgress())
    )
    new_reports = list(
        takewhile(lambda progress: progress["timestamp"] > since, newest_first)
    )
    for progress in reversed(new_reports):
        if num_dropped := sum(
            op["numRowsDroppedByWatermark"] for op in progress["stateOperators"]
        ):
            message = "%s dropped %d groups of late rows in batch %d"
            logger.warning(message, query.name, num_dropped, progress["batchId"])
    return new_reports[0]["timestamp"] if new_reports else since


@contextmanager
def _configure_writer(
    stream: DataFrame, checkpoint: str, trigger: str, settings: Settings | None = None
) -> Iterator[DataStreamWriter]:
    """Yield a configured stream writer.

    Start it within the block, because a query copies the session's settings on startup. The query
    is named after its table, with a hash suffix to distinguish tables in different directories.
    """
    query_name = f"{checkpoint.rpartition('/')[2]}-{crc32(checkpoint.encode()):08x}"
    trigger_kwargs = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW_TRIGGER
        else {"processingTime": trigger}
    )
    with session_settings(stream.sparkSession, settings or {}, unless_set=True):
        writer = stream.writeStream.queryName(query_name).trigger(**trigger_kwargs)
        yield writer.option("checkpointLocation", checkpoint)
