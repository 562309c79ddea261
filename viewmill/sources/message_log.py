"""The partitioned message log, backed by a Kafka topic or by files with the same schema."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    current_timestamp,
    desc,
    lit,
    pmod,
    zeroifnull,
)
from pyspark.sql.types import IntegerType, LongType, StringType

from viewmill.files import StoragePath
from viewmill.model import LOG_PARTITION, MESSAGE, build_schema
from viewmill.operators.joins import join_lookup
from viewmill.operators.offsets import last_offsets, filter_after_offsets
from viewmill.sources.tables import Reader, Table, empty_dataframe
from viewmill.workspace import materialize, create_scratch_folder

DEFAULT_TOPIC = "product-views"
DEFAULT_PARTITIONS = 12

StartingOffsets = Literal["earliest", "latest"]

# Push down offset filters for at most this many log partitions; a join handles the rest.
_MAX_PUSHDOWN_OFFSETS = 64
_KAFKA_EARLIEST = -2
_LOG_END_SCHEMA = build_schema(
    topic=StringType(), kafka_partition=IntegerType(), kafka_offset=LongType()
)


@dataclass(frozen=True)
class FileLog:
    """A Parquet-backed message log for archiving, replays and running without a broker.

    Reads return all topics in the files. `topic` and `partitions` apply only to publishing.
    """

    spark: SparkSession
    path: str
    topic: str = DEFAULT_TOPIC
    partitions: int = DEFAULT_PARTITIONS
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read all retained messages."""
        return self._table().read()

    def read_stream(
        self, start: StartingOffsets = "earliest", checkpoint: str | None = None
    ) -> DataFrame:
        """Stream messages from `start`. `latest` is saved in `checkpoint` on the first run."""
        if start == "earliest":
            return self._table().read_stream(self.files_per_batch)
        if start != "latest" or checkpoint is None:
            raise ValueError(
                "start at 'earliest', or at 'latest' with the stream's checkpoint"
            )
        return stream_after(self, last_offsets(self.read()), checkpoint)

    def read_stream_after(self, offsets: DataFrame) -> DataFrame:
        """Stream messages after each partition's `last_offset`, skipping earlier files."""
        topic, partition, offset = map(col, _LOG_END_SCHEMA.names)
        pushdown_offsets = offsets.orderBy(desc("last_offset")).take(
            _MAX_PUSHDOWN_OFFSETS
        )
        stream = self.read_stream()
        predicate = lit(True)
        for row in pushdown_offsets:
            is_other_partition = (topic != row.topic) | (
                partition != row.kafka_partition
            )
            predicate &= is_other_partition | (offset > row.last_offset)
        if len(pushdown_offsets) < _MAX_PUSHDOWN_OFFSETS:
            return stream.filter(predicate)
        return filter_after_offsets(stream.filter(predicate), offsets)

    def publish(self, records: DataFrame) -> None:
        """Atomically append rows of `kafka_key` and `kafka_value`. Not safe for concurrent writers.

        Records are materialized before offsets are assigned, so a task retried after an executor
        failure assigns the same offsets again.
        """
        root = StoragePath(self.spark, self.path)
        root.make_folder()
        routed_df = records.select(
            lit(self.topic).alias("topic"),
            pmod(zeroifnull(crc32("kafka_key")), lit(self.partitions))
            .cast("int")
            .alias("kafka_partition"),
            current_timestamp().alias("kafka_timestamp"),
            lit(0).alias("timestamp_type"),
            "kafka_key",
            "kafka_value",
        )
        staging_dir = create_scratch_folder(self.spark)
        temp_dir = root.new_folder("_")
        metadata_dir = root.new_folder("_")
        try:
            staged_df = materialize(
                routed_df.sortWithinPartitions("kafka_partition"), staging_dir
            )
            messages = _with_offsets(staged_df, self._ends(), metadata_dir)
            output_df = messages.select(
                *MESSAGE.names, col("kafka_partition").alias("partition")
            )
            output_df.write.partitionBy("partition").parquet(temp_dir.uri)
            metadata_dir.move_to(temp_dir / "_ends")
            temp_dir.move_to(root / f"delivery{temp_dir.name}")
        finally:
            staging_dir.remove()

    def _ends(self) -> DataFrame:
        """Return each partition's `last_offset`, scanning data only where metadata is missing."""
        root = StoragePath(self.spark, self.path)
        reader = self.spark.read.schema(_LOG_END_SCHEMA)
        entries = [(root / name, root / f"{name}/_ends/runs") for name in root.names()]
        paths = [
            (metadata if metadata.exists() else entry).uri
            for entry, metadata in entries
        ]
        if not paths:
            return last_offsets(empty_dataframe(self.spark, _LOG_END_SCHEMA))
        return last_offsets(reader.parquet(*paths, recursiveFileLookup=True))

    def _table(self) -> Table:
        return Table(
            self.spark, self.path, MESSAGE, options={"recursiveFileLookup": "true"}
        )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka topic. Requires Spark's `spark-sql-kafka-0-10` package on the classpath."""

    spark: SparkSession
    servers: str
    topic: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int = DEFAULT_PARTITIONS

    def read(self) -> DataFrame:
        """Read all retained messages."""
        return self._subscribe(self.spark.read, "earliest")

    def read_stream(
        self, start: StartingOffsets = "earliest", checkpoint: str | None = None
    ) -> DataFrame:
        """Stream messages from `start`. The connector checkpoints the `latest` offsets itself."""
        return self._subscribe(self.spark.readStream, start)

    def read_stream_after(self, offsets: DataFrame) -> DataFrame:
        """Stream messages after each partition's `last_offset`, without fetching earlier ones."""
        return self._subscribe(self.spark.readStream, self.starting_offsets(offsets))

    def starting_offsets(self, offsets: DataFrame) -> str:
        """Build the `startingOffsets` JSON, which must list all of the topic's `partitions`."""
        start_offsets = dict.fromkeys(range(self.partitions), _KAFKA_EARLIEST)
        for row in offsets.filter(col("topic") == self.topic).toLocalIterator():
            start_offsets[row.kafka_partition] = row.last_offset + 1
        return json.dumps({self.topic: start_offsets})

    def publish(self, records: DataFrame) -> None:
        """Publish rows of `kafka_key` and `kafka_value` with at-least-once delivery."""
        kafka_df = records.select(
            col("kafka_key").alias("key"), col("kafka_value").alias("value")
        )
        kafka_df.write.format("kafka").options(
            topic=self.topic, **self._connection()
        ).save()

    def _subscribe(self, reader: Reader, start: str) -> DataFrame:
        options = {
            "subscribe": self.topic,
            "startingOffsets": start,
            **self._connection(),
        }
        return from_kafka_columns(reader.format("kafka").options(**options).load())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


MessageLog = FileLog | KafkaLog


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match the message schema."""
    kafka_columns = (
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
        "key",
        "value",
    )
    return df.select(*kafka_columns).toDF(*MESSAGE.names)


def stream_after(log: MessageLog, offsets: DataFrame, checkpoint: str) -> DataFrame:
    """Stream messages after each partition's `last_offset`, reading unlisted partitions in full.

    The offsets are saved in `checkpoint` on the first run and reused on every restart, so a
    retried batch yields the same messages even if `offsets` has since advanced.
    """
    checkpoint_dir = StoragePath(log.spark, checkpoint)
    offsets_dir = checkpoint_dir / "starting_offsets"
    if not offsets_dir.exists():
        temp_dir = checkpoint_dir.new_folder("draft-")
        offsets.write.parquet(temp_dir.uri)
        temp_dir.move_to(offsets_dir)
    return log.read_stream_after(
        Table(log.spark, offsets_dir.uri, offsets.schema).read()
    )


def _with_offsets(
    staged_df: DataFrame, end_offsets: DataFrame, metadata_dir: StoragePath
) -> DataFrame:
    """Assign consecutive offsets, continuing from each log partition's last offset.

    A staged file holds one contiguous run of rows per log partition. Offsets are derived from the
    cumulative run lengths and each message's row index in its file, which avoids shuffling a whole
    log partition into one task. The runs and their last offsets are written to `metadata_dir`.
    """
    indexed_df = staged_df.select("*", "_metadata.file_name", "_metadata.row_index")
    runs = indexed_df.groupBy(*LOG_PARTITION, "file_name").agg(
        count("*").alias("length"), F.max("row_index").alias("last_row")
    )
    running_total = F.sum("length").over(
        Window.partitionBy(*LOG_PARTITION).orderBy("file_name")
    )
    run_end = coalesce("last_offset", lit(-1)) + running_total
    run_offsets = runs.join(end_offsets, list(LOG_PARTITION), "left").withColumn(
        "kafka_offset", run_end
    )
    offset_shifts = materialize(run_offsets, metadata_dir / "runs").selectExpr(
        "file_name", "kafka_partition", "kafka_offset - last_row AS shift"
    )
    joined_df = join_lookup(
        indexed_df,
        offset_shifts,
        ["file_name", "kafka_partition"],
        spread_by="row_index",
    )
    return joined_df.withColumn("kafka_offset", col("row_index") + col("shift"))
