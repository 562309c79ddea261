"""Kafka message distribution across partitions, time and schemas."""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from viewmill.functions.aggregates import top_label, global_aggregate
from viewmill.functions.utc import HOUR, SECOND, floor_time
from viewmill.functions.wire import byte_count, frame_schema_id
from viewmill.model import LOG_PARTITION
from viewmill.operators.ordering import top_with_share
from viewmill.operators.shaping import explode_variants
from viewmill.operators.silver import filter_not_null


def partition_counts(bronze: DataFrame) -> DataFrame:
    """Return the row count and share per partition number across topics, sorted by partition."""
    counts = bronze.groupBy("kafka_partition").agg(count("*").alias("row_count"))
    share = col("row_count") / global_aggregate(counts, F.sum("row_count"))
    return counts.withColumn("share", share).orderBy("kafka_partition")


def hot_users(bronze: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top users by row count in each Kafka partition, with their share of its rows."""
    counts = bronze.groupBy(*LOG_PARTITION, "user_id").agg(
        count("*").alias("row_count")
    )
    return top_with_share(counts, LOG_PARTITION, "user_id", "row_count", limit)


def find_multi_partition_keys(messages: DataFrame) -> DataFrame:
    """Find keys that appear in multiple partitions of a topic, which breaks per-key ordering."""
    key_counts = (
        filter_not_null(messages, "kafka_key")
        .groupBy(*LOG_PARTITION, "kafka_key")
        .count()
    )
    return (
        key_counts.groupBy("topic", "kafka_key")
        .agg(
            F.hex("kafka_key").alias("key_hex"),
            F.sum("count").alias("message_count"),
            count("*").alias("partition_count"),
            top_label("kafka_partition", "count").alias("main_partition"),
            (F.sum("count") - F.max("count")).alias("stray_count"),
        )
        .filter(col("partition_count") > 1)
        .drop("kafka_key")
    )


def schema_usage(messages: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Count messages and bytes per arrival hour and schema id. Unframed messages have a null id."""
    value = col("kafka_value")
    usage = messages.groupBy(
        floor_time("kafka_timestamp", HOUR).alias("hour_start"),
        frame_schema_id(value).alias("schema_id"),
    ).agg(
        count("*").alias("message_count"), F.sum(byte_count(value)).alias("value_bytes")
    )
    hour_total = expr("sum(message_count) OVER (PARTITION BY hour_start)")
    return usage.join(schema_versions, "schema_id", "left").select(
        "hour_start",
        "schema_id",
        "schema_version",
        "message_count",
        "value_bytes",
        (col("message_count") / hour_total).alias("share"),
    )


def trigger_batch_sizes(
    messages: DataFrame, trigger_seconds: Sequence[int] = (10, 30)
) -> DataFrame:
    """Estimate the number and peak sizes of micro-batches per trigger interval and hour.

    Messages are aggregated once, into time buckets sized to the GCD of the trigger intervals.
    """
    bucket_size = gcd(*trigger_seconds) * SECOND
    bucket_counts = messages.groupBy(
        floor_time("kafka_timestamp", bucket_size).alias("tick"), *LOG_PARTITION
    ).agg(count("*").alias("messages"), F.sum(byte_count("kafka_value")).alias("bytes"))
    per_trigger = explode_variants(
        *(
            {
                "trigger_seconds": lit(seconds),
                "batch": floor_time("tick", seconds * SECOND),
            }
            for seconds in trigger_seconds
        )
    )
    totals = (F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes"))
    return (
        bucket_counts.select("*", per_trigger)
        .groupBy("trigger_seconds", "batch", *LOG_PARTITION)
        .agg(*totals)
        .groupBy("trigger_seconds", "batch")
        .agg(*totals, F.max("messages").alias("partition_messages"))
        .groupBy("trigger_seconds", floor_time("batch", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("batch_count"),
            F.sum("messages").alias("message_count"),
            F.max("messages").alias("peak_messages"),
            F.max("bytes").alias("peak_bytes"),
            F.max("partition_messages").alias("peak_partition_messages"),
        )
    )
