"""Kafka offset analysis for the bronze table: consumer lag, offset gaps and event ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    when,
    zeroifnull,
)

from viewmill.functions.aggregates import sum_where
from viewmill.functions.offset_bits import (
    WORD_BITS,
    contains_offset,
    offset_bitmask,
    offset_word_index,
)
from viewmill.functions.utc import MINUTE, micros, micros_between
from viewmill.functions.wire import byte_count
from viewmill.model import ENVELOPE, LOG_PARTITION, LOG_POSITION
from viewmill.operators.joins import join_lookup
from viewmill.operators.ordering import with_preceding_max
from viewmill.operators.shaping import union_by_name
from viewmill.operators.silver import filter_not_null
from viewmill.workspace import materialize

# One Kafka partition can hold much of a table, so windows run per block of offsets to limit skew.
OFFSETS_PER_BLOCK = 1 << 16


def last_offsets(df: DataFrame) -> DataFrame:
    """Return the maximum offset of each Kafka partition as `last_offset`."""
    return df.groupBy(*LOG_PARTITION).agg(F.max("kafka_offset").alias("last_offset"))


def filter_after_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep messages after their partition's stored `last_offset`, or all if it has none."""
    joined = join_lookup(messages, offsets, LOG_PARTITION, spread_by="kafka_offset")
    return joined.filter(_is_pending()).select(messages.columns)


def build_offset_bitmaps(df: DataFrame) -> DataFrame:
    """Encode offsets as one bitmap (`bits`) per Kafka partition and 64-offset `word`."""
    grouped = df.groupBy(*LOG_PARTITION, offset_word_index().alias("word"))
    return grouped.agg(bit_or(offset_bitmask()).alias("bits"))


def exclude_seen_offsets(df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Drop rows whose offset is set in `bitmaps`, which must be unique per partition and word."""
    return (
        df.withColumn("word", offset_word_index())
        .join(bitmaps, [*LOG_PARTITION, "word"], "left")
        .filter(~contains_offset("bits"))
        .select(df.columns)
    )


def find_missing_messages(messages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return messages whose topic, partition and offset are not in `bronze`."""
    return exclude_seen_offsets(messages, build_offset_bitmaps(bronze))


def consumer_lag(messages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the latest bronze offset, latest log offset and backlog per Kafka partition."""
    stored_offsets = materialize(last_offsets(bronze))
    message_sizes = messages.select(
        *ENVELOPE.names, byte_count("kafka_value").alias("bytes")
    )
    backlog = (
        join_lookup(
            message_sizes, stored_offsets, LOG_PARTITION, spread_by="kafka_offset"
        )
        .groupBy(*LOG_PARTITION)
        .agg(
            F.max("kafka_offset").alias("log_offset"),
            count_if(_is_pending()).alias("pending_messages"),
            sum_where(_is_pending(), "bytes").alias("pending_bytes"),
            F.min(when(_is_pending(), col("kafka_timestamp"))).alias("oldest_pending"),
        )
    )
    return (
        stored_offsets.withColumnRenamed("last_offset", "stored_offset")
        .join(backlog, list(LOG_PARTITION), "full")
        .fillna(0, ["pending_messages", "pending_bytes"])
    )


def offset_gaps(bronze: DataFrame, messages: DataFrame) -> DataFrame:
    """Find offset ranges missing from bronze and count the messages recoverable from the log.

    Only the boundaries of contiguous stored ranges and the unstored messages are needed. Each is
    labelled with the previous stored offset, so a gap and its messages share a grouping key. This
    avoids a range join.
    """
    role = col("role")
    offset = col("kafka_offset")
    prev_stored = col("stored_before")
    markers = with_preceding_max(
        materialize(_find_gap_markers(bronze, messages)),
        "stored_before",
        when(role != "unstored", offset),
        keys=LOG_PARTITION,
        position="kafka_offset",
        block_size=OFFSETS_PER_BLOCK,
    )
    last_missing = F.max(when(role == "run_start", offset - 1))
    return (
        filter_not_null(markers, "stored_before")
        .groupBy(*LOG_PARTITION, prev_stored)
        .agg(
            (prev_stored + 1).alias("first_missing"),
            last_missing.alias("last_missing"),
            (last_missing - prev_stored).alias("missing_count"),
            sum_where(role == "unstored", "messages").alias("recoverable_count"),
        )
        .filter(col("missing_count") > 0)
        .drop("stored_before")
    )


def out_of_order_stats(bronze: DataFrame) -> DataFrame:
    """Measure how often and how far event time lags an earlier offset's, per Kafka partition."""
    events = (
        filter_not_null(bronze, "event_time")
        .select(*LOG_POSITION, "event_time")
        .distinct()
    )
    with_max_time = with_preceding_max(
        events,
        "newest_before",
        col("event_time"),
        keys=LOG_PARTITION,
        position="kafka_offset",
        block_size=OFFSETS_PER_BLOCK,
    )
    lateness_us = greatest(micros_between("event_time", "newest_before"), lit(0))
    return with_max_time.groupBy(*LOG_PARTITION).agg(
        count("*").alias("row_count"),
        count_if(lateness_us > 0).alias("out_of_order_count"),
        count_if(lateness_us > micros(MINUTE)).alias("beyond_minute_count"),
        F.max(lateness_us).alias("max_setback_us"),
    )


def _is_pending() -> Column:
    return col("last_offset").isNull() | (col("kafka_offset") > col("last_offset"))


def _find_gap_markers(bronze: DataFrame, messages: DataFrame) -> DataFrame:
    """Return offsets tagged with a `role` of `run_start`, `run_end` or `unstored`.

    Runs of stored offsets are split at bitmap word boundaries. A word with no stored offsets falls
    entirely within one gap, so it is collapsed to a single row with its count in `messages`.
    """
    sources = {"stored": bronze, "logged": messages}
    bitmaps = (
        union_by_name(
            df.select(
                *LOG_PARTITION,
                offset_word_index().alias("word"),
                offset_bitmask().alias(name),
            )
            for name, df in sources.items()
        )
        .groupBy(*LOG_PARTITION, "word")
        .agg(*(zeroifnull(bit_or(name)).alias(name) for name in sources))
    )
    role_masks = {
        "run_start": expr("stored & ~(stored << 1)"),
        "run_end": expr("stored & ~(stored >>> 1)"),
        "unstored": expr("if(stored = 0, 1L, logged & ~stored)"),
    }
    base_offset = col("word") * WORD_BITS
    markers = (
        bitmaps.withColumns(role_masks)
        .withColumn(
            "kafka_offset",
            explode(sequence(base_offset, base_offset + (WORD_BITS - 1))),
        )
        .select(
            *LOG_POSITION,
            coalesce(*(when(contains_offset(role), role) for role in role_masks)).alias(
                "role"
            ),
            expr("if(stored = 0, bit_count(logged), 1)").alias("messages"),
        )
    )
    return filter_not_null(markers, "role")
