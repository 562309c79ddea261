"""Data quality checks for bronze events: missing fields, duplicates and category conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
    xxhash64,
)

from viewmill.functions.aggregates import top_label
from viewmill.functions.offset_bits import offset_bitmask, offset_word_index
from viewmill.functions.utc import MINUTE, micros, micros_between, utc_date
from viewmill.model import EVENT, LOG_PARTITION, LOG_POSITION
from viewmill.operators.joins import ROWS_PER_SALT, find_hot_keys
from viewmill.operators.silver import has_event_id, filter_not_null
from viewmill.workspace import materialize


def count_issues_by_day(bronze: DataFrame) -> DataFrame:
    """Count rows with each type of data quality issue, per topic and arrival date.

    Distinct offsets are counted with bitmaps, which shuffles one row per bitmap word instead of
    one per offset.
    """
    null_count = sum(col(name).isNull().cast("int") for name in EVENT.names)
    delay_us = micros_between("event_time", "kafka_timestamp")
    issue_conditions = {
        "empty_rows": null_count == len(EVENT),
        "incomplete_rows": null_count.between(1, len(EVENT) - 1),
        "bad_time_rows": col("event_timestamp").isNotNull()
        & col("event_time").isNull(),
        "late_rows": delay_us > micros(MINUTE),
        "future_rows": delay_us < -micros(MINUTE),
    }
    partial_counts = bronze.groupBy(
        *LOG_PARTITION,
        utc_date("kafka_timestamp").alias("arrival_date"),
        offset_word_index(),
    ).agg(
        count("*").alias("row_count"),
        bit_count(bit_or(offset_bitmask())).alias("positions"),
        *(
            count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )
    return partial_counts.groupBy("topic", "arrival_date").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(col("row_count") - col("positions")).alias("repeated_rows"),
        *(F.sum(name).alias(name) for name in issue_conditions),
    )


def find_duplicate_events(
    bronze: DataFrame, hot_rows: int = ROWS_PER_SALT
) -> DataFrame:
    """Find duplicate event ids and classify the `cause` of each.

    A `replay` is one message ingested twice, a `resend` is one event published twice, and a
    `conflict` is one id with different payloads. `hot_rows` is the hot-key threshold and does not
    affect the result.
    """
    payload_cols = [name for name in EVENT.names if name != "event_id"]
    cause = (
        when(col("version_count") > 1, "conflict")
        .when(col("position_count") > 1, "resend")
        .otherwise("replay")
    )
    return (
        _find_duplicate_candidates(bronze.filter(has_event_id()), hot_rows)
        .groupBy("event_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct(*LOG_POSITION).alias("position_count"),
            count_distinct(struct(*payload_cols)).alias("version_count"),
            F.min("kafka_timestamp").alias("first_arrival"),
            F.max("kafka_timestamp").alias("last_arrival"),
        )
        .filter(col("row_count") > 1)
        .withColumn("cause", cause)
    )


def find_category_conflicts(bronze: DataFrame) -> DataFrame:
    """Return products that appear in multiple categories, with their most frequent category."""
    counts = (
        filter_not_null(bronze, "product_id", "category")
        .groupBy("product_id", "category")
        .count()
    )
    return (
        counts.groupBy("product_id")
        .agg(
            F.sum("count").alias("event_count"),
            count("*").alias("category_count"),
            top_label("category", "count").alias("main_category"),
            (F.max("count") / F.sum("count")).alias("main_share"),
        )
        .filter(col("category_count") > 1)
    )


def _find_duplicate_candidates(df: DataFrame, hot_rows: int) -> DataFrame:
    """Return rows whose event id hash occurs more than once.

    Duplicates are rare, so this hash-only pass reduces the input to the costly distinct counts.
    Hot keys (more than `hot_rows` rows) bypass the join, which would send each to a single task.
    """
    hashed = df.withColumn("id_hash", xxhash64("event_id"))
    duplicate_hashes = materialize(
        hashed.groupBy("id_hash").count().filter(col("count") > 1)
    )
    is_hot = col("id_hash").isin(list(find_hot_keys(duplicate_hashes, hot_rows)))
    non_hot_candidates = hashed.filter(~is_hot).join(
        duplicate_hashes, "id_hash", "left_semi"
    )
    return non_hot_candidates.unionByName(hashed.filter(is_hot))
