"""Reconciliation checks across the bronze, silver, gold and serving layers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    when,
    zeroifnull,
)

from viewmill.functions.aggregates import global_aggregate, sum_where
from viewmill.functions.utc import MINUTE, floor_time, from_utc_ntz, shift, utc_date
from viewmill.model import WINDOW_BOUNDS, Metric
from viewmill.operators.gold import check_keys, flatten_window, to_serving_rows
from viewmill.operators.shaping import explode_variants, union_by_name
from viewmill.operators.silver import filter_not_null
from viewmill.workspace import materialize


def event_layer_summary(bronze: DataFrame) -> DataFrame:
    """Compute the row count and latest event time of bronze and its silver subset in one scan."""
    in_silver = col("product_id").isNotNull()
    stats = bronze.agg(
        count("*").alias("bronze_rows"),
        F.max("event_time").alias("bronze_mark"),
        count_if(in_silver).alias("silver_rows"),
        F.max(when(in_silver, col("event_time"))).alias("silver_mark"),
    )
    layers = (
        {
            "layer": lit(layer),
            "row_count": col(f"{layer}_rows"),
            "event_total": col(f"{layer}_rows"),
            "high_water_mark": col(f"{layer}_mark"),
        }
        for layer in ("bronze", "silver")
    )
    return stats.select(explode_variants(*layers))


def layer_summary(df: DataFrame, layer: str) -> DataFrame:
    """Return the row count, event total and high-water mark of an event, gold or serving table."""
    event_total = F.sum("event_count") if "event_count" in df.columns else count("*")
    return df.agg(
        lit(layer).alias("layer"),
        count("*").alias("row_count"),
        event_total.alias("event_total"),
        F.max(_end_time_column(df)).alias("high_water_mark"),
    )


def date_summary(silver: DataFrame) -> DataFrame:
    """Compute statistics per `event_date` for verifying a silver table rewrite."""
    return silver.groupBy("event_date").agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("event_id_count"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.max("kafka_timestamp").alias("last_arrival"),
    )


def first_windows(gold: DataFrame, metric: Metric, limit: int = 100) -> DataFrame:
    """Return the earliest `limit` rows of a gold table, with a 1-based row number in `place`."""
    sort_columns = [*metric.key, "event_count"]
    earliest = flatten_window(gold).orderBy(sort_columns).limit(limit)
    return earliest.withColumn("place", row_number().over(Window.orderBy(sort_columns)))


def key_violations(gold: DataFrame, metric: Metric) -> DataFrame:
    """Return the gold keys that would violate the serving table's primary key constraint."""
    return filter_not_null(check_keys(flatten_window(gold), metric), "problem")


def find_gold_mismatches(minute_gold: DataFrame, category_gold: DataFrame) -> DataFrame:
    """Return windows whose per-minute count differs from the sum of their category counts."""
    gold_by_column = {"minute_total": minute_gold, "category_total": category_gold}
    return (
        union_by_name(
            flatten_window(gold).select(
                *WINDOW_BOUNDS, col("event_count").alias(column)
            )
            for column, gold in gold_by_column.items()
        )
        .groupBy(*WINDOW_BOUNDS)
        .agg(*(F.sum(column).alias(column) for column in gold_by_column))
        .filter(~col("minute_total").eqNullSafe(col("category_total")))
        .withColumn(
            "difference", zeroifnull("minute_total") - zeroifnull("category_total")
        )
    )


def serving_drift(gold: DataFrame, serving: DataFrame, metric: Metric) -> DataFrame:
    """Return the keys on which a serving table differs from gold.

    The next incremental load picks up `pending` keys. `missing`, `stale` and `extra` keys are at or
    before the high-water mark and require a full refresh.
    """
    expected = (
        filter_not_null(to_serving_rows(gold), *metric.key)
        .groupBy(*metric.key)
        .agg(F.max("event_count").alias("gold_count"), lit(True).alias("in_gold"))
    )
    actual = serving.select(
        *metric.key,
        col("event_count").alias("served_count"),
        lit(True).alias("is_served"),
    )
    in_loaded_range = col("window_end") <= global_aggregate(
        serving, F.max("window_end")
    )
    status = (
        when(col("in_gold").isNull(), "extra")
        .when(
            col("is_served").isNull(),
            when(in_loaded_range, "missing").otherwise("pending"),
        )
        .when(~col("served_count").eqNullSafe(col("gold_count")), "stale")
    )
    compared = expected.join(actual, list(metric.key), "full").select(
        *metric.key, status.alias("status"), "gold_count", "served_count"
    )
    return filter_not_null(compared, "status")


def summarize_message_outcomes(
    bronze: DataFrame, delay: timedelta = MINUTE
) -> DataFrame:
    """Count bronze rows by pipeline outcome, per topic and arrival date.

    Silver filters out rows without a product. Gold excludes rows without an event time and does
    not emit a one-minute window until the watermark closes it.
    """
    in_silver = col("in_silver")
    minute = col("minute")
    minute_counts = materialize(
        bronze.groupBy(
            "topic",
            utc_date("kafka_timestamp").alias("arrival_date"),
            col("product_id").isNotNull().alias("in_silver"),
            floor_time("event_time", MINUTE).alias("minute"),
        ).agg(count("*").alias("count"), F.max("event_time").alias("newest"))
    )
    watermark = global_aggregate(
        minute_counts.filter(in_silver), shift(F.max("newest"), -delay)
    )
    is_closed = col("closed")
    return (
        minute_counts.withColumn("closed", shift(minute, MINUTE) <= watermark)
        .groupBy("topic", "arrival_date")
        .agg(
            F.sum("count").alias("message_count"),
            sum_where(~in_silver, "count").alias("filtered_count"),
            sum_where(in_silver & minute.isNull(), "count").alias("timeless_count"),
            sum_where(in_silver & ~is_closed, "count").alias("withheld_count"),
            sum_where(in_silver & is_closed, "count").alias("gold_count"),
        )
    )


def _end_time_column(df: DataFrame) -> Column:
    if "time_window" in df.columns:
        return col("time_window.end_time")
    if "window_end" in df.columns:
        return from_utc_ntz(col("window_end"))
    return col("event_time")
