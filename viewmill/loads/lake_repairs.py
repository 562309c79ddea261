"""Repair tables written by long-running streams. Stop a table's stream before repairing it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, when

from viewmill.files import StoragePath
from viewmill.layouts import fetch_registered_layouts
from viewmill.loads.maintenance import recompute_affected_hours
from viewmill.model import BRONZE, LOG_PARTITION, Metric
from viewmill.operators.gold import count_views
from viewmill.operators.joins import join_lookup
from viewmill.operators.messages import route_by_writer_schema
from viewmill.operators.offsets import last_offsets, find_missing_messages
from viewmill.operators.shaping import union_by_name
from viewmill.sources.atomic import AtomicTable
from viewmill.streaming.medallion import OPEN_WINDOWS, Medallion
from viewmill.streaming.sinks import get_last_written_watermark
from viewmill.workspace import materialize


def rebuild_gold(
    lake: Medallion, metric: Metric, arrived_since: Column | None = None
) -> DataFrame:
    """Recompute the stream's closed windows from the silver table, including late views.

    If `arrived_since` is given, only hours with views that arrived at or after it are recomputed.
    The stream keeps its open windows and resumes without writing duplicates. Returns the windows
    whose count changed, with the difference as `restored_count`.
    """
    gold = lake.gold[metric].table
    silver = lake.silver.table.read()
    if arrived_since is None:
        counts = count_views(silver, metric)
    else:
        recomputed = materialize(
            recompute_affected_hours(silver, metric, arrived_since)
        )
        counts = (
            gold.read()
            .join(recomputed, "time_window", "left_anti")
            .unionByName(recomputed)
        )
    counts = materialize(counts.filter(_is_closed(lake, metric)))
    negated = read_closed_windows(lake, metric).withColumn(
        "event_count", -col("event_count")
    )
    count_deltas = materialize(
        counts.unionByName(negated)
        .groupBy("time_window", *metric.dimensions)
        .agg(F.sum("event_count").alias("restored_count"))
        .filter(col("restored_count") != 0)
    )
    gold.replace(counts)
    return count_deltas


def rebuild_gold_with_open_windows(
    lake: Medallion, metric: Metric, silver: DataFrame
) -> None:
    """Overwrite a Parquet gold table with counts computed from all of `silver`.

    Open windows are provisional and only kept until the stream's next write, to avoid duplicates.
    """
    part = when(_is_closed(lake, metric), "rebuilt").otherwise(OPEN_WINDOWS)
    lake.gold[metric].table.replace(count_views(silver, metric), part=part)


def read_closed_windows(lake: Medallion, metric: Metric) -> DataFrame:
    """Read the gold rows whose counts are final and safe to load into a serving table."""
    gold = lake.gold[metric].table
    if not isinstance(gold, AtomicTable):
        return gold.read()
    return gold.read(part for part in gold.parts() if part != OPEN_WINDOWS)


def backfill_gaps(lake: Medallion, messages: DataFrame) -> None:
    """Ingest the `messages` that fill offset gaps in bronze, leaving newer ones to the stream."""
    ingested = union_by_name([lake.bronze.table.read(), lake.undecoded.read()])
    max_offsets = materialize(last_offsets(ingested))
    joined = join_lookup(messages, max_offsets, LOG_PARTITION, spread_by="kafka_offset")
    candidates = joined.filter(col("kafka_offset") < col("last_offset")).select(
        messages.columns
    )
    lake.ingest(find_missing_messages(candidates, ingested))


def recover_undecoded(lake: Medallion) -> None:
    """Idempotently replay into bronze messages that arrived before their schema was registered."""
    if lake.registry is None:
        raise ValueError("recovery needs the lake's schema registry")
    registry = lake.registry.read()
    pending = lake.undecoded.read().filter(col("reason") == "unknown_schema")
    recoverable = pending.join(registry, "schema_id", "left_semi").drop(
        "reason", "schema_id"
    )
    missing = find_missing_messages(recoverable, lake.bronze.table.read())
    routed = route_by_writer_schema(
        missing, fetch_registered_layouts(registry, recoverable)
    )
    lake.bronze.table.append(routed.filter("reason IS NULL").select(BRONZE.names))


def _is_closed(lake: Medallion, metric: Metric) -> Column:
    gold = lake.gold[metric]
    checkpoint = StoragePath(gold.table.spark, gold.checkpoint)
    watermark = get_last_written_watermark(checkpoint, gold.table.has_applied)
    return col("time_window.end_time") <= timestamp_millis(lit(watermark).cast("long"))
