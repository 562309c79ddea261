"""Table maintenance: backfill gaps in bronze and recompute gold after late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit
from pyspark.sql.types import BooleanType, StringType

from viewmill.functions.utc import (
    HOUR,
    hour_of_day,
    period_number,
    period_start,
    utc_date,
)
from viewmill.model import BRONZE, CATEGORY_METRICS, Metric, build_schema
from viewmill.operators.gold import count_views
from viewmill.operators.messages import decode_to_bronze
from viewmill.operators.offsets import find_missing_messages
from viewmill.sources.atomic import AtomicTable, overwrite_table, overwrite_partitions
from viewmill.sources.tables import Table

BACKFILLED_BRONZE = build_schema(BRONZE, backfilled=BooleanType())
REPAIRABLE_GOLD = build_schema(
    CATEGORY_METRICS.gold_schema, rewritten=BooleanType(), event_hour=StringType()
)


def backfill_bronze(messages: DataFrame, bronze: AtomicTable) -> int:
    """Append messages whose offsets are missing from `bronze`, and return the number added."""
    missing = find_missing_messages(messages, bronze.read())
    return bronze.append(decode_to_bronze(missing).withColumn("backfilled", lit(True)))


def repairable_gold(spark: SparkSession, root: str) -> Table:
    """Return a category gold table partitioned by hour, so single hours can be overwritten."""
    return Table(spark, f"{root}/gold_by_hour", REPAIRABLE_GOLD)


def build_repairable_gold(views: DataFrame, gold: Table) -> None:
    """Overwrite a `repairable_gold` table with counts computed from `views`."""
    overwrite_table(
        _with_repair_columns(count_views(views, CATEGORY_METRICS), rewritten=False),
        gold.path,
        "event_hour",
    )


def repair_late_hours(views: DataFrame, gold: Table, arrived_since: Column) -> None:
    """Overwrite only the partitions of a `repairable_gold` table affected by late arrivals."""
    counts = recompute_affected_hours(views, CATEGORY_METRICS, arrived_since)
    overwrite_partitions(
        _with_repair_columns(counts, rewritten=True), gold.path, "event_hour"
    )


def recompute_affected_hours(
    views: DataFrame, metric: Metric, arrived_since: Column
) -> DataFrame:
    """Recompute gold rows for each hour with a view that arrived at or after `arrived_since`.

    Affected hours are recomputed in full rather than incremented, so reruns are idempotent.
    Views before the earliest affected hour are filtered out at the scan.
    """
    affected_hours = (
        views.filter(col("kafka_timestamp") >= arrived_since)
        .select(period_number("event_time", HOUR).alias("hour"))
        .distinct()
    )
    earliest_hour = affected_hours.agg(F.min("hour")).first()[0]
    recent_views = views.filter(
        col("event_time") >= period_start(lit(earliest_hour), HOUR)
    )
    in_affected_hour = period_number("time_window.start_time", HOUR) == col("hour")
    return count_views(recent_views, metric).join(
        affected_hours, in_affected_hour, "left_semi"
    )


def _with_repair_columns(counts: DataFrame, rewritten: bool) -> DataFrame:
    start = col("time_window.start_time")
    event_hour = format_string(
        "%sT%02d", utc_date(start).cast("string"), hour_of_day(start)
    )
    return counts.withColumns({"rewritten": lit(rewritten), "event_hour": event_hour})
