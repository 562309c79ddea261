"""Load gold data into the keyed serving tables that dashboards read."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, unix_micros
from pyspark.sql.types import StringType

from viewmill.files import StoragePath
from viewmill.functions.utc import from_utc_ntz
from viewmill.model import LOG_PARTITION, Metric, build_schema
from viewmill.operators.gold import (
    check_keys,
    count_views,
    filter_new_windows,
    to_serving_rows,
)
from viewmill.operators.joins import join_null_safe
from viewmill.operators.offsets import exclude_seen_offsets, build_offset_bitmaps
from viewmill.operators.silver import filter_not_null
from viewmill.sources.atomic import AtomicTable, LoadId
from viewmill.sources.jdbc import Database, JdbcTable
from viewmill.workspace import materialize

logger = logging.getLogger(__name__)

# Every load reads its table for the high-water mark, so small appends are compacted periodically.
_MAX_PARTS = 32


@dataclass(frozen=True)
class ServingTarget:
    """A metric's serving table, its table of primary key violations, and its increment log."""

    metric: Metric
    table: AtomicTable | JdbcTable
    rejected: AtomicTable
    top_ups: StoragePath


def serving_target(
    spark: SparkSession, root: str, metric: Metric, database: Database | None = None
) -> ServingTarget:
    """Build the serving target for `metric`, in `database` if given, else as files under `root`."""
    schema = metric.serving_schema
    if database:
        table = JdbcTable(spark, database, metric.name, schema, metric.key)
    else:
        path = f"{root}/serving/{metric.name}"
        table = AtomicTable(spark, path, schema, max_parts=_MAX_PARTS)
    rejected_schema = build_schema(schema, problem=StringType())
    rejected = AtomicTable(spark, f"{root}/rejected/{metric.name}", rejected_schema)
    return ServingTarget(
        metric, table, rejected, StoragePath(spark, f"{root}/top_ups/{metric.name}")
    )


def high_water_mark(target: ServingTarget) -> int | None:
    """Return the latest loaded `window_end` in epoch microseconds, or None for an empty table."""
    max_window_end = target.table.maximum("window_end")
    return max_window_end.select(unix_micros(from_utc_ntz(col("window_end")))).first()[
        0
    ]


def full_refresh(gold: DataFrame, target: ServingTarget) -> int:
    """Overwrite the serving table with `gold`, and return the new row count."""
    valid, rejected = _split_by_key_validity(gold, target.metric)
    target.table.create_if_absent()
    target.rejected.replace(rejected)
    target.table.replace(valid)
    row_count = target.table.count()
    logger.info("%s holds %d rows after its refresh", target.metric.name, row_count)
    return row_count


def incremental_load(gold: DataFrame, target: ServingTarget) -> int:
    """Append the gold windows past the high-water mark, and return the number of rows added.

    The append is atomic, so the high-water mark never skips unwritten rows and reruns are
    idempotent. Only pass closed windows: a window is never updated once it has been loaded.
    """
    target.table.create_if_absent()
    valid, rejected = _split_by_key_validity(
        filter_new_windows(gold, high_water_mark(target)), target.metric
    )
    if target.rejected.exists():
        rejected = rejected.exceptAll(target.rejected.read())
    target.rejected.append(rejected)
    rows_added = target.table.append(valid)
    logger.info("%s gained %d rows", target.metric.name, rows_added)
    return rows_added


def upsert_new_view_counts(silver: DataFrame, target: ServingTarget) -> None:
    """Upsert counts of unprocessed views, incrementing existing windows and inserting new ones.

    Views are identified by topic, partition and offset, regardless of file location. Each
    increment's offsets and counts are persisted before the table is updated, and the table tracks
    the last increment applied. If a call fails between the two steps, the next call completes it.
    """
    spark = silver.sparkSession
    increments = target.top_ups.names()
    target.table.create_if_absent()
    if increments:
        _apply_increment(target, len(increments) - 1)
        paths = [f"{target.top_ups.uri}/{name}/positions" for name in increments]
        grouped_bitmaps = spark.read.parquet(*paths).groupBy(*LOG_PARTITION, "word")
        silver = exclude_seen_offsets(
            silver, grouped_bitmaps.agg(bit_or("bits").alias("bits"))
        )

    staging_dir = target.top_ups.new_folder("_")
    if materialize(build_offset_bitmaps(silver), staging_dir / "positions").isEmpty():
        staging_dir.remove()
        return
    counts = filter_not_null(
        to_serving_rows(count_views(silver, target.metric)), *target.metric.key
    )
    materialize(counts, staging_dir / "counts")
    staging_dir.move_to(target.top_ups / str(len(increments)))
    _apply_increment(target, len(increments))


def _apply_increment(target: ServingTarget, increment_id: int) -> None:
    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*target.metric.key).agg(
            F.sum("event_count").alias("event_count")
        )

    reader = target.table.spark.read.schema(target.metric.serving_schema)
    counts = reader.parquet(f"{target.top_ups.uri}/{increment_id}/counts")
    target.table.merge(counts, sum_counts, LoadId("top_ups", increment_id))


def _split_by_key_validity(
    gold: DataFrame, metric: Metric
) -> tuple[DataFrame, DataFrame]:
    """Split gold into valid rows, deduplicated by key, and rows that violate the primary key."""
    serving_rows = to_serving_rows(gold)
    keys = check_keys(serving_rows, metric)
    is_valid = col("problem").isNull() | (col("problem") == "repeat")
    valid = keys.filter(is_valid).select(
        *metric.key, col("max_count").alias("event_count")
    )
    invalid_keys = keys.filter(~is_valid).select(*metric.key, "problem")
    return valid, join_null_safe(serving_rows, invalid_keys, metric.key)
