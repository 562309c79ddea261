"""Approximate aggregation jobs that trade a small, bounded error for much less shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewmill.operators import sketches
from viewmill.sources.atomic import overwrite_table
from viewmill.sources.inputs import read_silver, read_timed_views, read_user_views
from viewmill.workspace import resolve_job_folder


def approx_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers per hour and category."""
    return sketches.hourly_viewers(read_user_views(spark, data_dir))


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one sketch per day and category, then estimate three-day rolling reach from them."""
    daily_sketches = sketches.daily_viewer_sketches(read_user_views(spark, data_dir))
    return sketches.rolling_reach(
        overwrite_table(
            daily_sketches, f"{resolve_job_folder(spark, work_dir)}/daily_viewers"
        )
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 event-to-Kafka delay per topic and hour."""
    return sketches.delay_quantiles(read_timed_views(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products (at least 0.2% of all views), with estimated counts."""
    return sketches.heavy_products(read_silver(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience overlap (Jaccard similarity) for each pair of categories."""
    return sketches.audience_overlap(read_silver(spark, data_dir))
