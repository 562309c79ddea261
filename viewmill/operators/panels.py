"""Dashboard panels computed from per-minute counts, without scanning raw view events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from viewmill.functions.aggregates import global_aggregate
from viewmill.functions.utc import MINUTE, floor_time, period_start
from viewmill.operators.shaping import union_by_name
from viewmill.operators.silver import filter_not_null
from viewmill.operators.traffic import GRAINS, minute_counts


def dashboard_panels(per_minute: DataFrame, per_category: DataFrame) -> DataFrame:
    """Return one row per panel data point from the gold or serving tables of both metrics.

    `hour`, `day`, `peak_minute` and `total` count all views. `category` and `top_category` count
    views with a non-null category and report each category's `share` of those. Ties go to the
    earliest minute or the category that sorts first.
    """
    minute_start = period_start(col("minute"), MINUTE)
    minutes = minute_counts(per_minute).withColumn("period_start", minute_start)
    categories = _totals(
        filter_not_null(minute_counts(per_category, "category"), "category"), "category"
    )
    share = col("event_count") / global_aggregate(categories, F.sum("event_count"))
    categories = categories.withColumn("share", share)
    peak_minute = minutes.orderBy(desc("event_count"), "minute").limit(1)
    panels = {
        **{
            grain: _totals(
                minutes, floor_time("period_start", duration).alias("period_start")
            )
            for grain, duration in GRAINS.items()
        },
        "peak_minute": _totals(peak_minute, "period_start"),
        "total": _totals(minutes).filter(col("active_minutes") > 0),
        "category": categories,
        "top_category": categories.orderBy(desc("event_count"), "category").limit(1),
    }
    mean = (col("event_count") / col("active_minutes")).alias("mean_per_minute")
    return union_by_name(
        df.withColumn("panel", lit(name)) for name, df in panels.items()
    ).select(
        "panel",
        "period_start",
        "category",
        "event_count",
        "active_minutes",
        mean,
        "share",
    )


def _totals(per_minute: DataFrame, *keys: Column | str) -> DataFrame:
    return per_minute.groupBy(*keys).agg(
        F.sum("event_count").alias("event_count"), count("*").alias("active_minutes")
    )
