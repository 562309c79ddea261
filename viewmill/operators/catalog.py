"""View metrics by category and product.

Categories are matched exactly. Null is treated as its own category, except in reports that rank
categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    desc,
    grouping,
    lag,
    lit,
    try_divide,
    when,
)

from viewmill.functions.aggregates import global_aggregate, view_count
from viewmill.functions.utc import HOUR, floor_time, shift, utc_date
from viewmill.operators.ordering import top_per_group, top_with_share
from viewmill.operators.shaping import explode_variants

# Indexed by the grouping id of a cube over (view_date, category).
_GRAINS = ["day_category", "day", "category", "all"]


def category_shares(views: DataFrame) -> DataFrame:
    """Return each category's view count and share of the total, from raw or aggregated views."""
    counts = views.groupBy("category").agg(view_count(views))
    return counts.withColumn(
        "share", col("event_count") / global_aggregate(counts, F.sum("event_count"))
    )


def top_categories_by_hour(views: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top categories per hour, with their share of that hour's views."""
    hour = floor_time("event_time", HOUR).alias("hour_start")
    counts = views.groupBy(hour, "category").agg(F.count("*").alias("event_count"))
    return top_with_share(counts, ["hour_start"], "category", "event_count", limit)


def category_growth(views: DataFrame) -> DataFrame:
    """Compute day-over-day view growth per category, for each day that has views."""
    day = col("day")
    count = col("count")
    zero = lit(0).cast("long")
    both_days = explode_variants(
        {"view_date": day, "event_count": count, "previous_count": zero},
        {"view_date": date_add(day, 1), "event_count": zero, "previous_count": count},
    )
    current = col("event_count")
    previous = col("previous_count")
    return (
        views.groupBy(utc_date("event_time").alias("day"), "category")
        .count()
        .select("category", both_days)
        .groupBy("view_date", "category")
        .agg(
            F.sum(current).alias("event_count"), F.sum(previous).alias("previous_count")
        )
        .withColumn("day_count", F.sum(current).over(Window.partitionBy("view_date")))
        .filter(col("day_count") > 0)
        .withColumn("growth", try_divide(current - previous, previous))
        .drop("day_count")
    )


def day_category_totals(views: DataFrame) -> DataFrame:
    """Count views, users and products per day and category, with subtotals and a grand total.

    Distinct counts are exact. Users and products are deduplicated per day and category first, so
    the cube expands those rows instead of the raw views.
    """
    dimensions = ["view_date", "category"]
    member_counts = (
        views.withColumn("view_date", utc_date("event_time"))
        .groupingSets(
            [[*dimensions, "user_id"], [*dimensions, "product_id"]],
            *dimensions,
            "user_id",
            "product_id",
        )
        .agg(F.count("*").alias("views"), (grouping("user_id") == 0).alias("is_user"))
        .withColumn("member", coalesce("user_id", "product_id"))
    )
    member_cols = ["is_user", "member"]
    grouping_sets = [
        [*keys, *member_cols] for keys in (dimensions, ["view_date"], ["category"], [])
    ]
    grain = lit(_GRAINS)[grouping("view_date") * 2 + grouping("category")]
    is_user = col("is_user")
    return (
        member_counts.groupingSets(grouping_sets, *dimensions, *member_cols)
        .agg(grain.alias("grain"), F.sum("views").alias("views"))
        .groupBy("grain", *dimensions)
        .agg(
            F.sum(when(is_user, col("views"))).alias("event_count"),
            F.count(when(is_user, col("member"))).alias("user_count"),
            F.count(when(~is_user, col("member"))).alias("product_count"),
        )
    )


def top_products_by_category(views: DataFrame, limit: int = 10) -> DataFrame:
    """Return each category's top products by distinct users, breaking ties by views, then id."""
    counts = views.groupBy("category", "product_id").agg(
        count_distinct("user_id").alias("user_count"), F.count("*").alias("event_count")
    )
    order = [desc("user_count"), desc("event_count"), "product_id"]
    top_products = top_per_group(counts, ["category"], order, limit)
    return top_products.select(
        "category", "place", "product_id", "user_count", "event_count"
    )


def rising_products(views: DataFrame, limit: int = 10) -> DataFrame:
    """Return the products with the largest hour-over-hour increase in views, for each hour."""
    hour = floor_time("event_time", HOUR).alias("hour_start")
    product_window = Window.partitionBy("product_id").orderBy("hour_start")
    is_consecutive = lag("hour_start").over(product_window) == shift(
        "hour_start", -HOUR
    )
    previous = when(is_consecutive, lag("event_count").over(product_window)).otherwise(
        0
    )
    gains = (
        views.groupBy(hour, "product_id")
        .agg(F.count("*").alias("event_count"))
        .withColumn("previous_count", previous)
        .withColumn("gain", col("event_count") - col("previous_count"))
        .filter(col("gain") > 0)
    )
    return top_per_group(
        gains, ["hour_start"], [desc("gain"), "product_id"], limit
    ).select(
        "hour_start", "place", "product_id", "event_count", "previous_count", "gain"
    )
