"""User analytics: activity, retention, sessions and crawlers. Input views must have a `user_id`.

A crawler can account for a large share of all views, so to avoid skew no step shuffles a hot user's
raw views into one task. They are pre-aggregated by day or time bucket before being combined.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lag,
    least,
    lit,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from viewmill.functions.aggregates import (
    top_label_count,
    top_label,
    global_aggregate,
    sum_where,
)
from viewmill.functions.utc import (
    HOUR,
    MINUTE,
    hour_of_day,
    micros,
    micros_between,
    period_number,
    utc_date,
)
from viewmill.operators.joins import find_hot_keys
from viewmill.operators.ordering import with_trailing_sum
from viewmill.operators.silver import filter_not_null

SESSION_GAP = 30 * MINUTE

# Users with more views than this are sessionized by time bucket.
MAX_ORDERED_VIEWS = 20_000


def daily_activity(views: DataFrame) -> DataFrame:
    """Compute daily active, new and returning user counts, and average views per user."""
    is_new = col("view_date") == col("cohort_date")
    return (
        _count_daily_user_views(views)
        .groupBy("view_date")
        .agg(
            count("*").alias("active_users"),
            count_if(is_new).alias("new_users"),
            count_if(~is_new).alias("returning_users"),
            (F.sum("views") / count("*")).alias("views_per_user"),
        )
    )


def retention(views: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of users grouped by first view date."""
    day_offset = datediff("view_date", "cohort_date").alias("day_offset")
    # The whole cohort is active on its first day, so the maximum daily count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return (
        _count_daily_user_views(views)
        .groupBy("cohort_date", day_offset)
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def profiles(views: DataFrame) -> DataFrame:
    """Compute per-user view, product and active day counts, first/last view and top category."""
    dimensions = ["product_id", "category", "view_date"]
    view_stats = (
        views.withColumn("view_date", utc_date("event_time"))
        .groupingSets(
            [["user_id", dimension] for dimension in dimensions], "user_id", *dimensions
        )
        .agg(
            count("*").alias("views"),
            F.min("event_time").alias("first_view"),
            F.max("event_time").alias("last_view"),
        )
    )
    total_views = sum_where(col("view_date").isNotNull(), "views")
    return view_stats.groupBy("user_id").agg(
        total_views.alias("event_count"),
        count("product_id").alias("product_count"),
        count("view_date").alias("active_days"),
        F.min("first_view").alias("first_view"),
        F.max("last_view").alias("last_view"),
        top_label("category", "views").alias("top_category"),
        (top_label_count("category", "views") / total_views).alias("top_share"),
    )


def sessions(
    views: DataFrame,
    gap: timedelta = SESSION_GAP,
    hot_user_views: int = MAX_ORDERED_VIEWS,
) -> DataFrame:
    """Return one row per user session, splitting sessions on inactivity longer than `gap`.

    Regular users need one shuffle. Hot users, with more than `hot_user_views` or one partition's
    share of all views, are detected eagerly. They need several shuffles, which keep their views
    distributed across tasks. The result does not depend on which users are treated as hot.
    """
    num_partitions = int(views.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    valid_views = filter_not_null(views, "user_id", "event_time").select(
        "user_id", "product_id", "event_time"
    )
    counts = valid_views.groupBy("user_id").count()
    views_per_partition = global_aggregate(counts, F.sum("count")) / num_partitions
    hot_users = find_hot_keys(counts, least(views_per_partition, lit(hot_user_views)))
    is_hot = col("user_id").isin(list(hot_users))
    # Set the partition count explicitly: these rows compress so well that AQE would over-coalesce.
    regular_views = valid_views.filter(~is_hot).repartition(num_partitions, "user_id")
    hot_views = valid_views.filter(is_hot)
    return _sessionize_views(regular_views, gap).unionByName(
        _sessionize_by_time_bucket(hot_views, gap)
    )


def _sessionize_views(views: DataFrame, gap: timedelta) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("event_time")
    within_gap = micros_between(
        lag("event_time").over(user_window), "event_time"
    ) <= micros(gap)
    product = col("product_id")
    return (
        views.withColumn("opening", when(within_gap, None).otherwise(col("event_time")))
        .withColumn("session_start", F.max("opening").over(user_window))
        .groupBy("user_id", "session_start")
        .agg(
            F.max("event_time").alias("last_view"),
            count("*").alias("event_count"),
            size(collect_set(product)).cast("long").alias("product_count"),
            F.min(when(expr("event_time = session_start"), product)).alias(
                "entry_product_id"
            ),
            F.max(struct("event_time", product))["product_id"].alias("exit_product_id"),
        )
    )


def _sessionize_by_time_bucket(views: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize views after pre-aggregating them into time buckets of length `gap`.

    A user's views in one bucket always share a session, and even a crawler has only a few dozen
    buckets a day. With so few buckets per task, a shuffle hash join avoids sorting product rows.
    """
    bucketed = views.withColumn("slot", period_number("event_time", gap))
    time_bounds = (
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    within_gap = micros_between(lag("last").over(user_window), "first") <= micros(gap)
    bucket_sessions = (
        bucketed.groupBy("user_id", "slot")
        .agg(*time_bounds)
        .withColumn("opening", when(within_gap, None).otherwise(col("first")))
        .withColumn("session_start", F.max("opening").over(user_window))
        .withColumn(
            "last_view",
            F.max("last").over(Window.partitionBy("user_id", "session_start")),
        )
        .select("user_id", "slot", "session_start", "last_view")
    )
    product = col("product_id")
    is_entry = expr("first = session_start")
    is_exit = expr("last = last_view")
    return (
        bucketed.groupBy("user_id", "slot", product)
        .agg(count("*").alias("views"), *time_bounds)
        .join(bucket_sessions.hint("shuffle_hash"), ["user_id", "slot"])
        .groupBy("user_id", "session_start", "last_view")
        .agg(
            F.sum("views").alias("event_count"),
            count_distinct(product).alias("product_count"),
            F.min(when(is_entry, product)).alias("entry_product_id"),
            F.max(when(is_exit, product)).alias("exit_product_id"),
        )
    )


def user_view_rates(views: DataFrame) -> DataFrame:
    """Compute per-user distinct views, peak views in any 60 seconds and peak daily active hours."""
    distinct_views = views.select("user_id", "product_id", "event_time").distinct()
    rolling_counts = with_trailing_sum(
        distinct_views.select("user_id", unix_micros("event_time").alias("at")),
        "burst",
        lit(1),
        keys=["user_id"],
        position="at",
        span=micros(MINUTE),
        block_size=micros(HOUR / 6),
    )
    event_time = timestamp_micros("at")
    hour_bit = call_function("shiftleft", lit(1), hour_of_day(event_time))
    return (
        rolling_counts.groupBy("user_id", utc_date(event_time))
        .agg(
            count("*").alias("views"),
            F.max("burst").alias("burst"),
            bit_count(bit_or(hour_bit)).alias("hours"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("views").alias("event_count"),
            F.max("burst").alias("peak_burst"),
            F.max("hours").alias("peak_active_hours"),
        )
    )


def suspected_crawlers(
    views: DataFrame, burst: int = 20, active_hours: int = 20
) -> DataFrame:
    """Return users who reach `burst` views in a minute or `active_hours` active hours in a day."""
    is_bursty = col("peak_burst") >= burst
    is_all_day = col("peak_active_hours") >= active_hours
    reason = (
        when(is_bursty & is_all_day, "both")
        .when(is_bursty, "burst")
        .otherwise("all_day")
    )
    return (
        user_view_rates(views)
        .filter(is_bursty | is_all_day)
        .withColumn("reason", reason)
    )


def _count_daily_user_views(views: DataFrame) -> DataFrame:
    return (
        views.groupBy("user_id", utc_date("event_time").alias("view_date"))
        .agg(count("*").alias("views"))
        .withColumn(
            "cohort_date", F.min("view_date").over(Window.partitionBy("user_id"))
        )
    )
