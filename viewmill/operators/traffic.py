"""Traffic time series. Each report scans the views once and aggregates to per-minute counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from viewmill.functions.aggregates import (
    top_label_count,
    top_label,
    global_aggregate,
    sum_where,
    view_count,
)
from viewmill.functions.utc import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    from_utc_ntz,
    period_number,
    period_start,
)
from viewmill.operators.ordering import with_preceding_max, with_trailing_sum
from viewmill.operators.shaping import explode_variants

MINUTES_PER_DAY = DAY // MINUTE
GRAINS = {"hour": HOUR, "day": DAY}


def minute_counts(views: DataFrame, *dimensions: str) -> DataFrame:
    """Count views by `dimensions` and `minute` (minutes since the epoch).

    `views` can hold individual events or pre-aggregated counts from a gold or serving table.
    """
    if "window_start" in views.columns:
        time_col = from_utc_ntz(col("window_start"))
    else:
        time_col = (
            "time_window.start_time" if "time_window" in views.columns else "event_time"
        )
    minute = period_number(time_col, MINUTE).alias("minute")
    return views.groupBy(minute, *dimensions).agg(view_count(views))


def time_series(views: DataFrame) -> DataFrame:
    """Return view counts, active minutes and peak views per minute at hourly and daily grain."""
    periods = (
        {"grain": lit(grain), "period_start": floor_time(_minute_start(), duration)}
        for grain, duration in GRAINS.items()
    )
    return (
        minute_counts(views)
        .select("event_count", explode_variants(*periods))
        .groupBy("grain", "period_start")
        .agg(*minute_rollup_aggs())
    )


def minute_rollup_aggs() -> list[Column]:
    """Return the aggregate expressions that roll per-minute counts up to a coarser grain."""
    return [
        F.sum("event_count").alias("event_count"),
        F.count("*").alias("active_minutes"),
        F.max("event_count").alias("peak_minute_count"),
    ]


def headline_figures(views: DataFrame) -> DataFrame:
    """Return one KPI row: total views, active minutes, per-minute mean and peak, top category."""
    subtotals = (
        minute_counts(views, "category")
        .groupingSets([["minute"], ["category"]], "minute", "category")
        .agg(F.sum("event_count").alias("views"))
    )
    total = sum_where(col("minute").isNotNull(), "views")
    return subtotals.agg(
        total.alias("total_events"),
        F.count("minute").alias("active_minutes"),
        try_divide(total, F.count("minute")).alias("mean_per_minute"),
        top_label_count("minute", "views").alias("peak_per_minute"),
        period_start(top_label("minute", "views"), MINUTE).alias("peak_minute"),
        top_label("category", "views").alias("top_category"),
        top_label_count("category", "views").alias("top_category_events"),
    )


def fill_missing_minutes(
    views: DataFrame, smoothing_window: timedelta = 15 * MINUTE
) -> DataFrame:
    """Zero-fill missing minutes on days with views, adding a moving mean and daily running total."""
    counts = minute_counts(views)
    day_start = col("minute") - pmod("minute", lit(MINUTES_PER_DAY))
    day_minutes = sequence("midnight", col("midnight") + (MINUTES_PER_DAY - 1))
    series = (
        counts.groupBy(day_start.alias("midnight"))
        .agg(F.sum("event_count").alias("day_count"))
        .filter(col("day_count") > 0)
        .select(explode(day_minutes).alias("minute"))
        .unionByName(counts, allowMissingColumns=True)
        .groupBy("minute")
        .agg(zeroifnull(F.sum("event_count")).alias("event_count"))
    )
    span = smoothing_window // MINUTE
    daily_window = Window.partitionBy(day_start).orderBy("minute")
    return _with_recent_views(series, span).select(
        _minute_start().alias("minute_start"),
        "event_count",
        (col("recent_views") / span).alias("moving_mean"),
        F.sum("event_count").over(daily_window).alias("day_running_total"),
    )


def detect_outages(views: DataFrame, min_duration: timedelta = 5 * MINUTE) -> DataFrame:
    """Find gaps with no views that last at least `min_duration` between two active minutes."""
    with_previous = with_preceding_max(
        minute_counts(views),
        "before",
        struct("minute", "event_count"),
        keys=[],
        position="minute",
        block_size=MINUTES_PER_DAY,
    )
    gap_start = col("before.minute") + 1
    gaps = with_previous.select(
        period_start(gap_start, MINUTE).alias("outage_start"),
        _minute_start().alias("outage_end"),
        (col("minute") - gap_start).alias("silent_minutes"),
        col("before.event_count").alias("count_before"),
        col("event_count").alias("count_after"),
    )
    return gaps.filter(col("silent_minutes") >= min_duration // MINUTE)


def detect_spikes(
    views: DataFrame, lookback: timedelta = HOUR, factor: int = 3, min_views: int = 10
) -> DataFrame:
    """Find minutes whose view count exceeds `factor` times the mean of the preceding `lookback`.

    Minutes with an incomplete lookback window or fewer than `min_views` views are skipped.
    """
    per_minute = (
        minute_counts(views, "category")
        .groupBy("minute")
        .agg(
            F.sum("event_count").alias("event_count"),
            top_label("category", "event_count").alias("top_category"),
        )
    )
    span = lookback // MINUTE
    count = col("event_count")
    lookback_total = col("recent_views") - count
    first_active_minute = global_aggregate(
        per_minute, F.min(when(count > 0, col("minute")))
    )
    return (
        _with_recent_views(per_minute, span + 1)
        .filter((count >= min_views) & (count * span > lookback_total * factor))
        .filter(col("minute") >= first_active_minute + span)
        .select(
            _minute_start().alias("minute_start"),
            "event_count",
            (lookback_total / span).alias("baseline"),
            "top_category",
        )
    )


def _minute_start() -> Column:
    return period_start(col("minute"), MINUTE)


def _with_recent_views(per_minute: DataFrame, span: int) -> DataFrame:
    return with_trailing_sum(
        per_minute,
        "recent_views",
        col("event_count"),
        keys=[],
        position="minute",
        span=span,
        block_size=max(span, MINUTES_PER_DAY),
    )
