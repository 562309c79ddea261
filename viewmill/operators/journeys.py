"""User journey analysis based on transitions between views."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lag,
    lead,
    when,
)

from viewmill.functions.utc import SECOND, floor_time, micros, micros_between
from viewmill.operators.audience import SESSION_GAP
from viewmill.operators.joins import find_hot_keys
from viewmill.operators.ordering import top_per_group
from viewmill.operators.shaping import (
    explode_both_directions,
    union_by_name,
    unordered_pair,
)
from viewmill.operators.silver import filter_not_null

# Users with more views than this are also partitioned by time slice to limit skew.
HOT_USER_VIEWS = 20_000
TIME_SLICE = 10 * SECOND


def view_transitions(
    views: DataFrame,
    label_col: str,
    reach: int = 1,
    max_gap: timedelta = SESSION_GAP,
    hot_user_views: int = HOT_USER_VIEWS,
    time_slice: timedelta = TIME_SLICE,
) -> DataFrame:
    """Return each user's transitions between views, as `source` and `target` values of `label_col`.

    A user's distinct views are ordered by time, product and `label_col`. Each is paired with up to
    `reach` preceding views within `max_gap`, so the output size is linear in the input size.

    Regular users need one shuffle. A hot user's views are partitioned into time slices, and
    transitions are computed within each slice. A transition across slices can only involve the
    first or last `reach` views of each, so a second pass orders just those boundary views per user.
    The result is independent of `hot_user_views` and `time_slice`.
    """
    order = list(dict.fromkeys(["event_time", "product_id", label_col]))
    user_window = Window.partitionBy("user_id").orderBy(order)
    slice_window = Window.partitionBy("user_id", "slice_start").orderBy(order)

    def find_sources(
        df: DataFrame, window: WindowSpec, cutoff: Column | None = None
    ) -> DataFrame:
        sources = []
        for offset in range(1, reach + 1):
            source_time = lag("event_time", offset).over(window)
            is_transition = micros_between(source_time, "event_time") <= micros(max_gap)
            if cutoff is not None:
                is_transition &= source_time < cutoff
            sources.append(when(is_transition, lag(label_col, offset).over(window)))
        return df.select("user_id", array(sources).alias("sources"), label_col)

    valid_views = filter_not_null(views, "user_id", *order).select("user_id", *order)
    hot_users = find_hot_keys(valid_views.groupBy("user_id").count(), hot_user_views)
    is_hot = col("user_id").isin(list(hot_users))
    regular_views = valid_views.filter(~is_hot).repartition("user_id").distinct()
    slice_start = floor_time("event_time", time_slice)
    hot_views = (
        valid_views.filter(is_hot).distinct().withColumn("slice_start", slice_start)
    )
    lag_time, lead_time = (
        offset_fn("event_time", reach).over(slice_window) for offset_fn in (lag, lead)
    )
    boundary_views = hot_views.withColumn(
        "at_rim", lag_time.isNull() | lead_time.isNull()
    ).filter("at_rim")
    partial_results = (
        find_sources(regular_views, user_window),
        find_sources(hot_views, slice_window),
        find_sources(boundary_views, user_window, cutoff=col("slice_start")),
    )
    transitions = union_by_name(partial_results).select(
        "user_id", explode("sources").alias("source"), col(label_col).alias("target")
    )
    return filter_not_null(transitions, "source")


def category_transitions(views: DataFrame) -> DataFrame:
    """Compute count, users and probability per category transition, including self-transitions."""
    outgoing_total = F.sum("step_count").over(Window.partitionBy("from_category"))
    return (
        view_transitions(views, "category")
        .groupBy(
            col("source").alias("from_category"), col("target").alias("to_category")
        )
        .agg(
            count("*").alias("step_count"),
            count_distinct("user_id").alias("user_count"),
        )
        .withColumn("probability", col("step_count") / outgoing_total)
    )


def product_transitions(views: DataFrame, reach: int = 1) -> DataFrame:
    """Return the `view_transitions` between products, excluding self-transitions."""
    return view_transitions(views, "product_id", reach).filter(
        col("source") != col("target")
    )


def top_coviewed_products(
    views: DataFrame, reach: int = 3, limit: int = 5, min_users: int = 2
) -> DataFrame:
    """Return each product's top co-viewed products (within `reach` views) by distinct users."""
    pairs = (
        product_transitions(views, reach)
        .groupBy(*unordered_pair("source", "target"))
        .agg(count_distinct("user_id").alias("user_count"))
        .filter(col("user_count") >= min_users)
        .select(explode_both_directions("product_id", "other_product_id"), "user_count")
    )
    top_pairs = top_per_group(
        pairs, ["product_id"], [desc("user_count"), "other_product_id"], limit
    )
    return top_pairs.select("product_id", "place", "other_product_id", "user_count")
