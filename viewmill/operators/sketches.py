"""Approximate aggregations using mergeable, bounded-size sketches.

Each task pre-aggregates its views into sketches and only those are shuffled, so large groups do
not cause skew.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unix_date,
)

from viewmill.functions.utc import HOUR, floor_time, micros_between, utc_date
from viewmill.operators.silver import filter_not_null

# 2^13 HyperLogLog registers take at most 8 KB and have a standard error of about 1.1%.
HLL_LG_REGISTERS = 13
# 2^14 retained hashes keep the standard error of an overlap estimate below 0.005.
THETA_LG_ENTRIES = 14
# A KLL sketch of this size has a normalized rank error of at most about 1/3000.
QUANTILE_SKETCH_SIZE = 8_192
DELAY_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
# With this many counters, a product's count is off by at most 0.022% of all views.
HEAVY_HITTER_COUNTERS = 10_000

_MERGE_BUCKETS = 256


def hourly_viewers(views: DataFrame) -> DataFrame:
    """Return exact view counts and estimated distinct viewers per hour and category."""
    return views.groupBy(
        floor_time("event_time", HOUR).alias("hour_start"), "category"
    ).agg(
        count("*").alias("event_count"),
        hll_sketch_estimate(_viewer_sketch()).alias("viewer_estimate"),
    )


def daily_viewer_sketches(views: DataFrame) -> DataFrame:
    """Build view counts and HLL viewer sketches per day and category, mergeable across days."""
    return views.groupBy(utc_date("event_time").alias("view_date"), "category").agg(
        count("*").alias("event_count"), _viewer_sketch().alias("viewers")
    )


def rolling_reach(daily_sketches: DataFrame, days: int = 3) -> DataFrame:
    """Count views and estimate distinct viewers per category over the trailing `days` days."""
    window = (
        Window.partitionBy("category")
        .orderBy(unix_date("view_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily_sketches.select(
        "view_date",
        "category",
        F.sum("event_count").over(window).alias("event_count"),
        hll_sketch_estimate(hll_union_agg("viewers").over(window)).alias(
            "reach_estimate"
        ),
    )


def delay_quantiles(views: DataFrame) -> DataFrame:
    """Return approximate quantiles and the max of event-to-Kafka delay by topic and arrival hour."""
    delay_us = micros_between("event_time", "kafka_timestamp")
    sketch = kll_sketch_agg_bigint(delay_us, QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(
        sketch, lit(list(DELAY_QUANTILES.values()))
    )
    return views.groupBy(
        "topic", floor_time("kafka_timestamp", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("event_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)),
        F.max(delay_us).alias("max_delay_us"),
    )


def heavy_products(views: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find products with at least `min_share` of all views, possibly including some just below.

    The frequent-items sketch never underestimates, so there are no false negatives. Partial
    sketches are merged in two stages so that no single task receives all of them.
    """
    max_candidates = int(2 / min_share)
    num_counters = max(HEAVY_HITTER_COUNTERS, 10 * max_candidates)
    partial_sketches = (
        views.select(
            "product_id", (spark_partition_id() % _MERGE_BUCKETS).alias("lane")
        )
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {num_counters})").alias(
                "sketch"
            ),
            count("*").alias("views"),
        )
    )
    merge_expr = f"approx_top_k_combine(sketch, {num_counters})"
    return (
        # Grouping by a constant skips empty partitions, on which the merge function fails.
        partial_sketches.groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_estimate({merge_expr}, {max_candidates})").alias(
                "leaders"
            ),
            F.sum("views").alias("total_events"),
        )
        .select(inline("leaders").alias("product_id", "count_estimate"), "total_events")
        .filter(col("count_estimate") / col("total_events") >= min_share)
    )


def audience_overlap(views: DataFrame, categories_per_tile: int = 100) -> DataFrame:
    """Estimate the Jaccard similarity of the viewer sets of each pair of categories.

    Compares one theta sketch per category rather than individual users or views. The comparison
    matrix is partitioned into tiles by hashing both category names. Each tile has about
    `categories_per_tile` categories per side, and the number of tasks equals the number of tiles.
    """
    num_categories = views.agg(approx_count_distinct("category")).first()[0]
    tiles_per_side = max(ceil(num_categories / categories_per_tile), 1)
    audiences = (
        filter_not_null(views, "user_id", "category")
        .groupBy("category")
        .agg(theta_sketch_agg("user_id", THETA_LG_ENTRIES).alias("audience"))
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        tiled = audiences.select(
            col("category").alias(f"category_{suffix}"),
            col("audience").alias(f"audience_{suffix}"),
            pmod(F.hash("category"), lit(tiles_per_side)).alias(f"tile_{suffix}"),
            explode(sequence(lit(0), lit(tiles_per_side - 1))).alias(
                f"tile_{other_suffix}"
            ),
        )
        return tiled.repartition(tiles_per_side**2, "tile_a", "tile_b")

    union = theta_union("audience_a", "audience_b", THETA_LG_ENTRIES)
    # Restrict the intersection to the union's sample so that the two sampling errors cancel out.
    intersection = theta_intersection(
        theta_intersection("audience_a", "audience_b"), union
    )
    jaccard = theta_sketch_estimate(intersection) / theta_sketch_estimate(union)
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("shuffle_hash"), ["tile_a", "tile_b"])
        .filter(col("category_a") < col("category_b"))
        .select("category_a", "category_b", jaccard.alias("overlap_estimate"))
    )


def _viewer_sketch() -> Column:
    return hll_sketch_agg("user_id", HLL_LG_REGISTERS)
