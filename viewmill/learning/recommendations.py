"""Recommend unseen products to each user with an item-based nearest-neighbour model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, least, lit, log1p, sequence

from viewmill.operators.joins import join_salted
from viewmill.operators.journeys import top_coviewed_products
from viewmill.operators.ordering import top_per_group, with_rank
from viewmill.operators.shaping import union_by_name
from viewmill.workspace import materialize

# Pseudo-count added to each product's co-view total to down-weight affinities with low support.
_SHRINKAGE = 5
_RANKS_PER_CHUNK = 10_000


def recommend(views: DataFrame, limit: int = 10, num_neighbours: int = 10) -> DataFrame:
    """Return the top `limit` unseen products for each user, with their `score`.

    Each viewed product adds to the scores of its `num_neighbours` nearest neighbours: the products
    most often viewed immediately before or after it. Incomplete lists are backfilled with the most
    popular products at negative scores, so a user gets fewer than `limit` rows only when no unseen
    product is left. The cost is linear in the number of distinct user-product pairs.
    """
    interactions = materialize(
        views.groupBy("user_id", "product_id").agg(count("*").alias("views"))
    )
    neighbour_scores = join_salted(
        interactions,
        _compute_affinities(views, num_neighbours),
        "product_id",
        "user_id",
    ).select(
        "user_id",
        col("other_product_id").alias("product_id"),
        (log1p("views") * col("affinity")).alias("score"),
    )
    recommendations = materialize(
        _top_unseen_candidates(neighbour_scores, interactions, limit)
    )
    users_at_limit = recommendations.filter(col("place") == limit).select("user_id")
    backfill_interactions = materialize(
        interactions.join(users_at_limit, "user_id", "left_anti")
    )
    popular_candidates = _popular_candidates(
        backfill_interactions, _rank_by_popularity(interactions), limit
    )
    backfill_candidates = popular_candidates.join(
        union_by_name([backfill_interactions, recommendations]),
        ["user_id", "product_id"],
        "left_anti",
    )
    return _top_candidates(
        union_by_name([recommendations.drop("place"), backfill_candidates]), limit
    )


def _top_unseen_candidates(
    neighbour_scores: DataFrame, interactions: DataFrame, limit: int
) -> DataFrame:
    unseen = (
        union_by_name([neighbour_scores, interactions])
        .groupBy("user_id", "product_id")
        # Round so that floating-point summation order cannot affect tie-breaking.
        .agg(F.round(F.sum("score"), 9).alias("score"), F.max("views").alias("views"))
        .filter(col("views").isNull())
    )
    return _top_candidates(unseen, limit)


def _top_candidates(candidates: DataFrame, limit: int) -> DataFrame:
    top_ranked = top_per_group(
        candidates, ["user_id"], [desc("score"), "product_id"], limit
    )
    return top_ranked.select("user_id", "place", "product_id", "score")


def _compute_affinities(views: DataFrame, num_neighbours: int) -> DataFrame:
    neighbours = top_coviewed_products(
        views, reach=1, limit=num_neighbours, min_users=1
    )
    smoothed_total = (
        F.sum("user_count").over(Window.partitionBy("product_id")) + _SHRINKAGE
    )
    return neighbours.withColumn("affinity", col("user_count") / smoothed_total)


def _popular_candidates(
    interactions: DataFrame, popularity_ranks: DataFrame, limit: int
) -> DataFrame:
    """Return the n + `limit` most popular products for each user who has viewed n products.

    This leaves `limit` candidates once viewed products are excluded. Ranks are generated in chunks
    because a crawler's list can be as long as the catalogue.
    """
    first_rank = col("first_rank")
    max_rank = col("depth")
    last_rank = least(first_rank + (_RANKS_PER_CHUNK - 1), max_rank)
    candidate_ranks = (
        interactions.groupBy("user_id")
        .agg((count("*") + limit).alias("depth"))
        .withColumn(
            "first_rank", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_CHUNK)))
        )
        .repartition("user_id", "first_rank")
        .select("user_id", explode(sequence(first_rank, last_rank)).alias("rank"))
    )
    score = (1 / (col("rank") + 1) - 1).alias("score")
    candidates = join_salted(
        materialize(candidate_ranks), popularity_ranks, "rank", "user_id"
    )
    return candidates.select("user_id", "product_id", score)


def _rank_by_popularity(interactions: DataFrame) -> DataFrame:
    viewer_counts = interactions.groupBy("product_id").agg(count("*").alias("users"))
    return with_rank(viewer_counts, "product_id", "users").drop("users")
