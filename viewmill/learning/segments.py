"""Segment users by their distribution of views across categories, using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
)

from viewmill.operators.joins import join_lookup
from viewmill.operators.ordering import with_rank
from viewmill.operators.silver import filter_not_null
from viewmill.session import run_concurrently
from viewmill.workspace import materialize, create_scratch_folder

# K-means can reach a local optimum that merges two clusters, so keep the best of several runs.
_NUM_INITIALISATIONS = 5


def segment_users(views: DataFrame, num_segments: int = 8, seed: int = 1) -> DataFrame:
    """Return each user's `segment` and squared `distance` from its centroid.

    The features are each category's share of the user's views. They are stored as sparse vectors,
    so the cost per user depends only on the number of categories they have viewed.
    """
    user_view_count = F.sum("count").over(Window.partitionBy("user_id"))
    category_shares = materialize(
        filter_not_null(views, "user_id", "category")
        .groupBy("user_id", "category")
        .count()
        .withColumn("event_count", user_view_count)
        .select(
            "user_id", "event_count", "category", expr("count / event_count AS share")
        )
    )
    segmented_shares = materialize(
        category_shares.join(_cluster(category_shares, num_segments, seed), "user_id")
    )
    return _compute_centroid_distances(segmented_shares)


def _cluster(category_shares: DataFrame, num_segments: int, seed: int) -> DataFrame:
    category_index = materialize(
        with_rank(category_shares.select("category").distinct(), "category")
    )
    if not (num_categories := category_index.count()):
        return category_shares.select("user_id", lit(0).alias("segment"))
    entry = struct((col("rank") - 1).cast("int").alias("axis"), "share")
    entries = sort_array(collect_list(entry))
    # No built-in function creates a sparse vector, so build its Parquet representation instead.
    vector_struct = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(num_categories).alias("size"),
        entries["axis"].alias("indices"),
        entries["share"].alias("values"),
    )
    scratch_uri = create_scratch_folder(category_shares.sparkSession).uri
    indexed_shares = join_lookup(
        category_shares, category_index, ["category"], spread_by="user_id"
    )
    indexed_shares.groupBy("user_id").agg(
        vector_struct.alias("features")
    ).write.parquet(scratch_uri)
    schema = category_shares.select("user_id").schema.add("features", VectorUDT())
    user_vectors = category_shares.sparkSession.read.schema(schema).parquet(scratch_uri)

    def fit(seed_offset: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed + seed_offset, predictionCol="segment"
        ).fit(user_vectors)

    models = run_concurrently(
        category_shares.sparkSession, fit, range(_NUM_INITIALISATIONS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(user_vectors).select("user_id", "segment")


def _compute_centroid_distances(segmented_shares: DataFrame) -> DataFrame:
    """Compute each user's squared distance from their segment's centroid.

    Expands |shares - centroid|^2 so that only the categories a user has viewed need to be joined.
    """
    share = col("share")
    mean = col("mean")
    segment_window = Window.partitionBy("segment")
    # A user's shares sum to 1, so a segment's shares sum to its user count.
    centroids = materialize(
        segmented_shares.groupBy("segment", "category")
        .agg(F.sum(share).alias("share"))
        .withColumn("mean", share / F.round(F.sum(share).over(segment_window)))
        .select(
            "segment",
            "category",
            mean,
            F.sum(mean * mean).over(segment_window).alias("mean_norm"),
        )
    )
    squared_distance = F.max("mean_norm") + F.sum(share * (share - 2 * mean))
    return (
        join_lookup(
            segmented_shares, centroids, ["segment", "category"], spread_by="user_id"
        )
        .groupBy("user_id", "event_count", "segment")
        .agg(greatest(squared_distance, lit(0.0)).alias("distance"))
    )
