"""Iterative algorithms on the product transition graph.

Each iteration is checkpointed to shared storage. This limits recomputation after an executor
failure to part of one iteration, and truncates lineage so that query plans do not grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from viewmill.operators.joins import ROWS_PER_SALT, HotKeys, join_salted
from viewmill.operators.journeys import top_coviewed_products, product_transitions
from viewmill.operators.shaping import (
    explode_both_directions,
    explode_variants,
    union_by_name,
    unordered_pair,
)
from viewmill.workspace import cached, checkpoint, materialize

_LINKS_PER_PARTITION = 1_000_000


def product_pagerank(
    views: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    hub_links: int = ROWS_PER_SALT,
) -> DataFrame:
    """Compute each product's inbound and outbound transition counts and its weighted PageRank.

    Edges are weighted by transition count, and scores sum to 1. A product's score is the sum of its
    inbound contributions plus a uniform share of the teleportation and dangling-node mass. Edges
    are partitioned once, so each iteration shuffles only scores. Products with more than
    `hub_links` outbound edges are salted.
    """
    edges = materialize(product_transitions(views).groupBy("source", "target").count())
    products = materialize(_count_transitions(views, edges))
    num_products = max(products.count(), 1)
    sources = products.select(col("product_id").alias("source"), "out_steps")
    hot = HotKeys(edges, "source", hub_links)

    scores = sources.select("source", lit(1 / num_products).alias("score"))
    with cached(
        _partition_weighted_edges(edges, sources, hot, damping)
    ) as weighted_edges:
        for _ in range(iterations):
            observation = Observation()
            contributions = checkpoint(
                weighted_edges.join(
                    hot.copy(scores).hint("shuffle_hash"), hot.join_keys
                )
                .groupBy(col("target").alias("source"))
                .agg(expr("sum(score * share) AS score"))
                .observe(observation, zeroifnull(F.sum("score")).alias("score"))
            )
            residual_mass = 1 - observation.get["score"]
            scores = contributions.withColumn(
                "score", col("score") + residual_mass / num_products
            )
    return products.join(scores.withColumnRenamed("source", "product_id"), "product_id")


def product_families(views: DataFrame, top_k: int = 5, min_users: int = 2) -> DataFrame:
    """Return each product's cluster id (the smallest product id in the cluster) and cluster size.

    Clusters are the connected components of a graph in which two products share an edge if each is
    among the other's `top_k` co-viewed products, ranked by how many users viewed them consecutively.
    """
    mutual_edges = (
        top_coviewed_products(views, reach=1, limit=top_k, min_users=min_users)
        .groupBy(*unordered_pair("product_id", "other_product_id"))
        .count()
        .filter(col("count") == 2)
    )
    members = materialize(
        views.select(col("product_id").alias("node"))
        .distinct()
        .join(connected_components(mutual_edges), "node", "left")
        .select(col("node").alias("product_id"), coalesce("root", "node").alias("root"))
    )
    clusters = members.groupBy("root").agg(
        F.min("product_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_salted(members, clusters, "root", spread_by="product_id").drop("root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a (`low`, `high`) edge list with the `root` of its connected component.

    Uses randomized contraction (Bögeholz, Brand and Todor, ICDE 2020). In each iteration, every
    node merges into the node with the smallest hash among itself and its neighbours. This shrinks
    the graph by a constant factor regardless of its diameter, so the total cost is about that of a
    few passes over the full graph. The merge mappings are then composed in reverse order.
    """
    edges = materialize(edges.select("low", "high"))
    mappings = []
    while not edges.isEmpty():
        mapping = _find_merge_targets(edges, seed=len(mappings))
        mappings.append(mapping)
        edges = materialize(
            edges.join(mapping.toDF("low", "low_root"), "low")
            .join(mapping.toDF("high", "high_root"), "high")
            .filter(col("low_root") != col("high_root"))
            .select(*unordered_pair("low_root", "high_root"))
            .distinct()
        )

    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        joined = mapping.join(roots.toDF("root", "final_root"), "root", "left")
        roots = joined.select("node", coalesce("final_root", "root").alias("root"))
    return roots


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(col_name: str) -> Column:
        return struct(
            xxhash64(lit(seed), col_name).alias("hash"), col(col_name).alias("node")
        )

    return (
        edges.select(explode_both_directions("node", "neighbour"))
        .groupBy("node")
        .agg(
            F.min(least(build_sort_key("node"), build_sort_key("neighbour")))[
                "node"
            ].alias("root")
        )
    )


def _partition_weighted_edges(
    edges: DataFrame, sources: DataFrame, hot: HotKeys, damping: float
) -> DataFrame:
    """Compute each edge's `share` of its source's score and repartition by the join keys.

    The partition count is set explicitly because Spark does not resize cached partitions.
    """
    # Zero-weight self-loops keep products with no inbound edges in the scores.
    self_loops = sources.select(
        "source", col("source").alias("target"), lit(0).alias("count")
    )
    weight = damping * col("count") / greatest("out_steps", lit(1))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    return (
        hot.spread(edges.unionByName(self_loops), by="target")
        .join(hot.copy(sources), hot.join_keys)
        .select(*hot.join_keys, "target", weight.alias("share"))
        .repartition(
            max(parallelism, edges.count() // _LINKS_PER_PARTITION), *hot.join_keys
        )
    )


def _count_transitions(views: DataFrame, edges: DataFrame) -> DataFrame:
    count = col("count")
    zero = lit(0).cast("long")
    endpoints = explode_variants(
        {"product_id": col("target"), "in_steps": count, "out_steps": zero},
        {"product_id": col("source"), "in_steps": zero, "out_steps": count},
    )
    return (
        union_by_name([edges.select(endpoints), views.select("product_id")])
        .groupBy("product_id")
        .agg(*(zeroifnull(F.sum(c)).alias(c) for c in ("in_steps", "out_steps")))
    )
