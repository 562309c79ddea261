"""Near-duplicate detection: LSH finds candidate pairs, and full shingle sets verify them.

Two texts are candidates if their sketches match on a band, that is, if they share a bucket. Buckets
can be huge, so every candidate pair is resolved without materializing the list of pairs:

1. Compare each text with the most central text in each of its buckets. This connects nearly all
   duplicate groups in linear time and resolves the buckets that end up in a single component.
2. In large buckets that still span several components, prune texts that share too few shingles
   with other components to match them, such as texts with just one passage in common.
3. In each remaining bucket, compare every text outside the largest component with all the others.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from viewmill.llm import arrays
from viewmill.llm.batches import map_texts
from viewmill.llm.frames import content_hash, skew_join, stage, utf8
from viewmill.llm.set_comparison import SimilarityConfig, find_verified_edges
from viewmill.llm.shipping import ship_package
from viewmill.llm.sketching import band_hashes, shingle_sets, sketch_sets
from viewmill.operators.graph import connected_components
from viewmill.workspace import materialize_and_clean_up

_SMALL_BUCKET_THRESHOLD = 16


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bands: int = 40,
    band_size: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
    tile_shingles: int = 250_000,
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. Each group is a connected
    component of the similarity graph; its id is its smallest `doc_id`, and that document is kept.
    Every edge is verified. LSH misses a pair with similarity s with a probability of about
    `(1 - s ** band_size) ** bands`: by default 1 in 4 million at 0.75, and 1 in a billion at 0.8.

    A text that is null or has no words has no shingles and forms its own component. Texts are
    never truncated. Rows are matched on text alone, so duplicate rows get identical results, and
    rows that only share an id are not matched. Null ids sort last. Other columns are ignored, and
    empty input produces empty output.
    """
    rows = docs.select(col(doc_id).alias("doc_id"), utf8(text).alias("content"))
    groups = _assign_groups(rows, similarity, bands, band_size, tile_shingles)
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return groups.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bands: int = 40,
    band_size: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
    tile_shingles: int = 250_000,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of `near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by content hash, then arbitrarily. Rows
    without words match nothing and are all kept.
    """
    rows = docs.select(col(doc_id).alias("doc_id"), utf8(text).alias("content"))
    groups = _assign_groups(rows, similarity, bands, band_size, tile_shingles)
    leaders = groups.filter((col("n_shingles") > 0) & (col("key") == col("leader_key")))
    has_words = coalesce(text, lit("")).rlike(r"[^\x20\x09-\x0D]")
    min_id_row = min_by("row", struct(col("id").isNull(), "id")).alias("row")
    content_key = content_hash(utf8(text)).alias("key")
    return (
        docs.select(content_key, col(doc_id).alias("id"), struct("*").alias("row"))
        .groupBy("key")
        .agg(min_id_row)
        .join(stage(leaders.select("key").distinct()), "key")
        .select("row.*")
        .union(docs.filter(~has_words))
    )


def _assign_groups(
    rows: DataFrame,
    similarity: SimilarityConfig,
    bands: int,
    band_size: int,
    tile_shingles: int,
) -> DataFrame:
    """Return each row's id, content hash (`key`) and `n_shingles`, plus its leader's id and key.

    The leader is the canonical document of the row's component.
    """
    ship_package(rows.sparkSession)
    build_groups = partial(
        _find_groups, rows, similarity, bands, band_size, tile_shingles
    )
    return materialize_and_clean_up(rows.sparkSession, build_groups, stage)


def _find_groups(
    rows: DataFrame,
    similarity: SimilarityConfig,
    bands: int,
    band_size: int,
    tile_shingles: int,
) -> DataFrame:
    rows = rows.withColumn("key", content_hash(col("content")))
    sketches = stage(
        _compute_sketches(rows, similarity.shingle_words, bands, band_size)
    )

    # Collapse exact duplicates into one node, using the smallest node id among their rows.
    nodes = stage(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("key")
        .agg(F.min("node").alias("node"), F.min("doc_id").alias("doc_id"))
    )
    members = _bucket_members(sketches.join(nodes.select("node"), "node"))
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "key", "node"
    )
    distinct_texts = rows.select("key", "content").dropDuplicates(["key"])
    texts = stage(distinct_texts.join(stage(candidates), "key").drop("key"))

    roots = _compute_components(
        find_verified_edges(
            _build_star_groups(members, similarity), texts, similarity, tile_shingles
        )
    )
    unresolved = _find_multi_component_buckets(
        _with_components(members.filter(col("bucket_size") > 2), roots)
    )
    unresolved = _prune_isolated_nodes(unresolved, texts, similarity)
    nodes = stage(_with_components(nodes, roots))
    if not unresolved.isEmpty():
        edges = find_verified_edges(
            _merge_buckets(unresolved), texts, similarity, tile_shingles
        )
        joined = skew_join(
            nodes,
            _compute_components(edges).toDF("component", "root"),
            "component",
            "left",
        )
        nodes = stage(joined.withColumn("component", coalesce("root", "component")))

    leader = F.min(struct(col("doc_id").isNull(), "doc_id", "key"))
    leaders = nodes.groupBy("component").agg(
        leader["doc_id"].alias("leader_id"), leader["key"].alias("leader_key")
    )
    leaders_by_key = skew_join(
        nodes.select("key", "component"), stage(leaders), "component"
    )
    component_id = when(col("n_shingles") > 0, col("leader_id")).otherwise(
        col("doc_id")
    )
    labelled = skew_join(
        sketches.select("doc_id", "key", "n_shingles"), leaders_by_key, "key", "left"
    )
    return labelled.withColumn("component_id", component_id)


def _compute_sketches(
    rows: DataFrame, shingle_words: int, bands: int, band_size: int
) -> DataFrame:
    def sketch_batch(contents: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(contents, shingle_words)
        buckets = band_hashes(sketch_sets(shingles, offsets, bands * band_size), bands)
        buckets = arrays.list_array(
            np.arange(len(offsets)) * bands, buckets.reshape(-1)
        )
        return arrays.struct_array(n_shingles=np.diff(offsets), buckets=buckets)

    result_schema = "n_shingles long, buckets array<long>"
    sketch = map_texts(sketch_batch, result_schema, col("content")).alias("sketch")
    node_id = monotonically_increasing_id().alias("node")
    return rows.select("doc_id", "key", sketch).select(
        "doc_id", "key", "sketch.*", node_id
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return one row per node and bucket, for buckets with at least two nodes.

    A node's `centrality` is the total size of those buckets that contain it.
    """
    memberships = stage(
        nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    )
    bucket_sizes = memberships.groupBy("bucket").agg(count("*").alias("bucket_size"))
    shared_buckets = stage(bucket_sizes.filter(col("bucket_size") > 1))
    centrality = F.sum("bucket_size").over(Window.partitionBy("node"))
    return stage(
        skew_join(memberships, shared_buckets, "bucket").withColumn(
            "centrality", centrality
        )
    )


def _build_star_groups(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Group each bucket's most central node, as the probe, with the bucket's other members."""
    centre = F.max(struct("centrality", "node", "n_shingles"))
    centres = members.groupBy("bucket").agg(
        centre["node"].alias("group"), centre["n_shingles"].alias("centre_shingles")
    )
    sizes = col("n_shingles"), col("centre_shingles")
    endpoints = array(
        struct("node", "n_shingles"),
        struct(col("group").alias("node"), col("centre_shingles").alias("n_shingles")),
    )
    return (
        skew_join(members, stage(centres), "bucket")
        .filter(
            (col("node") != col("group")) & similarity.is_reached(least(*sizes), *sizes)
        )
        .select("group", inline(endpoints))
        .distinct()
        .withColumns(
            {"component": col("node"), "is_probe": col("node") == col("group")}
        )
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    return stage(connected_components(edges))


def _with_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    component = coalesce("root", "node")
    return (
        rows.join(roots, "node", "left").withColumn("component", component).drop("root")
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Members outside their bucket's largest component are flagged as probes.
    """
    members = stage(members.select("bucket", "node", "n_shingles", "component"))
    largest_component = F.max(struct("count", "component"))
    bucket_stats = (
        members.groupBy("bucket", "component")
        .agg(
            count("*").alias("count"),
            F.min("n_shingles").alias("fewest_shingles"),
            bit_xor(xxhash64("node")).alias("group"),
        )
        .groupBy("bucket")
        .agg(
            largest_component["component"].alias("largest"),
            count("*").alias("components"),
            F.sum("count").alias("bucket_size"),
            F.min("fewest_shingles").alias("fewest_shingles"),
            bit_xor("group").alias("group"),
        )
    )
    unresolved = skew_join(
        members, stage(bucket_stats.filter(col("components") > 1)), "bucket"
    )
    return stage(unresolved.withColumn("is_probe", col("component") != col("largest")))


def _prune_isolated_nodes(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Remove nodes from large buckets if they cannot match a node in any other component."""
    is_large_bucket = col("bucket_size") > _SMALL_BUCKET_THRESHOLD
    large_bucket_members = members.filter(is_large_bucket)
    if large_bucket_members.isEmpty():
        return members
    nodes = stage(
        large_bucket_members.select("node", "component", "n_shingles").distinct()
    )
    overlap_bounds = _compute_max_overlap(nodes, texts, similarity.shingle_words)
    can_match = similarity.is_reached(
        *map(col, ("most_shared", "n_shingles", "fewest_shingles"))
    )
    candidates = (
        large_bucket_members.join(overlap_bounds, "node")
        .filter(can_match)
        .drop("most_shared")
    )
    return _find_multi_component_buckets(
        members.filter(~is_large_bucket).unionByName(candidates)
    )


def _compute_max_overlap(
    nodes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute an upper bound on each node's shingle overlap with any node in another component.

    The bound excludes shingles unique to the node and is capped at the number of shingles that its
    whole component shares with other components.
    """

    def extract_shingles(contents: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(contents, shingle_words)
        return arrays.list_array(offsets, shingles.view(np.int64))

    shingle = explode(map_texts(extract_shingles, "array<long>", col("content"))).alias(
        "shingle"
    )
    shingle_index = stage(
        nodes.join(texts, "node")
        .select("node", "component", shingle)
        .groupBy("shingle", "component")
        .agg(when(count("*") == 1, F.min("node")).alias("node"))
    )
    exclusive_counts = stage(
        shingle_index.groupBy("shingle")
        .agg(
            count("*").alias("owners"),
            *(F.min(c).alias(c) for c in ("component", "node")),
        )
        .filter(col("owners") == 1)
        .groupBy("component", "node")
        .count()
    )
    shared_counts = (
        shingle_index.select("component", lit(1).alias("count"))
        .union(exclusive_counts.select("component", -col("count")))
        .groupBy("component")
        .agg(F.sum("count").alias("shared"))
    )
    max_overlap = least(col("n_shingles") - zeroifnull("count"), col("shared"))
    return (
        skew_join(nodes, stage(shared_counts), "component")
        .join(exclusive_counts.select("node", "count"), "node", "left")
        .select("node", max_overlap.alias("most_shared"))
    )


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets into comparison groups to avoid shuffling each text once per band.

    Buckets with identical members form one group. Buckets with the same largest component are also
    merged, provided their union needs no more pairwise comparisons than they do separately.
    """
    is_probe, node = col("is_probe"), col("node")
    separate_cost = F.sum(when(is_probe, col("bucket_size").cast("double")))
    merged_cost = count_distinct(when(is_probe, node)) * count_distinct(node).cast(
        "double"
    )
    merge_flags = stage(
        members.groupBy("largest").agg((merged_cost <= separate_cost).alias("merges"))
    )
    group = when(col("merges"), col("largest")).otherwise(col("group")).alias("group")
    flagged_members = skew_join(members, merge_flags, "largest")
    return flagged_members.select(
        group, "node", "n_shingles", "component", "is_probe"
    ).distinct()
