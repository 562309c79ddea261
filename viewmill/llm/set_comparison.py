"""Verification of near-duplicate candidate groups on full shingle sets, in bounded-size tiles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from viewmill.llm import arrays
from viewmill.llm.batches import rebatch_by_key
from viewmill.llm.frames import skew_join, stage
from viewmill.llm.sketching import shingle_sets

Numbers = TypeVar("Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their word shingles is at least `percent`%."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def is_reached(
        self, intersection_size: Numbers, size: Numbers, other_size: Numbers
    ) -> Numbers:
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def find_verified_edges(
    groups: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Return (`low`, `high`) edges connecting all components that have similar texts in a group.

    Each row of `groups` holds a `node`, its `n_shingles`, its `group` and its current `component`.
    Nodes flagged `is_probe` are compared with every member of their group. Probes and members are
    each split into blocks of about `tile_shingles` shingles, and a task compares a pair of blocks
    (a tile), so a text is shuffled once per tile rather than once per pair of texts. Each tile
    emits only a spanning forest of its edges.
    """
    groups = stage(groups)

    def count_blocks(num_shingles: Column) -> Column:
        return greatest(ceil(F.sum(num_shingles) / tile_shingles), lit(1))

    block_counts = groups.groupBy("group").agg(
        count_blocks(when(col("is_probe"), col("n_shingles"))).alias("probe_blocks"),
        count_blocks(col("n_shingles")).alias("member_blocks"),
    )

    def assign_block(count_col: str) -> Column:
        return pmod(xxhash64(lit(count_col), "node"), count_col)

    def list_blocks(count_col: str) -> Column:
        return sequence(lit(0).cast("long"), col(count_col) - 1)

    def assign_tile(probe_block: Column, member_block: Column) -> Column:
        is_tile_probe = col("is_probe") & (probe_block == assign_block("probe_blocks"))
        return struct(
            xxhash64("group", probe_block, member_block).alias("tile"),
            is_tile_probe.alias("probes"),
        )

    member_tiles = transform(
        list_blocks("probe_blocks"),
        lambda block: assign_tile(block, assign_block("member_blocks")),
    )
    probe_tiles = transform(
        list_blocks("member_blocks"),
        lambda block: assign_tile(assign_block("probe_blocks"), block),
    )
    tile_assignments = when(
        col("is_probe"), array_union(member_tiles, probe_tiles)
    ).otherwise(member_tiles)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "tile", "content"):
            edges = np.array(
                list(_find_edges_in_block(block, similarity)), np.int64
            ).reshape(-1, 2)
            yield pa.record_batch({"low": edges.min(axis=1), "high": edges.max(axis=1)})

    return (
        skew_join(groups, stage(block_counts), "group")
        .select("node", "component", tile_assignments.alias("seats"))
        .join(texts, "node")
        .select("component", "content", inline("seats"))
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_tiles, "low long, high long")
    )


def _find_edges_in_block(
    block: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    shingles, offsets = shingle_sets(block["content"], similarity.shingle_words)
    components = block["component"].to_numpy()
    is_probe = block["probes"].to_numpy(False)
    shingle_ids = (
        pa.array(shingles).dictionary_encode().indices.to_numpy().astype(np.intp)
    )
    in_probe = np.zeros(len(shingle_ids), np.int32)
    for start, end in pairwise(arrays.run_offsets(block["tile"].to_numpy()).tolist()):
        bounds = offsets[start : end + 1]
        sizes = np.diff(bounds)
        labels = components[start:end].copy()
        for probe in np.flatnonzero(is_probe[start:end]):
            size, label = sizes[probe], labels[probe]
            is_candidate = similarity.is_reached(
                np.minimum(sizes, size), sizes, size
            ) & (labels != label)
            if not is_candidate.any():
                continue
            probe_shingles = shingle_ids[bounds[probe] : bounds[probe + 1]]
            in_probe[probe_shingles] = 1
            intersection_sizes = np.add.reduceat(
                in_probe[shingle_ids[bounds[0] : bounds[-1]]], bounds[:-1] - bounds[0]
            )
            in_probe[probe_shingles] = 0
            matched_labels = np.unique(
                labels[
                    is_candidate
                    & similarity.is_reached(intersection_sizes, sizes, size)
                ]
            )
            labels[np.isin(labels, matched_labels)] = label
            yield from ((label, other) for other in matched_labels)
