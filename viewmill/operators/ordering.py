"""Skew-resistant ranking and window operations that split large groups across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from viewmill.operators.joins import join_null_safe

_RANK_BUCKETS = 256


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows per group by `order_by`, with a 1-based rank in `place`.

    Spark applies the limit within each input partition before the shuffle, which reduces the rows
    shuffled for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def top_with_share(
    counts: DataFrame, keys: Sequence[str], label_col: str, count_col: str, limit: int
) -> DataFrame:
    """Return each group's top non-null labels by `count_col`, with their `share` of its total.

    Ties go to the smaller label. Null labels count toward the total but are not returned. They are
    ranked last and filtered afterwards, so the ranking and total can share one scan of the input.
    """
    order_by = [col(label_col).isNull(), desc(count_col), label_col]
    top_labels = top_per_group(counts, keys, order_by, limit).filter(
        col(label_col).isNotNull()
    )
    totals = counts.groupBy(*keys).agg(F.sum(count_col).alias("_total"))
    share = (col(count_col) / col("_total")).alias("share")
    return top_labels.join(totals, list(keys)).select(
        *keys, "place", label_col, count_col, share
    )


def with_rank(df: DataFrame, key: str, *desc_cols: str) -> DataFrame:
    """Add a global 1-based `rank`, ordered by `desc_cols` descending. `key` must be unique.

    Ties are split into blocks by a hash of `key` and ordered by hash bucket, then by `key`. Only
    the per-block row counts are shuffled to a single partition.
    """
    block_keys = [*desc_cols, "_bucket"]
    bucketed = df.withColumn("_bucket", pmod(xxhash64(key), lit(_RANK_BUCKETS)))
    global_window = Window.orderBy(*map(desc, desc_cols), "_bucket")
    preceding_count = F.sum("count").over(global_window) - col("count")
    offsets = (
        bucketed.groupBy(block_keys)
        .count()
        .select(*block_keys, preceding_count.alias("_ahead"))
    )
    local_rank = F.row_number().over(Window.partitionBy(block_keys).orderBy(key))
    ranked = bucketed.withColumn("_within", local_rank).join(offsets, block_keys)
    return ranked.select(*df.columns, (col("_ahead") + col("_within")).alias("rank"))


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    position: str,
    block_size: int,
) -> DataFrame:
    """Add the maximum `value` over the group's rows with a strictly smaller integer `position`.

    Groups are split into blocks of `block_size` positions that are processed independently. The
    window over the whole group reads only one aggregated row per block.
    """
    block_keys = [*keys, "_block"]
    with_block = df.withColumn("_block", _block_start(col(position), block_size))
    local_max = with_block.withColumn(
        "_inside", F.max(value).over(_up_to(block_keys, position, -1))
    )
    prev_blocks_max = (
        with_block.groupBy(block_keys)
        .agg(F.max(value).alias("_peak"))
        .select(
            *block_keys,
            F.max("_peak").over(_up_to(keys, "_block", -1)).alias("_carried"),
        )
    )
    joined = join_null_safe(local_max, prev_blocks_max, block_keys)
    return joined.select(*df.columns, greatest("_inside", "_carried").alias(output_col))


def with_trailing_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    position: str,
    span: int,
    block_size: int,
) -> DataFrame:
    """Add a per-group rolling sum of `value` over `span` positions, including the current one.

    Groups are split into blocks of `block_size` positions, and rows near the end of a block are
    replicated into the next. The sum is the difference of two running totals, which takes a single
    pass, whereas a sliding window frame would be re-aggregated for every row.
    """
    if span > block_size:
        raise ValueError("a block must be at least as long as the span")
    own_block = _block_start(col(position), block_size)
    end_block = _block_start(col(position) + (span - 1), block_size)
    blocks = when(own_block == end_block, array(own_block)).otherwise(
        array(own_block, end_block)
    )
    block_keys = [*keys, "_block"]
    running_total = F.sum(value).over(_up_to(block_keys, position, 0))
    expired_total = F.sum(value).over(_up_to(block_keys, position, -span))
    return (
        df.withColumn("_block", explode(blocks))
        .withColumn(output_col, running_total - coalesce(expired_total, lit(0)))
        .filter(col("_block") == own_block)
        .drop("_block")
    )


def _block_start(position: Column, block_size: int) -> Column:
    return position - pmod(position, lit(block_size))


def _up_to(keys: Sequence[str], position: str, frame_end: int) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(position)
    return window.rangeBetween(Window.unboundedPreceding, frame_end)
