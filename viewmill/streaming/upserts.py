"""Streaming upserts into keyed tables, at a cost that scales with batch size, not table size.

Late rows are never dropped, and neither arrival order nor batch boundaries affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructType, TimestampType

from viewmill.model import build_schema
from viewmill.operators.ordering import top_per_group
from viewmill.sources.atomic import AtomicTable, Combine, LoadId
from viewmill.streaming.sinks import (
    CONTINUOUS_BATCH_TRIGGER,
    LARGE_STATE_SETTINGS,
    start_batch_writer,
)

_MAX_PARTS = 8

_PRODUCT_TOTALS_SCHEMA = build_schema(
    product_id=LongType(),
    event_count=LongType(),
    first_view=TimestampType(),
    last_view=TimestampType(),
)
_RECENTLY_VIEWED_SCHEMA = build_schema(
    user_id=LongType(),
    place=IntegerType(),
    product_id=LongType(),
    last_view=TimestampType(),
)


class UpsertTable:
    """A merge-on-read table that stores only the changed keys of each batch.

    `merge_fn` resolves the changes into current rows and must be unaffected by duplicates. This
    makes batch replays idempotent, and lets compaction append the merged contents of small parts
    before retiring them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, merge_fn: Combine
    ) -> None:
        self.newest = merge_fn
        self.changes = AtomicTable(spark, path, schema)

    def read(self) -> DataFrame:
        parts = self.changes.parts()
        df = self.changes.read(parts)
        return self.newest(df) if len(parts) > 1 else df

    def upsert(self, df: DataFrame, load_id: LoadId) -> None:
        self.changes.append(df, load_id)
        if len(self.changes.parts()) > _MAX_PARTS:
            self._merge_small_parts()

    def _merge_small_parts(self) -> None:
        """Compact the smallest parts into one.

        Beyond the two smallest, a part is included only once the smaller parts add up to its size,
        so large parts are rarely rewritten.
        """
        small_parts, total_bytes = [], 0
        for size, part in sorted(
            (self.changes.part_bytes(p), p) for p in self.changes.parts()
        ):
            if len(small_parts) >= 2 and size > total_bytes:
                break
            small_parts.append(part)
            total_bytes += size
        self.changes.append(self.newest(self.changes.read(small_parts)))
        for part in small_parts:
            self.changes.retire(part)


def product_totals_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of each product's view count and first and last view timestamps."""

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("product_id").agg(
            F.max("event_count").alias("event_count"),
            F.min("first_view").alias("first_view"),
            F.max("last_view").alias("last_view"),
        )

    return UpsertTable(spark, path, _PRODUCT_TOTALS_SCHEMA, merge_totals)


def recently_viewed_table(
    spark: SparkSession, path: str, limit: int = 5
) -> UpsertTable:
    """Return the table of each user's `limit` most recently viewed products, by event time."""

    def rank_recent_products(df: DataFrame) -> DataFrame:
        latest = df.groupBy("user_id", "product_id").agg(
            F.max("last_view").alias("last_view")
        )
        ranked = top_per_group(
            latest, ["user_id"], [desc("last_view"), "product_id"], limit
        )
        return ranked.select(_RECENTLY_VIEWED_SCHEMA.names)

    return UpsertTable(spark, path, _RECENTLY_VIEWED_SCHEMA, rank_recent_products)


def start_product_totals(
    silver: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    trigger: str = CONTINUOUS_BATCH_TRIGGER,
) -> StreamingQuery:
    """Maintain running product totals in the state store, and upsert those each batch changes."""
    totals = silver.groupBy("product_id").agg(
        count("*").alias("event_count"),
        F.min("event_time").alias("first_view"),
        F.max("event_time").alias("last_view"),
    )
    return start_batch_writer(
        totals, table.upsert, checkpoint, trigger, LARGE_STATE_SETTINGS, "update"
    )


def start_recently_viewed(
    views: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    trigger: str = CONTINUOUS_BATCH_TRIGGER,
) -> StreamingQuery:
    """Start a query that upserts each batch's most recently viewed products per user.

    Merging per-batch top-N lists gives an exact result, so the query is stateless.
    """

    def upsert_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        table.upsert(table.newest(batch_df), load_id)

    product_views = views.select(
        "user_id", "product_id", col("event_time").alias("last_view")
    )
    return start_batch_writer(product_views, upsert_batch, checkpoint, trigger)
