"""Bulk generation of synthetic product view events for load tests and demos.

Random values are derived by hashing the row's key columns and the seed, so the output is
deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    floor,
    lit,
    md5,
    pmod,
    regexp_replace,
    split,
    timestamp_micros,
    translate,
    unix_micros,
    xxhash64,
)

from viewmill.functions.utc import SECOND, micros, to_utc_ntz

USERS = 100_000
PRODUCTS = 10_000

# Product categories and their relative sampling weights.
CATEGORY_WEIGHTS = {
    "electronics": 1,
    "fashion": 2,
    "home": 3,
    "sports": 4,
    "books": 1,
    "beauty": 9,
    "toys": 1,
    "grocery": 13,
    "automotive": 4,
    "health": 5,
    "jewelry": 3,
    "furniture": 2,
    "garden": 99,
    "pet_supplies": 6,
    "office": 50,
    "gaming": 26,
    "baby": 48,
    "music": 8,
    "movies": 30,
    "shoes": 47,
}


def generate_events(
    df: DataFrame, keys: Sequence[str], event_time: Column, seed: int = 0
) -> DataFrame:
    """Generate one event per row at `event_time`.

    Users and products are sampled uniformly, and categories by `CATEGORY_WEIGHTS`.
    """

    def sample_index(salt: str, num_choices: int) -> Column:
        return pmod(xxhash64(lit(seed), lit(salt), *keys), lit(num_choices))

    digest = md5(concat_ws("/", lit(seed), *keys))
    uuid = regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
    )
    population = [
        name for name, weight in CATEGORY_WEIGHTS.items() for _ in range(weight)
    ]
    category = split(lit(" ".join(population)), " ")[
        sample_index("category", len(population)).cast("int")
    ]
    iso_timestamp = translate(to_utc_ntz(event_time).cast("string"), " ", "T")
    return df.select(
        uuid.alias("event_id"),
        (sample_index("user", USERS) + 1).alias("user_id"),
        (sample_index("product", PRODUCTS) + 1).alias("product_id"),
        category.alias("category"),
        concat(iso_timestamp, lit("+00:00")).alias("event_timestamp"),
    )


def generate_fixed_rate_events(
    spark: SparkSession,
    num_events: int,
    start: datetime,
    per_second: int,
    seed: int = 0,
) -> DataFrame:
    """Generate `num_events` synthetic events at a fixed rate, beginning at `start`."""
    event_time_us = unix_micros(lit(start)) + floor(
        col("id") * micros(SECOND) / per_second
    )
    timestamps = spark.range(num_events).withColumn("micros", event_time_us)
    return generate_events(
        timestamps, timestamps.columns, timestamp_micros("micros"), seed
    )
