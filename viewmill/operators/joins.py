"""Joins that handle key skew on the larger side."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

MAX_BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 200_000
MAX_HOT_KEYS = 1_000
_LOOKUP_SALTS = 64


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner-join on `join_keys` using null-safe equality.

    Also useful for joining two branches of the same input. A regular join pushes a different
    not-null filter into each branch, which prevents Spark from reusing their shared scan.
    """
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions).drop(
        *right_aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join `rows`, which may be streaming, with a materialized `lookup` table.

    The lookup's size is estimated first. A small lookup is broadcast to avoid shuffling `rows`. A
    larger one is replicated once per salt, and `rows` are salted by a hash of `spread_by`.
    """
    if _estimate_size_in_bytes(lookup) <= max_broadcast_bytes:
        return rows.join(broadcast(lookup), list(join_keys), "left")
    num_salts = lit(_LOOKUP_SALTS)
    salted = rows.withColumn("salt", _hash_salt(spread_by, num_salts))
    replicated = lookup.withColumn("salt", _explode_salts(num_salts))
    return salted.join(replicated, [*join_keys, "salt"], "left").drop("salt")


def find_hot_keys(counts: DataFrame, threshold: int | Column) -> dict[object, int]:
    """Collect the top `MAX_HOT_KEYS` (key, `count`) rows whose count exceeds `threshold`."""
    hot_keys = counts.filter(col("count") > threshold)
    return dict(hot_keys.orderBy(desc("count"), counts.columns[0]).take(MAX_HOT_KEYS))


class HotKeys:
    """Hot-key salting for joining materialized `rows` on `key` to a table too large to replicate.

    Each hot key gets one salt per `rows_per_salt` rows. Every other key gets a single salt, since
    it has at most `rows_per_salt` rows or 1 / `MAX_HOT_KEYS` of the total. If there are no hot
    keys, both sides are left unchanged.
    """

    def __init__(
        self, rows: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
    ) -> None:
        self.join_keys = [key]
        self._salts: Column | None = None
        if hot_keys := find_hot_keys(rows.groupBy(key).count(), rows_per_salt):
            keys = list(hot_keys)
            salt_counts = [ceil(count / rows_per_salt) for count in hot_keys.values()]
            num_salts = map_from_arrays(lit(keys), lit(salt_counts))[col(key)]
            self._salts = when(col(key).isin(keys), num_salts).otherwise(1)
            self.join_keys.append("salt")

    def spread(self, rows: DataFrame, by: str) -> DataFrame:
        """Assign each row of the skewed side one of its key's salts by hashing the `by` column."""
        return (
            rows
            if self._salts is None
            else rows.withColumn("salt", _hash_salt(by, self._salts))
        )

    def copy(self, other: DataFrame) -> DataFrame:
        """Replicate each row of the other side once for each of its key's salts."""
        return (
            other
            if self._salts is None
            else other.withColumn("salt", _explode_salts(self._salts))
        )


def join_salted(
    rows: DataFrame, other: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner-join materialized `rows` to `other`, salting the hot keys of `rows` by `spread_by`."""
    hot_keys = HotKeys(rows, key)
    return (
        hot_keys.spread(rows, spread_by)
        .join(hot_keys.copy(other), hot_keys.join_keys)
        .drop("salt")
    )


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    """Estimate size from each value's length as a string plus its eight-byte slot in the row."""
    string_cols = [col(name).cast("string") for name in rows.columns]
    row_bytes = octet_length(concat_ws("", *string_cols)) + 8 * (len(string_cols) + 1)
    return rows.agg(zeroifnull(F.sum(row_bytes))).first()[0]


def _hash_salt(column: str, num_salts: Column) -> Column:
    return pmod(xxhash64(column), num_salts).cast("int")


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))
