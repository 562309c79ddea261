"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, substring, unhex, xxhash64

from viewmill.operators.joins import HotKeys
from viewmill.operators.shaping import pushdown_barrier
from viewmill.session import session_settings
from viewmill.workspace import materialize

_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def utf8(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def content_hash(content: Column) -> Column:
    """Return SHA-256 truncated to 128 bits. Used as a join key, as ids may be null or duplicated."""
    return unhex(substring(sha2(content, 256), 1, 32))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing existing columns with the same names."""
    name = unique_column_name(rows)
    return _flatten_struct(rows.withColumn(name, struct), name)


def with_udf_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Like `with_struct_fields`, but stops filter pushdown from re-evaluating a Python UDF."""
    name = unique_column_name(rows)
    return _flatten_struct(rows.select("*", pushdown_barrier(**{name: struct})), name)


def unique_column_name(rows: DataFrame) -> str:
    """Return a name that does not collide with any column of `rows`."""
    name = "_"
    while name in rows.columns:
        name += "_"
    return name


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared folder so Spark can clean up upstream shuffle files."""
    with session_settings(rows.sparkSession, _STAGE_SETTINGS, unless_set=True):
        return materialize(rows)


def skew_join(
    rows: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join materialized `rows` to `other` on a non-null `key`, salting the hot keys of `rows`.

    The salt is a hash of the row, so partitioning is deterministic across task retries.
    """
    return _join_salted(rows, other, HotKeys(rows, key), xxhash64("*"), how)


def with_lookup(
    rows: DataFrame, key: Column, lookup: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Left join `lookup` where its `key` column equals `key`, adding its other columns to `rows`.

    Hot keys are salted. Pass `keys` to count them in its `key` column and avoid a scan of `rows`.
    """
    value_cols = [column for column in lookup.columns if column != "key"]
    name = unique_column_name(rows)
    left = rows.select(F.struct("*").alias("row"), key.alias("key"))
    hot = HotKeys(left if keys is None else keys, "key")
    # Not every column type is hashable, but all can be cast to string.
    row_hash = xxhash64(col("row").cast("string"))
    right = lookup.select("key", F.struct(*value_cols).alias(name))
    return _flatten_struct(
        _join_salted(left, right, hot, row_hash, "left").select("row.*", name), name
    )


def _flatten_struct(rows: DataFrame, name: str) -> DataFrame:
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: col(name)[field] for field in fields}).drop(name)


def _join_salted(
    rows: DataFrame, other: DataFrame, hot: HotKeys, row_hash: Column, how: str
) -> DataFrame:
    salted = hot.spread(rows.withColumn("_row_hash", row_hash), by="_row_hash").drop(
        "_row_hash"
    )
    return salted.join(hot.copy(other), hot.join_keys, how).drop("salt")
