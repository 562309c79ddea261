"""Helpers for reshaping DataFrames and controlling query plans."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, inline, least, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_variants(*variants: dict[str, Column]) -> Column:
    """Return a generator for `select` that expands each row into one row per variant."""
    structs = [
        struct(*[value.alias(name) for name, value in row.items()]) for row in variants
    ]
    return inline(array(*structs))


def unordered_pair(left_col: str, right_col: str) -> list[Column]:
    """Normalize two columns to `low` and `high`, so that (a, b) and (b, a) give the same pair."""
    return [
        least(left_col, right_col).alias("low"),
        greatest(left_col, right_col).alias("high"),
    ]


def explode_both_directions(left_col: str, right_col: str) -> Column:
    """Return a generator for `select` that emits one row per direction of an `unordered_pair`."""
    low, high = col("low"), col("high")
    return explode_variants(
        {left_col: low, right_col: high}, {left_col: high, right_col: low}
    )


def pushdown_barrier(**columns: Column) -> Column:
    """Return a generator for `select` that adds expensive `columns` and blocks filter pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so they are
    evaluated twice, and the cost multiplies when they are chained. It does not push down filters
    on a generator's output.
    """
    return explode_variants(columns)
