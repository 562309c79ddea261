"""Aggregate expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull


def top_label(label_col: str, count_col: str) -> Column:
    """Return the group's non-null label with the highest count. Ties go to the smallest label."""
    sort_key = struct((-col(count_col)).alias("rank"), col(label_col).alias("label"))
    return F.min(when(col(label_col).isNotNull(), sort_key))["label"]


def top_label_count(label_col: str, count_col: str) -> Column:
    """Return the count of the label selected by `top_label`."""
    return F.max(when(col(label_col).isNotNull(), col(count_col)))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))


def view_count(df: DataFrame) -> Column:
    """Return a group's `event_count`, whether `df` holds raw views or pre-aggregated counts."""
    total = (
        zeroifnull(F.sum("event_count")) if "event_count" in df.columns else count("*")
    )
    return total.alias("event_count")


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery for use in other expressions.

    This avoids an unpartitioned window, which would move all rows into a single task.
    """
    return df.agg(aggregate).scalar()
