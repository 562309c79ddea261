"""Tests that skew mitigation (block partitioning, time slicing and salting) preserves results."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, count_distinct
from pyspark.sql.types import LongType

from tests.support import datasets, plain
from tests.support.compare import assert_same_rows, query, collect_rows
from tests.support.datasets import at, create_df, view
from viewmill.model import build_schema
from viewmill.operators.audience import sessions
from viewmill.operators.joins import HotKeys, join_lookup
from viewmill.operators.journeys import view_transitions
from viewmill.operators.ordering import with_preceding_max, with_trailing_sum
from viewmill.operators.quality import find_duplicate_events
from viewmill.plans import plain_sql
from viewmill.sources.inputs import read_input, read_user_views

SCHEMA = build_schema(key=LongType(), position=LongType(), value=LongType())


@pytest.fixture(scope="module")
def readings() -> list[tuple[int, int, int]]:
    rng = Random(2)
    return [
        (rng.choice([1, 1, 1, 2]), rng.randrange(-150, 150), rng.randrange(1_000))
        for _ in range(250)
    ]


@pytest.fixture
def rows(spark, readings):
    return create_df(
        spark, [dict(zip(SCHEMA.names, row, strict=True)) for row in readings], SCHEMA
    )


@pytest.mark.parametrize("block_size", [1, 7, 1_000])
def test_preceding_max_is_independent_of_block_size(rows, readings, block_size):
    def compute_expected_max(key, position):
        return max(
            (v for k, p, v in readings if k == key and p < position), default=None
        )

    result_df = with_preceding_max(
        rows, "peak", col("value"), ["key"], "position", block_size
    )

    assert_same_rows(
        result_df, [(*row, compute_expected_max(*row[:2])) for row in readings]
    )


@pytest.mark.parametrize(("span", "block_size"), [(1, 1), (5, 5), (5, 16), (40, 1_000)])
def test_trailing_sum_is_independent_of_block_size(rows, readings, span, block_size):
    def compute_expected_sum(key, position):
        return sum(
            v for k, p, v in readings if k == key and position - span < p <= position
        )

    result_df = with_trailing_sum(
        rows, "total", col("value"), ["key"], "position", span, block_size
    )

    assert_same_rows(
        result_df, [(*row, compute_expected_sum(*row[:2])) for row in readings]
    )


@pytest.mark.parametrize("reach", [1, 3])
@pytest.mark.parametrize(
    ("hot_views", "seconds"), [(0, 1), (0, 900), (100, 10), (100, 10**6)]
)
def test_transitions_are_independent_of_hot_user_threshold_and_time_slice(
    spark, awkward_dir, reach, hot_views, seconds
):
    views = read_user_views(spark, awkward_dir)
    time_slice = timedelta(seconds=seconds)

    result_df = view_transitions(
        views, "product_id", reach, hot_user_views=hot_views, time_slice=time_slice
    )

    assert_same_rows(
        result_df,
        plain.get_product_transitions(
            datasets.read(awkward_dir, "bronze_views"), reach
        ),
    )


@pytest.mark.parametrize("hot_views", [0, 100])
def test_sessions_handle_nulls_duplicates_and_ties_for_hot_and_regular_users(
    spark, hot_views
):
    tied_views = [
        view(at(event_time), product_id=p)
        for event_time in ("12:00", "12:30")
        for p in (3, None, 2)
    ]
    next_session_start = at("13:00:00.000001")
    views = [
        *tied_views,
        tied_views[0],
        view(next_session_start, product_id=None),
        view(user_id=None),
        view(None),
    ]
    other_user_views = [view(user_id=user_id) for user_id in range(100, 150)]

    result_df = sessions(
        create_df(spark, views + other_user_views), hot_user_views=hot_views
    )

    assert_same_rows(
        result_df.filter("user_id IS NULL OR user_id = 1"),
        [
            (1, at("12:00"), at("12:30"), 7, 2, 2, 3),
            (1, next_session_start, next_session_start, 1, 0, None, None),
        ],
    )
    assert sessions(create_df(spark, []), hot_user_views=hot_views).isEmpty()


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1_000], ids=["salted", "broadcast"])
def test_salted_and_broadcast_lookup_joins_return_same_rows(
    spark, rows, readings, max_broadcast_bytes
):
    lookup_df = spark.sql("SELECT 1L AS key, 'one' AS name")

    joined_df = join_lookup(rows, lookup_df, ["key"], "position", max_broadcast_bytes)

    assert_same_rows(joined_df, [(*row, {1: "one"}.get(row[0])) for row in readings])


def test_salting_splits_hot_key_and_preserves_all_matches(spark, rows, readings):
    lookup_df = spark.sql("VALUES (1L, 'hot'), (2L, 'mild') AS names (key, name)")
    hot_keys = HotKeys(rows, "key", rows_per_salt=80)

    joined_df = hot_keys.spread(rows, by="value").join(
        hot_keys.copy(lookup_df), hot_keys.join_keys
    )

    assert_same_rows(joined_df.select(SCHEMA.names), readings)
    salt_counts = dict(
        collect_rows(joined_df.groupBy("name").agg(count_distinct("salt")))
    )
    assert salt_counts == {"hot": 3, "mild": 1}


def test_duplicate_report_matches_reference_sql_with_hot_event_ids(spark, awkward_dir):
    report_df = find_duplicate_events(
        read_input(spark, awkward_dir, "bronze_views"), hot_rows=2
    )

    assert {2, 3} <= {count for (count,) in collect_rows(report_df.select("row_count"))}
    assert_same_rows(report_df, query(awkward_dir, plain_sql("duplicate_event_report")))
