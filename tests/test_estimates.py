"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import datasets
from tests.support.compare import query, collect_rows
from tests.support.datasets import MINUTE, NOON, create_df, view
from viewmill.operators import sketches
from viewmill.plans import estimates

VIEWS = """(SELECT * FROM bronze_views WHERE product_id IS NOT NULL AND event_time IS NOT NULL)"""
USER_VIEWS = f"(SELECT * FROM {VIEWS} WHERE user_id IS NOT NULL)"


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a dataset with groups large enough to force the sketches into estimation mode."""
    rng = Random(9)
    views = [
        datasets.view(
            NOON + rng.choice([0, 1, 3]) * 1_440 * MINUTE + rng.random() * MINUTE,
            kafka_timestamp=NOON,
            user_id=rng.randrange(120_000),
            product_id=int(rng.paretovariate(0.12)) % 10**9,
            category=rng.choice(["rugs", "rugs", "rugs", "yarn", "yarn", "kites"]),
        )
        for _ in range(200_000)
    ]
    return datasets.write(tmp_path_factory.mktemp("crowded"), bronze_views=views)


@pytest.fixture(params=["sample", "awkward", "crowded", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def index_by_key(result, key_length: int = 2) -> dict[tuple, tuple]:
    rows = collect_rows(result)
    by_key = {row[:key_length]: row[key_length:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def assert_distinct_counts_are_close(estimated, exact) -> None:
    estimated = index_by_key(estimated)
    exact = index_by_key(exact)
    assert estimated.keys() == exact.keys()
    for key, (view_count, viewer_count) in exact.items():
        assert estimated[key][0] == view_count
        assert estimated[key][1] >= 1
        assert abs(estimated[key][1] - viewer_count) <= max(0.05 * viewer_count, 2)


def test_hourly_unique_viewers_are_within_tolerance(spark, data_dir):
    exact_sql = f"""SELECT date_trunc('hour', event_time), category, count(*), count(DISTINCT user_id)
                FROM {USER_VIEWS} GROUP BY ALL"""

    estimated_df = estimates.approx_unique_viewers(spark, data_dir)

    assert_distinct_counts_are_close(estimated_df, query(data_dir, exact_sql))


def test_rolling_reach_is_computed_from_stored_sketches(spark, data_dir, tmp_path):
    exact_sql = f"""SELECT day, days.category, count(*), count(DISTINCT user_id)
                FROM (SELECT DISTINCT event_time::DATE AS day, category FROM {USER_VIEWS}) days
                JOIN {USER_VIEWS} views ON views.category IS NOT DISTINCT FROM days.category
                 AND views.event_time::DATE BETWEEN day - 2 AND day
                GROUP BY ALL"""

    estimated_df = estimates.approx_rolling_reach(spark, data_dir, str(tmp_path))

    assert_distinct_counts_are_close(estimated_df, query(data_dir, exact_sql))
    assert all(str(tmp_path) in file for file in estimated_df.inputFiles())


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_sql = f"""SELECT topic, date_trunc('hour', kafka_timestamp),
                       list_sort(list(epoch_us(kafka_timestamp) - epoch_us(event_time)))
                FROM {VIEWS} GROUP BY ALL"""
    delays_by_key = index_by_key(query(data_dir, exact_sql))

    estimated = index_by_key(estimates.approx_delay_quantiles(spark, data_dir))

    assert estimated.keys() == delays_by_key.keys()
    for key, (count, *quantiles, max_delay) in estimated.items():
        (delays,) = delays_by_key[key]
        assert (count, max_delay, quantiles) == (
            len(delays),
            delays[-1],
            sorted(quantiles),
        )
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_reports_all_heavy_hitters_and_no_infrequent_products(spark, data_dir):
    exact_sql = "SELECT product_id, count(*) FROM bronze_views WHERE product_id IS NOT NULL GROUP BY 1"
    counts = dict(collect_rows(query(data_dir, exact_sql)))
    total = sum(counts.values())

    heavy_hitters = index_by_key(
        estimates.approx_heavy_products(spark, data_dir), key_length=1
    )

    assert {
        (product,) for product, n in counts.items() if n * 500 >= total
    } <= heavy_hitters.keys()
    for (product,), (estimate, total_events) in heavy_hitters.items():
        assert total_events == total and counts[product] * 1_000 >= total
        assert abs(estimate - counts[product]) <= 0.0005 * total


def test_audience_overlap_is_within_tolerance_for_all_category_pairs(spark, data_dir):
    exact_sql = """SELECT category, list(user_id) FROM bronze_views
               WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL
               GROUP BY ALL"""
    audience = {
        category: set(users)
        for category, users in collect_rows(query(data_dir, exact_sql))
    }

    estimated = index_by_key(estimates.approx_audience_overlap(spark, data_dir))

    assert estimated.keys() == set(combinations(sorted(audience), 2))
    for (a, b), (overlap,) in estimated.items():
        intersection = audience[a] & audience[b]
        union = audience[a] | audience[b]
        assert (
            0 <= overlap <= 1 and abs(overlap - len(intersection) / len(union)) <= 0.02
        )


def test_category_pairs_are_distributed_across_partitions(spark):
    views_df = spark.range(3_000).selectExpr(
        "id % 70 AS user_id", "string(id % 600) AS category"
    )

    partition_counts_df = (
        sketches.audience_overlap(views_df).groupBy(spark_partition_id()).count()
    )

    partition_sizes = [count for _, count in collect_rows(partition_counts_df)]
    assert (
        sum(partition_sizes) == 600 * 599 // 2
        and max(partition_sizes) < sum(partition_sizes) / 6
    )


def test_delay_exceeding_double_precision_is_reported_exactly(spark):
    delayed_view = view(NOON.replace(year=1601, microsecond=1), kafka_timestamp=NOON)

    ((*_, median, p95, p99, max_delay),) = collect_rows(
        sketches.delay_quantiles(create_df(spark, [delayed_view]))
    )

    assert median == p95 == p99 == max_delay and max_delay % 2 == 1
