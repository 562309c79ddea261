"""Tests that synthetic events are valid, reproducible and follow the expected distribution."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from uuid import UUID

import pytest
from pyspark.sql.functions import col

from tests.support import datasets, plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import at
from viewmill.model import EVENT, LOG_POSITION
from viewmill.operators.synthetic import (
    CATEGORY_WEIGHTS,
    PRODUCTS,
    USERS,
    generate_fixed_rate_events,
    generate_events,
)
from viewmill.sources.inputs import read_input


def test_fixed_rate_events_have_unique_ids_even_spacing_and_weighted_categories(spark):
    count, start = 40_000, at("02:30", 30)

    events_df = generate_fixed_rate_events(spark, count, start, per_second=100)

    assert events_df.schema.simpleString() == EVENT.simpleString()
    ids, users, products, categories, timestamps = zip(
        *collect_rows(events_df), strict=True
    )
    assert len(set(ids)) == count and {UUID(event_id).version for event_id in ids} == {
        4
    }
    assert list(map(plain.parse_time, timestamps)) == [
        start + timedelta(milliseconds=10 * i) for i in range(count)
    ]
    for values, max_id in ((users, USERS), (products, PRODUCTS)):
        assert 1 <= min(values) and max(values) <= max_id
        assert sum(values) / count == pytest.approx(max_id / 2, rel=0.02)
    category_counts = Counter(categories)
    total_weight = sum(CATEGORY_WEIGHTS.values())
    assert category_counts.keys() == CATEGORY_WEIGHTS.keys()
    for category, weight in CATEGORY_WEIGHTS.items():
        assert category_counts[category] / count == pytest.approx(
            weight / total_weight, abs=0.01
        )


def test_generated_events_match_log_timestamps_and_are_deterministic_per_seed(
    spark, sample_dir
):
    def generate_rows(seed: int) -> list[tuple]:
        log_df = read_input(spark, sample_dir, "view_messages")
        return collect_rows(
            generate_events(log_df, LOG_POSITION, col("kafka_timestamp"), seed)
        )

    arrival_times = [
        row["kafka_timestamp"] for row in datasets.read(sample_dir, "view_messages")
    ]

    events = generate_rows(seed=0)

    assert sorted(plain.parse_time(row[-1]) for row in events) == sorted(arrival_times)
    assert_same_rows(generate_rows(seed=0), events)
    assert set(generate_rows(seed=1)).isdisjoint(events)
