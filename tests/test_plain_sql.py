"""Tests that jobs return the same schema and rows as their plain SQL versions, if any."""

from __future__ import annotations

from collections import Counter
from importlib import resources

from tests.support.compare import (
    assert_same_rows,
    query,
    parametrize_jobs,
    collect_rows,
)
from viewmill import plans
from viewmill.catalogue import discover_jobs
from viewmill.plans import layers, monitoring

JOBS_WITH_SQL = sorted(
    file.name.removesuffix(".sql")
    for file in (resources.files(plans) / "sql").iterdir()
)


@parametrize_jobs(*map(discover_jobs().get, JOBS_WITH_SQL))
def test_job_matches_reference_sql(job, result, data_dir):
    expected = query(data_dir, plans.plain_sql(job.__name__))

    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)


@parametrize_jobs(monitoring.partition_counts)
def test_partition_counts_are_sorted_by_partition(result):
    partitions = result["kafka_partition"].to_pylist()

    assert partitions == sorted(set(partitions))


@parametrize_jobs(layers.silver_preview)
def test_preview_returns_up_to_20_unmodified_silver_rows(result, data_dir):
    silver_rows = Counter(
        collect_rows(query(data_dir, plans.plain_sql("silver_filter_stream")))
    )

    preview_rows = Counter(collect_rows(result))

    assert preview_rows <= silver_rows and preview_rows.total() == min(
        20, silver_rows.total()
    )
