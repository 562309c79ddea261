"""Tests that jobs return complete results after executor loss."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.support.compare import assert_same_rows, collect_rows
from viewmill.operators import graph
from viewmill.plans import behaviour, ingestion, monitoring
from viewmill.sources.inputs import read_user_views
from viewmill.workspace import checkpoint


def lose_executor_data(spark: SparkSession) -> None:
    """Simulate the loss of every executor by dropping all cached blocks and shuffle outputs."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "job",
    [
        ingestion.publish_view_messages,
        monitoring.offset_gaps,
        behaviour.product_clusters,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, awkward_dir, job):
    result_df = job(spark, awkward_dir)
    expected = collect_rows(result_df)

    lose_executor_data(spark)

    assert expected
    assert_same_rows(result_df, expected)


def test_pagerank_recovers_from_executor_loss_after_each_iteration(
    spark, awkward_dir, monkeypatch
):
    def checkpoint_and_simulate_executor_loss(df):
        checkpointed_df = checkpoint(df)
        lose_executor_data(spark)
        return checkpointed_df

    views = read_user_views(spark, awkward_dir)
    expected = collect_rows(graph.product_pagerank(views, iterations=3))
    monkeypatch.setattr(graph, "checkpoint", checkpoint_and_simulate_executor_loss)

    assert_same_rows(graph.product_pagerank(views, iterations=3), expected)
