"""Tests for the physical plan properties that determine job performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tests.support import datasets
from viewmill.catalogue import discover_jobs
from viewmill.layouts import load_layout, fetch_registered_layouts
from viewmill.operators.audience import sessions
from viewmill.operators.encoding import encode_events
from viewmill.operators.gold import filter_new_windows
from viewmill.operators.journeys import view_transitions
from viewmill.operators.messages import decode_to_bronze, replay_messages
from viewmill.operators.silver import timed_views
from viewmill.session import session_settings
from viewmill.sources.inputs import read_input, read_user_views

# HotSpot does not JIT-compile methods larger than this.
JIT_METHOD_BYTES = 8_000

SINGLE_SCAN_REPORTS = [
    "approx_audience_overlap",
    "approx_heavy_products",
    "bronze_quality_by_day",
    "business_kpis",
    "category_day_over_day",
    "category_day_totals",
    "category_distribution",
    "crawler_suspects",
    "event_time_series",
    "minute_series_filled",
    "partition_counts",
    "partition_hot_users",
    "retention_cohorts",
    "top_categories_per_hour",
    "traffic_outages",
    "traffic_spikes",
    "trending_products",
    "trigger_batch_sizes",
    "user_profiles",
]


@pytest.fixture
def explain(spark, capsys):
    """Yield a function that returns a DataFrame's query plan.

    AQE is disabled because it defers exchange reuse decisions until runtime.
    """

    def get_plan(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield get_plan


@pytest.mark.parametrize("job", SINGLE_SCAN_REPORTS)
def test_reports_scan_once_without_cross_joins_or_python_udfs(
    spark, sample_dir, explain, job
):
    plan = explain(discover_jobs()[job](spark, sample_dir))

    assert plan.count("ReadSchema") == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_transitions_use_single_shuffle_without_skew(spark, sample_dir, explain):
    plan = explain(
        view_transitions(read_user_views(spark, sample_dir), "product_id", reach=3),
        "simple",
    )

    assert plan.count("Exchange") == plan.count("ReadSchema") == 1
    assert not re.search("Join|Python", plan)


def test_sessions_use_single_shuffle_without_skew(spark, sample_dir, explain):
    plan = explain(discover_jobs()["user_sessions"](spark, sample_dir), "simple")

    assert plan.count("Exchange") == plan.count("ReadSchema") == 1
    assert not re.search("Join|Python", plan)


@pytest.mark.parametrize(
    ("others", "hot_views"), [(100, 9), (5, 1_000)], ids=["count", "share"]
)
def test_hot_users_are_excluded_from_user_id_shuffle(
    spark, tmp_path, explain, others, hot_views
):
    views = [
        datasets.view(user_id=user_id) for user_id in [-1] * 10 + list(range(others))
    ]
    data_dir = datasets.write(tmp_path, bronze_views=views)

    plan = explain(sessions(read_user_views(spark, data_dir), hot_user_views=hot_views))

    assert "Not(EqualTo(user_id,-1))" in plan
    assert "Broadcast" not in plan


def test_view_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, explain
):
    plan = explain(discover_jobs()["event_time_series"](spark, sample_dir))

    assert "PushedFilters: [IsNotNull(product_id), IsNotNull(event_time)]" in plan
    assert "ReadSchema: struct<product_id:bigint,event_time:timestamp>" in plan


def test_high_water_mark_filter_is_pushed_down_to_gold_scan(spark, sample_dir, explain):
    plan = explain(
        filter_new_windows(
            read_input(spark, sample_dir, "gold_minute_counts"), mark=10**15
        )
    )

    assert re.search(r"PushedFilters: .*GreaterThan\(time_window.end_time", plan)


@pytest.mark.parametrize("job", ["partition_hot_users", "top_products_per_category"])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_dir, explain, job
):
    plan = explain(discover_jobs()[job](spark, sample_dir), "simple")

    assert re.search("WindowGroupLimit.*Partial", plan)


def test_filter_on_decoded_fields_does_not_repeat_decoding(spark, sample_dir, explain):
    bronze_df = decode_to_bronze(read_input(spark, sample_dir, "view_messages"))

    assert explain(timed_views(bronze_df)).count("conv(") == explain(bronze_df).count(
        "conv("
    )


def test_generated_codec_methods_stay_below_jit_size_limit(spark, sample_dir, explain):
    messages_df = read_input(spark, sample_dir, "view_messages")
    layouts = fetch_registered_layouts(
        read_input(spark, sample_dir, "schema_versions"), messages_df
    )
    encoded_df = encode_events(
        read_input(spark, sample_dir, "outgoing_views"), load_layout(), 11
    )
    decoded_df = replay_messages(messages_df, layouts)

    for df in (encoded_df, decoded_df):
        (max_method_size,) = re.findall(
            r"maxMethodCodeSize:(\d+)", explain(df, "codegen")
        )
        assert int(max_method_size) < JIT_METHOD_BYTES
