"""Jobs that monitor the health of the message log, streaming queries and stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewmill.layouts import fetch_registered_layouts
from viewmill.model import CATEGORY_METRICS, EVENTS_PER_MINUTE, METRICS, Metric
from viewmill.operators import audit, lateness, log_health, messages, offsets, quality
from viewmill.operators.gold import union_metrics
from viewmill.operators.shaping import union_by_name
from viewmill.operators.silver import timed_views
from viewmill.sources.inputs import GOLD_INPUT, SERVED_INPUT, read_input
from viewmill.streaming.freshness import measure_freshness
from viewmill.workspace import create_scratch_folder


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows per log partition, in partition order, to show key skew."""
    return log_health.partition_counts(_read_bronze(spark, data_dir))


def partition_hot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by message count in each log partition."""
    return log_health.hot_users(_read_bronze(spark, data_dir))


def key_partition_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys that appear in more than one partition of a topic."""
    return log_health.find_multi_partition_keys(_read_messages(spark, data_dir))


def schema_usage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per hour and writer schema to track a schema rollout."""
    registry_df = read_input(spark, data_dir, "schema_versions")
    return log_health.schema_usage(_read_messages(spark, data_dir), registry_df)


def fixed_schema_misreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per writer schema, the valid messages that a fixed schema decodes incorrectly."""
    messages_df = _read_messages(spark, data_dir)
    layouts = fetch_registered_layouts(
        read_input(spark, data_dir, "schema_versions"), messages_df
    )
    return messages.count_fixed_schema_errors(messages_df, layouts)


def trigger_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate micro-batch sizes by hour under 10 and 30 second triggers, for capacity planning."""
    return log_health.trigger_batch_sizes(_read_messages(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the consumer lag of bronze for each log partition."""
    return offsets.consumer_lag(
        _read_messages(spark, data_dir), _read_bronze(spark, data_dir)
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in bronze and count the missing messages still recoverable from the log."""
    return offsets.offset_gaps(
        _read_bronze(spark, data_dir), _read_messages(spark, data_dir)
    )


def out_of_order_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and lateness of out-of-order events in each log partition."""
    return offsets.out_of_order_stats(_read_bronze(spark, data_dir))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views that would be dropped under each of seven watermark delays."""
    return lateness.count_dropped_by_watermark(
        timed_views(_read_bronze(spark, data_dir))
    )


def timed_trigger_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log as a live feed with processing-time triggers, and report each layer's lag.

    Processing the full log with these triggers takes a minute or two.
    """
    return measure_freshness(
        _read_messages(spark, data_dir), create_scratch_folder(spark).uri
    )


def bronze_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, invalid-timestamp, late and early rows per topic and day."""
    return quality.count_issues_by_day(_read_bronze(spark, data_dir))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate event IDs, classified as replays, resends or conflicts."""
    return quality.find_duplicate_events(_read_bronze(spark, data_dir))


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with views in more than one category."""
    return quality.find_category_conflicts(_read_bronze(spark, data_dir))


def layer_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, event total and latest timestamp of every stored layer."""
    metric_summaries = (
        audit.layer_summary(read_input(spark, data_dir, name), name)
        for name in (*GOLD_INPUT.values(), *SERVED_INPUT.values())
    )
    return union_by_name(
        [audit.event_layer_summary(_read_bronze(spark, data_dir)), *metric_summaries]
    )


def log_to_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile messages by outcome: filtered, missing event time, pending, or counted in gold."""
    return audit.summarize_message_outcomes(
        messages.decode_to_bronze(_read_messages(spark, data_dir))
    )


def first_gold_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the earliest 100 rows of each gold table."""
    earliest_df = union_metrics(
        {
            metric: audit.first_windows(_read_gold(spark, data_dir, metric), metric)
            for metric in METRICS
        }
    )
    return earliest_df.select(
        "table_name", "place", *CATEGORY_METRICS.key, "event_count"
    )


def gold_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gold keys that would violate the serving tables' primary key constraints."""
    return union_metrics(
        {
            metric: audit.key_violations(_read_gold(spark, data_dir, metric), metric)
            for metric in METRICS
        }
    )


def gold_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows whose counts differ between the two gold tables."""
    return audit.find_gold_mismatches(
        _read_gold(spark, data_dir, EVENTS_PER_MINUTE),
        _read_gold(spark, data_dir, CATEGORY_METRICS),
    )


def serving_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the serving and gold tables, and whether the next load would fix it."""

    def compute_drift(metric: Metric) -> DataFrame:
        serving_df = read_input(spark, data_dir, SERVED_INPUT[metric])
        return audit.serving_drift(
            _read_gold(spark, data_dir, metric), serving_df, metric
        )

    return union_metrics({metric: compute_drift(metric) for metric in METRICS})


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "view_messages")


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bronze_views")


def _read_gold(spark: SparkSession, data_dir: str, metric: Metric) -> DataFrame:
    return read_input(spark, data_dir, GOLD_INPUT[metric])
