"""Jobs that compute metrics for the traffic, category and product dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewmill.operators import catalog, traffic
from viewmill.sources.inputs import read_timed_views, read_user_views


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs: total views, active minutes, per-minute mean and peak, and top category."""
    return traffic.headline_figures(read_timed_views(spark, data_dir))


def event_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the per-minute counts up to hours and days."""
    return traffic.time_series(read_timed_views(spark, data_dir))


def minute_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled minute series with a 15-minute moving mean and daily running total."""
    return traffic.fill_missing_minutes(read_timed_views(spark, data_dir))


def traffic_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least five minutes with no views."""
    return traffic.detect_outages(read_timed_views(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes with views above 3x the preceding hour's mean, and their top category."""
    return traffic.detect_spikes(read_timed_views(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's view count and share of total views."""
    return catalog.category_shares(read_timed_views(spark, data_dir))


def top_categories_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three categories per hour."""
    return catalog.top_categories_by_hour(read_timed_views(spark, data_dir))


def category_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change in views for each category."""
    return catalog.category_growth(read_timed_views(spark, data_dir))


def category_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact view, viewer and product counts by day and category, with subtotals."""
    return catalog.day_category_totals(read_timed_views(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten products with the most distinct viewers in each category."""
    return catalog.top_products_by_category(read_user_views(spark, data_dir))


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the largest increase in views for each hour."""
    return catalog.rising_products(read_timed_views(spark, data_dir))
