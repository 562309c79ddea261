"""User behaviour and clickstream analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewmill.operators import audience, graph, journeys
from viewmill.sources.inputs import read_user_views


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and returning users per day."""
    return audience.daily_activity(read_user_views(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first view date."""
    return audience.retention(read_user_views(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's view count, browsing breadth, first and last view, and top category."""
    return audience.profiles(read_user_views(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's views, splitting on inactivity gaps longer than 30 minutes."""
    return audience.sessions(read_user_views(spark, data_dir))


def crawler_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag suspected crawlers based on high view rates or round-the-clock activity."""
    return audience.suspected_crawlers(read_user_views(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user transitions from one category to the next."""
    return journeys.category_transitions(read_user_views(spark, data_dir))


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-viewed products for each product, ranked by user count."""
    return journeys.top_coviewed_products(read_user_views(spark, data_dir))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the graph of user browsing paths."""
    return graph.product_pagerank(read_user_views(spark, data_dir))


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products that users compare with each other."""
    return graph.product_families(read_user_views(spark, data_dir))
