"""Machine learning jobs on view events. Predictions hold out the latest day for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from viewmill.learning.anomalies import score_users
from viewmill.learning.forecast import forecast_day
from viewmill.learning.recommendations import recommend
from viewmill.learning.return_visits import predict_returns
from viewmill.learning.segments import segment_users
from viewmill.operators.silver import get_latest_arrival_day
from viewmill.sources.inputs import (
    read_input,
    read_silver,
    read_timed_views,
    read_user_views,
)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per user, based on views before the latest day."""
    views_df = read_user_views(spark, data_dir)
    return recommend(views_df.filter(col("event_time") < _get_cutoff(spark, data_dir)))


def category_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly views per category for the latest day, alongside the actual counts."""
    return forecast_day(read_timed_views(spark, data_dir), _get_cutoff(spark, data_dir))


def return_visit_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which existing users return on the latest day, alongside the actual outcomes."""
    return predict_returns(
        read_user_views(spark, data_dir), _get_cutoff(spark, data_dir)
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by their distribution of views across categories."""
    return segment_users(read_silver(spark, data_dir))


def unusual_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per user from view rate, browsing diversity and active hours."""
    return score_users(read_user_views(spark, data_dir))


def _get_cutoff(spark: SparkSession, data_dir: str) -> Column:
    return get_latest_arrival_day(read_input(spark, data_dir, "bronze_views"))
