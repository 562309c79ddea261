"""Anomaly detection on user browsing behaviour, to find bots that fixed thresholds miss."""

from __future__ import annotations

from itertools import product
from operator import mul

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    element_at,
    greatest,
    lit,
    log1p,
    sqrt,
)

from viewmill.functions.aggregates import top_label_count, sum_where
from viewmill.functions.utc import MINUTE, hour_of_day, period_number
from viewmill.operators.shaping import pushdown_barrier
from viewmill.workspace import materialize

ANOMALY_FEATURES = (
    "event_count",
    "peak_minute_count",
    "active_minutes",
    "product_count",
    "category_count",
    "hours_of_day",
)
# The 99.9th percentile of the chi-squared distribution with one degree of freedom per feature.
_SQUARED_SCORE_THRESHOLD = 22.46
# Added to every variance so that a near-constant feature cannot dominate the score.
_VARIANCE_FLOOR = 0.01


def score_users(views: DataFrame) -> DataFrame:
    """Return each user's `ANOMALY_FEATURES`, `score`, `leading_signal` and `is_unusual` flag.

    The score is the Mahalanobis distance of the log-transformed features from those of normal
    users, and `leading_signal` is the feature that contributes most. The score is high for extreme
    values and for unusual combinations, such as many views of very few products. The distribution
    is fitted twice, the second time without the first fit's outliers, so that bots do not bias it.
    """
    user_features = materialize(compute_browsing_features(views))
    inliers = _add_anomaly_scores(user_features, normal=user_features).filter(
        ~col("is_unusual")
    )
    return _add_anomaly_scores(user_features, normal=inliers)


def compute_browsing_features(views: DataFrame) -> DataFrame:
    """Compute per-user features for view volume, rate, diversity and time-of-day coverage."""
    dimensions = ["minute", "hour", "product_id", "category"]
    time_columns = {
        "minute": period_number("event_time", MINUTE),
        "hour": hour_of_day("event_time"),
    }
    return (
        views.withColumns(time_columns)
        .groupingSets(
            [["user_id", dimension] for dimension in dimensions], "user_id", *dimensions
        )
        .count()
        .groupBy("user_id")
        .agg(
            sum_where(col("minute").isNotNull(), "count").alias("event_count"),
            top_label_count("minute", "count").alias("peak_minute_count"),
            count("minute").alias("active_minutes"),
            count("product_id").alias("product_count"),
            count("category").alias("category_count"),
            count("hour").alias("hours_of_day"),
        )
    )


def _add_anomaly_scores(user_features: DataFrame, normal: DataFrame) -> DataFrame:
    means, precision = _fit_gaussian(normal)
    deviations = {
        f"{feature}_offset": log1p(feature) - mean
        for feature, mean in zip(ANOMALY_FEATURES, means.tolist(), strict=True)
    }
    # Each feature's contribution to the squared distance.
    contributions = {
        f"{feature}_part": col(deviation) * sum(map(mul, map(col, deviations), weights))
        for feature, deviation, weights in zip(
            ANOMALY_FEATURES, deviations, precision.tolist(), strict=True
        )
    }
    squared_distance = greatest(sum(map(col, contributions)), lit(0.0))
    top_feature_index = array_position(
        array(*contributions), greatest(*contributions)
    ).cast("int")
    return (
        user_features.select("*", pushdown_barrier(**deviations))
        .withColumns(contributions)
        .select(
            *user_features.columns,
            sqrt(squared_distance).alias("score"),
            element_at(lit(list(ANOMALY_FEATURES)), top_feature_index).alias(
                "leading_signal"
            ),
            (squared_distance > _SQUARED_SCORE_THRESHOLD).alias("is_unusual"),
        )
    )


def _fit_gaussian(user_features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and inverse covariance matrix of the log-transformed features."""
    log_features = user_features.selectExpr(
        *(f"log1p({feature}) AS {feature}" for feature in ANOMALY_FEATURES)
    )
    moment_exprs = [
        *ANOMALY_FEATURES,
        *(
            f"{left} * {right}"
            for left, right in product(ANOMALY_FEATURES, ANOMALY_FEATURES)
        ),
    ]
    moments = np.array(
        log_features.selectExpr(
            *(f"coalesce(avg({expr}), 0)" for expr in moment_exprs)
        ).first()
    )
    num_features = len(ANOMALY_FEATURES)
    means = moments[:num_features]
    covariance = moments[num_features:].reshape(num_features, num_features) - np.outer(
        means, means
    )
    return means, np.linalg.inv(covariance + _VARIANCE_FLOOR * np.eye(num_features))
