"""Predict next-day return visits for existing users with logistic regression."""

from __future__ import annotations

import logging
from operator import mul

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    exp,
    expr,
    inline,
    lit,
    log,
    median,
    struct,
    when,
)

from viewmill.functions.aggregates import sum_where
from viewmill.functions.utc import DAY, HOUR, period_number
from viewmill.workspace import materialize

logger = logging.getLogger(__name__)

_HORIZON_HOURS = DAY // HOUR
_TRAINING_DAYS = 2
# The view count that gives a fallback probability of 0.5 when no model can be fitted.
_EVEN_ODDS_VIEWS = 4


def predict_returns(
    views: DataFrame, cutoff: Column, regularization: float = 0.05
) -> DataFrame:
    """Predict the `probability` of a next-day view for each user seen before the midnight `cutoff`.

    The model is trained on a snapshot from one day earlier, or two if that one lacks either class.
    Views at or after the cutoff never leak into it; `came_back` is returned only for evaluation. If
    neither snapshot is usable, a warning is logged and the probability falls back to an increasing
    function of `past_views`.
    """
    hour = (period_number("event_time", HOUR) - period_number(cutoff, HOUR)).alias(
        "hour"
    )
    histories = array(
        *(
            _history_at_cutoff(-days * _HORIZON_HOURS)
            for days in range(_TRAINING_DAYS + 1)
        )
    )
    user_snapshots = materialize(
        views.groupBy("user_id", hour)
        .count()
        .groupBy("user_id")
        .agg(inline(histories))
        .filter(col("past_views") > 0)
    )
    snapshot_stats = (
        user_snapshots.groupBy("moment")
        .agg(
            expr("count(DISTINCT came_back) AS outcomes"),
            median("hours_known").alias("span"),
        )
        .orderBy(desc("moment"))
        .take(_TRAINING_DAYS + 1)
    )
    if training_stats := next(
        (row for row in snapshot_stats if row.moment < 0 and row.outcomes == 2), None
    ):
        training_data = user_snapshots.filter(
            col("moment") == training_stats.moment
        ).select(
            array_to_vector(array(_build_features(training_stats.span))).alias(
                "features"
            ),
            col("came_back").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=regularization, tol=1e-4).fit(training_data)
        terms = map(
            mul, _build_features(snapshot_stats[0].span), model.coefficients.tolist()
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        logger.warning(
            "no day before the cut shows both outcomes, so no return model is fitted"
        )
        probability = col("past_views") / (col("past_views") + _EVEN_ODDS_VIEWS)
    current_snapshot = user_snapshots.filter(col("moment") == 0)
    return current_snapshot.select(
        "user_id", "past_views", "came_back", probability.alias("probability")
    )


def _history_at_cutoff(cutoff_hour: int) -> Column:
    """Aggregate a user's activity before `cutoff_hour` and label whether they return within a day."""
    hour = col("hour")
    past_hour = when(hour < cutoff_hour, hour)
    return struct(
        lit(cutoff_hour).alias("moment"),
        sum_where(hour < cutoff_hour, "count").alias("past_views"),
        count(past_hour).alias("active_hours"),
        (cutoff_hour - F.min(past_hour)).alias("hours_known"),
        (cutoff_hour - F.max(past_hour)).alias("hours_idle"),
        bool_or(hour.between(cutoff_hour, cutoff_hour + _HORIZON_HOURS - 1)).alias(
            "came_back"
        ),
    )


def _build_features(median_history_hours: float) -> list[Column]:
    """Build log-transformed activity rate and recency features.

    Counts are normalised to rates because more history is available at prediction time than in
    training. The denominator is the median history length, which is robust to outlier timestamps.
    """
    return [
        log(col("past_views") / median_history_hours),
        log(col("active_hours") / median_history_hours),
        log("hours_idle"),
    ]
