"""Tests for the ML jobs: exact invariants on all datasets and accuracy on a holdout day."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from tests.support import datasets, plain
from tests.support.compare import assert_same_rows, parametrize_jobs, collect_rows
from tests.support.datasets import MINUTE, NOON, view
from viewmill.plans import models

HOUR, DAY = timedelta(hours=1), timedelta(days=1)


class TrainTestSplit:
    """A dataset's bronze rows, split by event time at the start of the latest arrival day."""

    def __init__(self, data_dir: str) -> None:
        self.bronze = datasets.read(data_dir, "bronze_views")
        latest_arrival = max(
            (row["kafka_timestamp"] for row in self.bronze), default=NOON
        )
        self.cut = latest_arrival.replace(hour=0, minute=0, second=0, microsecond=0)
        views = plain.user_views(self.bronze)
        self.past = [row for row in views if row["event_time"] < self.cut]
        self.future = [row for row in views if row["event_time"] >= self.cut]


def products_by_user(views: list[dict]) -> dict[int, set[int]]:
    products = defaultdict(set)
    for row in views:
        products[row["user_id"]].add(row["product_id"])
    return products


def area_under_roc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    margins = scores[labels][:, None] - scores[~labels]
    return float(np.mean((margins > 0) + 0.5 * (margins == 0)))


@parametrize_jobs(models.product_recommendations)
def test_recommendations_are_complete_unseen_and_beat_popularity_baseline(
    result, data_dir, sample_dir
):
    split = TrainTestSplit(data_dir)
    seen = products_by_user(split.past)
    holdout = products_by_user(split.future)
    viewer_counts = Counter(
        product for products in seen.values() for product in products
    )

    recommendations = defaultdict(list)
    for user, *entry in sorted(collect_rows(result)):
        recommendations[user].append(entry)

    assert recommendations.keys() == {
        user for user in seen if len(seen[user]) < len(viewer_counts)
    }
    for user, entries in recommendations.items():
        ranks, products, scores = zip(*entries, strict=True)
        unseen = viewer_counts.keys() - seen[user]
        assert ranks == tuple(range(1, min(10, len(unseen)) + 1))
        assert len(set(products)) == len(products) and set(products) <= unseen
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
    if data_dir == sample_dir:
        popular_products = sorted(
            viewer_counts, key=lambda product: (-viewer_counts[product], product)
        )
        baseline_hits = sum(
            len(
                holdout[user].intersection(
                    [p for p in popular_products if p not in seen[user]][:10]
                )
            )
            for user in seen
        )
        hits = sum(
            product in holdout[user]
            for user in recommendations
            for _, product, _ in recommendations[user]
        )
        assert baseline_hits >= 100 and hits >= 1.5 * baseline_hits


@parametrize_jobs(models.user_segments)
def test_segments_have_low_inertia_and_exact_centroid_distances(
    result, data_dir, sample_dir
):
    category_counts = defaultdict(Counter)
    for row in datasets.read(data_dir, "bronze_views"):
        if None not in (row["user_id"], row["product_id"], row["category"]):
            category_counts[row["user_id"]][row["category"]] += 1

    rows = sorted(collect_rows(result))

    assert [row[:2] for row in rows] == sorted(
        (user, counts.total()) for user, counts in category_counts.items()
    )
    if not rows:
        return
    users, totals, segments, distances = map(np.array, zip(*rows, strict=True))
    categories = sorted(set().union(*category_counts.values()))
    features = np.array(
        [[category_counts[user][name] for name in categories] for user in users]
    )
    features = features / totals[:, None]
    labels, cluster_indices = np.unique(segments, return_inverse=True)
    centroids = np.array([features[segments == label].mean(axis=0) for label in labels])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(labels) <= set(range(8))
    assert distances == pytest.approx(
        squared_distances[np.arange(len(users)), cluster_indices], abs=1e-12
    )
    assert len(np.unique(np.column_stack([features, cluster_indices]), axis=0)) == len(
        np.unique(features, axis=0)
    )
    if data_dir == sample_dir:
        assert distances.sum() <= 0.7 * ((features - features.mean(axis=0)) ** 2).sum()
        assert np.mean(squared_distances.argmin(axis=1) == cluster_indices) >= 0.95


@parametrize_jobs(models.category_traffic_forecast)
def test_forecast_covers_holdout_day_and_beats_mean_baseline(
    result, data_dir, sample_dir
):
    split = TrainTestSplit(data_dir)
    hourly_counts = Counter(
        (row["category"], (row["event_time"] - split.cut) // HOUR)
        for row in split.bronze
        if None not in (row["product_id"], row["category"], row["event_time"])
    )
    train_totals = {
        category: sum(hourly_counts[category, hour] for hour in range(-72, 0))
        for category, _ in hourly_counts
    }
    expected = [
        (
            category,
            split.cut + hour * HOUR,
            hourly_counts[category, hour],
            view_count / 72,
        )
        for category, view_count in train_totals.items()
        for hour in range(24)
        if view_count
    ]

    rows = collect_rows(result)

    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(math.isfinite(row[-1]) and row[-1] >= 0 for row in rows)
    if data_dir == sample_dir:
        actual, baseline, forecast = np.array([row[2:] for row in rows]).T
        assert (
            np.abs(forecast - actual).mean() <= 0.9 * np.abs(baseline - actual).mean()
        )


@parametrize_jobs(models.return_visit_prediction)
def test_return_probabilities_meet_auc_threshold_and_are_calibrated(
    result, data_dir, sample_dir
):
    split = TrainTestSplit(data_dir)
    view_counts = Counter(row["user_id"] for row in split.past)
    returning_users = {
        row["user_id"] for row in split.future if row["event_time"] < split.cut + DAY
    }

    rows = collect_rows(result)

    expected = [
        (user, count, user in returning_users) for user, count in view_counts.items()
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(0 <= row[-1] <= 1 for row in rows)
    if data_dir == sample_dir:
        _, past_view_counts, labels, probabilities = zip(*rows, strict=True)
        baseline_auc = area_under_roc(past_view_counts, labels)
        assert area_under_roc(probabilities, labels) >= baseline_auc - 0.02
        assert abs(np.mean(probabilities) - np.mean(labels)) <= 0.15


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (models.product_recommendations, []),
        (models.category_traffic_forecast, ["actual_count"]),
        (models.return_visit_prediction, ["came_back"]),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, sample_dir, tmp_path, job, outcome
):
    split = TrainTestSplit(sample_dir)
    train_rows = [
        row for row in split.bronze if (row["event_time"] or NOON) < split.cut
    ]
    cutoff_sentinel = view(None, kafka_timestamp=split.cut)
    train_dir = datasets.write(tmp_path, bronze_views=[*train_rows, cutoff_sentinel])

    assert_same_rows(
        job(spark, train_dir).drop(*outcome), job(spark, sample_dir).drop(*outcome)
    )


def test_calibration_is_robust_to_traffic_spike_on_training_day(
    spark, sample_dir, tmp_path
):
    split = TrainTestSplit(sample_dir)
    users = {row["user_id"] for row in split.past}
    spike_views = [view(split.cut - 5 * HOUR, user_id=user) for user in users]
    data_dir = datasets.write(tmp_path, bronze_views=split.bronze + spike_views)

    predictions = models.return_visit_prediction(spark, data_dir).toArrow()

    assert (
        abs(np.mean(predictions["probability"]) - np.mean(predictions["came_back"]))
        <= 0.15
    )


@pytest.mark.parametrize("days_back", [range(5, 75), range(5, 105), [1_800]], ids=len)
def test_calibration_is_robust_to_sparse_historical_views(
    spark, sample_dir, tmp_path, days_back
):
    split = TrainTestSplit(sample_dir)
    users = sorted({row["user_id"] for row in split.past})
    historical_views = [
        view(split.cut - days * DAY, user_id=users[days % 50]) for days in days_back
    ]
    data_dir = datasets.write(tmp_path, bronze_views=split.bronze + historical_views)

    predictions = models.return_visit_prediction(spark, data_dir).toArrow()

    assert (
        abs(np.mean(predictions["probability"]) - np.mean(predictions["came_back"]))
        <= 0.15
    )


def test_segments_recover_known_clusters_across_200_categories(spark, tmp_path):
    rng = Random(3)
    views = [
        view(user_id=user, category=f"aisle {user % 8 * 25 + rng.randrange(25)}")
        for user in range(400)
        for _ in range(100)
    ]

    segments_df = models.user_segments(
        spark, datasets.write(tmp_path, bronze_views=views)
    )

    label_pairs = {
        (user % 8, segment) for user, _, segment, _ in collect_rows(segments_df)
    }
    assert len(label_pairs) == len({segment for _, segment in label_pairs}) == 8


def test_return_prediction_falls_back_without_training_day(spark, tmp_path, caplog):
    views = [
        view(user_id=1),
        view(user_id=2),
        view(user_id=2),
        view(NOON + DAY, user_id=2),
    ]
    data_dir = datasets.write(tmp_path, bronze_views=views)

    one_view_user, two_view_user = sorted(
        collect_rows(models.return_visit_prediction(spark, data_dir))
    )

    assert (one_view_user[:3], two_view_user[:3]) == ((1, 1, False), (2, 2, True))
    assert 0 < one_view_user[3] < two_view_user[3] < 1
    assert "no return model is fitted" in caplog.text


@parametrize_jobs(models.unusual_user_scores)
def test_every_user_has_finite_anomaly_score(result, data_dir):
    view_counts = Counter(
        row["user_id"] for row in plain.user_views(TrainTestSplit(data_dir).bronze)
    )

    assert_same_rows(result.select(["user_id", "event_count"]), view_counts.items())
    assert all(
        math.isfinite(score) and score >= 0 for score in result["score"].to_pylist()
    )


def test_bots_below_crawler_thresholds_have_highest_anomaly_scores(spark, tmp_path):
    rng, views = Random(6), []
    for user in range(400):
        for _ in range(rng.randrange(1, 4)):
            session_start = NOON + rng.randrange(3_000) * MINUTE
            for _ in range(rng.randrange(2, 8)):
                product, event_time = (
                    rng.randrange(300),
                    session_start + 6 * rng.random() * MINUTE,
                )
                category = f"aisle {product % 9}"
                views.append(
                    view(
                        event_time, user_id=user, product_id=product, category=category
                    )
                )
    polling_views = [view(NOON + 20 * step * MINUTE, user_id=-1) for step in range(30)]
    scraper_views = [
        view(NOON, user_id=-2, product_id=product) for product in range(19)
    ]
    data_dir = datasets.write(
        tmp_path, bronze_views=views + polling_views + scraper_views
    )

    ranked_users = (
        models.unusual_user_scores(spark, data_dir)
        .orderBy("score", ascending=False)
        .collect()
    )

    assert {row.user_id for row in ranked_users[:2] if row.is_unusual} == {-1, -2}
    assert sum(row.is_unusual for row in ranked_users) <= 10
