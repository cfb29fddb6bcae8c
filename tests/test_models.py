"""Model tests based on brute-force references, synthetic ground truth and holdout accuracy."""

import math
from collections import Counter
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    make_df,
    rows,
)
from viewlake.models import forecast, shapes, visitors
from viewlake.plans import common, models
from viewlake.plans.definitions import load_sql
from viewlake.sources.inputs import read_input


def make_curves_df(spark, arrays):
    records = [
        {"media_id": f"m{n:04d}", "engagement_data": views}
        for n, views in enumerate(arrays)
    ]
    return make_df(spark, "engagement_snapshots", records)


def expected_shapes(curves):
    shape_by_id = {}
    for media_id, views in rows(curves, "media_id", "engagement_data"):
        samples = (
            [views[(len(views) - 1) * k // 10] for k in range(11)] if views else [None]
        )
        if None not in samples and samples[0] > 0:
            shape_by_id[media_id] = np.array(samples[1:]) / samples[0]
    return shape_by_id


@pytest.fixture(
    params=["catalogue", "odd", "mostly one shape", "two shapes", "one", "none"]
)
def curves(request, spark):
    if request.param in ("catalogue", "odd"):
        fixture_name = (
            "large_data_dir" if request.param == "catalogue" else "odd_data_dir"
        )
        return common.read_latest_curves(spark, request.getfixturevalue(fixture_name))
    arrays = {
        "mostly one shape": [[10, 5]] * 300 + [[10, n] for n in (1, 2, 2, 3, 7, 9, 90)],
        "two shapes": [[3, 1], [6, 2], [9, 3], [1], [0, 4], [5, None], []],
        "one": [[2, 1]],
        "none": [None],
    }
    return make_curves_df(spark, arrays[request.param])


def test_similar_media_match_brute_force_nearest_neighbours(curves):
    shape_by_id = expected_shapes(curves)
    neighbours_by_id = {media_id: [] for media_id in shape_by_id}
    for media_id, rank, neighbour_id, distance in rows(
        shapes.find_similar_media(curves)
    ):
        assert neighbour_id != media_id and rank == len(neighbours_by_id[media_id]) + 1
        assert distance == pytest.approx(
            np.linalg.norm(shape_by_id[media_id] - shape_by_id[neighbour_id]), abs=1e-12
        )
        neighbours_by_id[media_id].append((neighbour_id, distance))
    points = np.array(list(shape_by_id.values()))
    for media_id, neighbours in neighbours_by_id.items():
        expected_distances = np.sort(
            np.linalg.norm(points - shape_by_id[media_id], axis=1)
        )[1:6]
        assert list(dict(neighbours).values()) == pytest.approx(
            list(expected_distances), abs=1e-12
        )


def test_clustering_converges_and_beats_retention_quantile_baseline(curves):
    shape_by_id = expected_shapes(curves)
    result = rows(shapes.cluster_shapes(curves))
    assert [row[:2] for row in result] == [
        (media_id, list(shape)) for media_id, shape in shape_by_id.items()
    ]
    if not result:
        return
    points, labels, distances = (
        np.array([row[n] for row in result]) for n in (1, 2, 3)
    )
    num_clusters = min(5, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(num_clusters))

    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels], abs=1e-9
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.98
    quintiles = np.array_split(points[np.argsort(points.sum(axis=1), kind="stable")], 5)
    baseline_sse = sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quintiles if len(group)
    )
    assert (distances**2).sum() <= baseline_sse + 1e-9


def test_clustering_raises_if_not_converged(spark):
    curves = make_curves_df(spark, [[10, n] for n in range(9)])
    with pytest.raises(RuntimeError, match="still moved"):
        shapes.cluster_shapes(curves, max_passes=1)


def test_decay_fit_recovers_known_rate(spark):
    halving_curve = [1024, 512, None, 128, 0, 32]
    fits = rows(
        shapes.fit_exponential_decay(
            make_curves_df(spark, [halving_curve, [7, 7, 7], [9, 3], None])
        )
    )
    assert_same_rows(fits, [("m0000", 4, math.log(2), 1024.0, 1.0)])


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank()
    num_positives = labels.sum()
    return (
        (ranks[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labels) - num_positives)
    )


@pytest.mark.parametrize("fixture", ["data_dir", "large_data_dir"])
def test_return_scores_beat_recency_and_constant_baselines(spark, request, fixture):
    predictions = models.visitor_return_model(
        spark, request.getfixturevalue(fixture)
    ).toPandas()
    assert (
        predictions.visitor_key.is_unique
        and predictions.return_score.between(0, 1).all()
    )
    recency_auc = area_under_curve(predictions.last_seen, predictions.returned)
    assert (
        area_under_curve(predictions.return_score, predictions.returned) > recency_auc
    )
    assert (
        (predictions.return_score - predictions.returned) ** 2
    ).mean() < predictions.returned.var(ddof=0)


def test_return_scores_ignore_records_on_or_after_cutoff(spark, data_dir):
    records = read_input(spark, data_dir, "visitor_records")
    cutoff = date(2025, 9, 3)
    pre_cutoff_records = records.where(col("batch_ts") < "2025-09-03")
    result = visitors.predict_return_probability(records, cutoff)
    pre_cutoff_result = visitors.predict_return_probability(
        pre_cutoff_records.union(pre_cutoff_records), cutoff
    )
    assert rows(result.drop("returned")) == rows(pre_cutoff_result.drop("returned"))
    assert_matches_sql(
        result.drop("return_score"), load_sql("return_outcomes"), data_dir
    )


@pytest.mark.parametrize(
    "days",
    [[], ["09-02"], ["07-01"], ["07-01", "08-20"]],
    ids=["none", "new", "gone", "loyal"],
)
def test_return_model_handles_insufficient_training_data(spark, days):
    records = [
        {"visitor_key": key, "batch_ts": parse_timestamp(f"2025-{day}")}
        for key in "ab"
        for day in days
    ]
    predictions = visitors.predict_return_probability(
        make_df(spark, "visitor_records", records), date(2025, 9, 3)
    )
    assert [0 <= score <= 1 for (score,) in rows(predictions, "return_score")] == [
        True
    ] * 2 * bool(days)


def test_forecast_beats_naive_last_week_baseline(spark, large_data_dir):
    result = models.media_play_forecast(spark, large_data_dir)
    log_plays = np.log1p(result.toPandas().set_index("media_id"))
    assert (
        len(log_plays) >= 1000
        and np.isfinite(log_plays).all(axis=None)
        and (log_plays >= 0).all(axis=None)
    )
    msle = (log_plays.sub(log_plays.actual_plays, axis=0) ** 2).mean()
    assert msle.forecast_plays < msle.last_week_plays


def test_forecast_ignores_snapshots_on_or_after_cutoff(spark, odd_data_dir):
    snapshots = read_input(spark, odd_data_dir, "media_snapshots")
    cutoff = date(2025, 9, 24)
    result = forecast.forecast_plays(snapshots, cutoff)
    pre_cutoff_result = forecast.forecast_plays(
        snapshots.where("snapshot_ts < '2025-09-24'"), cutoff
    )
    assert rows(result.drop("actual_plays")) == rows(
        pre_cutoff_result.drop("actual_plays")
    )
    assert_matches_sql(
        result.drop("forecast_plays"), load_sql("forecast_outcomes"), odd_data_dir
    )


@pytest.mark.parametrize(("day", "expected"), [("09-20", 40.0), ("07-01", 0.0)])
def test_forecast_handles_insufficient_training_data(spark, day, expected):
    snapshots = make_df(
        spark, "media_snapshots", [("a", parse_timestamp(f"2025-{day}"), 50, 40)]
    )
    result = forecast.forecast_plays(snapshots, date(2025, 9, 24))
    assert rows(result, "forecast_plays") == [(expected,)]


def test_flags_bots_and_kiosks_but_not_highly_active_humans(spark):
    # All visitors and emails are synthetic.
    def make_visit(key, hour, load_count, email=None):
        last_active_at = (
            parse_timestamp("2025-06-01") + timedelta(hours=hour)
        ).isoformat()
        return {
            "visitor_key": key,
            "last_active_at": last_active_at,
            "load_count": load_count,
            "visitor_identity": {"email": email},
        }

    rng = Random(3)
    human_visits = [
        make_visit(
            f"p{n}",
            hour,
            1 + visit_idx + rng.randrange(3),
            f"p{n}@example.com" if n % 5 else None,
        )
        for n in range(500)
        for visit_idx, hour in enumerate(
            sorted(rng.sample(range(2400), rng.choice([1, 1, 2, 4, 40])))
        )
    ]
    anomalous_visits = [
        *(make_visit("crawler", n / 6, n) for n in range(300)),
        make_visit("reloader", 5, 90_000),
        *(make_visit("kiosk", 30 * n, n, f"guest{n}@example.com") for n in range(60)),
        *[make_visit("copied", 1, 1)] * 900,
        {"visitor_key": "blank"},
        make_visit(None, 1, 10**6),
    ]
    predictions = visitors.detect_automated_visitors(
        make_df(spark, "visitor_records", human_visits + anomalous_visits)
    )
    assert rows(predictions.where("is_automated"), "visitor_key", "reason") == [
        ("crawler", "peak_daily_visits"),
        ("kiosk", "emails"),
        ("reloader", "loads_per_day"),
    ]
    assert (
        predictions.where("automation_score >= 0 AND NOT is_automated").count() == 502
    )


def test_top_human_visitors_excludes_kiosk_key(spark, data_dir):
    key_counts = Counter(
        rows(read_input(spark, data_dir, "visitor_records"), "visitor_key")
    )
    ((kiosk_key, _),) = key_counts.most_common(1)
    top_keys = rows(models.top_human_visitors(spark, data_dir), "visitor_key")
    assert len(top_keys) == 10 and kiosk_key not in top_keys and (None,) not in top_keys
