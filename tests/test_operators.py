"""Tests comparing the generic operators with simple single-node reference implementations."""

import statistics
from datetime import date, timedelta
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, last, ntile, zeroifnull

from tests.helpers import assert_same_rows, parse_timestamp, make_df, rows
from viewlake.operators import profile, ranks, sequence
from viewlake.operators.components import connected_components
from viewlake.operators.latest import latest_per_key_weekly, latest_per_key
from viewlake.operators.neighbours import nearest_neighbours

EVENT_SCHEMA = "key string, time timestamp_ntz, value bigint"


def generate_events(
    seed,
    rows_per_key=(("hot", 400), ("sparse", 12), ("single", 1), (None, 9)),
    minutes=2.5,
):
    """Generate rows ordered by time within each key, with a mix of dense and empty hours."""
    rng = Random(seed)
    return [
        (
            key,
            parse_timestamp("2025-01-01") + timedelta(minutes=n * minutes),
            rng.choice([None] * 3 + [n]),
        )
        for key, num_rows in rows_per_key
        for n in sorted(rng.sample(range(1000), num_rows))
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_latest_per_key_returns_full_rows_regardless_of_partitioning(spark, partitions):
    records = [
        ("a", None, 9),
        ("a", 1, 2),
        ("a", 1, 3),
        ("a", 1, 3),
        ("b", None, 1),
        (None, 4, 1),
    ]
    df = make_df(spark, "key string, time int, batch int", [*records, (None, 5, None)])
    latest_df = latest_per_key(df.repartition(partitions), ["key"], ["time", "batch"])
    assert rows(latest_df) == [(None, 5, None), ("a", 1, 3), ("b", None, 1)]


def test_bucketed_window_operators_match_native_window_functions(spark):
    df = make_df(spark, EVENT_SCHEMA, generate_events(1))
    ordering = sequence.Ordering.by_hour(["key"], "time")
    window = Window.partitionBy("key").orderBy("time")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    key_window = Window.partitionBy("key")
    sums = zeroifnull(F.sum("value").over(preceding_window)), F.sum("value").over(
        key_window
    )
    for operator, expected in [
        (sequence.with_previous, [lag("value").over(window)]),
        (sequence.with_last_known, [last("value", True).over(preceding_window)]),
        (sequence.with_running_totals, sums),
    ]:
        assert rows(operator(df, ordering, "value")) == rows(df.select("*", *expected))


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark):
    left = generate_events(2)
    right = generate_events(3, [("hot", 300), ("sparse", 2), ("other", 5)])
    expected = []
    for key, time, value in left:
        candidates = [row[1:] for row in right if row[0] == key and row[1] <= time]
        expected.append(
            (key, time, value, *(candidates[-1] if candidates else (None, None)))
        )
    right_df = make_df(spark, "key string, known_at timestamp_ntz, known bigint", right)
    joined_df = sequence.as_of_join(
        make_df(spark, EVENT_SCHEMA, left), right_df, ["key"], "time", "known_at"
    )
    assert_same_rows(rows(joined_df), expected)


def test_latest_per_key_weekly_returns_latest_row_as_of_each_week(spark):
    boundary_records = [
        ("edge", parse_timestamp("2025-01-13"), 1),
        ("edge", parse_timestamp("2025-01-19 23:59:59"), 2),
    ]
    records = generate_events(4, minutes=60) + boundary_records
    as_of_dates = [date(2025, 1, 13) + timedelta(weeks=n) for n in range(3)]
    expected = [
        (as_of, *list(group)[-1])
        for as_of in as_of_dates
        for _, group in groupby(
            (r for r in records if r[1].date() < as_of), lambda r: r[0]
        )
    ]
    df = make_df(spark, EVENT_SCHEMA, records)
    weekly_df = latest_per_key_weekly(
        df, ["key"], "time", as_of_dates[0], as_of_dates[-1] + timedelta(days=6)
    )
    assert_same_rows(rows(weekly_df), expected)


def test_medians_are_exact(spark):
    rng = Random(5)
    groups = {
        "odd": [rng.gauss(0, 100) for _ in range(301)],
        "close": [1 + rng.random() / 1e6 for _ in range(200)],
        "ties": [0.0] * 50 + [-0.0] * 10 + [7.0] * 60,
        "one": [-3.0],
    }
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = make_df(spark, "key string, value double", [*records, ("none", None)])
    assert_same_rows(
        rows(ranks.mean_and_median(df, ["key"], "value")),
        [
            (key, len(v), statistics.fmean(v), statistics.median(v))
            for key, v in groups.items()
        ],
    )


@pytest.mark.parametrize("size", [3, 1003])
def test_with_tile_matches_ntile(spark, size):
    df = spark.range(size).selectExpr("id % 3 AS level", "id")
    expected = df.withColumn("tile", ntile(5).over(Window.orderBy("level", "id")) - 1)
    assert rows(ranks.with_tile(df, ["level", "id"], 5)) == rows(expected)


def test_profiles_and_previews_small_table(spark):
    df = make_df(spark, "id int, name string", [(2, ""), (1, None), (3, "c")])
    assert rows(profile.profile_table(df)) == [
        ("id", "int", 3, 3),
        ("name", "string", 3, 2),
    ]
    assert rows(profile.profile_table(df.limit(0)), "row_count") == [(0,), (0,)]
    assert rows(profile.preview_head(df, ["id"]), "position", "id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert rows(profile.preview_tail(df, ["id"], 2), "position", "id") == [
        (1, 2),
        (2, 3),
    ]


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = Random(6)
    nodes = rng.sample(range(10**6), 1500)
    chain = nodes[:400]
    star = nodes[400:1498]
    pair = nodes[1498:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        pair,
        pair[::-1],
        (-1, -1),
    ]
    edges_df = make_df(spark, "a int, b int", map(tuple, edges))
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in sorted(component)[1:]
    ]
    assert rows(connected_components(edges_df, "a", "b")) == sorted(expected)


@pytest.mark.parametrize(
    ("size", "slice_size"), [(0, 9), (1, 9), (4, 9), (6000, 9000), (900, 40)]
)
def test_nearest_neighbours_are_exact(spark, size, slice_size):
    rng = np.random.default_rng(7)
    points = rng.random((size, 6)) ** rng.integers(1, 9, (size, 1))
    # Snap half of the points to a coarse grid to create distance ties, and make one an outlier.
    points[::2], points[:1] = np.floor(points[::2] * 4) / 4, 1000
    points = np.unique(points, axis=0)
    points_df = make_df(
        spark, "id bigint, point array<double>", enumerate(points.tolist())
    )

    neighbours_by_id = [[] for _ in points]
    for point_id, neighbour_id, distance in nearest_neighbours(
        points_df, 5, slice_size
    ).collect():
        assert distance == pytest.approx(
            np.linalg.norm(points[point_id] - points[neighbour_id])
        )
        neighbours_by_id[point_id].append((distance, neighbour_id))
    for point, neighbours in zip(points, neighbours_by_id):
        expected_distances = np.sort(np.linalg.norm(points - point, axis=1))[1:6]
        assert len(set(neighbours)) == len(expected_distances)
        assert np.allclose(
            sorted(distance for distance, _ in neighbours),
            expected_distances,
            atol=1e-12,
        )
