"""Tests that compare reports on small inputs with hand-calculated results."""

from datetime import date, timedelta
from itertools import accumulate

import pytest

from tests.helpers import assert_same_rows, parse_timestamp, rows
from tests.odd_data import write_tables
from viewlake.plans.catalog import QUERIES


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: rows(
        QUERIES[name](spark, write_tables(tmp_path, tables))
    )


def make_curve_rows(*views_and_rewatches):
    return [
        (m, parse_timestamp("2025-09-10"), 0.5, *arrays)
        for m, arrays in zip("abc", views_and_rewatches)
    ]


def make_visitor_records(*records):
    columns = ["visitor_key", "created_at", "last_active_at", "batch_ts", "load_count"]
    return [
        {
            **dict(zip(columns, record)),
            "play_count": 0,
            "batch_id": batch_id,
            "record_no": 0,
        }
        for batch_id, record in enumerate(records)
    ]


def test_play_spikes_require_week_of_history_and_exceed_triple_median_gain(query):
    totals = accumulate([0, 10, 10, 10, 10, 10, 10, 90, 30, 31])
    snapshots = [
        ("a", parse_timestamp("2025-09-01") + timedelta(n), 0, plays)
        for n, plays in enumerate(totals)
    ]
    assert query("media_play_spikes", media_snapshots=snapshots) == [
        ("a", date(2025, 9, 10), 31, 8, 10.0)
    ]


def test_trending_media_ranks_by_week_over_week_growth(query):
    plays = {
        "steady": (0, 40, 80),
        "rising": (10, 20, 50),
        "new": (None, None, 20),
        "x": (0, 0, 9),
    }
    snapshots = [
        (media_id, parse_timestamp(f"2025-09-{day}"), 0, count)
        for media_id, counts in plays.items()
        for day, count in zip((16, 23, 30), counts)
    ]
    tracked = [("steady", 1), ("rising", 1), ("new", 1)]
    assert query(
        "trending_media", media_snapshots=snapshots, tracked_media=tracked
    ) == [
        (1, 1, "new", 20, 0, 20),
        (1, 2, "rising", 30, 10, 20),
    ]


def test_class_transitions_include_those_caused_by_nulls(query):
    days = [parse_timestamp(f"2025-09-0{day}") for day in (1, 2, 3)]
    daily_stats = [(400, 0.1, 99.0), (500, 0.19, 100.0), (1000, None, 499.0)]
    snapshots = [("a", day, 0, *stats) for day, stats in zip(days, daily_stats)] * 2
    assert query("media_class_transitions", media_snapshots=snapshots) == [
        ("a", days[1], "engagement_class", "Low Engagement", "Medium Engagement"),
        ("a", days[1], "hours_class", "Low", "Medium"),
        ("a", days[2], "play_rate_class", "Medium", "Low"),
    ]


def test_reports_every_rule_violation_per_snapshot(query):
    days = [parse_timestamp(f"2025-09-0{day}") for day in (1, 2, 3)]
    daily_stats = [
        (9, 5, 1.0, 1.0, 0.5, 4),
        (4, 5, 1.1, 1.0, 0.5, None),
        (9, 5, 0.5, -1.0, 0.5, 1),
    ]
    snapshots = [("a", day, *stats) for day, stats in zip(days, daily_stats)]
    day_two_violations = [
        "counter_fell",
        "missing_value",
        "plays_above_loads",
        "ratio_above_one",
    ]
    assert query("media_stats_quality", media_snapshots=snapshots) == [
        *(("a", days[1], rule) for rule in day_two_violations),
        ("a", days[2], "negative_value"),
    ]


def test_retention_quartiles(query):
    curves = make_curve_rows([[10, 12, 5, None, 4]], [[0, 3]])
    assert query("retention_quartiles", engagement_snapshots=curves) == [
        ("a", 5, 10, 1.2, 0.5, None, 0.4, 4)
    ]


def test_drop_offs_skip_nulls_and_break_ties_by_earliest_position(query):
    curves = make_curve_rows([[20, 16, 8, None, 1, 5, 1, 0]], [[1, 2]])
    assert query("drop_off_points", engagement_snapshots=curves) == [
        ("a", 1, 2, 8, 0.5),
        ("a", 2, 1, 4, 0.2),
        ("a", 3, 6, 4, 0.8),
    ]


def test_rewatch_hotspots_are_contiguous_ranges(query):
    curves = make_curve_rows([[10, 30, 11, 0, 4, 4], [1, 9, 1, 5, 2]])
    assert query("rewatch_hotspots", engagement_snapshots=curves) == [
        ("a", 0, 1, 40, 10, 0.25),
        ("a", 4, 4, 4, 2, 0.5),
    ]


def test_retention_benchmark_weights_media_equally(query):
    curves = make_curve_rows(
        [[10] * 9 + [1]], [[100] * 18 + [10, 30]], [[10] * 9 + [9]]
    )
    expected = [("short", decile, 3, 1.0, 1.0) for decile in range(9)] + [
        ("short", 9, 3, 0.4, 0.2)
    ]
    assert_same_rows(
        query("retention_benchmark", engagement_snapshots=curves), expected
    )


def test_period_curves_exclude_trimmed_videos(query):
    start = parse_timestamp("2025-08-31")
    end = parse_timestamp("2025-09-10")
    curves = make_curve_rows([[9, 2], [4, 4]], [[9]]) + [
        (m, start, 0.5, [5, 3], [1]) for m in "ab"
    ]
    assert query("period_engagement_curve", engagement_snapshots=curves) == [
        ("a", 0, start, end, 4, 3),
        ("a", 1, start, end, -1, None),
    ]


def test_cohorts_start_on_monday_in_utc(query):
    landed_at = parse_timestamp("2025-09-30")
    records = make_visitor_records(
        ("a", "2025-09-01T00:00:00Z", "2025-09-07T23:00:00Z", landed_at),
        ("a", "2025-09-09T00:00:00Z", "2025-09-14T23:00:00-02:00", landed_at),
        ("b", "2025-09-08T01:00:00+02:00", "2025-08-01T00:00:00Z", landed_at),
        ("c", "junk", "2025-09-02T00:00:00Z", landed_at),
    )
    assert query("visitor_cohort_retention", visitor_records=records) == [
        (date(2025, 9, 1), 0, 2, 1, 0.5),
        (date(2025, 9, 1), 2, 2, 1, 0.5),
    ]


def test_segment_migration_uses_only_records_ingested_before_cutoff(query):
    records = make_visitor_records(
        ("a", None, "2025-08-25T00:00:00Z", parse_timestamp("2025-08-26"), 3),
        ("b", None, "2025-08-24T00:00:00Z", parse_timestamp("2025-08-26"), 1),
        ("b", None, "2025-09-24T00:00:00Z", parse_timestamp("2025-09-25"), 2),
        ("c", None, "2025-08-30T00:00:00Z", parse_timestamp("2025-09-01"), 2),
        ("d", None, "2025-09-30T00:00:00Z", parse_timestamp("2025-10-01"), 2),
    )
    assert query("rf_segment_migration", visitor_records=records) == [
        ("Active", "Infrequent", 1),
        ("Dormant", "Active", 1),
        ("New", "Dormant", 1),
    ]


def test_schema_inference_handles_deep_nesting_and_unusual_keys(query):
    # Synthetic payloads: one contains a lone surrogate and one is truncated.
    payloads = ['{"a": 1, "a": [2.5, null, "x"]}', '{"a": [true], "\\ud83d": 1}', "{"]
    payloads.append("[" * 8 + "]" * 8)
    files = [
        (str(n), parse_timestamp(f"2025-10-0{n}"), payload)
        for n, payload in enumerate(payloads, 1)
    ]
    actual = [
        (*row[1:5], row[5].day)
        for row in query("infer_payload_schema", media_files=files)
    ]
    assert actual == [
        ("$", "array", 1, 1, 4),
        ("$", "object", 2, 2, 1),
        ("$.?", "number", 1, 1, 2),
        ("$.a", "array", 2, 2, 1),
        ("$.a[]", "boolean", 1, 1, 2),
        *(("$.a[]", json_type, 1, 1, 1) for json_type in ("null", "number", "string")),
        *(("$" + "[]" * depth, "array", 1, 1, 4) for depth in range(1, 8)),
    ]
