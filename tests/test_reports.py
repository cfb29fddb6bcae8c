"""Tests for reports on edge-case inputs that the predefined queries never produce."""

from itertools import pairwise

from tests.helpers import assert_same_rows, make_df, rows
from viewlake.analytics import activity, audience, media


def test_media_summary_aggregates_duplicate_ids_and_drops_null_ids(spark):
    schema = (
        "media_id string, play_count bigint, hours_watched double, play_rate double"
    )
    records = [("a", 10, 4.0, 0.1), ("a", 30, 6.0, 0.3), ("b",), (None, 1, 1.0, 1.0)]
    assert_same_rows(
        rows(media.media_summary(make_df(spark, schema, records))),
        [("a", 40, 10.0, 0.2, 0.25), ("b", 0, 0.0, None, None)],
    )


def test_distribution_is_sorted_by_count_descending(spark):
    visitors = make_df(
        spark, "platform string", [("linux",), ("mac",), (None,), ("mac",)]
    )
    shares = audience.distribution(visitors, "platform").collect()
    assert shares == [("mac", 2, 2 / 3), ("linux", 1, 1 / 3)]


def test_account_kpis_returns_total_row_for_empty_input(spark):
    snapshots = make_df(spark, "media_snapshots", [])
    tracked_media = make_df(spark, "tracked_media", [])
    assert rows(media.account_kpis(snapshots, tracked_media)) == [
        (True, None, 0, 0, 0, 0.0, None, None)
    ]


def test_tied_values_get_equal_rf_scores(spark):
    records = [(f"v{n}", None, 1 if n < 8 else n) for n in range(10)]
    visitors = make_df(
        spark, "visitor_key string, recency_days int, frequency bigint", records
    )
    scores = rows(audience.rf_scores(visitors), "recency_score", "frequency_score")
    assert scores == [(None, 1)] * 8 + [(None, 5)] * 2


def test_identity_groups_resolve_chains_shared_keys_and_shared_emails(spark):
    # The emails are synthetic.
    chain = [f"c{n * 37 % 101:03d}" for n in range(1, 60)]
    key_email_pairs = [
        (key, f"{n}@example.com")
        for n, pair in enumerate(pairwise(chain))
        for key in pair
    ]
    key_email_pairs += [
        (key, f" Guest{n}@example.com")
        for n in range(50)
        for key in ("kiosk", f"g{n:02d}")
    ]
    key_email_pairs += [(f"s{n:02d}", "guest0@EXAMPLE.com") for n in range(40)]
    key_email_pairs += [
        ("x", " "),
        ("y", " "),
        (None, "0@example.com"),
        (None, "guest0@example.com"),
    ]
    records = [
        {"visitor_key": key, "visitor_identity": {"email": email}}
        for key, email in key_email_pairs
    ]
    groups = activity.identity_groups(make_df(spark, "visitor_records", records))
    assert rows(
        groups.groupBy("group_key", "group_visitors", "group_emails").count()
    ) == [
        (min(chain), 59, 58, 59),
        ("g00", 91, 50, 91),
        ("x", 1, 0, 1),
        ("y", 1, 0, 1),
    ]
