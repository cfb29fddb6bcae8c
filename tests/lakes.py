"""Helpers for building bronze files and source feeds in data lake tests."""

import json

from tests.helpers import parse_timestamp, make_df, rows
from viewlake.schemas import BRONZE_FILE_SCHEMA, CURVES, MEDIA
from viewlake.sources.responses import RecordedSource


def make_snapshot_file(feed, media_id, day, payload):
    path = f"raw-data/{feed}/{feed}_{media_id}_202510{day:02d}_000000.json"
    return (
        path,
        parse_timestamp("2025-10-16"),
        payload if isinstance(payload, str) else json.dumps(payload),
    )


def make_curve_files(spark, *curves):
    files = [
        make_snapshot_file(CURVES, media_id, day, {"engagement_data": views})
        for media_id, day, views in curves
    ]
    return make_df(spark, BRONZE_FILE_SCHEMA, files)


def media_files(spark, *snapshots):
    files = [
        make_snapshot_file(MEDIA, media_id, day, {"play_count": plays})
        for media_id, day, plays in snapshots
    ]
    return make_df(spark, BRONZE_FILE_SCHEMA, files)


def write_loose_files(root, files):
    for file_path, _, content in files:
        (root / file_path).parent.mkdir(parents=True, exist_ok=True)
        (root / file_path).write_text(content, encoding="utf-8")


def make_visitor_pages(account, run_at, *pages):
    """Build page rows from strings, one visitor key per character. None simulates a timeout."""
    return [
        (
            (account, run_at, page_number, None, None)
            if keys is None
            else (
                account,
                run_at,
                page_number,
                200,
                json.dumps([{"visitor_key": key} for key in keys]),
            )
        )
        for page_number, keys in enumerate(pages, 1)
    ]


def make_visitor_source(spark, pages):
    return RecordedSource(
        make_df(spark, "media_responses", []), make_df(spark, "visitor_pages", pages)
    )
