"""Build and parse bronze file names, the only source of a snapshot's media ID and timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    regexp_extract,
    substring_index,
)

from viewlake.functions.times import parse_stamp
from viewlake.schemas import VISITORS

RAW_FOLDER = "raw-data"


def file_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(path, "/", -1)


def folder_name(path: Column | str) -> Column:
    """Return the part of a path before its last slash, or an empty string if it has none."""
    return regexp_extract(path, r"(?s)^(.*)/", 1)


def snapshot_path(feed: str, media_id: Column | str, timestamp: Column) -> Column:
    """Build a statistics or curve snapshot's path, relative to the account's bronze folder."""
    return concat(
        lit(f"{RAW_FOLDER}/{feed}/{feed}_"), media_id, lit("_"), timestamp, lit(".json")
    )


def batch_path(timestamp: Column | str, record_count: Column | str) -> Column:
    """Build a visitor batch's path, relative to the account's bronze folder."""
    return format_string(
        f"{RAW_FOLDER}/{VISITORS}/{VISITORS}_%s_batch_%s.json", timestamp, record_count
    )


def _snapshot_part(path: Column | str, feed: str, group: int) -> Column:
    pattern = rf"(?s)^{feed}_(.+)_((?!0000)\d{{8}}_\d{{6}})\.json\z"
    return regexp_extract(file_name(path), pattern, group)


def file_media_id(path: Column | str, feed: str) -> Column:
    """Extract the media ID from a snapshot file name; empty if the name doesn't match."""
    return _snapshot_part(path, feed, 1)


def file_snapshot_ts(path: Column | str, feed: str) -> Column:
    """Parse the timestamp from a snapshot file name; null if the name or timestamp is invalid."""
    return parse_stamp(_snapshot_part(path, feed, 2))


def declared_record_count(path: Column | str) -> Column:
    """Extract the record count from a visitor batch file name; null if absent."""
    return regexp_extract(path, r"_batch_(\d{1,18})\.json\z", 1).try_cast("bigint")
