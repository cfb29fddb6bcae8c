"""Helpers for payload timestamps, wall-clock timestamps in file names and the run timestamp."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    from_utc_timestamp,
    lit,
    rlike,
    rtrim,
    to_utc_timestamp,
    try_to_timestamp,
    when,
)

# Time zone of all wall-clock times: file name timestamps, snapshot_ts and batch_ts.
STAMP_ZONE = "America/Los_Angeles"
STAMP_FORMAT = "yyyyMMdd_HHmmss"

_ISO_TIMESTAMP_PATTERN = (
    r"^ *(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)? *\z"
)


def parse_instant(text: Column | str) -> Column:
    """Parse a full ISO-8601 timestamp, as UTC unless it has an offset. Other input returns null.

    A plain cast would also accept date-only values, time-only values and time zone names.
    """
    trimmed = rtrim(text)
    has_offset = trimmed.endswith("Z") | trimmed.rlike("T.*[+-]")
    with_offset = when(has_offset, trimmed).otherwise(concat(trimmed, lit("Z")))
    return when(
        rlike(text, lit(_ISO_TIMESTAMP_PATTERN)), with_offset.try_cast("timestamp")
    )


def run_stamp(instant: Column | str, zone: str = STAMP_ZONE) -> Column:
    """Format an instant as the timestamp used in bronze file names."""
    return date_format(from_utc_timestamp(instant, zone), STAMP_FORMAT)


def parse_stamp(text: Column) -> Column:
    """Parse a file name timestamp as `timestamp_ntz`, returning null if it is invalid."""
    return try_to_timestamp(text, lit(STAMP_FORMAT)).cast("timestamp_ntz")


def wall_clock_to_instant(wall_clock: str, zone: str = STAMP_ZONE) -> Column:
    """Convert a wall-clock time in `zone` to a UTC timestamp."""
    return to_utc_timestamp(col(wall_clock).cast("timestamp"), zone)


def start_of_day(day: date) -> Column:
    """Return the start of `day` as `timestamp_ntz`."""
    return lit(day).cast("timestamp_ntz")


def resolve_run_time(now: datetime | None = None) -> datetime:
    """Return `now` in UTC, defaulting to the current time. Naive datetimes are treated as UTC."""
    if now is None:
        return datetime.now(UTC)
    return now.astimezone(UTC) if now.tzinfo else now.replace(tzinfo=UTC)
