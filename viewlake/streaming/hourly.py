"""Hourly metrics from streams that contain duplicates and rows arriving days late.

Distinct counts aren't additive, and a watermark would drop late rows. So each row is expanded into
the events it counts towards, Spark's state store tracks when each was first seen, and a micro-batch
adds only new events to the hourly totals. The work per batch is independent of the history size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    date_trunc,
    lit,
    timestamp_add,
    when,
    zeroifnull,
)

from viewlake.functions.json_text import is_array, is_object
from viewlake.functions.times import STAMP_ZONE, parse_instant, wall_clock_to_instant
from viewlake.operators.joins import union_all
from viewlake.schemas import RUN_KEY, VISITORS, TableSpec
from viewlake.session import materialize
from viewlake.sources.tables import Table
from viewlake.streaming.runner import StreamingJob, claim_table_ownership, start

HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    """hour_start timestamp, activities bigint, visitors bigint, late_activities bigint,
    counted_at timestamp""",
    key=("hour_start",),
)
POLL_HEALTH = TableSpec(
    "poll_health",
    """feed string, hour_start timestamp, requests bigint, timeouts bigint, throttled bigint,
    http_errors bigint, bad_bodies bigint, failing_accounts bigint, counted_at timestamp""",
    key=("feed", "hour_start"),
)

_FAILURE_COLUMNS = ["timeouts", "throttled", "http_errors", "bad_bodies"]


def activities(
    records: DataFrame, late_after_hours: int = 24, zone: str = STAMP_ZONE
) -> DataFrame:
    """Return the activity of each record with a visitor key and timestamp, with a `late` flag."""
    deadline = timestamp_add("HOUR", lit(late_after_hours), "active_at")
    return (
        records.withColumn("active_at", parse_instant("last_active_at"))
        .dropna(subset=["visitor_key", "active_at"])
        .select(
            date_trunc("hour", "active_at").alias("hour_start"),
            "visitor_key",
            "active_at",
            (wall_clock_to_instant("batch_ts", zone) > deadline).alias("late"),
        )
    )


def requests(responses: DataFrame) -> DataFrame:
    """Classify responses from any feed by `failure` type, which is null on success."""
    status = col("status")
    is_valid_body = when(col("page").isNull(), is_object("body")).otherwise(
        is_array("body")
    )
    failure_type = (
        when(status.isNull(), "timeouts")
        .when(status == 429, "throttled")
        .when(status != 200, "http_errors")
        .when(~is_valid_body, "bad_bodies")
    )
    request_key = ["feed", *RUN_KEY, "media_id", "page"]
    hour_start = date_trunc("hour", "run_at").alias("hour_start")
    return responses.select(hour_start, *request_key, failure_type.alias("failure"))


def maintain_hourly_activity(
    records: DataFrame, location: str, checkpoint: str, every: str | None = None
) -> StreamingJob:
    """Incrementally update the `hourly_activity` table from a stream of visitor records.

    An activity counts as late until a duplicate that landed on time is processed.
    """
    table = Table(records.sparkSession, location, HOURLY_ACTIVITY)
    events_df = activities(records).selectExpr(
        "hour_start",
        "visitor_key",
        """stack(3, 'activity', active_at, 'visitor', NULL, if(late, NULL, 'in_time'), active_at)
           AS (kind, active_at)""",
    )
    metrics = {
        "activities": _count_kinds("activity"),
        "visitors": _count_kinds("visitor"),
        "late_activities": _count_kinds("activity") - _count_kinds("in_time"),
    }
    return _start_deduplicated_counts(events_df, metrics, table, checkpoint, every)


def maintain_poll_health(
    responses: DataFrame,
    pages: DataFrame,
    location: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingJob:
    """Incrementally update `poll_health` from streams of media responses and visitor pages."""
    table = Table(responses.sparkSession, location, POLL_HEALTH)
    events_df = requests(
        union_all([responses, pages.withColumn("feed", lit(VISITORS))])
    ).selectExpr(
        *table.spec.key,
        "account_id",
        """stack(2, coalesce(failure, 'answered'), run_at, media_id, page,
                    if(failure IS NULL, NULL, 'account'), NULL, NULL, NULL)
           AS (kind, run_at, media_id, page)""",
    )
    metrics = {
        "requests": _count_kinds("answered", *_FAILURE_COLUMNS),
        **{kind: _count_kinds(kind) for kind in _FAILURE_COLUMNS},
        "failing_accounts": _count_kinds("account"),
    }
    return _start_deduplicated_counts(events_df, metrics, table, checkpoint, every)


def _count_kinds(*kinds: str) -> Column:
    return count_if(col("kind").isin(*kinds))


def _start_deduplicated_counts(
    events_df: DataFrame,
    metrics: Mapping[str, Column],
    table: Table,
    checkpoint: str,
    every: str | None,
) -> StreamingJob:
    """Deduplicate events across batches and add the new events' `metrics` to the table's counts.

    Each batch has a single timestamp, which stays the same when it is replayed after a crash. Rows
    store it as `counted_at`, so no batch is counted twice.
    """
    key_columns = list(table.spec.key)
    first_seen_df = (
        events_df.filter("kind IS NOT NULL")
        .withColumn("clock", current_timestamp())
        .groupBy(*events_df.columns)
        .agg(F.min("clock").alias("first_seen"))
        .select(
            *key_columns, "kind", "first_seen", current_timestamp().alias("counted_at")
        )
    )

    def increment_counts(batch_df: DataFrame) -> None:
        claim_table_ownership(table, checkpoint)
        new_by_key = batch_df.filter("first_seen = counted_at").groupBy(
            *key_columns, "counted_at"
        )
        increments_df = materialize(
            new_by_key.agg(*(expr.alias(name) for name, expr in metrics.items())),
            "gains",
        )
        stored_df = table.read(missing_ok=True).alias("stored")
        totals = [
            (increments_df[name] + zeroifnull(f"stored.{name}")).alias(name)
            for name in metrics
        ]
        table.upsert(
            increments_df.join(stored_df, key_columns, "left")
            .filter(~increments_df.counted_at.eqNullSafe(col("stored.counted_at")))
            .select(*key_columns, *totals, increments_df.counted_at)
        )

    claim_table_ownership(table, checkpoint)
    return start(first_seen_df, increment_counts, checkpoint, every)
