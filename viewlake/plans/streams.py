"""Queries that run a streaming job over a data directory and return its output table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewlake.analytics.audience import with_rf_segment
from viewlake.ingestion.job import bootstrap_state
from viewlake.plans.common import HISTORY_CLOCK
from viewlake.quality.files import union_feeds
from viewlake.schemas import (
    FACT_AUDIENCE_INSIGHTS,
    FACT_MEDIA,
    FACT_MEDIA_PERFORMANCE,
    SNAPSHOT_FEEDS,
)
from viewlake.session import work_folder
from viewlake.sources.bronze import Bronze
from viewlake.sources.inputs import read_input, stream_input
from viewlake.sources.tables import Table
from viewlake.streaming import changes, current, hourly


def _create_stream_paths(spark: SparkSession) -> tuple[str, str]:
    stream_dir = work_folder(spark, "stream")
    return f"{stream_dir}/tables", f"{stream_dir}/checkpoint"


def stream_changed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming change detection and return the responses written to bronze."""
    output_dir, checkpoint_dir = _create_stream_paths(spark)
    bronze = Bronze(spark, output_dir)
    bootstrap_state(bronze, payloads=read_input(spark, data_dir, "ingest_state"))
    responses_df = stream_input(spark, data_dir, "media_responses")
    changes.land_changes(responses_df, output_dir, checkpoint_dir).wait()
    return union_feeds(
        {feed: bronze.landed(feed) for feed in SNAPSHOT_FEEDS}
    ).selectExpr(
        "feed",
        "media_id",
        "landed_at AS run_at",
        "int(change_no) AS change_no",
        "content AS body",
    )


def stream_fact_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the silver media table from a stream of statistics files."""
    output_dir, checkpoint_dir = _create_stream_paths(spark)
    files_df = stream_input(spark, data_dir, "media_files")
    current.maintain_fact_media(files_df, output_dir, checkpoint_dir).wait()
    return Table(spark, output_dir, FACT_MEDIA).read(missing_ok=True)


def stream_media_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the gold media table from the statistics and curve streams."""
    output_dir, checkpoint_dir = _create_stream_paths(spark)
    snapshots_df = stream_input(spark, data_dir, "media_snapshots")
    curves_df = stream_input(spark, data_dir, "engagement_snapshots")
    current.maintain_media_performance(
        snapshots_df, curves_df, output_dir, checkpoint_dir
    ).wait()
    return Table(spark, output_dir, FACT_MEDIA_PERFORMANCE).read(missing_ok=True)


def stream_audience_insights(
    spark: SparkSession, data_dir: str, now: datetime = HISTORY_CLOCK
) -> DataFrame:
    """Update each visitor's recency, frequency and segments from a stream of visitor records."""
    output_dir, checkpoint_dir = _create_stream_paths(spark)
    records_df = stream_input(spark, data_dir, "visitor_records")
    current.maintain_audience_insights(
        records_df, output_dir, checkpoint_dir, now
    ).wait()
    audience_df = Table(spark, output_dir, FACT_AUDIENCE_INSIGHTS).read(missing_ok=True)
    metric_cols = ["last_active_at", "recency_days", "frequency", "visitor_segment"]
    return with_rf_segment(audience_df.select("visitor_key", *metric_cols))


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visitor activity by event-time hour from a stream of visitor records."""
    output_dir, checkpoint_dir = _create_stream_paths(spark)
    records_df = stream_input(spark, data_dir, "visitor_records")
    hourly.maintain_hourly_activity(records_df, output_dir, checkpoint_dir).wait()
    return (
        Table(spark, output_dir, hourly.HOURLY_ACTIVITY)
        .read(missing_ok=True)
        .drop("counted_at")
    )


def stream_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and failures per feed and hour from the media and visitor response streams."""
    output_dir, checkpoint_dir = _create_stream_paths(spark)
    responses_df = stream_input(spark, data_dir, "media_responses")
    pages_df = stream_input(spark, data_dir, "visitor_pages")
    hourly.maintain_poll_health(
        responses_df, pages_df, output_dir, checkpoint_dir
    ).wait()
    return (
        Table(spark, output_dir, hourly.POLL_HEALTH)
        .read(missing_ok=True)
        .drop("counted_at")
    )
