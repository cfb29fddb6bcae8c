"""Queries that fetch or ingest the recorded API responses in a data directory."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, when

from viewlake.functions.json_text import decode
from viewlake.ingestion import changes, fetch, paging
from viewlake.layers import raw, workflow
from viewlake.layers.export import export_bronze
from viewlake.plans.common import RESPONSES_CLOCK, ingest_recorded_responses, new_bronze
from viewlake.reporting import logger
from viewlake.schemas import (
    CURVES,
    FACT_AUDIENCE_INSIGHTS,
    FEEDS,
    MEDIA,
    MEDIA_PAYLOAD_SCHEMA,
    RUN_KEY,
    SNAPSHOT_FEEDS,
    VISITORS,
)
from viewlake.session import work_folder
from viewlake.sources.bronze import read_bronze
from viewlake.sources.http import URL_ENV_VAR, ApiClient
from viewlake.sources.inputs import read_input
from viewlake.sources.responses import LiveSource, RecordedSource
from viewlake.sources.tables import Table


def _ingest_snapshot_feed(
    spark: SparkSession, data_dir: str, feed: str, **facts: Column
) -> DataFrame:
    landed_df = (
        ingest_recorded_responses(spark, data_dir, feed)
        .landed(feed)
        .withColumnRenamed("landed_at", "run_at")
    )
    return landed_df.withColumns(facts).select(
        "media_id", "run_at", "account_id", "file_path", *facts
    )


def api_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all three feeds and return the outcome of each run and feed."""
    return ingest_recorded_responses(spark, data_dir, *FEEDS).runs.read()


def ingest_media_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only the statistics feed and return the snapshots written to bronze."""
    payload = decode("content", MEDIA_PAYLOAD_SCHEMA)
    return _ingest_snapshot_feed(
        spark,
        data_dir,
        MEDIA,
        load_count=payload["load_count"],
        play_count=payload["play_count"],
    )


def ingest_media_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only the curve feed and return the snapshots written to bronze, with point counts."""
    engagement = decode("content", "engagement double")["engagement"]
    views = decode("content", "engagement_data array<string>")["engagement_data"]
    return _ingest_snapshot_feed(
        spark, data_dir, CURVES, engagement=engagement, points=array_size(views)
    )


def ingest_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only the visitor feed and return the records written to bronze."""
    records_df = paging.explode_batch_records(
        ingest_recorded_responses(spark, data_dir, VISITORS).landed(VISITORS)
    )
    return records_df.select(
        *RUN_KEY, "record_no", "visitor_key", "created_at", "file_path"
    )


def visitor_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the visitor feed and return each batch's size, first key and latest creation time."""
    return paging.batch_stats(
        ingest_recorded_responses(spark, data_dir, VISITORS).landed(VISITORS)
    )


def _ingest_and_export(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    export_dir = work_folder(spark, "export")
    export_bronze(
        spark, ingest_recorded_responses(spark, data_dir, feed).root, export_dir, [feed]
    )
    return read_bronze(spark, export_dir, feed)


def sink_snapshot_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest statistics, export each snapshot as a named JSON file and read the files back."""
    return raw.scan_snapshots(_ingest_and_export(spark, data_dir, MEDIA), MEDIA).select(
        "file_path", "media_id", "snapshot_ts", "load_count", "play_count"
    )


def sink_visitor_batch_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest visitors, export each batch as a named JSON file and read the files back."""
    records_df = raw.scan_visitors(_ingest_and_export(spark, data_dir, VISITORS))
    return records_df.select("file_path", "record_no", "visitor_key", "created_at")


def advance_visitor_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the visitor feed and return the resulting saved cursor for every account."""
    cursors_df = ingest_recorded_responses(spark, data_dir, VISITORS).cursors.read()
    polled_accounts_df = (
        read_input(spark, data_dir, "visitor_pages").select("account_id").distinct()
    )
    return cursors_df.join(polled_accounts_df, "account_id", "full").fillna(
        0, ["batches"]
    )


def advance_snapshot_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the media responses to the saved payloads and return the updated state."""
    state_table = new_bronze(spark, data_dir, SNAPSHOT_FEEDS).payloads
    changes.advance_snapshot_state(
        read_input(spark, data_dir, "media_responses"), state_table
    )
    valid_payload = when(col("fingerprint").isNotNull(), col("payload"))
    engagement = decode(valid_payload, "engagement double")["engagement"].alias(
        "engagement"
    )
    return state_table.read().select(
        "feed", "media_id", "changes", "changed_at", engagement, "payload"
    )


def fetch_media_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest recorded statistics and curve responses for each tracked media item."""
    return fetch.fetch_media_responses(
        RecordedSource.from_folder(spark, data_dir),
        read_input(spark, data_dir, "tracked_media"),
        work_folder(spark, "responses"),
    )


def fetch_visitor_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visitor records from every recorded run whose pagination completes."""
    source = RecordedSource.from_folder(spark, data_dir)
    return fetch.fetch_visitor_feed(source, work_folder(spark, "pulls")).select(
        *RUN_KEY,
        "page",
        "pos",
        "visitor_key",
        "last_active_at",
        "load_count",
        "play_count",
    )


def poll_live_api(
    spark: SparkSession,
    data_dir: str,
    client: ApiClient | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Poll all feeds for the tracked media using `client` and return one row per request.

    The client defaults to `$VIEWLAKE_API_URL` and the tokens in the environment. If that URL is
    also unset, do a dry run: list the initial requests with `sent` false and no responses.
    """
    tracked_media_df = read_input(spark, data_dir, "tracked_media")
    if client is None and URL_ENV_VAR in os.environ:
        client = ApiClient.from_environment(os.environ[URL_ENV_VAR], os.environ)
    if client is None:
        logger.warning("no API is named in $%s, so no request is sent", URL_ENV_VAR)
        source = RecordedSource.unanswered(tracked_media_df)
    else:
        source = LiveSource(client, tracked_media_df, work_folder(spark, "polls"), now)
    return fetch.poll_all_feeds(source).withColumn("sent", lit(client is not None))


def api_to_gold_workflow(
    spark: SparkSession, data_dir: str, now: datetime = RESPONSES_CLOCK
) -> DataFrame:
    """Ingest on top of existing bronze files, rebuild all tables and return audience insights."""
    bronze = new_bronze(spark, data_dir, FEEDS)
    silver_dir = work_folder(spark, "silver")
    gold_dir = work_folder(spark, "gold")
    source = RecordedSource.from_folder(spark, data_dir)
    workflow.api_to_gold(source, bronze, silver_dir, gold_dir, now, archives=[data_dir])
    return (
        Table(spark, gold_dir, FACT_AUDIENCE_INSIGHTS)
        .read()
        .select(
            "visitor_key",
            "last_active_at",
            "recency_days",
            "frequency",
            "visitor_segment",
        )
    )
