"""Individual pipeline steps exposed as queries for inspecting intermediate results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viewlake.ingestion import changes, paging
from viewlake.layers import gold, raw, silver
from viewlake.plans import common
from viewlake.schemas import CURVES, MEDIA, RUN_KEY, VISITORS
from viewlake.session import materialize
from viewlake.sources.inputs import read_input


def lookup_previous_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each valid media response has a previous payload and whether it changed."""
    polls_df = changes.fingerprint_polls(read_input(spark, data_dir, "media_responses"))
    valid_polls_df = (
        materialize(polls_df, "polls").dropna().withColumn("saved", lit(True))
    )
    state_df = changes.initial_state(read_input(spark, data_dir, "ingest_state"))
    return changes.with_stored_fingerprint(valid_polls_df, state_df).selectExpr(
        *changes.POLL_KEY,
        "stored_fingerprint IS NOT NULL AS has_previous",
        "NOT (fingerprint <=> stored_fingerprint) AS changed",
    )


def pages_until_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's pages up to the first partial, missing or invalid page."""
    return paging.readable_pages(read_input(spark, data_dir, "visitor_pages")).drop(
        "keys"
    )


def visitors_since_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records preceding each run's cursor; the count is null if pagination fails."""
    pages_df = read_input(spark, data_dir, "visitor_pages")
    readable_pages_df = materialize(paging.readable_pages(pages_df), "pages")
    cursors_df = read_input(spark, data_dir, "visitor_cursors")
    runs_df = pages_df.selectExpr(*RUN_KEY, "int(NULL) AS failed_at")
    return paging.resolve_cursors(runs_df, readable_pages_df, cursors_df).drop(
        "failed_at"
    )


def scan_media_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid statistics file into a typed row."""
    return raw.scan_snapshots(common.read_feed_files(spark, data_dir, MEDIA), MEDIA)


def scan_engagement_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid curve file into a typed row."""
    return raw.scan_snapshots(common.read_feed_files(spark, data_dir, CURVES), CURVES)


def scan_visitors_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid visitor files into flattened records, each with its position in the file."""
    records_df = raw.scan_visitors(common.read_feed_files(spark, data_dir, VISITORS))
    return silver.flatten_visitors(records_df, raw.ARRIVAL_ORDER)


def flatten_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the visitor history records and parse their timestamps."""
    return silver.flatten_visitors(
        common.history(spark, data_dir, VISITORS), silver.BATCH_ORDER
    )


def dedup_visitors(
    spark: SparkSession, data_dir: str, now: datetime = common.HISTORY_CLOCK
) -> DataFrame:
    """Deduplicate the visitor history, keeping each visitor's most recently active record."""
    return silver.get_current_visitors(common.history(spark, data_dir, VISITORS), now)


def latest_media_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest statistics snapshot per media item from history."""
    return common.read_latest_media(spark, data_dir)


def latest_engagement_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest engagement curve per media item from history, as arrays."""
    return common.read_latest_curves(spark, data_dir)


def explode_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each media item's latest curve from history into one row per second."""
    return silver.explode_curves(common.read_latest_curves(spark, data_dir))


def engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length, totals and mean of each media item's latest curve."""
    return gold.engagement_rollup(explode_engagement(spark, data_dir))
