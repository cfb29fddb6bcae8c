"""Data quality queries for a data directory's bronze files, history and derived tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewlake.layers import raw, silver
from viewlake.operators import profile
from viewlake.plans import common
from viewlake.quality import files, snapshots, structure, tables
from viewlake.schemas import (
    CURVES,
    FACT_AUDIENCE_INSIGHTS,
    FACT_MEDIA_PERFORMANCE,
    MEDIA,
    VISITORS,
)
from viewlake.session import run_in_parallel, work_folder
from viewlake.sources.inputs import read_input


def bronze_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file count, size and freshness per bronze directory."""
    return files.file_inventory(common.read_files_by_feed(spark, data_dir))


def quarantine_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the files rejected from silver to a quarantine table and list them."""
    quarantine_dir = work_folder(spark, "quality")
    rejected_df = raw.quarantine_files(
        common.read_files_by_feed(spark, data_dir), quarantine_dir
    )
    return rejected_df.select("feed", "file_path", "reason", "size_bytes")


def infer_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type observed in each feed's files."""
    return structure.profile_payload_schema(common.read_files_by_feed(spark, data_dir))


def validate_bronze_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot statistics files into metric/value rows and report files that fail to parse."""
    return files.extract_media_metrics(
        common.read_feed_files(spark, data_dir, MEDIA), work_folder(spark, "quality")
    )


def validate_bronze_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each curve file can be parsed and its two arrays are aligned."""
    return files.check_curve_files(common.read_feed_files(spark, data_dir, CURVES))


def validate_bronze_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each visitor batch's size against its filename and report field completeness."""
    return files.profile_visitor_files(
        common.read_feed_files(spark, data_dir, VISITORS)
    )


def validate_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three silver tables from the bronze files and profile their columns."""
    silver_dir = work_folder(spark, "silver")
    build_tasks = [
        partial(silver.rebuild_table, files_df, feed, silver_dir, common.FILES_CLOCK)
        for feed, files_df in common.read_files_by_feed(spark, data_dir).items()
    ]
    return tables.validate_tables(
        run_in_parallel(spark, *build_tasks), work_folder(spark, "quality")
    )


def validate_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both gold tables from history and profile their columns."""
    build_tasks = [
        partial(
            common.store,
            common.media_performance(spark, data_dir),
            FACT_MEDIA_PERFORMANCE,
        ),
        partial(common.store, common.audience(spark, data_dir), FACT_AUDIENCE_INSIGHTS),
    ]
    return tables.validate_tables(
        run_in_parallel(spark, *build_tasks), work_folder(spark, "quality")
    )


def profile_visitor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile field completeness and timestamp validity in the visitor history."""
    return profile.profile_table(
        silver.flatten_visitors(common.history(spark, data_dir, VISITORS))
    )


def preview_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five rows of the exploded curve table."""
    points_df = silver.explode_curves(common.read_latest_curves(spark, data_dir))
    sort_cols = ["media_id", "engagement_idx"]
    counts_df = points_df.select(*sort_cols, "engagement_count", "rewatch_count")
    return profile.preview_head(counts_df, sort_cols).union(
        profile.preview_tail(counts_df, sort_cols)
    )


def unpivot_media_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every historical statistics snapshot into metric/value rows."""
    return snapshots.unpivot_statistics(common.history(spark, data_dir, MEDIA))


def check_curve_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the two arrays of each historical curve are aligned."""
    return snapshots.curve_alignment(common.history(spark, data_dir, CURVES))


def media_feed_coverage(
    spark: SparkSession, data_dir: str, as_of: date = common.AS_OF
) -> DataFrame:
    """Identify media that are stale, untracked, or missing statistics or curves."""
    stats_df, curves_df = (
        common.history(spark, data_dir, feed) for feed in (MEDIA, CURVES)
    )
    tracked_media_df = read_input(spark, data_dir, "tracked_media")
    return snapshots.feed_coverage(tracked_media_df, stats_df, curves_df, as_of)


def media_stats_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statistics snapshots with missing, invalid or decreasing values."""
    return snapshots.find_rule_violations(common.history(spark, data_dir, MEDIA))


def watch_time_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile watch hours derived from each curve with the statistics as of that snapshot."""
    curves_df, stats_df = (
        common.history(spark, data_dir, feed) for feed in (CURVES, MEDIA)
    )
    return snapshots.reconcile_watch_time(curves_df, stats_df)
