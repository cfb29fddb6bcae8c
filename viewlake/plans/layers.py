"""Queries that build or update silver, gold and history tables, and read them back."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewlake.layers import export, gold, history, merge, silver, workflow
from viewlake.plans import common
from viewlake.plans.common import FILES_CLOCK, HISTORY_CLOCK
from viewlake.schemas import (
    CURVES,
    FACT_AUDIENCE_INSIGHTS,
    FACT_MEDIA_PERFORMANCE,
    MEDIA,
    VISITORS,
)
from viewlake.session import run_in_parallel, work_folder
from viewlake.sources.tables import Table


def _rebuild_silver_table(
    spark: SparkSession, data_dir: str, feed: str, now: datetime
) -> DataFrame:
    files_df = common.read_feed_files(spark, data_dir, feed)
    return silver.rebuild_table(
        files_df, feed, work_folder(spark, "silver"), now
    ).read()


def fact_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver media table from the statistics files."""
    return _rebuild_silver_table(spark, data_dir, MEDIA, FILES_CLOCK)


def fact_media_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver engagement table from the curve files."""
    return _rebuild_silver_table(spark, data_dir, CURVES, FILES_CLOCK)


def fact_visitors(
    spark: SparkSession, data_dir: str, now: datetime = FILES_CLOCK
) -> DataFrame:
    """Rebuild the silver visitor table from the visitor files."""
    return _rebuild_silver_table(spark, data_dir, VISITORS, now)


def bronze_to_silver(
    spark: SparkSession, data_dir: str, now: datetime = FILES_CLOCK
) -> DataFrame:
    """Rebuild all silver tables and count files read, files rejected and rows written."""
    return silver.bronze_to_silver(spark, data_dir, work_folder(spark, "silver"), now)


def fact_media_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold media table from history, with current performance metrics per video."""
    return common.store(
        common.media_performance(spark, data_dir), FACT_MEDIA_PERFORMANCE
    ).read()


def fact_audience_insights(
    spark: SparkSession, data_dir: str, now: datetime = HISTORY_CLOCK
) -> DataFrame:
    """Build the gold audience table from history: recency, frequency and segment per visitor."""
    return common.store(
        common.audience(spark, data_dir, now), FACT_AUDIENCE_INSIGHTS
    ).read()


def silver_to_gold(
    spark: SparkSession, data_dir: str, now: datetime = HISTORY_CLOCK
) -> DataFrame:
    """Build silver from history, rebuild gold from it and return row counts per class."""
    silver_dir = common.store_silver(spark, data_dir)
    return gold.silver_to_gold(spark, silver_dir, work_folder(spark, "gold"), now)


def refresh_tables(
    spark: SparkSession, data_dir: str, now: datetime = FILES_CLOCK
) -> DataFrame:
    """Rebuild all five tables from the bronze files and return the gold media table."""
    gold_dir = work_folder(spark, "gold")
    workflow.refresh_tables(
        spark, data_dir, work_folder(spark, "silver"), gold_dir, now
    )
    return Table(spark, gold_dir, FACT_MEDIA_PERFORMANCE).read()


def _merge_into_silver(
    spark: SparkSession, data_dir: str, feed: str, now: datetime
) -> tuple[Table, DataFrame]:
    silver_dir = common.store_silver(spark, data_dir, [feed])
    changes_df = merge.merge_files(
        common.read_feed_files(spark, data_dir, feed), feed, silver_dir, now
    )
    return silver.silver_table(spark, silver_dir, feed), changes_df


def merge_fact_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the media table from history, upsert statistics files and add each row's action."""
    return merge.with_actions(*_merge_into_silver(spark, data_dir, MEDIA, FILES_CLOCK))


def merge_fact_media_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the engagement table from history and merge the curve files into it."""
    table, _ = _merge_into_silver(spark, data_dir, CURVES, FILES_CLOCK)
    return table.read()


def merge_fact_visitors(
    spark: SparkSession, data_dir: str, now: datetime = FILES_CLOCK
) -> DataFrame:
    """Seed the visitor table from history, upsert visitor files and add each row's action."""
    return merge.with_actions(*_merge_into_silver(spark, data_dir, VISITORS, now))


def merge_media_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the gold media table from history, merge the bronze files and flag refreshed rows."""
    silver_dir, gold_table = run_in_parallel(
        spark,
        partial(common.store_silver, spark, data_dir, [MEDIA, CURVES]),
        partial(
            common.store,
            common.media_performance(spark, data_dir),
            FACT_MEDIA_PERFORMANCE,
        ),
    )
    new_file_dfs = (
        common.read_feed_files(spark, data_dir, feed) for feed in (MEDIA, CURVES)
    )
    changes_df = merge.merge_media_performance(
        *new_file_dfs, silver_dir, gold_table.location
    )
    merged_df = merge.with_actions(gold_table, changes_df)
    return merged_df.withColumn("refreshed", merged_df.action != "kept").drop("action")


def merge_audience_insights(
    spark: SparkSession, data_dir: str, now: datetime = FILES_CLOCK
) -> DataFrame:
    """Seed the gold audience table from history, merge visitor files and read it as of `now`."""
    silver_dir = common.store_silver(spark, data_dir, [VISITORS])
    visitors_df = silver.silver_table(spark, silver_dir, VISITORS).read()
    gold_table = common.store(
        gold.audience_insights(visitors_df, common.AS_OF), FACT_AUDIENCE_INSIGHTS
    )
    new_files_df = common.read_feed_files(spark, data_dir, VISITORS)
    merge.merge_audience_insights(new_files_df, silver_dir, gold_table.location, now)
    return gold.read_audience(spark, gold_table.location, now)


def overwrite_snapshot_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write statistics history in daily partitions, load bronze files and summarise each day."""
    history_dir = work_folder(spark, "history")
    history.store_history(common.history(spark, data_dir, MEDIA), history_dir)
    overwritten_days = history.load_into_history(
        common.read_feed_files(spark, data_dir, MEDIA), history_dir
    )
    return history.summarize_history_by_day(
        history.read_history(spark, history_dir), overwritten_days
    )


def compact_media_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the statistics history into versions with validity intervals (SCD Type 2)."""
    snapshots_df = common.history(spark, data_dir, MEDIA)
    return history.compact_history(snapshots_df, work_folder(spark, "history"))


def backfill_media_performance(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 6, 9),
    last: date = date(2025, 9, 29),
) -> DataFrame:
    """Backfill media metrics as of the start of each week, writing one partition per week."""
    snapshots_df, curves_df = (
        common.history(spark, data_dir, feed) for feed in (MEDIA, CURVES)
    )
    gold_dir = work_folder(spark, "gold")
    return history.backfill_media_performance(
        snapshots_df, curves_df, gold_dir, first, last
    )


def export_visitor_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the visitor history as named JSON batches, then read back and summarise the files."""
    export_dir = work_folder(spark, "export")
    export.export_visitor_batches(common.history(spark, data_dir, VISITORS), export_dir)
    return export.read_exported_batches(spark, export_dir)
