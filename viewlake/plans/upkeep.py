"""Queries that build a lake from a data folder, run a maintenance job and return the result."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, when

from viewlake.functions.json_text import decode, is_record_array
from viewlake.functions.metrics import total
from viewlake.ingestion import resync
from viewlake.layers import archive, erasure, gold, merge, publish, workflow
from viewlake.layers.silver import BATCH_ORDER, silver_table
from viewlake.operators.joins import union_all
from viewlake.plans import common
from viewlake.plans.common import FILES_CLOCK, HISTORY_CLOCK, RESPONSES_CLOCK
from viewlake.quality import lake, versions
from viewlake.quality.files import union_feeds
from viewlake.schemas import FACT_AUDIENCE_INSIGHTS, FEEDS, VISITORS
from viewlake.session import run_in_parallel, materialize, work_folder
from viewlake.sources.bronze import Bronze, read_bronze
from viewlake.sources.responses import RecordedSource
from viewlake.sources.tables import Table

ARCHIVE_CUTOFF = datetime(2025, 10, 9, tzinfo=UTC)

_SUMMARY_COLUMNS = [
    "snapshot_ts",
    "last_active_at",
    "load_count",
    "play_count",
    "total_engagement_count",
    "total_rewatch_count",
    "play_rate_class",
    "hours_class",
    "recency_days",
    "frequency",
    "visitor_segment",
]


def update_tables(
    spark: SparkSession, data_dir: str, now: datetime = RESPONSES_CLOCK
) -> DataFrame:
    """Refresh from the files, ingest and merge API responses, and summarize each table by key."""
    location = work_folder(spark, "lake")
    bronze, _ = run_in_parallel(
        spark,
        partial(common.new_bronze, spark, data_dir),
        partial(
            workflow.refresh_tables, spark, data_dir, location, location, FILES_CLOCK
        ),
    )
    source = RecordedSource.from_folder(spark, data_dir)
    workflow.ingest_and_update(
        source, bronze, location, location, now, archives=[data_dir]
    )

    def summarize_by_key(table: Table) -> DataFrame:
        df = table.read().withColumn("row_count", lit(1).cast("bigint"))
        if table.spec.position:
            df = df.groupBy(*table.spec.key, "snapshot_ts").agg(
                count("*").alias("row_count"),
                F.sum("engagement_count").alias("total_engagement_count"),
                F.sum("rewatch_count").alias("total_rewatch_count"),
            )
        keyed = df.withColumnRenamed(*table.spec.key, "row_key")
        return keyed.withColumn("table_name", lit(table.spec.name))

    summary = union_all(
        map(summarize_by_key, gold.lake_tables(spark, location, location))
    )
    return summary.select("table_name", "row_key", "row_count", *_SUMMARY_COLUMNS)


def gate_failed_runs(
    spark: SparkSession, data_dir: str, now: datetime = RESPONSES_CLOCK
) -> DataFrame:
    """Ingest responses, build the tables from released files only, and return the run log."""
    source = RecordedSource.from_folder(spark, data_dir)
    location = work_folder(spark, "lake")
    bronze = common.new_bronze(spark, data_dir)
    return workflow.gated_api_to_gold(source, bronze, location, location, now)


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and describe two versions: built from the history, then with the files merged in."""
    location = common.store_silver(spark, data_dir)
    target = work_folder(spark, "published")

    def publish_version(version: int, now: datetime) -> DataFrame:
        gold.silver_to_gold(spark, location, location, now)
        publish.publish_tables(spark, location, location, target)
        summary = publish.describe_published(spark, target)
        return materialize(
            summary.select(lit(version).alias("version"), "*"), "publication"
        )

    def merge_feed(feed: str) -> None:
        merge.merge_files(
            common.read_feed_files(spark, data_dir, feed), feed, location, FILES_CLOCK
        )

    first_version = publish_version(1, HISTORY_CLOCK)
    run_in_parallel(spark, *(partial(merge_feed, feed) for feed in FEEDS))
    return first_version.union(publish_version(2, FILES_CLOCK))


def inspect_lake(
    spark: SparkSession, data_dir: str, now: datetime = RESPONSES_CLOCK
) -> DataFrame:
    """Run the full workflow, then validate its bronze files and profile and preview its tables."""
    source = RecordedSource.from_folder(spark, data_dir)
    location = work_folder(spark, "lake")
    bronze = common.new_bronze(spark, data_dir)
    workflow.api_to_gold(source, bronze, location, location, now, archives=[data_dir])
    return lake.inspect_lake(spark, [data_dir, bronze.root], location, location).summary


def diff_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the five tables built from the files against those built from the history."""
    new = work_folder(spark, "lake")
    old, _ = run_in_parallel(
        spark,
        partial(common.store_silver, spark, data_dir),
        partial(workflow.refresh_tables, spark, data_dir, new, new, FILES_CLOCK),
    )
    gold.silver_to_gold(spark, old, old, HISTORY_CLOCK)
    return versions.diff_versions(
        *(gold.lake_tables(spark, path, path) for path in (old, new))
    )


def resync_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest visitors, then reconcile each account's full feed with bronze and backfill gaps."""
    bronze = common.ingest_recorded_responses(spark, data_dir, VISITORS)
    return resync.resync_visitors(RecordedSource.from_folder(spark, data_dir), bronze)


def archive_bronze_files(
    spark: SparkSession, data_dir: str, before: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive old, unneeded files in a copy of bronze, then list the live and archived files."""
    live = Bronze(spark, work_folder(spark, "bronze"))
    archive_root = work_folder(spark, "archive")
    run_in_parallel(
        spark, *(partial(_copy_files, data_dir, feed, live) for feed in FEEDS)
    )
    file_states = archive.archive_files(spark, live.root, archive_root, before)
    stored_files = union_all(
        union_feeds(
            {feed: read_bronze(spark, root, feed) for feed in FEEDS}
        ).selectExpr(
            "*",
            f"{root == archive_root} AS archived",
            "sha2(content, 256) AS content_sha256",
        )
        for root in (live.root, archive_root)
    )
    inventory = stored_files.join(file_states.drop("landed_at"), ["feed", "file_path"])
    return inventory.select(*file_states.columns, "archived", "content_sha256")


def erase_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase opted-out visitors from a copy of the lake and count remaining records and plays."""
    bronze = Bronze(spark, work_folder(spark, "bronze"))
    history = Table(spark, bronze.root, erasure.RECORD_HISTORY)
    deduplicated = common.history(spark, data_dir, VISITORS).dropDuplicates(BATCH_ORDER)
    location, *_ = run_in_parallel(
        spark,
        partial(common.store_silver, spark, data_dir, [VISITORS]),
        partial(_copy_files, data_dir, VISITORS, bronze),
        partial(history.replace, deduplicated),
    )
    files = common.read_feed_files(spark, data_dir, VISITORS)
    merge.merge_files(files, VISITORS, location, FILES_CLOCK)
    visitors = silver_table(spark, location, VISITORS)
    audience = Table(spark, location, FACT_AUDIENCE_INSIGHTS)
    audience.replace(gold.audience_insights(visitors.read(), FILES_CLOCK.date()))

    opted_out_keys = erasure.find_opted_out_visitors(files)
    report = erasure.erase_visitors(
        spark, bronze.root, location, location, opted_out_keys
    )

    records = decode("content", "array<struct<play_count bigint>>")
    remaining = [
        read_bronze(spark, bronze.root, VISITORS)
        .withColumn("counts", when(is_record_array("content"), records["play_count"]))
        .selectExpr(
            f"'{erasure.FILES}' AS name",
            "file_path AS path",
            "bigint(array_size(counts)) AS remaining",
            "aggregate(counts, 0L, (plays, count) -> plays + coalesce(count, 0)) AS plays",
        )
    ]
    for table in (history, visitors, audience):
        name = lit(table.spec.name.removesuffix(".parquet")).alias("name")
        aggregates = count("*").alias("remaining"), total("play_count").alias("plays")
        remaining.append(table.read().agg(name, *aggregates))
    return report.join(
        union_all(remaining), expr("store = name AND file_path <=> path")
    ).select(*report.columns, "remaining", "plays")


def _copy_files(data_dir: str, feed: str, bronze: Bronze) -> None:
    files = common.read_feed_files(bronze.spark, data_dir, feed)
    bronze.file_table(feed).replace(files.selectExpr("*", "0L AS first_record"))
