"""Default reference timestamps and shared table helpers for the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewlake.functions.times import resolve_run_time
from viewlake.ingestion.job import bootstrap_state, ingest
from viewlake.layers import gold, silver
from viewlake.schemas import CURVES, FEEDS, MEDIA, SNAPSHOT_FEEDS, VISITORS, TableSpec
from viewlake.session import run_in_parallel, work_folder
from viewlake.sources.bronze import Bronze
from viewlake.sources.inputs import FILE_TABLES, HISTORY_TABLES, read_input
from viewlake.sources.responses import RecordedSource
from viewlake.sources.tables import Table

# End timestamps of the three periods covered by a data directory: parsed history, bronze files
# and API responses.
HISTORY_CLOCK = datetime(2025, 10, 1, 12, tzinfo=UTC)
FILES_CLOCK = datetime(2025, 10, 16, 12, tzinfo=UTC)
RESPONSES_CLOCK = datetime(2025, 11, 5, 12, tzinfo=UTC)
AS_OF = HISTORY_CLOCK.date()


def history(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's parsed history table."""
    return read_input(spark, data_dir, HISTORY_TABLES[feed])


def read_feed_files(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's bronze files."""
    return read_input(spark, data_dir, FILE_TABLES[feed])


def read_files_by_feed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the bronze files for all three feeds, keyed by feed name."""
    return {feed: read_feed_files(spark, data_dir, feed) for feed in FEEDS}


def read_latest_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest statistics snapshot per media item from history."""
    return silver.get_latest_snapshots(history(spark, data_dir, MEDIA))


def read_latest_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest engagement curve per media item from history."""
    return silver.get_latest_snapshots(history(spark, data_dir, CURVES))


def media_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold media performance rows from history."""
    points_df = silver.explode_curves(read_latest_curves(spark, data_dir))
    return gold.media_performance(read_latest_media(spark, data_dir), points_df)


def audience(
    spark: SparkSession, data_dir: str, now: datetime = HISTORY_CLOCK
) -> DataFrame:
    """Compute the gold audience insights rows from history."""
    visitors_df = silver.get_current_visitors(history(spark, data_dir, VISITORS), now)
    return gold.audience_insights(visitors_df, resolve_run_time(now).date())


def store_silver(
    spark: SparkSession, data_dir: str, feeds: Sequence[str] = FEEDS
) -> str:
    """Build silver tables from history in a new location and return that location."""
    location = work_folder(spark, "silver")

    def rebuild_feed_table(feed: str) -> None:
        silver.rebuild_from_history(
            history(spark, data_dir, feed), feed, location, HISTORY_CLOCK
        )

    run_in_parallel(spark, *(partial(rebuild_feed_table, feed) for feed in feeds))
    return location


def store(rows: DataFrame, spec: TableSpec) -> Table:
    """Write `rows` to a table in a new location and return the table."""
    table = Table(rows.sparkSession, work_folder(rows.sparkSession, "tables"), spec)
    table.replace(rows)
    return table


def new_bronze(
    spark: SparkSession, data_dir: str, feeds: Sequence[str] = FEEDS
) -> Bronze:
    """Create an empty bronze location, bootstrapped with the feeds' saved state in `data_dir`."""
    bronze = Bronze(spark, work_folder(spark, "bronze"))
    payloads_df = cursors_df = None
    if set(feeds) & set(SNAPSHOT_FEEDS):
        payloads_df = read_input(spark, data_dir, "ingest_state").filter(
            col("feed").isin(*feeds)
        )
    if VISITORS in feeds:
        cursors_df = read_input(spark, data_dir, "visitor_cursors")
    bootstrap_state(bronze, payloads_df, cursors_df)
    return bronze


def ingest_recorded_responses(
    spark: SparkSession, data_dir: str, *feeds: str
) -> Bronze:
    """Ingest the recorded API responses for `feeds` into a new bronze location and return it."""
    bronze = new_bronze(spark, data_dir, feeds)
    ingest(RecordedSource.from_folder(spark, data_dir), bronze, feeds)
    return bronze
