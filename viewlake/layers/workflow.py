"""Pipeline orchestration. Stages share only persisted data, and a failure blocks later stages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from viewlake.functions.times import resolve_run_time
from viewlake.ingestion import gate
from viewlake.ingestion.job import ingest
from viewlake.layers.gold import audience_insights, silver_to_gold
from viewlake.layers.merge import (
    merge_audience_insights,
    merge_files,
    merge_media_performance,
)
from viewlake.layers.silver import (
    bronze_to_silver,
    lineage_table,
    rebuild_table,
    silver_table,
)
from viewlake.schemas import (
    FACT_AUDIENCE_INSIGHTS,
    FACT_MEDIA_PERFORMANCE,
    FEEDS,
    VISITORS,
)
from viewlake.session import run_in_parallel
from viewlake.sources.bronze import Bronze, read_bronze, with_account_folder
from viewlake.sources.filesystem import create_marker, list_names
from viewlake.sources.responses import ResponseSource
from viewlake.sources.tables import Table


class _Checkpoint(NamedTuple):
    """The last bronze load processed into gold, and the as-of date used to compute recency."""

    step: int = 0
    load: int = 0
    day: date = date.min

    @classmethod
    def of(cls, spark: SparkSession, gold: str) -> _Checkpoint:
        markers = (name.split("_") for name in list_names(spark, f"{gold}/_progress"))
        checkpoints = (
            cls(int(step), int(load), date.fromisoformat(day))
            for step, load, day in markers
        )
        return max(checkpoints, default=cls())


def _save_checkpoint(spark: SparkSession, gold: str, load: int, day: date) -> None:
    previous = _Checkpoint.of(spark, gold)
    if (previous.load, previous.day) != (load, day):
        create_marker(spark, f"{gold}/_progress/{previous.step + 1}_{load}_{day}")


def refresh_tables(
    spark: SparkSession,
    bronze: str | Sequence[str],
    silver: str,
    gold: str,
    now: datetime | None = None,
    released_only: bool = False,
) -> None:
    """Rebuild the three silver tables from bronze, then both gold tables, with one run timestamp.

    Given multiple bronze locations, the last is the one that `update_tables` resumes from.
    """
    now = resolve_run_time(now)
    active_bronze = Bronze(spark, bronze if isinstance(bronze, str) else bronze[-1])
    # Any load may contain unreleased files, so in that case the next update must scan every load.
    last_processed_load = (
        0 if released_only else max(active_bronze.log.finished(), default=0)
    )
    bronze_to_silver(spark, bronze, silver, now, released_only)
    silver_to_gold(spark, silver, gold, now)
    _save_checkpoint(spark, gold, last_processed_load, now.date())


def update_tables(
    bronze: Bronze,
    silver: str,
    gold: str,
    now: datetime | None = None,
    archives: Sequence[str] = (),
) -> None:
    """Incrementally merge the unprocessed loads of `bronze` into silver and gold.

    The result matches `refresh_tables` except for `ingested_at`. On a new day the gold audience
    table is rewritten because every visitor's recency changes; on the same day with no new data,
    no table is written. The checkpoint is saved last and merges are idempotent, so an interrupted
    run is safe to retry.
    """
    spark, now = bronze.spark, resolve_run_time(now)
    checkpoint = _Checkpoint.of(spark, gold)
    latest_load = max(bronze.log.finished(), default=0)
    media, curves, visitors = (
        with_account_folder(bronze.landed(f, checkpoint.load)) for f in FEEDS
    )

    def update_media() -> None:
        if not (media.isEmpty() and curves.isEmpty()):
            merge_media_performance(media, curves, silver, gold)

    def update_audience() -> None:
        has_new_files = not visitors.isEmpty()
        if has_new_files and _overwrites_source_file(visitors, silver):
            # Reset the date so a restart treats the gold audience as stale until it is rewritten.
            _save_checkpoint(spark, gold, checkpoint.load, date.min)
            files = read_bronze(spark, [*archives, bronze.root], VISITORS)
            rebuild_table(files, VISITORS, silver, now)
        elif checkpoint.day == now.date():
            if has_new_files:
                merge_audience_insights(visitors, silver, gold, now)
            return
        elif has_new_files:
            merge_files(visitors, VISITORS, silver, now)
        current = silver_table(spark, silver, VISITORS).read(missing_ok=True)
        Table(spark, gold, FACT_AUDIENCE_INSIGHTS).replace(
            audience_insights(current, now.date())
        )

    run_in_parallel(spark, update_media, update_audience)
    _save_checkpoint(spark, gold, latest_load, now.date())


def _overwrites_source_file(visitor_files: DataFrame, silver: str) -> bool:
    """Return whether a new file overwrites the source file of any stored visitor.

    The overwritten records are lost, so finding their replacements requires the full history.
    """
    lineage = lineage_table(visitor_files.sparkSession, silver, VISITORS).read(
        missing_ok=True
    )
    paths = visitor_files.filter("first_record = 0").select("file_path")
    return not lineage.join(paths, "file_path", "left_semi").isEmpty()


def api_to_gold(
    source: ResponseSource,
    bronze: Bronze,
    silver: str,
    gold: str,
    now: datetime | None = None,
    archives: Sequence[str] = (),
) -> None:
    """Ingest, then refresh all tables from `bronze` and the older bronze locations in `archives`.

    Safe to retry after an interruption at any point: runs are never ingested twice.
    """
    ingest(source, bronze)
    refresh_tables(bronze.spark, [*archives, bronze.root], silver, gold, now)


def ingest_and_update(
    source: ResponseSource,
    bronze: Bronze,
    silver: str,
    gold: str,
    now: datetime | None = None,
    archives: Sequence[str] = (),
) -> None:
    """Run the daily job, an incremental version of `api_to_gold` that merges only new data."""
    ingest(source, bronze)
    update_tables(bronze, silver, gold, now, archives)


def gated_api_to_gold(
    source: ResponseSource,
    bronze: Bronze,
    silver: str,
    gold: str,
    now: datetime | None = None,
    archives: Sequence[str] = (),
) -> DataFrame:
    """Like `api_to_gold`, but hold a failed run's files until its account's next successful run.

    Writes the result of `gate.build_release_log` to `run_log` under `gold` and returns it.
    """
    ingest(source, bronze)
    gate.record_failed_requests(source, bronze)
    refresh_tables(
        bronze.spark, [*archives, bronze.root], silver, gold, now, released_only=True
    )
    log = Table(bronze.spark, gold, gate.RELEASE_LOG)
    log.replace(
        gate.build_release_log(
            bronze, Table(bronze.spark, gold, FACT_MEDIA_PERFORMANCE).read()
        )
    )
    return log.read()
