"""Archive old bronze files that silver no longer needs.

An archive is a bronze location whose files are packed into tables, so it can be read like any
other bronze location. `export.export_bronze` restores its files under their original paths.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from viewlake.functions.times import resolve_run_time
from viewlake.layers.silver import deduplicate_and_validate
from viewlake.operators.joins import null_safe_join_condition, union_all
from viewlake.schemas import FEEDS
from viewlake.session import materialize
from viewlake.sources.bronze import (
    ARCHIVED_LOOSE_FILES,
    FILE_PART_KEY,
    Bronze,
    read_bronze,
    with_account_folder,
)
from viewlake.sources.filesystem import create_folder


def classify_files(files: DataFrame, feed: str) -> DataFrame:
    """Return each file's `state` and how many media or visitors it supplies to silver.

    The count is in `keys_served`. `state` is 'rejected' if the file fails validation, 'current' if
    it supplies at least one key, and 'superseded' otherwise.
    """
    latest_records, rejected_files = deduplicate_and_validate(files, feed)
    file_flags = [
        files.select("file_path", "landed_at"),
        latest_records.selectExpr("file_path", "true AS serves"),
        rejected_files.selectExpr("file_path", "true AS rejected"),
    ]
    state = when(count("rejected") > 0, "rejected").when(count("serves") > 0, "current")
    return (
        union_all(file_flags)
        .groupBy("file_path")
        .agg(
            F.max("landed_at").alias("landed_at"),
            state.otherwise("superseded").alias("state"),
            count("serves").alias("keys_served"),
        )
    )


def archive_files(
    spark: SparkSession, bronze: str, archive: str, cutoff: datetime
) -> DataFrame:
    """Archive non-current files that landed before `cutoff`. Silver is unaffected.

    Returns `feed` and the `classify_files` result for all files that were live. A file is removed
    from bronze only after it is archived, and reruns create no duplicates. Packed and landed files
    are deleted from their tables. Loose files are soft-deleted: the `archived_loose_files` state
    table hides them from all jobs and lists them for removal by the storage system's own tools.
    Empty loose files have no known landing time and are not archived.
    """
    live, feed_states = Bronze(spark, bronze), []
    create_folder(spark, archive)
    for feed in FEEDS:
        classified_files = materialize(
            classify_files(read_bronze(spark, bronze, feed), feed), "file-states"
        )
        is_before_cutoff = col("landed_at") < lit(resolve_run_time(cutoff))
        paths_to_archive = classified_files.filter(
            (col("state") != "current") & is_before_cutoff
        ).select("file_path")
        if not paths_to_archive.isEmpty():
            _copy_to_archive(paths_to_archive, feed, live, Bronze(spark, archive))
            _remove_live_files(paths_to_archive, feed, live)
        feed_states.append(classified_files.select(lit(feed).alias("feed"), "*"))
    return union_all(feed_states)


def _copy_to_archive(
    paths: DataFrame, feed: str, live: Bronze, archive: Bronze
) -> None:
    """Append every stored version of `paths` that is not already in the archive."""
    table = archive.file_table(feed)
    live_files = union_all(
        df.select(*FILE_PART_KEY, "content") for df in live.stored_forms(feed)
    )
    archived_files = table.read(missing_ok=True).alias("held")
    new_files = (
        live_files.join(paths, "file_path", "left_semi")
        .alias("stored")
        .join(
            archived_files,
            null_safe_join_condition("stored", "held", FILE_PART_KEY),
            "left_anti",
        )
    )
    new_files.hint("rebalance").write.parquet(
        table.path, mode="append", compression="zstd"
    )


def _remove_live_files(paths: DataFrame, feed: str, live: Bronze) -> None:
    """Remove `paths` from live bronze.

    Older storage formats are processed first, so an interruption can't expose a superseded version
    of a file.
    """
    if (packed_table := live.file_table(feed)).exists():
        packed_table.replace(packed_table.read().join(paths, "file_path", "left_anti"))
    if (loose_files := live.loose_files(feed)) is not None:
        tombstones = loose_files.select(*ARCHIVED_LOOSE_FILES.key).join(
            paths, "file_path", "left_semi"
        )
        live.state_table(ARCHIVED_LOOSE_FILES).upsert(tombstones)

    def find_archived_rows(landed: DataFrame) -> DataFrame:
        return with_account_folder(landed).join(paths, "file_path", "left_semi")

    for load in live.loads_with(feed, find_archived_rows):
        rows = with_account_folder(load.read().withColumn("own_path", col("file_path")))
        retained_rows = rows.join(paths, "file_path", "left_anti")
        load.replace(retained_rows.withColumn("file_path", col("own_path")))
