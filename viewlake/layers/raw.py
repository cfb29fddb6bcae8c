"""Parse bronze files into typed rows and quarantine invalid files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    posexplode,
    when,
)

from viewlake.functions.file_names import file_media_id, file_snapshot_ts
from viewlake.functions.json_text import (
    decode,
    is_object,
    is_record_array,
    is_valid_json,
)
from viewlake.operators.joins import union_all
from viewlake.operators.latest import latest_per_key
from viewlake.schemas import (
    BRONZE_FILE_SCHEMA,
    SNAPSHOT_KEY,
    SNAPSHOT_PAYLOAD_SCHEMAS,
    VISITOR_RECORD_SCHEMA,
    VISITORS,
    TableSpec,
)
from viewlake.session import materialize, repartition_for_parsing
from viewlake.sources.tables import Table

QUARANTINE = TableSpec(
    "quarantine",
    f"feed string, {BRONZE_FILE_SCHEMA}, reason string, size_bytes bigint",
    key=("feed", "file_path"),
)

# Tiebreakers for a visitor's records with equal timestamps: keep the last one to arrive.
ARRIVAL_ORDER = ["landed_at", "file_path", "record_no"]


def is_usable(feed: str) -> Column:
    """Return whether a bronze file is valid for silver. Missing or mistyped fields are allowed."""
    if feed == VISITORS:
        return is_record_array("content")
    return file_snapshot_ts("file_path", feed).isNotNull() & is_object("content")


def get_rejected_files(files: DataFrame, feed: str) -> DataFrame:
    """Return the invalid files with a rejection `reason`.

    The reason is the first that applies of 'bad_name', 'bad_json' and 'wrong_shape'.
    """
    return with_rejection_reason(
        repartition_for_parsing(files, "content").filter(~is_usable(feed)), feed
    )


def with_rejection_reason(invalid_files: DataFrame, feed: str) -> DataFrame:
    """Convert files already known to be invalid to the output schema of `get_rejected_files`."""
    has_bad_name = lit(feed != VISITORS) & file_snapshot_ts("file_path", feed).isNull()
    reason = (
        when(has_bad_name, "bad_name")
        .when(~is_valid_json("content"), "bad_json")
        .otherwise("wrong_shape")
    )
    return invalid_files.select(
        lit(feed).alias("feed"),
        "file_path",
        "landed_at",
        "content",
        reason.alias("reason"),
        octet_length("content").cast("bigint").alias("size_bytes"),
    )


def rejects_table(spark: SparkSession, location: str, feed: str) -> Table:
    """Return the table of a feed's rejected files for jobs that write to `location`."""
    return Table(spark, location, replace(QUARANTINE, name=f"rejected_{feed}_files"))


def quarantine_files(
    files_by_feed: Mapping[str, DataFrame], location: str
) -> DataFrame:
    """Overwrite the `quarantine` table with each feed's invalid files and return its contents."""
    rejected = union_all(
        get_rejected_files(files, feed) for feed, files in files_by_feed.items()
    )
    table = Table(rejected.sparkSession, location, QUARANTINE)
    table.replace(rejected)
    return table.read()


def _with_snapshot_key(files: DataFrame, feed: str) -> DataFrame:
    return files.withColumns(
        {
            "media_id": file_media_id("file_path", feed),
            "snapshot_ts": file_snapshot_ts("file_path", feed),
        }
    )


def _parse_payload(keyed_files: DataFrame, feed: str) -> DataFrame:
    payload = decode("content", SNAPSHOT_PAYLOAD_SCHEMAS[feed])
    return keyed_files.withColumn("payload", payload).select(
        *SNAPSHOT_KEY, "file_path", "payload.*"
    )


def scan_snapshots(files: DataFrame, feed: str) -> DataFrame:
    """Parse each valid statistics or curve file into a typed row.

    The media ID and snapshot timestamp come from the file name.
    """
    valid_files = repartition_for_parsing(files, "content").filter(is_usable(feed))
    return _parse_payload(_with_snapshot_key(valid_files, feed), feed)


def get_latest_and_rejected(files: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """Return the latest valid snapshot per media as a typed row, and the rejected files.

    Ties go to the greatest path. Each invalid file forms its own group, so a single pass over the
    history produces both results. Only the latest valid files are decoded.
    """
    flagged = _with_snapshot_key(
        repartition_for_parsing(files, "content"), feed
    ).withColumn("rejected", when(~is_usable(feed), col("file_path")))
    order_by = ["snapshot_ts", "file_path", "landed_at"]
    latest = materialize(
        latest_per_key(flagged, ["media_id", "rejected"], order_by), "latest-files"
    )
    valid = latest.filter("rejected IS NULL")
    invalid = latest.filter("rejected IS NOT NULL")
    return _parse_payload(valid, feed), with_rejection_reason(invalid, feed)


def scan_visitors(files: DataFrame, with_rejected: bool = False) -> DataFrame:
    """Explode valid visitor files into nested records, each with its position in the file.

    `with_rejected` adds one row per invalid file. Only those rows have a non-null `content`.
    """
    offset = col("first_record") if "first_record" in files.columns else lit(0)
    records = when(
        is_usable(VISITORS),
        decode("content", f"array<struct<{VISITOR_RECORD_SCHEMA}>>"),
    )
    columns = [
        "landed_at",
        "file_path",
        (offset + col("pos")).alias("record_no"),
        "record.*",
    ]
    df = repartition_for_parsing(files, "content")
    if with_rejected:
        # Null out the content of valid files so the explode doesn't copy it to every record.
        df = df.withColumn("records", records)
        df = df.withColumn("content", when(isnull("records"), col("content")))
        records = coalesce("records", array(lit(None)))
        columns.append("content")
    return df.select("*", posexplode(records).alias("pos", "record")).select(columns)
