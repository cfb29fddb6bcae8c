"""Readers for a data folder's input tables, each a file or folder named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlake import schemas
from viewlake.session import configure

_SNAPSHOT_COLUMNS_DDL = "media_id string, snapshot_ts timestamp_ntz"
_BATCH_COLUMNS_DDL = "batch_id bigint, batch_ts timestamp_ntz, record_no int"

INPUT_SCHEMAS = {
    "tracked_media": "media_id string, account_id bigint",
    "media_responses": schemas.MEDIA_RESPONSE_SCHEMA,
    "visitor_pages": schemas.VISITOR_PAGE_SCHEMA,
    "ingest_state": "media_id string, feed string, payload string",
    "visitor_cursors": """account_id bigint, latest_visitor_key string,
        snapshot_ts timestamp, last_created_at string""",
    "media_files": schemas.BRONZE_FILE_SCHEMA,
    "engagement_files": schemas.BRONZE_FILE_SCHEMA,
    "visitor_files": schemas.BRONZE_FILE_SCHEMA,
    "media_snapshots": f"{_SNAPSHOT_COLUMNS_DDL}, {schemas.MEDIA_PAYLOAD_SCHEMA}",
    "engagement_snapshots": f"{_SNAPSHOT_COLUMNS_DDL}, {schemas.CURVE_PAYLOAD_SCHEMA}",
    "visitor_records": f"{_BATCH_COLUMNS_DDL}, {schemas.VISITOR_RECORD_SCHEMA}",
}

# The input table that holds each feed's bronze files, one per row.
FILE_TABLES = {
    schemas.MEDIA: "media_files",
    schemas.CURVES: "engagement_files",
    schemas.VISITORS: "visitor_files",
}
# The input table that holds each feed's historical payloads, parsed into columns.
HISTORY_TABLES = {
    schemas.MEDIA: "media_snapshots",
    schemas.CURVES: "engagement_snapshots",
    schemas.VISITORS: "visitor_records",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure(spark)
        .read.schema(INPUT_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files as they arrive."""
    reader = configure(spark).readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The braces make the path a glob, which can match either a single file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
