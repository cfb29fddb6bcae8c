"""Data quality checks for raw bronze files. Malformed files never cause a check to raise."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    explode_outer,
    isnull,
    lit,
    octet_length,
    struct,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from viewlake.functions.curves import alignment_metrics, count_non_null_points
from viewlake.functions.file_names import declared_record_count, folder_name
from viewlake.functions.json_text import (
    as_number,
    decode,
    is_object,
    is_record_array,
    evaluate_once,
    try_parse_value,
)
from viewlake.functions.metrics import total
from viewlake.operators.joins import union_all
from viewlake.reporting import log_problem_rows
from viewlake.schemas import VISITOR_RECORD_SCHEMA, TableSpec
from viewlake.session import materialize, repartition_for_parsing
from viewlake.sources.tables import Table

UNREADABLE_FILES = TableSpec(
    "unreadable_files", "file_path string, reason string", ("file_path",)
)


def union_feeds(files_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Union the files of several feeds into one DataFrame with a `feed` column."""
    return union_all(
        df.withColumn("feed", lit(feed)) for feed, df in files_by_feed.items()
    )


def file_inventory(files_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count, size and freshness of `.json` files per folder, and count other files."""
    return (
        union_feeds(files_by_feed)
        .select(
            "feed",
            folder_name("file_path").alias("folder"),
            col("file_path").endswith(".json").alias("is_data"),
            "file_path",
            "landed_at",
            octet_length("content").alias("size"),
        )
        # Aggregate per file first, because a landed visitor batch spans multiple rows.
        .groupBy("feed", "folder", "is_data", "file_path", "landed_at")
        .agg(when(col("is_data"), F.sum("size")).alias("size"))
        .groupBy("feed", "folder")
        .agg(
            count_if("is_data").alias("files"),
            count_if(~col("is_data")).alias("other_files"),
            total("size").alias("total_bytes"),
            F.max("size").alias("max_bytes"),
            F.max(when(col("is_data"), col("landed_at"))).alias("last_landed_at"),
        )
    )


def extract_media_metrics(files: DataFrame, location: str) -> DataFrame:
    """Return a row per top-level field of each readable statistics file, with `value` if numeric.

    Unreadable files are logged and recorded in `unreadable_files` at `location`. Their `reason` is
    'no_object', or 'too_large' for an object that exceeds the 128 MiB variant size limit.
    """
    fields = try_variant_get(try_parse_value("content"), "$", "map<string, variant>")
    reason = when(is_object("content"), "too_large").otherwise("no_object")
    parsed = (
        repartition_for_parsing(files, "content")
        .withColumn("fields", fields)
        .withColumn("reason", when(isnull("fields"), reason))
        .select("file_path", "reason", explode_outer("fields").alias("metric", "value"))
        .withColumn("value", as_number("value"))
    )
    parsed = materialize(parsed, "metrics")
    table = Table(files.sparkSession, location, UNREADABLE_FILES)
    table.replace(parsed.filter("reason IS NOT NULL"))
    log_problem_rows(table.read(), "unreadable files", table.path)
    return parsed.filter("metric IS NOT NULL").drop("reason")


def check_curve_files(files: DataFrame) -> DataFrame:
    """Check whether each curve file is readable and its two arrays have the same length."""

    def parse_arrays(dtype: str) -> Column:
        return decode(
            "content", f"engagement_data array<{dtype}>, rewatch_data array<{dtype}>"
        )

    def build_metrics(curve: Column) -> Column:
        return struct(
            *alignment_metrics(curve["engagement_data"], curve["rewatch_data"])
        )

    def check_alignment(curve: Column) -> Column:
        # Parsing elements as strings accepts any element type, but is slow, so it is the fallback.
        both_parsed = (
            curve["engagement_data"].isNotNull() & curve["rewatch_data"].isNotNull()
        )
        string_arrays = when(col("readable"), parse_arrays("string"))
        return when(col("readable") & both_parsed, build_metrics(curve)).otherwise(
            evaluate_once(string_arrays, build_metrics)
        )

    return (
        repartition_for_parsing(files, "content")
        .withColumn("readable", is_object("content"))
        .withColumn("figures", evaluate_once(parse_arrays("bigint"), check_alignment))
        .select("file_path", "readable", "figures.*")
    )


def profile_visitor_files(files: DataFrame) -> DataFrame:
    """Return the non-null count per batch and record field, along with the batch's record count.

    `declared_records` is the record count encoded in the file name. Counts are null for a file
    that isn't an array of objects.
    """
    fields = StructType.fromDDL(VISITOR_RECORD_SCHEMA).fieldNames()
    # Parse every field as a string so that values of any JSON type are counted.
    string_schema = ", ".join(f"{name} string" for name in fields)
    batch = when(
        is_record_array("content"), decode("content", f"array<struct<{string_schema}>>")
    )
    counts = {
        name: count_non_null_points(f"batch.{name}").cast("bigint") for name in fields
    }
    return (
        repartition_for_parsing(files, "content")
        .select("file_path", batch.alias("batch"))
        .withColumns({"records": array_size("batch").cast("bigint"), **counts})
        .withColumn("declared_records", declared_record_count("file_path"))
        .unpivot(
            ["file_path", "declared_records", "records"],
            fields,
            "field",
            "non_null_count",
        )
        .select("file_path", "field", "declared_records", "records", "non_null_count")
    )
