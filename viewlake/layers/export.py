"""Export bronze as individual named JSON files, for tools that expect one file per payload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    date_format,
    every,
    lit,
    raise_error,
    regexp_extract,
    struct,
    to_json,
    when,
)

from viewlake.functions.file_names import RAW_FOLDER, batch_path
from viewlake.functions.json_text import decode, is_object
from viewlake.functions.metrics import total
from viewlake.functions.times import STAMP_FORMAT
from viewlake.layers.silver import BATCH_ORDER
from viewlake.schemas import FEEDS, VISITOR_RECORD_SCHEMA, VISITORS
from viewlake.session import materialize
from viewlake.sources.bronze import read_bronze
from viewlake.sources.filesystem import create_folder
from viewlake.sources.json_files import write_json_arrays, write_json_files

_BATCH_FOLDER = f"{RAW_FOLDER}/{VISITORS}"
_SIZE_PLACEHOLDER = "<size>"


def export_bronze(
    spark: SparkSession,
    bronze: str | Sequence[str],
    target: str,
    feeds: Sequence[str] = FEEDS,
) -> None:
    """Write each bronze snapshot and batch to its own file, regardless of storage format."""
    create_folder(spark, target)
    for feed in feeds:
        files = read_bronze(spark, bronze, feed)
        if feed == VISITORS:
            # Erasure may have left empty pages.
            files = files.filter("first_record = 0 OR content != '[]'")
            multi_page_paths = (
                files.filter("first_record > 0").select("file_path").distinct()
            )
            multi_page_paths = materialize(multi_page_paths, "batches-of-several-pages")
            records = regexp_extract("content", r"(?s)\[(.*)\]", 1)
            pages = files.join(multi_page_paths, "file_path", "left_semi").withColumn(
                "content", records
            )
            write_json_arrays(pages.filter("content != ''"), target, ["first_record"])
            files = files.join(multi_page_paths, "file_path", "left_anti")
        write_json_files(files, target)


def export_visitor_batches(records: DataFrame, target: str) -> None:
    """Write visitor history as one JSON array per landing time, named by timestamp and size."""
    fields = [
        name for name in records.columns if name not in (*BATCH_ORDER, "batch_ts")
    ]
    path = batch_path(date_format("batch_ts", STAMP_FORMAT), lit(_SIZE_PLACEHOLDER))
    elements = records.select(
        path.alias("file_path"),
        *BATCH_ORDER,
        to_json(struct(*fields), {"ignoreNullFields": "false"}).alias("content"),
    )
    create_folder(records.sparkSession, f"{target}/{_BATCH_FOLDER}")
    write_json_arrays(
        elements.dropDuplicates(BATCH_ORDER), target, BATCH_ORDER, _SIZE_PLACEHOLDER
    )


def read_exported_batches(spark: SparkSession, target: str) -> DataFrame:
    """Return the record count, first visitor key, email count and total plays per exported file.

    `export_visitor_batches` writes one record per line, and reading by line lets Spark split large
    files. A file that isn't a complete array in that layout raises an error.
    """
    lines = spark.read.option("pathGlobFilter", "*.json").text(
        f"{target}/{_BATCH_FOLDER}"
    )
    record_json = regexp_extract("value", r"(?s)^\[?(.*)[,\]]\z", 1)
    records = lines.select(
        col("_metadata.file_name"),
        col("value").startswith("[").alias("first"),
        col("value").endswith("]").alias("last"),
        is_object(record_json).alias("whole"),
        decode(record_json, VISITOR_RECORD_SCHEMA).alias("record"),
    )
    is_complete = every("whole") & (count_if("first") == 1) & (count_if("last") == 1)
    error = raise_error(concat("file_name", lit(" is not a complete exported batch")))
    return (
        records.groupBy("file_name")
        .agg(
            count("*").alias("records"),
            F.max(when(col("first"), col("record.visitor_key"))).alias(
                "first_visitor_key"
            ),
            count("record.visitor_identity.email").alias("emails"),
            total("record.play_count").alias("plays"),
            when(is_complete, True).otherwise(error).alias("complete"),
        )
        .filter("complete")
        .drop("complete")
    )
