"""Read and write loose bronze JSON files in `raw-data/<feed>/`, one per snapshot or batch."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_replace, replace, url_decode

from viewlake.functions.file_names import RAW_FOLDER
from viewlake.session import register_module_by_value
from viewlake.sources.file_tree import FeedTree, is_large, read_tree
from viewlake.sources.filesystem import exists, full_uri, iter_subfolders

register_module_by_value(__name__)

_LISTING_THREADS = 16
# Maximum number of files and folders for which Spark's built-in reader is used.
_FEW_ENTRIES = 1000


def read_feed_files(
    spark: SparkSession, root: str, feed: str, skipped: str
) -> DataFrame | None:
    """Read a feed's files under `root`, excluding top-level folders matching the regex `skipped`.

    Executors list and read the files, unless there are few or only Hadoop can access the storage.
    Empty files have a null `landed_at`. May return None if the feed has no raw data folder.
    """
    start_dirs = (
        f"{root}/{name}"
        for name in iter_subfolders(spark, root)
        if name[0] not in "_." and not re.fullmatch(skipped, name)
    )
    if (first_dir := next(start_dirs, None)) is None:
        return None
    tree = FeedTree(_arrow_uri(spark, root), feed, skipped)
    if is_large(spark, tree, _FEW_ENTRIES):
        return read_tree(spark, tree)
    folders = find_feed_folders(spark, [first_dir, *start_dirs], feed)
    return read_json_files(spark, root, folders) if folders else None


def _arrow_uri(spark: SparkSession, location: str) -> str:
    return re.sub("^s3[an]:", "s3:", full_uri(spark, location))


def find_feed_folders(
    spark: SparkSession, starts: Sequence[str], feed: str
) -> list[str]:
    """Recursively find `raw-data/<feed>` folders under `starts` without listing their contents."""

    def list_children(folder: str) -> list[str]:
        if posixpath.basename(folder) == RAW_FOLDER:
            return [f"{folder}/{feed}"] if exists(spark, f"{folder}/{feed}") else []
        return [
            f"{folder}/{name}"
            for name in iter_subfolders(spark, folder)
            if name[0] not in "_."
        ]

    feed_folders = []
    pending = list(starts)
    feed_suffix = f"/{RAW_FOLDER}/{feed}"
    with ThreadPoolExecutor(_LISTING_THREADS) as pool:
        while pending:
            children = list(chain.from_iterable(pool.map(list_children, pending)))
            feed_folders += [
                folder for folder in children if folder.endswith(feed_suffix)
            ]
            pending = [
                folder for folder in children if not folder.endswith(feed_suffix)
            ]
    return feed_folders


def read_json_files(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> DataFrame:
    """Read the files under `folders`, one per row, with paths relative to `root`."""
    escaped = [re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) for folder in folders]
    scan = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escaped)
    )
    depth = urlsplit(full_uri(spark, root)).path.rstrip("/").count("/")

    def to_relative_path(uri: str) -> Column:
        encoded_path = regexp_replace(uri, f"^[^:]+:(//[^/]*)?(/[^/]+){{{depth}}}/", "")
        return url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias(
            "file_path"
        )

    landed_at = col("modificationTime").alias("landed_at")
    files = scan.select(
        to_relative_path("_metadata.file_path"),
        landed_at,
        col("content").cast("string"),
    )
    # Spark lists zero-byte files but doesn't scan them. Add them back so they can be rejected.
    listing = _get_scan_files(scan).select(
        to_relative_path("value"), lit("").alias("content")
    )
    return files.unionByName(
        listing.join(files, "file_path", "left_anti"), allowMissingColumns=True
    )


def _get_scan_files(scan: DataFrame) -> DataFrame:
    """Return a scan's input file paths as a DataFrame, without copying them out of the JVM."""
    spark = scan.sparkSession
    jvm = spark.sparkContext._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    java_list = jvm.scala.jdk.javaapi.CollectionConverters.asJava(paths)
    java_rdd = spark.sparkContext._jsc.parallelize(java_list)
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(java_rdd.rdd(), encoder).toDF(), spark
    )


def write_json_files(files: DataFrame, root: str) -> None:
    """Write each row's `content` to its `file_path` under `root`. Paths must be unique."""
    _write(files, root, [], _FileLayout(b"", b"", b""))


def write_json_arrays(
    elements: DataFrame,
    root: str,
    sort_cols: Sequence[str],
    size_marker: str | None = None,
) -> None:
    """Write one JSON array per `file_path`, with each row's `content` on its own line.

    `size_marker` in a file name is replaced with the file's row count. Each file has a single
    writer, which streams the sorted rows without holding the whole array in memory.
    """
    _write(elements, root, sort_cols, _FileLayout(b"[", b",\n", b"]\n", size_marker))


class _FileLayout(NamedTuple):
    opening: bytes
    separator: bytes
    closing: bytes
    size_marker: str | None = None


def _write(
    df: DataFrame, root: str, sort_cols: Sequence[str], layout: _FileLayout
) -> None:
    # Spark's writers don't support custom file names, so tasks write through PyArrow file systems.
    uri = _arrow_uri(df.sparkSession, root)
    row_bytes = concat(lit(layout.separator), col("content").cast("binary"))
    (
        df.repartition("file_path")
        .sortWithinPartitions("file_path", *sort_cols)
        .select("file_path", row_bytes.alias("piece"))
        .mapInArrow(partial(_write_partition, uri, layout), "file_path string")
        .write.format("noop")
        .mode("append")
        .save()
    )


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, bytes]]:
    """Yield (path, row count, concatenated bytes) for each run of rows with the same path."""
    for batch in batches:
        path_runs = pc.run_end_encode(batch["file_path"])
        offsets = pa.array([0, *path_runs.run_ends.to_pylist()], pa.int32())
        grouped_rows = pa.ListArray.from_arrays(offsets, batch["piece"])
        columns = (
            path_runs.values,
            grouped_rows.value_lengths(),
            pc.binary_join(grouped_rows, b""),
        )
        yield from zip(*(column.to_pylist() for column in columns))


def _write_partition(
    uri: str, layout: _FileLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write to hidden temp files and rename them, so a failed task exposes no partial file."""
    filesystem, root = FileSystem.from_uri(uri)
    for file_path, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
        if ".." in file_path.split("/"):
            raise ValueError(f"{file_path} would lie outside {root}")
        folder, name = posixpath.split(f"{root.rstrip('/')}/{file_path}")
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        filesystem.create_dir(folder)
        row_count = 0
        with filesystem.open_output_stream(temp_path) as output:
            for _, chunk_row_count, chunk in chunks:
                output.write(
                    chunk
                    if row_count
                    else layout.opening + chunk[len(layout.separator) :]
                )
                row_count += chunk_row_count
            output.write(layout.closing)
        if layout.size_marker:
            name = name.replace(layout.size_marker, str(row_count))
        filesystem.move(temp_path, f"{folder}/{name}")
        yield pa.record_batch({"file_path": [f"{folder}/{name}"]})
