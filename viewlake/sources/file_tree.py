"""Distributed listing and reading of a feed's loose files using PyArrow file systems.

Spark's built-in readers collect every file's status in one JVM and launch a task per few dozen
files. Here the listing is a regular DataFrame, and each task reads thousands of small files.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    timestamp_millis,
    when,
    zeroifnull,
)

from viewlake.functions.file_names import RAW_FOLDER
from viewlake.operators.joins import union_all
from viewlake.reporting import logger
from viewlake.session import materialize, register_module_by_value

register_module_by_value(__name__)

_ENTRY_SCHEMA = "file_path string, is_file boolean, size bigint, modified_ms bigint"
# Names that Spark's readers ignore.
_HIDDEN_NAME_PATTERN = re.compile(r"(?s)\..*|_[^=]*|.*\._COPYING_")
_BATCH_ENTRIES = 10_000
_BATCH_BYTES = 8 << 20
_TASK_BYTES = 128 << 20
# Estimated cost of opening a file, in equivalent bytes read. Used to size partitions.
_OPEN_COST_BYTES = 16 << 10


class FeedTree(NamedTuple):
    """The `raw-data/<feed>` folders under `uri`, excluding top-level folders matching `skipped`."""

    uri: str
    feed: str
    skipped: str


def is_large(spark: SparkSession, tree: FeedTree, threshold: int) -> bool:
    """Return whether executors can list the tree and find over `threshold` files and folders."""

    def count_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, error, pending = 0, "", [""]
        try:
            fs_and_root = FileSystem.from_uri(tree.uri)
            while pending and count <= threshold:
                entries = list(
                    islice(_entries(tree, *fs_and_root, pending.pop()), threshold + 1)
                )
                pending += [
                    entry["file_path"] for entry in entries if not entry["is_file"]
                ]
                count += len(entries)
        except (OSError, pa.ArrowException) as exc:
            error = repr(exc)
        yield pa.record_batch({"met": [count], "error": [error]})

    ((count, error),) = (
        _root_folder_df(spark)
        .mapInArrow(count_entries, "met bigint, error string")
        .collect()
    )
    if error:
        logger.warning(
            "PyArrow can't list %s, so Spark holds its listing: %s", tree.uri, error
        )
    return count > threshold


def read_tree(spark: SparkSession, tree: FeedTree) -> DataFrame:
    """Return `file_path`, `landed_at` and `content` for the files currently in the tree.

    Only the listing is materialized. Contents are read lazily on each use and never copied.
    """
    listing = _list_files(spark, tree)
    (cost_bytes,) = listing.agg(
        zeroifnull(F.sum(col("size") + _OPEN_COST_BYTES))
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, cost_bytes // _TASK_BYTES
    )
    files = listing.repartition(num_partitions, "file_path").select(
        "file_path",
        when(col("size") > 0, timestamp_millis("modified_ms")).alias("landed_at"),
        _read_file_content(tree.uri, "file_path").cast("string").alias("content"),
    )
    # Spark would estimate the size from the listing alone and might broadcast the contents.
    # A union with an empty RDD makes the size estimate unknown.
    return files.union(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), files.schema)
    )


def _root_folder_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).select(lit("").alias("file_path"))


def _list_files(spark: SparkSession, tree: FeedTree) -> DataFrame:
    """List the tree's files breadth-first, distributing each level's folders across tasks."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_and_root = FileSystem.from_uri(tree.uri)
        paths = (path for batch in batches for path in batch["file_path"].to_pylist())
        entries = (
            entry for path in paths for entry in _entries(tree, *fs_and_root, path)
        )
        while chunk := list(islice(entries, _BATCH_ENTRIES)):
            yield pa.RecordBatch.from_pylist(chunk)

    levels, folders = [], _root_folder_df(spark)
    while not folders.isEmpty():
        partitioned = folders.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
        levels.append(
            materialize(partitioned.mapInArrow(list_folders, _ENTRY_SCHEMA), "listing")
        )
        folders = levels[-1].filter("NOT is_file").select("file_path")
    return union_all(levels).filter("is_file")


def _entries(
    tree: FeedTree, filesystem: FileSystem, root: str, folder: str
) -> Iterator[dict]:
    """Yield the feed's files directly inside a folder, and subfolders that may contain more."""
    in_feed = f"/{RAW_FOLDER}/{tree.feed}/" in f"/{folder}/"
    for info in filesystem.get_file_info(FileSelector(posixpath.join(root, folder))):
        name = info.base_name
        if in_feed:
            include = not _HIDDEN_NAME_PATTERN.fullmatch(name)
        elif posixpath.basename(folder) == RAW_FOLDER:
            include = name == tree.feed
        else:
            is_skipped = name[0] in "_." or (
                not folder and re.fullmatch(tree.skipped, name)
            )
            include = info.type == FileType.Directory and not is_skipped
        if include and info.type in (FileType.File, FileType.Directory):
            yield {
                "file_path": posixpath.join(folder, name),
                "is_file": info.is_file,
                "size": info.size or 0,
                "modified_ms": (info.mtime_ns or 0) // 1_000_000,
            }


def _read_file_content(uri: str, path_col: str) -> Column:
    """Return a binary column of file contents for the paths in `path_col`, relative to `uri`."""

    @arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, root = FileSystem.from_uri(uri)
        for paths in batches:
            contents, buffered_bytes = [], 0
            for path in paths.to_pylist():
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0
                with filesystem.open_input_file(posixpath.join(root, path)) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
            yield pa.array(contents, pa.binary())

    # Mark the UDF nondeterministic so that filters on the contents don't re-read the files.
    return read_files.asNondeterministic()(path_col)
