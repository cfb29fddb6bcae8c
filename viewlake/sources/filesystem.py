"""File system operations that Spark's readers and writers don't provide.

These use the session's Hadoop configuration, so they support the same storage backends as Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str):
    return getattr(spark.sparkContext._jvm, f"org.apache.{name}")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = _java_class(spark, "hadoop.fs.Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def full_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, including its scheme."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists. Access errors are propagated."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names directly inside a folder, or an empty list if it doesn't exist."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path) or not (entries := filesystem.listStatus(path)):
        return []
    # Avoid one Py4J call per entry by fetching the whole listing as a single string
    # of the form {folder/a,folder/b}.
    paths = _java_class(spark, "hadoop.fs.FileUtil").stat2Paths(entries)
    listing = _java_class(spark, "commons.lang3.ArrayUtils").toString(paths)
    return f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:]


def iter_subfolders(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the names of a folder's immediate subfolders."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    for entry in filesystem.listStatus(path):
        if entry.isDirectory():
            yield entry.getPath().getName()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(path).getLength()


def create_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they don't exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.create(path, False).close()


@contextmanager
def scratch_folder(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a temporary folder path for the caller to create, and delete the folder on success."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    yield location
    filesystem.delete(path, True)
