"""Versioned, keyed tables with atomic commits, used for ingestion state and merge change sets.

Plain Parquet has no MERGE, so each write goes to a new numbered folder, which becomes visible to
readers once its commit marker exists:

    cursors/_commits/000001.done
    cursors/000001-full/       full snapshot
    cursors/000002-changes/    upserted keys only
    cursors/000018-folded-1/   compaction of all folders after the first one

Nothing is deleted or overwritten. A table supports one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from viewlake.operators.joins import null_safe_join_condition, union_all
from viewlake.schemas import TableSpec
from viewlake.session import configure, write_and_read
from viewlake.sources.filesystem import create_marker, get_folder_size, list_names

# When a table has more folders than this, the newer ones are compacted to keep reads cheap.
MAX_FOLDERS = 16
_VERSION_FOLDER_PATTERN = re.compile(
    r"(?P<commit>\d+)-(full|(?P<changes>changes)|folded-(?P<kept>\d+))"
)


class MissingTableError(LookupError):
    """Raised when a required table has never been written."""


class CommitLog:
    """Assigns version numbers to the writes to a location and tracks which have committed."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = f"{location}/_commits"
        self._open: int | None = None

    def _numbers(self, suffix: str) -> set[int]:
        names = list_names(self._spark, self._folder)
        return {
            int(name.removesuffix(suffix)) for name in names if name.endswith(suffix)
        }

    def finished(self) -> set[int]:
        """Return the committed versions, which are visible to readers."""
        return self._numbers(".done")

    @contextmanager
    def commit(self) -> Iterator[int]:
        """Allocate a new version and mark it committed if the block succeeds.

        A nested block reuses the open commit, so multiple writes become visible atomically.
        """
        if self._open is not None:
            yield self._open
            return
        version = max(self._numbers(".begun"), default=0) + 1
        create_marker(self._spark, f"{self._folder}/{version:06d}.begun")
        self._open = version
        try:
            yield version
        finally:
            self._open = None
        create_marker(self._spark, f"{self._folder}/{version:06d}.done")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def validate_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    """Return the spec's column names. Raise ValueError if any is missing or mistyped in `df`."""
    expected_schema = StructType.fromDDL(spec.schema)
    if missing := {(f.name, f.dataType.simpleString()) for f in expected_schema} - set(
        df.dtypes
    ):
        raise ValueError(f"rows for {spec.name} lack the columns {sorted(missing)}")
    return expected_schema.fieldNames()


def read_merged_versions(
    spark: SparkSession, spec: TableSpec, folders: list[str]
) -> DataFrame:
    """Merge the folders on read, taking each key's rows from the latest one that contains it."""
    base_df, *change_sets = (
        spark.read.schema(spec.schema).parquet(folder) for folder in folders
    )
    if not change_sets:
        return base_df
    changes_df = change_sets[0]
    if len(change_sets) > 1:
        newest_first = Window.partitionBy(*spec.key).orderBy(desc("_age"))
        changes_df = (
            union_all(df.withColumn("_age", lit(i)) for i, df in enumerate(change_sets))
            .withColumn("_rank", rank().over(newest_first))
            .filter("_rank = 1")
            .drop("_age", "_rank")
        )
    keys_df = changes_df.filter(spec.first_row).alias("keys")
    unchanged_df = base_df.alias("base").join(
        keys_df, null_safe_join_condition("base", "keys", spec.key), "left_anti"
    )
    return unchanged_df.unionByName(changes_df)


class VersionedTable:
    """A versioned Parquet table defined by `spec` and stored at `<location>/<spec.name>`."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        log: CommitLog | None = None,
    ):
        self.spark = configure(spark)
        self.spec = spec
        self.location = location
        self.path = f"{location}/{spec.name}"
        self._log = log or CommitLog(spark, self.path)

    def _written(self) -> list[re.Match]:
        """Return all parsed folder names, oldest first; a commit's compaction precedes its changes."""
        matches = filter(
            None,
            map(_VERSION_FOLDER_PATTERN.fullmatch, list_names(self.spark, self.path)),
        )
        return sorted(
            matches, key=lambda match: (int(match["commit"]), bool(match["changes"]))
        )

    def folders(self) -> list[str]:
        """Return the Parquet folders that make up the current version, oldest first."""
        committed, current = self._log.finished(), []
        for match in self._written():
            if int(match["commit"]) in committed:
                retained = (
                    current if match["changes"] else current[: int(match["kept"] or 0)]
                )
                current = [*retained, f"{self.path}/{match[0]}"]
        return current

    def superseded(self) -> list[str]:
        """Return the folders of superseded versions and failed writes, for retention cleanup."""
        latest_version = max(self._log.finished(), default=0)
        current = self.folders()
        older = (
            f"{self.path}/{m[0]}"
            for m in self._written()
            if int(m["commit"]) < latest_version
        )
        return [folder for folder in older if folder not in current]

    def exists(self) -> bool:
        """Return whether the table has any committed write."""
        return bool(self.folders())

    def read(self, missing_ok: bool = False) -> DataFrame:
        """Read a snapshot of the current version; later writes don't affect the result.

        With `missing_ok`, a table that was never written reads as empty. Read errors always raise.
        """
        folders = self.folders()
        if not folders:
            if missing_ok:
                return empty_table(self.spark, self.spec.schema)
            raise MissingTableError(f"table {self.spec.name} not found at {self.path}")
        return read_merged_versions(self.spark, self.spec, folders)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`."""
        with self._log.commit() as version:
            self._write(df, f"{version:06d}-full")

    def compact(self) -> None:
        """Compact the table and all its upserts into one full snapshot."""
        self.replace(self.read())

    def upsert(self, df: DataFrame) -> DataFrame:
        """Replace the existing rows of every key in `df`, writing only those keys.

        Returns the rows as written. They may include columns outside the table schema, such as
        the reason for a change; `read` omits those.
        """
        with self._log.commit() as version:
            if len(folders := self.folders()) > MAX_FOLDERS:
                num_retained = self._too_large_to_fold(folders)
                compacted_df = read_merged_versions(
                    self.spark, self.spec, folders[num_retained:]
                )
                self._write(compacted_df, f"{version:06d}-folded-{num_retained}")
            return self._write(df, f"{version:06d}-changes")

    def _too_large_to_fold(self, folders: list[str]) -> int:
        """Count the oldest folders too large to be worth compacting (over 2x all newer combined)."""
        sizes = [get_folder_size(self.spark, folder) for folder in folders]
        num_retained = 0
        while num_retained < len(sizes) - 2 and sizes[num_retained] > 2 * sum(
            sizes[num_retained + 1 :]
        ):
            num_retained += 1
        return num_retained

    def _write(self, df: DataFrame, name: str) -> DataFrame:
        validate_columns(df, self.spec)
        return write_and_read(df, f"{self.path}/{name}")
