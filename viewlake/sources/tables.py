"""Tables stored as plain Parquet folders at fixed paths, readable by any Parquet reader.

    fact_media/part-*.parquet    base data from the last rebuild or publish
    fact_media/_changes/         rows upserted since then; ignored by other readers
    _staging/fact_media/1/       staged data, present only during an overwrite

Each table supports a single writer at a time.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from viewlake.schemas import TableSpec
from viewlake.session import configure
from viewlake.sources.filesystem import (
    create_marker,
    exists,
    list_names,
    scratch_folder,
)
from viewlake.sources.versions import (
    MissingTableError,
    VersionedTable,
    validate_columns,
    empty_table,
    read_merged_versions,
)

_READY = "_ready"
_PUBLISHED = "_published"
_OWNER = "_owner-"


class Table:
    """A Parquet table defined by `spec` and stored at `<location>/<spec.name>`."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = configure(spark)
        self.spec = spec
        self.location = location
        self.path = f"{location}/{spec.name}"
        self._staging = f"{location}/_staging/{spec.name}"
        self._changes = VersionedTable(spark, self.path, replace(spec, name="_changes"))

    def folders(self) -> list[str]:
        """Return the table's current Parquet folders: the base folder, then any change folders."""
        if staging_dir := self._unpublished():
            return [staging_dir]
        names = list_names(self.spark, self.path)
        base_folders = [self.path] if any(name[0] not in "_." for name in names) else []
        return base_folders + (
            self._changes.folders() if self._changes.spec.name in names else []
        )

    def exists(self) -> bool:
        """Return whether the table has been written, by this library or any other tool."""
        return bool(self.folders())

    def read(self, missing_ok: bool = False, tombstones: bool = False) -> DataFrame:
        """Read the current rows, including upserts. The result is valid until the next `replace`.

        With `missing_ok`, a missing table is treated as empty. Read errors are always raised.
        """
        if folders := self.folders():
            df = read_merged_versions(self.spark, self.spec, folders)
            return df if tombstones else self._without_tombstones(df)
        if missing_ok:
            return empty_table(self.spark, self.spec.schema)
        raise MissingTableError(f"table {self.spec.name} not found at {self.path}")

    def replace(self, df: DataFrame, keep_owner: bool = False) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself.

        An overwrite deletes the old rows before writing, so the new rows are staged first. After
        a crash, `read` returns either the old or the staged data, and the next write recovers.
        """
        df = self._without_tombstones(df.select(validate_columns(df, self.spec)))
        if not self.exists():
            df.write.mode("overwrite").parquet(self.path)
            return
        superseded_dir = self._unpublished()
        staging_id = max(map(int, list_names(self.spark, self._staging)), default=0) + 1
        with scratch_folder(self.spark, f"{self._staging}/{staging_id}") as staging_dir:
            df.write.parquet(staging_dir)
            if keep_owner:
                self._copy_owner(superseded_dir or self.path, staging_dir)
            create_marker(self.spark, f"{staging_dir}/{_READY}")
            if superseded_dir:
                create_marker(self.spark, f"{superseded_dir}/{_PUBLISHED}")
            self._publish(staging_dir)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert `df` by key without rewriting other rows, and return the written rows.

        Other Parquet readers see the changes once the table is compacted or published elsewhere.
        """
        self.recover()
        return self._changes.upsert(df)

    def compact(self) -> None:
        """Merge all upserted changes into the base folder."""
        if self.folders() != [self.path]:
            self.replace(self.read(), keep_owner=True)

    def recover(self) -> None:
        """Complete an interrupted overwrite by publishing its staged data."""
        if staging_dir := self._unpublished():
            self._publish(staging_dir)

    def is_owned_by(self, job: str) -> bool:
        """Return whether `job` was marked as owner and no other job has since replaced the table."""
        return exists(self.spark, f"{self._unpublished() or self.path}/{_OWNER}{job}")

    def mark_owner(self, job: str) -> None:
        """Record which job builds the table."""
        create_marker(self.spark, f"{self.path}/{_OWNER}{job}")

    def _copy_owner(self, source: str, target: str) -> None:
        for name in list_names(self.spark, source):
            if name.startswith(_OWNER):
                create_marker(self.spark, f"{target}/{name}")

    def _without_tombstones(self, df: DataFrame) -> DataFrame:
        return df.filter(f"NOT ({self.spec.tombstone})") if self.spec.tombstone else df

    def _unpublished(self) -> str | None:
        for staging_id in sorted(
            map(int, list_names(self.spark, self._staging)), reverse=True
        ):
            staging_dir = f"{self._staging}/{staging_id}"
            if exists(self.spark, f"{staging_dir}/{_READY}"):
                return (
                    None
                    if exists(self.spark, f"{staging_dir}/{_PUBLISHED}")
                    else staging_dir
                )
        return None

    def _publish(self, staging_dir: str) -> None:
        df = self.spark.read.schema(self.spec.schema).parquet(staging_dir)
        df.write.mode("overwrite").parquet(self.path)
        self._copy_owner(staging_dir, self.path)
        create_marker(self.spark, f"{staging_dir}/{_PUBLISHED}")
