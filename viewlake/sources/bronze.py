"""Bronze layer storage: the raw JSON of the three feeds, plus ingestion state.

Payloads can be stored in three formats, which `read_bronze` combines into one table of files:

    <root>/media_files.parquet            a table with one file per row
    <root>/**/raw-data/media/*.json       loose files
    <root>/landed/media/000001/           ingested payloads, stored as Parquet

Parquet storage preserves each payload's raw JSON without creating one object per payload.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    format_string,
    lit,
    regexp_extract,
    row_number,
)

from viewlake.operators.joins import null_safe_join_condition, union_all
from viewlake.schemas import BRONZE_FILE_SCHEMA, RUN_KEY, VISITORS, TableSpec
from viewlake.session import materialize, write_and_read
from viewlake.sources.filesystem import exists, list_names
from viewlake.sources.inputs import FILE_TABLES
from viewlake.sources.json_files import read_feed_files
from viewlake.sources.tables import Table
from viewlake.sources.versions import CommitLog, VersionedTable, empty_table

LANDED_SNAPSHOT_SCHEMA = (
    f"{BRONZE_FILE_SCHEMA}, account_id bigint, media_id string, change_no bigint"
)
LANDED_PAGE_SCHEMA = (
    f"{BRONZE_FILE_SCHEMA}, account_id bigint, first_record bigint, records bigint"
)
# The columns that identify a stored file, or one page of a landed batch.
FILE_PART_KEY = ("file_path", "landed_at", "first_record")

PAYLOADS = TableSpec(
    "payloads",
    """feed string, media_id string, changes bigint, changed_at timestamp,
    fingerprint binary, payload string""",
    key=("feed", "media_id"),
)
CURSORS = TableSpec(
    "cursors",
    """account_id bigint, batches bigint, latest_visitor_key string, snapshot_ts timestamp,
    last_batch_size bigint, last_created_at string""",
    key=("account_id",),
)
RUNS = TableSpec(
    "runs",
    """account_id bigint, run_at timestamp, feed string, outcome string,
    files bigint, records bigint""",
    key=("account_id", "run_at", "feed"),
)
# Loose files that have been archived. Reads exclude them, so storage tooling may delete them.
ARCHIVED_LOOSE_FILES = TableSpec(
    "archived_loose_files",
    "file_path string, landed_at timestamp",
    key=("file_path", "landed_at"),
)

# Alongside the feeds, each load records the requests whose responses it has processed.
RECEIPTS = "receipts"
_LANDED_SCHEMAS = {
    VISITORS: LANDED_PAGE_SCHEMA,
    RECEIPTS: "account_id bigint, run_at timestamp, feed string, media_id string, page int",
}
_RESERVED_FOLDERS_PATTERN = r"(?s)landed|state|.*\.parquet"


class Bronze:
    """Landed data and ingestion state under one root.

    Both share a commit log, so writes inside one `log.commit()` block are atomic: either all become
    visible or, after a crash, none do. This keeps the state consistent with the data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.responses = f"{root}/state/responses"
        self.log = CommitLog(spark, root)
        self.payloads = self.state_table(PAYLOADS)
        self.cursors = self.state_table(CURSORS)
        self.runs = self.state_table(RUNS)

    def state_table(self, spec: TableSpec) -> VersionedTable:
        """Return a state table that is committed atomically with the landed data."""
        return VersionedTable(self.spark, f"{self.root}/state", spec, self.log)

    def land(self, feed: str, df: DataFrame) -> DataFrame:
        """Append rows to a feed's folder and return the written rows."""
        with self.log.commit() as commit_id:
            return write_and_read(df, f"{self.root}/landed/{feed}/{commit_id:06d}")

    def landed(self, feed: str, after: int = 0) -> DataFrame:
        """Read the data landed since commit `after`, one row per snapshot or batch page.

        `file_path` is relative to the account's folder, and `landed_at` is the run timestamp.
        """
        schema = _LANDED_SCHEMAS.get(feed, LANDED_SNAPSHOT_SCHEMA)
        feed_dir = f"{self.root}/landed/{feed}"
        committed = {
            f"{commit_id:06d}" for commit_id in self.log.finished() if commit_id > after
        }
        folders = {
            name: f"{feed_dir}/{name}" for name in list_names(self.spark, feed_dir)
        }
        for name in list_names(self.spark, f"{feed_dir}/_staging"):
            (folders[name],) = self._load(feed, name).folders()
        if not (names := sorted(committed & folders.keys())):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(folders[name] for name in names)
        )

    def released(self, feed: str) -> DataFrame:
        """Read the data landed up to each account's latest successful run."""
        runs = self.runs.read(missing_ok=True).groupBy(*RUN_KEY)
        successful_runs = runs.agg(expr("every(outcome != 'failed') AS good")).filter(
            "good"
        )
        cutoffs = successful_runs.groupBy("account_id").agg(
            F.max("run_at").alias("as_of")
        )
        landed = self.landed(feed)
        cutoffs = materialize(cutoffs, "latest-good-runs")
        condition = (landed.account_id == cutoffs.account_id) & (
            landed.landed_at <= cutoffs.as_of
        )
        return landed.join(cutoffs, condition, "left_semi")

    def loads_with(
        self, feed: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> list[Table]:
        """Return a rewritable table for each load with at least one row selected by `filter_fn`."""
        for name in list_names(self.spark, f"{self.root}/landed/{feed}/_staging"):
            self._load(feed, name).recover()
        landed = self.landed(feed)
        if landed.isEmpty():
            return []
        load_name = regexp_extract("_metadata.file_path", r"/(\d+)/[^/]+$", 1)
        matching_loads = (
            filter_fn(landed.withColumn("load", load_name)).select("load").distinct()
        )
        return [self._load(feed, name) for (name,) in sorted(matching_loads.collect())]

    def file_table(self, feed: str) -> Table:
        """Return the table that stores a feed's files, one per row."""
        name = f"{FILE_TABLES[feed]}.parquet"
        schema = f"{BRONZE_FILE_SCHEMA}, first_record bigint"
        return Table(self.spark, self.root, TableSpec(name, schema, key=FILE_PART_KEY))

    def loose_files(self, feed: str) -> DataFrame | None:
        """Read a feed's unarchived loose files. May return None if it has no raw data folder."""
        if (
            raw_df := read_feed_files(
                self.spark, self.root, feed, _RESERVED_FOLDERS_PATTERN
            )
        ) is None:
            return None
        files = raw_df.alias("loose")
        archived = (
            self.state_table(ARCHIVED_LOOSE_FILES)
            .read(missing_ok=True)
            .alias("archived")
        )
        return files.join(
            archived,
            null_safe_join_condition("loose", "archived", ARCHIVED_LOOSE_FILES.key),
            "left_anti",
        )

    def stored_forms(
        self, feed: str, released_only: bool = False
    ) -> Iterator[DataFrame]:
        """Yield a feed's files for each storage format present, including superseded files."""
        if (table := self.file_table(feed)).exists():
            yield table.read().fillna(0, ["first_record"])
        if (loose := self.loose_files(feed)) is not None:
            yield _with_zero_record_offset(loose)
        if exists(self.spark, f"{self.root}/landed/{feed}"):
            landed = self.released(feed) if released_only else self.landed(feed)
            yield with_account_folder(
                landed if feed == VISITORS else _with_zero_record_offset(landed)
            )

    def _load(self, feed: str, name: str) -> Table:
        key = (
            "account_id",
            *(FILE_PART_KEY if feed == VISITORS else FILE_PART_KEY[:2]),
        )
        spec = TableSpec(name, _LANDED_SCHEMAS.get(feed, LANDED_SNAPSHOT_SCHEMA), key)
        return Table(self.spark, f"{self.root}/landed/{feed}", spec)


def with_account_folder(landed: DataFrame) -> DataFrame:
    """Prefix each row's `file_path` with its account folder."""
    path = format_string("account-%d/%s", "account_id", "file_path")
    return landed.withColumn("file_path", path)


def read_bronze(
    spark: SparkSession,
    locations: str | Sequence[str],
    feed: str,
    released_only: bool = False,
) -> DataFrame:
    """Read a feed's files from bronze locations as `file_path`, `landed_at` and `content`.

    A landed visitor batch spans several rows, each a JSON array starting at record offset
    `first_record` (0 for whole files). Files are deduplicated by path, preferring the later
    location, then the later `landed_at`. `released_only` excludes data landed by failed runs
    since the account's last successful run.
    """
    roots = [locations] if isinstance(locations, str) else locations
    for root in roots:
        if not exists(spark, root):
            raise FileNotFoundError(f"no bronze location at {root}")
    source_dfs = [
        df
        for root in roots
        for df in Bronze(spark, root).stored_forms(feed, released_only)
    ]
    if not source_dfs:
        return _with_zero_record_offset(empty_table(spark, BRONZE_FILE_SCHEMA))
    if len(source_dfs) == 1 and "account_id" not in source_dfs[0].columns:
        return source_dfs[0]
    return _drop_superseded_files(source_dfs)


def _with_zero_record_offset(files: DataFrame) -> DataFrame:
    return files.withColumn("first_record", lit(0).cast("bigint"))


def _drop_superseded_files(source_dfs: list[DataFrame]) -> DataFrame:
    """Keep the latest version of each file, ranking on metadata only to avoid shuffling content."""
    files = union_all(
        df.select(
            "file_path", "landed_at", "content", "first_record", lit(i).alias("part")
        )
        for i, df in enumerate(source_dfs)
    )
    version_key = ["file_path", "part", "landed_at"]
    newest_first = Window.partitionBy("file_path").orderBy(
        desc("part"), desc("landed_at")
    )
    superseded = (
        files.filter("first_record = 0")
        .select(*version_key, row_number().over(newest_first).alias("age"))
        .filter("age > 1")
    )
    superseded = materialize(superseded, "replaced-files").alias("replaced")
    latest_files = files.alias("files").join(
        superseded,
        null_safe_join_condition("files", "replaced", version_key),
        "left_anti",
    )
    return latest_files.drop("part")
