"""Silver layer: the latest statistics and curve per media, and the latest record per visitor."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from viewlake.functions.times import parse_instant, resolve_run_time
from viewlake.layers import raw
from viewlake.operators.joins import union_all
from viewlake.operators.latest import latest_by_time, latest_per_key
from viewlake.reporting import building
from viewlake.schemas import CURVES, MEDIA, LINEAGE_TABLES, SILVER_TABLES, VISITORS
from viewlake.session import run_in_parallel, materialize
from viewlake.sources.bronze import read_bronze
from viewlake.sources.tables import Table

# Tiebreakers for a visitor's history records with equal timestamps: keep the last one written.
BATCH_ORDER = ["batch_id", "record_no"]


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest row per media from a statistics or curve history."""
    return latest_by_time(snapshots, ["media_id"], "snapshot_ts")


def explode_curves(
    curves: DataFrame, tombstones: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each curve into one row per second. `engagement_data` determines the length.

    With `tombstones`, an empty curve produces one row with a null position, which tells a merge
    to delete the media's previous curve. Columns in `keep` are passed through.
    """
    explode = posexplode_outer if tombstones else posexplode
    points = explode("engagement_data").alias("engagement_idx", "engagement_count")
    return curves.select("*", points).select(
        "media_id",
        "snapshot_ts",
        "engagement_idx",
        "engagement_count",
        get("rewatch_data", "engagement_idx").alias("rewatch_count"),
        "engagement",
        *keep,
    )


def flatten_visitors(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten nested visitor records, parse their timestamps and append the columns in `keep`."""
    return records.select(
        "visitor_key",
        parse_instant("created_at").alias("created_at"),
        parse_instant("last_active_at").alias("last_active_at"),
        "last_event_key",
        "load_count",
        "play_count",
        "identifying_event_key",
        "visitor_identity.name",
        "visitor_identity.email",
        col("visitor_identity.org.name").alias("org_name"),
        col("visitor_identity.org.title").alias("org_title"),
        "user_agent_details.*",
        *keep,
    )


def get_current_visitors(
    records: DataFrame,
    now: datetime | None = None,
    tiebreakers: Sequence[str] = BATCH_ORDER,
) -> DataFrame:
    """Return each visitor's most recently active record, flattened, with `now` as `ingested_at`."""
    flattened = flatten_visitors(records, tiebreakers)
    latest = latest_per_key(
        flattened, ["visitor_key"], ["last_active_at", *tiebreakers]
    )
    return latest.drop(*tiebreakers).withColumn(
        "ingested_at", lit(resolve_run_time(now))
    )


def deduplicate_and_validate(
    files: DataFrame, feed: str
) -> tuple[DataFrame, DataFrame]:
    """Return the latest snapshot or flattened record per key, with lineage, and the rejected files.

    Each file is read and validated once.
    """
    if feed != VISITORS:
        return raw.get_latest_and_rejected(files, feed)
    records = raw.scan_visitors(files, with_rejected=True)
    flattened = flatten_visitors(records, [*raw.ARRIVAL_ORDER, "content"]).withColumns(
        {
            "record_no": col("record_no").cast("bigint"),
            "rejected": when(isnotnull("content"), col("file_path")),
        }
    )
    order_by = ["last_active_at", *raw.ARRIVAL_ORDER]
    latest = materialize(
        latest_per_key(flattened, ["visitor_key", "rejected"], order_by),
        "latest-records",
    )
    valid = latest.filter("rejected IS NULL").drop("rejected", "content")
    return valid, raw.with_rejection_reason(latest.filter("rejected IS NOT NULL"), feed)


def to_silver_rows(
    latest: DataFrame, feed: str, now: datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert deduplicated records to a feed's silver rows, with lineage and `keep` columns."""
    if feed == CURVES:
        return explode_curves(latest, tombstones=True, keep=["file_path", *keep])
    if feed == MEDIA:
        return latest
    base_columns = (name for name in latest.columns if name not in keep)
    return latest.select(
        *base_columns, lit(resolve_run_time(now)).alias("ingested_at"), *keep
    )


def silver_table(spark: SparkSession, silver: str, feed: str) -> Table:
    """Return a feed's table under the `silver` location."""
    return Table(spark, silver, SILVER_TABLES[feed])


def lineage_table(spark: SparkSession, silver: str, feed: str) -> Table:
    """Return the table that tracks each silver key's source and the timestamps of empty curves."""
    return Table(spark, f"{silver}/_origins", LINEAGE_TABLES[feed])


def rebuild_table(
    files: DataFrame, feed: str, silver: str, now: datetime | None = None
) -> Table:
    """Rebuild a feed's silver, lineage and rejects tables from bronze files."""
    spark = files.sparkSession
    table = silver_table(spark, silver, feed)
    latest, rejected = deduplicate_and_validate(files, feed)
    run_in_parallel(
        spark,
        partial(table.replace, to_silver_rows(latest, feed, now)),
        partial(lineage_table(spark, silver, feed).replace, latest),
        partial(raw.rejects_table(spark, silver, feed).replace, rejected),
    )
    return table


def rebuild_from_history(
    history: DataFrame, feed: str, silver: str, now: datetime | None = None
) -> None:
    """Rebuild a feed's silver table from already parsed history that has no source files."""
    spark = history.sparkSession
    lineage = lineage_table(spark, silver, feed)
    if feed == VISITORS:
        silver_rows = get_current_visitors(history, now)
    else:
        latest = get_latest_snapshots(history).withColumn(
            "file_path", lit(None).cast("string")
        )
        silver_rows = to_silver_rows(latest, feed)
    tasks = [partial(silver_table(spark, silver, feed).replace, silver_rows)]
    if feed == CURVES:
        latest_ts = history.groupBy("media_id").agg(
            F.max("snapshot_ts").alias("snapshot_ts")
        )
        tasks.append(
            partial(
                lineage.replace, latest_ts.selectExpr("*", "string(NULL) AS file_path")
            )
        )
    elif lineage.exists():
        tasks.append(partial(lineage.replace, lineage.read().limit(0)))
    run_in_parallel(spark, *tasks)


def bronze_to_silver(
    spark: SparkSession,
    bronze: str | Sequence[str],
    silver: str,
    now: datetime | None = None,
    released_only: bool = False,
) -> DataFrame:
    """Rebuild the three silver tables from all of bronze and return one row of counts per table.

    The first table to fail keeps its previous contents and aborts the job with `TableBuildError`.
    `released_only` excludes files landed by failed runs since their account's last successful run.
    """
    now = resolve_run_time(now)
    counts = []
    for feed, spec in SILVER_TABLES.items():
        with building(spec.name):
            files = read_bronze(spark, bronze, feed, released_only)
            table = rebuild_table(files, feed, silver, now)
        counts.append(
            _load_counts(files, raw.rejects_table(spark, silver, feed), table)
        )
    return union_all(counts)


def _load_counts(files: DataFrame, rejects: Table, table: Table) -> DataFrame:
    tagged_dfs = [
        files.filter("first_record = 0").selectExpr("true AS read"),
        rejects.read().selectExpr("true AS rejected"),
        table.read().selectExpr("true AS written", *table.spec.key),
    ]
    return union_all(tagged_dfs).agg(
        lit(table.spec.name).alias("table_name"),
        count("read").alias("files_read"),
        count("rejected").alias("files_rejected"),
        count("written").alias("rows_written"),
        count_distinct(*table.spec.key).alias("distinct_keys"),
    )
