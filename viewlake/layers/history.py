"""Historical tables: daily snapshot history, SCD Type 2 statistics and weekly gold snapshots."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_trunc,
    expr,
    lag,
    last,
    lead,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from viewlake.functions.curves import curve_sum, count_non_null_points
from viewlake.functions.metrics import total
from viewlake.layers import raw
from viewlake.layers.gold import with_media_classes
from viewlake.operators.joins import union_all
from viewlake.operators.latest import latest_per_key_weekly, latest_per_key
from viewlake.schemas import (
    MEDIA,
    MEDIA_PAYLOAD_SCHEMA,
    SNAPSHOT_KEY,
    STATISTICS,
    TableSpec,
)
from viewlake.session import run_in_parallel, materialize
from viewlake.sources.filesystem import create_marker, exists, list_names
from viewlake.sources.parquet import overwrite_partitions
from viewlake.sources.tables import Table
from viewlake.sources.versions import empty_table

HISTORY_TABLE = "media_history"
HISTORY_SCHEMA = f"media_id string, snapshot_ts timestamp_ntz, {MEDIA_PAYLOAD_SCHEMA}, snapshot_date date"
STAGED_DAYS = TableSpec("media_history_staged", HISTORY_SCHEMA, key=tuple(SNAPSHOT_KEY))
WEEKLY_TABLE = "weekly_media_performance"
MEDIA_VERSIONS = TableSpec(
    "media_versions",
    f"""media_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, snapshots bigint,
    {MEDIA_PAYLOAD_SCHEMA}""",
    key=("media_id",),
)


def read_history(
    spark: SparkSession, location: str, days: Iterable[date] | None = None
) -> DataFrame:
    """Read the statistics history under `location`, optionally only the partitions for `days`.

    Returns an empty DataFrame if there are no matching partitions.
    """
    path = f"{location}/{HISTORY_TABLE}"
    partitions = {
        name for name in list_names(spark, path) if name.startswith("snapshot_date=")
    }
    if days is not None:
        partitions &= {f"snapshot_date={day}" for day in days}
    if not partitions:
        return empty_table(spark, HISTORY_SCHEMA)
    input_paths = [path] if days is None else [f"{path}/{name}" for name in partitions]
    return (
        spark.read.schema(HISTORY_SCHEMA).option("basePath", path).parquet(*input_paths)
    )


def store_history(snapshots: DataFrame, location: str) -> None:
    """Deduplicate `snapshots` and overwrite the matching date partitions of the history."""
    deduplicated = _with_snapshot_date(snapshots.dropDuplicates(SNAPSHOT_KEY))
    overwrite_partitions(deduplicated, f"{location}/{HISTORY_TABLE}", "snapshot_date")


def _with_snapshot_date(snapshots: DataFrame) -> DataFrame:
    return snapshots.selectExpr(
        *SNAPSHOT_KEY, *STATISTICS, "date(snapshot_ts) AS snapshot_date"
    )


def load_into_history(files: DataFrame, location: str) -> list[date]:
    """Upsert statistics files into the history and return the dates of the rewritten partitions.

    Only affected partitions are rewritten. A file replaces the existing row with the same media
    and timestamp; ties between files go to the greatest path. Partition overwrites aren't atomic,
    so the data is staged first. If an overwrite is interrupted, the next load completes it first.
    """
    spark = files.sparkSession
    staging_table = Table(spark, location, STAGED_DAYS)
    _publish(staging_table)
    incoming, _ = run_in_parallel(
        spark,
        partial(materialize, raw.scan_snapshots(files, MEDIA), "incoming-snapshots"),
        partial(
            raw.rejects_table(spark, location, MEDIA).upsert,
            raw.get_rejected_files(files, MEDIA),
        ),
    )
    days = sorted(
        day for (day,) in incoming.select(to_date("snapshot_ts")).distinct().collect()
    )
    candidates = union_all([incoming, read_history(spark, location, days)])
    staging_table.replace(
        _with_snapshot_date(latest_per_key(candidates, SNAPSHOT_KEY, ["file_path"]))
    )
    _publish(staging_table)
    return days


def _publish(staging: Table) -> None:
    """Overwrite history partitions with the staged data, unless it is already published."""
    if staging.exists() and not exists(
        staging.spark, marker := f"{staging.folders()[0]}/_published"
    ):
        overwrite_partitions(
            staging.read(), f"{staging.location}/{HISTORY_TABLE}", "snapshot_date"
        )
        create_marker(staging.spark, marker)


def summarize_history_by_day(
    history: DataFrame, rewritten_days: list[date]
) -> DataFrame:
    """Return snapshot, media and play counts per day, flagging the days in `rewritten_days`."""
    return history.groupBy("snapshot_date").agg(
        col("snapshot_date").isin(rewritten_days).alias("rewritten"),
        count("*").alias("snapshots"),
        count_distinct("media_id").alias("media"),
        total("play_count").alias("plays"),
    )


def media_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots with equal statistics into SCD Type 2 versions.

    Each version is valid until the next begins. Spans are first merged within each hour. Only an
    hour's first and last spans can cross its boundaries, so only those are merged across hours.
    This avoids sorting the full history of a skewed `media_id`.
    """
    spans = snapshots.distinct().select(
        "media_id",
        date_trunc("hour", "snapshot_ts").alias("hour"),
        col("snapshot_ts").alias("valid_from"),
        lit(None).cast("timestamp_ntz").alias("valid_to"),
        lit(1).alias("snapshots"),
        struct(*STATISTICS).alias("statistics"),
    )
    is_interior = expr("earlier > 0 AND valid_to IS NOT NULL")
    regrouped_spans = _merge_adjacent_spans(spans).withColumn(
        "hour", when(is_interior, col("hour"))
    )
    return _merge_adjacent_spans(regrouped_spans).select(
        "media_id", "valid_from", "valid_to", "snapshots", "statistics.*"
    )


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge each open span with its equal successors per media and `hour`, and set `valid_to`.

    Only the first span of each run is kept. `earlier` is the running count of preceding snapshots,
    so subtracting it from the next run's value gives a run's snapshot count.
    """
    window = Window.partitionBy("media_id", "hour").orderBy("valid_from")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_unchanged = lag("statistics").over(window).eqNullSafe(col("statistics"))

    def get_next_value(column: str) -> Column:
        return lead(column).over(window)

    window_columns = {
        "same": is_unchanged,
        "previous_end": lag("valid_to").over(window),
        "last_end": last("valid_to").over(full_window),
        "earlier": F.sum("snapshots").over(window) - col("snapshots"),
        "all": F.sum("snapshots").over(full_window),
    }
    valid_to = coalesce(
        get_next_value("previous_end"), get_next_value("valid_from"), "last_end"
    )
    snapshot_count = coalesce(get_next_value("earlier"), "all") - col("earlier")
    return (
        spans.withColumns(window_columns)
        .filter("NOT same OR previous_end IS NOT NULL")
        .withColumns({"valid_to": valid_to, "snapshots": snapshot_count})
    )


def compact_history(snapshots: DataFrame, location: str) -> DataFrame:
    """Overwrite the `media_versions` table under `location` and return its contents."""
    table = Table(snapshots.sparkSession, location, MEDIA_VERSIONS)
    table.replace(media_versions(snapshots))
    return table.read()


def weekly_media_performance(
    snapshots: DataFrame, curves: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return media metrics as of the start of every seventh day from `start_date` to `end_date`."""
    statistics = snapshots.select(
        *SNAPSHOT_KEY, "play_count", "play_rate", "hours_watched"
    )
    views = curve_sum("engagement_data")
    totals = curves.select(
        *SNAPSHOT_KEY,
        views.alias("total_engagement_count"),
        try_divide(views, count_non_null_points("engagement_data")).alias(
            "avg_engagement_per_second"
        ),
    )
    statistics, totals = (
        latest_per_key_weekly(df, ["media_id"], "snapshot_ts", start_date, end_date)
        for df in (statistics, totals)
    )
    return with_media_classes(statistics).join(
        totals.withColumnRenamed("snapshot_ts", "curve_ts"),
        ["as_of", "media_id"],
        "left",
    )


def backfill_media_performance(
    snapshots: DataFrame,
    curves: DataFrame,
    gold: str,
    start_date: date,
    end_date: date | None = None,
) -> DataFrame:
    """Overwrite the weekly partitions from `start_date` to `end_date` and return the full table.

    `end_date` defaults to `start_date`.
    """
    weekly = weekly_media_performance(
        snapshots, curves, start_date, end_date or start_date
    )
    path = f"{gold}/{WEEKLY_TABLE}"
    overwrite_partitions(weekly, path, "as_of")
    return (
        weekly.sparkSession.read.schema(weekly.schema)
        .parquet(path)
        .select(*weekly.columns)
    )
