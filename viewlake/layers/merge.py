"""Incremental merges of newly landed files into silver and gold, without rereading history.

A merge reads only the keys and timestamps of the target table and writes only the changed rows.
Merges are idempotent, so they are safe to retry after an interruption.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from viewlake.functions.times import resolve_run_time
from viewlake.layers import raw
from viewlake.layers.gold import audience_insights, media_performance
from viewlake.layers.silver import (
    lineage_table,
    silver_table,
    to_silver_rows,
    deduplicate_and_validate,
)
from viewlake.operators.joins import null_safe_join_condition
from viewlake.schemas import (
    CURVES,
    FACT_AUDIENCE_INSIGHTS,
    FACT_MEDIA_ENGAGEMENT,
    FACT_MEDIA_PERFORMANCE,
    MEDIA,
    VISITORS,
    TableSpec,
)
from viewlake.session import run_in_parallel, materialize
from viewlake.sources.tables import Table


def get_upsert_rows(incoming: DataFrame, table: Table, *order_by: str) -> DataFrame:
    """Return the incoming rows that are at least as recent as the stored ones, with an `action`.

    New keys are marked 'inserted'. Existing keys are marked 'updated', or dropped if the stored
    row sorts later by `order_by`. Nulls sort first.

    `incoming` should be materialized. Spark then knows its size and, if it is small, filters to
    the matching keys while scanning the table instead of shuffling every key. Curves may have one
    row per second or, without the table's position column, one row per curve.
    """
    key = table.spec.key
    first_row = table.spec.first_row
    incoming = incoming.alias("incoming")
    incoming_keys = (
        incoming.filter(first_row)
        if table.spec.position in incoming.columns
        else incoming
    )
    stored_versions = (
        table.read(missing_ok=True, tombstones=True)
        .filter(first_row)
        .select(*key, struct(*order_by).alias("version"))
        .alias("stored")
        .join(
            incoming_keys,
            null_safe_join_condition("stored", "incoming", key),
            "left_semi",
        )
    )
    action = when(col("version").isNull(), "inserted").when(
        struct(*(f"incoming.{name}" for name in order_by)) >= col("version"), "updated"
    )
    return (
        incoming.join(
            stored_versions, null_safe_join_condition("incoming", "stored", key), "left"
        )
        .select("incoming.*", action.alias("action"))
        .filter("action IS NOT NULL")
    )


def merge_files(
    files: DataFrame, feed: str, silver: str, now: datetime | None = None
) -> DataFrame:
    """Upsert new bronze files into a feed's silver table and return the changed rows.

    Curves are replaced in full, so a shorter or empty curve leaves no stale rows. Ties with a
    stored row use the same tiebreakers as a rebuild. Invalid files are upserted into the feed's
    rejects table.
    """
    spark = files.sparkSession
    table = silver_table(spark, silver, feed)
    lineage = lineage_table(spark, silver, feed)
    latest, rejected = deduplicate_and_validate(files, feed)
    _, ts_column, *tiebreakers = StructType.fromDDL(lineage.spec.schema).fieldNames()

    def upsert() -> DataFrame:
        candidates = get_upsert_rows(latest, lineage, ts_column, *tiebreakers).drop(
            "action"
        )
        incoming = materialize(candidates, "incoming")
        # Streaming jobs and other tools don't write lineage, so also check the table's timestamps.
        updates = to_silver_rows(
            get_upsert_rows(incoming, table, ts_column), feed, now, keep=["action"]
        )
        changed = table.upsert(_repartition_first_rows(updates, table.spec))
        lineage.upsert(
            changed.filter(table.spec.first_row).select(
                *lineage.spec.key, ts_column, *tiebreakers
            )
        )
        return changed.drop(*tiebreakers)

    rejects = raw.rejects_table(spark, silver, feed)
    changed, _ = run_in_parallel(spark, upsert, partial(rejects.upsert, rejected))
    return changed


def _repartition_first_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Repartition so that the keys' first rows are written to separate files from the rest.

    Every table read uses these first rows to look up the keys replaced by merges. Parquet
    statistics then let that lookup skip the files holding the remaining curve points.
    """
    if not spec.position:
        return df
    first_rows = df.filter(spec.first_row).hint("rebalance", *spec.key)
    return first_rows.union(df.filter(f"NOT ({spec.first_row})"))


def merge_media_performance(
    media_files: DataFrame, curve_files: DataFrame, silver: str, gold: str
) -> DataFrame:
    """Merge new files into silver, then recompute and return the affected media's gold rows."""
    spark = media_files.sparkSession
    changed_media, changed_points = run_in_parallel(
        spark,
        partial(merge_files, media_files, MEDIA, silver),
        partial(merge_files, curve_files, CURVES, silver),
    )
    changed_curves = changed_points.filter(FACT_MEDIA_ENGAGEMENT.first_row)
    affected_ids = changed_media.select("media_id").union(
        changed_curves.select("media_id")
    )
    media, points = (
        silver_table(spark, silver, feed)
        .read()
        .join(affected_ids, "media_id", "left_semi")
        for feed in (MEDIA, CURVES)
    )
    refreshed = media_performance(media, points).withColumn("action", lit("refreshed"))
    return Table(spark, gold, FACT_MEDIA_PERFORMANCE).upsert(refreshed)


def merge_audience_insights(
    visitor_files: DataFrame, silver: str, gold: str, now: datetime | None = None
) -> DataFrame:
    """Merge new visitor files into silver, then upsert and return the changed gold rows.

    Unchanged visitors keep their stored `recency_days`; `read_audience` recomputes it on read.
    """
    now = resolve_run_time(now)
    changed = merge_files(visitor_files, VISITORS, silver, now)
    table = Table(visitor_files.sparkSession, gold, FACT_AUDIENCE_INSIGHTS)
    return table.upsert(audience_insights(changed, now.date()))


def with_actions(table: Table, changed: DataFrame) -> DataFrame:
    """Read a table after a merge and add each row's merge `action`, or 'kept' if unchanged."""
    actions = changed.select(*table.spec.key, "action").alias("changed")
    return (
        table.read()
        .alias("stored")
        .join(
            actions,
            null_safe_join_condition("stored", "changed", table.spec.key),
            "left",
        )
        .select("stored.*", coalesce("action", lit("kept")).alias("action"))
    )
