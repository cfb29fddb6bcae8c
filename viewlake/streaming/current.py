"""Maintain the current-state tables from out-of-order streams.

Spark's state store holds the latest row for each key. State never expires, so late data is never
dropped, and a micro-batch writes only the keys that it updated.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from viewlake.functions.curves import curve_totals
from viewlake.functions.times import resolve_run_time
from viewlake.layers import raw
from viewlake.layers.gold import audience_insights, with_media_classes
from viewlake.layers.merge import get_upsert_rows
from viewlake.layers.silver import BATCH_ORDER, flatten_visitors, silver_table
from viewlake.operators.joins import union_all
from viewlake.schemas import (
    FACT_AUDIENCE_INSIGHTS,
    FACT_MEDIA_PERFORMANCE,
    MEDIA,
    STATISTICS,
)
from viewlake.session import materialize
from viewlake.sources.tables import Table
from viewlake.streaming.runner import StreamingJob, claim_table_ownership, start


def _upsert_newer(table: Table, time: str, winners: DataFrame) -> None:
    """Upsert the stream's latest row per key, unless a batch job has stored a newer one."""
    if table.exists():
        winners = get_upsert_rows(materialize(winners, "winners"), table, time)
    table.upsert(winners)


def maintain_fact_media(
    files: DataFrame, silver: str, checkpoint: str, every: str | None = None
) -> StreamingJob:
    """Upsert incoming statistics files into the silver media table and quarantine invalid ones."""
    spark = files.sparkSession
    table = silver_table(spark, silver, MEDIA)
    rejects_table = raw.rejects_table(spark, silver, MEDIA)
    latest_df = (
        raw.scan_snapshots(files, MEDIA)
        .groupBy("media_id")
        .agg(F.max(struct("snapshot_ts", "file_path", *STATISTICS)).alias("latest"))
        .select("media_id", "latest.*")
    )
    upsert_batch = partial(_upsert_newer, table, "snapshot_ts")
    rejected_df = raw.get_rejected_files(files, MEDIA)
    upsert_job = start(latest_df, upsert_batch, f"{checkpoint}/accepted", every)
    return upsert_job + start(
        rejected_df, rejects_table.upsert, f"{checkpoint}/rejected", every
    )


def maintain_media_performance(
    snapshots: DataFrame,
    curves: DataFrame,
    gold: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingJob:
    """Upsert a media's gold row whenever its statistics or its curve change.

    The streams must deliver the full history, as rows are built from streaming state alone. A
    curve's four totals are held in state until its media has statistics. Gold doesn't store curve
    timestamps, so this raises ValueError if another job has built or rebuilt the table.
    """
    totals_df = curves.select(
        "media_id",
        col("snapshot_ts").alias("curve_ts"),
        *curve_totals("engagement_data", "rewatch_data"),
    )
    performance_df = (
        union_all([snapshots, totals_df])
        .groupBy("media_id")
        .agg(
            *(
                max_by(name, "snapshot_ts").alias(name)
                for name in (*STATISTICS, "snapshot_ts")
            ),
            *(max_by(name, "curve_ts").alias(name) for name in totals_df.columns[2:]),
        )
        .filter(col("snapshot_ts").isNotNull())
    )
    table = Table(snapshots.sparkSession, gold, FACT_MEDIA_PERFORMANCE)

    def upsert_batch(batch_df: DataFrame) -> None:
        claim_table_ownership(table, checkpoint)
        _upsert_newer(table, "snapshot_ts", batch_df)

    claim_table_ownership(table, checkpoint)
    return start(with_media_classes(performance_df), upsert_batch, checkpoint, every)


def maintain_audience_insights(
    records: DataFrame,
    gold: str,
    checkpoint: str,
    now: datetime | None = None,
    every: str | None = None,
) -> StreamingJob:
    """Upsert incoming visitor records into the gold audience table.

    Recency is computed as of `now`, defaulting to each batch's processing time. `read_audience`
    also recomputes it for visitors that no batch has updated.
    """
    flattened_df = flatten_visitors(records, BATCH_ORDER)
    value_columns = [
        name
        for name in flattened_df.columns
        if name not in ("visitor_key", *BATCH_ORDER)
    ]
    latest_record = max_by(
        struct(*value_columns), struct("last_active_at", *BATCH_ORDER)
    )
    latest_df = flattened_df.groupBy("visitor_key").agg(latest_record.alias("latest"))
    table = Table(records.sparkSession, gold, FACT_AUDIENCE_INSIGHTS)

    def upsert_batch(batch_df: DataFrame) -> None:
        run_time = resolve_run_time(now)
        visitors_df = batch_df.select(
            "visitor_key", "latest.*", lit(run_time).alias("ingested_at")
        )
        _upsert_newer(
            table, "last_active_at", audience_insights(visitors_df, run_time.date())
        )

    return start(latest_df, upsert_batch, checkpoint, every)
