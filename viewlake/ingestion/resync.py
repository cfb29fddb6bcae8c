"""Backfill visitors behind the cursor, which daily incremental ingestion never refetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from viewlake.functions.file_names import batch_path
from viewlake.functions.json_text import to_json_array, evaluate_once, split_json_array
from viewlake.functions.times import STAMP_ZONE, parse_instant, run_stamp
from viewlake.ingestion import paging
from viewlake.ingestion.paging import PAGE_KEY
from viewlake.operators.latest import latest_per_key
from viewlake.operators.sequence import with_running_totals
from viewlake.reporting import log_problem_rows
from viewlake.schemas import PAGE_SIZE, RUN_KEY, VISITORS, TableSpec
from viewlake.session import materialize
from viewlake.sources.bronze import Bronze
from viewlake.sources.responses import ResponseSource

UNSYNCED_ACCOUNTS = TableSpec(
    "unsynced_accounts", "account_id bigint", key=("account_id",)
)

_ACCOUNT_VISITOR_KEY = ["account_id", "visitor_key"]
_COMPARISON_COLUMNS = ["last_active_at", "load_count", "play_count"]


def resync_visitors(
    source: ResponseSource,
    bronze: Bronze,
    page_size: int = PAGE_SIZE,
    zone: str = STAMP_ZONE,
) -> DataFrame:
    """Reconcile each account's latest complete pull with bronze and land missing or stale records.

    Returns one row per pulled visitor. `status` is 'missing' if bronze had no record as of the
    pull, 'stale' if the bronze record differs and isn't more recently active, otherwise 'current'.
    Missing and stale records land as one batch per account, so a rerun reports them as current.
    Cursors are not updated. Accounts without a complete pull are reported in the
    `unsynced_accounts` state table.
    """
    pages = source.visitor_pages(None, page_size)
    valid_pages = materialize(
        paging.readable_pages(pages, page_size).select(*PAGE_KEY, "last"), "pages"
    )
    pulls = (
        valid_pages.filter("last")
        .groupBy("account_id")
        .agg(F.max("run_at").alias("run_at"))
    )
    pulls = materialize(pulls, "whole-pulls")
    pulled_pages = paging.with_page_bodies(
        valid_pages.select(*PAGE_KEY).join(pulls, RUN_KEY, "left_semi"), pages
    )
    sync_statuses = materialize(
        _classify_sync_status(
            paging.explode_page_records(pulled_pages),
            _read_known_visitors(bronze, pulls),
        ),
        "resync",
    )

    out_of_sync = sync_statuses.filter("status != 'current'")
    unsynced_table = bronze.state_table(UNSYNCED_ACCOUNTS)
    with bronze.log.commit():
        if not out_of_sync.isEmpty():
            bronze.land(VISITORS, _build_resync_batches(out_of_sync, pages, zone))
        accounts = pages.select("account_id").distinct()
        unsynced_table.replace(accounts.join(pulls, "account_id", "left_anti"))
    log_problem_rows(
        unsynced_table.read(), "accounts without a whole pull", unsynced_table.path
    )
    return sync_statuses.select(
        *_ACCOUNT_VISITOR_KEY,
        "run_at",
        "status",
        *_COMPARISON_COLUMNS,
        "known_active_at",
    )


def _get_latest_records(records: DataFrame, *tiebreakers: str) -> DataFrame:
    parsed_records = records.withColumn(
        "last_active_at", parse_instant("last_active_at")
    )
    return latest_per_key(
        parsed_records.dropna(subset="visitor_key"),
        _ACCOUNT_VISITOR_KEY,
        ["last_active_at", *tiebreakers],
    )


def _read_known_visitors(bronze: Bronze, pulls: DataFrame) -> DataFrame:
    landed = bronze.landed(VISITORS).join(
        pulls.toDF("account_id", "pulled_at"), "account_id"
    )
    records = paging.explode_batch_records(landed.filter("landed_at <= pulled_at"))
    latest_records = _get_latest_records(records, "run_at", "file_path", "record_no")
    return latest_records.select(
        *_ACCOUNT_VISITOR_KEY, struct(*_COMPARISON_COLUMNS).alias("known")
    )


def _classify_sync_status(
    pulled_records: DataFrame, known_visitors: DataFrame
) -> DataFrame:
    has_changed = ~col("known").eqNullSafe(struct(*_COMPARISON_COLUMNS))
    known_is_not_newer = struct("known.last_active_at") <= struct("last_active_at")
    status = when(isnull("known"), "missing").when(
        has_changed & known_is_not_newer, "stale"
    )
    return (
        _get_latest_records(pulled_records, "page", "pos")
        .join(known_visitors, _ACCOUNT_VISITOR_KEY, "left")
        .select(
            *PAGE_KEY,
            "pos",
            "visitor_key",
            *_COMPARISON_COLUMNS,
            status.otherwise("current").alias("status"),
            col("known.last_active_at").alias("known_active_at"),
        )
    )


def _build_resync_batches(records: DataFrame, pages: DataFrame, zone: str) -> DataFrame:
    """Build batches with one row per page, preserving each record's raw JSON.

    The `_resync` suffix avoids a file name collision with the run's regular batch.
    """
    page_positions = records.groupBy(*PAGE_KEY).agg(
        sort_array(collect_list("pos")).alias("places"), count("*").alias("records")
    )
    pages_with_offsets = materialize(
        with_running_totals(page_positions, paging.page_ordering(), "records"), "pages"
    )
    selected_records = evaluate_once(
        split_json_array("body"),
        lambda elements: transform("places", lambda pos: elements[pos]),
    )
    stamp = concat(run_stamp("run_at", zone), lit("_resync"))
    return paging.with_page_bodies(pages_with_offsets, pages).select(
        batch_path(stamp, "records_overall").alias("file_path"),
        col("run_at").alias("landed_at"),
        to_json_array(selected_records).alias("content"),
        "account_id",
        col("records_before").alias("first_record"),
        "records",
    )
