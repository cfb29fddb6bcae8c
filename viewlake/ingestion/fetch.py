"""Fetch feeds without change detection or cursors, e.g. for an initial load or a full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from viewlake.functions.json_text import is_object, is_record_array
from viewlake.ingestion.paging import (
    PAGE_KEY,
    explode_page_records,
    readable_pages,
    with_page_bodies,
)
from viewlake.operators.joins import union_all
from viewlake.reporting import log_problem_rows
from viewlake.schemas import PAGE_SIZE, RUN_KEY, VISITORS, TableSpec
from viewlake.session import materialize
from viewlake.sources.responses import ResponseSource, build_media_requests
from viewlake.sources.tables import Table

FETCHED = TableSpec(
    "fetched_responses",
    """media_id string, feed string, account_id bigint, endpoint string, run_at timestamp,
    status int, body string, ok boolean""",
    key=("media_id", "feed"),
)
FAILED_PULLS = TableSpec(
    "failed_pulls",
    "account_id bigint, run_at timestamp, failed_page int",
    key=tuple(RUN_KEY),
)


def fetch_media_responses(
    source: ResponseSource, tracked_media: DataFrame, location: str
) -> DataFrame:
    """Fetch the statistics and curve for each tracked media item; `ok` flags valid responses.

    Responses are persisted under `location`. Subsequent calls return them without refetching.
    """
    table = Table(tracked_media.sparkSession, location, FETCHED)
    if not table.exists():
        is_valid = col("status").eqNullSafe(200) & is_object("body")
        table.replace(
            source.answer(build_media_requests(tracked_media)).withColumn(
                "ok", is_valid
            )
        )
    responses = table.read()
    log_problem_rows(
        responses.filter("NOT ok").select("endpoint", "status"),
        "failed requests",
        table.path,
    )
    return responses


def fetch_visitor_feed(
    source: ResponseSource, location: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the records of every complete pull of the visitor feed, with their `page` and `pos`.

    A pull that hits a missing or invalid page returns no records. It is recorded, with the failed
    page number, in the `failed_pulls` table under `location`.
    """
    pages = source.visitor_pages(None, page_size)
    valid_pages = materialize(
        readable_pages(pages, page_size).select(*PAGE_KEY, "last"), "pages"
    )
    failures_table = Table(pages.sparkSession, location, FAILED_PULLS)
    failures_table.replace(
        union_all(
            [valid_pages, pages.selectExpr(*RUN_KEY, "0 AS page", "false AS last")]
        )
        .groupBy(*RUN_KEY)
        .agg((F.max("page") + 1).alias("failed_page"), F.max("last").alias("ended"))
        .filter("NOT ended")
        .drop("ended")
    )
    failed_pulls = failures_table.read()
    log_problem_rows(failed_pulls, "failed pulls", failures_table.path)
    selected_pages = valid_pages.select(*PAGE_KEY).join(
        failed_pulls, RUN_KEY, "left_anti"
    )
    return explode_page_records(with_page_bodies(selected_pages, pages))


def poll_all_feeds(
    source: ResponseSource, cursors: DataFrame | None = None, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Poll all three feeds and return one row per request, with its `status` and an `ok` flag."""
    is_status_ok = col("status").eqNullSafe(200)
    media_responses = source.media_responses().withColumn(
        "ok", is_status_ok & is_object("body")
    )
    pages = source.visitor_pages(cursors, page_size).withColumns(
        {"feed": lit(VISITORS), "ok": is_status_ok & is_record_array("body")}
    )
    return union_all([media_responses, pages]).select(
        *RUN_KEY, "feed", "media_id", "page", "status", "body", "ok"
    )
