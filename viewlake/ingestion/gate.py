"""Report the request that caused each run failure and the files each run held back or released."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lag, lit, struct, when

from viewlake.functions.file_names import file_snapshot_ts
from viewlake.functions.json_text import is_object
from viewlake.ingestion.paging import PAGE_KEY, readable_pages
from viewlake.operators.joins import union_all
from viewlake.schemas import (
    MEDIA,
    PAGE_SIZE,
    RUN_KEY,
    SNAPSHOT_KEY,
    VISITORS,
    TableSpec,
)
from viewlake.session import materialize
from viewlake.sources.bronze import Bronze
from viewlake.sources.responses import ResponseSource

FAILED_REQUESTS = TableSpec(
    "failed_requests",
    "account_id bigint, run_at timestamp, feed string, media_id string, page int, status int",
    key=tuple(RUN_KEY),
)
RELEASE_LOG = TableSpec(
    "run_log",
    """account_id bigint, run_at timestamp, failed_feed string, media_id string, page int,
    status int, files_released bigint, files_held bigint, gold_as_of timestamp,
    gold_media bigint""",
    key=tuple(RUN_KEY),
)


def failed_requests(
    source: ResponseSource, bronze: Bronze, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the request that caused each run failure in an already ingested source.

    This is the failed response with the smallest media ID, or the first required page that is
    invalid or missing.
    """
    responses = source.media_responses()
    pages = source.visitor_pages(bronze.cursors.read(missing_ok=True), page_size)
    polled_runs = responses.select(*RUN_KEY).union(pages.select(*RUN_KEY)).distinct()
    failed_runs = (
        bronze.runs.read()
        .filter("outcome = 'failed'")
        .join(polled_runs, RUN_KEY, "left_semi")
    )
    failed_runs = materialize(failed_runs.select(*RUN_KEY, "feed"), "failed-runs")

    is_valid = col("status").eqNullSafe(200) & is_object("body")
    media_failures = (
        responses.join(failed_runs, [*RUN_KEY, "feed"], "left_semi")
        .groupBy(*RUN_KEY, "feed")
        .agg(F.min(when(~is_valid, struct("media_id", "status"))).alias("request"))
        .select(*RUN_KEY, "feed", "request.*")
    )
    failed_visitor_runs = failed_runs.filter(col("feed") == VISITORS)
    pages = pages.join(failed_visitor_runs, RUN_KEY, "left_semi")
    valid_pages = readable_pages(pages, page_size).select(*PAGE_KEY)
    page_failures = (
        union_all([valid_pages, failed_visitor_runs.withColumn("page", lit(0))])
        .groupBy(*RUN_KEY)
        .agg(F.max("feed").alias("feed"), (F.max("page") + 1).alias("page"))
        .join(pages.select(*PAGE_KEY, "status").distinct(), PAGE_KEY, "left")
    )
    return union_all([media_failures, page_failures])


def record_failed_requests(source: ResponseSource, bronze: Bronze) -> None:
    """Upsert `failed_requests` into a bronze state table so they outlive the source."""
    bronze.state_table(FAILED_REQUESTS).upsert(failed_requests(source, bronze))


def build_release_log(bronze: Bronze, performance: DataFrame) -> DataFrame:
    """Return one row per run with its failed request, if any, and its effect on silver and gold.

    A successful run releases its own files and any held back by the account's earlier failed runs.
    `gold_as_of` is the account's latest successful run at that point, and `gold_media` counts the
    run's statistics files that are current in the gold table `performance`.
    """
    failed_feed = expr("max(if(outcome = 'failed', feed, NULL)) AS failed_feed")
    runs = (
        bronze.runs.read()
        .groupBy(*RUN_KEY)
        .agg(failed_feed, F.sum("files").alias("files"))
    )
    requests = bronze.state_table(FAILED_REQUESTS).read(missing_ok=True).drop("feed")
    gold_media_counts = (
        bronze.landed(MEDIA)
        .withColumn("snapshot_ts", file_snapshot_ts("file_path", MEDIA))
        .join(performance, SNAPSHOT_KEY, "left_semi")
        .groupBy("account_id", col("landed_at").alias("run_at"))
        .agg(count("*").alias("gold_media"))
    )
    is_successful = isnull("failed_feed")
    window = Window.partitionBy("account_id").orderBy("run_at")
    released = col("released")
    return (
        runs.withColumn("landed", F.sum("files").over(window))
        .withColumn(
            "released",
            F.max(when(is_successful, col("landed")).otherwise(0)).over(window),
        )
        .select(
            *RUN_KEY,
            "failed_feed",
            (released - lag(released, 1, 0).over(window)).alias("files_released"),
            (col("landed") - released).alias("files_held"),
            F.max(when(is_successful, col("run_at"))).over(window).alias("gold_as_of"),
        )
        .join(requests, RUN_KEY, "left")
        .join(gold_media_counts, RUN_KEY, "left")
        .fillna(0, ["gold_media"])
    )
