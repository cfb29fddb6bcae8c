"""Pagination and cursor resolution for the visitor feed.

A run reads pages 1, 2, ... until it reaches the account's cursor or a partial page, and fails on a
missing or invalid page. Its outcome therefore depends on the cursor, which depends on earlier
runs. Records are searched in parallel; the only sequential step is a scan over one small row per
run. That scan scales with how often an account is polled, not with its data volume.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    asc_nulls_first,
    col,
    count,
    expr,
    floor,
    get,
    lead,
    max_by,
    posexplode,
    struct,
    unix_micros,
    when,
)

from viewlake.functions.file_names import batch_path
from viewlake.functions.json_text import (
    to_json_array,
    decode,
    is_record_array,
    split_json_array,
)
from viewlake.functions.times import STAMP_ZONE, run_stamp
from viewlake.operators.joins import join_payloads, union_all
from viewlake.operators.sequence import Ordering, with_running_totals
from viewlake.schemas import PAGE_SIZE, RUN_KEY, VISITOR_RECORD_SCHEMA
from viewlake.session import register_module_by_value, repartition_for_parsing

register_module_by_value(__name__)

PAGE_KEY = [*RUN_KEY, "page"]
_PAGES_PER_BLOCK = 1000


def page_ordering() -> Ordering:
    """Return the ordering of pages within each run."""
    return Ordering(RUN_KEY, ["page"], floor(col("page") / _PAGES_PER_BLOCK))


def readable_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the pages a run without a cursor would read, up to the end of the feed or a failure.

    Each row has the page's visitor `keys`, its `records` count, its offset in the feed
    (`first_record`) and a `last` flag marking the partial page that ends the feed.
    """
    is_valid = (col("status") == 200) & is_record_array("body")
    keys = when(
        is_valid, decode("body", "array<struct<visitor_key string>>")["visitor_key"]
    )
    record_count = array_size("keys")
    parsed_pages = (
        repartition_for_parsing(pages.filter("page >= 1"), "body")
        .select(*PAGE_KEY, keys.alias("keys"))
        .dropDuplicates(PAGE_KEY)
        .withColumns(
            {"records": record_count, "full": (record_count >= page_size).cast("int")}
        )
    )
    return (
        with_running_totals(parsed_pages, page_ordering(), "records", "full")
        .filter("records IS NOT NULL AND full_before = page - 1")
        .selectExpr(
            *PAGE_KEY,
            "keys",
            "records",
            "records_before AS first_record",
            "full = 0 AS last",
        )
    )


def explode_page_records(pages: DataFrame, body_column: str = "body") -> DataFrame:
    """Explode pages to one row per record, with the other page columns, `pos` and record fields."""
    page_columns = [name for name in pages.columns if name != body_column]
    records = posexplode(decode(body_column, f"array<struct<{VISITOR_RECORD_SCHEMA}>>"))
    return pages.select(*page_columns, records.alias("pos", "record")).select(
        *page_columns, "pos", "record.*"
    )


def with_page_bodies(selected_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Join the `body` column from `pages` onto `selected_pages`."""
    return join_payloads(selected_pages, pages.select(*PAGE_KEY, "body"), PAGE_KEY)


def resolve_cursors(
    runs: DataFrame, valid_pages: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Return each run's count of `new_records` before its cursor, or null if the run fails.

    `runs` has at least one row per run. A run with a non-null `failed_at` failed on an earlier
    feed and reads no pages; its minimum `failed_at` is passed through.
    """
    pages = valid_pages.join(
        runs.dropna(subset="failed_at").select(*RUN_KEY).distinct(),
        RUN_KEY,
        "left_anti",
    )
    agg_columns = ["failed_at", "page", "feed_size", "met_in", "met_at"]
    # A run with no readable page fails regardless of the cursor, so it doesn't need to share a
    # partition with the account's other runs.
    partition_salt = when(col("page").isNull(), col("run"))
    return (
        union_all([runs, _find_feed_ends(pages), _build_cursor_links(pages, cursors)])
        .groupBy("account_id", expr("unix_micros(run_at) AS run"))
        .agg(*(F.min(name).alias(name) for name in agg_columns))
        .repartition("account_id", partition_salt)
        .sortWithinPartitions("account_id", "run")
        .mapInArrow(
            _traverse_cursor_links,
            "account_id bigint, run bigint, failed_at int, new_records bigint",
        )
        .filter("run IS NOT NULL")
        .selectExpr(
            "account_id", "timestamp_micros(run) AS run_at", "failed_at", "new_records"
        )
    )


def _find_feed_ends(pages: DataFrame) -> DataFrame:
    """Return each page number, with the run's `feed_size` set only on the feed's last page."""
    return pages.selectExpr(
        *RUN_KEY, "page", "if(last, first_record + records, NULL) AS feed_size"
    )


def _build_cursor_links(pages: DataFrame, cursors: DataFrame) -> DataFrame:
    """Link each run's candidate cursor to the next run that contains it, and its offset there.

    The candidate cursor is the key of the run's record 0. The saved cursor is treated as record 0
    of a run with a null timestamp, which sorts before all other runs.
    """
    keys = pages.select(
        *RUN_KEY, "first_record", posexplode("keys").alias("pos", "key")
    )
    first_occurrences = keys.groupBy(*RUN_KEY, "key").agg(
        expr("min(first_record + pos) AS record_no")
    )
    saved_cursors = cursors.selectExpr(
        "account_id", "latest_visitor_key AS key", "0L AS record_no"
    )
    window = Window.partitionBy("account_id", "key").orderBy(asc_nulls_first("run_at"))
    return (
        union_all([first_occurrences, saved_cursors])
        .filter("key <> ''")
        .withColumn("met_in", unix_micros(lead("run_at").over(window)))
        .withColumn("met_at", lead("record_no").over(window))
        .filter("record_no = 0")
        .select(*RUN_KEY, "met_in", "met_at")
    )


def _traverse_cursor_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Traverse the cursor links across sorted runs, keeping only the current link as state."""
    account_id = cursor_run = cursor_offset = None
    for batch in batches:
        new_record_counts = []
        for row in batch.to_pylist():
            if row["account_id"] != account_id:
                account_id = row["account_id"]
                cursor_run = None
                cursor_offset = None
            reaches_cursor = row["run"] == cursor_run
            new_record_counts.append(
                cursor_offset if reaches_cursor else row["feed_size"]
            )
            # A failed run or an empty feed doesn't advance the cursor.
            if row["run"] is None or reaches_cursor or row["feed_size"]:
                cursor_run = row["met_in"]
                cursor_offset = row["met_at"]
        runs = batch.select(["account_id", "run", "failed_at"])
        yield runs.append_column("new_records", pa.array(new_record_counts, pa.int64()))


def as_batch_files(
    pages: DataFrame, valid_pages: DataFrame, runs: DataFrame, zone: str = STAMP_ZONE
) -> DataFrame:
    """Build a bronze batch from the first `new_records` records of each run.

    Batches keep one row per page, so even a large initial load is never collected into one row.
    """
    selected_pages = (
        valid_pages.join(runs.select(*RUN_KEY, "new_records"), RUN_KEY)
        .filter("first_record < new_records")
        .withColumn("wanted", expr("least(records, new_records - first_record)"))
    )
    truncated_body = to_json_array(
        F.slice(split_json_array("body"), 1, col("wanted").cast("int"))
    )
    return with_page_bodies(selected_pages, pages).select(
        batch_path(run_stamp("run_at", zone), "new_records").alias("file_path"),
        col("run_at").alias("landed_at"),
        when(expr("wanted < records"), truncated_body)
        .otherwise(col("body"))
        .alias("content"),
        "account_id",
        "first_record",
        col("wanted").alias("records"),
    )


def explode_batch_records(batches: DataFrame) -> DataFrame:
    """Explode landed batches into records, with a 0-based `record_no` within each batch."""
    return (
        explode_page_records(batches, "content")
        .withColumn("record_no", expr("int(first_record + pos)"))
        .withColumnRenamed("landed_at", "run_at")
    )


def batch_stats(batches: DataFrame) -> DataFrame:
    """Return each batch's `batch_size`, `first_visitor_key` and `last_created_at` (raw maximum)."""
    first_key = when(col("first_record") == 0, get("page", 0)["visitor_key"])
    page = decode("content", "array<struct<visitor_key string, created_at string>>")
    return (
        batches.withColumn("page", page)
        .groupBy("account_id", col("landed_at").alias("run_at"))
        .agg(
            F.sum("records").alias("batch_size"),
            F.max(first_key).alias("first_visitor_key"),
            F.max(array_max("page.created_at")).alias("last_created_at"),
        )
    )


def next_cursors(batches: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return updated cursor rows for the accounts that landed `batches`."""
    cursor = struct(
        col("first_visitor_key").alias("latest_visitor_key"),
        col("run_at").alias("snapshot_ts"),
        col("batch_size").alias("last_batch_size"),
        "last_created_at",
    )
    return (
        batch_stats(batches)
        .groupBy("account_id")
        .agg(count("*").alias("landed"), max_by(cursor, "run_at").alias("cursor"))
        .join(cursors.select("account_id", "batches"), "account_id", "left")
        .selectExpr("account_id", "landed + zeroifnull(batches) AS batches", "cursor.*")
    )
