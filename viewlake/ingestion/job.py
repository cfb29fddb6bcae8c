"""Incremental ingestion job: land new data from the three feeds and checkpoint progress."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from viewlake.functions.metrics import total
from viewlake.functions.times import STAMP_ZONE
from viewlake.ingestion import changes, paging
from viewlake.operators.joins import union_all
from viewlake.reporting import log_problem_rows
from viewlake.schemas import (
    FEEDS,
    PAGE_SIZE,
    RUN_KEY,
    SNAPSHOT_FEEDS,
    VISITORS,
    TableSpec,
)
from viewlake.session import run_in_parallel, materialize
from viewlake.sources.bronze import RECEIPTS, Bronze
from viewlake.sources.responses import ResponseSource
from viewlake.sources.versions import empty_table

LATE_RESPONSES = TableSpec(
    "late_responses",
    """account_id bigint, run_at timestamp, feed string, media_id string, page int,
    status int, body string""",
    key=(*RUN_KEY, "feed", "media_id", "page"),
)

# 1-based position of a feed in a run. `failed_at` is the position of the first failed feed, or null.
_FEED_ORDER_EXPR = f"find_in_set(feed, '{','.join(FEEDS)}')"


def ingest(
    source: ResponseSource,
    bronze: Bronze,
    feeds: Sequence[str] = FEEDS,
    page_size: int = PAGE_SIZE,
    zone: str = STAMP_ZONE,
) -> DataFrame:
    """Ingest every run in `source` that is not yet in bronze, and return the full run log.

    Each run processes the feeds in order and stops at the first failure. Data already landed is
    kept, but stored payloads and the cursor are only updated after a fully successful run. A failed
    run doesn't block other runs. The log has one row per run and feed, with an `outcome` of
    'landed', 'unchanged', 'failed' or 'skipped'. A response that arrives after its run was logged
    can't change that run; it is reported and stored in the `late_responses` state table.

    Data, state and log are committed atomically, so an interrupted job is safe to rerun.
    """
    if not feeds or set(feeds) - set(FEEDS):
        raise ValueError(f"feeds must be some of {FEEDS}, not {feeds}")
    spark = bronze.spark
    loader_factories = []
    if snapshot_feeds := [feed for feed in SNAPSHOT_FEEDS if feed in feeds]:
        loader_factories.append(
            partial(_SnapshotFeedLoader, source, bronze, snapshot_feeds)
        )
    if VISITORS in feeds:
        loader_factories.append(partial(_VisitorFeedLoader, source, bronze, page_size))
    loaders = run_in_parallel(spark, *loader_factories)

    run_statuses = union_all(loader.runs() for loader in loaders)
    runs = materialize(loaders[-1].conclude(run_statuses), "runs")

    with bronze.log.commit():
        landed_dfs = run_in_parallel(
            spark, *(partial(loader.land, runs, zone) for loader in loaders)
        )
        run_log, *_ = run_in_parallel(
            spark,
            partial(
                bronze.runs.upsert, _build_run_log(runs, union_all(landed_dfs), feeds)
            ),
            partial(
                _record_incoming_responses,
                [loader.arrivals for loader in loaders],
                bronze,
            ),
            *(
                partial(loader.save_state, df)
                for loader, df in zip(loaders, landed_dfs)
            ),
        )
    failed_runs = run_log.filter("outcome = 'failed'").select(*RUN_KEY, "feed")
    log_problem_rows(failed_runs, "failed runs", bronze.runs.path)
    return bronze.runs.read()


def failing_accounts(run_log: DataFrame) -> DataFrame:
    """Return the accounts whose latest logged run failed, with that run's timestamp."""
    last_failure = F.max(when(col("outcome") == "failed", col("run_at")))
    return (
        run_log.groupBy("account_id")
        .agg(when(last_failure == F.max("run_at"), last_failure).alias("run_at"))
        .dropna()
    )


def bootstrap_state(
    bronze: Bronze, payloads: DataFrame | None = None, cursors: DataFrame | None = None
) -> None:
    """Seed bronze state from external payloads and cursors, skipping tables that already exist."""
    tasks = []
    if payloads is not None and not bronze.payloads.exists():
        tasks.append(partial(bronze.payloads.replace, changes.initial_state(payloads)))
    if cursors is not None and not bronze.cursors.exists():
        initial_cursors = cursors.selectExpr(
            "*", "0L AS batches", "bigint(NULL) AS last_batch_size"
        )
        tasks.append(partial(bronze.cursors.replace, initial_cursors))
    if tasks:
        with bronze.log.commit():
            run_in_parallel(bronze.spark, *tasks)


class _IncomingResponses:
    """Responses split into `unseen` (for new runs) and `late` (new responses for logged runs)."""

    def __init__(self, responses: DataFrame, bronze: Bronze):
        self.unseen, self.late = responses, None
        if bronze.runs.exists():
            # Filter on the responses' time range so scans skip files from loads outside it.
            run_micros = unix_micros("run_at")
            bounds = responses.agg(F.min(run_micros), F.max(run_micros)).first()
            start, end = (
                timestamp_micros(lit(bound).cast("bigint")) for bound in bounds
            )
            in_range = col("run_at").between(start, end)
            logged_runs = bronze.runs.read().filter(in_range)
            receipts = bronze.landed(RECEIPTS).filter(in_range)
            request_key = [
                name for name in LATE_RESPONSES.key if name in responses.columns
            ]
            self.unseen = responses.join(logged_runs, [*RUN_KEY, "feed"], "left_anti")
            replayed = responses.join(logged_runs, [*RUN_KEY, "feed"], "left_semi")
            self.late = replayed.join(receipts, request_key, "left_anti")


def _record_incoming_responses(
    arrivals: Sequence[_IncomingResponses], bronze: Bronze
) -> None:
    """Write receipts for ingested responses and upsert late ones into `late_responses`."""
    empty_df = empty_table(bronze.spark, LATE_RESPONSES.schema)
    ingested = union_all([empty_df, *(incoming.unseen for incoming in arrivals)])
    bronze.land(RECEIPTS, ingested.select(*LATE_RESPONSES.key))
    if late_dfs := [
        incoming.late for incoming in arrivals if incoming.late is not None
    ]:
        table = bronze.state_table(LATE_RESPONSES)
        upserted = table.upsert(
            union_all([empty_df, *late_dfs]).dropDuplicates(list(table.spec.key))
        )
        log_problem_rows(
            upserted.select(*table.spec.key),
            "responses later than their run",
            table.path,
        )


class _SnapshotFeedLoader:
    """Loader for the statistics and curve feeds."""

    def __init__(self, source: ResponseSource, bronze: Bronze, feeds: Sequence[str]):
        self.bronze, self.feeds = bronze, feeds
        self.state = bronze.payloads.read(missing_ok=True)
        self.arrivals = _IncomingResponses(
            source.media_responses().filter(col("feed").isin(feeds)), bronze
        )
        self.responses = self.arrivals.unseen
        self.polls = materialize(changes.fingerprint_polls(self.responses), "polls")

    def runs(self) -> DataFrame:
        """Return each response's run key and, if it is invalid, its feed position as `failed_at`."""
        return self.polls.selectExpr(
            *RUN_KEY, f"if(fingerprint IS NULL, {_FEED_ORDER_EXPR}, NULL) AS failed_at"
        )

    def conclude(self, run_statuses: DataFrame) -> DataFrame:
        """Aggregate statuses to one row per run. Used when the visitor feed is not ingested."""
        return run_statuses.groupBy(*RUN_KEY).agg(F.min("failed_at").alias("failed_at"))

    def land(self, runs: DataFrame, zone: str) -> DataFrame:
        """Land changed payloads for the feeds that each run completed successfully."""
        eligible_polls = (
            self.polls.join(runs, RUN_KEY)
            .filter(f"failed_at IS NULL OR {_FEED_ORDER_EXPR} < failed_at")
            .selectExpr(*self.polls.columns, "failed_at IS NULL AS saved")
        )
        changed_polls = changes.join_response_bodies(
            changes.filter_changed_polls(eligible_polls, self.state), self.responses
        )
        landed = changes.land_snapshots(changed_polls, self.bronze, self.feeds, zone)
        return landed.selectExpr("*", "0L AS first_record", "1L AS records")

    def save_state(self, landed: DataFrame) -> None:
        """Upsert the payloads landed by successful runs into the payload state table."""
        self.bronze.payloads.upsert(
            changes.next_state(landed.filter("saved"), self.state)
        )


class _VisitorFeedLoader:
    """Loader for the paginated visitor feed."""

    def __init__(self, source: ResponseSource, bronze: Bronze, page_size: int):
        self.bronze = bronze
        self.cursors = bronze.cursors.read(missing_ok=True)
        pages = source.visitor_pages(self.cursors, page_size)
        self.arrivals = _IncomingResponses(
            pages.withColumn("feed", lit(VISITORS)), bronze
        )
        self.pages = self.arrivals.unseen
        self.readable = materialize(
            paging.readable_pages(self.pages, page_size), "pages"
        )

    def runs(self) -> DataFrame:
        """Return each page's run key with a null `failed_at`.

        Whether an invalid page fails its run depends on the cursor, so `conclude` resolves that.
        """
        return self.pages.selectExpr(*RUN_KEY, "int(NULL) AS failed_at")

    def conclude(self, run_statuses: DataFrame) -> DataFrame:
        """Resolve cursors and return one row per run with its `new_records` and `failed_at`."""
        visitor_failure_expr = (
            f"if(new_records IS NULL, {FEEDS.index(VISITORS) + 1}, NULL)"
        )
        runs = paging.resolve_cursors(run_statuses, self.readable, self.cursors)
        return runs.withColumn(
            "failed_at", expr(f"coalesce(failed_at, {visitor_failure_expr})")
        )

    def land(self, runs: DataFrame, zone: str) -> DataFrame:
        """Land each successful run's batch."""
        batches = paging.as_batch_files(self.pages, self.readable, runs, zone)
        return self.bronze.land(VISITORS, batches).withColumn("feed", lit(VISITORS))

    def save_state(self, landed: DataFrame) -> None:
        """Advance the cursor for each account that landed a batch."""
        self.bronze.cursors.upsert(paging.next_cursors(landed, self.cursors))


def _build_run_log(
    runs: DataFrame, landed: DataFrame, feeds: Sequence[str]
) -> DataFrame:
    run_feeds = runs.select(
        *RUN_KEY, "failed_at", explode(lit(list(feeds))).alias("feed")
    )
    outcome_expr = f"""CASE WHEN {_FEED_ORDER_EXPR} > max(failed_at) THEN 'skipped'
                       WHEN {_FEED_ORDER_EXPR} = max(failed_at) THEN 'failed'
                       WHEN sum(records) > 0 THEN 'landed'
                       ELSE 'unchanged' END"""
    return (
        union_all([run_feeds, landed.withColumnRenamed("landed_at", "run_at")])
        .groupBy(*RUN_KEY, "feed")
        .agg(
            expr(f"{outcome_expr} AS outcome"),
            expr("count_if(first_record = 0) AS files"),
            total("records").alias("records"),
        )
    )
