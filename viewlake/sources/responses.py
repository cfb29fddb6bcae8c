"""API response sources: recorded responses, or the live API polled by executors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from hashlib import sha256
from itertools import islice
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, format_string, inline, lit, struct

from viewlake.functions.times import resolve_run_time
from viewlake.operators.joins import join_payloads
from viewlake.schemas import (
    CURVES,
    MEDIA,
    MEDIA_RESPONSE_SCHEMA,
    RUN_KEY,
    VISITOR_PAGE_SCHEMA,
    TableSpec,
)
from viewlake.session import materialize, register_module_by_value
from viewlake.sources.http import ApiClient
from viewlake.sources.inputs import read_input
from viewlake.sources.tables import Table

register_module_by_value(__name__)

# The API endpoint for each feed that is polled per media.
MEDIA_ENDPOINTS = {
    MEDIA: "/stats/medias/%s.json",
    CURVES: "/stats/medias/%s/engagement",
}

POLLED_MEDIA = TableSpec(
    "media_responses", MEDIA_RESPONSE_SCHEMA, key=("feed", "media_id", "run_at")
)
POLLED_PAGES = TableSpec("visitor_pages", VISITOR_PAGE_SCHEMA, key=(*RUN_KEY, "page"))

_CONNECTIONS_PER_CORE = 4
_RESPONSES_PER_BATCH = 128


def build_media_requests(tracked_media: DataFrame) -> DataFrame:
    """Build two requests per tracked media, as `media_id`, `account_id`, `feed` and `endpoint`."""
    requests = [
        struct(
            lit(feed).alias("feed"), format_string(path, "media_id").alias("endpoint")
        )
        for feed, path in MEDIA_ENDPOINTS.items()
    ]
    return tracked_media.select("media_id", "account_id", inline(array(*requests)))


class ResponseSource(Protocol):
    """The API interface that ingestion depends on. A source may contain any number of runs."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add `run_at`, `status` and `body` to each request from `build_media_requests`."""

    def media_responses(self) -> DataFrame:
        """Return the responses for both media feeds. Reads must be repeatable."""

    def visitor_pages(self, cursors: DataFrame | None, page_size: int) -> DataFrame:
        """Return each account's pages, at least up to its cursor. Reads must be repeatable."""


@dataclass(frozen=True)
class RecordedSource:
    """A source that replays recorded responses instead of calling the API."""

    media: DataFrame
    pages: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> RecordedSource:
        """Load responses from a data folder's `media_responses` and `visitor_pages` tables."""
        return cls(
            read_input(spark, data_dir, "media_responses"),
            read_input(spark, data_dir, "visitor_pages"),
        )

    @classmethod
    def unanswered(cls, tracked_media: DataFrame) -> RecordedSource:
        """Create a source of a run's initial requests, with null `run_at`, `status` and `body`."""
        null_cols = [
            "timestamp(NULL) AS run_at",
            "int(NULL) AS status",
            "string(NULL) AS body",
        ]
        first_pages = tracked_media.selectExpr(
            "account_id", "1 AS page", *null_cols
        ).distinct()
        return cls(
            build_media_requests(tracked_media).selectExpr("*", *null_cols), first_pages
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Join requests to responses from each account's latest run; unmatched ones get nulls."""
        latest_runs = self.media.groupBy("account_id").agg(
            F.max("run_at").alias("run_at")
        )
        latest_runs = materialize(latest_runs, "latest-runs")
        requests_with_run = requests.join(latest_runs, "account_id", "left")
        responses = self.media.join(latest_runs, RUN_KEY, "left_semi")
        return join_payloads(
            requests_with_run, responses, ["media_id", "feed", *RUN_KEY]
        )

    def media_responses(self) -> DataFrame:
        """Return the media feed responses from all recorded runs."""
        return self.media

    def visitor_pages(self, cursors: DataFrame | None, page_size: int) -> DataFrame:
        """Return all recorded pages; ingestion selects the ones it needs."""
        return self.pages


class LiveSource:
    """One run against the live API, with at most `connections` requests in flight.

    The default limit scales with the cluster. Each token has one visitor feed, so every tracked
    account needs its own token; otherwise ValueError is raised before any request is sent.

    Responses are stored under `location` as they are fetched and reused when the same `run_at` is
    replayed. A retried task resends its requests, but only one attempt's responses are kept.
    """

    def __init__(
        self,
        client: ApiClient,
        tracked_media: DataFrame,
        location: str,
        run_at: datetime | None = None,
        connections: int | None = None,
    ):
        self.client = client
        self.tracked = tracked_media
        self.run_at = resolve_run_time(run_at).replace(microsecond=0)
        self.folder = f"{location}/{self.run_at:%Y%m%dT%H%M%SZ}"
        cores = tracked_media.sparkSession.sparkContext.defaultParallelism
        connections = connections or cores * _CONNECTIONS_PER_CORE
        self.threads = math.ceil(connections / cores)
        self.tasks = connections // self.threads
        _validate_tokens(client, tracked_media)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Send the requests from executors, partitioned by `media_id` regardless of account."""
        schema = f"{requests.schema.toDDL()}, status int, body string"
        return (
            requests.repartition(self.tasks, "media_id")
            .mapInArrow(partial(_send_requests, self.client, self.threads), schema)
            .withColumn("run_at", lit(self.run_at))
        )

    def media_responses(self) -> DataFrame:
        """Fetch the statistics and engagement curve of every tracked media."""
        return self._stored_once(
            POLLED_MEDIA, self.answer(build_media_requests(self.tracked))
        )

    def visitor_pages(self, cursors: DataFrame | None, page_size: int) -> DataFrame:
        """Poll accounts in parallel, fetching each account's pages sequentially with throttling."""
        accounts = self.tracked.select("account_id").distinct()
        if cursors is not None:
            saved_cursors = cursors.select("account_id", "latest_visitor_key")
            accounts = accounts.join(saved_cursors, "account_id", "left")
        pages = accounts.repartition(self.tasks).mapInArrow(
            partial(_fetch_visitor_pages, self.client, page_size),
            "account_id bigint, page int, status int, body string",
        )
        return self._stored_once(
            POLLED_PAGES, pages.withColumn("run_at", lit(self.run_at))
        )

    def _stored_once(self, spec: TableSpec, responses: DataFrame) -> DataFrame:
        table = Table(responses.sparkSession, self.folder, spec)
        if not table.exists():
            table.replace(responses)
        return table.read()


def _validate_tokens(client: ApiClient, tracked_media: DataFrame) -> None:
    """Raise ValueError if an account's token is missing or shared. Tasks emit only token hashes."""

    def hash_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = map(client.token_of, batch["account_id"].to_pylist())
            digests = [
                sha256(token.encode()).digest() if token else None for token in tokens
            ]
            yield batch.append_column("digest", pa.array(digests, pa.binary()))

    violations = (
        tracked_media.select("account_id")
        .distinct()
        .mapInArrow(hash_tokens, "account_id bigint, digest binary")
        .groupBy("digest")
        .agg(F.min("account_id").alias("first"), F.max("account_id").alias("last"))
        .filter("digest IS NULL OR first != last")
    )
    for digest, first_id, last_id in violations.head(1):
        if digest is None:
            raise ValueError(f"account {first_id} has no token")
        raise ValueError(
            f"accounts {first_id} and {last_id} share a token, and so one visitor feed"
        )


def _send_requests(
    client: ApiClient, threads: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                requests = batch.slice(start, _RESPONSES_PER_BATCH)
                request_args = (
                    requests[name].to_pylist() for name in ("account_id", "endpoint")
                )
                statuses, bodies = zip(*pool.map(client.get, *request_args))
                responses = requests.append_column(
                    "status", pa.array(statuses, pa.int32())
                )
                yield responses.append_column("body", pa.array(bodies, pa.string()))


def _fetch_visitor_pages(
    client: ApiClient, page_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "account_id": pa.int64(),
            "page": pa.int32(),
            "status": pa.int32(),
            "body": pa.string(),
        }
    )
    pages = (
        (account["account_id"], *page)
        for batch in batches
        for account in batch.to_pylist()
        for page in client.visitor_pages(
            account["account_id"], account.get("latest_visitor_key"), page_size
        )
    )
    while chunk := list(islice(pages, _RESPONSES_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)
