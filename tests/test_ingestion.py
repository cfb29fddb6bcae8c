"""Test the ingestion job against a sequential reference implementation."""

import json
import logging
from collections import defaultdict
from datetime import timedelta
from itertools import count
from random import Random

import pytest

from tests.helpers import (
    assert_same_rows,
    parse_timestamp,
    read_visible_files,
    make_df,
    rows,
)
from tests.lakes import make_visitor_pages, make_visitor_source
from tests.odd_data import generate_edge_case_tables
from viewlake.ingestion import paging
from viewlake.ingestion.fetch import FAILED_PULLS, fetch_visitor_feed
from viewlake.ingestion.job import LATE_RESPONSES, bootstrap_state, ingest
from viewlake.layers.export import export_bronze
from viewlake.schemas import FEEDS, MEDIA, RUN_KEY, SNAPSHOT_FEEDS, VISITORS
from viewlake.sources.bronze import Bronze
from viewlake.sources.inputs import read_input
from viewlake.sources.responses import RecordedSource
from viewlake.sources.tables import Table


class RequestFailed(Exception):
    pass


def decode_response(status, body, expected_type):
    try:
        value = json.loads(body)
    except (ValueError, TypeError):
        raise RequestFailed from None
    items = value if isinstance(value, list) else [value]
    if (
        status != 200
        or type(value) is not expected_type
        or any(type(item) is not dict for item in items)
    ):
        raise RequestFailed
    return value


class SequentialIngestion:
    """Reference implementation of ingestion that processes one run and one request at a time."""

    def __init__(self, tables, page_size=100):
        self.page_size = page_size
        self.payloads = {
            (r["feed"], r["media_id"]): r["payload"] for r in tables["ingest_state"]
        }
        self.cursors = {
            r["account_id"]: r["latest_visitor_key"] for r in tables["visitor_cursors"]
        }
        self.log, self.landed = [], defaultdict(list)
        runs = defaultdict(lambda: defaultdict(dict))
        for row in tables["media_responses"] + tables["visitor_pages"]:
            responses = runs[row["run_at"], row["account_id"]][
                row.get("feed", VISITORS)
            ]
            responses[row.get("media_id", row.get("page"))] = (
                row["status"],
                row["body"],
            )
        for (run_at, account_id), responses in sorted(runs.items()):
            self.run(account_id, run_at, responses)

    def run(self, account_id, run_at, responses):
        run_key = (account_id, run_at)
        new_records_by_feed = {}
        for i, feed in enumerate(FEEDS):
            try:
                if feed == VISITORS:
                    new_records = list(
                        enumerate(self.new_visitors(account_id, responses[feed]))
                    )
                else:
                    new_records = list(self.changes(feed, responses[feed]))
            except RequestFailed:
                self.log.append((*run_key, feed, "failed", 0, 0))
                self.log += [
                    (*run_key, skipped_feed, "skipped", 0, 0)
                    for skipped_feed in FEEDS[i + 1 :]
                ]
                return
            new_records_by_feed[feed] = new_records
            self.landed[feed] += [(*run_key, *item) for item in new_records]
            file_count = (
                min(len(new_records), 1) if feed == VISITORS else len(new_records)
            )
            self.log.append(
                (
                    *run_key,
                    feed,
                    "landed" if new_records else "unchanged",
                    file_count,
                    len(new_records),
                )
            )
        for feed in SNAPSHOT_FEEDS:
            self.payloads.update(
                {(feed, media_id): body for media_id, body in new_records_by_feed[feed]}
            )
        if new_records_by_feed[VISITORS]:
            self.cursors[account_id] = new_records_by_feed[VISITORS][0][1][
                "visitor_key"
            ]

    def changes(self, feed, responses):
        for media_id, (status, body) in responses.items():
            try:
                stored_payload = decode_response(
                    200, self.payloads.get((feed, media_id)), dict
                )
            except RequestFailed:
                stored_payload = None
            if decode_response(status, body, dict) != stored_payload:
                yield media_id, body

    def new_visitors(self, account_id, responses):
        cursor = self.cursors.get(account_id)
        for page in count(1):
            records = decode_response(*responses.get(page, (None, None)), list)
            for record in records:
                if cursor and record["visitor_key"] == cursor:
                    return
                yield record
            if len(records) < self.page_size:
                return


def assert_bronze_equals(bronze, expected):
    assert_same_rows(rows(bronze.runs.read()), expected.log)
    for feed in SNAPSHOT_FEEDS:
        landed_rows = rows(
            bronze.landed(feed), "account_id", "landed_at", "media_id", "content"
        )
        assert_same_rows(landed_rows, expected.landed[feed])
    pages = rows(
        bronze.landed(VISITORS), "account_id", "landed_at", "first_record", "content"
    )
    records = [
        (account_id, run_at, record_no, record)
        for account_id, run_at, first_record_no, content in pages
        for record_no, record in enumerate(json.loads(content), first_record_no)
    ]
    assert records == sorted(expected.landed[VISITORS], key=lambda row: row[:3])
    payloads = rows(bronze.payloads.read(), "feed", "media_id", "payload")
    assert {
        (feed, media_id): payload for feed, media_id, payload in payloads
    } == expected.payloads
    assert (
        dict(rows(bronze.cursors.read(), "account_id", "latest_visitor_key"))
        == expected.cursors
    )


@pytest.fixture(scope="module")
def expected():
    reference = SequentialIngestion(generate_edge_case_tables())
    assert {row[3] for row in reference.log} == {
        "landed",
        "unchanged",
        "failed",
        "skipped",
    }
    return reference


@pytest.fixture
def source(spark, odd_data_dir):
    return RecordedSource.from_folder(spark, odd_data_dir)


@pytest.fixture
def open_bronze(spark, odd_data_dir, tmp_path):
    """Return a factory that opens and bootstraps the test's bronze layer, as on job startup."""

    def init_bronze():
        bronze = Bronze(spark, str(tmp_path))
        state_dfs = (
            read_input(spark, odd_data_dir, name)
            for name in ("ingest_state", "visitor_cursors")
        )
        bootstrap_state(bronze, *state_dfs)
        return bronze

    return init_bronze


def test_single_load_of_multiple_runs_matches_reference(
    source, open_bronze, expected, caplog
):
    with caplog.at_level(logging.WARNING, "viewlake"):
        ingest(source, open_bronze())
    assert_bronze_equals(open_bronze(), expected)
    assert "failed runs" in caplog.text


def test_incremental_loads_are_atomic_and_idempotent(source, open_bronze, expected):
    before_cutoff = "run_at < '2025-11-02 09:30:00'"
    ingest(
        RecordedSource(
            source.media.filter(before_cutoff), source.pages.filter(before_cutoff)
        ),
        open_bronze(),
    )
    pre_crash_state = rows(open_bronze().payloads.read()), rows(
        open_bronze().landed(MEDIA)
    )

    def simulate_crash(_):
        raise InterruptedError

    failing_bronze = open_bronze()
    failing_bronze.cursors.upsert = simulate_crash
    with pytest.raises(InterruptedError):
        ingest(source, failing_bronze)
    assert (
        rows(open_bronze().payloads.read()),
        rows(open_bronze().landed(MEDIA)),
    ) == pre_crash_state

    for _ in range(2):
        ingest(source, open_bronze())
    assert_bronze_equals(open_bronze(), expected)


def test_late_arriving_run_is_ingested_without_masking_later_changes(spark, tmp_path):
    bronze = Bronze(spark, str(tmp_path))
    for values_by_day in ({2: "b"}, {1: "a", 3: "a", 4: "a"}):
        responses = [
            (
                "m",
                MEDIA,
                1,
                parse_timestamp(f"2025-11-0{day}"),
                200,
                json.dumps({"value": value}),
            )
            for day, value in values_by_day.items()
        ]
        media_df = make_df(spark, "media_responses", responses)
        pages_df = make_df(spark, "visitor_pages", [])
        ingest(RecordedSource(media_df, pages_df), bronze, [MEDIA])
    assert [
        landed_at.day for (landed_at,) in rows(bronze.landed(MEDIA), "landed_at")
    ] == [1, 2, 3]
    assert rows(bronze.payloads.read(), "changes", "changed_at") == [
        (3, parse_timestamp("2025-11-03"))
    ]


def test_reports_late_responses_but_not_duplicates(spark, tmp_path, caplog):
    bronze = Bronze(spark, str(tmp_path))
    for media_ids in (["a"], ["a", "late"]):
        responses = [
            (media_id, MEDIA, 1, parse_timestamp("2025-11-01"), 200, "{}")
            for media_id in media_ids
        ]
        ingest(
            RecordedSource(make_df(spark, "media_responses", responses), None),
            bronze,
            [MEDIA],
        )
    assert rows(bronze.state_table(LATE_RESPONSES).read(), "media_id", "body") == [
        ("late", "{}")
    ]
    assert "responses later than their run" in caplog.text


def test_pagination_stops_at_cursor_or_partial_page(spark, tmp_path):
    cases = [
        # (pages, saved cursor, expected landed keys, expected next cursor)
        (["ed", "cb", "a"], None, "edcba", "e"),
        (["ed", "cb", "a"], "b", "edc", "e"),
        (["ed", "cb", "a"], "e", "", "e"),
        (["ed", "cb", ""], "z", "edcb", "e"),
        (["ed", "c", "ba"], "a", "edc", "e"),
        (["ed", "dc", ""], "c", "edd", "e"),
        (["edc", "ba", None], "a", "edcb", "e"),
        (["ed", None, "a"], "a", "", "a"),
        (["ed"], "a", "", "a"),
        ([""], None, "", None),
    ]
    run_at = parse_timestamp("2025-11-01")
    bronze = Bronze(spark, str(tmp_path))
    pages = [
        page
        for i, case in enumerate(cases)
        for page in make_visitor_pages(i, run_at, *case[0])
    ]
    cursors = [(i, case[1], run_at, None) for i, case in enumerate(cases)]
    bootstrap_state(bronze, cursors=make_df(spark, "visitor_cursors", cursors))
    ingest(make_visitor_source(spark, pages), bronze, [VISITORS], page_size=2)

    records = rows(
        paging.explode_batch_records(bronze.landed(VISITORS)),
        "account_id",
        "record_no",
        "visitor_key",
    )
    for account_id, cursor in rows(
        bronze.cursors.read(), "account_id", "latest_visitor_key"
    ):
        landed_keys = "".join(
            key for row_account_id, _, key in records if row_account_id == account_id
        )
        assert (landed_keys, cursor) == cases[account_id][2:]


def test_long_sequences_of_dependent_runs_match_reference(spark, tmp_path):
    """Use few keys and small pages so cursor keys often go missing, reappear, or are null or empty."""
    rng, tables = Random(11), defaultdict(list)
    keys = [None, "", *"abcde"]
    for account_id in range(150):
        cursor = {"account_id": account_id, "latest_visitor_key": rng.choice(keys)}
        tables["visitor_cursors"].append(cursor)
        for run_index in range(rng.randrange(25)):
            run_at = parse_timestamp("2025-11-01") + timedelta(minutes=20 * run_index)
            run = {"account_id": account_id, "run_at": run_at, "status": 200}
            for feed in rng.sample(SNAPSHOT_FEEDS, rng.randrange(3)):
                body = rng.choice(['{"n": 1}', '{"n": 1.0}', '{"n": 2}'] * 4 + ["{"])
                response = {
                    **run,
                    "feed": feed,
                    "media_id": f"m{account_id}",
                    "body": body,
                }
                tables["media_responses"].append(response)
            for page in range(rng.choice([0, 1, 1, 1, 1, 2]), rng.randint(1, 4)):
                record_count = rng.choice([0, 1, 2, 2, 2, 3])
                records = [
                    {"visitor_key": key} for key in rng.choices(keys, k=record_count)
                ]
                tables["visitor_pages"].append(
                    {**run, "page": page, "body": json.dumps(records)}
                )

    bronze = Bronze(spark, str(tmp_path))
    bootstrap_state(
        bronze, cursors=make_df(spark, "visitor_cursors", tables["visitor_cursors"])
    )
    response_dfs = (
        make_df(spark, name, tables[name])
        for name in ("media_responses", "visitor_pages")
    )
    ingest(RecordedSource(*response_dfs), bronze, page_size=2)
    assert_bronze_equals(bronze, SequentialIngestion(tables, page_size=2))


def test_initial_run_ingests_all_records_and_exports_named_files(spark, tmp_path):
    run_at = parse_timestamp("2025-11-01 19:00")
    payload = '{ "load_count": 1.0, "unknown": [] }'
    source = RecordedSource(
        make_df(spark, "media_responses", [("a_b", MEDIA, 7, run_at, 200, payload)]),
        make_df(spark, "visitor_pages", make_visitor_pages(7, run_at, "ed", "c")),
    )
    bronze = Bronze(spark, str(tmp_path / "bronze"))
    assert rows(
        ingest(source, bronze, page_size=2), "feed", "outcome", "files", "records"
    ) == [
        ("media", "landed", 1, 1),
        ("media_engagement", "unchanged", 0, 0),
        ("visitors", "landed", 1, 3),
    ]
    export_bronze(spark, bronze.root, str(tmp_path / "named"))
    files = read_visible_files(tmp_path / "named/account-7/raw-data")
    assert files.pop("media/media_a_b_20251101_120000.json").decode() == payload
    batch = json.loads(files.pop("visitors/visitors_20251101_120000_batch_3.json"))
    assert (batch, files) == ([{"visitor_key": key} for key in "edc"], {})


def test_fetch_handles_thousands_of_pages_and_records_failed_pulls(spark, tmp_path):
    run_at = parse_timestamp("2025-11-01")
    pages = make_visitor_pages(
        1, run_at, *["ab"] * 2500, "c", "de"
    ) + make_visitor_pages(2, run_at, "ab", None, "c")
    records_df = fetch_visitor_feed(
        make_visitor_source(spark, pages), str(tmp_path), page_size=2
    )
    assert rows(records_df.groupBy(*RUN_KEY).count()) == [(1, run_at, 5001)]
    assert rows(Table(spark, str(tmp_path), FAILED_PULLS).read()) == [(2, run_at, 2)]


def test_rejects_unknown_feeds(spark, source, tmp_path):
    with pytest.raises(ValueError, match="feeds"):
        ingest(source, Bronze(spark, str(tmp_path)), ["comments"])
