"""Tests for API polling with mocked network calls. The tokens and host are fake."""

import io
import json
import uuid
from urllib.error import HTTPError, URLError

import pytest

from tests.helpers import parse_timestamp, read_visible_files, make_df, rows
from tests.odd_data import write_tables
from viewlake.ingestion.fetch import fetch_media_responses
from viewlake.ingestion.job import ingest
from viewlake.plans.ingestion import poll_live_api
from viewlake.sources import http
from viewlake.sources.bronze import Bronze
from viewlake.sources.http import ApiClient
from viewlake.sources.responses import LiveSource

URL = "https://stats.invalid/v1"


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (None, (200, "é")),
        (HTTPError(URL, 429, "Slow down", {}, io.BytesIO(b"wait")), (429, "wait")),
        (TimeoutError(), (None, None)),
        (URLError("no route"), (None, None)),
    ],
)
def test_request_sets_token_and_timeout_and_captures_failures(
    monkeypatch, error, expected
):
    def fake_urlopen(request, timeout):
        assert (request.full_url, timeout) == (f"{URL}/stats/medias/a%20b.json", 30)
        assert request.unredirected_hdrs == {"Authorization": "Bearer secret"}
        if error:
            raise error
        response = io.BytesIO("é".encode())
        response.status = 200
        return response

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    client = ApiClient(URL, "secret")
    assert client.get(1, "/stats/medias/a b.json") == expected
    assert "secret" not in repr(client)


@pytest.mark.parametrize(("cursor", "pages"), [(None, 3), ("", 3), ("b", 1), ("c", 2)])
def test_pagination_throttles_requests_and_stops_early(monkeypatch, cursor, pages):
    delays, urls = [], []

    def fake_transport(url, token, timeout):
        urls.append(url)
        return 200, json.dumps(
            [{"visitor_key": key} for key in ["ab", "cd", "e"][len(urls) - 1]]
        )

    monkeypatch.setattr(http.time, "sleep", delays.append)
    list(ApiClient(URL, "secret", transport=fake_transport).visitor_pages(1, cursor, 2))
    assert urls == [
        f"{URL}/stats/visitors?page={n + 1}&per_page=2" for n in range(pages)
    ]
    assert delays == [0.2] * (pages - 1)


@pytest.fixture
def calls(tmp_path):
    """Create the directory where Spark tasks log each request they send."""
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


@pytest.fixture
def live_source(spark, tmp_path, calls):
    def fake_transport(url, token, timeout):
        (calls / uuid.uuid4().hex).write_text(f"{token} {url}")
        if "page=1" in url:
            return 200, '[{"visitor_key": "new"}, {"visitor_key": "old"}]'
        return (
            (503, "<html>")
            if "down" in url
            else (200, "[]" if "page=" in url else "{}")
        )

    client = ApiClient(
        URL,
        lambda account_id: f"token-{account_id}",
        page_pause=0,
        transport=fake_transport,
    )
    tracked_media = make_df(spark, "tracked_media", [("a", 1), ("b", 1), ("down", 2)])
    return lambda run_at: LiveSource(
        client, tracked_media, str(tmp_path / "polls"), parse_timestamp(run_at), 2
    )


def test_live_runs_fetch_once_and_stop_at_cursor(spark, tmp_path, live_source, calls):
    bronze = Bronze(spark, str(tmp_path / "bronze"))
    ingest(live_source("2025-11-01"), bronze, page_size=2)
    first_run_calls = read_visible_files(calls)
    assert len(first_run_calls) == len(set(first_run_calls.values())) == 6 + 4
    assert (
        f"token-2 {URL}/stats/medias/down/engagement".encode()
        in first_run_calls.values()
    )

    assert live_source("2025-11-01").media_responses().count() == 6
    assert read_visible_files(calls) == first_run_calls

    log = ingest(live_source("2025-11-02"), bronze, page_size=2)
    assert len(read_visible_files(calls)) == len(first_run_calls) + 6 + 3
    assert rows(log.groupBy("account_id", "outcome").count()) == [
        (1, "landed", 3),
        (1, "unchanged", 3),
        (2, "failed", 2),
        (2, "skipped", 4),
    ]


def test_fetched_responses_are_stored_and_failures_logged(
    tmp_path, live_source, calls, caplog
):
    source = live_source("2025-11-01")
    for _ in range(2):
        responses = fetch_media_responses(
            source, source.tracked, str(tmp_path / "fetched")
        )
        assert (
            rows(responses.filter("NOT ok"), "media_id", "status")
            == [("down", 503)] * 2
        )
    assert len(read_visible_files(calls)) == responses.count() == 6
    assert "/stats/medias/down.json" in caplog.text


@pytest.mark.parametrize(
    ("variables", "problem"),
    [
        ({"": "a"}, "share a token"),
        ({"_1": "a", "_2": "a"}, "share"),
        ({"_1": "a"}, "2 has no"),
    ],
)
def test_rejects_shared_or_missing_account_tokens(spark, tmp_path, variables, problem):
    environment = {
        http.TOKEN_ENV_VAR + suffix: token for suffix, token in variables.items()
    }
    tracked_media = make_df(spark, "tracked_media", [("a", 1), ("b", 2)])
    with pytest.raises(ValueError, match=problem):
        LiveSource(
            ApiClient.from_environment(URL, environment), tracked_media, str(tmp_path)
        )


def test_polling_uses_provided_client_and_defaults_to_dry_run(
    spark, tmp_path, monkeypatch
):
    def fake_transport(url, token, timeout):
        return 200, json.dumps([{"visitor_key": token}] if "page=" in url else {})

    input_dir = write_tables(tmp_path, {"tracked_media": [("a", 1), ("b", 2)]})
    responses = poll_live_api(
        spark, input_dir, ApiClient(URL, {1: "one", 2: "two"}, transport=fake_transport)
    )
    assert rows(responses, "ok", "sent") == [(True, True)] * 6
    assert rows(responses.filter("page = 1"), "account_id", "body") == [
        (1, '[{"visitor_key": "one"}]'),
        (2, '[{"visitor_key": "two"}]'),
    ]
    monkeypatch.delenv(http.URL_ENV_VAR, raising=False)
    assert (
        rows(poll_live_api(spark, input_dir), "status", "sent") == [(None, False)] * 6
    )
