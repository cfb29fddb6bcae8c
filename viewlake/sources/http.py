"""The client that Spark tasks use to call the statistics API."""

from __future__ import annotations

import itertools
import json
import re
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

from viewlake.session import register_module_by_value

register_module_by_value(__name__)

VISITORS_ENDPOINT = "/stats/visitors"
URL_ENV_VAR = "VIEWLAKE_API_URL"
TOKEN_ENV_VAR = "VIEWLAKE_API_TOKEN"

# HTTP status and body; both are None after a timeout or connection error.
Response = tuple[int | None, str | None]
Transport = Callable[[str, str, float], Response]


def http_get(url: str, token: str, timeout: float) -> Response:
    """Send a GET request. Failures are returned rather than raised so they can be recorded."""
    request = Request(url)
    # Don't leak the token to another host on a redirect.
    request.add_unredirected_header("Authorization", f"Bearer {token}")
    try:
        try:
            response = urlopen(request, timeout=timeout)
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode("utf-8", "replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class ApiClient:
    """Statistics API client and its connection settings.

    `token` is a single account's token, or a mapping or function from account ID to token.
    Tokens are only serialized in task closures and never appear in query plans, logs or tables.
    """

    base_url: str
    token: str | Mapping[int, str] | Callable[[int], str] = field(repr=False)
    timeout: float = 30.0
    page_pause: float = 0.2
    transport: Transport = http_get

    @classmethod
    def from_environment(
        cls, base_url: str, environment: Mapping[str, str]
    ) -> ApiClient:
        """Create a client from `VIEWLAKE_API_TOKEN_<account>`, or else `VIEWLAKE_API_TOKEN`."""
        tokens = {
            int(match[1]): token
            for name, token in environment.items()
            if (match := re.fullmatch(rf"{TOKEN_ENV_VAR}_(\d+)", name))
        }
        if not tokens and TOKEN_ENV_VAR not in environment:
            raise LookupError(
                f"polling needs ${TOKEN_ENV_VAR} or ${TOKEN_ENV_VAR}_<account>"
            )
        return cls(base_url, tokens or environment[TOKEN_ENV_VAR])

    def token_of(self, account_id: int) -> str | None:
        """Return the account's token, or None if it has none."""
        if isinstance(self.token, Mapping):
            return self.token.get(account_id)
        return self.token(account_id) if callable(self.token) else self.token

    def get(self, account_id: int, endpoint: str, **query: int) -> Response:
        """Request an endpoint on behalf of an account."""
        url = self.base_url.rstrip("/") + quote(endpoint)
        token = self.token_of(account_id)
        return self.transport(
            f"{url}?{urlencode(query)}" if query else url, token, self.timeout
        )

    def visitor_pages(
        self, account_id: int, cursor: str | None, page_size: int
    ) -> Iterator[tuple[int, int | None, str | None]]:
        """Yield (page, status, body), stopping after the cursor, a partial page or a failure."""
        for page in itertools.count(1):
            status, body = self.get(
                account_id, VISITORS_ENDPOINT, page=page, per_page=page_size
            )
            yield page, status, body
            keys = _parse_visitor_keys(body) if status == 200 else []
            if len(keys) < page_size or (cursor and cursor in keys):
                return
            time.sleep(self.page_pause)


def _parse_visitor_keys(body: str | None) -> list:
    try:
        return [record.get("visitor_key") for record in json.loads(body)]
    except (ValueError, TypeError, AttributeError):
        return []
