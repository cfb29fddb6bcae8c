"""Generate a small input dataset that consists mostly of edge cases.

All data is synthetic, including the email addresses and the deliberately malformed JSON.
Values are sampled from small sets, so ties, duplicates and boundary values are common.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.helpers import make_arrow_table
from viewlake.sources.inputs import INPUT_SCHEMAS

MEDIA_IDS = [
    "a",
    "B",
    "a_b",
    "_",
    "é",
    "engagement_x",
    "x_20251001_000000",
    *"cdefghij",
]
BROKEN_JSON = [
    "",
    "<html>",
    '{"load_count": 1',
    "{} {}",
    "[{}]]",
    "{'a': 1}",
    "null",
    "7",
    "[1]",
]
TIMES = [
    None,
    "",
    "soon",
    "2025-09-31T00:00:00Z",
    "2025-09-24",
    "2025-09-24 10:00:00",
    " 2025-09-24T00:00:00Z ",
    "2025-09-23T23:59:59.999Z",
    "2025-09-23T17:00:00-07:00",
    "2025-09-01T03:00:00+05:30",
    "2025-08-25T00:00:00",
    "2025-07-06T23:30:00Z",
    "2026-01-01T00:00:00Z",
]
EMAILS = [None, None, "", " ", "ann@example.com", " ANN@example.com", "É@example.com"]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    return {
        "tracked_media": [
            {"media_id": media_id, "account_id": i % 3}
            for i, media_id in enumerate([*MEDIA_IDS[2:], "z"])
        ],
        "media_responses": rng.with_copies(rng.media_responses()),
        "visitor_pages": rng.with_copies(rng.visitor_pages()),
        "ingest_state": [
            {
                "media_id": media_id,
                "feed": feed,
                "payload": rng.choice([rng.body(), "{"]),
            }
            for media_id in [*MEDIA_IDS[::2], "gone"]
            for feed in ("media", "media_engagement")
        ],
        "visitor_cursors": [
            {
                "account_id": account_id,
                "latest_visitor_key": key,
                "snapshot_ts": datetime(2025, 10, 29),
            }
            for account_id, key in ((0, "k3"), (1, ""), (2, None), (9, "k1"))
        ],
        "media_files": rng.snapshot_files("media", rng.statistics),
        "engagement_files": rng.snapshot_files("media_engagement", rng.curve),
        "visitor_files": rng.visitor_files(),
        "media_snapshots": rng.with_copies(
            rng.history(MEDIA_IDS[:-2], 700, rng.statistics)
        ),
        "engagement_snapshots": rng.with_copies(
            rng.history(MEDIA_IDS[1:], 12, rng.curve)
        ),
        "visitor_records": rng.with_copies(rng.visitor_records()),
    }


class _RandomDataGenerator(Random):
    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 4) + [rows[0]] * (len(rows) // 2)
        return self.sample(rows, len(rows))

    def statistics(self) -> dict:
        return {
            "load_count": self.choice([None, -1, 0, 900, 5000]),
            "play_count": self.choice([None, 0, 499, 500, 1000, 1001]),
            "play_rate": self.choice([None, 0.099, 0.1, 0.2, 0.21, 1.5]),
            "hours_watched": self.choice([None, -2.5, 0.0, 99.9, 100.0, 500.0]),
            "engagement": self.choice([None, 0.5, 1.0, 1.1]),
            "visitors": self.choice([None, 3, 4]),
        }

    def curve(self) -> dict:
        def sample_counts(values: list) -> list | None:
            length = self.choice([None, 0, 1, 12, 12, 12, 12, 12, 61])
            return None if length is None else self.choices(values, k=length)

        return {
            "engagement": self.choice([None, 0.25]),
            "engagement_data": sample_counts([None, -3, 0, 5, 10, 10, 20, 21, 40]),
            "rewatch_data": sample_counts([None, 0, 1, 2, 4]),
        }

    def record(self, num_keys: int = 60) -> dict:
        org = {
            "name": self.choice([None, "", "Örg", " örg ", "Other"]),
            "title": "Buyer",
        }
        email = self.choice(
            [*EMAILS, *[f"p{self.randrange(90)}@example.com"] * 3, *[None] * 9]
        )
        identity = {"name": 'N "\n☃', "email": email, "org": self.choice([None, org])}
        user_agent = {
            "browser": self.choice([None, "", "Firefox", "firefox "]),
            "browser_version": "1",
            "platform": self.choice([None, "", "mac", "Mac"]),
            "mobile": self.choice([None, True, False]),
        }
        return {
            "visitor_key": self.choice(
                [None, "", "hot", *[f"k{self.randrange(num_keys)}"] * 9]
            ),
            "created_at": self.choice(TIMES),
            "last_active_at": self.choice(TIMES),
            "last_event_key": f"e{self.randrange(10**6)}",
            "load_count": self.choice([None, 0, 1, 2, 3]),
            "play_count": self.choice([None, 0, 1, 2]),
            "identifying_event_key": None,
            "visitor_identity": self.choice([None, identity, identity]),
            "user_agent_details": self.choice([None, user_agent, user_agent]),
        }

    def mistyped(self, payload: dict) -> dict:
        """Randomly inject schema drift: a missing or extra field, or a mistyped number or array."""
        numeric_fields = [
            name for name in payload if "count" in name or "engagement" in name
        ]
        mistyped_value = self.choice(["7", 2.0, True, [1, "2", 3], [1.5], {"n": [1]}])
        mutated = {
            **payload,
            self.choice([*numeric_fields, "extra", "extra"]): mistyped_value,
        }
        mutated.pop(self.choice([*payload, "none"]), None)
        return self.choice([payload, mutated])

    def content(self, payload: object) -> str:
        return (
            self.choice(BROKEN_JSON)
            if self.random() < 0.2
            else json.dumps(payload, indent=2)
        )

    def history(
        self, media_ids: list[str], max_snapshots: int, make_payload
    ) -> list[dict]:
        rows = []
        for media_id in media_ids:
            values = make_payload()
            for step in sorted(self.sample(range(900), self.randint(1, max_snapshots))):
                values = self.choice([values, make_payload()])
                ts = datetime(2025, 8, 14) + timedelta(
                    hours=step // 9 * 12, minutes=step % 9 * 9
                )
                rows.append({"media_id": media_id, "snapshot_ts": ts, **values})
        return rows

    def snapshot_files(self, feed: str, make_payload) -> list[dict]:
        timestamps = [
            "20250901_060000",
            "20251001_000000",
            "20251002_120000",
            "20250931_000000",
        ]
        paths = {
            f"{self.choice(['', 'a/', f'{feed}_x/'])}{feed}_{self.choice([*MEDIA_IDS, ''])}"
            f"_{self.choice(timestamps)}{self.choice(['.json'] * 6 + ['.JSON', '.json.tmp'])}"
            for _ in range(90)
        }
        return [
            self.file(path, self.mistyped(make_payload())) for path in sorted(paths)
        ]

    def visitor_files(self) -> list[dict]:
        return [
            self.file(
                f"v{i}/visitors_x_batch_{self.choice(['3', '', '9' * 19])}.json",
                [self.mistyped(self.record(80)) for _ in range(self.randrange(8))],
            )
            for i in range(50)
        ]

    def file(self, path: str, payload: object) -> dict:
        landed_at = datetime(2025, 10, self.randint(1, 3))
        return {
            "file_path": path,
            "landed_at": landed_at,
            "content": self.content(payload),
        }

    def visitor_records(self) -> list[dict]:
        return [
            {
                "batch_id": batch_id,
                "batch_ts": datetime(2025, 8, 2) + timedelta(days=3 * (batch_id // 2)),
                "record_no": record_no,
                **self.record(),
            }
            for batch_id in range(44)
            for record_no in range(self.randint(1, 9))
        ]

    def body(self) -> str:
        return self.choice(
            [
                '{"load_count": 1, "engagement": 0}',
                '{"engagement":0.0,"load_count":1}',
                '{"load_count": 1, "engagement": 0, "extra": null}',
                '{"load_count": "1", "engagement_data": [1, null]}',
                '{"load_count": "1", "engagement_data": [null, 1]}',
            ]
        )

    def answer(self, body: str, failure_rate: float) -> dict:
        failures = [
            (None, None),
            (429, "{}"),
            (500, body),
            (200, self.choice(BROKEN_JSON)),
        ]
        status, body = (
            self.choice(failures) if self.random() < failure_rate else (200, body)
        )
        return {"status": status, "body": body}

    def run(self, account_id: int, run_index: int) -> dict:
        """Return the key of an hourly run. Runs span the end of DST, so two share a local time."""
        run_at = datetime(2025, 11, 2, 5, account_id) + timedelta(hours=run_index)
        return {"account_id": account_id, "run_at": run_at}

    def media_responses(self) -> list[dict]:
        return [
            {
                "media_id": media_id,
                "feed": feed,
                **self.run(account_id, run_index),
                **self.answer(body, 0.03),
            }
            for i, media_id in enumerate(MEDIA_IDS)
            for feed in ("media", "media_engagement")
            for run_index in self.sample(range(9), 8)
            for account_id, body in [(self.choice([i % 3] * 9 + [0]), self.body())]
        ]

    def visitor_pages(self) -> list[dict]:
        return [
            {
                **self.run(account_id, run_index),
                "page": page,
                **self.answer(json.dumps(records), 0.1),
            }
            for account_id in range(4)
            for run_index in self.sample(range(9), 8)
            for page in (1, 2, 3)
            for records in [
                [self.record(250) for _ in range(self.choice([0, 4, 100, 100, 100]))]
            ]
            if self.random() < 0.95
        ]
