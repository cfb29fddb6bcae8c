"""Feeds, payload schemas and the definitions of the silver and gold tables."""

from __future__ import annotations

from dataclasses import dataclass

MEDIA = "media"
CURVES = "media_engagement"
VISITORS = "visitors"
SNAPSHOT_FEEDS = (MEDIA, CURVES)
# Listed in ingestion order.
FEEDS = (MEDIA, CURVES, VISITORS)

# The columns that identify one ingestion run.
RUN_KEY = ["account_id", "run_at"]
# The columns that identify one snapshot of a media's statistics or curve.
SNAPSHOT_KEY = ["media_id", "snapshot_ts"]
# Number of records in a full page of the visitor feed.
PAGE_SIZE = 100

STATISTICS = [
    "load_count",
    "play_count",
    "play_rate",
    "hours_watched",
    "engagement",
    "visitors",
]

MEDIA_PAYLOAD_SCHEMA = """
    load_count bigint, play_count bigint, play_rate double,
    hours_watched double, engagement double, visitors bigint"""
CURVE_PAYLOAD_SCHEMA = (
    "engagement double, engagement_data array<bigint>, rewatch_data array<bigint>"
)
VISITOR_RECORD_SCHEMA = """
    visitor_key string, created_at string, last_active_at string, last_event_key string,
    load_count bigint, play_count bigint, identifying_event_key string,
    visitor_identity struct<name string, email string, org struct<name string, title string>>,
    user_agent_details
        struct<browser string, browser_version string, platform string, mobile boolean>"""
SNAPSHOT_PAYLOAD_SCHEMAS = {MEDIA: MEDIA_PAYLOAD_SCHEMA, CURVES: CURVE_PAYLOAD_SCHEMA}

BRONZE_FILE_SCHEMA = "file_path string, landed_at timestamp, content string"
MEDIA_RESPONSE_SCHEMA = """
    media_id string, feed string, account_id bigint, run_at timestamp, status int, body string"""
VISITOR_PAGE_SCHEMA = (
    "account_id bigint, run_at timestamp, page int, status int, body string"
)


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and key of a stored table.

    An upsert replaces all rows that share a `key`. If a key can have multiple rows, the SQL
    predicate `first_row` selects one of them. Rows that match `tombstone` are delete markers: an
    upsert deletes their key, and they never appear in the table.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    first_row: str = "true"
    tombstone: str | None = None
    position: str | None = None

    @property
    def row_key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row: `key`, plus `position` if set."""
        return (*self.key, self.position) if self.position else self.key


FACT_MEDIA = TableSpec(
    "fact_media",
    f"{MEDIA_PAYLOAD_SCHEMA}, media_id string, snapshot_ts timestamp_ntz",
    key=("media_id",),
)
FACT_MEDIA_ENGAGEMENT = TableSpec(
    "fact_media_engagement",
    """media_id string, snapshot_ts timestamp_ntz, engagement_idx int,
    engagement_count bigint, rewatch_count bigint, engagement double""",
    key=("media_id",),
    first_row="engagement_idx = 0 OR engagement_idx IS NULL",
    tombstone="engagement_idx IS NULL",
    position="engagement_idx",
)
FACT_VISITORS = TableSpec(
    "fact_visitors",
    """visitor_key string, created_at timestamp, last_active_at timestamp, last_event_key string,
    load_count bigint, play_count bigint, identifying_event_key string,
    name string, email string, org_name string, org_title string,
    browser string, browser_version string, platform string, mobile boolean,
    ingested_at timestamp""",
    key=("visitor_key",),
)
FACT_MEDIA_PERFORMANCE = TableSpec(
    "fact_media_performance",
    f"""media_id string, {MEDIA_PAYLOAD_SCHEMA}, snapshot_ts timestamp_ntz,
    engagement_points bigint, total_engagement_count bigint, total_rewatch_count bigint,
    avg_engagement_per_second double, play_rate_class string, hours_class string""",
    key=("media_id",),
)
FACT_AUDIENCE_INSIGHTS = TableSpec(
    "fact_audience_insights",
    f"{FACT_VISITORS.schema}, recency_days int, frequency bigint, visitor_segment string",
    key=("visitor_key",),
)

SILVER_TABLES = {
    MEDIA: FACT_MEDIA,
    CURVES: FACT_MEDIA_ENGAGEMENT,
    VISITORS: FACT_VISITORS,
}
GOLD_TABLES = (FACT_MEDIA_PERFORMANCE, FACT_AUDIENCE_INSIGHTS)

# Each silver table's key, followed by its deduplication sort columns in order of precedence.
_SNAPSHOT_LINEAGE_SCHEMA = (
    "media_id string, snapshot_ts timestamp_ntz, file_path string"
)
_VISITOR_LINEAGE_SCHEMA = """visitor_key string, last_active_at timestamp,
    landed_at timestamp, file_path string, record_no bigint"""
LINEAGE_TABLES = {
    MEDIA: TableSpec(MEDIA, _SNAPSHOT_LINEAGE_SCHEMA, key=("media_id",)),
    CURVES: TableSpec(CURVES, _SNAPSHOT_LINEAGE_SCHEMA, key=("media_id",)),
    VISITORS: TableSpec(VISITORS, _VISITOR_LINEAGE_SCHEMA, key=("visitor_key",)),
}
