"""Change detection for the statistics and curve feeds.

For a single run, each payload is compared with the stored one, written to bronze if it differs,
and saved to state if the run succeeds. After a successful run, the stored payload always equals
the polled one. Each poll can therefore be compared with the latest earlier poll from a successful
run, so any number of runs can be processed in one batch. The comparison shuffles only
fingerprints, not payloads.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, max_by, struct, when

from viewlake.functions.file_names import snapshot_path
from viewlake.functions.json_text import object_fingerprint
from viewlake.functions.times import STAMP_ZONE, run_stamp
from viewlake.operators.joins import join_payloads, union_all
from viewlake.operators.sequence import Ordering, with_last_known, with_running_totals
from viewlake.schemas import RUN_KEY
from viewlake.session import run_in_parallel, materialize, repartition_for_parsing
from viewlake.sources.bronze import Bronze
from viewlake.sources.tables import Table

STATE_KEY = ["feed", "media_id"]
POLL_KEY = [*STATE_KEY, "run_at"]


def _build_poll_timeline(
    polls: DataFrame, state: DataFrame
) -> tuple[DataFrame, Ordering]:
    """Union polls with saved state and return the result with its per-media ordering.

    State rows are ordered by their last change; those with no timestamp sort before all polls.
    """
    saved_state = state.withColumnRenamed("changed_at", "run_at")
    timeline = union_all([polls.withColumn("is_poll", lit(True)), saved_state])
    return timeline, Ordering.by_hour(STATE_KEY, "run_at", "is_poll")


def fingerprint_polls(responses: DataFrame) -> DataFrame:
    """Return distinct polls with their payload's `fingerprint`, null for failed requests."""
    request_label = concat_ws(" ", *POLL_KEY)
    fingerprint = when(col("status") == 200, object_fingerprint("body", request_label))
    polls = repartition_for_parsing(responses, "body").select(
        *POLL_KEY, "account_id", fingerprint.alias("fingerprint")
    )
    return polls.distinct()


def initial_state(payloads: DataFrame) -> DataFrame:
    """Build ingestion state from externally saved rows of `feed`, `media_id` and `payload`."""
    return repartition_for_parsing(payloads, "payload").select(
        *STATE_KEY,
        lit(0).cast("bigint").alias("changes"),
        lit(None).cast("timestamp").alias("changed_at"),
        object_fingerprint("payload", concat_ws(" ", *STATE_KEY)).alias("fingerprint"),
        "payload",
    )


def with_stored_fingerprint(polls: DataFrame, state: DataFrame) -> DataFrame:
    """Add `stored_fingerprint`, the fingerprint of the payload stored at the time of each poll.

    Only polls whose `saved` column is true replace the stored payload.
    """
    timeline = _build_poll_timeline(
        polls.selectExpr("*", "if(saved, fingerprint, NULL) AS stored"),
        state.selectExpr(*STATE_KEY, "changed_at", "fingerprint AS stored"),
    )
    polls_with_stored = with_last_known(*timeline, "stored").filter("is_poll")
    return polls_with_stored.selectExpr(
        *polls.columns, "stored_before AS stored_fingerprint"
    )


def filter_changed_polls(polls: DataFrame, state: DataFrame) -> DataFrame:
    """Filter fingerprinted polls to those that differ from the payload stored at poll time."""
    polls_with_stored = with_stored_fingerprint(polls, state)
    return polls_with_stored.filter("NOT (fingerprint <=> stored_fingerprint)").drop(
        "stored_fingerprint"
    )


def with_change_numbers(changed_polls: DataFrame, state: DataFrame) -> DataFrame:
    """Add `change_no`, a sequence number per feed and media that continues from the saved count."""
    timeline = _build_poll_timeline(
        changed_polls.withColumn("changes", lit(1)),
        state.select(*STATE_KEY, "changed_at", "changes"),
    )
    polls_with_totals = with_running_totals(*timeline, "changes").filter("is_poll")
    return polls_with_totals.selectExpr(
        *changed_polls.columns, "changes_before + 1 AS change_no"
    )


def join_response_bodies(polls: DataFrame, responses: DataFrame) -> DataFrame:
    """Build snapshots from polls, with the body as `content` and `run_at` as `landed_at`."""
    bodies = responses.select(*POLL_KEY, col("body").alias("content"))
    changed_polls = materialize(polls, "changed-polls")
    return join_payloads(changed_polls, bodies, POLL_KEY).withColumnRenamed(
        "run_at", "landed_at"
    )


def land_snapshots(
    snapshots: DataFrame, bronze: Bronze, feeds: Sequence[str], zone: str = STAMP_ZONE
) -> DataFrame:
    """Write snapshots to their feed's folder, named by media and run timestamp, and return them."""

    def land_feed(feed: str) -> DataFrame:
        path = snapshot_path(feed, "media_id", run_stamp("landed_at", zone))
        files = snapshots.filter(col("feed") == feed).withColumn("file_path", path)
        return bronze.land(feed, files)

    return union_all(
        run_in_parallel(bronze.spark, *(partial(land_feed, feed) for feed in feeds))
    )


def next_state(snapshots: DataFrame, state: DataFrame) -> DataFrame:
    """Compute updated state rows for the media in `snapshots`, which come from successful runs.

    A late-arriving run increments the change count but doesn't overwrite a newer payload.
    """
    updates = snapshots.selectExpr(
        *STATE_KEY,
        "1L AS changes",
        "landed_at AS changed_at",
        "fingerprint",
        "content AS payload",
    )
    affected_state = state.join(snapshots.select(*STATE_KEY), STATE_KEY, "left_semi")
    latest = max_by(
        struct("changed_at", "fingerprint", "payload"), struct("changed_at")
    )
    return (
        updates.unionByName(affected_state, allowMissingColumns=True)
        .groupBy(*STATE_KEY)
        .agg(F.sum("changes").alias("changes"), latest.alias("newest"))
        .select(*STATE_KEY, "changes", "newest.*")
    )


def advance_snapshot_state(responses: DataFrame, state: Table) -> None:
    """Upsert saved state from responses without writing snapshots to bronze.

    Used to rebuild lost state from recorded responses. Feeds are handled independently here: a
    failed request invalidates only that feed for that run.
    """
    saved_state = state.read(missing_ok=True)
    polls = materialize(fingerprint_polls(responses), "polls")
    failed_feeds = (
        polls.filter("fingerprint IS NULL").select(*RUN_KEY, "feed").distinct()
    )
    valid_polls = polls.join(
        materialize(failed_feeds, "failed-feeds"), [*RUN_KEY, "feed"], "left_anti"
    )
    changed_polls = filter_changed_polls(
        valid_polls.withColumn("saved", lit(True)), saved_state
    )
    state.upsert(
        next_state(join_response_bodies(changed_polls, responses), saved_state)
    )
