"""Streaming change detection: land a polled payload only when it differs from the previous one."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from viewlake.functions.times import STAMP_ZONE
from viewlake.ingestion import changes
from viewlake.schemas import SNAPSHOT_FEEDS, TableSpec
from viewlake.session import run_in_parallel, materialize
from viewlake.sources.bronze import Bronze
from viewlake.streaming.runner import StreamingJob, start

FAILED_RESPONSES = TableSpec(
    "failed_responses",
    "feed string, media_id string, run_at timestamp, account_id bigint, status int, body string",
    key=tuple(changes.POLL_KEY),
)


def land_changes(
    responses: DataFrame,
    bronze: str,
    checkpoint: str,
    every: str | None = None,
    zone: str = STAMP_ZONE,
) -> StreamingJob:
    """Append the changed payloads in a stream of responses to bronze, numbered by `change_no`.

    Batches must arrive in `run_at` order; rows within a batch may be unordered. Failed responses
    are quarantined in the state table `failed_responses` and don't block other rows.

    The latest payloads are stored in bronze's own state, so this job and batch ingestion can resume
    from each other. Data and state are committed atomically, so a replayed batch lands nothing.
    """
    bronze_layer = Bronze(responses.sparkSession, bronze)

    def land_batch(batch_df: DataFrame) -> None:
        polls = materialize(changes.fingerprint_polls(batch_df), "polls")
        with bronze_layer.log.commit():
            run_in_parallel(
                bronze_layer.spark,
                partial(_land_changed_payloads, polls, batch_df, bronze_layer, zone),
                partial(_quarantine_failed_responses, polls, batch_df, bronze_layer),
            )

    return start(responses, land_batch, checkpoint, every)


def _land_changed_payloads(
    polls: DataFrame, responses: DataFrame, bronze: Bronze, zone: str
) -> None:
    polled_keys_df = polls.select(*changes.STATE_KEY).distinct()
    stored_df = bronze.payloads.read(missing_ok=True).join(
        polled_keys_df, changes.STATE_KEY, "left_semi"
    )
    # Only polls after a media's last change pass the filter, so its stored payload is never needed.
    state_df = materialize(stored_df.drop("payload"), "state")
    new_polls_df = (
        polls.filter("fingerprint IS NOT NULL")
        .join(
            state_df.select(*changes.STATE_KEY, "changed_at"), changes.STATE_KEY, "left"
        )
        .filter("changed_at IS NULL OR run_at > changed_at")
        .select(*polls.columns, lit(True).alias("saved"))
    )
    changed_df = changes.with_change_numbers(
        changes.filter_changed_polls(new_polls_df, state_df), state_df
    )
    snapshots_df = changes.join_response_bodies(changed_df, responses)
    landed_df = changes.land_snapshots(snapshots_df, bronze, SNAPSHOT_FEEDS, zone)
    bronze.payloads.upsert(changes.next_state(landed_df, state_df))


def _quarantine_failed_responses(
    polls: DataFrame, responses: DataFrame, bronze: Bronze
) -> None:
    failed_polls_df = polls.filter("fingerprint IS NULL")
    quarantine_df = responses.dropDuplicates(changes.POLL_KEY).join(
        failed_polls_df, changes.POLL_KEY, "left_semi"
    )
    bronze.state_table(FAILED_RESPONSES).upsert(quarantine_df)
