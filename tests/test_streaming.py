"""Tests that streaming output is independent of batching, arrival order, crashes and restarts."""

from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    parse_timestamp,
    make_df,
    rows,
)
from tests.odd_data import generate_edge_case_tables
from viewlake.ingestion.job import bootstrap_state
from viewlake.layers import raw
from viewlake.plans.common import HISTORY_CLOCK
from viewlake.plans.definitions import load_sql
from viewlake.quality.files import union_feeds
from viewlake.schemas import (
    FACT_AUDIENCE_INSIGHTS,
    FACT_MEDIA,
    FACT_MEDIA_PERFORMANCE,
    MEDIA,
    SNAPSHOT_FEEDS,
)
from viewlake.sources.bronze import Bronze
from viewlake.sources.inputs import read_input, stream_input
from viewlake.sources.tables import Table
from viewlake.streaming import changes, current, hourly, runner


def shuffled_halves(records):
    records = Random(1).sample(records, len(records))
    return records[::2], records[1::2]


@pytest.fixture
def run_in_two_parts(spark, tmp_path, monkeypatch):
    """Run a streaming job on its input in two batches and return the output location.

    The first attempt at the second batch fails after writing but before checkpointing, so that
    batch is applied twice.
    """
    location = str(tmp_path / "tables")
    checkpoint = str(tmp_path / "checkpoint")

    def start_failing_query(stream, apply_batch, *options):
        def apply_and_crash(batch_df):
            apply_batch(batch_df)
            raise InterruptedError("stopped for the test")

        return runner.start(stream, apply_and_crash, *options)

    def run(job, *input_names, split=shuffled_halves):
        def run_job():
            streams = [stream_input(spark, str(tmp_path), name) for name in input_names]
            job(*streams, location, checkpoint).wait()

        def write_input_batch(index):
            for name in input_names:
                (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
                records = make_arrow_table(
                    name, split(generate_edge_case_tables()[name])[index]
                )
                pq.write_table(
                    records, tmp_path / f"{name}.parquet" / f"{index}.parquet"
                )

        write_input_batch(0)
        run_job()
        write_input_batch(1)
        with monkeypatch.context() as patch:
            for module in (changes, current, hourly):
                patch.setattr(module, "start", start_failing_query)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                run_job()
        run_job()
        return location

    return run


def test_media_table(spark, run_in_two_parts, odd_data_dir):
    location = run_in_two_parts(current.maintain_fact_media, "media_files")
    media_df = Table(spark, location, FACT_MEDIA).read()
    assert_matches_sql(media_df, load_sql("fact_media"), odd_data_dir)
    rejected_df = raw.get_rejected_files(
        read_input(spark, odd_data_dir, "media_files"), MEDIA
    )
    assert rows(raw.rejects_table(spark, location, MEDIA).read()) == rows(rejected_df)


def test_media_performance(spark, run_in_two_parts, odd_data_dir):
    def split_curves_first(records):
        """Split records so that all curves for media "c" arrive before any of its statistics."""
        target_records = [record for record in records if record["media_id"] == "c"]
        first, second = shuffled_halves(
            [record for record in records if record["media_id"] != "c"]
        )
        if "rewatch_data" in records[0]:
            return first + target_records, second
        return first, second + target_records

    inputs = "media_snapshots", "engagement_snapshots"
    location = run_in_two_parts(
        current.maintain_media_performance, *inputs, split=split_curves_first
    )
    performance_df = Table(spark, location, FACT_MEDIA_PERFORMANCE).read()
    assert_matches_sql(performance_df, load_sql("fact_media_performance"), odd_data_dir)


def test_audience(spark, run_in_two_parts, odd_data_dir):
    job = partial(current.maintain_audience_insights, now=HISTORY_CLOCK)
    audience_df = Table(
        spark, run_in_two_parts(job, "visitor_records"), FACT_AUDIENCE_INSIGHTS
    ).read()
    assert_matches_sql(audience_df, load_sql("fact_audience_insights"), odd_data_dir)


def test_hourly_activity(spark, run_in_two_parts, odd_data_dir):
    location = run_in_two_parts(hourly.maintain_hourly_activity, "visitor_records")
    activity_df = (
        Table(spark, location, hourly.HOURLY_ACTIVITY).read().drop("counted_at")
    )
    assert_matches_sql(activity_df, load_sql("stream_hourly_activity"), odd_data_dir)


def test_poll_health(spark, run_in_two_parts, odd_data_dir):
    location = run_in_two_parts(
        hourly.maintain_poll_health, "media_responses", "visitor_pages"
    )
    health_df = Table(spark, location, hourly.POLL_HEALTH).read().drop("counted_at")
    assert_matches_sql(health_df, load_sql("stream_poll_health"), odd_data_dir)


def test_change_detection(spark, run_in_two_parts, odd_data_dir, tmp_path):
    def split_by_time_with_duplicates(records):
        """Split by time; the second batch has the later responses and replays the earlier ones."""
        cutoff = sorted({record["run_at"] for record in records})[12]
        return [record for record in records if record["run_at"] <= cutoff], records

    bronze = Bronze(spark, str(tmp_path / "tables"))
    bootstrap_state(bronze, payloads=read_input(spark, odd_data_dir, "ingest_state"))
    run_in_two_parts(
        changes.land_changes, "media_responses", split=split_by_time_with_duplicates
    )

    landed_df = union_feeds(
        {feed: bronze.landed(feed) for feed in SNAPSHOT_FEEDS}
    ).selectExpr(
        "feed", "media_id", "landed_at AS run_at", "change_no", "content AS body"
    )
    assert_matches_sql(landed_df, load_sql("stream_changed_snapshots"), odd_data_dir)
    failed_df = bronze.state_table(changes.FAILED_RESPONSES).read()
    assert_matches_sql(failed_df, load_sql("failed_responses"), odd_data_dir)


def test_stream_rejects_gold_table_it_does_not_own(spark, tmp_path, odd_data_dir):
    table = Table(spark, str(tmp_path), FACT_MEDIA_PERFORMANCE)
    table.replace(make_df(spark, table.spec.schema, [{"media_id": "newer"}]))
    inputs = "media_snapshots", "engagement_snapshots"
    streams = [stream_input(spark, odd_data_dir, name) for name in inputs]
    with pytest.raises(ValueError, match="not built by the stream"):
        current.maintain_media_performance(
            *streams, table.location, str(tmp_path / "checkpoint")
        )
    assert rows(table.read(), "media_id") == [("newer",)]


def test_small_late_batch_rewrites_only_affected_hours(
    spark, run_in_two_parts, tmp_path
):
    def make_initial_and_late_batches(_):
        records = [
            {
                "last_active_at": f"2025-09-0{day}T{hour:02d}:00:00Z",
                "batch_ts": parse_timestamp("2025-09-01"),
            }
            for day in (1, 2)
            for hour in range(24)
        ]
        records_by_visitor = [
            [{**record, "visitor_key": key} for record in records] for key in "ab"
        ]
        return records_by_visitor[0], records_by_visitor[1][::4]

    job = hourly.maintain_hourly_activity
    split = make_initial_and_late_batches
    table = Table(
        spark,
        run_in_two_parts(job, "visitor_records", split=split),
        hourly.HOURLY_ACTIVITY,
    )
    assert [spark.read.parquet(folder).count() for folder in table.folders()] == [
        48,
        12,
        0,
    ]
    assert rows(table.read().groupBy("visitors").count()) == [(1, 36), (2, 12)]
    table.compact()
    runner.claim_table_ownership(table, str(tmp_path / "checkpoint"))
