"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from viewlake.ingestion import changes
from viewlake.layers import history, raw
from viewlake.operators import sequence
from viewlake.operators.components import with_group_minimum
from viewlake.plans import common, quality, reports
from viewlake.schemas import FEEDS, MEDIA, STATISTICS, VISITORS
from viewlake.session import materialize, repartition_for_parsing
from viewlake.sources.inputs import read_input


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (common.media_performance, 2),
        (common.audience, 1),
        (reports.media_performance_comparison, 1),
        (reports.top_visitors, 1),
        (reports.drop_off_points, 1),
        (reports.rewatch_hotspots, 1),
        (reports.media_play_spikes, 2),
        (reports.daily_active_visitors, 2),
        (reports.approx_frequent_values, 1),
        (quality.media_feed_coverage, 1),
        (quality.watch_time_reconciliation, 5),
    ],
)
def test_reports_run_in_jvm_with_expected_shuffle_count(
    spark, data_dir, capsys, query, shuffles
):
    plan = get_query_plan(query(spark, data_dir), capsys)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert plan.count(" Exchange ") == shuffles


def test_visitor_dedup_limits_rows_before_shuffle_and_prunes_columns(
    spark, data_dir, capsys
):
    reports.rf_segment_distribution(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert not re.search("visitor_identity|user_agent_details|created_at", read_schema)


@pytest.mark.parametrize("feed", FEEDS)
def test_files_are_validated_once_and_parsed_once(spark, data_dir, capsys, feed):
    files = common.read_feed_files(spark, data_dir, feed)
    parsed_df = (
        raw.scan_visitors(files)
        if feed == VISITORS
        else raw.scan_snapshots(files, feed)
    )
    # Exclude the FileScan node, which only repeats the filter above it.
    operators, _ = get_query_plan(parsed_df, capsys).split("FileScan")
    assert operators.count("from_json(") == 2


def test_only_changed_bodies_and_their_state_are_shuffled(
    spark, small_data_dir, capsys
):
    responses = read_input(spark, small_data_dir, "media_responses")
    state = changes.initial_state(read_input(spark, small_data_dir, "ingest_state"))
    bodies = changes.join_response_bodies(
        changes.fingerprint_polls(responses).limit(1), responses
    )
    for result in (bodies, changes.next_state(materialize(bodies, "landed"), state)):
        above_join, below_join = get_query_plan(result, capsys).split("LeftSemi")
        assert "Aggregate" in above_join and not re.search(
            "Aggregate| Exchange", below_join
        )


def test_backfill_pushes_down_snapshot_cutoff_filter(spark, data_dir, capsys):
    inputs = (common.history(spark, data_dir, feed) for feed in FEEDS[:2])
    as_of = date(2025, 6, 9)
    history.weekly_media_performance(*inputs, as_of, as_of).explain("formatted")
    pushed_filters = re.findall("PushedFilters: (.*)", capsys.readouterr().out)
    assert len(pushed_filters) == 2 and all(
        "LessThan(snapshot_ts,2025-06-09" in text for text in pushed_filters
    )


def test_repartition_precedes_parsing_and_skips_small_inputs(
    spark, small_data_dir, large_data_dir, capsys
):
    small_df = common.read_feed_files(spark, small_data_dir, MEDIA)
    assert repartition_for_parsing(small_df, "content") is small_df
    if spark.sparkContext.defaultParallelism > 1:
        large_df = common.read_feed_files(spark, large_data_dir, MEDIA)
        plan = get_query_plan(raw.scan_snapshots(large_df, MEDIA), capsys)
        assert "from_json" not in plan[plan.index("RoundRobinPartitioning") :]


@pytest.fixture
def hot_media(spark):
    """Yield snapshots for a single hot media ID, with AQE partition coalescing disabled."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield spark.range(20_000).selectExpr(
        "'hot' AS media_id",
        "timestampadd(SECOND, id * 25, TIMESTAMP_NTZ '2025-01-01 00:00:00') AS snapshot_ts",
        *(f"id DIV 2 AS {name}" for name in STATISTICS),
    )
    spark.conf.unset(conf_key)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df, ordering: sequence.with_previous(df, ordering, "play_count"),
        lambda df, ordering: sequence.with_last_known(df, ordering, "play_count"),
        lambda df, ordering: history.media_versions(df),
        lambda df, ordering: with_group_minimum(
            df.hint("merge"), "media_id", "play_count"
        ),
    ],
    ids=["previous", "last known", "versions", "group minimum"],
)
def test_hot_key_is_distributed_across_partitions(hot_media, operator):
    result = operator(hot_media, sequence.Ordering.by_hour(["media_id"], "snapshot_ts"))
    partition_ids = result.withColumn("task", spark_partition_id()).toPandas().task
    assert partition_ids.value_counts(normalize=True).max() < 0.25
