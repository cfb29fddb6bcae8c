"""Tests for rebuilding and updating stored tables. The malformed files are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.helpers import (
    assert_matches_sql,
    parse_timestamp,
    read_visible_files,
    make_df,
    rows,
    count_scanned_rows,
)
from tests.lakes import (
    make_curve_files,
    media_files,
    make_snapshot_file,
    write_loose_files,
)
from tests.odd_data import generate_edge_case_tables, write_tables
from viewlake.layers import export, history, merge, raw
from viewlake.layers.silver import bronze_to_silver, rebuild_table, silver_table
from viewlake.plans.common import FILES_CLOCK
from viewlake.plans.definitions import load_sql
from viewlake.reporting import TableBuildError
from viewlake.schemas import CURVES, MEDIA, VISITOR_RECORD_SCHEMA, VISITORS
from viewlake.sources.bronze import read_bronze
from viewlake.sources.inputs import FILE_TABLES, read_input
from viewlake.sources.parquet import overwrite_partitions
from viewlake.sources.tables import Table


def test_builds_silver_from_json_directories(spark, tmp_path):
    visitors = json.dumps(
        [{"visitor_key": "é", "visitor_identity": {"org": None}}], indent=2
    )
    root = tmp_path / "bronze + more"
    write_loose_files(
        root / "restored/account 1",
        [
            make_snapshot_file(
                MEDIA, "a+b c", 1, json.dumps({"play_count": 1}, indent=2)
            ),
            make_snapshot_file(MEDIA, "a+b c", 2, '{"play_count": 2'),
            make_snapshot_file(MEDIA, "a+b c", 3, ""),
            ("raw-data/visitors/any name", None, visitors),
        ],
    )
    silver_dir = str(tmp_path / "silver")
    assert rows(bronze_to_silver(spark, str(root), silver_dir)) == [
        ("fact_media", 3, 2, 1, 1),
        ("fact_media_engagement", 0, 0, 0, 0),
        ("fact_visitors", 1, 0, 1, 1),
    ]
    media, visitors = (
        silver_table(spark, silver_dir, feed).read() for feed in (MEDIA, VISITORS)
    )
    assert rows(media, "media_id", "play_count") == [("a+b c", 1)]
    assert rows(visitors, "visitor_key", "org_name") == [("é", None)]
    assert rows(
        raw.rejects_table(spark, silver_dir, MEDIA).read(), "file_path", "reason"
    ) == [
        (
            f"restored/account 1/raw-data/media/media_a+b c_2025100{day}_000000.json",
            "bad_json",
        )
        for day in (2, 3)
    ]


def test_later_location_overrides_files_with_same_path(spark, tmp_path):
    (tmp_path / "old").mkdir()
    old_files = [
        make_snapshot_file(MEDIA, "a", 1, "old"),
        make_snapshot_file(MEDIA, "b", 1, "only"),
    ]
    old_dir = write_tables(tmp_path / "old", {FILE_TABLES[MEDIA]: old_files})
    write_loose_files(tmp_path / "new", [make_snapshot_file(MEDIA, "a", 1, "new")])
    files = read_bronze(spark, [old_dir, str(tmp_path / "new")], MEDIA)
    assert rows(files, "content") == [("new",), ("only",)]


def test_missing_bronze_location_fails_without_overwriting_silver(spark, tmp_path):
    with pytest.raises(TableBuildError, match="no bronze location"):
        bronze_to_silver(spark, str(tmp_path / "nowhere"), str(tmp_path))
    assert read_visible_files(tmp_path) == {}


def test_merge_replaces_entire_curves_and_tracks_empty_curves(spark, tmp_path):
    silver_dir = str(tmp_path)
    existing = [
        ("trimmed", 1, [3, 2, 1]),
        ("emptied", 1, [5]),
        ("empty", 5, []),
        ("newer", 5, [8]),
    ]
    table = rebuild_table(make_curve_files(spark, *existing), CURVES, silver_dir)
    incoming = [
        ("trimmed", 1, [9]),
        ("emptied", 3, []),
        ("empty", 4, [1]),
        ("newer", 4, [1, 1]),
    ]
    for curves in (incoming, incoming, [("emptied", 2, [6])]):
        merge.merge_files(make_curve_files(spark, *curves), CURVES, silver_dir)
        assert rows(table.read(), "media_id", "engagement_count") == [
            ("newer", 8),
            ("trimmed", 9),
        ]


def test_merged_curves_are_scanned_once(spark, tmp_path):
    table = rebuild_table(make_curve_files(spark, ("a", 1, [1])), CURVES, str(tmp_path))
    curves = make_curve_files(spark, *((media_id, 2, [1] * 1000) for media_id in "abc"))
    assert (
        count_scanned_rows(
            spark, lambda: merge.merge_files(curves, CURVES, str(tmp_path))
        )
        < 100
    )
    assert 3000 <= count_scanned_rows(spark, table.read().collect) < 3100


def test_merges_edge_case_curves_into_externally_written_table(spark, tmp_path):
    table = silver_table(spark, str(tmp_path), CURVES)
    snapshot_ts = parse_timestamp("2025-10-02")
    existing = [
        (media_id, snapshot_ts, 0, 7)
        for media_id in (None, "twice", "twice", "newer", "emptied")
    ]
    table.replace(make_df(spark, table.spec.schema, existing))
    curves = [
        ("twice", 2, [1, 2]),
        ("newer", 1, [1]),
        ("emptied", 3, None),
        ("new", 3, [None]),
    ]
    changed_df = merge.merge_files(
        make_curve_files(spark, *curves, *curves), CURVES, str(tmp_path)
    )
    assert changed_df.columns == [*table.read().columns, "action"]
    assert rows(changed_df, "media_id", "engagement_idx", "action") == [
        ("emptied", None, "updated"),
        ("new", 0, "inserted"),
        *(("twice", second, "updated") for second in (0, 0, 1, 1)),
    ]
    assert rows(table.read(), "media_id", "engagement_count") == [
        (None, 7),
        ("new", None),
        ("newer", 7),
        *(("twice", views) for views in (1, 1, 2, 2)),
    ]


def test_visitor_merge_is_idempotent_for_table_and_rejects(
    spark, tmp_path, odd_data_dir
):
    silver_dir = str(tmp_path)
    files = read_input(spark, odd_data_dir, "visitor_files")
    for action in ("inserted", "updated"):
        changed_df = merge.merge_files(files, VISITORS, silver_dir, FILES_CLOCK)
        assert set(rows(changed_df, "action")) == {(action,)}
    visitors = silver_table(spark, silver_dir, VISITORS).read()
    assert_matches_sql(visitors, load_sql("fact_visitors"), odd_data_dir)
    rejects = raw.rejects_table(spark, silver_dir, VISITORS).read()
    assert rows(rejects) == rows(raw.get_rejected_files(files, VISITORS)) != []


def test_first_media_snapshot_joins_previously_merged_curve(spark, tmp_path):
    def run_merge(media, curves):
        changed_df = merge.merge_media_performance(
            media, curves, str(tmp_path), str(tmp_path)
        )
        return rows(changed_df, "media_id", "play_count", "total_engagement_count")

    first = run_merge(
        media_files(spark, ("a", 2, 1)), make_curve_files(spark, ("b", 1, [4, 2]))
    )
    second = run_merge(
        media_files(spark, ("a", 1, 9), ("b", 2, 7)), make_curve_files(spark)
    )
    assert (first, second) == ([("a", 1, None)], [("b", 7, 6)])


def test_history_load_overwrites_only_affected_partitions(spark, tmp_path):
    location = str(tmp_path)
    existing = [
        ("a", parse_timestamp("2025-10-01"), 0, 1),
        ("a", parse_timestamp("2025-10-02"), 0, 2),
        ("b", parse_timestamp("2025-10-02")),
    ]
    history.store_history(make_df(spark, "media_snapshots", existing * 2), location)
    unaffected_partition = tmp_path / history.HISTORY_TABLE / "snapshot_date=2025-10-01"
    files_before = read_visible_files(unaffected_partition)
    for _ in range(2):
        loaded_dates = history.load_into_history(
            media_files(spark, ("a", 2, 20), ("c", 3, 30)), location
        )
        assert loaded_dates == [date(2025, 10, 2), date(2025, 10, 3)]
    assert history.load_into_history(media_files(spark), location) == []
    assert rows(history.read_history(spark, location), "media_id", "play_count") == [
        ("a", 1),
        ("a", 20),
        ("b", None),
        ("c", 30),
    ]
    assert read_visible_files(unaffected_partition) == files_before != {}


def test_history_load_recovers_from_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    def overwrite_partially_then_fail(df, path, column):
        overwrite_partitions(df.filter("media_id = 'new'"), path, column)
        raise InterruptedError

    location = str(tmp_path)
    files = media_files(spark, ("new", 2, 1))
    history.store_history(
        make_df(spark, "media_snapshots", [("old", parse_timestamp("2025-10-02"))]),
        location,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(history, "overwrite_partitions", overwrite_partially_then_fail)
        history.load_into_history(files, location)
    history.load_into_history(files, location)
    assert rows(history.read_history(spark, location), "media_id") == [
        ("new",),
        ("old",),
    ]


def test_rerunning_one_backfill_date_replaces_only_its_partition(spark, tmp_path):
    def backfill(play_count, *dates):
        snapshots = make_df(
            spark,
            "media_snapshots",
            [("a", parse_timestamp("2025-06-01"), 0, play_count)],
        )
        curves = make_df(spark, "engagement_snapshots", [])
        weekly_df = history.backfill_media_performance(
            snapshots, curves, str(tmp_path), *dates
        )
        return rows(weekly_df, "as_of", "play_count")

    first_date = date(2025, 6, 9)
    second_date = date(2025, 6, 16)
    assert backfill(1, first_date, second_date) == [(first_date, 1), (second_date, 1)]
    assert backfill(2, second_date) == [(first_date, 1), (second_date, 2)]


def test_exported_batches_preserve_all_records(spark, tmp_path, odd_data_dir):
    records = read_input(spark, odd_data_dir, "visitor_records")
    export.export_visitor_batches(records, str(tmp_path))
    exported_files = read_visible_files(tmp_path)

    batches = {}
    unique_records = {
        (r["batch_id"], r["record_no"]): r
        for r in generate_edge_case_tables()["visitor_records"]
    }
    for _, record in sorted(unique_records.items()):
        timestamp = f"{record['batch_ts']:%Y%m%d_%H%M%S}"
        fields = {
            k: v
            for k, v in record.items()
            if k not in ("batch_id", "batch_ts", "record_no")
        }
        batches.setdefault(timestamp, []).append(fields)
    assert {path: json.loads(content) for path, content in exported_files.items()} == {
        f"raw-data/visitors/visitors_{timestamp}_batch_{len(batch)}.json": batch
        for timestamp, batch in batches.items()
    }
    export_dir = str(tmp_path / "raw-data/visitors")
    assert spark.read.json(
        export_dir, VISITOR_RECORD_SCHEMA, multiLine=True
    ).count() == len(unique_records)

    export.export_visitor_batches(records.repartition(5), str(tmp_path))
    assert read_visible_files(tmp_path) == exported_files


@pytest.mark.parametrize(
    "content", ['[{},\n{"play_count": 1', "[{},\n{},\n", "[\n  {},\n  {}\n]"]
)
def test_reading_incomplete_export_fails(spark, tmp_path, content):
    write_loose_files(tmp_path, [("raw-data/visitors/cut.json", None, content)])
    with pytest.raises(Exception, match="cut.json is not a complete"):
        export.read_exported_batches(spark, str(tmp_path)).count()


def test_lists_only_requested_feed_directories(spark, tmp_path):
    write_loose_files(
        tmp_path / "a[1]",
        [make_snapshot_file(feed, "a", 1, {}) for feed in (MEDIA, CURVES)],
    )
    (input_file,) = read_bronze(spark, str(tmp_path), MEDIA).inputFiles()
    assert "/raw-data/media/" in input_file
