"""Tests for data lake maintenance jobs. The emails and malformed files are synthetic."""

import json
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.helpers import parse_timestamp, read_visible_files, make_df, rows
from tests.lakes import (
    media_files,
    make_visitor_pages,
    make_snapshot_file,
    make_visitor_source,
    write_loose_files,
)
from tests.odd_data import write_tables
from viewlake import cli
from viewlake.ingestion.job import bootstrap_state, ingest
from viewlake.ingestion.resync import UNSYNCED_ACCOUNTS, resync_visitors
from viewlake.layers import workflow
from viewlake.layers.archive import archive_files
from viewlake.layers.erasure import erase_visitors
from viewlake.layers.export import export_bronze
from viewlake.layers.publish import publish_tables
from viewlake.quality.lake import inspect_lake
from viewlake.quality.versions import diff_versions
from viewlake.schemas import CURVES, FACT_MEDIA, MEDIA, VISITORS
from viewlake.sources.bronze import Bronze, read_bronze
from viewlake.sources.responses import RecordedSource
from viewlake.sources.tables import Table

NOW = parse_timestamp("2025-11-05 12:00")


def make_visitor_file(path, landed_at, *records):
    return (path, parse_timestamp(landed_at), json.dumps(records, indent=1))


def test_diff_rejects_duplicate_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path), FACT_MEDIA)
    table.replace(make_df(spark, FACT_MEDIA.schema, [{"media_id": "a"}] * 2))
    with pytest.raises(ValueError, match="fact_media .* repeats"):
        diff_versions([table], [table])


def test_quality_gate_blocks_failed_run_until_next_success(spark, tmp_path):
    layer_args = [
        f"--{name}={tmp_path / name}" for name in ("bronze", "silver", "gold")
    ]
    media_table = Table(spark, str(tmp_path / "silver"), FACT_MEDIA)

    def run_workflow(day, media_id, status):
        (tmp_path / day).mkdir()
        tables = {
            "media_responses": [(media_id, MEDIA, 1, parse_timestamp(day), 200, "{}")],
            "visitor_pages": [(1, parse_timestamp(day), 1, status, "[]")],
        }
        cli.main(
            [
                "workflow",
                "--gate",
                "--data",
                write_tables(tmp_path / day, tables),
                *layer_args,
            ]
        )

    with pytest.raises(SystemExit, match='"status":401,"page":1'):
        run_workflow("2025-11-01", "held", 401)
    assert media_table.read().isEmpty()
    run_workflow("2025-11-02", "new", 200)
    assert rows(media_table.read(), "media_id") == [("held",), ("new",)]
    run_log_df = spark.read.parquet(str(tmp_path / "gold/run_log"))
    assert rows(run_log_df, "files_released", "files_held") == [(0, 1), (2, 0)]


def test_resync_ingests_missing_and_stale_records_once(spark, tmp_path):
    first_run = parse_timestamp("2025-11-01")
    second_run = parse_timestamp("2025-11-02")
    updated_record = '{"visitor_key": "c", "play_count": 2, "extra": 1e400}'
    pages = [
        *make_visitor_pages(1, first_run, "dc", "b"),
        *make_visitor_pages(2, first_run, None),
    ]
    pages += [(1, second_run, 1, 200, f'[{{"visitor_key": "d"}}, {updated_record}]')]
    pages += make_visitor_pages(1, second_run, "", "ba", "")[1:]
    bronze = Bronze(spark, str(tmp_path))
    source = make_visitor_source(spark, pages)
    bootstrap_state(
        bronze, cursors=make_df(spark, "visitor_cursors", [(1, "b", first_run, None)])
    )
    ingest(source, bronze, [VISITORS], page_size=2)
    original_cursors = rows(bronze.cursors.read())

    for statuses in (["missing", "missing", "stale", "current"], ["current"] * 4):
        comparison_df = resync_visitors(source, bronze, page_size=2)
        assert rows(comparison_df, "visitor_key", "status") == list(
            zip("abcd", statuses)
        )
    landed_df = bronze.landed(VISITORS).where("file_path LIKE '%resync_batch_3.json'")
    assert rows(landed_df, "first_record", "content") == [
        (0, f"[{updated_record}]"),
        (1, '[{"visitor_key": "b"},{"visitor_key": "a"}]'),
    ]
    assert rows(bronze.cursors.read()) == original_cursors
    assert rows(bronze.state_table(UNSYNCED_ACCOUNTS).read()) == [(2,)]


def test_restores_archived_files_from_all_storage_formats(spark, tmp_path, monkeypatch):
    root = tmp_path / "bronze"
    archive_dir = str(tmp_path / "archive")
    write_loose_files(root, [make_snapshot_file(MEDIA, "a", 1, {"form": "loose"})])
    packed_files = [
        make_snapshot_file(MEDIA, "a", day, text) for day, text in [(2, ""), (9, "{}")]
    ]
    write_tables(root, {"media_files": packed_files})
    responses_df = make_df(
        spark,
        "media_responses",
        [("a", MEDIA, 1, parse_timestamp("2025-10-03"), 200, "{ }")],
    )
    ingest(RecordedSource(responses_df, None), Bronze(spark, str(root)), [MEDIA])
    original_files = dict(
        rows(read_bronze(spark, str(root), MEDIA), "file_path", "content")
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", raise_interrupted)
        archive_files(spark, str(root), archive_dir, parse_timestamp("2999-01-01"))
    archive_files(spark, str(root), archive_dir, parse_timestamp("2999-01-01"))
    assert rows(read_bronze(spark, str(root), MEDIA), "content") == [
        (original_files.pop(packed_files[1][0]),)
    ]
    assert read_bronze(spark, archive_dir, MEDIA).count() == 3
    export_bronze(spark, archive_dir, str(tmp_path / "restored"), [MEDIA])
    assert read_visible_files(tmp_path / "restored") == {
        p: text.encode() for p, text in original_files.items()
    }


def test_erasure_removes_visitor_from_all_layers(spark, tmp_path):
    erased_json = (
        '{"visitor_key": "gone", "visitor_identity": {"email": "gone@example.com"}}'
    )
    retained_json = (
        '{ "visitor_key": "stays", "note": "} \\" {", "size": 1e400, "tags": [{}] }'
    )
    root = tmp_path / "bronze"
    lake_dir = str(tmp_path / "lake")
    loose_files = {
        "both": f"[{erased_json},\n {retained_json}]",
        "clean": f"[ {retained_json} ]",
        "broken": "[{",
    }
    write_loose_files(
        root,
        [
            (f"raw-data/visitors/{name}", None, text)
            for name, text in loose_files.items()
        ],
    )
    record = {"visitor_key": "gone", "batch_id": 1, "batch_ts": NOW, "record_no": 0}
    write_tables(
        root,
        {
            "visitor_files": [("p", NOW, f"[{erased_json}]")],
            "visitor_records": [record],
        },
    )
    source = make_visitor_source(
        spark, [(1, NOW, 1, 200, f"[{retained_json}, {erased_json}]")]
    )
    workflow.ingest_and_update(
        source, Bronze(spark, str(root)), lake_dir, lake_dir, NOW
    )
    late_source = make_visitor_source(spark, [(1, NOW, 2, 200, f"[{erased_json}]")])
    ingest(late_source, Bronze(spark, str(root)), [VISITORS])

    keys_df = make_df(
        spark, "visitor_key string", [("gone",), ("gone",), (None,), ("GONE",)]
    )
    for expected_erased in (6, 0):
        report_df = erase_visitors(spark, str(root), lake_dir, lake_dir, keys_df)
        assert rows(report_df.agg({"erased": "sum"})) == [(expected_erased,)]
        assert rows(report_df.where("erased IS NULL"), "file_path") == [
            ("raw-data/visitors/broken",)
        ]
    contents = [
        text for (text,) in rows(read_bronze(spark, str(root), VISITORS), "content")
    ]
    assert contents == sorted(
        ["[]", "[{", f"[ {retained_json} ]", f"[{retained_json}]", f"[{retained_json}]"]
    )
    for path, data in read_visible_files(tmp_path).items():
        file_content = (
            pq.read_table(tmp_path / path).to_pylist()
            if path.endswith(".parquet")
            else data
        )
        assert "gone" not in str(file_content), path
