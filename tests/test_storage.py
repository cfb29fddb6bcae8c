"""Tests for table storage, plain Parquet directories and the shared work directory."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.helpers import make_arrow_table, read_visible_files, make_df, rows
from viewlake.schemas import TableSpec
from viewlake.session import CHECKPOINT_SETTING, run_in_parallel, work_folder
from viewlake.sources import json_files, parquet, versions
from viewlake.sources.tables import Table
from viewlake.sources.versions import CommitLog, MissingTableError, VersionedTable

SPEC = TableSpec(
    "things", "key string, part int", key=("key",), tombstone="part IS NULL"
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), SPEC)


@pytest.fixture
def things(spark):
    return lambda *records: make_df(spark, SPEC.schema, records)


def test_read_missing_table_raises_unless_missing_ok(table):
    with pytest.raises(MissingTableError, match="things"):
        table.read()
    assert rows(table.read(missing_ok=True)) == []


def test_corrupt_table_is_not_treated_as_missing(table, things):
    table.replace(things(("a", 1)))
    for path in Path(table.path).rglob("*.parquet"):
        # Deliberately corrupted for the test.
        path.write_text("not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read(missing_ok=True).collect()


def test_replace_rejects_schema_mismatch(table, things):
    with pytest.raises(ValueError, match="part"):
        table.replace(things(("a", 1)).withColumn("part", lit("1")))
    assert not table.exists()


def test_replace_drops_old_rows_tombstones_and_extra_columns(tmp_path, table, things):
    table.replace(things(("a", 1), ("b", 1)))
    table.upsert(things(("b", 2), ("c", None)))
    table.replace(
        table.read(tombstones=True).filter("key != 'a'").withColumn("note", lit(1))
    )
    assert pq.read_table(table.path).to_pylist() == [{"key": "b", "part": 2}]
    assert all(path.startswith("things/part-") for path in read_visible_files(tmp_path))


def test_reads_and_upserts_externally_written_table(table, things):
    pq.write_to_dataset(make_arrow_table(SPEC.schema, [("a", 1), ("b", 1)]), table.path)
    table.upsert(things(("b", 2)))
    assert rows(table.read()) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("write", [Table.replace, Table.upsert])
def test_interrupted_overwrite_loses_no_data(table, things, monkeypatch, write):
    def interrupted_publish(self, staged):
        things(("half", 1)).write.mode("overwrite").parquet(self.path)
        raise InterruptedError

    table.replace(things(("old", 1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", interrupted_publish)
        table.replace(things(("a", 1), ("b", 1)))
    write(table, table.read().withColumn("part", lit(2)))
    table.compact()
    assert (
        rows(table.spark.read.parquet(table.path))
        == rows(table.read())
        == [("a", 2), ("b", 2)]
    )


def test_replace_supersedes_old_version_without_breaking_readers(
    spark, tmp_path, things
):
    table = VersionedTable(spark, str(tmp_path), SPEC)
    table.replace(things(("a", 1)))
    table.upsert(things(("b", 1)))
    old_df = table.read()
    old_folders = table.folders()
    table.replace(things(("c", 1)))
    assert (
        rows(table.read()) == rows(spark.read.parquet(*table.folders())) == [("c", 1)]
    )
    assert rows(old_df) == [("a", 1), ("b", 1)]
    assert table.superseded() == old_folders


def test_upsert_replaces_all_rows_per_key_and_writes_only_changes(spark, table, things):
    table.replace(things(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)))
    table.upsert(things(("a", 7), ("a", 8), (None, 2), ("d", 1)))
    table.upsert(things(("a", 9), ("b", None)))
    assert rows(table.read()) == [(None, 2), ("a", 9), ("c", 1), ("d", 1)]
    assert ("b", None) in rows(table.read(tombstones=True))
    assert spark.read.parquet(table.folders()[-1]).count() == 2


def test_upserts_are_compacted_at_folder_limit(table, things, monkeypatch):
    monkeypatch.setattr(versions, "MAX_FOLDERS", 2)
    table.upsert(things(("gone", None)))
    for part in range(4):
        table.upsert(things(("a", part), (f"k{part}", part)))
        assert len(table.folders()) <= 3
    assert rows(table.read()) == [("a", 3), ("k0", 0), ("k1", 1), ("k2", 2), ("k3", 3)]
    assert ("gone", None) in rows(table.read(tombstones=True))


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, things, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), SPEC)
    monkeypatch.setattr(versions, "MAX_FOLDERS", 2)
    table.replace(spark.range(20_000).selectExpr("string(id) AS key", "0 AS part"))
    (base_folder,) = table.folders()
    for change in [("1", None), ("2", 1), ("2", 2), ("3", 3)]:
        table.upsert(things(change))
    assert table.folders()[0] == base_folder and len(table.folders()) == 3
    assert len(table.superseded()) == 4

    expected = rows(table.read())
    assert len(expected) == 20_000 and [row for row in expected if row[1]] == [
        ("2", 2),
        ("3", 3),
    ]
    table.compact()
    assert len(table.folders()) == 1 and rows(table.read()) == expected


@pytest.mark.parametrize("write", [Table.replace, Table.upsert])
def test_failed_write_preserves_previous_data(spark, table, things, write):
    table.replace(things(("a", 1)))
    with pytest.raises(PySparkException):
        write(
            table, spark.range(4).selectExpr("'a' AS key", "int(1 / (id - 3)) AS part")
        )
    assert rows(table.read()) == [("a", 1)]
    write(table, things(("a", 2)))
    assert rows(table.read()) == [("a", 2)]


def test_tables_sharing_a_log_commit_atomically(spark, tmp_path, things):
    log = CommitLog(spark, str(tmp_path))
    tables = [VersionedTable(spark, str(tmp_path / name), SPEC, log) for name in "ab"]
    with pytest.raises(InterruptedError), log.commit():
        tables[0].upsert(things(("lost", 1)))
        raise InterruptedError
    with log.commit():
        for table in tables:
            table.upsert(things(("kept", 1)))
            assert not table.exists()
    assert [rows(table.read()) for table in tables] == [[("kept", 1)]] * 2


def test_overwrite_partitions_preserves_other_partitions(spark, tmp_path, things):
    parquet.overwrite_partitions(
        things(("a", 1), ("b", 2), ("c", 2)), str(tmp_path), "part"
    )
    original_files = read_visible_files(tmp_path / "part=1")
    parquet.overwrite_partitions(things(("d", 2)), str(tmp_path), "part")
    assert rows(spark.read.parquet(str(tmp_path))) == [("a", 1), ("d", 2)]
    assert read_visible_files(tmp_path / "part=1") == original_files


def test_unions_part_files_by_column_name(spark, tmp_path, things):
    paths = [str(tmp_path / name) for name in ("narrow", "reversed")]
    things(("a", 1), ("a", 1)).drop("part").write.parquet(paths[0])
    things(("b", 2)).select("part", "key").write.parquet(paths[1])
    for ordered_paths in (paths, paths[::-1]):
        union_df = parquet.union_part_files(spark, ordered_paths)
        assert rows(union_df, "key", "part") == [("a", None), ("a", None), ("b", 2)]
    total_size_df = parquet.list_data_files(spark, paths, "*.parquet").agg(
        F.sum("size_bytes")
    )
    assert rows(total_size_df) == [
        (sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")),)
    ]


def test_task_failure_during_json_write_preserves_existing_file(tmp_path):
    def failing_batches():
        yield pa.record_batch({"file_path": ["a.json"], "piece": [b",2"]})
        raise InterruptedError

    (tmp_path / "a.json").write_text("[1]")
    layout = json_files._FileLayout(b"[", b",", b"]")
    with pytest.raises(InterruptedError):
        list(json_files._write_partition(tmp_path.as_uri(), layout, failing_batches()))
    assert read_visible_files(tmp_path) == {"a.json": b"[1]"}


def test_large_json_array_is_written_in_order_and_named_by_size(spark, tmp_path):
    elements_df = spark.range(25_000).selectExpr(
        "id", "'a/#.json' AS file_path", "string(id) content"
    )
    json_files.write_json_arrays(
        elements_df.repartition(3), str(tmp_path), ["id"], size_marker="#"
    )
    assert json.loads((tmp_path / "a/25000.json").read_text()) == list(range(25_000))


def test_write_json_files_rejects_path_traversal(spark, tmp_path):
    files_df = make_df(
        spark, "file_path string, content string", [("../outside.json", "{}")]
    )
    with pytest.raises(PySparkException, match="outside"):
        json_files.write_json_files(files_df, str(tmp_path / "root"))
    assert read_visible_files(tmp_path) == {}


def test_work_folder_uses_checkpoint_dir_and_requires_it_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: "hdfs:///shared/"}, sparkContext=cluster_context
    )
    assert work_folder(session, "job").startswith("hdfs:///shared/viewlake/job-")
    assert work_folder(session, "job") != work_folder(session, "job")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        work_folder(SimpleNamespace(conf={}, sparkContext=cluster_context), "job")


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(3).count, lambda: 1 / 0)
