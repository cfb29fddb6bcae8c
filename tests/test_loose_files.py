"""Tests for reading large directory trees of raw files. Names and corrupt content are synthetic."""

import os

import pytest

from tests.helpers import make_df, rows
from tests.lakes import write_loose_files
from viewlake.schemas import CURVES, MEDIA
from viewlake.session import repartition_for_parsing
from viewlake.sources import json_files
from viewlake.sources.bronze import ARCHIVED_LOOSE_FILES, Bronze, read_bronze


def make_many_files(num_accounts):
    return [
        (f"account-{n % num_accounts}/raw-data/media/{n}.json", None, str(n))
        for n in range(1200)
    ]


def list_raw_input_files(df):
    return [path for path in df.inputFiles() if "/raw-data/" in path]


@pytest.mark.parametrize("accounts", [1, 1200])
def test_many_small_files_are_listed_and_read_in_few_tasks(spark, tmp_path, accounts):
    write_loose_files(tmp_path, source_files := make_many_files(accounts))
    files = read_bronze(spark, str(tmp_path), MEDIA)
    write_loose_files(tmp_path, [("account-0/raw-data/media/later.json", None, "{}")])
    assert list_raw_input_files(files) == []
    assert files.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert rows(files, "file_path", "content") == sorted(
        (path, text) for path, _, text in source_files
    )
    assert repartition_for_parsing(files, "content") is files
    assert read_bronze(spark, str(tmp_path), CURVES).isEmpty()


def test_task_based_reader_matches_native_spark_reader(spark, tmp_path, monkeypatch):
    root = tmp_path / "bronze + 100% é"
    visible_names = [
        "a+b c%20.json",
        "é[1]*",
        "deep/er/a",
        "_day=1/a",
        "a.gz",
        "archived",
    ]
    hidden_names = [".draft", "_SUCCESS", "_temporary/a", ".trash/a", "a._COPYING_"]
    included_dirs = ["", "old/account 1/", "old/state/", "old/a.parquet/"]
    excluded_dirs = [
        "state/",
        "landed/",
        "a.parquet/",
        "_old/",
        "old/.trash/",
        "raw-data/other/",
    ]
    paths = [
        f"{prefix}raw-data/media/{name}"
        for prefix in included_dirs + excluded_dirs
        for name in visible_names + hidden_names
    ]
    write_loose_files(
        root, [(path, None, f'"{path}"\r\n') for path in [*paths, "old/notes.json"]]
    )
    for name, content in {
        "empty": b"",
        "broken": b"\xff\0{",
        "long": b"1" * (9 << 20),
    }.items():
        (root / "raw-data/media" / name).write_bytes(content)
    os.utime(root / "raw-data/media/archived", ns=(0, 1_700_000_000_123_999_999))
    bronze = Bronze(spark, str(root))
    archived_df = bronze.loose_files(MEDIA).filter(
        "file_path = 'raw-data/media/archived'"
    )
    archived_keys = make_df(
        spark, ARCHIVED_LOOSE_FILES.schema, rows(archived_df, *ARCHIVED_LOOSE_FILES.key)
    )
    bronze.state_table(ARCHIVED_LOOSE_FILES).upsert(archived_keys)

    def read_as_binary():
        files = read_bronze(spark, str(root), MEDIA)
        return files.withColumn("content", files.content.cast("binary"))

    native_df = read_as_binary()
    monkeypatch.setattr(json_files, "_FEW_ENTRIES", 0)
    task_based_df = read_as_binary()
    assert list_raw_input_files(native_df) and not list_raw_input_files(task_based_df)
    assert task_based_df.dtypes == native_df.dtypes
    assert rows(task_based_df) == rows(native_df)
    assert task_based_df.count() == len(included_dirs) * len(visible_names) + 2


def test_selecting_metadata_does_not_open_files(spark, tmp_path):
    write_loose_files(tmp_path, source_files := make_many_files(3))
    files = read_bronze(spark, str(tmp_path), MEDIA)
    (tmp_path / source_files[0][0]).unlink()
    assert len(rows(files, "file_path", "landed_at")) == len(source_files)
    with pytest.raises(Exception, match="FileNotFoundError"):
        files.collect()


def test_reads_all_files_from_hadoop_only_filesystem(spark, tmp_path):
    write_loose_files(tmp_path, source_files := make_many_files(1))
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.loose.link./bronze", tmp_path.as_uri())
    files = read_bronze(spark, "viewfs://loose/bronze", MEDIA)
    assert rows(files, "file_path", "content") == sorted(
        (path, text) for path, _, text in source_files
    )
