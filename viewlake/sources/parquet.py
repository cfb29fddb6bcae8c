"""Helpers for plain Parquet folders, such as date-partitioned history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Overwrite the partitions present in `df`, leaving all other partitions untouched.

    Rebalancing writes one file per small partition and splits large ones across tasks.
    """
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def union_part_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files or folders as one table, merging schemas and keeping duplicates."""
    return spark.read.option("mergeSchema", True).parquet(*paths)


def list_data_files(
    spark: SparkSession, folders: Sequence[str], glob: str = "*"
) -> DataFrame:
    """Recursively list files as `file_path`, `size_bytes` and `modified_at`, reading no content."""
    return (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=glob)
        .load(list(folders))
        .selectExpr(
            "path AS file_path",
            "length AS size_bytes",
            "modificationTime AS modified_at",
        )
    )
