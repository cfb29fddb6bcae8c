"""Column profiles and file listings for stored silver and gold tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from viewlake.operators.joins import union_all
from viewlake.operators.profile import profile_table
from viewlake.reporting import logger
from viewlake.schemas import TableSpec
from viewlake.sources.parquet import list_data_files
from viewlake.sources.tables import Table

TABLE_FILES = TableSpec(
    "table_files",
    "table_name string, file_path string, size_bytes bigint, modified_at timestamp",
    key=("table_name",),
)


def _with_table_name(table: Table, df: DataFrame) -> DataFrame:
    return df.select(lit(table.spec.name).alias("table_name"), "*")


def list_table_files(tables: Sequence[Table]) -> DataFrame:
    """List the current Parquet data files of each table."""
    return union_all(
        _with_table_name(
            table, list_data_files(table.spark, table.folders(), "*.parquet")
        )
        for table in tables
    )


def profile_tables(tables: Sequence[Table]) -> DataFrame:
    """Return the data type, row count and non-null count for every column of each table."""
    return union_all(
        _with_table_name(table, profile_table(table.read())) for table in tables
    )


def validate_tables(tables: Sequence[Table], location: str) -> DataFrame:
    """Profile every column of the tables, and list their files in `table_files` at `location`."""
    profiles = profile_tables(tables)
    listing = Table(profiles.sparkSession, location, TABLE_FILES)
    listing.replace(list_table_files(tables))
    logger.info("data files are listed at %s", listing.path)
    return profiles
