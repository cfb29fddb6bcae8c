"""Publish the five silver and gold tables as plain Parquet for dashboards and other consumers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from viewlake.functions.metrics import total
from viewlake.layers.gold import lake_tables
from viewlake.operators.joins import union_all
from viewlake.reporting import building
from viewlake.session import run_in_parallel
from viewlake.sources.tables import Table


def publish_tables(
    spark: SparkSession, silver: str, gold: str, target: str | None = None
) -> None:
    """Overwrite `<target>/<table name>/` with each table's current rows, including merged changes.

    Without a target, the tables are compacted in place. A missing table raises
    `MissingTableError` before anything is written; a failed write raises `TableBuildError`.
    """

    def publish(table: Table, df: DataFrame) -> None:
        with building(table.spec.name):
            if target is None:
                table.compact()
            else:
                Table(spark, target, table.spec).replace(df)

    tasks = [
        partial(publish, table, table.read())
        for table in lake_tables(spark, silver, gold)
    ]
    run_in_parallel(spark, *tasks)


def describe_published(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the five published tables, reading them as plain Parquet.

    Returns each table's row count, distinct key count, total plays or views, and column names.
    """

    def describe(table: Table) -> DataFrame:
        df = spark.read.parquet(table.path)
        return df.agg(
            lit(table.spec.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(*table.spec.key).alias("distinct_keys"),
            total("engagement_count" if table.spec.position else "play_count").alias(
                "total"
            ),
            lit(df.columns).alias("column_names"),
        )

    return union_all(map(describe, lake_tables(spark, location, location)))
