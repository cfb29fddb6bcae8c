"""Read-only inspection of a stored lake, from bronze files to gold tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    every,
    expr,
    format_string,
    inline,
    isnotnull,
    json_array_length,
    lit,
    struct,
    when,
)

from viewlake.functions.json_text import is_object, is_record_array
from viewlake.functions.metrics import total
from viewlake.layers.gold import lake_tables
from viewlake.operators.joins import union_all
from viewlake.operators.profile import preview_head, preview_tail
from viewlake.quality.files import check_curve_files, union_feeds
from viewlake.quality.tables import profile_tables, list_table_files
from viewlake.reporting import log_problem_rows
from viewlake.schemas import CURVES, FACT_MEDIA_PERFORMANCE, FEEDS, MEDIA, VISITORS
from viewlake.session import run_in_parallel, materialize, repartition_for_parsing
from viewlake.sources.bronze import read_bronze
from viewlake.sources.tables import Table

_PREVIEW_ROWS = 5


@dataclass(frozen=True)
class LakeReport:
    """Results of a lake inspection.

    `summary` has a `value` per `dataset` and `item`, plus a `row_key` for previews. `bad_files`
    lists unreadable or misaligned files, `data_files` lists the tables' files, and `columns` has
    column types and non-null counts. `previews` holds the first five full rows of each table, or
    the last five for the curve table.
    """

    summary: DataFrame
    bad_files: DataFrame
    data_files: DataFrame
    columns: DataFrame
    previews: dict[str, DataFrame]

    def details(self) -> dict[str, DataFrame]:
        """Return every DataFrame except the summary, keyed by name."""
        previews = {f"preview_{name}": df for name, df in self.previews.items()}
        file_listings = {"bad_files": self.bad_files, "data_files": self.data_files}
        return {**file_listings, "columns": self.columns, **previews}


def inspect_lake(
    spark: SparkSession, bronze: str | Sequence[str], silver: str, gold: str
) -> LakeReport:
    """Validate every bronze `.json` file (loose, packed or landed) and profile the five tables."""
    tables = lake_tables(spark, silver, gold)
    file_checks, profiles = run_in_parallel(
        spark,
        lambda: materialize(
            union_feeds({f: _check_feed_files(spark, bronze, f) for f in FEEDS}),
            "checks",
        ),
        lambda: materialize(profile_tables(tables), "profiles"),
    )
    problem = when(~col("readable"), "unreadable").when(~col("aligned"), "misaligned")
    bad_files = file_checks.select(
        "feed", "file_path", problem.alias("problem")
    ).dropna()
    log_problem_rows(bad_files, "bad bronze files", "bad_files in the report")

    performance = Table(spark, gold, FACT_MEDIA_PERFORMANCE).read()
    previews = {table.spec.name: _preview_table(table, performance) for table in tables}
    table_counts = profiles.groupBy(col("table_name").alias("dataset")).agg(
        F.max("row_count").alias("rows"),
        expr("sum(row_count - non_null_count) AS nulls"),
    )
    items = [
        _count_files(file_checks),
        table_counts.unpivot("dataset", None, "item", "value"),
    ]
    items += [_unpivot_preview(table, previews[table.spec.name]) for table in tables]
    summary = union_all(items).select("dataset", "item", "row_key", "value")
    return LakeReport(summary, bad_files, list_table_files(tables), profiles, previews)


def _check_feed_files(
    spark: SparkSession, bronze: str | Sequence[str], feed: str
) -> DataFrame:
    """Return a row per file with `readable`, plus `aligned` (curves) or `records` (visitors)."""
    files = read_bronze(spark, bronze, feed).filter(col("file_path").endswith(".json"))
    if feed == CURVES:
        return check_curve_files(files).select("file_path", "readable", "aligned")
    if feed == MEDIA:
        return repartition_for_parsing(files, "content").select(
            "file_path", is_object("content").alias("readable")
        )
    record_count = when(is_record_array("content"), json_array_length("content"))
    return (
        repartition_for_parsing(files, "content")
        .select("file_path", record_count.alias("records"))
        .groupBy("file_path")
        .agg(
            every(isnotnull("records")).alias("readable"),
            F.sum("records").alias("records"),
        )
    )


def _count_files(file_checks: DataFrame) -> DataFrame:
    """Compute the summary counts for every feed in one scan, including feeds with no files."""

    def sum_metric(feed: str, name: str, sql_expr: str) -> Column:
        value = total(when(col("feed") == feed, expr(sql_expr).cast("bigint"))).alias(
            "value"
        )
        return struct(lit(feed).alias("dataset"), lit(name).alias("item"), value)

    common = [("files", "1"), ("unreadable", "NOT readable")]
    per_feed = {
        CURVES: [("misaligned", "readable AND NOT aligned")],
        VISITORS: [("records", "records")],
    }
    items = [
        sum_metric(feed, *spec)
        for feed in FEEDS
        for spec in common + per_feed.get(feed, [])
    ]
    return file_checks.agg(array(*items).alias("items")).select(inline("items"))


def _preview_table(table: Table, performance: DataFrame) -> DataFrame:
    df, order_by = table.read(), table.spec.row_key
    if table.spec.position:
        return preview_tail(
            _filter_trailing_curves(df, performance), order_by, _PREVIEW_ROWS
        )
    return preview_head(df, order_by, _PREVIEW_ROWS)


def _filter_trailing_curves(points: DataFrame, performance: DataFrame) -> DataFrame:
    """Filter the curve table to enough trailing rows for a preview, enabling Parquet data skipping.

    The lower bound is the last media in gold whose curve is long enough. Gold may be stale, so
    fall back to the full table if the filter leaves too few rows.
    """
    candidates = performance.filter(col("engagement_points") >= _PREVIEW_ROWS)
    last_media = candidates.select("media_id").orderBy(desc("media_id")).first()
    if last_media is None:
        return points
    tail = points.filter(col("media_id") >= last_media.media_id)
    return tail if tail.limit(_PREVIEW_ROWS).count() == _PREVIEW_ROWS else points


def _unpivot_preview(table: Table, preview: DataFrame) -> DataFrame:
    return preview.select(
        lit(table.spec.name).alias("dataset"),
        format_string("preview_%d", "position").alias("item"),
        col(table.spec.key[0]).alias("row_key"),
        col(table.spec.position or "play_count").cast("bigint").alias("value"),
    )
