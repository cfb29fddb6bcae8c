"""Profiling of each feed's observed JSON schema, to detect new fields and type conflicts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, explode, expr, lit

from viewlake.functions.json_text import parse_value
from viewlake.operators.joins import union_all
from viewlake.quality.files import union_feeds
from viewlake.session import materialize, repartition_for_parsing

_LEVELS_PER_PASS = 6
_FILE_KEY = ["feed", "file_path", "landed_at"]

_SCALAR_TYPES = "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"
_JSON_TYPE = f"""
    CASE WHEN json_type IS NOT NULL THEN json_type
         WHEN fields IS NOT NULL THEN 'object'
         WHEN elements IS NOT NULL THEN 'array'
         WHEN value IS NULL THEN 'null'
         ELSE coalesce(try_element_at({_SCALAR_TYPES}, schema_of_variant(value)), 'number') END"""
# Key-value pairs of an object or array. Array elements have a null key.
_CHILDREN = """
    coalesce(
        map_entries(fields),
        CAST(arrays_zip(array(), elements) AS array<struct<key string, value variant>>))"""


def profile_payload_schema(files_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Return occurrence count, file count and first landing time per feed, path and JSON type.

    Paths look like `$[].visitor_identity.org.name`. Files that aren't one JSON value are skipped.
    Each pass flattens a fixed number of levels, repeating until no nested values remain.
    """
    content = parse_value("content", col("file_path"))
    nodes = _flatten_levels(
        repartition_for_parsing(union_feeds(files_by_feed), "content")
        .select(
            *_FILE_KEY, lit("$").alias("path"), explode(array(content)).alias("value")
        )
        .filter("value IS NOT NULL")
        .withColumn("json_type", lit(None).cast("string"))
    )
    counts = [nodes.drop("value").withColumn("count", lit(1))]
    profile = materialize(_aggregate_path_counts(counts[0]), "structure")
    if profile.filter("json_type IS NULL").isEmpty():
        return profile
    # The same path can occur at two depths in one file, so per-pass aggregates can't be summed.
    while not (
        pending := materialize(nodes.filter("json_type IS NULL"), "deeper-values")
    ).isEmpty():
        nodes = _flatten_levels(pending)
        counts.append(
            materialize(nodes.groupBy(*_FILE_KEY, "path", "json_type").count(), "paths")
        )
    return _aggregate_path_counts(union_all(counts).filter("json_type IS NOT NULL"))


def _aggregate_path_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("feed", "path", "json_type").agg(
        F.sum("count").alias("occurrences"),
        count_distinct("file_path").alias("files"),
        F.min("landed_at").alias("first_landed_at"),
    )


def _flatten_levels(nodes: DataFrame) -> DataFrame:
    for _ in range(_LEVELS_PER_PASS):
        nodes = _flatten_level(nodes)
    return nodes


def _flatten_level(nodes: DataFrame) -> DataFrame:
    """Infer `json_type` for each untyped node and add a row for each of its children.

    A higher-order function such as `transform` would disable whole-stage codegen here, causing
    every row to be copied at every level.
    """
    return (
        nodes.selectExpr(
            "*",
            "try_cast(value AS map<string, variant>) AS fields",
            "try_cast(value AS array<variant>) AS elements",
        )
        .selectExpr(
            *_FILE_KEY, "path", f"{_JSON_TYPE} AS json_type", f"{_CHILDREN} AS children"
        )
        # The row with a null child represents the parent node.
        .withColumn("child", expr("explode_outer(array(NULL) || children)"))
        .selectExpr(
            *_FILE_KEY,
            "if(child IS NULL, path, path || coalesce('.' || child.key, '[]')) AS path",
            "if(child IS NULL, json_type, NULL) AS json_type",
            "child.value",
        )
    )
