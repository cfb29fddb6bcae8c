"""Diffs between two stored table versions, showing what a refresh would add, remove or change."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    equal_null,
    isnull,
    lit,
    when,
)

from viewlake.operators.joins import null_safe_join_condition, union_all
from viewlake.session import run_in_parallel
from viewlake.sources.tables import Table

# Excluded from the diff: these depend on the run time, so they differ between any two versions.
TIME_DEPENDENT_COLUMNS = ("ingested_at", "recency_days")


def diff_versions(old: Sequence[Table], new: Sequence[Table]) -> DataFrame:
    """Return one row per `table_name`, `row_key` and `engagement_idx` where the versions differ.

    `change` is 'added', 'removed' or 'changed'. For changed rows, `changed_columns` lists the
    differing columns. Raises `MissingTableError` for a missing table and `ValueError` for
    duplicate keys.
    """
    run_in_parallel(
        old[0].spark, *(partial(_validate_unique_keys, table) for table in (*old, *new))
    )
    return union_all(_diff_table(*pair) for pair in zip(old, new, strict=True))


def _validate_unique_keys(table: Table) -> None:
    for *key, _ in (
        table.read().groupBy(*table.spec.row_key).count().filter("count > 1").head(1)
    ):
        raise ValueError(
            f"table {table.spec.name} at {table.path} repeats the key {key}"
        )


def _diff_table(old: Table, new: Table) -> DataFrame:
    spec = old.spec
    old_df, new_df = (
        table.read().withColumn("present", lit(True)) for table in (old, new)
    )
    compare_cols = sorted(
        set(old_df.columns) - {*spec.row_key, *TIME_DEPENDENT_COLUMNS, "present"}
    )
    diffs = [
        when(~equal_null(f"old.{name}", f"new.{name}"), name) for name in compare_cols
    ]
    key, *position = (coalesce(f"old.{name}", f"new.{name}") for name in spec.row_key)
    change = when(isnull("old.present"), "added").when(isnull("new.present"), "removed")
    changed_cols = when(change.isNull(), array_compact(array(*diffs))).otherwise(
        array()
    )
    return (
        old_df.alias("old")
        .join(
            new_df.alias("new"),
            null_safe_join_condition("old", "new", spec.row_key),
            "full",
        )
        .select(
            lit(spec.name).alias("table_name"),
            key.alias("row_key"),
            (position[0] if position else lit(None).cast("int")).alias(
                "engagement_idx"
            ),
            change.otherwise("changed").alias("change"),
            changed_cols.alias("changed_columns"),
        )
        .filter("change != 'changed' OR size(changed_columns) > 0")
    )
