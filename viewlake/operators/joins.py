"""Join and union helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import any_value, col


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join_condition(
    left: str, right: str, join_keys: Sequence[str]
) -> list[Column]:
    """Build a null-safe equality condition on `join_keys` for two aliased DataFrames."""
    return [
        col(f"{left}.{name}").eqNullSafe(col(f"{right}.{name}")) for name in join_keys
    ]


def join_payloads(
    df: DataFrame, payloads: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left-join JSON payloads to `df`, which must be unique on `join_keys`.

    Payloads with the same key must be identical. Only matching payloads reach the single shuffle,
    which also deduplicates them. `df` should be materialized so that Spark knows its size and, if
    it is small, filters payloads during the scan. JSON can expand to 30 times its on-disk size,
    so payloads are never placed on a join side that Spark could broadcast.
    """
    combined = union_all(
        [df, payloads.join(df.select(*join_keys), join_keys, "left_semi")]
    )
    agg_exprs = [
        any_value(name, True).alias(name)
        for name in combined.columns
        if name not in join_keys
    ]
    return combined.groupBy(*join_keys).agg(*agg_exprs)
