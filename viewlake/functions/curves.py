"""Metrics for curves stored as zero-indexed arrays with one count per second of video."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    floor,
    get,
    lit,
    nullif,
    try_divide,
)


def curve_sum(curve: Column | str) -> Column:
    """Sum the non-null elements, returning null if there are none."""
    initial = lit(None).cast("bigint")
    return aggregate(curve, initial, lambda acc, x: coalesce(acc + x, acc, x))


def count_non_null_points(curve: Column | str) -> Column:
    """Count the non-null elements."""
    return array_size(array_compact(curve))


def curve_totals(views: str, rewatches: str) -> list[Column]:
    """Return the four gold curve metrics, all null for a missing or empty curve.

    Equivalent to aggregating the exploded curve, but lets a job shuffle four scalars instead
    of two arrays.
    """
    seconds = nullif(array_size(views), lit(0))
    return [
        seconds.cast("bigint").alias("engagement_points"),
        curve_sum(views).alias("total_engagement_count"),
        curve_sum(F.slice(rewatches, 1, seconds)).alias("total_rewatch_count"),
        try_divide(curve_sum(views), count_non_null_points(views)).alias(
            "avg_engagement_per_second"
        ),
    ]


def retention_at(curve: str, step: int, num_steps: int) -> Column:
    """Return the fraction of initial views retained `step / num_steps` of the way through."""
    position = floor((array_size(curve) - 1).cast("bigint") * step / num_steps).cast(
        "int"
    )
    return try_divide(get(curve, position), get(curve, 0))


def alignment_metrics(views: Column | str, rewatches: Column | str) -> list[Column]:
    """Return each array's length and non-null count, plus `aligned` (false if either is null)."""
    return [
        array_size(views).alias("engagement_length"),
        array_size(rewatches).alias("rewatch_length"),
        count_non_null_points(views).alias("engagement_non_null"),
        count_non_null_points(rewatches).alias("rewatch_non_null"),
        coalesce(array_size(views) == array_size(rewatches), lit(False)).alias(
            "aligned"
        ),
    ]
