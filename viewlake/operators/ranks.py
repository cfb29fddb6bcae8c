"""Exact ranks, medians and ntiles over inputs too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lit,
    log1p,
    signum,
    spark_partition_id,
    try_divide,
    when,
)

from viewlake.operators.sequence import Ordering, with_running_totals

# Log-scale bucketing: values within about 0.1% of each other share a block, at any magnitude.
_BLOCKS_PER_LOG_UNIT = 1024


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return a cumulative histogram with one row per key and distinct non-null numeric value.

    `count` is the value's frequency, `count_before` counts rows with a smaller value and
    `count_overall` is the key's total. Ties are aggregated before the shuffle, so a very common
    value costs one row.
    """
    histogram = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    block = floor(signum(value_col) * log1p(F.abs(value_col)) * _BLOCKS_PER_LOG_UNIT)
    return with_running_totals(histogram, Ordering(keys, [value_col], block), "count")


def mean_and_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the `count`, `mean` and exact `median` of the non-null values per key."""
    first_index = col("count_before")
    count = col("count")
    max_index = col("count_overall") - 1
    lower, upper = (
        F.max(when(index.between(first_index, first_index + count - 1), col(value_col)))
        for index in (floor(max_index / 2), ceil(max_index / 2))
    )
    return (
        rank_values(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("count"),
            (F.sum(col(value_col) * count) / F.sum(count)).alias("mean"),
            ((lower + upper) / 2).alias("median"),
        )
    )


def with_tile(df: DataFrame, order_by: Sequence[str], num_tiles: int) -> DataFrame:
    """Add a 0-based `tile` that splits the sorted rows into near-equal buckets, larger ones first.

    This is a global `ntile` that uses range partitioning instead of a single-partition sort.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn("_rows", lit(1))
    numbered = with_running_totals(
        partitioned, Ordering([], order_by, spark_partition_id()), "_rows"
    )
    index = col("_rows_before")
    tile_size = floor(col("_rows_overall") / num_tiles)
    num_larger_tiles = col("_rows_overall") % num_tiles
    tile = when(
        index < num_larger_tiles * (tile_size + 1), index / (tile_size + 1)
    ).otherwise(try_divide(index - num_larger_tiles, tile_size))
    return numbered.select(*df.columns, floor(tile).cast("int").alias("tile"))
