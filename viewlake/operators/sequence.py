"""Skew-resistant window operations over the ordered rows of each key.

A standard window sorts all rows of a key in one task. These operators split each key into
blocks, such as hours. A first window runs within each block; a second runs over boundary rows
to propagate values between blocks. A window partition holds one block, or 1-2 rows per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_SENTINEL_HOUR = -(2**40)


@dataclass(frozen=True, eq=False)
class Ordering:
    """Partition keys, sort columns and the expression that splits each key into blocks.

    `order` must uniquely identify each row within a key. `block` must be non-null and
    non-decreasing in that sort order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column

    @classmethod
    def by_hour(
        cls, keys: Sequence[str], time_col: str, *tie_breakers: str
    ) -> Ordering:
        """Order by a time column, nulls first, with one block per hour.

        Hourly blocks split even a single-day spike, while a year's boundary rows fit in one task.
        """
        hour = expr(
            f"coalesce(unix_seconds(timestamp(`{time_col}`)) DIV 3600, {_SENTINEL_HOUR})"
        )
        return cls(keys, [time_col, *tie_breakers], hour)

    def window(self, partition_col: str) -> WindowSpec:
        """Return an ordered window partitioned by the keys and `partition_col`."""
        return Window.partitionBy(*self.keys, partition_col).orderBy(*self.order)


def _boundary_partition_key(is_boundary: Column) -> Column:
    """Return null for boundary rows so they share a partition, and the block for other rows."""
    return when(~is_boundary, col("_block"))


def with_previous(rows: DataFrame, ordering: Ordering, column: str) -> DataFrame:
    """Add `<column>_before`: the previous row's value, or null for the first row of a key."""
    block_window = ordering.window("_block")
    boundary_window = ordering.window("_lane")
    is_first = lag("_block").over(block_window).isNull()
    is_last = lead("_block").over(block_window).isNull()
    previous = when(col("_first"), lag(column).over(boundary_window)).otherwise(
        col("_inside")
    )
    return (
        rows.withColumn("_block", ordering.block)
        .withColumns(
            {
                "_first": is_first,
                "_lane": _boundary_partition_key(is_first | is_last),
                "_inside": lag(column).over(block_window),
            }
        )
        .withColumn(f"{column}_before", previous)
        .drop("_block", "_first", "_lane", "_inside")
    )


def with_last_known(rows: DataFrame, ordering: Ordering, column: str) -> DataFrame:
    """Add `<column>_before`: the last non-null value in any earlier row of the key."""
    aggregated_df = _aggregate_across_blocks(
        rows, ordering, [column], lambda name: last(name, True), coalesce
    )
    return aggregated_df.drop(f"{column}_overall")


def with_running_totals(
    rows: DataFrame, ordering: Ordering, *columns: str
) -> DataFrame:
    """Add per-key sums: `<column>_before` over preceding rows, `<column>_overall` over all rows."""

    def add(within_block: Column, prior_blocks: Column) -> Column:
        return zeroifnull(within_block) + zeroifnull(prior_blocks)

    return _aggregate_across_blocks(rows, ordering, columns, F.sum, add)


def _aggregate_across_blocks(
    rows: DataFrame,
    ordering: Ordering,
    columns: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate within blocks, then across their first rows, and propagate results to all rows."""
    block_window = ordering.window("_block")
    boundary_window = ordering.window("_lane")
    block_exprs = {
        "_lane": _boundary_partition_key(lag("_block").over(block_window).isNull())
    }
    cross_block_exprs, result_exprs = {}, {}
    for name in columns:
        block_agg_col = f"_{name}_block"
        prior_blocks_col = f"_{name}_carried"
        overall_col = f"_{name}_overall"
        block_exprs[block_agg_col] = aggregate(name).over(
            block_window.rowsBetween(*_UNBOUNDED_FRAME)
        )
        cross_block_exprs[prior_blocks_col] = aggregate(block_agg_col).over(
            boundary_window.rowsBetween(*_PRECEDING_FRAME)
        )
        cross_block_exprs[overall_col] = aggregate(block_agg_col).over(
            boundary_window.rowsBetween(*_UNBOUNDED_FRAME)
        )
        within_block = aggregate(name).over(block_window.rowsBetween(*_PRECEDING_FRAME))
        result_exprs[f"{name}_before"] = combine(
            within_block, first(prior_blocks_col).over(block_window)
        )
        result_exprs[f"{name}_overall"] = first(overall_col).over(block_window)
    return (
        rows.withColumn("_block", ordering.block)
        .withColumns(block_exprs)
        .withColumns(cross_block_exprs)
        .withColumns(result_exprs)
        .drop("_block", *block_exprs, *cross_block_exprs)
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Left-join each row to the latest right row with the same key at or before its timestamp.

    Timestamps must be non-null, each side must be unique on key and timestamp, and only the join
    keys may share column names. The work is linear because no candidate row pairs are generated.
    """
    left_value_cols = [name for name in left.columns if name not in keys]
    right_value_cols = [name for name in right.columns if name not in keys]

    def prepare_for_union(
        rows: DataFrame, time_col: str, value_cols: list[str], struct_name: str
    ) -> DataFrame:
        is_left = lit(struct_name == "_left").alias("_is_left")
        value_struct = struct(*value_cols).alias(struct_name)
        return rows.select(*keys, col(time_col).alias("_time"), is_left, value_struct)

    combined_df = prepare_for_union(
        left, left_time, left_value_cols, "_left"
    ).unionByName(
        prepare_for_union(right, right_time, right_value_cols, "_right"),
        allowMissingColumns=True,
    )
    matched_df = with_last_known(
        combined_df, Ordering.by_hour(keys, "_time", "_is_left"), "_right"
    )
    return matched_df.filter("_is_left").select(*keys, "_left.*", "_right_before.*")
