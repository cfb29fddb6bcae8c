"""Data profiling helpers: column summaries, head and tail previews, and value distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
)


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, row count and non-null count, in one scan."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(f"`{name}`").alias("non_null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def preview_head(
    df: DataFrame, order_by: Sequence[str], num_rows: int = 5
) -> DataFrame:
    """Return the first `num_rows` rows by `order_by`, with a 1-based `position`."""
    return _with_position(df.orderBy(*order_by).limit(num_rows), order_by, "head")


def preview_tail(
    df: DataFrame, order_by: Sequence[str], num_rows: int = 5
) -> DataFrame:
    """Return the last `num_rows` rows by `order_by`, with a 1-based `position`."""
    return _with_position(
        df.orderBy(*map(desc, order_by)).limit(num_rows), order_by, "tail"
    )


def _with_position(
    limited_df: DataFrame, order_by: Sequence[str], side: str
) -> DataFrame:
    # Spark warns about this unpartitioned window, but it is safe as the input is already limited.
    position = row_number().over(Window.orderBy(*order_by))
    return limited_df.select(lit(side).alias("side"), position.alias("position"), "*")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the row `count` for each non-null value of `column`."""
    return df.filter(col(column).isNotNull()).groupBy(column).count()


def with_distribution_share(counts: DataFrame) -> DataFrame:
    """Add each row's `share` of the total `count`."""
    return counts.withColumn(
        "share", col("count") / counts.agg(F.sum("count")).scalar()
    )
