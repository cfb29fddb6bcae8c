"""Top-N and latest-row selection per key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
)
from pyspark.sql.types import NumericType

from viewlake.functions.times import start_of_day


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, sorted by `order_by`, with a 1-based `rank`.

    Spark applies limits of up to 1000 both before and after the shuffle, so each task
    shuffles at most `limit` rows per key, even for hot keys.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, nulls lowest. Null keys form one group."""
    descending = [desc_nulls_last(name) for name in order_by]
    return top_per_key(df, keys, descending, 1).drop("rank")


def latest_by_time(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the latest row per key, assuming `time_col` is non-null and ties are duplicates.

    Uses a hash aggregation when all value columns are numeric, which is several times faster than
    the sort in `latest_per_key`.
    """
    value_fields = [field for field in df.schema if field.name not in (*keys, time_col)]
    if not all(isinstance(field.dataType, NumericType) for field in value_fields):
        return latest_per_key(df, keys, [time_col])
    latest = [max_by(field.name, time_col).alias(field.name) for field in value_fields]
    return (
        df.groupBy(*keys)
        .agg(F.max(time_col).alias(time_col), *latest)
        .select(*df.columns)
    )


def latest_per_key_weekly(
    df: DataFrame, keys: Sequence[str], time_col: str, first_date: date, last_date: date
) -> DataFrame:
    """Return the latest row per key before each weekly `as_of` from `first_date` to `last_date`.

    Keeps only the last row of each week and forward-fills it through weeks with no data.
    """
    if last_date < first_date:
        raise ValueError(
            f"the last date {last_date} lies before the first, {first_date}"
        )
    last_week = (last_date - first_date).days // 7
    effective_week = greatest(
        floor(datediff(time_col, lit(first_date)) / 7) + 1, lit(0)
    )
    is_before_cutoff = col(time_col) < start_of_day(
        first_date + timedelta(weeks=last_week)
    )
    bucketed = df.filter(is_before_cutoff).withColumn(
        "_week", effective_week.cast("int")
    )
    next_update_week = lead("_week", 1, last_week + 1).over(
        Window.partitionBy(*keys).orderBy("_week")
    )
    return (
        latest_by_time(bucketed, [*keys, "_week"], time_col)
        .withColumn("_weeks", sequence("_week", next_update_week - 1))
        .withColumn("_week", explode("_weeks"))
        .select(date_add(lit(first_date), col("_week") * 7).alias("as_of"), *df.columns)
    )
