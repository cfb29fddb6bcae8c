"""Visitor activity and retention reports. Each takes the full history of visitor records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from viewlake.functions import metrics
from viewlake.functions.times import start_of_day
from viewlake.layers.silver import BATCH_ORDER, flatten_visitors
from viewlake.operators.components import connected_components, with_group_minimum
from viewlake.session import materialize


def get_keyed_visits(records_df: DataFrame) -> DataFrame:
    """Flatten records with a non-null key and add the UTC activity `day` (null if unparseable)."""
    flattened_df = flatten_visitors(records_df.filter(col("visitor_key").isNotNull()))
    return flattened_df.withColumn("day", to_date("last_active_at"))


def _active_periods(records_df: DataFrame, period: Column) -> DataFrame:
    """Return each visitor's `first_day` and set of active `periods` (bounded by the date range)."""
    return (
        get_keyed_visits(records_df)
        .groupBy("visitor_key")
        .agg(
            to_date(F.min("created_at")).alias("first_day"),
            collect_set(period).alias("periods"),
        )
    )


def daily_active_visitors(records_df: DataFrame) -> DataFrame:
    """Count active, new (created that day) and returning (created earlier) visitors per day."""
    return (
        _active_periods(records_df, col("day"))
        .select("first_day", explode("periods").alias("day"))
        .groupBy("day")
        .agg(
            count("*").alias("active_visitors"),
            count_if(col("first_day") == col("day")).alias("new_visitors"),
            count_if(col("first_day") < col("day")).alias("returning_visitors"),
        )
    )


def cohort_retention(records_df: DataFrame) -> DataFrame:
    """Compute weekly retention for visitor cohorts defined by creation week, from week 0 onward."""
    # Append a null week to every visitor so that the null group's count is the cohort size.
    weeks = array_append("periods", lit(None).cast("date"))
    cohort_size = F.max(when(col("week_offset").isNull(), col("active_visitors")))
    return (
        _active_periods(records_df, trunc("day", "week"))
        .select(
            trunc("first_day", "week").alias("cohort_week"),
            explode(weeks).alias("week"),
        )
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS week_offset")
        )
        .agg(count("*").alias("active_visitors"))
        .withColumn("cohort_size", cohort_size.over(Window.partitionBy("cohort_week")))
        .filter("week_offset >= 0")
        .select("cohort_week", "week_offset", "cohort_size", "active_visitors")
        .withColumn("retention", col("active_visitors") / col("cohort_size"))
    )


def rf_segment_migration(records_df: DataFrame, start: date, end: date) -> DataFrame:
    """Count visitors by segment at `start` and `end`, using records ingested before each date.

    Visitors with no record before `start` have a `from_segment` of 'New'.
    """

    def latest_record_before(day: date) -> Column:
        frequency = metrics.frequency("load_count", "play_count").alias("frequency")
        record = struct("last_active_at", *BATCH_ORDER, frequency)
        return F.max(when(col("batch_ts") < start_of_day(day), record))

    def assign_segment(record_col: str, day: date) -> Column:
        recency = metrics.recency_days(f"{record_col}.last_active_at", day)
        segment = metrics.rf_segment(recency, col(f"{record_col}.frequency"))
        return when(col(record_col).isNull(), "New").otherwise(segment)

    return (
        flatten_visitors(records_df, [*BATCH_ORDER, "batch_ts"])
        .filter(col("batch_ts") < start_of_day(end))
        .groupBy("visitor_key")
        .agg(
            latest_record_before(start).alias("old"),
            latest_record_before(end).alias("new"),
        )
        .withColumns(
            {
                "from_segment": assign_segment("old", start),
                "to_segment": assign_segment("new", end),
            }
        )
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("visitors"))
    )


def identity_groups(records_df: DataFrame) -> DataFrame:
    """Group visitor keys into connected components based on shared emails.

    Each key is linked only to the minimum key for each of its emails, so the edge count grows
    linearly rather than quadratically with the number of keys per email.
    """
    visits_df = get_keyed_visits(records_df).select(
        "visitor_key", metrics.normalized("email").alias("email")
    )
    visitor_emails_df = visits_df.filter(col("email").isNotNull()).distinct()
    edges_df = materialize(
        with_group_minimum(visitor_emails_df, "email", "visitor_key"), "email-links"
    )
    components_df = connected_components(edges_df, "visitor_key", "minimum")
    members_df = materialize(
        edges_df.groupBy("visitor_key")
        .agg(count_if(col("visitor_key") == col("minimum")).alias("own_emails"))
        .join(
            components_df.withColumnRenamed("node", "visitor_key"),
            "visitor_key",
            "left",
        )
        .select(
            "visitor_key",
            coalesce("root", "visitor_key").alias("group_key"),
            "own_emails",
        ),
        "group-members",
    )
    group_sizes_df = members_df.groupBy("group_key").agg(
        count("*").alias("group_visitors"), F.sum("own_emails").alias("group_emails")
    )
    # Materialize both sides of the join so that AQE can split a large group's skewed partition.
    groups_df = members_df.join(materialize(group_sizes_df, "group-sizes"), "group_key")
    return (
        visits_df.select("visitor_key")
        .distinct()
        .join(groups_df, "visitor_key", "left")
        .selectExpr(
            "visitor_key",
            "coalesce(group_key, visitor_key) AS group_key",
            "coalesce(group_visitors, 1) AS group_visitors",
            "coalesce(group_emails, 0) AS group_emails",
        )
    )
