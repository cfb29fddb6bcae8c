"""Reports on the current audience. Each takes the gold audience table (one row per visitor)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    grouping_id,
    lit,
    trim,
    try_divide,
    when,
)

from viewlake.functions.metrics import ACTIVE_DAYS, normalized, rf_segment, total
from viewlake.operators.profile import with_distribution_share, value_counts
from viewlake.operators.ranks import rank_values
from viewlake.session import materialize

DEVICE = ["platform", "browser", "mobile"]


def distribution(audience: DataFrame, column: str) -> DataFrame:
    """Return the visitor count and share for each non-null value of `column`, largest first."""
    return with_distribution_share(value_counts(audience, column)).orderBy(
        desc("count"), column
    )


def with_rf_segment(audience: DataFrame) -> DataFrame:
    """Add each visitor's recency and frequency segment as `rf_segment`."""
    return audience.withColumn(
        "rf_segment", rf_segment(col("recency_days"), col("frequency"))
    )


def rf_segment_distribution(audience: DataFrame) -> DataFrame:
    """Count Active, Infrequent and Dormant visitors, largest segment first."""
    counts_df = value_counts(with_rf_segment(audience), "rf_segment")
    return counts_df.orderBy(desc("count"), "rf_segment")


def rf_preview(audience: DataFrame, count: int = 100) -> DataFrame:
    """Return the first `count` visitors by key, with their recency, frequency and segment."""
    measures_df = audience.select("visitor_key", "recency_days", "frequency")
    return with_rf_segment(measures_df).orderBy("visitor_key").limit(count)


def top_visitors(audience: DataFrame, count: int = 10) -> DataFrame:
    """Return the visitors with the most loads and plays, breaking ties by ascending key."""
    measures_df = audience.select("visitor_key", "frequency", "recency_days")
    return measures_df.orderBy(desc_nulls_last("frequency"), "visitor_key").limit(count)


def device_cube(audience: DataFrame) -> DataFrame:
    """Aggregate visitors, loads and plays by platform, browser and mobile, with all subtotals.

    `rolled_up` is the grouping ID, which distinguishes subtotals from null values: it adds 4, 2
    and 1 when platform, browser and mobile are rolled up, respectively. Visitors are
    pre-aggregated by device, so the cube's eightfold expansion applies only to aggregated rows.
    """
    device_totals_df = audience.groupBy(*DEVICE).agg(
        F.count("*").alias("visitors"),
        total("load_count").alias("loads"),
        total("play_count").alias("plays"),
    )
    measures = ["visitors", "loads", "plays"]
    return (
        device_totals_df.cube(*DEVICE)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(m).alias(m) for m in measures),
        )
        .select("rolled_up", *DEVICE, *measures)
    )


def funnel(audience: DataFrame) -> DataFrame:
    """Compute the conversion funnel per platform: loaded a video, played one, provided an email."""
    loaded = col("load_count") > 0
    played = loaded & (col("play_count") > 0)
    identified = played & (trim("email") != "")
    return (
        audience.groupBy("platform")
        .agg(
            F.count("*").alias("visitors"),
            count_if(loaded).alias("loaded"),
            count_if(played).alias("played"),
            count_if(identified).alias("identified"),
        )
        .withColumn("play_share", try_divide("played", "loaded"))
        .withColumn("identify_share", try_divide("identified", "played"))
    )


def org_engagement(audience: DataFrame, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """Aggregate visitors, contacts and plays by trimmed, case-insensitive organisation name."""
    return (
        audience.withColumn("org", normalized("org_name"))
        .filter(col("org").isNotNull())
        .groupBy("org")
        .agg(
            F.count("*").alias("visitors"),
            count_distinct(normalized("email")).alias("contacts"),
            total("play_count").alias("plays"),
            count_if(col("recency_days") <= active_days).alias("active_visitors"),
            F.max("last_active_at").alias("last_active_at"),
        )
    )


def rf_scores(audience: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score recency and frequency from 1 (worst) to `num_buckets` by percentile rank.

    The exact lower bound of each score is computed from value counts. Visitors are then scored
    against those few thresholds, which avoids a global sort or a skewed join on common values.
    """
    measures_df = materialize(
        audience.select("visitor_key", "recency_days", "frequency"), "rf"
    )
    ranking_exprs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("frequency"),
    }
    values_df = measures_df.withColumns(ranking_exprs).unpivot(
        [], list(ranking_exprs), "measure", "merit"
    )
    thresholds = (
        rank_values(values_df, ["measure"], "merit")
        .groupBy(
            "measure",
            expr(f"1 + {num_buckets} * count_before DIV count_overall AS score"),
        )
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def build_score_expr(measure: str) -> Column:
        result = lit(None).cast("int")
        for threshold in sorted(row for row in thresholds if row.measure == measure):
            result = when(
                ranking_exprs[measure] >= threshold.lowest, threshold.score
            ).otherwise(result)
        return result

    return measures_df.withColumns(
        {measure: build_score_expr(measure) for measure in ranking_exprs}
    )
