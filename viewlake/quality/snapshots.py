"""Snapshot history checks: coverage, invalid values and cross-feed reconciliation."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    struct,
    timestamp_diff,
    when,
)

from viewlake.functions.curves import alignment_metrics, curve_sum
from viewlake.functions.metrics import recency_days
from viewlake.operators.joins import union_all
from viewlake.operators.sequence import Ordering, as_of_join, with_previous
from viewlake.schemas import SNAPSHOT_KEY, STATISTICS

COUNTERS = ["load_count", "play_count", "visitors"]
RATIOS = ["play_rate", "engagement"]


def unpivot_statistics(snapshots: DataFrame) -> DataFrame:
    """Unpivot each statistics snapshot into six rows of `metric` and `value`."""
    return snapshots.unpivot(SNAPSHOT_KEY, STATISTICS, "metric", "value")


def curve_alignment(curves: DataFrame) -> DataFrame:
    """Check whether the two arrays of each curve snapshot have the same length."""
    return curves.select(
        *SNAPSHOT_KEY, *alignment_metrics("engagement_data", "rewatch_data")
    ).distinct()


def feed_coverage(
    tracked_media: DataFrame, snapshots: DataFrame, curves: DataFrame, as_of: date
) -> DataFrame:
    """Return the latest snapshot time per feed and a coverage status for media in any input."""
    combined = union_all(
        [
            tracked_media.withColumn("tracked", lit(True)),
            snapshots.selectExpr("media_id", "snapshot_ts AS last_stats_ts"),
            curves.selectExpr("media_id", "snapshot_ts AS last_curve_ts"),
        ]
    )
    agg_cols = ["account_id", "last_stats_ts", "last_curve_ts", "tracked"]
    no_stats = isnull("last_stats_ts")
    no_curve = isnull("last_curve_ts")
    status = (
        when(isnull("tracked"), "untracked")
        .when(no_stats & no_curve, "no_data")
        .when(no_stats, "no_stats")
        .when(no_curve, "no_curve")
        .otherwise("complete")
    )
    return (
        combined.groupBy("media_id")
        .agg(*(F.max(name).alias(name) for name in agg_cols))
        .withColumns(
            {"quiet_days": recency_days("last_stats_ts", as_of), "status": status}
        )
        .drop("tracked")
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def find_rule_violations(snapshots: DataFrame) -> DataFrame:
    """Return one row per statistics snapshot and violated `rule`."""
    rules = {
        "missing_value": _any_of(isnull(name) for name in STATISTICS),
        "negative_value": _any_of(col(name) < 0 for name in STATISTICS),
        "ratio_above_one": _any_of(col(name) > 1 for name in RATIOS),
        "plays_above_loads": col("play_count") > col("load_count"),
        "counter_fell": _any_of(
            col(name) < col("counters_before")[name] for name in COUNTERS
        ),
    }
    deduplicated = snapshots.distinct().withColumn("counters", struct(*COUNTERS))
    violations = array(*(when(condition, rule) for rule, condition in rules.items()))
    return (
        with_previous(
            deduplicated, Ordering.by_hour(["media_id"], "snapshot_ts"), "counters"
        )
        .select(*SNAPSHOT_KEY, explode(violations).alias("rule"))
        .filter(col("rule").isNotNull())
    )


def reconcile_watch_time(curves: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare watch hours derived from each curve with the statistics as of its timestamp."""
    curve_hours = curves.select(
        "media_id",
        col("snapshot_ts").alias("curve_ts"),
        (curve_sum("engagement_data") / 3600).alias("curve_hours"),
    ).distinct()
    reported = snapshots.selectExpr(
        "media_id", "snapshot_ts AS stats_ts", "hours_watched"
    ).distinct()
    hours = col("hours_watched")
    return as_of_join(
        curve_hours, reported, ["media_id"], "curve_ts", "stats_ts"
    ).withColumns(
        {
            "lag_seconds": timestamp_diff("SECOND", "stats_ts", "curve_ts"),
            "hours_ratio": when(hours > 0, col("curve_hours") / hours),
        }
    )
