"""Reports on viewer retention, drop-off and rewatches within a video.

Most reports take `curves`: each media's current curve as arrays. Exploding them preserves the
partitioning, so windows over a curve need no extra shuffle and are bounded by the video's length.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    avg,
    col,
    desc,
    expr,
    get,
    lag,
    nullifzero,
    posexplode,
    row_number,
    struct,
    transform,
    try_divide,
    when,
)

from viewlake.functions.curves import retention_at
from viewlake.functions.times import start_of_day
from viewlake.layers.silver import explode_curves
from viewlake.operators.latest import latest_per_key, top_per_key
from viewlake.operators.ranks import mean_and_median

# Minimum durations, in seconds, of medium and long videos.
LENGTH_LIMITS = (60, 600)


def with_start_views(curves: DataFrame) -> DataFrame:
    """Add `seconds` and `start_views`, keeping only curves with views in the first second."""
    return curves.withColumns(
        {
            "seconds": array_size("engagement_data"),
            "start_views": get("engagement_data", 0),
        }
    ).filter("start_views > 0")


def retention_quartiles(curves: DataFrame) -> DataFrame:
    """Compute retention at each quartile and the first second at which it falls below 50%."""
    below_half = transform(
        "engagement_data", lambda views: views < col("start_views") / 2
    )
    return with_start_views(curves).select(
        "media_id",
        "seconds",
        "start_views",
        *(
            retention_at("engagement_data", n, 4).alias(f"retention_{25 * n}")
            for n in (1, 2, 3, 4)
        ),
        (nullifzero(array_position(below_half, True)) - 1)
        .cast("int")
        .alias("half_lost_at"),
    )


def drop_off_points(curves: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank each video's largest second-to-second drops in views, earliest first on ties."""
    previous_views = get("engagement_data", col("engagement_idx") - 1)
    views_lost = previous_views - col("views")
    drops = (
        curves.select(
            "*", posexplode("engagement_data").alias("engagement_idx", "views")
        )
        .select(
            "media_id",
            "engagement_idx",
            views_lost.alias("views_lost"),
            try_divide(views_lost, previous_views).alias("share_lost"),
        )
        .filter("views_lost > 0")
    )
    ranked = top_per_key(
        drops, ["media_id"], [desc("views_lost"), "engagement_idx"], top_n
    )
    return ranked.select(
        "media_id", "rank", "engagement_idx", "views_lost", "share_lost"
    )


def rewatch_hotspots(curves: DataFrame, views_per_rewatch: int = 10) -> DataFrame:
    """Find segments in which every second has at least one rewatch per `views_per_rewatch` views."""
    views = col("engagement_count")
    second = col("engagement_idx")
    is_hotspot = (views > 0) & (views_per_rewatch * col("rewatch_count") >= views)
    segment_id = second - row_number().over(
        Window.partitionBy("media_id").orderBy(second)
    )
    return (
        explode_curves(curves)
        .filter(is_hotspot)
        .withColumn("stretch", segment_id)
        .groupBy("media_id", "stretch")
        .agg(
            F.min(second).alias("start_idx"),
            F.max(second).alias("end_idx"),
            F.sum(views).alias("views"),
            F.sum("rewatch_count").alias("rewatches"),
        )
        .withColumn("rewatch_share", col("rewatches") / col("views"))
        .drop("stretch")
    )


def retention_benchmark(
    curves: DataFrame, limits: tuple[int, int] = LENGTH_LIMITS
) -> DataFrame:
    """Compute mean and median retention per playback decile for short, medium and long videos.

    Videos shorter than ten seconds are excluded; the rest are weighted equally.
    """
    min_medium, min_long = limits
    seconds = col("seconds")
    band = (
        when(seconds < min_medium, "short")
        .when(seconds < min_long, "medium")
        .otherwise("long")
    )
    per_media = (
        with_start_views(curves)
        .filter(seconds >= 10)
        .select("*", posexplode("engagement_data").alias("second", "views"))
        .groupBy(
            "media_id",
            "seconds",
            "start_views",
            expr("int(10 * second DIV seconds) tenth"),
        )
        .agg((avg("views") / col("start_views")).alias("retention"))
        .withColumn("length_band", band)
    )
    return mean_and_median(
        per_media, ["length_band", "tenth"], "retention"
    ).withColumnsRenamed(
        {"count": "media", "mean": "mean_retention", "median": "median_retention"}
    )


def period_curves(history: DataFrame, start: date, end: date) -> DataFrame:
    """Compute per-second view and rewatch deltas from `start` (inclusive) to `end` (exclusive).

    Compares each media's latest curve in the period with its latest curve before the period. If
    the two differ in length, the video has been trimmed and is excluded.
    """
    ts = col("snapshot_ts")
    candidates = history.filter(ts < start_of_day(end)).withColumn(
        "inside", ts >= start_of_day(start)
    )
    curve = struct("snapshot_ts", "engagement_data", "rewatch_data")
    position = col("engagement_idx")
    return (
        latest_per_key(candidates, ["media_id", "inside"], ["snapshot_ts"])
        .withColumn(
            "start", lag(curve).over(Window.partitionBy("media_id").orderBy("inside"))
        )
        .filter(array_size("engagement_data") == array_size("start.engagement_data"))
        .select("*", posexplode("engagement_data").alias("engagement_idx", "views"))
        .select(
            "media_id",
            position,
            col("start.snapshot_ts").alias("start_ts"),
            ts.alias("end_ts"),
            (col("views") - get("start.engagement_data", position)).alias(
                "views_gained"
            ),
            (get("rewatch_data", position) - get("start.rewatch_data", position)).alias(
                "rewatches_gained"
            ),
        )
    )
